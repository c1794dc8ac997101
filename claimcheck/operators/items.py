"""Items behind the claims: claims checked against the item master, item price histories, tickets that claim the same products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRODUCT = ["department_number", "manufacturer_number", "fashion_style_number"]
DEAD_WORKSHEETS = ["PROC", "INC", "VOID", "FAIL"]  # states in which a worksheet changes no price


def claim_item_check(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Each claim line with what the item master says of its item number, and the items that bear its barcode.

    The barcode's items are listed whatever the outcome, as they may name the item that was meant.
    """
    compared = {"department": "department_number", "manufacturer": "manufacturer_number", "style": "fashion_style_number", "upc": "upc"}
    item = items.select(F.col("static_skn").alias("_skn"), *(F.col(c).alias(f"_{name}") for name, c in compared.items()))
    bearers = items.where("upc is not null").groupBy(F.col("upc").alias("_code")).agg(
        F.sort_array(F.collect_set("static_skn")).alias("_bearers"))
    found = lines.join(item, F.col("static_skn").try_cast("bigint") == F.col("_skn"), "left").join(
        bearers, F.col("upc").try_cast("bigint") == F.col("_code"), "left")
    same = {f"same_{name}": F.col(c).try_cast("double") == F.col(f"_{name}").cast("double") for name, c in compared.items()}
    found = found.withColumns(same)
    agrees = F.lit(True)
    for name in same:
        agrees &= F.coalesce(F.col(name), F.lit(True))
    outcome = F.when(F.col("static_skn").isNull(), "no item number").when(F.col("_skn").isNull(), "unknown item").when(
        ~agrees, "contradicted").otherwise("agrees")
    return found.select("ticket_id", "source_file", "sheet_no", "row_no", "static_skn", "upc", outcome.alias("outcome"), *same,
                        F.coalesce("_bearers", F.array().cast("array<bigint>")).alias("upc_items"))


def item_price_history(worksheets: DataFrame, lines: DataFrame, items: DataFrame) -> DataFrame:
    """The periods of every item's ticket price, from all worksheets that took or will take effect.

    A line without an item number reprices all items of its style, department and vendor. Several
    prices in one period contradict each other; ``follows`` tells whether the worksheets started
    from the price of the period before.
    """
    live = worksheets.where(F.col("effective_date").isNotNull() & ~F.coalesce(
        F.upper(F.trim("status")).isin(DEAD_WORKSHEETS), F.lit(False))).select("worksheet_no", "effective_date")
    cents = lambda c: F.round(c, 2).alias(c)
    lines = lines.select("worksheet_no", "skn_no", "dept_no", "mfg_no", "fashion_style_no", cents("current_ticket_dol"),
                         cents("new_ticket_dol")).join(live, "worksheet_no")
    change = ["worksheet_no", "effective_date", "current_ticket_dol", "new_ticket_dol"]
    style = items.select("static_skn", F.col("department_number").alias("dept_no"), F.col("manufacturer_number").alias("mfg_no"),
                         F.col("fashion_style_number").alias("fashion_style_no"))
    of_style = lines.where("skn_no is null").join(style, ["dept_no", "mfg_no", "fashion_style_no"]).select("static_skn", *change)
    priced = lines.where("skn_no is not null").select(F.col("skn_no").alias("static_skn"), *change).unionByName(of_style)
    values = lambda c: F.sort_array(F.collect_set(c))
    days = priced.groupBy("static_skn", "effective_date").agg(
        values("worksheet_no").alias("worksheets"), values("new_ticket_dol").alias("new_prices"), values("current_ticket_dol").alias("_from"))
    history = Window.partitionBy("static_skn").orderBy("effective_date")
    return days.select(
        "static_skn", "effective_date", F.date_sub(F.lead("effective_date").over(history), 1).alias("valid_to"), "worksheets", "new_prices",
        (F.size(F.array_except("_from", F.lag("new_prices").over(history))) == 0).alias("follows"))


def overlapping_tickets(lines: DataFrame) -> DataFrame:
    """Pairs of tickets that share at least half the products of the one that has fewer.

    Of a ticket's n products any n // 2 + 1 hold a shared one, so only its rarest are looked up
    in larger tickets; products that stand on very many tickets rarely bring two together.
    """
    claimed = lines.dropna(subset=PRODUCT).select(F.col("ticket_id").alias("ticket"), F.struct(*PRODUCT).alias("product")).where(
        "ticket is not null").distinct()
    sizes = claimed.groupBy("ticket").agg(F.count(F.lit(1)).alias("n"))
    claimed = claimed.join(sizes, "ticket")
    rarest = Window.partitionBy("ticket").orderBy("tickets", "product")
    probes = claimed.join(claimed.groupBy("product").agg(F.count(F.lit(1)).alias("tickets")), "product").withColumn(
        "place", F.row_number().over(rarest)).where("place <= n div 2 + 1")
    small = probes.select("product", F.col("ticket").alias("small"), F.col("n").alias("n_small"))
    large = claimed.select("product", F.col("ticket").alias("large"), F.col("n").alias("n_large"))
    pairs = small.join(large, "product").where("struct(n_small, small) < struct(n_large, large)").drop("product").distinct()
    shared = pairs.join(claimed.select(F.col("ticket").alias("small"), "product"), "small").join(
        claimed.select(F.col("ticket").alias("large"), "product"), ["large", "product"]).groupBy(
        "small", "large", "n_small", "n_large").agg(F.count(F.lit(1)).alias("shared")).where("2 * shared >= n_small")
    first = F.col("small") < F.col("large")
    return shared.select(
        F.least("small", "large").alias("ticket_a"), F.greatest("small", "large").alias("ticket_b"),
        F.when(first, F.col("n_small")).otherwise(F.col("n_large")).alias("products_a"),
        F.when(first, F.col("n_large")).otherwise(F.col("n_small")).alias("products_b"),
        "shared", (F.col("shared") / F.col("n_small")).alias("share"))
