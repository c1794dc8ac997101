"""Claim rows and their line-by-line match to price and cost truth.

The product rule of the regular and cancel types is "the truth key '_style_skn_' contains
the claim key". Identifiers hold no underscore, so containment has an exact equality
form: a claim '_style_skn_' matches only the identical truth key, and a claim '_skn_'
(style empty) matches a truth line whose skn or style equals it. Both sides are given
probe keys and matched with one equi-join on (ticket, row key, department, vendor,
probe), so no bucket is ever paired all-against-all.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimcheck import config
from claimcheck.functions.numbers import round_half_even
from claimcheck.operators.tickets import with_ticket_totals

# A workbook can hold a large share of all lines, so its lines meet their ticket in so many parts.
WORKBOOK_PARTS = 16

Store = Callable[[DataFrame, str], DataFrame]


def _unstored(df: DataFrame, name: str) -> DataFrame:
    return df


def _text(col: Column) -> Column:
    return F.coalesce(col.cast("string"), F.lit("nan"))


def claim_rows(projection: DataFrame, ready_files: DataFrame, lines: DataFrame, store: Store = _unstored) -> DataFrame:
    """Ticket rows of the audited types whose attachment is a ready file, with its lines
    and per-ticket claim counts (attach_shape, attach_perc_list, fs_count, fs_count_ws).

    ``store`` keeps the joined rows, from which the counts are taken, so they are joined once.
    """
    tickets = projection.where(F.col("fs_price_change_type_cleaned").isin(config.AUDITED_TYPES)).withColumn(
        "_att", F.col("url_last_part").try_cast("bigint"))
    ready = ready_files.select(F.col("ticket_id").alias("fs_ticketid"), F.col("attachment_id").alias("_att"))
    rows = tickets.join(ready, ["fs_ticketid", "_att"], "left_semi")
    line_cols = lines.select(
        F.col("ticket_id").alias("fs_ticketid"), F.col("attachment_id").alias("_att"),
        "source_file", "sheet_no", "row_no", "department_number", "manufacturer_number",
        "fashion_style_number", "static_skn", "upc", "self_prod_id2", "change_perc",
        "new_retail_price", "new_cost_price", "filled_cols")
    joined = store(_with_lines(rows, line_cols, ["fs_ticketid", "_att"]).drop("_att"), "claims")

    t = F.col("fs_price_change_type_cleaned")
    dept, mfg = F.col("department_number"), F.col("manufacturer_number")
    # concat gives null when a part is null, so such products are not counted.
    ticket_key = F.when(
        t == config.PERM_MARKDOWN, F.concat(F.col("fashion_style_number"), F.lit("_"), dept, F.lit("_"), mfg)
    ).when(t.isin(config.REGULAR, config.CANCEL), F.concat(F.col("self_prod_id2"), F.lit("_"), dept, F.lit("_"), mfg))
    vendor_key = F.when(t == config.PERM_MARKDOWN, F.col("fashion_style_number")).when(
        t.isin(config.REGULAR, config.CANCEL), F.col("self_prod_id2"))
    per_ticket = joined.groupBy("fs_ticketid").agg(
        F.count("row_no").alias("attach_shape"),
        F.array_sort(F.collect_set("change_perc")).alias("_percs"),
        F.count_distinct(ticket_key).alias("fs_count"),
    ).withColumn("attach_perc_list", F.when(F.size("_percs") > 0, F.col("_percs"))).drop("_percs")
    per_vendor = joined.groupBy("fs_ticketid", "department_number", "manufacturer_number").agg(
        F.count_distinct(vendor_key).alias("fs_count_ws"))
    out = _join_vendor(with_ticket_totals(joined, store(per_ticket, "claim_counts")), store(per_vendor, "vendor_counts"))
    return out.withColumn(
        "change_perc2",
        F.coalesce(round_half_even(F.col("change_perc")), round_half_even(F.col("fs_percent_off2"))),
    )


def _with_lines(rows: DataFrame, lines: DataFrame, key: list[str]) -> DataFrame:
    """``rows`` left-joined to ``lines``, with the lines of one workbook dealt over several tasks.

    Each row of a ticket goes to every part, where it meets the lines of that part.
    """
    parts = F.explode(F.sequence(F.lit(0), F.lit(WORKBOOK_PARTS - 1)))
    matched = rows.withColumn("_part", parts).join(
        lines.withColumn("_part", F.pmod("row_no", F.lit(WORKBOOK_PARTS))), [*key, "_part"]).drop("_part")
    empty = rows.join(lines.select(*key).distinct(), key, "left_anti")
    return matched.unionByName(empty, allowMissingColumns=True)


def _join_vendor(rows: DataFrame, per_vendor: DataFrame) -> DataFrame:
    pv = per_vendor.select(
        F.col("fs_ticketid").alias("_t"), F.col("department_number").alias("_d"),
        F.col("manufacturer_number").alias("_m"), "fs_count_ws")
    cond = ((rows["fs_ticketid"] == pv["_t"]) & rows["department_number"].eqNullSafe(pv["_d"])
            & rows["manufacturer_number"].eqNullSafe(pv["_m"]))
    return rows.join(F.broadcast(pv), cond, "left").drop("_t", "_d", "_m")


def claim_probe(cost: bool = False) -> Column:
    """Probe key of a claim row against the truth index (null never matches)."""
    t = F.col("fs_price_change_type_cleaned")
    style, skn = F.col("fashion_style_number"), _text(F.col("static_skn"))
    probe = F.when(t == config.PERM_MARKDOWN, F.concat(F.lit("P|"), style)).when(
        t.isin(config.REGULAR, config.CANCEL),
        F.when(style.isNull(), F.concat(F.lit("X|"), skn)).otherwise(F.concat(F.lit("F|"), style, F.lit("|"), skn)))
    if cost:
        probe = F.when(F.col("fs_cost_updates_req_flag"), probe)
    return probe


def _with_probe(rows: DataFrame) -> DataFrame:
    """Claim rows with the columns that truth is joined on: ``_dept``, ``_mfg`` and ``_probe``.

    A row that can match nothing gets its row number as probe, which no truth line answers to;
    with null, all such rows of a vendor would meet in one task.
    """
    return rows.withColumns({
        "_dept": F.col("department_number").try_cast("bigint"), "_mfg": F.col("manufacturer_number").try_cast("bigint"),
        "_probe": F.coalesce(claim_probe(), F.col("row_no").cast("string"))})


def truth_probes(style: Column, skn: Column) -> Column:
    """All probe keys a truth line answers to (style and skn as text, null skn 'nan')."""
    s, k = _text(style), _text(skn)
    return F.array_distinct(F.array(
        F.concat(F.lit("P|"), s),
        F.concat(F.lit("F|"), s, F.lit("|"), k),
        F.concat(F.lit("X|"), k),
        F.concat(F.lit("X|"), s),
    ))


def match_price(claims: DataFrame, price: DataFrame) -> DataFrame:
    """Claim rows left-joined to price truth: one row per matching pair, unmatched once."""
    joined = _price_pairs(_with_probe(claims), price).drop("_probe")
    per_ticket = joined.groupBy("fs_ticketid").agg(
        F.max(F.coalesce(F.col("sql_shape"), F.lit(0))).alias("sql_shape_orig"))
    return with_ticket_totals(joined, per_ticket).withColumn(
        "sql_exists", F.col("sql_shape_orig") > 0)


def _price_pairs(probes: DataFrame, price: DataFrame) -> DataFrame:
    truth = price.select(
        F.col("sql_ticketid").alias("fs_ticketid"), "fs_uk",
        F.col("department_number").alias("_dept"), F.col("manufacturer_number").alias("_mfg"),
        F.explode(truth_probes(F.col("fashion_style_number"), F.col("skn_no"))).alias("_probe"),
        *[F.col(c).alias(f"sql_{c}") for c in price.columns if c not in ("sql_ticketid", "fs_uk")
          and not c.startswith("sql_")],
        *[c for c in price.columns if c.startswith("sql_") and c != "sql_ticketid"],
    ).where(F.col("fs_ticketid").isNotNull())
    joined = probes.join(truth, ["fs_ticketid", "fs_uk", "_dept", "_mfg", "_probe"], "left")
    return joined.withColumn("sql_not_missing", F.col("sql_worksheet_no").isNotNull())


def match_cost(rows: DataFrame, cost: DataFrame) -> DataFrame:
    """Rows left-joined to cost truth (only for tickets needing cost updates)."""
    joined = _cost_pairs(_with_probe(rows), cost).drop("_probe")
    per_ticket = joined.groupBy("fs_ticketid").agg(
        F.max(F.coalesce(F.col("cs_sql_shape"), F.lit(0))).alias("cs_sql_shape_orig"))
    return with_ticket_totals(joined, per_ticket).withColumn(
        "cs_sql_exists", F.col("cs_sql_shape_orig") > 0)


def _cost_pairs(probes: DataFrame, cost: DataFrame) -> DataFrame:
    """Probed rows with their cost truth. It is joined on the same columns as price truth, so rows
    that come from that join stay where they are."""
    truth = cost.select(
        F.col("cs_sql_ticketid").alias("_t"), F.col("fs_uk").alias("_u"), F.col("cs_dept_no").alias("_d"), F.col("cs_mfg_no").alias("_m"),
        F.explode(truth_probes(F.col("cs_fashion_style_no"), F.col("cs_item_id"))).alias("_p"),
        *[F.col(c) for c in cost.columns if c not in ("cs_sql_ticketid", "fs_uk")],
    ).where(F.col("_t").isNotNull())
    same = [F.col(a) == F.col(b) for a, b in
            [("fs_ticketid", "_t"), ("fs_uk", "_u"), ("_dept", "_d"), ("_mfg", "_m"), ("_probe", "_p")]]
    joined = probes.join(truth, [*same, F.col("fs_cost_updates_req_flag")], "left").drop("_t", "_u", "_d", "_m", "_p")
    return joined.withColumn("cs_sql_not_missing", F.col("cost_change").isNotNull())


def line_audit(claims: DataFrame, price: DataFrame, cost: DataFrame, store: Store = _unstored) -> DataFrame:
    """Every claim line with its price matches and, for each, its cost matches.

    The cost join multiplies price rows without dropping any, so the per-ticket largest
    price and cost truth shapes and the row count all come from one grouped aggregate over the
    joined rows. ``store`` keeps these rows, so they are joined once.
    """
    pairs = _cost_pairs(_price_pairs(_with_probe(claims), price), cost).drop("_dept", "_mfg", "_probe")
    full = store(pairs, "line_audit")
    per_ticket = full.groupBy("fs_ticketid").agg(
        F.max(F.coalesce(F.col("sql_shape"), F.lit(0))).alias("sql_shape_orig"),
        F.max(F.coalesce(F.col("cs_sql_shape"), F.lit(0))).alias("cs_sql_shape_orig"),
        F.count(F.lit(1)).alias("ticket_shape"),
    )
    return with_ticket_totals(full, store(per_ticket, "truth_shapes")).withColumn(
        "sql_exists", F.col("sql_shape_orig") > 0).withColumn("cs_sql_exists", F.col("cs_sql_shape_orig") > 0)
