"""Older matching rules and per-ticket metrics, kept for comparison with the current audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimcheck import config
from claimcheck.functions.numbers import round_half_even
from claimcheck.functions.text import strip_ws
from claimcheck.operators.matching import truth_probes


def _contains_probe() -> Column:
    """Probe of the containment rule regardless of type: full key, or skn alone without style."""
    style, skn = F.col("fashion_style_number"), F.coalesce(F.col("static_skn"), F.lit("nan"))
    return F.when(style.isNull(), F.concat(F.lit("X|"), skn)).otherwise(F.concat(F.lit("F|"), style, F.lit("|"), skn))


def join_contains_price(lines: DataFrame, price: DataFrame) -> DataFrame:
    """Lines matched to truth of the same ticket and vendor whose key contains the line's key;
    price_match compares the new prices as 32-bit floats."""
    truth = price.where(F.col("sql_ticketid").isNotNull()).select(
        F.col("sql_ticketid").alias("ticket_id"),
        F.col("department_number").alias("_d"), F.col("manufacturer_number").alias("_m"),
        F.explode(truth_probes(F.col("fashion_style_number"), F.col("skn_no"))).alias("_probe"),
        "worksheet_no", "sql_self_prod_id2", "new_ticket_dol",
    ).where(~F.col("_probe").startswith("P|"))
    probes = lines.select(
        "source_file", "sheet_no", "row_no", "ticket_id", "new_retail_price",
        F.col("department_number").try_cast("bigint").alias("_d"),
        F.col("manufacturer_number").try_cast("bigint").alias("_m"),
        _contains_probe().alias("_probe"))
    joined = probes.join(truth, ["ticket_id", "_d", "_m", "_probe"], "left")
    equal = F.col("new_retail_price").cast("float") == F.col("new_ticket_dol").cast("float")
    return joined.select(
        "source_file", "sheet_no", "row_no", "ticket_id", "worksheet_no", "sql_self_prod_id2",
        "new_retail_price", "new_ticket_dol", F.coalesce(equal, F.lit(False)).alias("price_match"))


def clean_key(dept: Column, mfg: Column, style: Column) -> Column:
    """Upper-cased 'dept_mfg_style' of trimmed texts, null written 'nan'."""
    def part(c: Column) -> Column:
        return F.coalesce(strip_ws(c.cast("string")), F.lit("nan"))
    return F.upper(F.concat_ws("_", part(dept), part(mfg), part(style)))


def join_clean_key(lines: DataFrame, price: DataFrame) -> DataFrame:
    """Lines matched to truth of the same ticket through the normalised text key."""
    truth = price.where(F.col("sql_ticketid").isNotNull()).select(
        F.col("sql_ticketid").alias("ticket_id"),
        clean_key(F.col("department_number"), F.col("manufacturer_number"), F.col("fashion_style_number")).alias(
            "clean_key"),
        "worksheet_no")
    keyed = lines.select("source_file", "sheet_no", "row_no", "ticket_id", clean_key(
        F.col("department_number"), F.col("manufacturer_number"), F.col("fashion_style_number")).alias("clean_key"))
    return keyed.join(truth, ["ticket_id", "clean_key"], "left").select(
        "source_file", "sheet_no", "row_no", "ticket_id", "clean_key", "worksheet_no",
        F.col("worksheet_no").isNotNull().alias("matched"))


def ticket_sql_metrics(price: DataFrame, attrs: DataFrame) -> DataFrame:
    """Per ticket of the truth: lines, styles, latest date, status and price-type verdicts, agents."""
    status = F.upper(strip_ws(F.col("status")))
    agent = F.element_at(F.split(F.col("special_instructions"), " "), -1)
    per = price.where(F.col("sql_ticketid").isNotNull()).groupBy("sql_ticketid").agg(
        F.count(F.lit(1)).alias("sql_shape"),
        F.count_distinct("fashion_style_number").alias("styles"),
        F.max("effective_date").alias("max_effective_date"),
        (F.sum(F.coalesce(status.isin(config.BAD_WORKSHEET_STATUSES), F.lit(False)).cast("int")) == 0).alias(
            "ws_status_ok"),
        F.array_sort(F.collect_set("price_type_code")).alias("_types"),
        F.array_join(F.array_sort(F.collect_set(agent)), ", ").alias("agent_names"),
    )
    joined = per.join(attrs.select(F.col("fs_ticketid").alias("sql_ticketid"), "fs_markdown_code"),
                      "sql_ticketid", "left")
    code = F.col("fs_markdown_code")
    types = F.col("_types")
    ok = F.when(code.isin(22, 23, 24), types == F.array(F.lit("R"))).when(
        code == 21, types == F.array(F.lit("Z"))).otherwise(F.lit(True))
    return joined.select("sql_ticketid", "sql_shape", "styles", "max_effective_date", "ws_status_ok",
                         ok.alias("price_type_ok"), "agent_names")


def shortest_decimal(col: Column) -> Column:
    """Shortest decimal text of a double, with at least one decimal place ('0.01', '1.0')."""
    return col.cast("string")


def price_diff_top3(price: DataFrame, attrs: DataFrame) -> DataFrame:
    """Penny tickets: the three most frequent truth price differences and the all-penny test."""
    penny = attrs.where(F.col("fs_markdown_code") == config.PENNY_MARKDOWN_CODE).select(
        F.col("fs_ticketid").alias("sql_ticketid"))
    lines = price.join(penny, "sql_ticketid", "left_semi").select(
        "sql_ticketid", round_half_even(F.col("current_ticket_dol") - F.col("new_ticket_dol")).alias("diff"))
    penny_all = lines.groupBy("sql_ticketid").agg(
        F.min(F.coalesce(F.col("diff") == F.lit(config.PENNY), F.lit(False)).cast("int")).alias("_all"))
    counts = lines.where(F.col("diff").isNotNull()).groupBy("sql_ticketid", "diff").agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.withColumn("rk", F.row_number().over(
        Window.partitionBy("sql_ticketid").orderBy(F.col("n").desc(), F.col("diff").asc()))).where(F.col("rk") <= 3)
    top = ranked.groupBy("sql_ticketid").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("rk", "diff", "n"))),
        lambda x: F.concat(shortest_decimal(x["diff"]), F.lit(": "), x["n"].cast("string"))), ", ").alias("_items"))
    return penny_all.join(top, "sql_ticketid", "left").select(
        "sql_ticketid",
        F.concat(F.lit("Top 3 Price Diffs -> "), F.coalesce("_items", F.lit(""))).alias("top_text"),
        (F.col("_all") == 1).alias("all_penny"))


def perc_match_counts(price_matches: DataFrame) -> DataFrame:
    """Perm markdown tickets: lines whose claimed percent matches, differs from or lacks truth."""
    rows = price_matches.where(F.col("fs_price_change_type_cleaned") == config.PERM_MARKDOWN)
    claim, truth = F.col("change_perc"), F.col("sql_change_pct2")
    equal = F.coalesce(claim == truth, F.lit(False))
    return rows.groupBy("fs_ticketid").agg(
        F.sum(equal.cast("bigint")).alias("perc_match_ct"),
        F.sum((~equal).cast("bigint")).alias("perc_mismatch_ct"),
        F.sum(truth.isNotNull().cast("bigint")).alias("style_ct_match"),
        F.sum(truth.isNull().cast("bigint")).alias("style_ct_missing"),
        (F.sum((truth.isNotNull() & ~equal).cast("int")) == 0).alias("perc_match_flag"),
    )


def ticket_pct_fallback(claims: DataFrame) -> DataFrame:
    """Claimed percent per line, taken from the ticket when none of its lines has one."""
    rows = claims.where(F.col("row_no").isNotNull())
    has_pct = rows.groupBy("fs_ticketid").agg((F.count("change_perc") > 0).alias("_has"))
    joined = rows.join(has_pct, "fs_ticketid")
    return joined.select(
        "fs_uk", "source_file", "sheet_no", "row_no", "fs_ticketid",
        F.when(F.col("_has"), F.col("change_perc")).otherwise(F.col("fs_percent_off2")).alias("pct_effective"),
        (~F.col("_has")).alias("filled_from_ticket"))


VALUE_LISTS = [
    ("price_type_list", lambda: F.col("sql_price_type_code")),
    ("reason_list", lambda: F.col("sql_req_reason_no").cast("string")),
    ("effective_date_list", lambda: F.date_format("sql_effective_date", "yyyy-MM-dd")),
    ("status_list", lambda: F.col("sql_status")),
    ("cs_active_date_list", lambda: F.date_format("cs_active_date", "yyyy-MM-dd")),
    ("cs_status_list", lambda: F.col("cs_status")),
]


def audit_value_lists(audit_rows: DataFrame, audited: DataFrame) -> DataFrame:
    """Readable truth value lists per audited ticket.

    Values are split at commas and newlines, trimmed, made distinct per (ticket, list)
    before any list is built, so a ticket with many lines never gathers them in one task.
    """
    rows = audit_rows.join(audited.select("fs_ticketid"), "fs_ticketid", "left_semi")
    pieces = rows.select("fs_ticketid", F.explode(F.array(*[
        F.struct(F.lit(name).alias("list"), expr().alias("v")) for name, expr in VALUE_LISTS])).alias("x")).select(
        "fs_ticketid", "x.list", F.explode(F.split("x.v", "[,\n]")).alias("piece")).select(
        "fs_ticketid", "list", strip_ws(F.col("piece")).alias("piece")).where(F.col("piece") != "").distinct()
    lists = pieces.groupBy("fs_ticketid").agg(*[
        F.array_join(F.array_sort(F.collect_list(F.when(F.col("list") == name, F.col("piece")))), ", ").alias(name)
        for name, _ in VALUE_LISTS])
    tickets = audited.select("fs_ticketid")
    return tickets.join(lists, "fs_ticketid", "left").select(
        "fs_ticketid", *[F.coalesce(F.col(name), F.lit("")).alias(name) for name, _ in VALUE_LISTS])
