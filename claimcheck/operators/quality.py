"""Data-quality views of tickets and warehouse truth: stale, missing, reused and replicated."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcheck.operators.truth import since_start


def truth_duplicates(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows (nulls equal), repeated rows and rows that repeat."""
    out = None
    for name, df in tables.items():
        grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        stats = grouped.agg(
            F.sum("_n").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.sum((F.col("_n") > 1).cast("bigint")).alias("repeated_keys"),
        ).select(
            F.lit(name).alias("table_name"),
            F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
            F.col("distinct_rows").cast("bigint"),
            (F.coalesce("row_count", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("repeated"),
            F.coalesce("repeated_keys", F.lit(0)).cast("bigint").alias("repeated_keys"),
        )
        out = stats if out is None else out.unionByName(stats)
    return out


def stale_truth_worksheets(ws_set: DataFrame, projection: DataFrame, worksheets: DataFrame,
                           changes: DataFrame, since: dt.date) -> DataFrame:
    """Claimed numbers not found inside the look-back: 'stale' (older) or 'absent'."""
    pcw = ws_set.where(F.col("kind") == "pcw").join(
        worksheets.select("worksheet_no", F.col("insert_ts").alias("_ts")), "worksheet_no", "left"
    ).select("worksheet_no", "kind", (F.col("_ts") >= since_start(since)).alias("_inside"),
             F.col("_ts").isNotNull().alias("_exists"))
    cs = ws_set.where(F.col("kind") == "cs").join(
        changes.select(F.col("cost_change").alias("worksheet_no"), F.col("create_date").alias("_d")),
        "worksheet_no", "left",
    ).select("worksheet_no", "kind", (F.col("_d") >= F.lit(since)).alias("_inside"),
             F.col("_d").isNotNull().alias("_exists"))
    state = pcw.unionByName(cs).groupBy("worksheet_no", "kind").agg(
        F.max(F.coalesce("_inside", F.lit(False)).cast("int")).alias("_inside"),
        F.max(F.col("_exists").cast("int")).alias("_exists"),
    ).where(F.col("_inside") == 0)
    claims = projection.select("fs_ticketid", F.explode("ws_pcw").alias("w"), F.lit("pcw").alias("kind")).unionByName(
        projection.select("fs_ticketid", F.explode("ws_cs").alias("w"), F.lit("cs").alias("kind")))
    counts = claims.select("fs_ticketid", "kind", F.col("w").try_cast("bigint").alias("worksheet_no")).groupBy(
        "worksheet_no", "kind").agg(F.count_distinct("fs_ticketid").alias("tickets"))
    return state.join(counts, ["worksheet_no", "kind"], "left").select(
        "worksheet_no", "kind",
        F.when(F.col("_exists") == 1, F.lit("stale")).otherwise(F.lit("absent")).alias("state"),
        F.coalesce("tickets", F.lit(0)).alias("tickets"))


def ticket_worksheet_reconcile(projection: DataFrame, price: DataFrame, cost: DataFrame) -> DataFrame:
    """Per ticket row: claimed worksheets (in order, with repeats) that found no truth."""
    pcw_found = price.where(F.col("fs_uk").isNotNull()).groupBy("fs_uk").agg(
        F.collect_set("worksheet_no").alias("_pf"))
    cs_found = cost.where(F.col("fs_uk").isNotNull()).groupBy("fs_uk").agg(
        F.collect_set("cost_change").alias("_cf"))
    empty = F.array().cast("array<bigint>")
    rows = projection.join(pcw_found, "fs_uk", "left").join(cs_found, "fs_uk", "left")
    out = rows.select(
        "fs_uk", "fs_ticketid",
        F.filter("ws_pcw", lambda w: ~F.array_contains(F.coalesce(F.col("_pf"), empty), w.try_cast("bigint"))
                 ).alias("pcw_unmatched"),
        F.filter("ws_cs", lambda w: ~F.array_contains(F.coalesce(F.col("_cf"), empty), w.try_cast("bigint"))
                 ).alias("cs_unmatched"),
    )
    return out.withColumn("matched_all", (F.size("pcw_unmatched") == 0) & (F.size("cs_unmatched") == 0))


def ticket_worksheets(projection: DataFrame) -> DataFrame:
    """Distinct (ticket, worksheet number) pairs of ws_all."""
    return projection.select(
        "fs_ticketid", F.explode("ws_all").alias("w")).select(
        "fs_ticketid", F.col("w").try_cast("bigint").alias("worksheet_no")).where(
        F.col("worksheet_no").isNotNull()).distinct()


def worksheet_reuse(projection: DataFrame) -> DataFrame:
    """Worksheet numbers listed by two or more distinct tickets."""
    pairs = ticket_worksheets(projection)
    return pairs.groupBy("worksheet_no").agg(
        F.count(F.lit(1)).alias("tickets"), F.array_sort(F.collect_list("fs_ticketid")).alias("ticket_ids")
    ).where(F.col("tickets") >= 2)


def shared_worksheet_groups(projection: DataFrame, stage=lambda df: df) -> DataFrame:
    """Connected components of tickets linked by shared worksheet numbers.

    Min-label propagation over the ticket-worksheet graph with pointer jumping: every
    round each worksheet takes the smallest label of its tickets, each ticket the smallest
    label of its worksheets, and then the label of its label (a ticket of the same
    component), which halves label chains so long components settle in few rounds.
    Labels only decrease and always name a ticket of the same component, so the loop
    ends, and at its fixed point every ticket holds its component's smallest id, however
    many rounds that takes. ``stage`` materialises each round to keep the plan short.
    """
    pairs = stage(ticket_worksheets(projection))
    labels = stage(pairs.select("fs_ticketid").distinct().withColumn("label", F.col("fs_ticketid")))
    while True:
        ws_label = pairs.join(labels, "fs_ticketid").groupBy("worksheet_no").agg(F.min("label").alias("wl"))
        spread = pairs.join(ws_label, "worksheet_no").groupBy("fs_ticketid").agg(F.min("wl").alias("label"))
        hop = spread.select(F.col("fs_ticketid").alias("_via"), F.col("label").alias("_hop"))
        jumped = spread.join(hop, spread["label"] == hop["_via"], "left").select(
            "fs_ticketid", F.least(F.col("label"), F.coalesce(F.col("_hop"), F.col("label"))).alias("label"))
        new = stage(jumped)
        changed = new.join(labels.withColumnRenamed("label", "old"), "fs_ticketid").where(
            F.col("label") != F.col("old"))
        labels = new
        if changed.isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").where(F.col("group_size") >= 2).select(
        F.col("fs_ticketid").alias("ticket_id"), F.col("label").alias("group_id"), "group_size")


def truth_latency(projection: DataFrame, latest: DataFrame, worksheets: DataFrame) -> DataFrame:
    """Hours between a ticket's creation and the first insert of its claimed price worksheets."""
    claimed = projection.select("fs_ticketid", F.explode("ws_pcw").alias("w")).select(
        "fs_ticketid", F.col("w").try_cast("bigint").alias("worksheet_no")).where(
        F.col("worksheet_no").isNotNull()).distinct()
    found = claimed.join(worksheets.select("worksheet_no", "insert_ts"), "worksheet_no", "left")
    per_ticket = found.groupBy("fs_ticketid").agg(
        F.min("insert_ts").alias("first_insert_ts"),
        F.count_distinct(F.when(F.col("insert_ts").isNotNull(), F.col("worksheet_no"))).alias("found"),
        F.count_distinct("worksheet_no").alias("claimed"),
    ).where(F.col("found") > 0)
    created = latest.select(F.col("id").alias("fs_ticketid"), "created_at")
    return per_ticket.join(created, "fs_ticketid", "left").select(
        F.col("fs_ticketid").alias("ticket_id"), "created_at", "first_insert_ts",
        ((F.unix_micros("first_insert_ts") - F.unix_micros("created_at")) / F.lit(3.6e9)).alias("latency_hours"),
        "found", "claimed")


# DuckDB statement of truth_duplicates, used as an independent check.
REPLICATED_TRUTH_ROWS_SQL = """
select 'price_worksheet_lines' as table_name, sum(n)::bigint as row_count, count(*)::bigint as distinct_rows,
       (sum(n) - count(*))::bigint as repeated, count(*) filter (where n > 1)::bigint as repeated_keys
from (select count(*) as n from price_worksheet_lines
      group by worksheet_no, dept_no, mfg_no, class_no, fashion_style_no, skn_no, change_pct, current_ticket_dol,
               new_ticket_dol, original_tkt_dol)
union all
select 'cost_change_lines', sum(n)::bigint, count(*)::bigint, (sum(n) - count(*))::bigint,
       count(*) filter (where n > 1)::bigint
from (select count(*) as n from cost_change_lines
      group by cost_change, dept_no, mfg_no, class_no, fashion_style_no, cost_at_req, cost_amount_dol2,
               po_update_ind, sync_id)
"""
