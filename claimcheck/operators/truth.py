"""Warehouse truth: price worksheets and cost changes within the look-back, tied to tickets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimcheck.functions.numbers import round_half_even, scale_pct
from claimcheck.functions.text import strip_ws
from claimcheck.functions.times import utc
from claimcheck.operators.tickets import LATEST_TICKETS_SQL, TICKET_PROJECTION_SQL, with_ticket_totals


def _nan_text(col: Column) -> Column:
    return F.coalesce(col.cast("string"), F.lit("nan"))


def product_text(style: Column, dept: Column, mfg: Column) -> Column:
    """'style_dept_mfg' with null parts written 'nan' (the distinct-product key of truth)."""
    return F.concat_ws("_", _nan_text(style), _nan_text(dept), _nan_text(mfg))


def since_start(since: dt.date) -> Column:
    """Timestamp literal of the first moment of ``since`` (UTC), so the filter reaches the scan."""
    return utc(since)


def price_truth(worksheets: DataFrame, lines: DataFrame, ws_set: DataFrame, bridge: DataFrame,
                since: dt.date) -> DataFrame:
    """Price worksheet lines inserted on or after ``since`` whose worksheet a ticket claims,
    paired with every ticket row listing the worksheet, with per-ticket counts."""
    claimed = ws_set.where(F.col("kind") == "pcw").select("worksheet_no")
    headers = worksheets.where(F.col("insert_ts") >= since_start(since)).join(
        claimed, "worksheet_no", "left_semi")
    truth = headers.join(lines, "worksheet_no").select(
        "worksheet_no",
        F.col("dept_no").alias("department_number"),
        F.col("mfg_no").alias("manufacturer_number"),
        F.col("fashion_style_no").alias("fashion_style_number"),
        "skn_no", "effective_date", "req_reason_no", "price_type_code", "status",
        "special_instructions", "change_pct", "current_ticket_dol", "new_ticket_dol", "original_tkt_dol",
        "insert_ts",
    )
    paired = truth.join(
        bridge.select(F.col("fs_ticketid").alias("sql_ticketid"), "fs_uk", F.col("worksheet").alias("_ws")),
        F.col("worksheet_no").cast("string") == F.col("_ws"), "left").drop("_ws")
    per_ticket = paired.where(F.col("sql_ticketid").isNotNull()).groupBy("sql_ticketid").agg(
        F.count(F.lit(1)).alias("sql_shape"),
        F.count_distinct(product_text(F.col("fashion_style_number"), F.col("department_number"),
                                      F.col("manufacturer_number"))).alias("sql_fhs_count"),
    )
    per_vendor = paired.where(F.col("sql_ticketid").isNotNull()).groupBy(
        "sql_ticketid", "department_number", "manufacturer_number").agg(
        F.count_distinct("fashion_style_number").alias("sql_fhs_ws_count"))
    out = with_ticket_totals(paired, per_ticket, "sql_ticketid").join(
        F.broadcast(per_vendor),
        (paired["sql_ticketid"] == per_vendor["sql_ticketid"])
        & paired["department_number"].eqNullSafe(per_vendor["department_number"])
        & paired["manufacturer_number"].eqNullSafe(per_vendor["manufacturer_number"]),
        "left",
    ).select(paired["*"], "sql_shape", "sql_fhs_count", "sql_fhs_ws_count")
    return out.select(
        "sql_ticketid", "fs_uk", "worksheet_no", "department_number", "manufacturer_number",
        "fashion_style_number", "skn_no", "effective_date", "req_reason_no", "price_type_code", "status",
        "special_instructions", "change_pct",
        round_half_even(scale_pct(F.col("change_pct"))).alias("change_pct2"),
        "current_ticket_dol", "new_ticket_dol", "original_tkt_dol",
        F.concat(F.lit("_"), _nan_text(F.col("fashion_style_number")), F.lit("_"),
                 _nan_text(F.col("skn_no")), F.lit("_")).alias("sql_self_prod_id2"),
        "sql_shape", "sql_fhs_count", "sql_fhs_ws_count", "insert_ts",
    )


def style_items(price_truth: DataFrame, items: DataFrame) -> DataFrame:
    """Price truth lines without an item number, joined to every item of their style, department and vendor."""
    vendor = ["fashion_style_number", "department_number", "manufacturer_number"]
    return price_truth.where(F.col("skn_no").isNull()).join(items.select(*vendor, "static_skn", "item_id", "upc"), vendor, "left").select(
        "sql_ticketid", "fs_uk", "worksheet_no", "department_number", "manufacturer_number", "fashion_style_number", "static_skn",
        "item_id", "upc", "effective_date", "req_reason_no", "change_pct2", "current_ticket_dol", "new_ticket_dol", "original_tkt_dol")


def cost_truth(changes: DataFrame, lines: DataFrame, items: DataFrame, ws_set: DataFrame,
               bridge: DataFrame, since: dt.date) -> DataFrame:
    """Cost change lines created on or after ``since`` whose cost change a ticket claims,
    expanded to the item master's items of the style and paired with ticket rows."""
    claimed = ws_set.where(F.col("kind") == "cs").select(F.col("worksheet_no").alias("cost_change"))
    headers = changes.where(F.col("create_date") >= F.lit(since)).join(claimed, "cost_change", "left_semi")
    base = lines.join(headers.select("cost_change", "active_date", "create_date", "status"), "cost_change")
    item = items.select(
        F.col("fashion_style_number").alias("fashion_style_no"),
        F.col("department_number").alias("dept_no"),
        F.col("manufacturer_number").alias("mfg_no"),
        F.col("item_id").alias("cs_item_id"),
        F.col("static_skn").alias("cs_static_skn"),
        F.col("upc").alias("cs_upc"),
    )
    expanded = base.join(item, ["fashion_style_no", "dept_no", "mfg_no"], "left")
    paired = expanded.join(
        bridge.select(F.col("fs_ticketid").alias("cs_sql_ticketid"), "fs_uk", F.col("worksheet").alias("_ws")),
        F.col("cost_change").cast("string") == F.col("_ws"), "left").drop("_ws")
    per_ticket = paired.where(F.col("cs_sql_ticketid").isNotNull()).groupBy("cs_sql_ticketid").agg(
        F.count(F.lit(1)).alias("cs_sql_shape"),
        F.count_distinct(product_text(F.col("fashion_style_no"), F.col("dept_no"), F.col("mfg_no"))).alias(
            "cs_sql_fhs_count"),
    )
    out = with_ticket_totals(paired, per_ticket, "cs_sql_ticketid")
    return out.select(
        "cs_sql_ticketid", "fs_uk", "cost_change",
        F.col("dept_no").alias("cs_dept_no"),
        F.col("mfg_no").alias("cs_mfg_no"),
        F.col("fashion_style_no").alias("cs_fashion_style_no"),
        "cs_item_id", "cs_static_skn", "cs_upc",
        F.col("cost_at_req").alias("cs_cost_at_req"),
        F.col("cost_amount_dol2").alias("cs_cost_amount_dol2"),
        F.col("active_date").alias("cs_active_date"),
        F.col("create_date").alias("cs_create_date"),
        F.upper(strip_ws(F.col("status"))).alias("cs_status"),
        F.concat(F.lit("_"), _nan_text(F.col("fashion_style_no")), F.lit("_"),
                 _nan_text(F.col("cs_item_id")), F.lit("_")).alias("cs_self_prod_id2"),
        "cs_sql_shape", "cs_sql_fhs_count",
    )



def truth_unique_lists(truth: DataFrame) -> DataFrame:
    """Per ticket: the distinct truth values, sorted, with null as first element when present."""
    def lst(col: str, typ: str) -> Column:
        values = F.array_sort(F.collect_set(col))
        has_null = F.max(F.col(col).isNull().cast("int")) == 1
        return F.when(has_null, F.concat(F.array(F.lit(None).cast(typ)), values)).otherwise(values)

    return truth.where(F.col("sql_ticketid").isNotNull()).groupBy("sql_ticketid").agg(
        lst("status", "string").alias("statuses"),
        lst("price_type_code", "string").alias("price_types"),
        lst("special_instructions", "string").alias("instructions"),
        lst("req_reason_no", "bigint").alias("reasons"),
        lst("change_pct2", "double").alias("percents"),
    )


def instruction_parts(truth: DataFrame) -> DataFrame:
    """Per ticket: distinct brand (first word) and agent (last word) of the instructions."""
    words = F.split(F.col("special_instructions"), " ")
    parts = truth.where(F.col("sql_ticketid").isNotNull()).select(
        "sql_ticketid",
        strip_ws(F.element_at(words, 1)).alias("brand"),
        strip_ws(F.element_at(words, -1)).alias("agent"),
    )

    def joined(col: str) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(F.col(col) != "", F.col(col)))), ", ")

    return parts.groupBy("sql_ticketid").agg(joined("brand").alias("brand_list"), joined("agent").alias("agent_list"))


def _sql_trim(text: str) -> str:
    return f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"


# Price truth of the default run (tickets created after 2026-01-01, as_of 2027-01-01, so
# worksheets inserted from 2026-11-02 on), paired with the ticket rows listing them.
PRICE_TRUTH_LINES_SQL = f"""
with proj as ({TICKET_PROJECTION_SQL}),
latest as ({LATEST_TICKETS_SQL}),
wsset as (select distinct cast(w as bigint) as worksheet_no from proj, unnest(ws_pcw) as t(w)),
bridge as (
  select p.fs_ticketid, p.fs_uk, {_sql_trim('piece')} as worksheet
  from proj p join latest l on l.id = p.fs_ticketid,
       unnest(string_split(list_filter(l.custom_fields, lambda f: f.name = 'pcw_worksheet_details')[1].value, chr(10))) as t(piece)
  where length({_sql_trim('piece')}) > 3),
truth as (
  select h.worksheet_no, l.dept_no, l.mfg_no, l.fashion_style_no, l.skn_no, h.effective_date, h.req_reason_no,
    h.price_type_code, h.status, h.special_instructions, l.change_pct, l.current_ticket_dol, l.new_ticket_dol,
    l.original_tkt_dol
  from price_worksheets h join price_worksheet_lines l on l.worksheet_no = h.worksheet_no
  where h.insert_ts >= timestamptz '2026-11-02 00:00:00+00' and h.worksheet_no in (select worksheet_no from wsset)),
paired as (
  select b.fs_ticketid as sql_ticketid, b.fs_uk, t.*
  from truth t left join bridge b on cast(t.worksheet_no as varchar) = b.worksheet),
per_ticket as (
  select sql_ticketid, count(*) as sql_shape,
    count(distinct fashion_style_no || '_' || dept_no || '_' || mfg_no) as sql_fhs_count
  from paired where sql_ticketid is not null group by 1),
per_vendor as (
  select sql_ticketid, dept_no, mfg_no, count(distinct fashion_style_no) as sql_fhs_ws_count
  from paired where sql_ticketid is not null group by all)
select p.sql_ticketid, p.fs_uk, p.worksheet_no, p.dept_no as department_number, p.mfg_no as manufacturer_number,
  p.fashion_style_no as fashion_style_number, p.skn_no, p.effective_date, p.req_reason_no, p.price_type_code,
  p.status, p.special_instructions, p.change_pct,
  round_even((case when abs(p.change_pct) >= 1 then p.change_pct / 100 else p.change_pct end) * 100, 0) / 100
    as change_pct2,
  p.current_ticket_dol, p.new_ticket_dol, p.original_tkt_dol,
  '_' || coalesce(cast(p.fashion_style_no as varchar), 'nan') || '_' || coalesce(cast(p.skn_no as varchar), 'nan') || '_'
    as sql_self_prod_id2,
  t.sql_shape, t.sql_fhs_count, v.sql_fhs_ws_count
from paired p
left join per_ticket t on t.sql_ticketid = p.sql_ticketid
left join per_vendor v on v.sql_ticketid = p.sql_ticketid and v.dept_no = p.dept_no and v.mfg_no = p.mfg_no
"""


# Cost truth of the default run (cost changes created from 2026-11-02 on), expanded to the
# items of each style and paired with the ticket rows listing them.
COST_TRUTH_LINES_SQL = f"""
with proj as ({TICKET_PROJECTION_SQL}),
latest as ({LATEST_TICKETS_SQL}),
csset as (select distinct cast(w as bigint) as cost_change from proj, unnest(ws_cs) as t(w)),
bridge as (
  select p.fs_ticketid, p.fs_uk, {_sql_trim('piece')} as worksheet
  from proj p join latest l on l.id = p.fs_ticketid,
       unnest(string_split(list_filter(l.custom_fields, lambda f: f.name = 'pcw_worksheet_details')[1].value, chr(10))) as t(piece)
  where length({_sql_trim('piece')}) > 3),
truth as (
  select l.cost_change, l.dept_no, l.mfg_no, l.fashion_style_no, i.item_id, i.static_skn, i.upc, l.cost_at_req,
    l.cost_amount_dol2, h.active_date, h.create_date, upper({_sql_trim('h.status')}) as cs_status
  from cost_change_lines l
  join cost_changes h on h.cost_change = l.cost_change
  left join item_master i on i.fashion_style_number = l.fashion_style_no and i.department_number = l.dept_no
    and i.manufacturer_number = l.mfg_no
  where h.create_date >= date '2026-11-02' and l.cost_change in (select cost_change from csset)),
paired as (
  select b.fs_ticketid as cs_sql_ticketid, b.fs_uk, t.*
  from truth t left join bridge b on cast(t.cost_change as varchar) = b.worksheet),
per_ticket as (
  select cs_sql_ticketid, count(*) as cs_sql_shape,
    count(distinct fashion_style_no || '_' || dept_no || '_' || mfg_no) as cs_sql_fhs_count
  from paired where cs_sql_ticketid is not null group by 1)
select p.cs_sql_ticketid, p.fs_uk, p.cost_change, p.dept_no as cs_dept_no, p.mfg_no as cs_mfg_no,
  p.fashion_style_no as cs_fashion_style_no, p.item_id as cs_item_id, p.static_skn as cs_static_skn, p.upc as cs_upc,
  p.cost_at_req as cs_cost_at_req, p.cost_amount_dol2 as cs_cost_amount_dol2, p.active_date as cs_active_date,
  p.create_date as cs_create_date, p.cs_status,
  '_' || coalesce(cast(p.fashion_style_no as varchar), 'nan') || '_' || coalesce(cast(p.item_id as varchar), 'nan') || '_'
    as cs_self_prod_id2,
  t.cs_sql_shape, t.cs_sql_fhs_count
from paired p left join per_ticket t on t.cs_sql_ticketid = p.cs_sql_ticketid
"""
