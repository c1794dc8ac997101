"""Verdicts: gated ticket flags, pass/fail per check, reasons, summaries and exceptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimcheck import config
from claimcheck.operators.checks import excluded, failing_check_names, ticket_flag
from claimcheck.operators.headers import CLAIM_LINES_SQL, HEADER_ROWS_SQL
from claimcheck.operators.tickets import LATEST_TICKETS_SQL, TICKET_ROWS_SQL
from claimcheck.operators.truth import COST_TRUTH_LINES_SQL, PRICE_TRUTH_LINES_SQL

TICKET_ATTRS = ["fs_po_agent", "fs_price_change_type_cleaned", "fs_markdown_code", "fs_cost_updates_req_flag",
                "fs_ticket_ts"]


def ticket_attributes(projection: DataFrame) -> DataFrame:
    """One row per ticket with its ticket-level fields (equal on all of its rows)."""
    return projection.groupBy("fs_ticketid").agg(
        F.min_by(F.struct(*TICKET_ATTRS), F.col("fs_uk")).alias("a")).select("fs_ticketid", "a.*")


def pass_columns() -> list[Column]:
    """pass_<check>: the gated flag is 0; a null flag fails; cost presence passes without cost flag."""
    cols = []
    for name in config.CHECKS:
        gated = F.when(excluded(name), F.lit(0)).otherwise(ticket_flag(name))
        passed = F.coalesce(gated == 0, F.lit(False))
        if name == "cs_dol_missing":
            passed = F.when(~F.coalesce(F.col("fs_cost_updates_req_flag"), F.lit(False)), F.lit(True)).otherwise(passed)
        cols.append(passed.alias(f"pass_{name}"))
    return cols


def full_audit(wide: DataFrame, attrs: DataFrame) -> DataFrame:
    """One verdict row per audited ticket (a price-matched row not lacking its cost match)."""
    base = wide.where(F.col("_eligible") == 1).join(attrs, "fs_ticketid", "left")
    with_pass = base.select("fs_ticketid", *TICKET_ATTRS, *pass_columns())
    passes = [F.col(f"pass_{n}") for n in config.CHECKS]
    matched = sum((p.cast("int") for p in passes), F.lit(0))
    failed_text = F.concat_ws(" | ", *[F.when(~p, F.lit(config.check_label(n))) for n, p in zip(config.CHECKS, passes)])
    passed_text = F.concat_ws(" | ", *[F.when(p, F.lit(config.check_label(n))) for n, p in zip(config.CHECKS, passes)])
    return with_pass.select(
        "fs_ticketid", "fs_po_agent", "fs_price_change_type_cleaned", "fs_markdown_code", "fs_cost_updates_req_flag",
        *passes,
        F.aggregate(F.array(*passes), F.lit(True), lambda acc, x: acc & x).alias("chk_all_flags_match"),
        matched.cast("int").alias("flags_count_matched"),
        (F.lit(len(config.CHECKS)) - matched).cast("int").alias("flags_count_failed"),
        F.when(failed_text == "", F.lit("PASS")).otherwise(failed_text).alias("failed_reasons"),
        F.when(passed_text == "", F.lit("NONE")).otherwise(passed_text).alias("pass_reasons"),
        "fs_ticket_ts",
    )


def one_per_ticket(audit: DataFrame) -> DataFrame:
    """The same rows; the job fails when a ticket has more than one."""
    rows = F.count(F.lit(1)).over(Window.partitionBy("fs_ticketid"))
    return audit.withColumn("_rows", rows).where(
        F.when(F.col("_rows") == 1, F.lit(True)).otherwise(
            F.raise_error(F.lit("the audit holds a ticket more than once")).cast("boolean"))).drop("_rows")


def no_data_tickets(wide: DataFrame, attrs: DataFrame) -> DataFrame:
    """Tickets without price truth, or without cost truth though cost updates are required."""
    base = wide.join(attrs, "fs_ticketid", "left")
    no_price = F.col("sql_shape_orig") == 0
    no_cost = F.coalesce(F.col("fs_cost_updates_req_flag"), F.lit(False)) & (F.col("cs_sql_shape_orig") == 0)
    return base.where(no_price | no_cost).select(
        "fs_ticketid", "fs_po_agent", "fs_price_change_type_cleaned", "fs_markdown_code", "fs_cost_updates_req_flag",
        no_price.alias("no_price_truth"), no_cost.alias("no_cost_truth"),
        F.lit(True).alias("chk_all_flags_match"), "fs_ticket_ts",
    )


def failing_lines(checked: DataFrame, gated: DataFrame) -> DataFrame:
    """Line-audit rows failing a check that is raised (flag 1) and used by the ticket."""
    raised = gated.where((F.col("flag") == 1) & ~F.col("excluded")).select("fs_ticketid", "check_name")
    fails = checked.select("*", F.explode(failing_check_names()).alias("check_name"))
    return fails.join(raised, ["fs_ticketid", "check_name"], "left_semi")


def ws_by_vendor(audit: DataFrame) -> DataFrame:
    """Per ticket, side and (department, vendor): the truth worksheet numbers, sorted as text."""
    def side(name: str, dept: str, mfg: str, ws: str) -> DataFrame:
        rows = audit.where(F.col(dept).isNotNull() & F.col(mfg).isNotNull() & F.col(ws).isNotNull())
        return rows.groupBy("fs_ticketid", F.col(dept).alias("department_number"),
                            F.col(mfg).alias("manufacturer_number")).agg(
            F.array_join(F.array_sort(F.collect_set(F.col(ws).cast("string"))), ", ").alias("worksheets")
        ).select("fs_ticketid", F.lit(name).alias("side"), "department_number", "manufacturer_number", "worksheets")

    return side("pcw", "sql_department_number", "sql_manufacturer_number", "sql_worksheet_no").unionByName(
        side("cs", "cs_dept_no", "cs_mfg_no", "cost_change"))


def check_summary(failing: DataFrame, vendor_ws: DataFrame) -> DataFrame:
    """Failed checks summarised per (ticket, check, worksheet, department, vendor) with styles."""
    name = F.col("check_name")
    is_missing = F.contains(name, F.lit("missing"))
    is_cost = name.startswith("cs_")
    dept_num = F.when(is_missing, F.col("department_number").try_cast("bigint")).when(
        is_cost, F.col("cs_dept_no")).otherwise(F.col("sql_department_number"))
    dept_text = F.when(is_missing, F.col("department_number")).when(
        is_cost, F.col("cs_dept_no").cast("string")).otherwise(F.col("sql_department_number").cast("string"))
    mfg_num = F.when(is_missing, F.col("manufacturer_number").try_cast("bigint")).when(
        is_cost, F.col("cs_mfg_no")).otherwise(F.col("sql_manufacturer_number"))
    ws_num = F.when(is_cost, F.col("cost_change")).otherwise(F.col("sql_worksheet_no"))
    rows = failing.select(
        "fs_ticketid", "check_name",
        F.coalesce(dept_text, F.lit("nan")).alias("dept"),
        dept_num.alias("_dept_num"),
        F.coalesce(mfg_num, F.lit(0)).cast("bigint").alias("mfg"),
        mfg_num.alias("_mfg_num"),
        F.coalesce(F.col("fashion_style_number"), F.lit("nan")).alias("style"),
        ws_num.cast("string").alias("_ws"),
    )
    grouped = rows.groupBy("fs_ticketid", "check_name", "dept", "mfg", "_dept_num", "_mfg_num").agg(
        F.array_sort(F.collect_set("style")).alias("styles"),
        F.array_join(F.array_sort(F.collect_set("_ws")), ", ").alias("_own_ws"),
    )
    lookup = vendor_ws.select(
        F.col("fs_ticketid").alias("_t"), F.col("side").alias("_lside"),
        F.col("department_number").alias("_d"), F.col("manufacturer_number").alias("_m"),
        F.col("worksheets").alias("_lookup_ws"))
    g_missing = F.contains(F.col("check_name"), F.lit("missing"))
    side = F.when(F.col("check_name").startswith("cs_"), F.lit("cs")).otherwise(F.lit("pcw"))
    joined = grouped.withColumn("_side", side).join(
        lookup,
        g_missing & (F.col("fs_ticketid") == F.col("_t")) & (F.col("_side") == F.col("_lside"))
        & (F.col("_dept_num") == F.col("_d")) & (F.col("_mfg_num") == F.col("_m")),
        "left",
    )
    ws = F.when(g_missing, F.col("_lookup_ws")).otherwise(F.when(F.col("_own_ws") != "", F.col("_own_ws")))
    out = joined.select(
        "fs_ticketid", "check_name", F.coalesce(ws, F.lit(config.NO_WORKSHEET)).alias("ws"), "dept", "mfg", "styles",
        F.size("styles").cast("int").alias("style_count"),
    )
    return out.withColumn("summary_text", F.format_string(
        "WS:%s_DEPT:%s_MFG:%d_Styles:%d(%s)", F.col("ws"), F.col("dept"), F.col("mfg"), F.col("style_count"),
        F.array_join(F.col("styles"), ", ")))


SUMMARY_PATTERN = r"^WS:(\d+)_DEPT:(\d+)_MFG:(\d+)_Styles:(\d+)\((.*)\)$"


def exploded_summary(summary: DataFrame, audit: DataFrame) -> DataFrame:
    """One row per failed check, worksheet, vendor and style, parsed back from summary text.

    Each text is parsed once, before its styles become rows.
    """
    failed_checks = audit.select(
        "fs_ticketid", "fs_po_agent", "fs_price_change_type_cleaned",
        F.explode(F.filter(F.array(*[F.when(~F.col(f"pass_{n}"), F.lit(n)) for n in config.CHECKS]),
                           lambda x: x.isNotNull())).alias("check_name"))
    text = F.col("summary_text")
    part = lambda i: F.regexp_extract(text, SUMMARY_PATTERN, i)
    parsed = summary.where(F.regexp_like(text, F.lit(SUMMARY_PATTERN))).select(
        "fs_ticketid", "check_name",
        F.when(F.col("check_name").endswith("missing"), F.concat(F.lit("chk_"), F.col("check_name"), F.lit("_summary")))
        .otherwise(F.concat(F.lit("chk_"), F.col("check_name"), F.lit("_mismatch_summary"))).alias("summary_key"),
        part(1).try_cast("bigint").alias("ws"), part(2).try_cast("bigint").alias("dept"), part(3).try_cast("bigint").alias("mfg"),
        part(4).try_cast("int").alias("style_count"),
        F.filter(F.split(F.regexp_replace(part(5), r"\s", ""), ","), lambda x: x != "").alias("skus"),
        text.alias("original_summary_text"))
    return parsed.join(failed_checks, ["fs_ticketid", "check_name"]).select(
        "fs_ticketid", "fs_po_agent", "fs_price_change_type_cleaned", "summary_key", "ws", "dept", "mfg", "style_count",
        F.explode("skus").alias("sku"), "original_summary_text")


# ---- DuckDB statement of the verdict, used as an independent check ---------------------------
# Written from the stated rule of each step (ticket rows, claim lines, truth lines, the claim
# to truth joins with the textual containment rule, the seventeen checks, gates and labels)
# over the default run: tickets created after 2026-01-01, as_of 2027-01-01.
_PERM, _REG, _CANCEL = "'perm markdown'", "'regular / regular'", "'markdown cancel'"
_T = "fs_price_change_type_cleaned"


def _R2(x: str) -> str:
    return f"(round_even(({x}) * 100, 0) / 100)"


_SQL_CHECKS = {
    "sql_ws_status": "coalesce(upper(regexp_replace(sql_status, '^\\s+|\\s+$', '', 'g')) not in ('PROC', 'INC', 'VOID', 'FAIL'), true)",
    "effective_date": "fs_effective_date = sql_effective_date",
    "markdown_code": "fs_markdown_code = sql_req_reason_no",
    "price_type_code": "(case when fs_markdown_code = 21 then 'Z' when fs_markdown_code in (22, 23, 24) then 'R' else 'Other' end) = sql_price_type_code",
    "perc": f"case when {_T} = {_PERM} then {_R2('change_perc')} = {_R2('sql_change_pct2')} else true end",
    "reg_price": f"case when {_T} = {_REG} then new_retail_price = sql_new_ticket_dol else true end",
    "cancel_price": f"case when {_T} = {_CANCEL} then coalesce(new_retail_price, sql_original_tkt_dol) = sql_new_ticket_dol else true end",
    "penny_price": f"case when fs_markdown_code = 24 then {_R2('sql_current_ticket_dol - sql_new_ticket_dol')} = 0.01::double else true end",
    "reg_price_missing": f"{_T} in ({_REG}, {_CANCEL}) and sql_shape_orig > 0 and sql_original_tkt_dol is not null",
    "pct_missing": f"{_T} = {_PERM} and sql_shape_orig > 0 and sql_change_pct is not null",
    "fhs_dir": f"case when {_T} = {_PERM} then try_cast(fashion_style_number as bigint) = sql_fashion_style_number when {_T} in ({_REG}, {_CANCEL}) then contains(sql_self_prod_id2, self_prod_id2) end",
    "fhs_count": "fs_count = sql_fhs_count",
    "cs_active_date": "case when fs_cost_updates_req_flag then fs_effective_date = cs_active_date else true end",
    "cs_fhs_count": "case when fs_cost_updates_req_flag then fs_count = cs_sql_fhs_count else true end",
    "cs_status": "case when fs_cost_updates_req_flag then cs_status not in ('C', 'W') else true end",
    "cs_costcng": f"case when fs_cost_updates_req_flag then abs({_R2('new_cost_price')} - {_R2('cs_cost_amount_dol2')}) < 0.0148 else true end",
    "cs_dol_missing": "case when fs_cost_updates_req_flag then cs_sql_shape_orig > 0 and cs_cost_amount_dol2 is not null else true end",
}
_EXCL = {
    "perm_penny": config.EXCLUDED_PERM_PENNY,
    "perm_other": config.EXCLUDED_PERM_OTHER,
    "regular": config.EXCLUDED_REGULAR,
    "cancel": config.EXCLUDED_CANCEL,
}
def _sql_excluded(name):
    conds = []
    if name in _EXCL["perm_penny"]: conds.append(f"({_T} = {_PERM} and fs_markdown_code = 24)")
    if name in _EXCL["perm_other"]: conds.append(f"({_T} = {_PERM} and fs_markdown_code <> 24)")
    if name in _EXCL["regular"]: conds.append(f"{_T} = {_REG}")
    if name in _EXCL["cancel"]: conds.append(f"{_T} = {_CANCEL}")
    return " or ".join(conds) if conds else "false"
_label = config.check_label

_flags = ",\n    ".join(
    f"case when sum(case when not c_{n} then 1 else 0 end) > 0 then 1 when sum(case when c_{n} then 1 else 0 end) > 0 then 0 end as f_{n}"
    for n in _SQL_CHECKS)
_passes = ",\n    ".join(
    (f"case when not coalesce(fs_cost_updates_req_flag, false) then true else coalesce((case when {_sql_excluded(n)} then 0 else f_{n} end) = 0, false) end as pass_{n}"
     if n == "cs_dol_missing" else
     f"coalesce((case when {_sql_excluded(n)} then 0 else f_{n} end) = 0, false) as pass_{n}")
    for n in _SQL_CHECKS)
_pass_cols = ", ".join(f"pass_{n}" for n in _SQL_CHECKS)
_failed = "concat_ws(' | ', " + ", ".join(f"case when not pass_{n} then '{_label(n)}' end" for n in _SQL_CHECKS) + ")"
_passed = "concat_ws(' | ', " + ", ".join(f"case when pass_{n} then '{_label(n)}' end" for n in _SQL_CHECKS) + ")"
_matched = " + ".join(f"pass_{n}::int" for n in _SQL_CHECKS)

_AUDIT_CHAIN = f"""
with ticket_rows as ({TICKET_ROWS_SQL}),
lines as ({CLAIM_LINES_SQL}),
disc as ({HEADER_ROWS_SQL}),
ready as (
  select distinct try_cast(split_part(regexp_replace(file, 'fixed_', '', 'gi'), '_', 2) as bigint) as ticket_id,
    try_cast(regexp_replace(split_part(regexp_replace(file, 'fixed_', '', 'gi'), '_', 3), '\\.xlsx$', '', 'i') as bigint) as attachment_id
  from disc where found),
audited_rows as (
  select r.* from ticket_rows r
  where {_T} in ({_PERM}, {_REG}, {_CANCEL})
    and exists (select 1 from ready f where f.ticket_id = r.fs_ticketid and f.attachment_id = try_cast(r.url_last_part as bigint))),
attached as (
  select a.*, l.source_file, l.sheet_no, l.row_no, l.department_number, l.manufacturer_number, l.fashion_style_number,
    l.static_skn, l.self_prod_id2, l.change_perc, l.new_retail_price, l.new_cost_price
  from audited_rows a left join lines l on l.ticket_id = a.fs_ticketid and l.attachment_id = try_cast(a.url_last_part as bigint)),
claim_counts as (
  select fs_ticketid, count(row_no) as attach_shape,
    count(distinct case when {_T} = {_PERM} then fashion_style_number || '_' || department_number || '_' || manufacturer_number
                        else self_prod_id2 || '_' || department_number || '_' || manufacturer_number end) as fs_count
  from attached group by fs_ticketid),
claims as (select a.*, c.attach_shape, c.fs_count from attached a join claim_counts c on c.fs_ticketid = a.fs_ticketid),
pcw as ({PRICE_TRUTH_LINES_SQL}),
cs as ({COST_TRUTH_LINES_SQL}),
with_price as (
  select c.*, p.worksheet_no, p.fashion_style_number as sql_fashion_style_number, p.effective_date as sql_effective_date,
    p.req_reason_no as sql_req_reason_no, p.price_type_code as sql_price_type_code, p.status as sql_status,
    p.change_pct as sql_change_pct, p.change_pct2 as sql_change_pct2, p.current_ticket_dol as sql_current_ticket_dol,
    p.new_ticket_dol as sql_new_ticket_dol, p.original_tkt_dol as sql_original_tkt_dol, p.sql_self_prod_id2,
    p.sql_shape, p.sql_fhs_count, p.skn_no as sql_skn_no,
    p.department_number as sql_department_number, p.manufacturer_number as sql_manufacturer_number
  from claims c left join pcw p
    on p.sql_ticketid = c.fs_ticketid and p.fs_uk = c.fs_uk
   and p.department_number = try_cast(c.department_number as bigint)
   and p.manufacturer_number = try_cast(c.manufacturer_number as bigint)
   and ((c.{_T} = {_PERM} and try_cast(c.fashion_style_number as bigint) = p.fashion_style_number)
     or (c.{_T} in ({_REG}, {_CANCEL}) and contains(p.sql_self_prod_id2, c.self_prod_id2)))),
with_cost as (
  select m.*, s.cost_change, s.cs_cost_amount_dol2, s.cs_active_date, s.cs_status, s.cs_sql_shape, s.cs_sql_fhs_count, s.cs_fashion_style_no, s.cs_item_id, s.cs_dept_no, s.cs_mfg_no
  from with_price m left join cs s
    on m.fs_cost_updates_req_flag and s.cs_sql_ticketid = m.fs_ticketid and s.fs_uk = m.fs_uk
   and s.cs_dept_no = try_cast(m.department_number as bigint) and s.cs_mfg_no = try_cast(m.manufacturer_number as bigint)
   and ((m.{_T} = {_PERM} and try_cast(m.fashion_style_number as bigint) = s.cs_fashion_style_no)
     or (m.{_T} in ({_REG}, {_CANCEL}) and contains(s.cs_self_prod_id2, m.self_prod_id2)))),
line_audit as (
  select *, max(coalesce(sql_shape, 0)) over (partition by fs_ticketid) as sql_shape_orig,
    max(coalesce(cs_sql_shape, 0)) over (partition by fs_ticketid) as cs_sql_shape_orig,
    count(*) over (partition by fs_ticketid) as ticket_shape
  from with_cost),
checked as (
  select *, {", ".join(f"({e}) as c_{n}" for n, e in _SQL_CHECKS.items())}
  from line_audit),
"""

FULL_AUDIT_SQL = _AUDIT_CHAIN + f"""per_ticket as (
  select fs_ticketid,
    bool_or(worksheet_no is not null and not (cs_sql_shape_orig > 0 and cost_change is null)) as eligible,
    {_flags}
  from checked group by fs_ticketid),
attrs as (
  select fs_ticketid, min(fs_po_agent) as fs_po_agent, min({_T}) as {_T}, min(fs_markdown_code) as fs_markdown_code,
    bool_or(fs_cost_updates_req_flag) as fs_cost_updates_req_flag
  from ticket_rows group by fs_ticketid),
verdict as (
  select p.fs_ticketid, a.fs_po_agent, a.{_T}, a.fs_markdown_code, a.fs_cost_updates_req_flag,
    {_passes}
  from per_ticket p join attrs a on a.fs_ticketid = p.fs_ticketid
  where p.eligible)
select fs_ticketid, fs_po_agent, {_T}, fs_markdown_code, fs_cost_updates_req_flag, {_pass_cols},
  {" and ".join(f"pass_{n}" for n in _SQL_CHECKS)} as chk_all_flags_match,
  ({_matched})::int as flags_count_matched, (17 - ({_matched}))::int as flags_count_failed,
  case when {_failed} = '' then 'PASS' else {_failed} end as failed_reasons,
  case when {_passed} = '' then 'NONE' else {_passed} end as pass_reasons
from verdict
"""

LINE_AUDIT_SQL = _AUDIT_CHAIN.rstrip().rstrip(",") + """
select fs_uk, fs_ticketid, source_file, sheet_no, row_no, worksheet_no, cost_change, sql_fashion_style_number,
  sql_skn_no, cs_fashion_style_no, cs_item_id, sql_shape_orig, cs_sql_shape_orig, attach_shape, fs_count, ticket_shape
from line_audit
"""

_COUNT_STRUCTS = ", ".join(f"{{'check_name': '{n}', 'v': c_{n}}}" for n in _SQL_CHECKS)

CHECK_COUNTS_SQL = _AUDIT_CHAIN.rstrip().rstrip(",") + f"""
, long as (select fs_ticketid, unnest([{_COUNT_STRUCTS}], recursive := true) from checked)
select fs_ticketid, check_name,
  count(*) filter (where v)::bigint as matches, count(*) filter (where not v)::bigint as mismatches,
  count(*) filter (where v is null)::bigint as nulls,
  case when count(*) filter (where not v) > 0 then 1 when count(*) filter (where v) > 0 then 0 end::int as flag
from long group by fs_ticketid, check_name
"""


_ATTRS = f"""
, attrs as (
  select fs_ticketid, min(fs_po_agent) as fs_po_agent, min({_T}) as {_T}, min(fs_markdown_code) as fs_markdown_code,
    bool_or(fs_cost_updates_req_flag) as fs_cost_updates_req_flag
  from ticket_rows group by fs_ticketid)"""


def _sql_list(names: list[str]) -> str:
    return ", ".join(f"'{n}'" for n in names)


_EXCLUDED_BY_NAME = (
    f"(({_T} = {_PERM} and fs_markdown_code = 24 and check_name in ({_sql_list(config.EXCLUDED_PERM_PENNY)}))"
    f" or ({_T} = {_PERM} and fs_markdown_code <> 24 and check_name in ({_sql_list(config.EXCLUDED_PERM_OTHER)}))"
    f" or ({_T} = {_REG} and check_name in ({_sql_list(config.EXCLUDED_REGULAR)}))"
    f" or ({_T} = {_CANCEL} and check_name in ({_sql_list(config.EXCLUDED_CANCEL)})))"
)

_GATED = CHECK_COUNTS_SQL.replace("\nselect fs_ticketid, check_name,", ", counts as (\nselect fs_ticketid, check_name,") + ")" + _ATTRS + f"""
, gated as (
  select c.fs_ticketid, c.check_name, c.flag, coalesce({_EXCLUDED_BY_NAME}, false) as excluded
  from counts c join attrs a on a.fs_ticketid = c.fs_ticketid)"""

GATE_CHECKS_SQL = _GATED + """
select fs_ticketid, check_name, flag, excluded, case when excluded then 0 else flag end as gated_flag from gated
"""

_LONG_LINES = ", ".join(f"{{'check_name': '{n}', 'v': c_{n}}}" for n in _SQL_CHECKS)

FAILING_LINES_SQL = _GATED + f"""
, line_long as (
  select fs_ticketid, fs_uk, source_file, sheet_no, row_no, worksheet_no, cost_change,
    unnest([{_LONG_LINES}], recursive := true)
  from checked)
select l.fs_ticketid, l.check_name, l.fs_uk, l.source_file, l.sheet_no, l.row_no, l.worksheet_no, l.cost_change
from line_long l join gated g on g.fs_ticketid = l.fs_ticketid and g.check_name = l.check_name
where g.flag = 1 and not g.excluded and l.v = false
"""

NO_DATA_TICKETS_SQL = _AUDIT_CHAIN.rstrip().rstrip(",") + _ATTRS + f"""
, shapes as (select distinct fs_ticketid, sql_shape_orig, cs_sql_shape_orig from line_audit)
select s.fs_ticketid, a.fs_po_agent, a.{_T}, a.fs_markdown_code, a.fs_cost_updates_req_flag,
  s.sql_shape_orig = 0 as no_price_truth,
  coalesce(a.fs_cost_updates_req_flag, false) and s.cs_sql_shape_orig = 0 as no_cost_truth,
  true as chk_all_flags_match
from shapes s join attrs a on a.fs_ticketid = s.fs_ticketid
where s.sql_shape_orig = 0 or (coalesce(a.fs_cost_updates_req_flag, false) and s.cs_sql_shape_orig = 0)
"""

JOIN_ATTACH_PCW_SQL = _AUDIT_CHAIN.rstrip().rstrip(",") + """
, price_shapes as (
  select *, max(coalesce(sql_shape, 0)) over (partition by fs_ticketid) as sql_shape_orig from with_price)
select fs_uk, fs_ticketid, source_file, sheet_no, row_no, worksheet_no, sql_fashion_style_number, sql_skn_no,
  worksheet_no is not null as sql_not_missing, sql_shape_orig, sql_shape_orig > 0 as sql_exists
from price_shapes
"""

_WS_BY_VENDOR = """
, ws_by_vendor as (
  select fs_ticketid, 'pcw' as side, sql_department_number as department_number,
    sql_manufacturer_number as manufacturer_number,
    string_agg(distinct worksheet_no::varchar, ', ' order by worksheet_no::varchar) as worksheets
  from line_audit
  where sql_department_number is not null and sql_manufacturer_number is not null and worksheet_no is not null
  group by all
  union all
  select fs_ticketid, 'cs', cs_dept_no, cs_mfg_no,
    string_agg(distinct cost_change::varchar, ', ' order by cost_change::varchar)
  from line_audit
  where cs_dept_no is not null and cs_mfg_no is not null and cost_change is not null
  group by all)"""

WS_BY_VENDOR_SQL = _AUDIT_CHAIN.rstrip().rstrip(",") + _WS_BY_VENDOR + """
select fs_ticketid, side, department_number, manufacturer_number, worksheets from ws_by_vendor
"""

_MISSING = "contains(check_name, 'missing')"
_COST = "starts_with(check_name, 'cs_')"

CHECK_SUMMARY_SQL = _GATED + _WS_BY_VENDOR + f"""
, checked_long as (select *, unnest([{_LONG_LINES}], recursive := true) from checked)
, failing as (
  select l.* from checked_long l join gated g on g.fs_ticketid = l.fs_ticketid and g.check_name = l.check_name
  where g.flag = 1 and not g.excluded and l.v = false)
, parts as (
  select fs_ticketid, check_name,
    case when {_MISSING} then coalesce(department_number, 'nan')
         when {_COST} then coalesce(cs_dept_no::varchar, 'nan')
         else coalesce(sql_department_number::varchar, 'nan') end as dept,
    case when {_MISSING} then try_cast(department_number as bigint) when {_COST} then cs_dept_no
         else sql_department_number end as dept_num,
    case when {_MISSING} then try_cast(manufacturer_number as bigint) when {_COST} then cs_mfg_no
         else sql_manufacturer_number end as mfg_num,
    coalesce(fashion_style_number, 'nan') as style,
    case when {_COST} then cost_change else worksheet_no end as ws_no
  from failing)
, grouped as (
  select fs_ticketid, check_name, dept, dept_num, mfg_num, coalesce(mfg_num, 0) as mfg,
    list_sort(list_distinct(list(style))) as styles,
    string_agg(distinct ws_no::varchar, ', ' order by ws_no::varchar) as own_ws
  from parts group by fs_ticketid, check_name, dept, dept_num, mfg_num)
, placed as (
  select g.*, case when {_MISSING} then w.worksheets else nullif(g.own_ws, '') end as ws_text
  from grouped g left join ws_by_vendor w
    on {_MISSING} and w.fs_ticketid = g.fs_ticketid
   and w.side = (case when {_COST} then 'cs' else 'pcw' end)
   and w.department_number = g.dept_num and w.manufacturer_number = g.mfg_num)
select fs_ticketid, check_name, coalesce(ws_text, '{config.NO_WORKSHEET}') as ws, dept, mfg, styles,
  len(styles)::int as style_count,
  'WS:' || coalesce(ws_text, '{config.NO_WORKSHEET}') || '_DEPT:' || dept || '_MFG:' || mfg || '_Styles:' || len(styles)
    || '(' || array_to_string(styles, ', ') || ')' as summary_text
from placed
"""

JOIN_TICKET_ATTACH_SQL = _AUDIT_CHAIN.rstrip().rstrip(",") + f"""
, vendor_counts as (
  select fs_ticketid, department_number, manufacturer_number,
    count(distinct case when {_T} = {_PERM} then fashion_style_number else self_prod_id2 end) as fs_count_ws
  from claims group by all)
, perc_lists as (
  select fs_ticketid, list_sort(list_distinct(list(change_perc) filter (where change_perc is not null))) as percs
  from claims group by fs_ticketid)
select c.fs_uk, c.fs_ticketid, c.source_file, c.sheet_no, c.row_no, c.department_number, c.manufacturer_number,
  c.fashion_style_number, c.self_prod_id2, c.change_perc,
  coalesce({_R2('c.change_perc')}, {_R2('c.fs_percent_off2')}) as change_perc2,
  c.new_retail_price, c.new_cost_price, c.attach_shape,
  case when len(p.percs) > 0 then p.percs end as attach_perc_list, c.fs_count, v.fs_count_ws
from claims c
join perc_lists p on p.fs_ticketid = c.fs_ticketid
left join vendor_counts v on v.fs_ticketid = c.fs_ticketid
  and v.department_number is not distinct from c.department_number
  and v.manufacturer_number is not distinct from c.manufacturer_number
"""

JOIN_ATTACH_CS_SQL = _AUDIT_CHAIN.rstrip().rstrip(",") + f"""
, cost_pairs as (
  select c.fs_uk, c.fs_ticketid, c.source_file, c.sheet_no, c.row_no, s.cost_change, s.cs_fashion_style_no,
    s.cs_item_id, s.cs_sql_shape
  from claims c left join cs s
    on c.fs_cost_updates_req_flag and s.cs_sql_ticketid = c.fs_ticketid and s.fs_uk = c.fs_uk
   and s.cs_dept_no = try_cast(c.department_number as bigint) and s.cs_mfg_no = try_cast(c.manufacturer_number as bigint)
   and ((c.{_T} = {_PERM} and try_cast(c.fashion_style_number as bigint) = s.cs_fashion_style_no)
     or (c.{_T} in ({_REG}, {_CANCEL}) and contains(s.cs_self_prod_id2, c.self_prod_id2))))
, cost_shapes as (
  select *, max(coalesce(cs_sql_shape, 0)) over (partition by fs_ticketid) as cs_sql_shape_orig from cost_pairs)
select fs_uk, fs_ticketid, source_file, sheet_no, row_no, cost_change, cs_fashion_style_no, cs_item_id,
  cost_change is not null as cs_sql_not_missing, cs_sql_shape_orig, cs_sql_shape_orig > 0 as cs_sql_exists
from cost_shapes
"""


def _cte_body(sql: str, name: str, next_marker: str) -> str:
    """Text of the last CTE ``name`` (from 'name as (' up to ``next_marker``) inside ``sql``."""
    start = sql.rindex(f"{name} as (")
    return sql[start:sql.index(next_marker, start)].rstrip().rstrip(",")


_AUDIT_SELECT = FULL_AUDIT_SQL[FULL_AUDIT_SQL.index("\nselect fs_ticketid, fs_po_agent"):]
_SUMMARY_SELECT = CHECK_SUMMARY_SQL[CHECK_SUMMARY_SQL.index("\nselect fs_ticketid, check_name, coalesce(ws_text"):]
_SUMMARY_PATTERN_SQL = r"^WS:(\d+)_DEPT:(\d+)_MFG:(\d+)_Styles:(\d+)\((.*)\)$"
_FAILED_NAMES = ", ".join(f"case when not pass_{n} then '{n}' end" for n in _SQL_CHECKS)

EXPLODED_SUMMARY_SQL = CHECK_SUMMARY_SQL[:CHECK_SUMMARY_SQL.index("\nselect fs_ticketid, check_name, coalesce(ws_text")] + f"""
, summary as ({_SUMMARY_SELECT})
, {_cte_body(FULL_AUDIT_SQL, "per_ticket", "attrs as (")}
, {_cte_body(FULL_AUDIT_SQL, "verdict", _AUDIT_SELECT)}
, audit as ({_AUDIT_SELECT})
, failed_checks as (
  select fs_ticketid, fs_po_agent, {_T}, check_name
  from audit, unnest(list_filter([{_FAILED_NAMES}], lambda x: x is not null)) as t(check_name))
, kept as (
  select s.*, f.fs_po_agent, f.{_T}
  from summary s join failed_checks f on f.fs_ticketid = s.fs_ticketid and f.check_name = s.check_name
  where regexp_full_match(s.summary_text, '{_SUMMARY_PATTERN_SQL}'))
select fs_ticketid, fs_po_agent, {_T},
  case when ends_with(check_name, 'missing') then 'chk_' || check_name || '_summary'
       else 'chk_' || check_name || '_mismatch_summary' end as summary_key,
  cast(regexp_extract(summary_text, '{_SUMMARY_PATTERN_SQL}', 1) as bigint) as ws,
  cast(regexp_extract(summary_text, '{_SUMMARY_PATTERN_SQL}', 2) as bigint) as dept,
  cast(regexp_extract(summary_text, '{_SUMMARY_PATTERN_SQL}', 3) as bigint) as mfg,
  cast(regexp_extract(summary_text, '{_SUMMARY_PATTERN_SQL}', 4) as integer) as style_count,
  unnest(list_filter(string_split(regexp_replace(regexp_extract(summary_text, '{_SUMMARY_PATTERN_SQL}', 5),
                                                 '\\s', '', 'g'), ','), lambda x: x <> '')) as sku,
  summary_text as original_summary_text
from kept
"""

WORKSHEET_SET_SQL = f"""
with ticket_rows as ({TICKET_ROWS_SQL})
select distinct cast(w as bigint) as worksheet_no, 'pcw' as kind from ticket_rows, unnest(ws_pcw) as t(w)
union
select distinct cast(w as bigint), 'cs' from ticket_rows, unnest(ws_cs) as t(w)
"""

_TRIM_PIECE = "regexp_replace(piece, '^\\s+|\\s+$', '', 'g')"

TICKET_WORKSHEET_BRIDGE_SQL = f"""
with ticket_rows as ({TICKET_ROWS_SQL}),
latest as ({LATEST_TICKETS_SQL})
select r.fs_ticketid, r.fs_uk, {_TRIM_PIECE} as worksheet
from ticket_rows r join latest l on l.id = r.fs_ticketid,
     unnest(string_split(list_filter(l.custom_fields, lambda f: f.name = 'pcw_worksheet_details')[1].value, chr(10)))
       as t(piece)
where length({_TRIM_PIECE}) > 3
"""

MISSING_TRUTH_SQL = _AUDIT_CHAIN.rstrip().rstrip(",") + """
, per_ticket as (
  select fs_ticketid, max(attach_shape) as attach_shape, count(*) filter (where worksheet_no is null) as sql_missing_ct,
    max(sql_shape_orig) as sql_shape_orig, max(cs_sql_shape_orig) as cs_sql_shape_orig
  from line_audit group by fs_ticketid)
select fs_ticketid, attach_shape, sql_missing_ct, sql_missing_ct = attach_shape as full_sql_missing,
  sql_shape_orig > 0 and sql_missing_ct > 0 as partial_sql_missing, sql_shape_orig > 0 as sql_exists,
  cs_sql_shape_orig > 0 as cs_exists
from per_ticket
"""

ISSUE_LOG_SQL = f"""
with disc as ({HEADER_ROWS_SQL}),
latest as ({LATEST_TICKETS_SQL}),
files as (
  select file, found, missing,
    try_cast(split_part(regexp_replace(file, 'fixed_', '', 'gi'), '_', 2) as bigint) as ticket_id
  from disc)
select f.file, f.ticket_id, case when f.ticket_id is null then 'bad file name' else 'schema mismatch' end as reason,
  f.missing, len(f.missing)::int as missing_count,
  list_filter(l.custom_fields, lambda x: x.name = 'audit_agent')[1].value as audit_agent
from files f left join latest l on l.id = f.ticket_id
where not f.found or f.ticket_id is null
order by missing_count desc, f.file
"""

_WORD = "regexp_replace(string_split(special_instructions, ' ')[{i}], '^\\s+|\\s+$', '', 'g')"

INSTRUCTION_PARTS_SQL = _AUDIT_CHAIN.rstrip().rstrip(",") + f"""
, parts as (
  select sql_ticketid, {_WORD.format(i=1)} as brand, {_WORD.format(i=-1)} as agent
  from pcw where sql_ticketid is not null)
select sql_ticketid,
  coalesce(string_agg(distinct brand, ', ' order by brand) filter (where brand <> ''), '') as brand_list,
  coalesce(string_agg(distinct agent, ', ' order by agent) filter (where agent <> ''), '') as agent_list
from parts group by sql_ticketid
"""


def _null_first_list(column: str, kind: str) -> str:
    values = f"list_sort(list_distinct(list({column})))"
    return (f"case when bool_or({column} is null) then list_concat([NULL]::{kind}[], {values}) "
            f"else {values} end")


TRUTH_UNIQUE_LISTS_SQL = _AUDIT_CHAIN.rstrip().rstrip(",") + f"""
select sql_ticketid, {_null_first_list('status', 'varchar')} as statuses,
  {_null_first_list('price_type_code', 'varchar')} as price_types,
  {_null_first_list('special_instructions', 'varchar')} as instructions,
  {_null_first_list('req_reason_no', 'bigint')} as reasons,
  {_null_first_list('change_pct2', 'double')} as percents
from pcw where sql_ticketid is not null group by sql_ticketid
"""
