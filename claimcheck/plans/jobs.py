"""One function per audit query: ``(spark, tables_dir, ...) -> DataFrame``.

Each reads the input tables under ``tables_dir`` (one ``<name>.parquet`` per table) and
returns the query's result with its documented columns, lazily.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcheck import config
from claimcheck.functions.times import utc
from claimcheck.operators import checks, headers, items, tickets, truth, worklists
from claimcheck.params import DEFAULT_AS_OF, AuditParams, request_window
from claimcheck.plans.pipeline import AuditPipeline
from claimcheck.sources.published import PublishedTables
from claimcheck.sources.storage import fingerprint, run_folder, write_once
from claimcheck.sources.tables import EarlierTables, TableSource
from claimcheck.sources.ticket_archive import TicketArchive

LINE_ID = ["fs_uk", "fs_ticketid", "source_file", "sheet_no", "row_no"]


def pipeline(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> AuditPipeline:
    return AuditPipeline(spark, TableSource(spark, tables_dir), params)


# ---- tickets ---------------------------------------------------------------------------
def ingest_tickets(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Write the ticket table: the latest version of every saved ticket, with parsed UTC times.

    It is the published table ``tickets`` of ``table_dir`` (see ``PublishedTables``), by default in the shared
    checkpoint storage. Each run replaces the one before in one step; readers of the older one are not disturbed.
    """
    source = TableSource(spark, tables_dir)
    version = fingerprint(spark, source.path("tickets"))
    published = PublishedTables(spark, table_dir or run_folder(spark, "tickets"))
    latest = pipeline(spark, tables_dir).latest_tickets.select(*tickets.TICKET_COLUMNS)
    path = f"{published.folder}/{version}"
    table = write_once(latest, path)
    published.update(version, lambda _: {"tickets": path})
    return table


def ticket_day_archive(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Archive tickets by creation day, one delivery per day on which records were saved; tells when each day last changed."""
    archive = TicketArchive(spark, table_dir or run_folder(spark, "ticket_days", uuid.uuid4().hex))
    raw = TableSource(spark, tables_dir).tickets()
    saved = F.to_date("fetched_at")
    for day, in raw.select(saved).distinct().sort(saved).collect():
        archive.merge(tickets.latest_tickets(raw.where(saved == F.lit(day))), day.isoformat())
    return archive.days().withColumn("last_changed", F.to_date("last_changed"))


def duplicate_ticket_check(spark: SparkSession, tables_dir: str, assert_unique: bool = False) -> DataFrame:
    """Ticket ids saved more than once, with copies and versions."""
    return tickets.duplicate_tickets(TableSource(spark, tables_dir).tickets(), assert_unique)


def tickets_between(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Tickets created strictly inside the run window."""
    p = pipeline(spark, tables_dir, params)
    return tickets.tickets_between(p.latest_tickets, p.params.start, p.params.end).select("id", "created_at")


def ticket_subject_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price-change tickets that are new for audit."""
    return pipeline(spark, tables_dir).latest_tickets.where(tickets.subject_filter_condition()).select("id")


def build_ticket_table(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Flat ticket table: one row per ticket and attachment URL."""
    return pipeline(spark, tables_dir, params).ticket_table


PROJECTION_COLUMNS = [
    "fs_uk", "fs_ticketid", "fs_po_agent", "fs_audit_status", "fs_cost_updates", "fs_price_change_type_cleaned",
    "fs_markdown_code", "fs_effective_date", "fs_cost_updates_req_flag", "fs_percent_off2", "ws_all", "ws_pcw",
    "ws_cs",
]


def ticket_projection(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Audit fields derived for every ticket row."""
    return pipeline(spark, tables_dir, params).projection.select(*PROJECTION_COLUMNS)


def worksheet_set(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Distinct claimed price worksheet and cost change numbers."""
    return pipeline(spark, tables_dir, params).worksheet_set


def ticket_worksheet_bridge(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Ticket rows linked to the worksheet texts written on the ticket."""
    return pipeline(spark, tables_dir, params).bridge


def custom_fields_by_prefix(spark: SparkSession, tables_dir: str, prefix: str = "buyer_") -> DataFrame:
    """Non-null custom fields whose name starts with ``prefix``."""
    return tickets.custom_fields_by_prefix(pipeline(spark, tables_dir).latest_tickets, prefix)


def first_field_by_prefix(spark: SparkSession, tables_dir: str, prefix: str = "buyer_") -> DataFrame:
    """Each ticket's first filled custom field whose name starts with ``prefix``, such as its buyer."""
    return tickets.first_prefixed_field(pipeline(spark, tables_dir).latest_tickets, prefix)


def audit_window(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                 requests: tuple[str, ...] = ("", "90", "2026-12-01", "soon"), end_text: str = "") -> DataFrame:
    """The window each request text asks for, and the saved tickets created in it."""
    latest = pipeline(spark, tables_dir).latest_tickets.select(F.col("id").alias("ticket_id"), "created_at")
    windows = [(r, *request_window(as_of, r, end_text)) for r in dict.fromkeys(requests)]
    asked = F.array(*[F.struct(F.lit(r).alias("request"), utc(a).alias("window_start"), utc(b).alias("window_end"))
                      for r, a, b in windows])
    hits = latest.select(F.explode(F.filter(asked, lambda w: (F.col("created_at") > w["window_start"]) & (
        F.col("created_at") < w["window_end"]))).alias("w"), "ticket_id", "created_at").select("w.*", "ticket_id", "created_at")
    every = spark.range(1).select(F.explode(asked).alias("w")).select("w.*")
    return every.join(hits, ["request", "window_start", "window_end"], "left")


def clean_html(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket descriptions as plain text."""
    return tickets.description_text(pipeline(spark, tables_dir).latest_tickets)


# ---- attachments -------------------------------------------------------------------------
def canonical_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells whose normalised text is a known header spelling."""
    return pipeline(spark, tables_dir).canonical_headers


def header_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chosen header (sheet, row) per workbook, or the missing columns."""
    return pipeline(spark, tables_dir).header_discovery


def issue_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable workbooks with reason, missing columns and the ticket's audit agent."""
    return issue_log_of(pipeline(spark, tables_dir))


def issue_log_of(p: AuditPipeline) -> DataFrame:
    agents = p.latest_tickets.select(
        F.col("id").alias("ticket_id"),
        tickets.custom_field(F.col("custom_fields"), "audit_agent").alias("audit_agent"))
    return p.issue_files.join(agents, "ticket_id", "left").select(
        "file", "ticket_id", "reason", "missing", "missing_count", "audit_agent"
    ).orderBy(F.col("missing_count").desc(), F.col("file"))


ATTACH_COLUMNS = [
    "ticket_id", "attachment_id", "source_file", "sheet_no", "row_no", "department_number", "manufacturer_number",
    "fashion_style_number", "static_skn", "upc", "change_perc", "new_retail_price", "new_cost_price", "filled_cols",
    "self_prod_id2",
]


def normalize_attach_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim lines of every usable workbook in the canonical schema."""
    return pipeline(spark, tables_dir).attach_lines.select(*ATTACH_COLUMNS)


def merged_claim_lines(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """The claim lines of tickets with several workbooks, under one key that names the keys it replaces."""
    p = pipeline(spark, tables_dir, params)
    return headers.merged_claims(p.ticket_table, p.ready_files, p.attach_lines).select(
        "merged_key", "replaced_keys", "original_key", *ATTACH_COLUMNS)


def claim_item_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every claim line against the item master: unknown items, items of another style or vendor, barcodes of other items."""
    p = pipeline(spark, tables_dir)
    return items.claim_item_check(p.attach_lines, p.source.item_master())


def overlapping_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of tickets that claim largely the same products: one price change may have been requested twice."""
    return items.overlapping_tickets(pipeline(spark, tables_dir).attach_lines)


def item_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which ticket price of every item held from when to when, and where worksheets contradict each other."""
    source = TableSource(spark, tables_dir)
    return items.item_price_history(source.price_worksheets(), source.price_worksheet_lines(), source.item_master())


def file_intake_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: files, ready files, issue files and rate, lines and distinct products."""
    p = pipeline(spark, tables_dir)
    files = p.file_status.agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.col("ready").cast("bigint")).alias("ready_files"),
        F.sum((~F.col("ready")).cast("bigint")).alias("issue_files"),
    )
    lines = p.attach_lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.struct("department_number", "manufacturer_number", "fashion_style_number")).alias("products"),
    )
    from claimcheck.operators.insight import one_row
    return one_row(files, lines).select(
        "files", F.coalesce("ready_files", F.lit(0)).alias("ready_files"),
        F.coalesce("issue_files", F.lit(0)).alias("issue_files"),
        F.when(F.col("files") > 0, F.col("issue_files") / F.col("files")).alias("issue_rate"),
        "lines", "products")


def ticket_file_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets with two or more ready workbooks, grouped into one merged claim."""
    p = pipeline(spark, tables_dir)
    groups = p.ready_files.groupBy("ticket_id").agg(
        F.count(F.lit(1)).cast("int").alias("file_count"), F.array_sort(F.collect_list("file")).alias("files")
    ).where(F.col("file_count") >= 2)
    lines = p.attach_lines.groupBy("ticket_id").agg(F.count(F.lit(1)).alias("lines"))
    return groups.join(lines, "ticket_id", "left").select(
        "ticket_id", "file_count", "files", F.coalesce("lines", F.lit(0)).alias("lines"),
        F.concat(F.lit("merged_"), F.col("ticket_id").cast("string")).alias("merged_key"))


def file_sku_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept rows and distinct products per usable workbook."""
    p = pipeline(spark, tables_dir)
    return headers.file_sku_counts(p.raw_claim_rows, p.file_status.where(F.col("found")))


def header_column_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggested canonical names, with confidence, for header cells no synonym maps."""
    from claimcheck.operators import classifier
    source = TableSource(spark, tables_dir)
    return classifier.classify_unmapped_headers(source.sheet_cells(), source.header_synonyms())


# ---- truth ---------------------------------------------------------------------------
PRICE_TRUTH_COLUMNS = [
    "sql_ticketid", "fs_uk", "worksheet_no", "department_number", "manufacturer_number", "fashion_style_number",
    "skn_no", "effective_date", "req_reason_no", "price_type_code", "status", "special_instructions", "change_pct",
    "change_pct2", "current_ticket_dol", "new_ticket_dol", "original_tkt_dol", "sql_self_prod_id2", "sql_shape",
    "sql_fhs_count", "sql_fhs_ws_count",
]


def price_truth_lines(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Price worksheet truth of the claimed worksheets within the look-back, tied to tickets."""
    return pipeline(spark, tables_dir, params).price_truth.select(*PRICE_TRUTH_COLUMNS)


def cost_truth_lines(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Cost change truth of the claimed cost changes within the look-back, expanded to items."""
    return pipeline(spark, tables_dir, params).cost_truth


def truth_unique_lists(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Distinct truth values per ticket (statuses, price types, instructions, reasons, percents)."""
    from claimcheck.operators import truth
    return truth.truth_unique_lists(pipeline(spark, tables_dir, params).price_truth)


def instruction_parts(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Brand and agent names of the worksheet instructions, listed per ticket."""
    from claimcheck.operators import truth
    return truth.instruction_parts(pipeline(spark, tables_dir, params).price_truth)


# ---- matching --------------------------------------------------------------------------
CLAIM_COLUMNS = [
    "fs_uk", "fs_ticketid", "source_file", "sheet_no", "row_no", "department_number", "manufacturer_number",
    "fashion_style_number", "self_prod_id2", "change_perc", "change_perc2", "new_retail_price", "new_cost_price",
    "attach_shape", "attach_perc_list", "fs_count", "fs_count_ws",
]


def join_ticket_attach(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Ticket rows with the claim lines of their workbook and per-ticket claim counts."""
    return pipeline(spark, tables_dir, params).claims.select(*CLAIM_COLUMNS)


def join_attach_pcw(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Claim lines matched to price truth lines (one row per matching pair)."""
    return pipeline(spark, tables_dir, params).price_matches.select(
        *LINE_ID, F.col("sql_worksheet_no").alias("worksheet_no"), "sql_fashion_style_number", "sql_skn_no",
        "sql_not_missing", "sql_shape_orig", "sql_exists")


def join_attach_cs(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Claim lines of cost-update tickets matched to cost truth (one row per matching pair)."""
    return pipeline(spark, tables_dir, params).cost_matches.select(
        *LINE_ID, "cost_change", "cs_fashion_style_no", "cs_item_id", "cs_sql_not_missing", "cs_sql_shape_orig",
        "cs_sql_exists")


def audit_id() -> list:
    """Identity columns of a line-audit row."""
    return [*LINE_ID, F.col("sql_worksheet_no").alias("worksheet_no"), "cost_change"]


def line_audit(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Every claim line with its price and cost truth side by side."""
    return line_audit_of(pipeline(spark, tables_dir, params))


def line_audit_of(p: AuditPipeline) -> DataFrame:
    return p.line_audit.select(
        *audit_id(), "sql_fashion_style_number", "sql_skn_no", "cs_fashion_style_no", "cs_item_id", "sql_shape_orig",
        "cs_sql_shape_orig", "attach_shape", "fs_count", "ticket_shape")


def _line_checks(params, spark, tables_dir, names):
    return pipeline(spark, tables_dir, params).checked_lines.select(*audit_id(), *[f"chk_{n}" for n in names])


def line_checks_truth(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Worksheet checks per line: status, date, markdown code, price type, product count and match."""
    return _line_checks(params, spark, tables_dir, ["sql_ws_status", "effective_date", "markdown_code",
                                                    "price_type_code", "fhs_count", "fhs_dir"])


def line_checks_price(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Price checks per line: percent, regular, cancel and penny price, truth presence."""
    return _line_checks(params, spark, tables_dir, ["perc", "reg_price", "cancel_price", "penny_price",
                                                    "reg_price_missing", "pct_missing"])


def line_checks_cost(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Cost checks per line: active date, product count, status, amount, presence."""
    return _line_checks(params, spark, tables_dir, ["cs_active_date", "cs_fhs_count", "cs_status", "cs_costcng",
                                                    "cs_dol_missing"])


def check_counts(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Per ticket and check: matching, mismatching and undecided lines and the ticket flag."""
    return pipeline(spark, tables_dir, params).gated_counts.select(
        "fs_ticketid", "check_name", "matches", "mismatches", "nulls", "flag")


def gate_checks(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Ticket flags with the checks the ticket's type does not use switched off."""
    return pipeline(spark, tables_dir, params).gated_counts.select(
        "fs_ticketid", "check_name", "flag", "excluded", "gated_flag")


def missing_truth(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Per ticket: claim lines without price truth and whether price and cost truth exist."""
    wide = pipeline(spark, tables_dir, params).ticket_counts
    return wide.select(
        "fs_ticketid", "attach_shape", "sql_missing_ct",
        (F.col("sql_missing_ct") == F.col("attach_shape")).alias("full_sql_missing"),
        ((F.col("sql_shape_orig") > 0) & (F.col("sql_missing_ct") > 0)).alias("partial_sql_missing"),
        (F.col("sql_shape_orig") > 0).alias("sql_exists"),
        (F.col("cs_sql_shape_orig") > 0).alias("cs_exists"),
    )


def style_level_truth(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Price truth lines that name only a style, one row per current item of the style."""
    p = pipeline(spark, tables_dir, params)
    return truth.style_items(p.price_truth, p.source.item_master())


# ---- verdict ---------------------------------------------------------------------------
def failing_lines(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Line-audit rows failing each raised, used check of a ticket."""
    return pipeline(spark, tables_dir, params).failing_lines.select(
        "fs_ticketid", "check_name", "fs_uk", "source_file", "sheet_no", "row_no",
        F.col("sql_worksheet_no").alias("worksheet_no"), "cost_change")


def ws_by_vendor(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Truth worksheet numbers per ticket, side and vendor."""
    return pipeline(spark, tables_dir, params).ws_by_vendor


def check_summary(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Failed checks summarised by worksheet and vendor with the affected styles."""
    return pipeline(spark, tables_dir, params).check_summary


FULL_AUDIT_COLUMNS = [
    "fs_ticketid", "fs_po_agent", "fs_price_change_type_cleaned", "fs_markdown_code", "fs_cost_updates_req_flag",
    *[f"pass_{n}" for n in config.CHECKS], "chk_all_flags_match", "flags_count_matched", "flags_count_failed",
    "failed_reasons", "pass_reasons",
]


def full_audit(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """The verdict: one row per audited ticket with pass/fail per check, counts and reasons."""
    return pipeline(spark, tables_dir, params).full_audit.select(*FULL_AUDIT_COLUMNS)


def no_data_tickets(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Tickets that cannot be audited for lack of price or required cost truth."""
    return pipeline(spark, tables_dir, params).no_data_tickets.drop("fs_ticket_ts")


def exploded_summary(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Exception table: one row per failed check, worksheet, vendor and style."""
    return pipeline(spark, tables_dir, params).exploded_summary


def audit_changes(spark: SparkSession, tables_dir: str, params: AuditParams | None = None,
                  cutoff: dt.datetime = dt.datetime(2026, 12, 15)) -> DataFrame:
    """What changed since an audit at ``cutoff`` (UTC): checks newly passed or failed, tickets that came or went."""
    now = pipeline(spark, tables_dir, params)
    then = AuditPipeline(spark, EarlierTables(spark, tables_dir, cutoff), params)
    # Workbooks are the same in both, so their claim lines are read once.
    then.file_status, then.attach_lines = now.file_status, now.attach_lines
    return worklists.verdict_changes(then.full_audit, now.full_audit)


def correction_list(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """For every failed value check, what the ticket asks for and what the warehouse holds."""
    p = pipeline(spark, tables_dir, params)
    return worklists.corrections(p.failing_lines, p.full_audit)


def unclaimed_truth(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Price and cost changes on a ticket's worksheets that none of its claim lines asked for."""
    p = pipeline(spark, tables_dir, params)
    return worklists.unclaimed_truth(p.claims, p.price_truth, p.cost_truth)


def audit_coverage(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Whether each saved ticket was audited and, if not, at which step it dropped out."""
    p = pipeline(spark, tables_dir, params)
    urls = p.ticket_table.select(F.col("unique_key").alias("fs_uk"), "url")
    window = tickets.tickets_between(p.latest_tickets, p.params.start, p.params.end)
    return worklists.coverage(p.latest_tickets, window, tickets.subject_filter_condition(), p.projection.join(urls, "fs_uk"), p.claims,
                              p.full_audit, p.no_data_tickets)


def wide_audit(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """The whole audit of a ticket in one row: request, verdict, truth values, counts and readable summaries."""
    from claimcheck.operators import legacy
    p = pipeline(spark, tables_dir, params)
    return worklists.wide_report(p.full_audit, p.projection, p.line_audit, p.gated_counts, legacy.audit_value_lists(p.line_audit, p.full_audit),
                                 p.check_summary)


# ---- search and records ------------------------------------------------------------------
DEFAULT_SEARCH_TERM = "markdown"
DEFAULT_NUMBER_TERM = "$1,000"
DEFAULT_JSON_KEY = "id"


def search_cells(spark: SparkSession, tables_dir: str, term: str = DEFAULT_SEARCH_TERM,
                 case_sensitive: bool = False) -> DataFrame:
    """Cells containing ``term``."""
    from claimcheck.operators import search
    return search.search_cells(TableSource(spark, tables_dir).sheet_cells(), term, case_sensitive)


def search_rows(spark: SparkSession, tables_dir: str, term: str = DEFAULT_SEARCH_TERM,
                case_sensitive: bool = False) -> DataFrame:
    """Rows with a cell containing ``term``."""
    from claimcheck.operators import search
    return search.search_rows(TableSource(spark, tables_dir).sheet_cells(), term, case_sensitive)


def search_dirty_numbers(spark: SparkSession, tables_dir: str, term: str = DEFAULT_NUMBER_TERM) -> DataFrame:
    """Cells holding the number of ``term`` despite currency signs or commas."""
    from claimcheck.operators import search
    return search.search_dirty_numbers(TableSource(spark, tables_dir).sheet_cells(), term)


def replace_substring(spark: SparkSession, tables_dir: str, old: str = "N/A", new: str = "") -> DataFrame:
    """Cells with every occurrence of ``old`` replaced by ``new``."""
    from claimcheck.operators import search
    return search.replace_substring(TableSource(spark, tables_dir).sheet_cells(), old, new)


def flatten_ticket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Path and value pairs of every ticket record."""
    from claimcheck.operators import records
    return records.flatten_ticket(pipeline(spark, tables_dir).latest_tickets)


def json_key_scan(spark: SparkSession, tables_dir: str, key: str = DEFAULT_JSON_KEY,
                  return_all: bool = True) -> DataFrame:
    """Every value of ``key`` anywhere in the ticket records, with its path."""
    from claimcheck.operators import records
    return records.json_key_scan(pipeline(spark, tables_dir).latest_tickets, key, return_all)


def sanitize_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket records with HTML cleaned out of every text."""
    from claimcheck.operators import records
    return records.sanitize_record(pipeline(spark, tables_dir).latest_tickets)


# ---- quality and older rules -------------------------------------------------------------
def truth_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replicated rows of the truth detail tables."""
    from claimcheck.operators import quality
    src = TableSource(spark, tables_dir)
    return quality.truth_duplicates({"price_worksheet_lines": src.price_worksheet_lines(),
                                     "cost_change_lines": src.cost_change_lines()})


def stale_truth_worksheets(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Claimed worksheets outside the look-back ('stale') or not in the warehouse ('absent')."""
    from claimcheck.operators import quality
    p = pipeline(spark, tables_dir, params)
    return quality.stale_truth_worksheets(p.worksheet_set, p.projection, p.source.price_worksheets(),
                                          p.source.cost_changes(), p.params.truth_since)


def ticket_worksheet_reconcile(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Per ticket row, the claimed worksheets that found no truth, in ticket order."""
    from claimcheck.operators import quality
    p = pipeline(spark, tables_dir, params)
    return quality.ticket_worksheet_reconcile(p.projection, p.price_truth, p.cost_truth)


def _all_ticket_projection(p: AuditPipeline) -> DataFrame:
    table = p.stage(tickets.build_ticket_table(p.latest_tickets, p.params.run_prefix))
    return tickets.ticket_projection(table)


def worksheet_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worksheet numbers claimed by two or more tickets (all latest tickets)."""
    from claimcheck.operators import quality
    return quality.worksheet_reuse(_all_ticket_projection(pipeline(spark, tables_dir)))


def shared_worksheet_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets connected through shared worksheet numbers, with group id and size."""
    from claimcheck.operators import quality
    p = pipeline(spark, tables_dir)
    return quality.shared_worksheet_groups(_all_ticket_projection(p), p.stage)


def truth_latency(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Hours from ticket creation to the first insert of its claimed price worksheets."""
    from claimcheck.operators import quality
    p = pipeline(spark, tables_dir, params)
    return quality.truth_latency(p.projection, p.latest_tickets, p.source.price_worksheets())


def join_contains_price(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Older rule: lines matched to truth whose key contains the line's key, with price equality."""
    from claimcheck.operators import legacy
    p = pipeline(spark, tables_dir, params)
    return legacy.join_contains_price(p.attach_lines, p.price_truth)


def join_clean_key(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Older rule: lines matched to truth through one normalised text key."""
    from claimcheck.operators import legacy
    p = pipeline(spark, tables_dir, params)
    return legacy.join_clean_key(p.attach_lines, p.price_truth)


def ticket_sql_metrics(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Older per-ticket truth metrics."""
    from claimcheck.operators import legacy
    p = pipeline(spark, tables_dir, params)
    return legacy.ticket_sql_metrics(p.price_truth, p.ticket_attributes)


def price_diff_top3(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Penny markdown tickets: top three truth price differences and the all-penny test."""
    from claimcheck.operators import legacy
    p = pipeline(spark, tables_dir, params)
    return legacy.price_diff_top3(p.price_truth, p.ticket_attributes)


def perc_match_counts(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Older percent check counts for perm markdown tickets."""
    from claimcheck.operators import legacy
    return legacy.perc_match_counts(pipeline(spark, tables_dir, params).price_matches)


def ticket_pct_fallback(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Claimed percent per line, from the ticket when no line has one."""
    from claimcheck.operators import legacy
    return legacy.ticket_pct_fallback(pipeline(spark, tables_dir, params).claims)


def audit_value_lists(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Readable truth value lists of every audited ticket."""
    from claimcheck.operators import legacy
    p = pipeline(spark, tables_dir, params)
    return legacy.audit_value_lists(p.line_audit, p.full_audit)


# ---- reports -----------------------------------------------------------------------------
def agent_scorecard(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Scorecard per purchase-order agent."""
    from claimcheck.operators import insight
    p = pipeline(spark, tables_dir, params)
    return insight.agent_scorecard(p.full_audit, p.no_data_tickets)


def check_failure_rates(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Failure rate of each check per price-change type."""
    from claimcheck.operators import insight
    return insight.check_failure_rates(pipeline(spark, tables_dir, params).full_audit)


def vendor_exceptions(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Departments and vendors ranked by exception rows."""
    from claimcheck.operators import insight
    return insight.vendor_exceptions(pipeline(spark, tables_dir, params).exploded_summary)


def daily_audit_trend(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Audit outcomes per ticket creation day."""
    from claimcheck.operators import insight
    p = pipeline(spark, tables_dir, params)
    return insight.daily_audit_trend(p.full_audit, p.no_data_tickets)


def conflicting_claims(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Items claimed by several tickets at different new retail prices."""
    from claimcheck.operators import insight
    return insight.conflicting_claims(pipeline(spark, tables_dir, params).claims)


def markdown_depth_by_dept(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Claimed permanent markdown depth per department."""
    from claimcheck.operators import insight
    return insight.markdown_depth_by_dept(pipeline(spark, tables_dir, params).claims)


def largest_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten tickets by claim lines."""
    from claimcheck.operators import insight
    return insight.largest_tickets(pipeline(spark, tables_dir).attach_lines)


def approx_distinct_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct products claimed per ticket."""
    from claimcheck.operators import insight
    return insight.approx_distinct_products(pipeline(spark, tables_dir).attach_lines)


def approx_top_price_diffs(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """Most frequent truth price differences within the look-back."""
    from claimcheck.operators import insight
    p = pipeline(spark, tables_dir, params)
    return insight.top_price_diffs(p.source.price_worksheets(), p.source.price_worksheet_lines(),
                                   p.params.truth_since)


def data_health_score(spark: SparkSession, tables_dir: str, params: AuditParams | None = None) -> DataFrame:
    """One overall data health score for the run."""
    from claimcheck.operators import insight
    p = pipeline(spark, tables_dir, params)
    return insight.data_health_score(p.file_status, p.attach_lines, p.line_audit, p.full_audit, p.no_data_tickets)
