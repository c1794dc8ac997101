"""Ticket records: latest versions, selection, the flat ticket table and its audit fields."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimcheck import config
from claimcheck.functions.fields import custom_field, first_field_by_prefix
from claimcheck.functions.numbers import first_digits_pct
from claimcheck.functions.text import clean_html, strip_ws
from claimcheck.functions.times import utc
from claimcheck.operators.ordering import global_row_number

ISO_UTC = "yyyy-MM-dd'T'HH:mm:ssX"
TICKET_COLUMNS = [
    "id", "subject", "description_html", "status", "created_at", "updated_at", "fetched_at",
    "service_item_name", "custom_fields", "attachments", "conversation_attachment_ids",
]


def parse_iso_utc(col: Column) -> Column:
    """ISO text ending in Z (or an offset) as a timestamp; text that does not parse gives null."""
    return F.try_to_timestamp(strip_ws(col), F.lit(ISO_UTC))


def latest_tickets(raw: DataFrame) -> DataFrame:
    """One row per ticket id: the version with the latest updated_at, then latest fetched_at.

    A grouped ``max_by`` aggregates map-side before the shuffle, so an id saved many times
    costs one row per partition in the exchange. Rows equal in id, updated_at and
    fetched_at are copies, so whichever of them wins gives the same row.
    """
    parsed = raw.select(
        "id",
        F.struct(
            F.col("id"), F.col("subject"), F.col("description_html"), F.col("status"),
            parse_iso_utc(F.col("created_at")).alias("created_at"),
            parse_iso_utc(F.col("updated_at")).alias("updated_at"),
            F.col("fetched_at"), F.col("service_item_name"), F.col("custom_fields"),
            F.col("attachments"), F.col("conversation_attachment_ids"),
        ).alias("rec"),
    )
    order = F.struct(F.col("rec.updated_at"), F.col("rec.fetched_at"))
    best = parsed.groupBy("id").agg(F.max_by("rec", order).alias("rec"))
    return best.select("rec.*")


def duplicate_tickets(raw: DataFrame, assert_unique: bool = False) -> DataFrame:
    """Ticket ids saved more than once: copies and distinct updated_at texts."""
    dupes = (raw.groupBy("id")
             .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("updated_at").alias("versions"))
             .where(F.col("copies") > 1))
    if assert_unique and not dupes.isEmpty():
        raise ValueError("ticket ids are not unique")
    return dupes


def tickets_between(latest: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Tickets created strictly between ``start`` and ``end``; a null bound is open."""
    cond = F.col("created_at").isNotNull()
    if start is not None:
        cond = cond & (F.col("created_at") > utc(start))
    if end is not None:
        cond = cond & (F.col("created_at") < utc(end))
    return latest.where(cond)


def subject_filter_condition() -> Column:
    """Price-change tickets new for audit: subject and audit status tests."""
    squeezed = F.lower(F.regexp_replace(F.col("subject"), r"(?U)\s+", ""))
    status = F.lower(strip_ws(custom_field(F.col("custom_fields"), "audit_status_1")))
    return F.coalesce(
        F.contains(squeezed, F.lit("pricechange"))
        & ~F.contains(squeezed, F.lit("external"))
        & (status == F.lit("new")),
        F.lit(False),
    )


def attachment_urls(t: DataFrame) -> Column:
    """Attachment URLs in list order; built from conversation attachment ids when there are none."""
    from_attachments = F.transform(F.col("attachments"), lambda a: a["canonical_url"])
    from_ids = F.transform(
        F.coalesce(F.col("conversation_attachment_ids"), F.array().cast("array<bigint>")),
        lambda i: F.concat(F.lit(config.ATTACHMENT_URL_BASE), i.cast("string")),
    )
    return F.when(F.coalesce(F.size(F.col("attachments")), F.lit(0)) > 0, from_attachments).otherwise(from_ids)


def build_ticket_table(selected: DataFrame, run_prefix: str) -> DataFrame:
    """Flat ticket table: one row per (ticket, attachment URL) with a unique row key.

    A ticket without URLs keeps one row with a null URL. The key numbers rows over the
    whole table in (ticket id, URL position) order.
    """
    fields = F.col("custom_fields")
    base = selected.select(
        F.col("id").alias("ticket_id"),
        "created_at",
        "subject",
        attachment_urls(selected).alias("urls"),
        first_field_by_prefix(fields, "buyer_", config.PREFIX_TOP_N, config.PREFIX_MAX_KEY_LEN).alias("buyer"),
        first_field_by_prefix(fields, "department_", config.PREFIX_TOP_N, config.PREFIX_MAX_KEY_LEN).alias("department"),
        *[custom_field(fields, name).alias(f"field_{name}") for name in config.TICKET_FIELDS],
    )
    exploded = base.select(
        "*", F.posexplode_outer("urls").alias("url_pos", "url")
    ).withColumn("url_count", F.size("urls").cast("int")).drop("urls")
    exploded = exploded.withColumn(
        "url_last_part",
        F.when(F.col("url").isNull(), F.lit("None")).otherwise(F.element_at(F.split(F.col("url"), "/"), -1)),
    ).withColumn("_pos", F.coalesce(F.col("url_pos"), F.lit(-1)))
    numbered = global_row_number(exploded, ["ticket_id", "_pos"], "_rn")
    keyed = numbered.withColumn(
        "unique_key",
        F.format_string("%s_%d_%s_%08d", F.lit(run_prefix), F.col("ticket_id"), F.col("url_last_part"), F.col("_rn")),
    )
    return keyed.select(
        "unique_key", "ticket_id", "created_at", "subject", "url", "url_count", "url_last_part",
        "buyer", "department", *[f"field_{name}" for name in config.TICKET_FIELDS],
    )


def markdown_code(col: Column) -> Column:
    """Markdown text to the worksheet reason code; unknown text gives 99."""
    mapping = F.create_map(*[x for k, v in config.MARKDOWN_CODES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.element_at(mapping, col), F.lit(config.UNKNOWN_MARKDOWN_CODE)).cast("int")


def effective_date(col: Column) -> Column:
    """Effective date written as yyyy-mm-dd or MM/DD/YYYY; anything else gives null."""
    text = strip_ws(col)
    return F.coalesce(F.try_to_date(text, "yyyy-MM-dd"), F.try_to_date(text, "MM/dd/yyyy"))


def worksheet_numbers(text: Column) -> Column:
    """Worksheet text split at newlines, trimmed, kept when all ASCII digits and longer than 3."""
    pieces = F.transform(F.split(text, "\n"), lambda p: strip_ws(p))
    return F.coalesce(
        F.filter(pieces, lambda p: F.regexp_like(p, F.lit("^[0-9]+$")) & (F.length(p) > 3)),
        F.array().cast("array<string>"),
    )


def ticket_projection(ticket_table: DataFrame) -> DataFrame:
    """Audit fields of every ticket row: cleaned type, codes, dates, cost flag, percent, worksheets."""
    cost_flag = F.coalesce(
        F.lower(strip_ws(F.col("field_cost_updates"))).startswith("yes"), F.lit(False))
    ws_all = worksheet_numbers(F.col("field_pcw_worksheet_details"))
    return ticket_table.select(
        F.col("unique_key").alias("fs_uk"),
        F.col("ticket_id").alias("fs_ticketid"),
        F.col("field_po_agent_details").alias("fs_po_agent"),
        F.col("field_audit_status_1").alias("fs_audit_status"),
        F.col("field_cost_updates").alias("fs_cost_updates"),
        F.lower(strip_ws(F.col("field_price_change_type"))).alias("fs_price_change_type_cleaned"),
        markdown_code(F.col("field_markdown")).alias("fs_markdown_code"),
        effective_date(F.col("field_effective_due_date_mmddyyyy")).alias("fs_effective_date"),
        cost_flag.alias("fs_cost_updates_req_flag"),
        first_digits_pct(F.col("field_percent_off")).alias("fs_percent_off2"),
        ws_all.alias("ws_all"),
        "url_last_part",
        F.col("created_at").alias("fs_ticket_ts"),
    ).withColumn(
        "ws_pcw", F.filter("ws_all", lambda w: w.cast("double") < config.COST_CHANGE_FLOOR)
    ).withColumn(
        "ws_cs",
        F.when(F.col("fs_cost_updates_req_flag"),
               F.filter("ws_all", lambda w: w.cast("double") >= config.COST_CHANGE_FLOOR))
        .otherwise(F.array().cast("array<string>")),
    )


def worksheet_set(projection: DataFrame) -> DataFrame:
    """Distinct (worksheet_no, kind) the tickets claim: 'pcw' price worksheets, 'cs' cost changes."""
    pcw = projection.select(F.explode("ws_pcw").alias("w"), F.lit("pcw").alias("kind"))
    cs = projection.select(F.explode("ws_cs").alias("w"), F.lit("cs").alias("kind"))
    return (pcw.unionByName(cs)
            .select(F.col("w").try_cast("bigint").alias("worksheet_no"), "kind")
            .where(F.col("worksheet_no").isNotNull())
            .distinct())


def ticket_worksheet_bridge(projection: DataFrame, ticket_table: DataFrame) -> DataFrame:
    """(ticket, row key, worksheet text) for every trimmed worksheet piece longer than 3."""
    rows = ticket_table.select(
        F.col("unique_key").alias("fs_uk"), F.col("ticket_id").alias("fs_ticketid"),
        F.col("field_pcw_worksheet_details").alias("text"))
    return rows.select(
        "fs_ticketid", "fs_uk", F.explode(F.split("text", "\n")).alias("piece")
    ).select("fs_ticketid", "fs_uk", strip_ws(F.col("piece")).alias("worksheet")).where(
        F.length("worksheet") > 3)


def with_ticket_totals(rows: DataFrame, totals: DataFrame, ticket: str = "fs_ticketid") -> DataFrame:
    """``rows`` with the totals of their ticket, where ``totals`` has one short row per ticket.

    The totals go to the rows: dealing the rows by ticket would put all lines of a very large
    ticket into one task.
    """
    return rows.join(F.broadcast(totals), ticket, "left")


def custom_fields_by_prefix(latest: DataFrame, prefix: str) -> DataFrame:
    """Every non-null custom field whose name starts with ``prefix``, with its 1-based position."""
    return latest.select("id", F.posexplode("custom_fields").alias("pos", "f")).where(
        F.col("f.name").startswith(prefix) & F.col("f.value").isNotNull()
    ).select(
        "id", (F.col("pos") + 1).cast("int").alias("field_position"),
        F.col("f.name").alias("name"), F.col("f.value").alias("field_value"))


def first_prefixed_field(latest: DataFrame, prefix: str) -> DataFrame:
    """Per ticket the first custom field with a value whose name starts with ``prefix``, and its 1-based position."""
    places = F.transform("custom_fields", lambda f, i: F.struct(
        (i + 1).cast("int").alias("pos"), f["name"].alias("name"), f["value"].alias("value")))
    first = F.get(F.filter(places, lambda f: f["name"].startswith(prefix) & f["value"].isNotNull()), 0)
    return latest.select("id", first.alias("f")).select(
        "id", F.col("f.pos").alias("field_position"), F.col("f.name").alias("name"), F.col("f.value").alias("field_value"))


def description_text(latest: DataFrame) -> DataFrame:
    return latest.select("id", clean_html(F.col("description_html")).alias("description_text"))


# DuckDB statements of the ticket queries, used as independent checks.
LATEST_TICKETS_SQL = """
select * from tickets
qualify row_number() over (
  partition by id
  order by try_strptime(updated_at, '%Y-%m-%dT%H:%M:%SZ') desc nulls last, fetched_at desc) = 1
"""

REPEATED_TICKETS_SQL = """
select id, count(*) as copies, count(distinct updated_at) as versions
from tickets group by id having count(*) > 1
"""

BUYER_FIELDS_SQL = f"""
with latest as ({LATEST_TICKETS_SQL})
select id, i as field_position, custom_fields[i].name as name, custom_fields[i].value as field_value
from latest, unnest(generate_series(1, len(custom_fields))) as t(i)
where starts_with(custom_fields[i].name, 'buyer_') and custom_fields[i].value is not null
"""

NEW_PRICE_CHANGE_TICKETS_SQL = f"""
with latest as ({LATEST_TICKETS_SQL})
select id from latest
where contains(lower(regexp_replace(subject, '\\s+', '', 'g')), 'pricechange')
  and not contains(lower(regexp_replace(subject, '\\s+', '', 'g')), 'external')
  and lower(regexp_replace(list_filter(custom_fields, lambda f: f.name = 'audit_status_1')[1].value,
                           '^\\s+|\\s+$', '', 'g')) = 'new'
"""

TICKETS_CREATED_SINCE_2026_SQL = f"""
with latest as ({LATEST_TICKETS_SQL})
select id, try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') as created_at from latest
where try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') > timestamp '2026-01-01 00:00:00'
"""


def _sql_field(name: str) -> str:
    return f"list_filter(custom_fields, lambda f: f.name = '{name}')[1].value"


def _sql_trim(text: str) -> str:
    return f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"


_SQL_PCT_DIGITS = f"regexp_extract({_sql_field('percent_off')}, '(\\d+)', 1)"

# Audit fields of every ticket row of the default run (tickets created after 2026-01-01,
# key prefix 'run'), with the URL's last part the row's workbook is found by.
TICKET_ROWS_SQL = f"""
with latest as ({LATEST_TICKETS_SQL}),
selected as (
  select * from latest
  where contains(lower(regexp_replace(subject, '\\s+', '', 'g')), 'pricechange')
    and not contains(lower(regexp_replace(subject, '\\s+', '', 'g')), 'external')
    and lower({_sql_trim(_sql_field('audit_status_1'))}) = 'new'
    and try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') > timestamp '2026-01-01 00:00:00'),
with_urls as (
  select *,
    case when len(attachments) > 0 then list_transform(attachments, lambda a: a.canonical_url)
         else list_transform(coalesce(conversation_attachment_ids, []),
                             lambda i: '{config.ATTACHMENT_URL_BASE}' || i) end as urls
  from selected),
exploded as (
  select id, custom_fields, pos, urls[pos] as url
  from with_urls, unnest(generate_series(1, greatest(len(urls), 1))) as t(pos)),
keyed as (
  select *, coalesce(regexp_extract(url, '[^/]*$'), 'None') as last_part,
    row_number() over (order by id, pos) as rn
  from exploded),
projected as (
  select 'run_' || id || '_' || last_part || '_' || lpad(rn::varchar, 8, '0') as fs_uk, id as fs_ticketid,
    last_part as url_last_part,
    {_sql_field('po_agent_details')} as fs_po_agent, {_sql_field('audit_status_1')} as fs_audit_status,
    {_sql_field('cost_updates')} as fs_cost_updates,
    lower({_sql_trim(_sql_field('price_change_type'))}) as fs_price_change_type_cleaned,
    case {_sql_field('markdown')} when 'Regular' then 21 when '1st Markdown' then 22 when '2nd Markdown' then 23
      when 'Final (Used for Penny Markdowns)' then 24 else 99 end as fs_markdown_code,
    coalesce(try_strptime({_sql_trim(_sql_field('effective_due_date_mmddyyyy'))}, '%Y-%m-%d'),
             try_strptime({_sql_trim(_sql_field('effective_due_date_mmddyyyy'))}, '%m/%d/%Y'))::date
      as fs_effective_date,
    coalesce(starts_with(lower({_sql_trim(_sql_field('cost_updates'))}), 'yes'), false) as fs_cost_updates_req_flag,
    case when {_SQL_PCT_DIGITS} <> '' then
      (case when cast({_SQL_PCT_DIGITS} as double) >= 1 then cast({_SQL_PCT_DIGITS} as double) / 100
            else cast({_SQL_PCT_DIGITS} as double) end) end as fs_percent_off2,
    coalesce(list_filter(list_transform(string_split({_sql_field('pcw_worksheet_details')}, chr(10)),
                                        lambda s: {_sql_trim('s')}),
                         lambda s: regexp_full_match(s, '[0-9]+') and length(s) > 3), []) as ws_all
  from keyed)
select *, list_filter(ws_all, lambda w: cast(w as double) < {config.COST_CHANGE_FLOOR}) as ws_pcw,
  case when fs_cost_updates_req_flag then list_filter(ws_all, lambda w: cast(w as double) >= {config.COST_CHANGE_FLOOR})
       else [] end as ws_cs
from projected
"""

TICKET_PROJECTION_SQL = f"""
select fs_uk, fs_ticketid, fs_po_agent, fs_audit_status, fs_cost_updates, fs_price_change_type_cleaned,
  fs_markdown_code, fs_effective_date, fs_cost_updates_req_flag, fs_percent_off2, ws_all, ws_pcw, ws_cs
from ({TICKET_ROWS_SQL})
"""
