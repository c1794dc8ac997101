"""Spreadsheet intake: header discovery over the cell table and claim-line extraction.

Workbooks arrive as one row per non-empty cell. Headers are data here: a header row is
found by joining normalised cell text to the synonym table, and the data rows below it
are pivoted into the canonical claim schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimcheck import config
from claimcheck.functions.numbers import PADDED_DECIMAL_PATTERN, integer_text_of, round_half_even, scale_pct
from claimcheck.functions.text import blank_to_null, normalize_header


# All-nines styles. Longer ones are no whole number of nines as a double (sixteen nines read as 10 ** 16).
_PLACEHOLDER_STYLES = [10 ** digits - 1 for digits in range(1, 16)]


def _required() -> Column:
    return F.array(*[F.lit(c) for c in config.REQUIRED_COLUMNS])


def _empty() -> Column:
    return F.array().cast("array<string>")


def canonical_headers(cells: DataFrame, synonyms: DataFrame, max_row: int | None = None) -> DataFrame:
    """Cells whose normalised text is a known header spelling, with the canonical name.

    ``max_row`` limits the scan to the rows that can hold a header (pushed to the reader).
    """
    if max_row is not None:
        cells = cells.where(F.col("row_no") <= max_row)
    norm = cells.select(
        "file", "sheet_no", "row_no", "col_no", normalize_header(F.col("cell_value")).alias("norm"))
    syn = synonyms.select(F.col("synonym").alias("norm"), "canonical")
    return norm.where(F.col("norm") != "").join(syn, "norm").select(
        "file", "sheet_no", "row_no", "col_no", "canonical")


def header_candidates(cells: DataFrame) -> DataFrame:
    """Valid header candidates (file, sheet_no, h): the sheet has a cell in rows h+1..h+5."""
    last = config.MAX_HEADER_ROW + config.HEADER_LOOKAHEAD_ROWS
    rows = cells.where((F.col("row_no") >= 1) & (F.col("row_no") <= last)).select(
        "file", "sheet_no", "row_no").distinct()
    return rows.select(
        "file", "sheet_no",
        F.explode(F.sequence(
            F.greatest(F.col("row_no") - config.HEADER_LOOKAHEAD_ROWS, F.lit(0)),
            F.least(F.col("row_no") - 1, F.lit(config.MAX_HEADER_ROW)),
        )).alias("h"),
    ).distinct()


def _best_candidates(cells: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Per file with a candidate: ``chosen`` (first complete (sheet_no, h)) and ``closest``
    (first candidate with the fewest missing names, with that missing set)."""
    names = canonical_headers(cells, synonyms, config.MAX_HEADER_ROW).groupBy(
        "file", "sheet_no", F.col("row_no").alias("h")).agg(F.collect_set("canonical").alias("names"))
    cands = header_candidates(cells).join(names, ["file", "sheet_no", "h"], "left").select(
        "file", "sheet_no", "h",
        F.array_sort(F.array_except(_required(), F.coalesce(F.col("names"), _empty()))).alias("missing"),
    ).withColumn("n_missing", F.size("missing"))
    return cands.groupBy("file").agg(
        F.min(F.when(F.col("n_missing") == 0, F.struct("sheet_no", "h"))).alias("chosen"),
        F.min(F.struct("n_missing", "sheet_no", "h", "missing")).alias("closest"),
    )


def header_rows(cells: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Per file with a candidate: its header row, the chosen one when complete (``found``),
    else the closest candidate. Columns: file, sheet_no, header_row, found."""
    best = _best_candidates(cells, synonyms)
    row = F.coalesce(F.col("chosen"), F.struct(F.col("closest.sheet_no"), F.col("closest.h")))
    return best.select(
        "file", row.getField("sheet_no").alias("sheet_no"), row.getField("h").alias("header_row"),
        F.col("chosen").isNotNull().alias("found"))


def header_discovery(cells: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Per file: the first valid (sheet, row) carrying all required columns, or what is missing.

    Only rows 0..25 of the cells are read. Candidates are ranked by (sheet_no, h); when none
    is complete, the report gives the missing set of the first candidate with the fewest
    missing names.
    """
    best = _best_candidates(cells, synonyms)
    files = cells.select("file").distinct()
    return files.join(best, "file", "left").select(
        "file",
        F.col("chosen").isNotNull().alias("found"),
        F.col("chosen.sheet_no").alias("sheet_no"),
        F.col("chosen.h").alias("header_row"),
        F.when(F.col("chosen").isNotNull(), _empty())
        .otherwise(F.coalesce(F.col("closest.missing"), _empty())).alias("missing"),
    )


def ticket_id_from_file(file: Column) -> Column:
    """Ticket id of an attachment file: second '_' piece after removing 'fixed_' (any case)."""
    return F.get(F.split(F.regexp_replace(file, "(?i)fixed_", ""), "_"), 1).try_cast("bigint")


def attachment_id_from_file(file: Column) -> Column:
    """Attachment id: third '_' piece, without its '.xlsx' ending."""
    piece = F.get(F.split(F.regexp_replace(file, "(?i)fixed_", ""), "_"), 2)
    return F.regexp_replace(piece, r"(?i)\.xlsx$", "").try_cast("bigint")


def file_status(discovery: DataFrame) -> DataFrame:
    """Header discovery plus file ids and the ready flag (header found and a ticket id)."""
    return discovery.withColumn("ticket_id", ticket_id_from_file(F.col("file"))).withColumn(
        "attachment_id", attachment_id_from_file(F.col("file"))).withColumn(
        "ready", F.col("found") & F.col("ticket_id").isNotNull())


def issue_files(status: DataFrame) -> DataFrame:
    """Unusable files: no complete header or no ticket id in the name."""
    return status.where(~F.col("ready")).select(
        "file", "ticket_id",
        F.when(F.col("ticket_id").isNull(), F.lit("bad file name")).otherwise(F.lit("schema mismatch")).alias("reason"),
        "missing",
        F.size("missing").cast("int").alias("missing_count"),
    )


def column_map(cells: DataFrame, synonyms: DataFrame, ready: DataFrame) -> DataFrame:
    """For every ready file: each required column's source column (leftmost header cell)."""
    heads = canonical_headers(cells, synonyms, config.MAX_HEADER_ROW).where(
        F.col("canonical").isin(config.REQUIRED_COLUMNS))
    hdr = ready.select("file", "sheet_no", "header_row", "ticket_id", "attachment_id")
    return heads.join(hdr, ["file", "sheet_no"]).where(F.col("row_no") == F.col("header_row")).groupBy(
        "file", "sheet_no", "header_row", "ticket_id", "attachment_id", "canonical"
    ).agg(F.min("col_no").alias("col_no"))


def raw_claim_rows(cells: DataFrame, cmap: DataFrame) -> DataFrame:
    """Data rows of the mapped files pivoted to the required columns (raw text, blanks
    nulled), kept when at least three required values are present.

    ``cmap`` is ``column_map`` output, which gives each required column exactly one source
    column, so a data row holds at most one cell per canonical name and a conditional
    ``max`` per column reads it (partial aggregation map-side, no object buffers). The map's few
    short rows per file go to the cells, which are not shuffled to meet them.
    """
    data = cells.select("file", "sheet_no", "row_no", "col_no", "cell_value").join(
        F.broadcast(cmap), ["file", "sheet_no", "col_no"]).where(F.col("row_no") > F.col("header_row"))
    value = blank_to_null(F.col("cell_value"))
    # Maxima of text are aggregated in sorted order; with the row number first, most comparisons end at one integer.
    pivot = data.groupBy("row_no", "attachment_id", "ticket_id", "sheet_no", "file").agg(
        *[F.max(F.when(F.col("canonical") == c, value)).alias(c) for c in config.REQUIRED_COLUMNS])
    filled = sum((F.col(c).isNotNull().cast("int") for c in config.REQUIRED_COLUMNS), F.lit(0))
    return pivot.withColumn("filled_cols", filled.cast("int")).where(
        F.col("filled_cols") >= config.MIN_FILLED_COLUMNS)


def product_key(style: Column, skn: Column) -> Column:
    """'_style_skn_', or '_skn_' when style is null; a null skn is written 'nan'."""
    skn_text = F.coalesce(skn.cast("string"), F.lit("nan"))
    return F.when(style.isNull(), F.concat(F.lit("_"), skn_text, F.lit("_"))).otherwise(
        F.concat(F.lit("_"), style.cast("string"), F.lit("_"), skn_text, F.lit("_")))


def normalize_claim_rows(raw: DataFrame) -> DataFrame:
    """Raw claim rows in the canonical typed form; all-nines placeholder styles dropped.

    Parsing runs in successive projections (text, then number, then finished value) so
    each regular expression is evaluated once per cell; the optimiser keeps projections
    apart when merging them would repeat expensive expressions. White space around a number
    is left to the pattern and the cast, which saves a pass over every cell.
    """
    ints = config.INTEGER_COLUMNS
    keep = ["ticket_id", "attachment_id", "file", "sheet_no", "row_no", "filled_cols"]
    texts = raw.select(
        *keep,
        *ints,
        F.regexp_extract(F.col("change_perc"), r"(\d+(?:\.\d+)?)", 1).alias("_pct_text"),
        F.col("change_perc").isNull().alias("_pct_null"),
        F.regexp_replace(F.col("new_retail_price"), r"[^0-9.\-]", "").alias("new_retail_price"),
        "new_cost_price",
    )
    numbers = [*ints, "new_retail_price", "new_cost_price"]
    parsed = texts.select(
        *keep, "_pct_text", "_pct_null",
        *[F.when(F.regexp_like(F.col(c), F.lit(PADDED_DECIMAL_PATTERN)), F.col(c).try_cast("double")).alias(c)
          for c in numbers],
    )
    # Tested on the number: a filter on the finished text would repeat all its parsing below the projections.
    placeholder = F.floor("fashion_style_number").isin(_PLACEHOLDER_STYLES)
    finite = parsed.where(~F.coalesce(placeholder, F.lit(False))).select(
        *keep,
        F.when(F.col("_pct_null"), F.lit(None).cast("double")).when(F.col("_pct_text") == "", F.lit(0.0))
        .otherwise(F.col("_pct_text").try_cast("double")).alias("_pct"),
        *[F.when(F.isnan(F.col(c)) | (F.abs(F.col(c)) == float("inf")), F.lit(None).cast("double"))
          .otherwise(F.col(c)).alias(c) for c in numbers],
    )
    typed = finite.select(
        "ticket_id", "attachment_id", F.col("file").alias("source_file"), "sheet_no", "row_no",
        *[integer_text_of(F.col(c)).alias(c) for c in ints],
        round_half_even(scale_pct(F.col("_pct"))).alias("change_perc"),
        "new_retail_price", "new_cost_price", "filled_cols",
    )
    return typed.withColumn("self_prod_id2", product_key(F.col("fashion_style_number"), F.col("static_skn")))


def merged_claims(ticket_table: DataFrame, ready: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of tickets with two or more ready workbooks, each with the key of the merged claim.

    ``replaced_keys`` are the ticket's row keys in row order and ``merged_key`` extends the last of them.
    """
    files = ready.select("ticket_id", "attachment_id").distinct()
    rows = ticket_table.select(
        "ticket_id", F.col("url_last_part").try_cast("bigint").alias("attachment_id"), F.col("unique_key").alias("original_key"),
    ).join(files, ["ticket_id", "attachment_id"], "left_semi")
    number = F.substring_index("original_key", "_", -1).cast("bigint")
    keys = rows.groupBy("ticket_id").agg(F.array_sort(F.collect_list(F.struct(number.alias("n"), "original_key"))).alias("keys"))
    merged = keys.where(F.size("keys") > 1).select(
        "ticket_id", F.col("keys.original_key").alias("replaced_keys"),
        F.concat(F.element_at("keys.original_key", -1), F.lit("_merged")).alias("merged_key"))
    return lines.join(rows.join(merged, "ticket_id"), ["ticket_id", "attachment_id"])


def file_sku_counts(raw: DataFrame, ready: DataFrame) -> DataFrame:
    """Per found file: kept rows and distinct (dept, mfg, style) triples of trimmed text."""
    triple = F.struct(*[F.trim(F.col(c)).alias(c) for c in
                        ["department_number", "manufacturer_number", "fashion_style_number"]])
    counts = raw.groupBy("file").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct(triple).alias("skus"))
    return ready.select("file").join(counts, "file", "left").select(
        "file", F.coalesce("row_count", F.lit(0)).alias("row_count"), F.coalesce("skus", F.lit(0)).alias("skus"))


# DuckDB statements of the header queries, used as independent checks.
_NORMALISED_CELL = r"regexp_replace(regexp_replace(lower(cell_value), '^\s+|\s+$', '', 'g'), '[ _#\-.()]', '', 'g')"

HEADER_CELLS_SQL = f"""
select c.file, c.sheet_no, c.row_no, c.col_no, s.canonical
from sheet_cells c join header_synonyms s on {_NORMALISED_CELL} = s.synonym
where {_NORMALISED_CELL} <> ''
"""

HEADER_ROWS_SQL = f"""
with heads as (
  select c.file, c.sheet_no, c.row_no as h, list(distinct s.canonical) as names
  from sheet_cells c join header_synonyms s on {_NORMALISED_CELL} = s.synonym
  where c.row_no <= 20 and {_NORMALISED_CELL} <> ''
  group by 1, 2, 3),
data_rows as (select distinct file, sheet_no, row_no from sheet_cells where row_no between 1 and 25),
cands as (
  select distinct file, sheet_no, h
  from data_rows, unnest(generate_series(greatest(row_no - 5, 0), least(row_no - 1, 20))) as t(h)),
scored as (
  select c.file, c.sheet_no, c.h,
         list_sort(list_filter(['department_number', 'manufacturer_number', 'fashion_style_number', 'static_skn',
                                'upc', 'change_perc', 'new_retail_price', 'new_cost_price'],
                               lambda x: not list_contains(coalesce(hd.names, []), x))) as missing
  from cands c left join heads hd using (file, sheet_no, h)),
best as (
  select file,
         min(case when len(missing) = 0 then sheet_no * 1000 + h end) as chosen,
         arg_min(missing, len(missing) * 1000000 + sheet_no * 1000 + h) as closest
  from scored group by file),
files as (select distinct file from sheet_cells)
select f.file, b.chosen is not null as found,
       cast(b.chosen // 1000 as integer) as sheet_no, cast(b.chosen % 1000 as integer) as header_row,
       case when b.chosen is not null then []::varchar[] else coalesce(b.closest, []::varchar[]) end as missing
from files f left join best b using (file)
"""

# A finite decimal number, exponent allowed, in DuckDB's regular expression dialect.
_SQL_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _sql_number(text: str) -> str:
    parsed = f"(case when regexp_full_match({text}, '{_SQL_DECIMAL}') then try_cast({text} as double) end)"
    return f"(case when isfinite({parsed}) then {parsed} end)"


def _sql_int_text(value: str) -> str:
    number = _sql_number(f"regexp_replace({value}, '^\\s+|\\s+$', '', 'g')")
    return f"(case when {number} is not null then cast(cast(trunc({number}) as hugeint) as varchar) end)"


_PCT_TEXT = r"regexp_extract(pct, '(\d+(?:\.\d+)?)', 1)"

CLAIM_LINES_SQL = f"""
with disc as ({HEADER_ROWS_SQL}),
ready as (
  select file, sheet_no, header_row,
    try_cast(split_part(regexp_replace(file, 'fixed_', '', 'gi'), '_', 2) as bigint) as ticket_id,
    try_cast(regexp_replace(split_part(regexp_replace(file, 'fixed_', '', 'gi'), '_', 3), '\\.xlsx$', '', 'i')
             as bigint) as attachment_id
  from disc where found),
colmap as (
  select r.file, r.sheet_no, r.header_row, r.ticket_id, r.attachment_id, s.canonical, min(c.col_no) as col_no
  from ready r
  join sheet_cells c on c.file = r.file and c.sheet_no = r.sheet_no and c.row_no = r.header_row
  join header_synonyms s on s.synonym = {_NORMALISED_CELL}
  where r.ticket_id is not null
    and s.canonical in ('department_number', 'manufacturer_number', 'fashion_style_number', 'static_skn', 'upc',
                        'change_perc', 'new_retail_price', 'new_cost_price')
  group by all),
cells as (
  select m.ticket_id, m.attachment_id, c.file, c.sheet_no, c.row_no, m.canonical,
    case when regexp_full_match(c.cell_value, '\\s*') then null else c.cell_value end as v
  from colmap m join sheet_cells c on c.file = m.file and c.sheet_no = m.sheet_no and c.col_no = m.col_no
  where c.row_no > m.header_row),
raw as (
  select ticket_id, attachment_id, file, sheet_no, row_no,
    max(case when canonical = 'department_number' then v end) as dept,
    max(case when canonical = 'manufacturer_number' then v end) as mfg,
    max(case when canonical = 'fashion_style_number' then v end) as style,
    max(case when canonical = 'static_skn' then v end) as skn,
    max(case when canonical = 'upc' then v end) as upc,
    max(case when canonical = 'change_perc' then v end) as pct,
    max(case when canonical = 'new_retail_price' then v end) as retail,
    max(case when canonical = 'new_cost_price' then v end) as cost
  from cells group by all),
filled as (
  select *, (dept is not null)::int + (mfg is not null)::int + (style is not null)::int + (skn is not null)::int
     + (upc is not null)::int + (pct is not null)::int + (retail is not null)::int + (cost is not null)::int
     as filled_cols
  from raw),
typed as (
  select ticket_id, attachment_id, file as source_file, sheet_no, row_no,
    {_sql_int_text('dept')} as department_number, {_sql_int_text('mfg')} as manufacturer_number,
    {_sql_int_text('style')} as fashion_style_number, {_sql_int_text('skn')} as static_skn,
    {_sql_int_text('upc')} as upc,
    case when pct is null then null when {_PCT_TEXT} = '' then 0.0 else cast({_PCT_TEXT} as double) end as p0,
    {_sql_number("regexp_replace(retail, '[^0-9.\\-]', '', 'g')")} as new_retail_price,
    {_sql_number("regexp_replace(cost, '^\\s+|\\s+$', '', 'g')")} as new_cost_price,
    filled_cols
  from filled where filled_cols >= 3)
select ticket_id, attachment_id, source_file, sheet_no, row_no, department_number, manufacturer_number,
  fashion_style_number, static_skn, upc,
  round_even((case when abs(p0) >= 1 then p0 / 100 else p0 end) * 100, 0) / 100 as change_perc,
  new_retail_price, new_cost_price, filled_cols,
  case when fashion_style_number is null then '_' || coalesce(static_skn, 'nan') || '_'
       else '_' || fashion_style_number || '_' || coalesce(static_skn, 'nan') || '_' end as self_prod_id2
from typed
where not coalesce(regexp_full_match(fashion_style_number, '9+(\\.0+)?'), false)
"""
