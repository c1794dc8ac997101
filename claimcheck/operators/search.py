"""Search and rewrite over spreadsheet cells, kept in the long (cell) form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_COLUMNS = ["file", "sheet_no", "row_no", "col_no", "cell_value"]


def contains_term(value: Column, term: str, case_sensitive: bool = False) -> Column:
    """``value`` contains ``term`` literally (both lower-cased unless case sensitive)."""
    if not term:
        raise ValueError("search term must not be empty")
    if case_sensitive:
        return F.contains(value, F.lit(term))
    return F.contains(F.lower(value), F.lower(F.lit(term)))


def search_cells(cells: DataFrame, term: str, case_sensitive: bool = False) -> DataFrame:
    """Cells whose text contains ``term``."""
    return cells.where(F.coalesce(contains_term(F.col("cell_value"), term, case_sensitive), F.lit(False))).select(
        *CELL_COLUMNS)


def search_rows(cells: DataFrame, term: str, case_sensitive: bool = False) -> DataFrame:
    """Rows with at least one matching cell: matching and total cells of the row."""
    hit = F.coalesce(contains_term(F.col("cell_value"), term, case_sensitive), F.lit(False))
    return cells.groupBy("file", "sheet_no", "row_no").agg(
        F.sum(hit.cast("bigint")).alias("matches"), F.count(F.lit(1)).alias("cells")
    ).where(F.col("matches") > 0)


def digits_and_dots(col: Column) -> Column:
    return F.regexp_replace(col, r"[^0-9.]", "")


def search_dirty_numbers(cells: DataFrame, term: str) -> DataFrame:
    """Cells whose digits-and-dots form contains the digits-and-dots form of ``term``."""
    wanted = "".join(ch for ch in term if ch.isascii() and (ch.isdigit() or ch == "."))
    cleaned = cells.select(*CELL_COLUMNS, digits_and_dots(F.col("cell_value")).alias("cleaned"))
    return cleaned.where((F.col("cleaned") != "") & F.contains(F.col("cleaned"), F.lit(wanted)))


def replace_substring(cells: DataFrame, old: str, new: str) -> DataFrame:
    """Every cell with each non-overlapping occurrence of ``old`` replaced by ``new``."""
    if not old:
        raise ValueError("the text to replace must not be empty")
    return cells.select("file", "sheet_no", "row_no", "col_no",
                        F.replace(F.col("cell_value"), F.lit(old), F.lit(new)).alias("cell_value"))


# DuckDB statements giving the results of the default searches, used as independent checks.
CELLS_CONTAINING_MARKDOWN_SQL = """
select file, sheet_no, row_no, col_no, cell_value
from sheet_cells
where contains(lower(cell_value), 'markdown')
"""

ROWS_CONTAINING_MARKDOWN_SQL = """
select file, sheet_no, row_no,
       count(*) filter (where contains(lower(cell_value), 'markdown')) as matches,
       count(*) as cells
from sheet_cells
group by file, sheet_no, row_no
having count(*) filter (where contains(lower(cell_value), 'markdown')) > 0
"""

CELLS_HOLDING_1000_SQL = """
select file, sheet_no, row_no, col_no, cell_value,
       regexp_replace(cell_value, '[^0-9.]', '', 'g') as cleaned
from sheet_cells
where regexp_replace(cell_value, '[^0-9.]', '', 'g') <> ''
  and contains(regexp_replace(cell_value, '[^0-9.]', '', 'g'), '1000')
"""

CELLS_WITHOUT_NA_SQL = """
select file, sheet_no, row_no, col_no, replace(cell_value, 'N/A', '') as cell_value
from sheet_cells
"""
