"""Number parsing and rounding for dirty spreadsheet and ticket text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# The same with white space around it.
PADDED_DECIMAL_PATTERN = rf"^\s*{DECIMAL_PATTERN[1:-1]}\s*$"
# 2**53: above it every double is an integer and exact conversion goes through decimal.
_EXACT_LONG = 9007199254740992.0


def _finite(d: Column) -> Column:
    return F.when(F.isnan(d) | (F.abs(d) == float("inf")), F.lit(None).cast("double")).otherwise(d)


def to_float(col: Column) -> Column:
    """Trimmed text read as a finite decimal number, else null ('$5' and 'N/A' give null)."""
    text = F.regexp_replace(col.cast("string"), r"^\s+|\s+$", "")
    parsed = F.when(F.regexp_like(text, F.lit(DECIMAL_PATTERN)), text.try_cast("double"))
    return _finite(parsed)


def money_to_float(col: Column) -> Column:
    """Keep only digits, '.', '-', then read as a number ('$1,234.50' gives 1234.5)."""
    kept = F.regexp_replace(col.cast("string"), r"[^0-9.\-]", "")
    return to_float(kept)


def integer_text_of(d: Column) -> Column:
    """Integer part of a finite double as text (``d`` should be a plain column)."""
    small = F.when(F.abs(d) < _EXACT_LONG, d.cast("long").cast("string"))
    large = d.try_cast("decimal(38,0)").cast("string")
    return F.when(d.isNull(), F.lit(None).cast("string")).otherwise(F.coalesce(small, large))


def int_text(col: Column) -> Column:
    """Integer text of a number written as text ('123.0' -> '123', '1.9E+11' -> '190000000000').

    Non-numbers, NaN and infinities give null; the fraction is cut toward zero.
    """
    d = to_float(col)
    small = F.when(F.abs(d) < _EXACT_LONG, d.cast("long").cast("string"))
    large = d.try_cast("decimal(38,0)").cast("string")
    return F.when(d.isNull(), F.lit(None).cast("string")).otherwise(F.coalesce(small, large))


def round_half_even(col: Column, places: int = 2) -> Column:
    """Round half to even on the scaled double, as numpy does (0.125 -> 0.12)."""
    scale = float(10 ** places)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def normalize_pct(col: Column) -> Column:
    """Percent as a fraction: first number in the text, none gives 0, at least 1 is /100.

    Null stays null. Numbers already stored as numbers go through the same scaling.
    """
    text = col.cast("string")
    found = F.regexp_extract(text, r"(\d+(?:\.\d+)?)", 1)
    value = F.when(found == "", F.lit(0.0)).otherwise(found.try_cast("double"))
    return F.when(col.isNull(), F.lit(None).cast("double")).when(
        F.abs(value) >= 1.0, value / 100.0).otherwise(value)


def scale_pct(col: Column) -> Column:
    """Numeric percent as a fraction: values of at least 1 (in absolute value) are /100."""
    return F.when(F.abs(col) >= 1.0, col / 100.0).otherwise(col)


def first_digits_pct(col: Column) -> Column:
    """Ticket percent: the first run of digits as a number, at least 1 divided by 100; none gives null."""
    found = F.regexp_extract(col, r"(\d+)", 1)
    value = F.when(found != "", found.try_cast("double"))
    return F.when(value >= 1.0, value / 100.0).otherwise(value)
