"""Text cleaning as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML entities decoded by clean_html, in decoding order; '&amp;' comes last so that
# '&amp;lt;' decodes to the text '&lt;' and not to '<'.
HTML_ENTITIES = [
    ("&nbsp;", " "),
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&amp;", "&"),
]


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (not only blanks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def clean_html(col: Column) -> Column:
    """Readable plain text from an HTML fragment.

    Null stays null; text without both '<' and '>' is returned unchanged. Otherwise the
    fixed entity list is decoded, every '<...>' span removed and white space squeezed.
    """
    decoded = col
    for entity, char in HTML_ENTITIES:
        decoded = F.replace(decoded, F.lit(entity), F.lit(char))
    stripped = F.regexp_replace(decoded, r"<[^>]*>", "")
    squeezed = F.trim(F.regexp_replace(stripped, r"\s+", " "))
    has_markup = F.contains(col, F.lit("<")) & F.contains(col, F.lit(">"))
    return F.when(col.isNull(), F.lit(None).cast("string")).when(has_markup, squeezed).otherwise(col)


def normalize_header(col: Column) -> Column:
    """Header spelling in comparable form: lower-case, trimmed, without ' _#-.()'."""
    return F.regexp_replace(strip_ws(F.lower(col)), r"[ _#\-.()]", "")


def blank_to_null(col: Column) -> Column:
    """Whitespace-only (or empty) text becomes null."""
    return F.when(F.regexp_like(col, F.lit(r"^\s*$")), F.lit(None).cast("string")).otherwise(col)
