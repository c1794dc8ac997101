"""Access to the ordered custom-field list of a ticket (array<struct<name, value>>)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def custom_field(fields: Column, name: str) -> Column:
    """Value of the first custom field called ``name`` (null when absent)."""
    return F.get(F.filter(fields, lambda f: f["name"] == F.lit(name)), 0)["value"]


def first_field_by_prefix(fields: Column, prefix: str, top_n: int, max_key_len: int) -> Column:
    """Value of the first field, among the first ``top_n``, whose name starts with ``prefix``,
    is at most ``max_key_len`` characters long and has a non-null value."""
    head = F.slice(fields, 1, top_n)
    hits = F.filter(
        head,
        lambda f: f["name"].startswith(prefix) & (F.length(f["name"]) <= max_key_len) & f["value"].isNotNull(),
    )
    return F.get(hits, 0)["value"]
