"""Scalar building blocks: functions from Column to Column, all JVM-side built-ins."""

from claimcheck.functions.fields import custom_field, first_field_by_prefix
from claimcheck.functions.numbers import (
    first_digits_pct,
    int_text,
    money_to_float,
    normalize_pct,
    round_half_even,
    to_float,
)
from claimcheck.functions.text import clean_html, normalize_header, strip_ws

__all__ = [
    "clean_html",
    "custom_field",
    "first_digits_pct",
    "first_field_by_prefix",
    "int_text",
    "money_to_float",
    "normalize_header",
    "normalize_pct",
    "round_half_even",
    "strip_ws",
    "to_float",
]
