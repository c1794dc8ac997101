"""Moments in UTC that do not depend on the session's or the machine's time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc(moment: dt.date) -> Column:
    """A date (its first moment) or a naive UTC date-time as a timestamp."""
    text = moment.isoformat()
    return F.to_timestamp(F.lit(f"{text}Z" if isinstance(moment, dt.datetime) else f"{text}T00:00:00Z"))
