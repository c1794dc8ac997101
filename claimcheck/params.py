"""Run parameters of an audit: evaluation date, ticket window and key prefix."""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

# Evaluation date used when a run does not pass one. Results never depend on the wall
# clock: the look-back windows are measured from this date.
DEFAULT_AS_OF = dt.date(2027, 1, 1)
DEFAULT_RUN_PREFIX = "run"


@dataclass(frozen=True)
class AuditParams:
    """Parameters shared by the audit jobs.

    as_of: evaluation date; truth is read from ``as_of - truth_lookback_days`` on.
    start, end: tickets created strictly between them (UTC); ``None`` leaves a side open.
    run_prefix: first part of every ticket-row key of the run.
    """

    as_of: dt.date = DEFAULT_AS_OF
    start: dt.datetime | None = None
    end: dt.datetime | None = None
    run_prefix: str = DEFAULT_RUN_PREFIX
    truth_lookback_days: int = 60

    @property
    def truth_since(self) -> dt.date:
        return self.as_of - dt.timedelta(days=self.truth_lookback_days)


DEFAULT_LOOKBACK_DAYS = 20


def _day(text: str) -> dt.date | None:
    try:
        return dt.date.fromisoformat(text) if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text) else None
    except ValueError:
        return None


def request_window(as_of: dt.date, start_text: str | None, end_text: str | None) -> tuple[dt.datetime, dt.datetime]:
    """The ticket window an audit request asks for, from the start of its first day to the end of its last.

    ``start_text`` is a number of days before ``as_of`` or a date (yyyy-mm-dd); anything else, or nothing, means
    20 days. ``end_text`` is a date, by default ``as_of``.
    """
    text = (start_text or "").strip()
    first = _day(text)
    if first is None:
        days = int(text) if re.fullmatch(r"[0-9]+", text) else DEFAULT_LOOKBACK_DAYS
        first = as_of - dt.timedelta(days=min(days, (as_of - dt.date.min).days))
    last = _day((end_text or "").strip()) or as_of
    return dt.datetime.combine(first, dt.time()), dt.datetime.combine(last, dt.time(23, 59, 59))
