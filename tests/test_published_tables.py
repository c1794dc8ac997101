"""Tables that change together, and the ticket table kept by day."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest

from claimcheck.operators.tickets import latest_tickets
from claimcheck.plans import jobs
from claimcheck.sources.schemas import TICKETS
from claimcheck.sources.tables import TableSource
from claimcheck.sources.ticket_archive import TicketArchive


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def record(id_, created, updated, fetched, subject="s"):
    return id_, subject, None, 2, created, updated, dt.datetime(2026, 12, fetched), "item", [], [], []


def test_only_changed_days_are_rewritten(spark):
    archive = TicketArchive(spark, folder())
    day = lambda n: f"2026-12-{n:02d}T08:00:00Z"
    deliveries = {
        "a": [record(1, day(1), day(1), 2), record(2, day(1), day(1), 2), record(3, day(2), day(2), 2), record(4, "never", day(2), 2)],
        "b": [record(3, day(2), day(1), 3, "older"), record(1, day(1), day(1), 2)],
        "c": [record(2, day(3), day(4), 4, "moved")],
        "d": [record(3, day(2), day(5), 5, "newer"), record(1, day(4), day(5), 5, "moved")],
    }
    changed = {}
    for name, rows in deliveries.items():
        before = archive.published.current().tables
        archive.merge(latest_tickets(spark.createDataFrame(rows, TICKETS)), name)
        now = archive.published.current().tables
        changed[name] = {d for d in {*before, *now} if before.get(d) != now.get(d)}
    assert changed == {"a": {"2026-12-01", "2026-12-02", "none"}, "b": set(), "c": {"2026-12-01", "2026-12-03"},
                       "d": {"2026-12-01", "2026-12-02", "2026-12-04"}}
    rows = [r for rows in deliveries.values() for r in rows]
    assert same_rows(archive.tickets(), latest_tickets(spark.createDataFrame(rows, TICKETS)))
    assert {(str(r.created_day), r.tickets, r.last_changed) for r in archive.days().collect()} == {
        ("None", 1, "a"), ("2026-12-02", 1, "d"), ("2026-12-03", 1, "c"), ("2026-12-04", 1, "d")}
    window = archive.tickets(dt.datetime(2026, 12, 2), dt.datetime(2026, 12, 3, 8))
    assert [r.id for r in window.collect()] == [3]
    assert {f.split("part=")[1][:10] for f in window.inputFiles()} == {"2026-12-02", "2026-12-03"}


def test_days_together_are_the_ticket_table(spark):
    tables, out = os.path.join(os.environ["TEST_DATA_DIR"], "odd"), folder()
    raw = TableSource(spark, tables).tickets()
    archive = TicketArchive(spark, out)
    for part in raw.randomSplit([1.0, 1.0, 1.0], 5):
        archive.merge(latest_tickets(part), "some")
    assert same_rows(archive.tickets(), jobs.ingest_tickets(spark, tables))
    counts = Counter(r.created_at and r.created_at.date() for r in archive.tickets().collect())
    assert {r.created_day: r.tickets for r in archive.days().collect()} == counts
