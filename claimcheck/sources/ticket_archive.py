"""The latest version of every ticket, stored by creation day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimcheck.operators.tickets import TICKET_COLUMNS, tickets_between
from claimcheck.sources.published import PublishedTables, TableSet
from claimcheck.sources.schemas import TICKETS

NO_DAY = "none"  # of tickets whose creation time does not parse
STORED = T.StructType([T.StructField(f.name, T.TimestampType() if f.name in ("created_at", "updated_at") else f.dataType) for f in TICKETS])


def created_day(created_at="created_at"):
    """The UTC creation day as text."""
    return F.coalesce(F.to_date(created_at).cast("string"), F.lit(NO_DAY))


class TicketArchive:
    """A ticket table that takes deliveries of records and rewrites only the days they change.

    Every day is a published table of its own, so readers see all days as one delivery left them, a
    window reads only its days, and writers at the same time cannot undo each other's deliveries.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.published = PublishedTables(spark, folder)

    def merge(self, latest: DataFrame, delivery: str) -> None:
        """Bring in the latest version of each delivered ticket; one that is not newer than the stored version changes nothing.

        Of the other days only ids and times are read. Delivering the same records again has no effect.
        """
        def build(before: TableSet) -> dict[str, str]:
            stored = self.published.read_parts(before, STORED).select("id", "created_at", "updated_at", "fetched_at").alias("old")
            fresh = latest.select(*TICKET_COLUMNS).alias("new")
            newer = fresh.join(stored, "id", "left").where(
                F.col("old.fetched_at").isNull() | (F.struct("new.updated_at", "new.fetched_at") > F.struct("old.updated_at", "old.fetched_at")))
            moved = F.when(F.col("old.fetched_at").isNotNull(), created_day("old.created_at"))
            newer = newer.select("id", *(f"new.{c}" for c in TICKET_COLUMNS[1:]), moved.alias("_from")).persist()
            try:
                days = [r[0] for r in newer.select(F.explode(F.array("_from", created_day())).alias("day")).where(
                    "day is not null").distinct().collect()]
                if not days:
                    return before.tables
                kept = self.published.read_parts(before, STORED, days).join(newer.select("id"), "id", "left_anti")
                return self.published.replace_parts(before, days, kept.unionByName(newer.drop("_from")), created_day())
            finally:
                newer.unpersist()

        self.published.update(delivery, build)

    def tickets(self, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
        """All tickets, or those created strictly between two UTC times, for which only these days are read."""
        now = self.published.current()
        if start is None and end is None:
            return self.published.read_parts(now, STORED)
        first, last = (start or dt.datetime.min).date().isoformat(), (end or dt.datetime.max).date().isoformat()
        days = [d for d in now.tables if d != NO_DAY and first <= d <= last]
        return tickets_between(self.published.read_parts(now, STORED, days), start, end)

    def days(self) -> DataFrame:
        """Each day with its number of tickets and the delivery that last changed it."""
        now = self.published.current()
        changed = [(None if day == NO_DAY else day, run) for day, run in now.written_by.items()]
        changed = self.spark.createDataFrame(changed, "created_day string, last_changed string")
        counts = self.published.read_parts(now, STORED).groupBy(F.to_date("created_at").alias("day")).agg(F.count("*").alias("tickets"))
        changed = changed.withColumn("created_day", F.to_date("created_day"))
        return counts.join(changed, counts["day"].eqNullSafe(changed["created_day"])).select("created_day", "tickets", "last_changed")
