"""Latest-version ticket table maintained from a stream of saved ticket records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimcheck.operators import tickets
from claimcheck.sources.schemas import TICKETS
from claimcheck.sources.ticket_archive import TicketArchive


def ticket_upsert_stream(spark: SparkSession, source_dir: str, table_path: str, checkpoint_path: str,
                         max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream keeping the archive at ``table_path`` equal to the latest version of every ticket.

    Each micro-batch is a delivery to the archive (``TicketArchive``), which rewrites only the days
    it changes. The archive compares versions itself, so the stream keeps no state: a late row with an
    older updated_at never displaces the stored version, and a replayed batch changes nothing. Several
    streams may feed one archive.
    """
    stream = spark.readStream.schema(TICKETS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    archive = TicketArchive(spark, table_path)
    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(
        lambda batch, number: archive.merge(tickets.latest_tickets(batch), f"batch {number}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ticket_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The ticket table kept by ``ticket_upsert_stream``."""
    return TicketArchive(spark, table_path).tickets()
