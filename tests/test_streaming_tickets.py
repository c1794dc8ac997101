"""Ticket upsert stream: late older versions never displace the latest one."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from claimcheck.plans import jobs
from claimcheck.sources.tables import TableSource
from claimcheck.streaming import tickets as ticket_stream


def test_late_older_versions(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    raw = TableSource(spark, tables).tickets()
    order = Window.partitionBy("id").orderBy(F.col("updated_at").desc(), F.col("fetched_at").desc())
    ranked = raw.withColumn("_rk", F.row_number().over(order))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(root, "in")
    # Newest versions arrive first; older versions and repeated copies arrive later.
    ranked.where(F.col("_rk") == 1).drop("_rk").write.parquet(os.path.join(source, "part=1"))
    ranked.where(F.col("_rk") > 1).drop("_rk").write.parquet(os.path.join(source, "part=2"))
    table, checkpoint = os.path.join(root, "table"), os.path.join(root, "cp")
    # Run twice: the restart from the checkpoint must leave the same table.
    for _ in range(2):
        ticket_stream.ticket_upsert_stream(spark, source + "/part=*", table, checkpoint).awaitTermination()
    got = ticket_stream.read_ticket_table(spark, table)
    want = jobs.ingest_tickets(spark, tables).select(*got.columns)
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0
