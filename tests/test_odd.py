"""The odd table copy (nulls, repeated rows and keys) runs through every stage."""

import pytest
from pyspark.sql import functions as F

from claimcheck.plans import jobs

QUERIES = ["ingest_tickets", "build_ticket_table", "header_discovery", "issue_log", "normalize_attach_lines",
           "price_truth_lines", "cost_truth_lines", "line_audit", "check_counts", "full_audit", "no_data_tickets",
           "exploded_summary", "flatten_ticket", "json_key_scan", "sanitize_record", "truth_duplicates",
           "shared_worksheet_groups", "largest_tickets"]


@pytest.mark.parametrize("name", QUERIES)
def test_runs_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert df.count() >= 0


def test_latest_ticket_unique_and_repeat_proof(spark, odd):
    latest = jobs.ingest_tickets(spark, odd)
    assert latest.count() == latest.select("id").distinct().count()
    raw = spark.read.parquet(f"{odd}/tickets.parquet")
    doubled = raw.unionByName(raw)
    from claimcheck.operators.tickets import latest_tickets
    again = latest_tickets(doubled).select(*latest.columns)
    assert again.exceptAll(latest).count() == 0 and latest.exceptAll(again).count() == 0


def test_one_verdict_per_ticket(spark, odd):
    audit = jobs.full_audit(spark, odd)
    assert audit.groupBy("fs_ticketid").count().where(F.col("count") > 1).count() == 0
