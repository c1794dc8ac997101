"""Laws of the audit chain at sf0.01, and the product match against a brute-force join."""

import pytest
from pyspark.sql import functions as F

from claimcheck import config
from claimcheck.operators import checks
from claimcheck.plans.pipeline import AuditPipeline


@pytest.fixture(scope="module")
def run(spark, sf001):
    p = AuditPipeline(spark, sf001)
    yield p
    p.release()


def test_verdict_counts_add_up(run):
    rows = run.full_audit.collect()
    assert rows
    ids = [r.fs_ticketid for r in rows]
    assert len(ids) == len(set(ids))
    for r in rows:
        passes = [r[f"pass_{n}"] for n in config.CHECKS]
        assert r.flags_count_matched + r.flags_count_failed == len(config.CHECKS)
        assert r.flags_count_matched == sum(passes)
        assert r.chk_all_flags_match == all(passes)
        assert (r.failed_reasons == "PASS") == all(passes)


def test_check_counts_cover_every_line(run):
    counts = run.gated_counts.join(run.ticket_counts.select("fs_ticketid", "ticket_shape"), "fs_ticketid")
    bad = counts.where(F.col("matches") + F.col("mismatches") + F.col("nulls") != F.col("ticket_shape")).count()
    assert bad == 0
    flags = counts.where(
        ((F.col("flag") == 1) != (F.col("mismatches") > 0)) | (F.col("flag").isNull() != (
            (F.col("mismatches") == 0) & (F.col("matches") == 0)))).count()
    assert flags == 0


def test_price_match_equals_contains_join(run):
    """The probe-key equi-join returns exactly the pairs of the textual containment rule."""
    claims = run.claims.where(F.col("row_no").isNotNull())
    truth = run.price_truth.where(F.col("sql_ticketid").isNotNull())
    t = F.col("fs_price_change_type_cleaned")
    cond = (
        (claims["fs_ticketid"] == truth["sql_ticketid"]) & (claims["fs_uk"] == truth["fs_uk"])
        & (claims["department_number"].try_cast("bigint") == truth["department_number"])
        & (claims["manufacturer_number"].try_cast("bigint") == truth["manufacturer_number"])
        & (((t == config.PERM_MARKDOWN)
            & (claims["fashion_style_number"].try_cast("bigint") == truth["fashion_style_number"]))
           | (t.isin(config.REGULAR, config.CANCEL) & F.contains(truth["sql_self_prod_id2"], claims["self_prod_id2"])))
    )
    brute = claims.join(truth, cond).select(
        claims["fs_uk"], "source_file", "sheet_no", "row_no", truth["worksheet_no"], truth["skn_no"])
    fast = run.price_matches.where(F.col("sql_not_missing")).select(
        "fs_uk", "source_file", "sheet_no", "row_no", F.col("sql_worksheet_no"), F.col("sql_skn_no"))
    assert brute.exceptAll(fast).count() == 0
    assert fast.exceptAll(brute).count() == 0


def test_line_audit_rows_per_line(run):
    """A line with p price matches and c cost matches yields max(p,1) * max(c,1) rows."""
    key = ["fs_uk", "source_file", "sheet_no", "row_no"]
    p = run.price_matches.where(F.col("row_no").isNotNull()).groupBy(*key).agg(F.count(F.lit(1)).alias("p"))
    c = run.cost_matches.where(F.col("row_no").isNotNull()).groupBy(*key).agg(F.count(F.lit(1)).alias("c"))
    a = run.line_audit.where(F.col("row_no").isNotNull()).groupBy(*key).agg(F.count(F.lit(1)).alias("a"))
    bad = p.join(c, key).join(a, key).where(F.col("a") != F.col("p") * F.col("c")).count()
    assert bad == 0


def test_check_boundaries(spark):
    """Boundary rows of the checks; the truth side is made up for the test."""
    schema = ("fs_price_change_type_cleaned string, fs_markdown_code int, fs_cost_updates_req_flag boolean, "
              "fs_effective_date date, sql_effective_date date, sql_status string, new_cost_price double, "
              "cs_cost_amount_dol2 double, sql_current_ticket_dol double, sql_new_ticket_dol double, "
              "new_retail_price double, sql_original_tkt_dol double, cs_status string")
    rows = [
        ("markdown cancel", 24, True, None, None, "PROC", 10.00, 10.01, 1.01, 1.00, None, 5.0, "C"),
        ("markdown cancel", 24, True, None, None, " inc ", 10.00, 10.02, 1.02, 1.00, 4.0, 5.0, "a"),
        ("markdown cancel", 21, True, None, None, None, None, 10.0, None, 1.0, None, 1.0, None),
        ("markdown cancel", 24, False, None, None, "APPR", 1.0, 9.0, 0.0, 1.0, 1.0, 1.0, "W"),
    ]
    df = spark.createDataFrame(rows, schema)
    cols = checks.check_columns()
    got = df.select(*[cols[n].alias(n) for n in ["sql_ws_status", "cs_costcng", "penny_price", "cancel_price",
                                                  "cs_status"]]).collect()
    assert [tuple(r) for r in got] == [
        (False, True, True, False, False),
        (False, False, False, False, True),
        (True, None, True, True, None),
        (True, True, False, True, True),
    ]
