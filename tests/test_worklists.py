"""Work lists of an audit against plain Python over the rows they are built from."""

import datetime as dt

import pytest

from claimcheck import config
from claimcheck.plans import jobs
from claimcheck.plans.pipeline import AuditPipeline


@pytest.fixture(scope="module")
def run(spark, sf001):
    p = AuditPipeline(spark, sf001)
    yield p
    p.release()


def test_changes_since_a_past_moment(spark, sf001, run):
    assert jobs.audit_changes(spark, sf001, cutoff=dt.datetime(2100, 1, 1)).collect() == []
    found = jobs.audit_changes(spark, sf001, cutoff=dt.datetime(1990, 1, 1)).collect()
    assert {(r.fs_ticketid, r.change) for r in found} == {(r.fs_ticketid, "new") for r in run.full_audit.collect()}
    assert len(found) == len(config.CHECKS) * len({r.fs_ticketid for r in found})
