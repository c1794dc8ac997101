"""Audit report runs and the standing audit table: restarts, changed windows and changed input."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from claimcheck.params import request_window

AS_OF = dt.date(2027, 1, 1)


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def tables():
    """A copy of the smallest tables, so that a test can change them."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in ["tickets", "sheet_cells", "header_synonyms", "price_worksheets", "price_worksheet_lines", "cost_changes",
                 "cost_change_lines", "item_master"]:
        shutil.copyfile(os.path.join(source, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    return folder


def test_request_windows():
    day = lambda *a: dt.datetime(*a)
    end = day(2027, 1, 1, 23, 59, 59)
    assert request_window(AS_OF, " 90 ", "") == (day(2026, 10, 3), end)
    assert request_window(AS_OF, "2026-12-01", "2026-12-31") == (day(2026, 12, 1), day(2026, 12, 31, 23, 59, 59))
    for text in (None, "", "soon", "2026-02-30", "2026-12-01x", "-5"):
        assert request_window(AS_OF, text, "later") == (day(2026, 12, 12), end)
    assert request_window(AS_OF, "9" * 30, None)[0] == dt.datetime.min


def test_audit_fails_when_a_ticket_repeats(spark):
    from claimcheck.operators.verdict import one_per_ticket

    assert one_per_ticket(spark.range(5).withColumnRenamed("id", "fs_ticketid")).count() == 5
    with pytest.raises(Exception, match="more than once"):
        one_per_ticket(spark.createDataFrame([(1,), (2,), (1,)], "fs_ticketid bigint")).collect()
