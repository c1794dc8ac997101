"""Item jobs against plain Python over the rows they are built from."""

import datetime as dt
from collections import defaultdict
from itertools import combinations

import pytest

from claimcheck.operators import items
from claimcheck.plans.pipeline import AuditPipeline


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def run(request, spark, sf001, odd):
    p = AuditPipeline(spark, {"sf0.01": sf001, "odd": odd}[request.param])
    yield p
    p.release()


def test_claims_against_the_item_master(run):
    master = {r.static_skn: r for r in run.source.item_master().collect()}
    bearers = defaultdict(list)
    for skn in sorted(master):
        bearers[master[skn].upc].append(skn)
    number = lambda x: None if x is None else float(x)
    wanted = []
    for r in run.attach_lines.collect():
        item = r.static_skn and master.get(int(r.static_skn))
        same = [None if not item or r[c] is None or item[c] is None else number(r[c]) == item[c]
                for c in (*items.PRODUCT, "upc")]
        outcome = ("no item number" if r.static_skn is None else "unknown item" if not item else
                   "contradicted" if False in same else "agrees")
        wanted.append((r.ticket_id, r.source_file, r.sheet_no, r.row_no, r.static_skn, r.upc, outcome, *same,
                       bearers.get(int(r.upc), []) if r.upc else []))
    found = [tuple(r) for r in items.claim_item_check(run.attach_lines, run.source.item_master()).collect()]
    assert wanted and sorted(map(repr, found)) == sorted(map(repr, wanted))


def test_tickets_that_share_products(run):
    products = defaultdict(set)
    for r in run.attach_lines.collect():
        if None not in (key := tuple(r[c] for c in items.PRODUCT)):
            products[r.ticket_id].add(key)
    wanted = set()
    for a, b in combinations(sorted(products), 2):
        shared, least = len(products[a] & products[b]), min(len(products[a]), len(products[b]))
        if 2 * shared >= least:
            wanted.add((a, b, len(products[a]), len(products[b]), shared, shared / least))
    found = [tuple(r) for r in items.overlapping_tickets(run.attach_lines).collect()]
    assert len(found) == len(wanted) and set(found) == wanted


def test_overlap_of_built_tickets(spark):
    claims = {1: "abcd", 2: "cdxyz", 3: "abcdefgh", 4: "q", 5: "aq", 6: "dxyz"}
    rows = [(t, "1", "2", p) for t, ps in claims.items() for p in ps + ps[:1]] + [(7, None, "2", "a")]
    found = items.overlapping_tickets(spark.createDataFrame(rows, ["ticket_id", *items.PRODUCT])).collect()
    assert {(r.ticket_a, r.ticket_b, r.shared) for r in found} == {(1, 2, 2), (1, 3, 4), (1, 5, 1), (2, 6, 4), (3, 5, 1), (4, 5, 1)}


def test_price_history_of_built_worksheets(spark):
    day = lambda n: dt.date(2026, 1, n)
    sheets = spark.createDataFrame([(1, day(1), None), (2, day(5), "APPR"), (3, day(5), ""), (4, day(9), " void "), (5, None, None), (6, day(20), "x")],
                                   "worksheet_no bigint, effective_date date, status string")
    line = "worksheet_no bigint, skn_no bigint, dept_no bigint, mfg_no bigint, fashion_style_no bigint, current_ticket_dol double, new_ticket_dol double"
    lines = spark.createDataFrame([(1, None, 1, 1, 1, 10.0, 8.001), (1, None, 1, 1, 1, 10.0, 8.0), (2, 11, 1, 1, 1, 8.0, 6.0), (3, 11, 1, 1, 1, 8.0, 5.0),
                                   (4, 11, 1, 1, 1, 5.0, 1.0), (5, 11, 1, 1, 1, 5.0, 1.0), (6, 11, 1, 1, 1, 7.0, 4.0), (6, 99, 1, 1, 1, 7.0, 4.0),
                                   (6, None, 2, 2, 2, 1.0, 1.0)], line)
    master = spark.createDataFrame([(11, 1, 1, 1), (12, 1, 1, 1)], ["static_skn", *items.PRODUCT])
    found = items.item_price_history(sheets, lines, master).orderBy("static_skn", "effective_date").collect()
    assert [tuple(r) for r in found] == [
        (11, day(1), day(4), [1], [8.0], None), (11, day(5), day(19), [2, 3], [5.0, 6.0], True), (11, day(20), None, [6], [4.0], False),
        (12, day(1), None, [1], [8.0], None), (99, day(20), None, [6], [4.0], None)]


def test_price_periods_neither_overlap_nor_leave_gaps(run):
    found = items.item_price_history(run.source.price_worksheets(), run.source.price_worksheet_lines(), run.source.item_master())
    days = defaultdict(list)
    for r in found.select("static_skn", "effective_date", "valid_to").collect():
        days[r.static_skn].append((r.effective_date, r.valid_to))
    assert days
    for periods in days.values():
        periods.sort(key=lambda p: p[0])
        assert [end and end + dt.timedelta(1) for _, end in periods] == [start for start, _ in periods[1:]] + [None]
