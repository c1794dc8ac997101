"""Report queries against brute-force Python over the rows they are built from (sf0.01)."""

from collections import Counter, defaultdict

import pytest

from claimcheck import config
from claimcheck.operators import legacy, quality, verdict
from claimcheck.plans import jobs
from claimcheck.plans.pipeline import AuditPipeline


@pytest.fixture(scope="module")
def run(spark, sf001):
    p = AuditPipeline(spark, sf001)
    yield p
    p.release()


def rows_by(df, *key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_ws_by_vendor(run):
    audit = run.line_audit.collect()
    want = defaultdict(set)
    for r in audit:
        if None not in (r.sql_department_number, r.sql_manufacturer_number, r.sql_worksheet_no):
            want[(r.fs_ticketid, "pcw", r.sql_department_number, r.sql_manufacturer_number)].add(str(r.sql_worksheet_no))
        if None not in (r.cs_dept_no, r.cs_mfg_no, r.cost_change):
            want[(r.fs_ticketid, "cs", r.cs_dept_no, r.cs_mfg_no)].add(str(r.cost_change))
    got = {(r.fs_ticketid, r.side, r.department_number, r.manufacturer_number): r.worksheets
           for r in verdict.ws_by_vendor(run.line_audit).collect()}
    assert got == {k: ", ".join(sorted(v)) for k, v in want.items()}


def test_price_diff_top3_and_pct_fallback(run):
    penny = {r.fs_ticketid for r in run.ticket_attributes.collect() if r.fs_markdown_code == 24}
    truth = [r for r in run.price_truth.collect() if r.sql_ticketid in penny]
    diffs = defaultdict(list)
    for r in truth:
        d = None if r.current_ticket_dol is None else round(r.current_ticket_dol - r.new_ticket_dol, 2)
        diffs[r.sql_ticketid].append(d)
    got = rows_by(legacy.price_diff_top3(run.price_truth, run.ticket_attributes), "sql_ticketid")
    assert set(got) == {(t,) for t in diffs}
    for t, ds in diffs.items():
        counts = Counter(d for d in ds if d is not None)
        top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
        assert got[(t,)].top_text == "Top 3 Price Diffs -> " + ", ".join(f"{repr(float(v))}: {n}" for v, n in top)
        assert got[(t,)].all_penny == all(d == 0.01 for d in ds)

    claims = [r for r in run.claims.collect() if r.row_no is not None]
    has = defaultdict(bool)
    for r in claims:
        has[r.fs_ticketid] |= r.change_perc is not None
    got = rows_by(legacy.ticket_pct_fallback(run.claims), "fs_uk", "source_file", "sheet_no", "row_no")
    assert len(got) == len(claims)
    for r in claims:
        g = got[(r.fs_uk, r.source_file, r.sheet_no, r.row_no)]
        assert g.filled_from_ticket == (not has[r.fs_ticketid])
        assert g.pct_effective == (r.change_perc if has[r.fs_ticketid] else r.fs_percent_off2)


def test_worksheet_reuse(spark, sf001):
    p = AuditPipeline(spark, sf001)
    pairs = {(r.fs_ticketid, r.worksheet_no) for r in quality.ticket_worksheets(jobs._all_ticket_projection(p)).collect()}
    by_ws = defaultdict(list)
    for t, w in pairs:
        by_ws[w].append(t)
    want = {w: sorted(ts) for w, ts in by_ws.items() if len(ts) >= 2}
    got = {r.worksheet_no: list(r.ticket_ids) for r in jobs.worksheet_reuse(spark, sf001).collect()}
    assert got == want
