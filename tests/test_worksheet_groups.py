"""Ticket groups through shared worksheets, against a union-find over the same pairs."""

from claimcheck.operators import quality
from claimcheck.plans import jobs
from claimcheck.plans.pipeline import AuditPipeline


def union_find_groups(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_ws = {}
    for ticket, ws in pairs:
        find(ticket)
        by_ws.setdefault(ws, []).append(ticket)
    for tickets in by_ws.values():
        for t in tickets[1:]:
            a, b = find(tickets[0]), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for t in parent:
        members.setdefault(find(t), []).append(t)
    out = {}
    for group in members.values():
        if len(group) >= 2:
            for t in group:
                out[t] = (min(group), len(group))
    return out


def test_long_chain_and_odd_rows(spark):
    # A chain of 40 tickets linked pairwise (ids descending along the chain), a star,
    # repeated and junk worksheet texts, and a ticket that shares nothing.
    rows = [(1000 - i, [str(5000 + i), str(5000 + i + 1)]) for i in range(40)]
    rows += [(1, ["7000", "7000", "abc"]), (2, ["7000"]), (3, ["7000", " 12 "]), (4, ["9999"]), (5, [])]
    projection = spark.createDataFrame(rows, "fs_ticketid bigint, ws_all array<string>")
    got = {r.ticket_id: (r.group_id, r.group_size) for r in quality.shared_worksheet_groups(projection).collect()}
    pairs = [(t, int(w)) for t, ws in rows for w in ws if w.strip().isdigit()]
    assert got == union_find_groups(pairs)
    assert got[1000] == (961, 40)


def test_groups_on_tables(spark, sf001):
    p = AuditPipeline(spark, sf001)
    pairs = [(r.fs_ticketid, r.worksheet_no) for r in quality.ticket_worksheets(jobs._all_ticket_projection(p)).collect()]
    got = {r.ticket_id: (r.group_id, r.group_size) for r in jobs.shared_worksheet_groups(spark, sf001).collect()}
    assert got == union_find_groups(pairs)
