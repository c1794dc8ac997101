"""Nested records of any schema, and records loaded from raw JSON texts."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from claimcheck.operators.records import cleaned, find_json_key, leaves, occurrences
from claimcheck.sources.raw_records import load_raw_tickets, parse_records
from claimcheck.sources.schemas import TICKETS

SCHEMA = "r struct<a:int, when:timestamp, b:struct<k:string, c:array<struct<k:int, d:array<array<struct<k:string>>>>>>, m:map<string,struct<k:string>>, k:array<int>>"
RECORD = (1, dt.datetime(2026, 12, 1, 8), ("<b>x</b> &amp; y", [(5, [[("<i>deep</i>",), (None,)], []]), (None, None)]), {"k": ("v",), "n": (None,)}, [1, 2])


def test_records_of_any_schema(spark):
    frame = spark.createDataFrame([(RECORD,), (None,)], SCHEMA)
    kind = frame.schema["r"].dataType
    pairs = lambda column: [[tuple(x) for x in row[0] or []] for row in frame.select(column).collect()]
    assert sorted(pairs(leaves(F.col("r"), kind))[0]) == [
        ("a", "1"), ("b.k", RECORD[2][0]), ("m.k.k", "v"), ("m.n.k", None), ("when", "2026-12-01T08:00:00")]
    found = pairs(occurrences(F.col("r"), kind, "k"))
    assert sorted(found[0], key=lambda hit: hit[0] if hit[0][0] == "m" else "") == [
        ("b.k", RECORD[2][0]), ("b.c[0].k", "5"), ("b.c[0].d[0][0].k", "<i>deep</i>"), ("b.c[0].d[0][1].k", None), ("b.c[1].k", None),
        ("k", "[1,2]"), ("m.k", '{"k":"v"}'), ("m.k.k", "v"), ("m.n.k", None)] and found[1] == []
    clean = frame.select(cleaned(F.col("r"), kind).alias("r"))
    assert clean.schema["r"].dataType.simpleString() == kind.simpleString()
    first, none = (row.r for row in clean.collect())
    assert none is None and first.b.k == "x & y" and first.b.c[0].d[0][0].k == "deep" and first.b.c[1].d is None
    assert first.m["k"].k == "v" and first.m["n"].k is None and (first.a, first.when, first.k) == (1, RECORD[1], [1, 2])


def test_keys_of_json_texts_without_a_schema(spark):
    values = [{"a": {"k": 1, "b": [{"k": "x"}, [{"k": None}], 3]}, "k": [1, 2.5]}, [{"k": True}], {"x y": {"k": {"k": 2}}}, 5, {}]
    deep = {"k": 0}
    for _ in range(12):
        deep = {"in": [deep]}

    def walk(value, path=""):
        items = value.items() if isinstance(value, dict) else enumerate(value) if isinstance(value, list) else []
        for name, x in items:
            at = f"{path}[{name}]" if isinstance(value, list) else f"{path}.{name}" if path else name
            if name == "k":
                yield at, None if x is None else x if isinstance(x, str) else json.dumps(x, separators=(",", ":"))
            yield from walk(x, at)

    values.append(deep)
    texts = [(i, json.dumps(v)) for i, v in enumerate(values)] + [(90, None), (91, "not json"), (92, '{"k": 1')]
    found = [tuple(r) for r in find_json_key(spark.createDataFrame(texts, "id int, json string"), "k").collect()]
    wanted = [(i, *hit) for i, v in enumerate(values) for hit in walk(v)]
    assert sorted(found, key=str) == sorted(wanted, key=str) and len(wanted) == 8


def test_malformed_records_are_set_aside(spark):
    # Records made up for the test, most of them damaged.
    good = {"id": 1, "subject": "漢字 <b>", "status": 2, "fetched_at": "2026-12-01T08:00:00.123456Z", "custom_fields": [{"name": "a", "value": None}],
            "attachments": [{"id": 5, "size": 1, "more": 1}], "conversation_attachment_ids": [1, 2], "unknown": {"id": "x"}}
    cases = [
        (None, json.dumps(good)), (None, '{"id": 7}'), (None, json.dumps({**good, "subject": None, "attachments": []})),
        ("not an object", None), ("not an object", ""), ("not an object", "[1]"), ("not an object", json.dumps(good)[:40]),
        *(("not an object", '{"id": 1}' + more) for more in (' {"id": 2}', ', {"id": 2}', "]", "}", "],[", '},{"id": 2', " x")), ("not an object", "5"),
        ("no id", "{}"), ("no id", '{"id": null}'), ("no id", '{"id": "5"}'), ("no id", '{"id": 1.5, "subject": 3}'), ("no id", '{"id": 99999999999999999999}'),
        *(("wrong type", json.dumps({**good, **change})) for change in (
            {"subject": 5}, {"status": "2"}, {"status": 1 << 40}, {"fetched_at": "soon"}, {"attachments": "none"}, {"attachments": [{"id": "x"}]},
            {"attachments": [5]}, {"custom_fields": {"name": "a"}}, {"conversation_attachment_ids": [1, "2"]}))]
    frame = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "n int, text string")
    found = {r.n: r for r in parse_records(frame, TICKETS).collect()}
    assert {i: r.reason for i, r in found.items()} == {i: reason for i, (reason, _) in enumerate(cases)}
    assert all((r.record is None) == (r.reason is not None) for r in found.values())
    record = found[0].record
    assert (record.subject, record.status, record.description_html, record.conversation_attachment_ids) == ("漢字 <b>", 2, None, [1, 2])
    assert record.fetched_at == dt.datetime(2026, 12, 1, 8, 0, 0, 123456) and tuple(record.attachments[0]) == (5, None, None, 1, None)
