"""Row numbers, windows and merged claims on built rows and on the tables."""

from pyspark.sql import functions as F

from claimcheck.operators.headers import merged_claims
from claimcheck.operators.ordering import global_row_number
from claimcheck.operators.tickets import first_prefixed_field
from claimcheck.operators.truth import style_items
from claimcheck.plans import jobs


def test_row_numbers_of_wide_rows(spark):
    rows = spark.range(300_000).select(
        F.expr("id * 7919 % 300007").alias("k"), (F.col("id") % 3).alias("pos"), F.repeat(F.col("id").cast("string"), 9).alias("more"), F.rand(5).alias("r"))
    found = [global_row_number(rows, ["k", "pos"], "n").select("k", "n").toPandas().sort_values("k") for _ in range(2)]
    assert found[0]["n"].tolist() == list(range(1, 300_001)) == found[1]["n"].tolist()


def test_times_do_not_depend_on_the_session(spark, sf001):
    want = jobs.flatten_ticket(spark, sf001).collect()
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    assert sorted(map(str, jobs.flatten_ticket(other, sf001).collect())) == sorted(map(str, want))


def test_audit_window_lists_tickets_once_per_request(spark, odd):
    rows = jobs.audit_window(spark, odd).selectExpr("request", "cast(window_start as string) s", "cast(window_end as string) e", "ticket_id",
                                                    "cast(created_at as string) c").collect()
    saved = [(r.id, r.c) for r in jobs.ingest_tickets(spark, odd).selectExpr("id", "cast(created_at as string) c").collect() if r.c]
    starts = {"": "2026-12-12", "90": "2026-10-03", "2026-12-01": "2026-12-01", "soon": "2026-12-12"}
    assert {r.request: (r.s, r.e) for r in rows} == {k: (f"{d} 00:00:00", "2027-01-01 23:59:59") for k, d in starts.items()}
    for request, day in starts.items():
        want = sorted(i for i, c in saved if f"{day} 00:00:00" < c < "2027-01-01 23:59:59")
        assert sorted(r.ticket_id for r in rows if r.request == request and r.ticket_id is not None) == want


def test_first_prefixed_field(spark):
    rows = [(1, [("x", "1"), ("buyer_a", None), (None, "n"), ("buyer_b", ""), ("buyer_c", "z")]), (2, [("Buyer_a", "1")]), (3, None), (4, [])]
    found = first_prefixed_field(spark.createDataFrame(rows, "id bigint, custom_fields array<struct<name:string,value:string>>"), "buyer_")
    assert sorted(map(tuple, found.collect())) == [(1, 4, "buyer_b", ""), (2, None, None, None), (3, None, None, None), (4, None, None, None)]


def test_merged_claims(spark):
    table = spark.createDataFrame([("r_1_10_2", 1, "10"), ("r_1_11_10", 1, "11"), ("r_1_12_3", 1, "12"), ("r_2_20_4", 2, "20"), ("r_3_None_5", 3, "None")],
                                  "unique_key string, ticket_id bigint, url_last_part string")
    ready = spark.createDataFrame([(1, 10), (1, 11), (2, 20)], "ticket_id bigint, attachment_id bigint")
    lines = spark.createDataFrame([(1, 10, "a"), (1, 10, "a"), (1, 12, "b"), (2, 20, "c")], "ticket_id bigint, attachment_id bigint, line string")
    found = merged_claims(table, ready, lines).select("line", "original_key", "merged_key", "replaced_keys").collect()
    assert [tuple(r) for r in found] == [("a", "r_1_10_2", "r_1_11_10_merged", ["r_1_10_2", "r_1_11_10"])] * 2


def test_style_level_truth(spark, sf001):
    truth = jobs.price_truth_lines(spark, sf001).where("skn_no is null")
    items = spark.read.parquet(f"{sf001}/item_master.parquet")
    per = {(r[0], r[1], r[2]): r[3] for r in items.groupBy("fashion_style_number", "department_number", "manufacturer_number").count().collect()}
    want = sum(max(per.get((r.fashion_style_number, r.department_number, r.manufacturer_number), 0), 1) for r in truth.collect())
    assert jobs.style_level_truth(spark, sf001).count() == want > 0
    assert style_items(jobs.price_truth_lines(spark, sf001).where("skn_no is null"), items.limit(0)).where("item_id is null").count() == truth.count()
