"""Work on one very large ticket or workbook is spread over tasks, with the results of plain joins."""

import pytest
from pyspark.sql import functions as F

from claimcheck.operators import matching, tickets
from claimcheck.plans.pipeline import AuditPipeline


@pytest.fixture
def shuffled_joins(spark):
    """Joins as on large tables: Spark neither broadcasts a side by itself nor merges partitions."""
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled"]
    before = {n: spark.conf.get(n) for n in names}
    for name, value in zip(names, ["-1", "false"]):
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def tasks(df):
    return df.select(F.spark_partition_id()).distinct().count()


def test_totals_reach_the_lines_of_a_ticket_in_every_task(spark, shuffled_joins):
    lines = spark.range(0, 1000, numPartitions=4).select("id", F.when(F.col("id") > 0, 7).alias("fs_ticketid"))
    out = tickets.with_ticket_totals(lines, spark.createDataFrame([(7, 999)], "fs_ticketid int, n long"))
    assert tasks(out) == 4
    assert out.groupBy("fs_ticketid", "n").count().sort("count").collect() == [(None, None, 1), (7, 999, 999)]


def test_lines_of_one_workbook_meet_their_ticket_in_several_tasks(spark, shuffled_joins):
    lines = spark.range(1000).select(F.lit(7).alias("t"), F.lit(1).alias("a"), F.col("id").cast("int").alias("row_no"))
    rows = spark.createDataFrame([(7, 1, "x"), (7, 1, "y"), (8, 2, "no lines"), (None, 3, "no ticket")], "t int, a int, uk string")
    out = matching._with_lines(rows, lines, ["t", "a"])
    plain = rows.join(lines, ["t", "a"], "left")
    assert tasks(out.where("row_no is not null")) > 1
    assert sorted(map(str, out.select(plain.columns).collect())) == sorted(map(str, plain.collect()))


def test_lines_that_match_no_cost_change_stay_dealt_over_tasks(spark, shuffled_joins):
    lines = spark.range(1000).select(
        F.lit(7).cast("bigint").alias("fs_ticketid"), F.lit("k").alias("fs_uk"), F.col("id").cast("int").alias("row_no"),
        F.lit("regular / regular").alias("fs_price_change_type_cleaned"), (F.col("id") < 2).alias("fs_cost_updates_req_flag"),
        F.lit("1").alias("department_number"), F.lit("2").alias("manufacturer_number"),
        F.col("id").cast("string").alias("fashion_style_number"), F.lit("5").alias("static_skn"))
    cost = spark.createDataFrame(
        [(7, "k", 70001, 1, 2, n, 5, 3) for n in (0, 1, 2)],
        "cs_sql_ticketid long, fs_uk string, cost_change long, cs_dept_no long, cs_mfg_no long, cs_fashion_style_no long, "
        "cs_item_id long, cs_sql_shape long")
    out = matching.match_cost(lines, cost)
    assert tasks(out.where("cost_change is null")) > 1
    assert out.count() == 1000
    assert sorted(r.row_no for r in out.where("cs_sql_not_missing").collect()) == [0, 1]


def test_tasks_read_no_more_of_a_larger_shuffle(spark, tmp_path):
    """A shuffle is cut by its size, also into more parts than spark.sql.shuffle.partitions names."""
    AuditPipeline(spark, str(tmp_path))
    sizes = ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize"]
    for size in sizes:
        spark.conf.set(size, "64k")
    try:
        read = spark.range(400_000).groupBy(F.xxhash64("id")).count().select(F.spark_partition_id().alias("part")).distinct().count()
    finally:
        for size in sizes:
            spark.conf.unset(size)
    assert read > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
