"""Exact deduplication of texts that stays even when one text makes up much of the corpus."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SALTS = 32
_HALF, _FULL = (f"cast('{1 << bits}' as decimal(20,0))" for bits in (63, 64))


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), SPACES, "")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS,
                     digest: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Group texts that are equal without white space and name the one of each group that stays.

    Returns one row per document: the id, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text. The longest original stays, then the smallest id.

    Three aggregations find the winners, each comparing digest and full content: every task first
    merges the equal texts it read, the partial winners are merged per digest and salt (a salt
    is a group of tasks), and the few salt winners of a digest are merged globally. So a text
    that a third of all rows share reaches a reducer once per task, not once per row. Winners
    go back to the documents by SHA-256, and only groups of two or more are shuffled for that.

    Null texts are empty texts and equal to each other. Rows repeated with the same id count
    towards the size and are all marked as kept when their id stays. Ids are whole numbers.
    """
    rows = docs.select(docs[id_col].cast("bigint").alias("id"), normalised(docs[text_col]).alias("content"),
                       F.length(F.coalesce(docs[text_col], F.lit(""))).alias("chars"))
    # Length and reversed id in one number, so that its maximum is the row that stays and
    # the aggregation keeps fixed-width buffers.
    rank = F.expr(f"cast(chars as decimal(10,0)) * {_FULL} + ({_HALF} - cast(id as decimal(20,0)))")
    local = rows.select(digest(F.col("content")).alias("digest"), "content", rank.alias("rank"),
                        (F.spark_partition_id() % salts).alias("salt"))
    salted = local.groupBy("digest", "salt", "content").agg(
        F.max("rank").alias("rank"), F.count(F.lit(1)).alias("size"))
    groups = salted.groupBy("digest", "content").agg(F.max("rank").alias("rank"), F.sum("size").alias("size")).where(
        F.col("size") > 1)
    winners = groups.select(F.sha2("content", 256).alias("text_sha256"), "size",
                            F.expr(f"cast({_HALF} - rank % {_FULL} as bigint)").alias("winner"))
    marked = rows.select("id", F.sha2("content", 256).alias("text_sha256")).join(winners, "text_sha256", "left")
    keep = F.coalesce("winner", "id")
    return marked.select(F.col("id").alias(id_col), keep.alias("keep_id"),
                         F.coalesce("size", F.lit(1)).cast("bigint").alias("group_size"),
                         (keep == F.col("id")).alias("kept"), "text_sha256")
