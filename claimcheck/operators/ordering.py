"""Distributed row numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimcheck.sources.storage import materialize

_LOCAL_BITS = 33


def global_row_number(df: DataFrame, order_cols: list[str], name: str = "row_number") -> DataFrame:
    """Number rows 1..n over the whole frame in ``order_cols`` order, without one-task windows.

    The frame is range-partitioned on the order columns and sorted within partitions; each
    row takes its partition's offset (a running sum over the per-partition counts, one row
    per partition) plus its place inside the partition. The placed rows are stored once and
    both the counts and the numbers come from them: range bounds are sampled, so a second
    run of the partitioning could cut the rows elsewhere. ``order_cols`` must be a total
    order for the numbering to be deterministic.
    """
    place = F.monotonically_increasing_id()
    placed = materialize(df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols).withColumn("_place", place))
    part = F.shiftright("_place", _LOCAL_BITS)
    counts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so this unpartitioned running sum is tiny.
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    numbered = placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    local = F.col("_place").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return numbered.withColumn(name, F.col("_offset") + local + 1).drop("_part", "_place", "_offset")
