"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Union-find over nodes 0..n-1: the smallest node of each node's component."""
    parent = list(range(n))
    for x, y in zip(a.tolist(), b.tolist()):
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        while parent[y] != y:
            parent[y] = y = parent[parent[y]]
        if x != y:
            parent[max(x, y)] = min(x, y)
    for i in range(n):  # parents are never larger, so they are final before their children
        parent[i] = parent[parent[i]]
    return np.array(parent, np.int64)


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, ends = np.unique(np.concatenate([batch.column(0), batch.column(1)]), return_inverse=True)
        root = roots(ends[:batch.num_rows], ends[batch.num_rows:], len(nodes))
        child = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[child]), pa.array(nodes[root[child]])], names=["a", "b"])


def components(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``component``), the smallest node reachable, for every node of an edge (``a``, ``b``).

    Each task first unites the edges of its batches, which leaves at most one edge per node. Then
    rounds of two star steps link every node to the smallest one known among its neighbours, until
    every component is a star. The graph is spread over all tasks throughout, the number of
    rounds grows with the logarithm of its size, and each round is checkpointed.
    """
    links = edges.select(F.col("a").cast("bigint"), F.col("b").cast("bigint")).where("a <> b").mapInArrow(
        _forest, "a bigint, b bigint").checkpoint()
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        links = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.withColumnRenamed("least", "b")).distinct().checkpoint()
        roles = links.select(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).unionByName(
            links.select(F.col("b").alias("node"), F.lit(0).alias("below"), F.lit(1).alias("above")))
        if roles.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above")).where(
                "below + above > 1").isEmpty():
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
