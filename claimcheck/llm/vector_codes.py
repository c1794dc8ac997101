"""Product quantisation: vectors as short codes of entries from trained codebooks."""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimcheck.llm.metric_tree import BallTree

SCALE = 256  # components are held as whole multiples of 1 / SCALE
LARGEST = 1 << 24  # of these; squared distances then fit into 64 bits
BLOCK = 4096  # vectors that share a tree


def part_points(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Scaled components as whole numbers, by part, vector and place in the part (zeros fill up the last part)."""
    whole = np.clip(np.floor(vectors.astype(float) * SCALE), -LARGEST, LARGEST).astype(np.int64)
    whole = np.pad(whole, ((0, 0), (0, -whole.shape[1] % parts)))
    return whole.reshape(len(whole), parts, whole.shape[1] // parts).transpose(1, 0, 2)


def tree_blocks(vectors: DataFrame, width: int, parts: int) -> DataFrame:
    """Blocks of vectors: ``rows`` with their other columns, and ``trees`` with one tree of balls per part."""
    others = T.StructType(vectors.drop("_vector").schema.fields)
    schema = T.StructType([T.StructField("rows", T.ArrayType(others)), T.StructField("trees", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                block = batch.slice(start, BLOCK)
                points = part_points(block.column("_vector").flatten().to_numpy().reshape(-1, width), parts)
                rows = pa.StructArray.from_arrays([block.column(n) for n in others.names], names=others.names)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
                     pa.array([pickle.dumps([BallTree(p) for p in points])])], names=["rows", "trees"])

    return vectors.mapInArrow(run, schema)


def entry_means(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks with each entry moved to the mean, rounded down, of the parts nearest to it."""
    parts, entries, width = books.shape
    sums = [f"sum_{i}" for i in range(width)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(books), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for trees in batch.column(0):
                for part, tree in enumerate(pickle.loads(trees.as_py())):
                    found = tree.sums(books[part])
                    total[part] += found[0]
                    count[part] += found[1]
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(count.ravel()[used]), *(pa.array(s) for s in total.reshape(-1, width)[used].T)],
            names=["entry", "n", *sums])

    found = blocks.select("trees").mapInArrow(run, ", ".join(f"{c} bigint" for c in ("entry", "n", *sums))).groupBy(
        "entry").agg(*(F.sum(c).alias(c) for c in ("n", *sums))).toPandas().astype(np.int64)
    moved = books.reshape(-1, width).copy()
    moved[found["entry"]] = found[sums].to_numpy() // found[["n"]].to_numpy()
    return moved.reshape(books.shape)


def vector_codes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: Sequence[str] = (),
                 parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Train a codebook for each of ``parts`` equal parts of the vectors, and encode all vectors with them.

    Returns the codes and the codebooks. The codes are one row per vector: the id, the columns named
    in ``keep``, ``code`` (the entry number of each part in order, as two hex digits) and ``error``
    (squared distance between the vector and its entries). Components are whole multiples of 1 / 256,
    rounded down, and ``error`` and the codebooks (part, entry, component) count in these.

    A codebook starts as the parts of the vectors with the smallest ids. Each round assigns every
    part to its nearest entry, ties to the first, and moves the entries to the mean of their parts,
    rounded down; entries without parts stay. The parts of each block of vectors lie in a tree of
    balls (``BallTree``) that is built once and serves all rounds: a ball that one entry owns as a
    whole adds its stored sum. Only sums per entry leave the tasks.

    Vectors that are null or empty, or hold null or non-finite components, give no row, nor do those
    whose length differs from that of the smallest id. Components beyond 65,536 count as that. Repeated rows
    are vectors of their own; with fewer vectors than ``entries`` a codebook has only as many.
    """
    vector = F.col("_vector")
    usable = vectors.select(F.col(id_col), *keep, F.col(vector_col).cast("array<double>").alias("_vector")).where(
        (F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    first = lambda frame: [r[0] for r in frame.orderBy(F.col(id_col).asc_nulls_last(), vector).select(vector).limit(entries).collect()]
    seeds = first(usable)
    width = len(seeds[0]) if seeds else parts
    usable = usable.where(F.size(vector) == width)
    if any(len(s) != width for s in seeds):
        seeds = first(usable)
    books = part_points(np.array(seeds).reshape(-1, width), parts)
    blocks = tree_blocks(usable, width, parts).checkpoint()
    for _ in range(rounds):
        books = entry_means(blocks, books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, trees in zip(batch.column(0), batch.column(1)):
                codes, errors = zip(*(tree.codes(book) for tree, book in zip(pickle.loads(trees.as_py()), books)))
                text = [c.tobytes().hex() for c in np.stack(codes, 1).astype(np.uint8)]
                yield pa.RecordBatch.from_arrays([*rows.values.flatten(), pa.array(text), pa.array(np.sum(errors, 0))],
                                                 names=[id_col, *keep, "code", "error"])

    schema = T.StructType([*usable.drop("_vector").schema.fields, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    return blocks.mapInArrow(run, schema), books
