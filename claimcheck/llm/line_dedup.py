"""Near-duplicate lines across a corpus: MinHash finds them, exact similarity decides, one of each group stays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimcheck.llm.components import components, roots
from claimcheck.llm.ngram_join import needed_overlap, shared_only
from claimcheck.llm.words import LOWER, SPACE, keys, mix, slices, span_hashes, text_bytes
from claimcheck.sources.storage import Stages

SHINGLE = 5
PERCENT = 80
BANDS, ROWS = 8, 3  # finds 99.7 % of the pairs at a similarity of 0.8, and more above it
MARK_BITS = 24
SKETCH_WORDS = 8
BAND_COLUMNS, SKETCH_COLUMNS = [f"band{i}" for i in range(BANDS)], [f"sketch{i}" for i in range(SKETCH_WORDS)]
PAIR_TOKENS = 1 << 18  # tokens compared at once
PART_BYTES = 4 << 20  # of a bucket; two parts are compared at once
SLICE_BYTES = 1 << 17  # small enough for the arrays of a slice to stay in a processor's cache


def lines(column: pa.Array) -> tuple[np.ndarray, ...]:
    """The bytes of the texts in lower case, and of every line that holds a word: its span, text, number and hash."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    feeds = np.flatnonzero(data == 0x0A)
    start, end = np.sort(np.concatenate([offsets[:-1], feeds + 1])), np.sort(np.concatenate([feeds, offsets[1:]]))
    some = start < end
    start, end = start[some], end[some]
    if len(start):  # between two lines lie line feeds only, which are white space
        full = np.logical_or.reduceat(~SPACE[data], start)
        start, end = start[full], end[full]
    text = np.searchsorted(offsets, start, side="right") - 1
    number = np.searchsorted(feeds, start) - np.searchsorted(feeds, offsets[text])
    return data, start, end, text, number, span_hashes(data, start, end).view(np.int64)


def shingles(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``SHINGLE`` characters in every span, and the offsets between spans.

    A shorter span is one shingle.
    """
    if not len(start):
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    first = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    factors = keys(SHINGLE)
    begin, size = first[start], first[end] - first[start]
    count = np.maximum(size - SHINGLE + 1, 1)
    bounds = np.concatenate([[0], np.cumsum(count)])
    every = np.zeros(len(chars), np.uint64)
    for i, factor in enumerate(factors):
        every[:len(chars) - i] += chars[i:] * factor
    value = every[np.arange(bounds[-1]) + np.repeat(begin - bounds[:-1], count)]
    short = np.flatnonzero(size < SHINGLE)
    value[bounds[short]] = 0
    for i, factor in enumerate(factors):
        long = short[size[short] > i]
        value[bounds[long]] += chars[begin[long] + i] * factor
    return mix(value), bounds


def bands(value: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The MinHash bands of spans, given their shingles: one row per band."""
    value = (value >> np.uint64(32)).astype(np.uint32)
    factor = (keys(BANDS * ROWS) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    found = np.empty((BANDS, len(bounds) - 1), np.uint64)
    for band in range(BANDS if len(bounds) > 1 else 0):
        total = np.full(len(bounds) - 1, band, np.uint64)
        for k in range(band * ROWS, band * ROWS + ROWS):
            total = mix(total + np.minimum.reduceat(value * factor[k], bounds[:-1]).astype(np.uint64))
        found[band] = total
    return found.view(np.int64)


def described_lines(docs: DataFrame) -> DataFrame:
    """Every line of the texts (id, number, line), read once for all later steps.

    Where a line is the first of its kind in a slice, its row also tells the number of its shingles
    (``size``), its length in ``bytes``, its MinHash bands and its sketch; elsewhere these are null.
    """
    described = ["size", "bytes", *BAND_COLUMNS, *SKETCH_COLUMNS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                data, start, end, text, number, line = lines(part.column("text"))
                again = np.ones(len(line), bool)
                again[np.unique(line, return_index=True)[1]] = False
                start, end = start[~again], end[~again]
                value, bounds = shingles(data, start, end)
                sets = distinct_shingles(value, bounds)
                about = np.zeros((len(described), len(line)), np.int64)
                about[:, ~again] = np.vstack([sets.size, end - start, bands(value, bounds), sets.sketch.view(np.int64).T])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(text)), pa.array(number, pa.int32()), pa.array(line), *(pa.array(x, mask=again) for x in about)],
                    names=["id", "number", "line", *described])

    return docs.mapInArrow(run, "id bigint, number int, line bigint, " + ", ".join(f"{name} bigint" for name in described))


def unlike_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows (band, line) in order, the first of each run of equal ones.

    A line that many slices hold is one line, so its bands are not shared by it alone.
    """
    last = (None, None)
    for batch in batches:
        band, line = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        if len(band):
            new = np.append((band[0], line[0]) != last, (band[1:] != band[:-1]) | (line[1:] != line[:-1]))
            last = (band[-1], line[-1])
            yield batch.filter(pa.array(new))


def line_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The text of the wanted lines, once per line.

    A bit table of fixed size goes to every task and holds back almost all other lines.
    """
    mark = F.shiftrightunsigned("line", 64 - MARK_BITS)
    marks = wanted.select(F.shiftright(mark, 5).alias("at"), F.expr(
        f"shiftleft(1L, cast(shiftrightunsigned(line, {64 - MARK_BITS}) & 31 as int))").alias("bit"))
    marks = marks.groupBy("at").agg(F.bit_or("bit").alias("bits")).toPandas()
    table = np.zeros(1 << (MARK_BITS - 5), np.uint32)
    table[marks["at"].to_numpy(np.int64)] = marks["bits"].to_numpy(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                data, start, end, _, _, line = lines(part.column("text"))
                place = (line.view(np.uint64) >> np.uint64(64 - MARK_BITS)).astype(np.int64)
                marked = np.flatnonzero(table[place >> 5] >> (place & 31).astype(np.uint32) & 1)
                line, first = np.unique(line[marked], return_index=True)
                at, raw = marked[first], data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(line), pa.array([raw[a:b].decode("utf-8") for a, b in zip(start[at], end[at])], pa.string())], names=["line", "text"])

    return docs.mapInArrow(run, "line bigint, text string").groupBy("line").agg(F.first("text").alias("text"))


class Sets(NamedTuple):
    """The different shingles of several spans, as sorted 32-bit tokens under their span's number.

    ``sketch`` has in each bit the parity of the tokens that fall on it, so two sketches differ in no
    more bits than the sets differ in tokens.
    """

    tokens: np.ndarray
    at: np.ndarray
    size: np.ndarray
    sketch: np.ndarray


def distinct_shingles(value: np.ndarray, bounds: np.ndarray) -> Sets:
    """The sets of spans, given their shingles."""
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n, dtype=np.uint64), np.diff(bounds))
    value = np.sort(owner << np.uint64(32) | value >> np.uint64(32))
    value = value[np.append(True, value[1:] != value[:-1])[:len(value)]]
    owner, width = (value >> np.uint64(32)).astype(np.int64), 64 * SKETCH_WORDS
    bits = np.bincount(owner * width + (value & np.uint64(width - 1)).astype(np.int64), minlength=n * width) & 1
    sketch = np.packbits(bits.astype(np.uint8).reshape(-1, width), axis=1).view(np.uint64)
    size = np.bincount(owner, minlength=n)
    return Sets(value & np.uint64(0xFFFFFFFF), np.cumsum(size) - size, size, sketch)


def may_be_similar(i: np.ndarray, j: np.ndarray, size: np.ndarray, sketch: np.ndarray, percent: int) -> np.ndarray:
    """Which of the pairs (i, j) sizes and sketches allow to be similar."""
    differ = np.bitwise_count(sketch[i] ^ sketch[j]).sum(1, dtype=np.int64)
    return differ <= size[i] + size[j] - 2 * needed_overlap(size[i], size[j], percent)


def are_similar(i: np.ndarray, j: np.ndarray, sets: Sets, percent: int) -> np.ndarray:
    """Which of the pairs (i, j) are similar by their full sets."""
    common = np.zeros(len(i), np.int64)
    ends = np.cumsum(sets.size[i] + sets.size[j])
    a = 0
    while a < len(i):
        b = max(a + 1, int(np.searchsorted(ends, ends[a] + PAIR_TOKENS)))
        both = np.concatenate([i[a:b], j[a:b]])
        size = sets.size[both]
        place = np.arange(int(size.sum())) + np.repeat(sets.at[both] - (np.cumsum(size) - size), size)
        pair = np.repeat(np.tile(np.arange(b - a, dtype=np.uint64), 2), size)
        value = np.sort(pair << np.uint64(32) | sets.tokens[place])
        equal = value[1:][value[1:] == value[:-1]] >> np.uint64(32)
        common[a:b] = np.bincount(equal.astype(np.int64), minlength=b - a)
        a = b
    return common >= needed_overlap(sets.size[i], sets.size[j], percent)


def with_neighbour(batches: Iterator[pa.RecordBatch], percent: int, part_bytes: int) -> Iterator[pa.RecordBatch]:
    """Of rows (bucket, line, size, bytes, sketch in several columns) in order of bucket and size, those that may have a similar line in their bucket.

    A bucket that may go on in the next batch passes whole. Rows come as (bucket, line, size, part);
    a new part of the bucket begins whenever ``part_bytes`` are full.
    """
    last, filled = None, 0
    for batch in batches:
        bucket, size = batch.column(0).to_numpy(), batch.column(2).to_numpy()
        sketch = np.stack([x.to_numpy() for x in batch.columns[4:]], 1).view(np.uint64)  # signed bits are counted wrongly
        keep = (bucket == bucket[:1]) | (bucket == bucket[-1:])
        i, step = np.flatnonzero(~keep), 0
        while len(i):
            step += 1
            i = i[i + step < len(bucket)]
            i = i[(bucket[i] == bucket[i + step]) & (100 * size[i] >= percent * size[i + step])]
            near = i[may_be_similar(i, i + step, size, sketch, percent)]
            keep[near] = keep[near + step] = True
        bucket, length = bucket[keep], batch.column(3).to_numpy()[keep]
        if len(bucket):
            before = np.cumsum(length) - length
            before = before - before[np.searchsorted(bucket, bucket)] + np.where(bucket == last, filled, 0)
            last, filled = bucket[-1], before[-1] + length[-1]
            yield pa.RecordBatch.from_arrays(
                [*batch.select([0, 1, 2]).filter(pa.array(keep)).columns, pa.array(before // part_bytes)], names=["bucket", "line", "size", "part"])


def paired_parts(near: DataFrame, percent: int) -> DataFrame:
    """(bucket, line) with a bucket of its own for every part and every two parts of a bucket (bucket, line, size, part).

    Parts follow each other in size, so a line goes only to parts with sizes that can be similar to its own.
    """
    parts = near.groupBy("bucket", F.col("part").alias("other")).agg(F.min("size").alias("least"), F.max("size").alias("most"))
    reach = f"""other = part or (other > part and 100L * size >= {percent}L * least)
        or (other < part and 100L * most >= {percent}L * size)"""
    return near.join(parts, "bucket").where(reach).select(
        F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("bucket"), "line")


def join_buckets(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Edges (a, b) between similar lines of each bucket, for rows (bucket, line, text) in order of their bucket.

    Lines are compared with those behind them, one place further in every step. Pairs that earlier
    steps have joined are left out, and a bucket whose lines are all joined is done, so a bucket of
    copies is settled after the first steps.
    """
    def join(rows: pa.Table) -> pa.RecordBatch:
        data, offsets = text_bytes(rows.column("text"))
        sets = distinct_shingles(*shingles(data, offsets[:-1], offsets[1:]))
        bucket, line = rows.column(0).to_numpy(), rows.column(1).to_numpy()
        order, group = np.lexsort((sets.size, bucket)), np.arange(len(line))
        starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        i, step = group, 0
        while len(i):
            step += 1
            i = i[i + step < len(order)]
            a, b = order[i], order[i + step]
            inside = (bucket[a] == bucket[b]) & (100 * sets.size[a] >= percent * sets.size[b])
            i, a, b = i[inside], a[inside], b[inside]
            apart = group[a] != group[b]
            a, b = a[apart], b[apart]
            near = may_be_similar(a, b, sets.size, sets.sketch, percent)
            a, b = a[near], b[near]
            near = are_similar(a, b, sets, percent)
            if near.any():
                group = roots(group[a[near]], group[b[near]], len(group))[group]
                apart = np.minimum.reduceat(group, starts) != np.maximum.reduceat(group, starts)
                i = i[np.repeat(apart, np.diff(np.append(starts, len(group))))[i]]
        return pa.RecordBatch.from_arrays([pa.array(line), pa.array(line[group])], names=["a", "b"])

    held = None
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            rows = pa.Table.from_batches([part]) if held is None else pa.concat_tables([held, pa.Table.from_batches([part])])
            bucket = rows.column(0).to_numpy()
            last = int(np.searchsorted(bucket, bucket[-1]))
            if last:
                yield join(rows.slice(0, last))
            held = rows.slice(last)
    if held is not None:
        yield join(held)


def similar_lines(docs: DataFrame, described: DataFrame, percent: int, part_bytes: int, stages: Stages) -> DataFrame:
    """(line, component) of all lines that are similar to another one."""
    first = described.where("size is not null")
    bands = first.select(F.explode(F.array(*BAND_COLUMNS)).alias("band"), "line")
    shared = stages.keep("shared", bands.repartition("band").sortWithinPartitions("band", "line").mapInArrow(
        lambda b: shared_only(unlike_before(b)), "band bigint, line bigint"))
    # Bands that hold the same lines are one bucket, named by its members.
    members = shared.groupBy("band").agg(F.bit_xor(F.xxhash64("line")).alias("bucket"), F.count("line").alias("n")).where("n > 1")
    buckets = stages.keep("buckets", shared.join(members, "band").select("bucket", "line").distinct())
    stages.drop("shared")
    # Most lines of a bucket only share some words; their sketches tell, so that few texts are sent.
    about = ["size", "bytes", *SKETCH_COLUMNS]
    sketched = buckets.join(first.groupBy("line").agg(*(F.first(c).alias(c) for c in about)), "line").select("bucket", "line", *about)
    near = stages.keep("near", sketched.repartition("bucket").sortWithinPartitions("bucket", "size").mapInArrow(
        lambda b: with_neighbour(b, percent, part_bytes), "bucket bigint, line bigint, size bigint, part bigint"))
    stages.drop("buckets")
    pairs = near if near.where("part > 0").isEmpty() else paired_parts(near, percent)
    edges = pairs.join(line_texts(docs, near), "line").select("bucket", "line", "text").repartition("bucket").sortWithinPartitions(
        "bucket", "line").mapInArrow(lambda b: join_buckets(b, percent), "a bigint, b bigint")
    return components(edges).withColumnRenamed("node", "line")


def duplicate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT,
                    part_bytes: int = PART_BYTES) -> DataFrame:
    """Find equal and similar lines in all texts and keep the first of each group.

    Lines are similar when the sets of their five-character shingles, in lower case (A-Z), have a
    Jaccard similarity of ``percent`` / 100 or more; links join into groups. The line of the smallest
    id, then the first in its text, stays. Returns one row per document: the id, ``n_lines``,
    ``n_dropped`` and ``dropped``, the numbers (from 0) of the lines that go; see ``without_lines``.

    MinHash bands bring similar lines together; sketches rule out most pairs of a bucket, and the
    full shingle sets of the rest decide. A bucket of more than ``part_bytes`` is compared in parts,
    every two of them in a task of their own.
    Equal lines count once from the first step on, so a line that stands in a third of all texts
    costs as much as a rare one. Intermediate tables lie in the shared checkpoint storage and go when
    they are no longer read; the last one stays, as the result reads it.

    Null and empty texts have no lines. Blank lines are never dropped. Repeated rows are texts of
    their own with the same id, so their lines share one result. Ids are whole numbers.
    """
    docs = docs.select(docs[id_col].cast("bigint").alias("id"), docs[text_col].alias("text"))

    stages = Stages(docs.sparkSession)
    described = stages.keep("described", described_lines(docs))
    groups = similar_lines(docs.select("text"), described, percent, part_bytes, stages)
    placed = stages.keep("placed", described.join(groups, "line", "left").select(
        "id", "number", F.coalesce("component", "line").alias("component")))
    stages.drop("described", "near")
    # Two sums per group find its first line: the smallest id, then the smallest number there.
    first = placed.groupBy("component", "id").agg(F.min("number").alias("number")).groupBy("component").agg(
        F.min_by("number", "id").alias("number"), F.min("id").alias("id"))
    # All three columns are the key, so the lines of a large group are spread over the tasks.
    gone = placed.join(first, ["component", "id", "number"], "left_anti").groupBy("id").agg(
        F.array_sort(F.collect_set("number")).alias("dropped"))
    total = docs.select("id", F.size(F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))).alias("n"))
    return total.join(gone, "id", "left").select(
        F.col("id").alias(id_col), F.col("n").cast("bigint").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
        F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))


def without_lines(text: Column, dropped: Column) -> Column:
    """A text without its dropped lines."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(dropped, i)), "\n")
