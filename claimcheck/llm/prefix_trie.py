"""The trie of conversation beginnings: which conversations share their first turns, and what sharing saves."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

HASH = 16  # bytes
RUN_CHARS = 1 << 20  # conversation ids joined into one text before they are digested
LAST_PATHS = 10_000  # so many paths or fewer are peeled in one task
COUNTS = ("n_convs", "n_children", "n_leaves", "saved_chars")
_NUMBERS = [(c, pa.int64()) for c in ("depth", "conv_id", *COUNTS)]
PEELED = pa.schema([
    ("node", pa.binary()), ("parent", pa.binary()), *_NUMBERS,
    ("path", pa.binary()), ("chars", pa.list_(pa.int64())), ("held", pa.list_(pa.struct(_NUMBERS)))])


def beginnings(talks: DataFrame, id_col: str, turns_col: str) -> DataFrame:
    """(conv_id, path, chars): the hashes of the first 1, 2, ... turns one after another, and each text's code points."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = batch.column(1).value_lengths().to_pylist()
            said = zip(*(x.to_pylist() for x in batch.column(1).flatten().flatten()))
            paths, chars = [], []
            for n in count:
                state, path = hashlib.blake2b(digest_size=HASH), []
                for _, (role, text) in zip(range(n), said):
                    for part in (role, text):
                        data = part.encode("utf-8", "surrogatepass")
                        state.update(b"%d:" % len(data))
                        state.update(data)
                    path.append(state.copy().digest())
                    chars.append(len(text))
                paths.append(b"".join(path))
            bounds = np.append(0, np.cumsum(count)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(paths, pa.binary()), pa.ListArray.from_arrays(bounds, pa.array(chars, pa.int64()))],
                names=["conv_id", "path", "chars"])

    empty = lambda c: F.coalesce(c, F.lit(""))
    turns = F.transform(turns_col, lambda t: F.struct(empty(t["role"]).alias("role"), empty(t["text"]).alias("text")))
    none = F.array().cast("array<struct<role:string,text:string>>")
    return talks.select(F.col(id_col).cast("bigint").alias("conv_id"), F.coalesce(turns, none).alias("turns")).mapInArrow(
        run, "conv_id bigint, path binary, chars array<bigint>")


def hash_of(path: bytes, depth: int) -> bytes:
    """The node of a path at a depth; the root's is empty."""
    return path[HASH * (depth - 1):HASH * depth] if depth else b""


def peel(rows: list[dict], whole: bool) -> tuple[list[dict], list[dict]]:
    """Peel the trie over some paths from its greatest depth.

    At each depth the conversations that end there join the nodes left over from the depth below, which
    have lost their last turn, and equal ones become one node. ``rows`` are all paths between the first
    and the last of them. Unless they are the ``whole`` trie, the nodes on these two paths may have more
    below them elsewhere; what is known of them is returned as rows again.
    """
    levels: dict[int, dict[bytes, dict]] = defaultdict(dict)

    def add(row: dict, part: dict) -> None:
        node = levels[part["depth"]].setdefault(hash_of(row["path"], part["depth"]), {**part, "row": row, **dict.fromkeys(COUNTS, 0)})
        node["conv_id"] = min(node["conv_id"], part["conv_id"])
        for c in COUNTS:
            node[c] += part[c]

    for row in rows:
        for part in row["held"]:
            add(row, part)
    edges = [] if whole else [{**row, "held": []} for row in (rows[0], rows[-1])]
    open_nodes = {hash_of(row["path"], depth): row for row in reversed(edges) for depth in range(len(row["path"]) // HASH + 1)}
    nodes = []
    for depth in range(max(levels), -1, -1):
        for key, node in levels.pop(depth, {}).items():
            row = node.pop("row")
            if key in open_nodes:
                open_nodes[key]["held"].append(node)
                continue
            node["n_leaves"] = node["n_leaves"] or 1
            if depth:
                node["saved_chars"] += (node["n_convs"] - 1) * row["chars"][depth - 1]
                add(row, {**node, "depth": depth - 1, "n_children": 1})
            nodes.append({**node, "node": key, "parent": hash_of(row["path"], depth - 1) if depth else None})
    return nodes, [row for row in edges if row["held"]]


def peeled(paths: DataFrame, whole: bool) -> DataFrame:
    """Peel each batch of paths by itself, or all as one ``whole``: finished nodes, and paths with open ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in [[r for b in batches for r in b.to_pylist()]] if whole else (b.to_pylist() for b in batches):
            if rows:
                nodes, rest = peel(rows, whole)
                yield pa.RecordBatch.from_pylist(nodes + rest, schema=PEELED)

    return paths.mapInArrow(run, from_arrow_schema(PEELED))


def prefix_trie(talks: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> tuple[DataFrame, DataFrame]:
    """Find every distinct beginning of the conversations and what lies below it.

    ``talks`` has one row per conversation, its turns an array of (role, text) in order. Returns the
    nodes and the ends. A node is a sequence of first turns: ``node`` (its hash), ``depth``,
    ``conv_id`` (the smallest conversation that begins so; its turns are the node's),
    ``parent_conv_id`` (null for the root, which has no turn), ``n_convs``, ``n_children``, ``n_leaves``
    and ``saved_chars``: the code points that need no second reading when each node of the subtree is
    read once. The ends tell for each ``conv_id`` the ``node`` that holds all its turns.

    Turn texts are read once and become hashes. Equal conversations are merged, and their paths put in
    order, so that each batch of them holds whole subtrees but for the nodes on its first and last
    path. A task peels its batches (``peel``) and passes on these two paths only. They are peeled
    again, until few enough are left for one task. So neither a beginning that many
    conversations share nor a very long conversation makes a large group or further rounds.

    Null roles and texts are empty. Null and empty lists of turns belong to the root. Rows with
    one id count separately. An empty table has no nodes. Other columns are ignored.
    """
    starts = beginnings(talks, id_col, turns_col).checkpoint()
    ends = starts.select("conv_id", F.expr(f"right(path, {HASH})").cast("binary").alias("node"))
    node = F.substring("path", -HASH, HASH)
    ends = starts.select("conv_id", node.alias("node"))
    none = F.lit(0).cast("bigint")
    part = F.struct((F.length("path") / HASH).cast("bigint").alias("depth"), "conv_id", "n_convs", *(none.alias(c) for c in COUNTS[1:]))
    paths = starts.groupBy(node).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("path").alias("path"), F.first("chars").alias("chars"),
    ).select("path", "chars", F.array(part).alias("held")).repartitionByRange("path").sortWithinPartitions("path")
    found, left, whole = [], None, False
    while True:
        done = peeled(paths, whole).checkpoint()
        found.append(done.where("path is null").drop("path", "chars", "held"))
        if whole:
            break
        paths = done.where("path is not null").select("path", "chars", "held")
        before, left = left, paths.count()
        whole = left <= LAST_PATHS or (before is not None and 2 * left > before)
        paths = paths.coalesce(1) if whole else paths.repartitionByRange("path").sortWithinPartitions("path")
    nodes = reduce(DataFrame.unionByName, found)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").select("node", "depth", "conv_id", "parent_conv_id", *COUNTS), ends


def id_digests(ends: DataFrame) -> DataFrame:
    """For each ``node``, ``sha256``: the digest of its conversation ids in ascending order, joined by commas.

    Tasks over ranges of (node, conv_id) join runs of ids first, so that the ids of a node with very
    many come to its digest as a few long texts.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held, size = None, [], 0
        for batch in batches:
            out = []
            for node, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if held and (node != last or size > RUN_CHARS):
                    out.append((last, held[0], ",".join(map(str, held))))
                    held, size = [], 0
                last = node
                held.append(conv)
                size += 20
            yield _rows(out)
        yield _rows([(last, held[0], ",".join(map(str, held)))] if held else [])

    def _rows(rows: list[tuple]) -> pa.RecordBatch:
        node, first, ids = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(node, pa.binary()), pa.array(first, pa.int64()), pa.array(ids, pa.string())],
                                          names=["node", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            done = []
            for node, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if state is not None and node == last:
                    state.update(b",")
                else:
                    done += [(last, state.hexdigest())] if state is not None else []
                    last, state = node, hashlib.sha256()
                state.update(ids.encode())
            yield _digests(done)
        yield _digests([(last, state.hexdigest())] if state is not None else [])

    def _digests(rows: list[tuple]) -> pa.RecordBatch:
        node, sha256 = zip(*rows) if rows else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(node, pa.binary()), pa.array(sha256, pa.string())], names=["node", "sha256"])

    runs = ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(
        join, "node binary, first bigint, ids string")
    return runs.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, sha256 string")
