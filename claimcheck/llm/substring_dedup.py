"""Remove passages that an earlier document already holds, byte for byte."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcheck.llm.repeat_intervals import equal_windows
from claimcheck.llm.words import keys, mix, repeated, text_bytes

LENGTH = 50
GRAM = 16
BLOCK_BYTES = 6 << 20
TRANSFORM_BYTES = 1 << 20
AT_ONCE = 1 << 14
HASHED_AT_ONCE = 1 << 14  # grams hashed at once; keeps the scratch arrays in a processor's cache


class Anchors(NamedTuple):
    """Chosen positions of a block of texts: place, text number, hash of the gram that starts there."""

    place: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def _sliding(f: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """``f`` over every ``width`` neighbours, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = f(x[:-step], x[step:])
        done += step
    return x


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as one number."""
    out = np.empty(len(data) - 7, np.uint64)
    for i in range(min(8, len(out))):
        out[i::8] = data[i:i + (len(data) - i) // 8 * 8].view(np.uint64)
    return out


def gram_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of grams given as two halves of eight bytes."""
    a, b = keys(2)
    return mix(first * a ^ mix(second * b))


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> Anchors:
    """In every ``length`` bytes of a text, the gram with the smallest hash.

    The choice depends on these bytes alone, so two equal passages have an anchor at the same place.
    """
    width = length - GRAM + 1
    n = len(data) - GRAM + 1
    if n < width:
        return Anchors(*(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64)))
    edge = np.zeros(width - 1, np.uint64)
    places, values = [], []
    for a in range(0, n, HASHED_AT_ONCE):
        # All runs of ``width`` grams that hold one of the grams a to b.
        b = min(a + HASHED_AT_ONCE, n)
        low, high = max(a - width + 1, 0), min(b + width - 1, n)
        eight = eight_bytes(data[low:high + GRAM - 1])
        value = gram_hashes(eight[:high - low], eight[8:8 + high - low])
        least = _sliding(np.minimum, value, width)
        least = _sliding(np.maximum, np.concatenate([edge, least, edge]), width)
        place = a - low + np.flatnonzero((least == value)[a - low:b - low])
        places.append(place + low)
        values.append(value[place])
    place, value = np.concatenate(places), np.concatenate(values)
    text = np.searchsorted(offsets, place, side="right") - 1
    inside = place + GRAM <= offsets[text + 1]
    return Anchors(place[inside], text[inside], value[inside])


class Contexts(NamedTuple):
    """Surroundings of anchors: all bytes that a passage of ``length`` over the anchor can have."""

    bytes: np.ndarray
    valid: np.ndarray  # bit k: the passage that starts k bytes into the surroundings lies in the text
    hash: np.ndarray


def contexts(data: np.ndarray, offsets: np.ndarray, at: Anchors, length: int) -> Contexts:
    before = length - GRAM
    start = at.place - before
    first = np.maximum(offsets[at.text] - start, 0)
    last = np.minimum(offsets[at.text + 1] - length - start, before)
    width = before + length
    # Only surroundings that reach over an end of the data or of their text need a look at each byte.
    found = np.lib.stride_tricks.sliding_window_view(data, width)[np.clip(start, 0, len(data) - width)] if len(data) >= width else np.zeros(
        (len(start), width), np.uint8)
    over = np.flatnonzero((start < offsets[at.text]) | (start + width > offsets[at.text + 1]))
    window = start[over, None] + np.arange(width)
    inside = (window >= offsets[at.text[over], None]) & (window < offsets[at.text[over] + 1, None])
    found[over] = np.where(inside, data[np.clip(window, 0, len(data) - 1)], 0)
    one = np.uint64(1)
    valid = np.where(last >= first, (one << (np.maximum(last, 0) + 1).astype(np.uint64)) - (one << first.astype(np.uint64)), np.uint64(0))
    return Contexts(found, valid, context_hashes(found, valid))


def context_hashes(found: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """A hash of every row of bytes and its number in ``valid``."""
    value = mix(valid)
    count = -(-found.shape[1] // 8)
    for i in range(0, len(found), AT_ONCE):
        part = found[i:i + AT_ONCE]
        padded = np.zeros((len(part), 8 * count), np.uint8)
        padded[:, :found.shape[1]] = part
        for eight, key in zip(padded.view(np.uint64).T, keys(count)):
            value[i:i + AT_ONCE] += mix(eight ^ key)
    return mix(value)


def _blob(x: np.ndarray) -> bytes:
    return np.ascontiguousarray(x).tobytes()


def _rows(schema: str, *columns: list) -> pa.Table:
    kinds = {"int": pa.int32(), "binary": pa.binary()}
    names = [c.split() for c in schema.split(", ")]
    return pa.table([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, names)], names=[n for n, _ in names])


def _texts(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    block = block.sort_by("id")
    data, offsets = text_bytes(block.column("text"))
    return block.column("id").to_numpy(), data, offsets


def gram_tables(buckets: int, length: int) -> Callable[[pa.Table], pa.Table]:
    """Per block and bucket: its distinct anchor grams, and whether two texts of the block have them."""
    def run(block: pa.Table) -> pa.Table:
        _, data, offsets = _texts(block)
        at = anchors(data, offsets, length)
        order = np.lexsort((at.text, at.hash))
        value, text = at.hash[order], at.text[order]
        first = np.flatnonzero(np.append(True, value[1:] != value[:-1])[:len(value)])
        last = np.append(first[1:], len(value)) - 1
        value, twice = value[first], text[first] != text[last[:len(first)]]
        bucket = (value % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cut = np.searchsorted(bucket[order], np.arange(buckets + 1))
        short = (value >> np.uint64(32)).astype(np.uint32)
        parts = [order[a:b] for a, b in zip(cut[:-1], cut[1:])]
        number = block.column("block")[0].as_py()
        return _rows(GRAMS, list(range(buckets)), [number] * buckets, [_blob(short[p]) for p in parts], [_blob(np.packbits(twice[p])) for p in parts])

    return run


GRAMS = "bucket int, block int, grams binary, twice binary"
SHARED = "block int, bucket int, grams binary, found binary"
PLACES = "bucket int, block int, owners binary, valid binary, places binary"


def shared_grams(bucket: pa.Table) -> pa.Table:
    """The grams of a bucket that more than one text has, given back to the blocks that hold them."""
    grams = [np.frombuffer(g, np.uint32) for g in bucket.column("grams").to_pylist()]
    twice = [np.unpackbits(np.frombuffer(t, np.uint8))[:len(g)] for t, g in zip(bucket.column("twice").to_pylist(), grams)]
    value, place, count = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    more = count + np.bincount(place, np.concatenate(twice), len(value)) > 1
    ends = np.cumsum([len(g) for g in grams])
    parts = [g[more[place[e - len(g):e]]] for g, e in zip(grams, ends)]
    return _rows(SHARED, bucket.column("block").to_pylist(), bucket.column("bucket").to_pylist(), [_blob(p) for p in parts], [b""] * len(parts))


def _shared_anchors(at: Anchors, shared: pa.Table, buckets: int) -> Anchors:
    """The anchors of a block whose grams other texts have too."""
    known = [np.frombuffer(g, np.uint32).astype(np.uint64) << np.uint64(32) | np.uint64(b)
             for b, g in zip(shared.column("bucket").to_pylist(), shared.column("grams").to_pylist())]
    own = at.hash >> np.uint64(32) << np.uint64(32) | at.hash % np.uint64(buckets)
    keep = np.isin(own, np.concatenate(known)) if known else np.zeros(len(own), bool)
    return Anchors(*(x[keep] for x in at))


def context_tables(buckets: int, length: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Per block and bucket: the distinct surroundings of shared grams, each with its smallest id."""
    def run(block: pa.Table, shared: pa.Table) -> pa.Table:
        if not block.num_rows:
            return _rows(PLACES, *([] for _ in range(5)))
        ids, data, offsets = _texts(block)
        at = _shared_anchors(anchors(data, offsets, length), shared, buckets)
        found = [[] for _ in range(5)]
        for i in range(0, len(at.place), AT_ONCE):
            c = contexts(data, offsets, Anchors(*(x[i:i + AT_ONCE] for x in at)), length)
            _, first = np.unique(c.hash, return_index=True)  # texts are in order of id
            for out, x in zip(found, (ids[at.text[i:][first]], c.valid[first], c.bytes[first], at.hash[i:][first], c.hash[first])):
                out.append(x)
        if not found[0]:
            return _rows(PLACES, *([] for _ in range(5)))
        found = [np.concatenate(x) for x in found]
        # Once per block: an answer for a larger id must not reach the smallest one.
        _, first = np.unique(found[4], return_index=True)
        found = [x[first] for x in found]
        order = np.argsort(found[3] % np.uint64(buckets), kind="stable")
        cut = np.searchsorted((found[3] % np.uint64(buckets))[order], np.arange(buckets + 1, dtype=np.uint64))
        used = [b for b in range(buckets) if cut[b + 1] > cut[b]]
        return _rows(PLACES, used, [block.column("block")[0].as_py()] * len(used), *(
            [_blob(x[order[cut[b]:cut[b + 1]]]) for b in used] for x in found[:3]))

    return run


def earlier_passages(length: int) -> Callable[[pa.Table], pa.Table]:
    """For each block's surroundings in a bucket: which of their passages a smaller id has."""
    width = 2 * length - GRAM

    def run(bucket: pa.Table) -> pa.Table:
        read = lambda name, kind: np.concatenate([np.frombuffer(x, kind) for x in bucket.column(name).to_pylist()])
        owner, valid = read("owners", np.int64), read("valid", np.uint64)
        text = read("places", np.uint8).reshape(-1, width)
        value, edge = context_hashes(text, valid), length - GRAM
        gram = gram_hashes(*np.ascontiguousarray(text[:, edge:length]).view(np.uint64).T)
        # Equal surroundings are searched once, for the smallest id that has them.
        order = np.lexsort((owner, value))
        first = order[np.append(True, value[order][1:] != value[order][:-1])]
        least = np.repeat(owner[first], np.diff(np.append(np.flatnonzero(np.append(True, value[order][1:] != value[order][:-1])), len(order))))
        smallest = np.empty_like(owner)
        smallest[order] = least
        first = first[np.argsort(gram[first], kind="stable")]
        earlier = np.zeros(len(first), np.uint64)
        # A passage over the gram has half of what is missing before it or half behind it.
        half = edge // 2
        beside = (text[first, edge - half:edge], text[first, length:length + half])
        todo = np.flatnonzero(np.logical_or(*(repeated(context_hashes(x, gram[first]))[0] for x in beside)))
        most = max(1, TRANSFORM_BYTES // width)
        i = 0
        while i < len(todo):
            # One transform takes whole grams, as equal passages share theirs.
            j = min(i + most, len(todo))
            while j < len(todo) and gram[first[todo[j]]] == gram[first[todo[j - 1]]]:
                j += 1
            part = todo[i:j]
            rows = first[part]
            same = equal_windows(text[rows].ravel(), length).reshape(-1, width)[:, :length - GRAM + 1]
            bits = np.arange(length - GRAM + 1, dtype=np.uint64)
            real = (valid[rows][:, None] >> bits & np.uint64(1)).astype(bool)
            ids = np.broadcast_to(owner[rows][:, None], same.shape)
            best = np.full(int(same.max()) + 1, np.iinfo(np.int64).max)
            np.minimum.at(best, same[real], ids[real])
            earlier[part] = ((real & (best[same] < ids)).astype(np.uint64) << bits).sum(1, dtype=np.uint64)
            i = j
        by_value = np.argsort(value[first])
        earlier = earlier[by_value][np.searchsorted(value[first][by_value], value)]
        earlier = np.where(smallest < owner, valid, earlier)
        ends = np.cumsum([len(x) // 8 for x in bucket.column("owners").to_pylist()])
        starts = np.append(0, ends[:-1])
        picked = [a + np.flatnonzero(earlier[a:b]) for a, b in zip(starts, ends)]
        return _rows(SHARED, bucket.column("block").to_pylist(), [-1] * len(picked), [_blob(value[p]) for p in picked], [_blob(earlier[p]) for p in picked])

    return run


def cut_texts(buckets: int, length: int, id_col: str) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Remove the passages from a block's texts and describe what is left."""
    def run(block: pa.Table, known: pa.Table) -> pa.Table:
        ids, data, offsets = _texts(block)
        answers = known.filter(pa.compute.equal(known.column("bucket"), -1))
        at = _shared_anchors(anchors(data, offsets, length), known.filter(pa.compute.not_equal(known.column("bucket"), -1)), buckets)
        read = lambda name: np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(x, np.uint64) for x in answers.column(name).to_pylist())])
        value, earlier = read("grams"), read("found")
        order = np.argsort(value)
        value, earlier = value[order], earlier[order]
        edge = np.zeros(len(data) + 1, np.int64)
        seen: dict[int, int] = {}
        bits = np.arange(length - GRAM + 1, dtype=np.uint64)
        for i in range(0, len(at.place), AT_ONCE):
            part = Anchors(*(x[i:i + AT_ONCE] for x in at))
            c = contexts(data, offsets, part, length)
            gone = np.zeros(len(part.place), np.uint64)
            if len(value):
                near = np.minimum(np.searchsorted(value, c.hash), len(value) - 1)
                gone = np.where(value[near] == c.hash, earlier[near], gone)
            # The same surroundings in a smaller id of this block.
            kinds, first, kind = np.unique(c.hash, return_index=True, return_inverse=True)
            least = np.array([seen.setdefault(h, int(t)) for h, t in zip(kinds.tolist(), ids[part.text[first]].tolist())], np.int64)
            gone = np.where(least[kind] < ids[part.text], c.valid, gone) if len(kinds) else gone
            row, bit = np.nonzero(gone[:, None] >> bits & np.uint64(1))
            start = part.place[row] - (length - GRAM) + bit
            edge += np.bincount(start, minlength=len(edge)) - np.bincount(start + length, minlength=len(edge))
        removed = np.cumsum(edge[:-1]) > 0
        total = np.append(0, np.cumsum(removed))
        begins = removed.copy()
        begins[1:] &= ~removed[:-1]
        begins[offsets[:-1][offsets[:-1] < len(data)]] |= removed[offsets[:-1][offsets[:-1] < len(data)]]
        spans = np.append(0, np.cumsum(begins))
        left = [data[a:b][~removed[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
        count = lambda x: pa.array(x[offsets[1:]] - x[offsets[:-1]], pa.int64())
        return pa.table([pa.array(ids), pa.array(np.diff(offsets)), count(total), count(spans), pa.array(left, pa.binary()),
                         pa.array([hashlib.sha256(x).hexdigest() for x in left])],
                        names=[id_col, "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Remove every byte covered by ``length`` bytes that also start in a text with a smaller id.

    Returns one row per document: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed),
    ``kept`` (the bytes left) and ``kept_sha256``. All strings are judged on the input, and none
    crosses from one text to another.

    Texts are dealt into blocks by a hash of their ids. In every ``length`` bytes one gram is
    chosen as an anchor, so equal passages meet by their anchors. Only anchors that several texts
    have are followed up: their surroundings are merged where equal and the rest are put through a
    Burrows-Wheeler transform (``repeat_intervals``) that finds all equal passages among them. So
    a passage in a third of all texts reaches a task once per block.

    Null texts are empty. Rows with the same id never remove each other's text. Other columns are
    ignored. Ids are whole numbers. An empty table gives no rows.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    buckets = min(blocks, 1 << 12)
    docs = docs.select(docs[id_col].cast("bigint").alias("id"), text.alias("text")).withColumn(
        "block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    by_block = docs.groupBy("block")
    shared = by_block.applyInArrow(gram_tables(buckets, length), GRAMS).groupBy("bucket").applyInArrow(shared_grams, SHARED).checkpoint()
    earlier = by_block.cogroup(shared.groupBy("block")).applyInArrow(context_tables(buckets, length), PLACES).groupBy("bucket").applyInArrow(
        earlier_passages(length), SHARED)
    schema = f"`{id_col}` bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, kept_sha256 string"
    return by_block.cogroup(shared.unionByName(earlier).groupBy("block")).applyInArrow(cut_texts(buckets, length, id_col), schema)
