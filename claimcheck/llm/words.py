"""Vectorised word splitting and hashing over the raw bytes of an Arrow text column.

A word is a run of bytes other than the six ASCII white-space characters. Every step works
on whole arrays, so a batch costs a few passes over its bytes and no Python per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
HASH_BYTES = 1 << 17  # bytes hashed at once; keeps the scratch arrays in a processor's cache


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def keys(n: int) -> np.ndarray:
    """The first ``n`` of a fixed sequence of odd 64-bit multipliers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and the n + 1 offsets between them (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of at most 2 ** 15 rows and about ``most_bytes`` of text (one row at least)."""
    ends = text_bytes(batch.column(column))[1]
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(ends, ends[start] + most_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), start + (1 << 15), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


class Words(NamedTuple):
    """Words of several texts in order: byte spans, text number and 64-bit hash of each."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def split_spans(data: np.ndarray, inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs of bytes marked ``inside`` that do not cross an offset."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    begins = inside & first[:-1]
    begins[1:] |= inside[1:] & ~inside[:-1]
    ends = inside & first[1:]
    ends[:-1] |= inside[:-1] & ~inside[1:]
    ends[-1] |= inside[-1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span; spans are in order and do not overlap."""
    out = np.empty(len(start), np.uint64)
    if not len(start):
        return out
    factor = keys(int((end - start).max()))
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + HASH_BYTES, side="right")))
        s, length = start[i:j], end[i:j] - start[i:j]
        first = np.cumsum(length) - length
        place = np.arange(int(length.sum())) - np.repeat(first, length)
        value = data[place + np.repeat(s, length)].astype(np.uint64)
        value += np.uint64(1)
        value *= factor[place]
        # Spans are never empty, so every reduceat segment is the span itself.
        out[i:j] = mix(np.add.reduceat(value, first) + length.astype(np.uint64))
        i = j
    return out


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """All words of the texts."""
    start, end = split_spans(data, ~SPACE[data], offsets)
    return Words(start, end, np.searchsorted(offsets, start, side="right") - 1, span_hashes(data, start, end))


def windows(w: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Rolling hash of every run of ``n`` words inside one text, and the number of its first word."""
    if len(w.hash) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(w.text[n - 1:] == w.text[:len(w.text) - n + 1])
    total = np.zeros(len(w.hash) - n + 1, np.uint64)
    for i, factor in enumerate(keys(n)):
        total += w.hash[i:len(w.hash) - n + 1 + i] * factor
    return mix(total[at]), at


def repeated(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every value: does an equal one exist, and does an equal one stand earlier."""
    order = np.argsort(values, kind="stable")
    equal = values[order][1:] == values[order][:-1]
    again, earlier = np.zeros(len(values), bool), np.zeros(len(values), bool)
    earlier[order[1:]] = equal
    again[order[1:]] = equal
    again[order[:-1]] |= equal
    return again, earlier
