"""Tokenise documents and pack them into as few training sequences as possible."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcheck.llm.words import LOWER, SPACE, slices, span_hashes, split_spans, text_bytes

SEQUENCE = 4096
END_ID = 1
PIECES_PER_TASK = 100_000
TOKENIZER = "word_bpe_49k.json"
PLACES = ", sequence_id bigint, `offset` bigint"
SLICE_BYTES = 1 << 20  # text tokenised at once; the arrays about its words take many times as much
CACHED_WORDS = 4_000_000
ENCODED_AT_ONCE = 1 << 13  # words; the tokenizer's results are far larger than their ids
# Letters (ASCII, and Latin-1 by their second byte) and signs between which the tokenizer always
# splits. The apostrophe and the signs of its special strings are left out: they can join letters.
LETTER, LATIN, SIGN = np.zeros(256, bool), np.zeros(256, bool), np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True
LATIN[0x80:0xC0] = True
LATIN[[0x97, 0xB7]] = False
SIGN[list(b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~")] = True


def word_parts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans of words, cut between letters and signs so that fewer distinct ones remain."""
    letter = LETTER[data]
    letter[1:] |= LATIN[data[1:]] & (data[:-1] == 0xC3)
    sign = SIGN[data]
    cuts = np.flatnonzero((letter[:-1] & sign[1:]) | (sign[:-1] & letter[1:])) + 1
    # A letter's first byte counts as well when it follows a sign.
    latin = np.flatnonzero(sign[:-2] & (data[1:-1] == 0xC3) & LATIN[data[2:]]) + 1
    return split_spans(data, ~SPACE[data], np.concatenate([offsets, cuts, latin]))


class WordEncoder:
    """Token ids of words, for tokenizers that ignore case and never join what white space separates.

    Each distinct word part is encoded once and kept by its hash, so a text costs array lookups only.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self._clear()

    def _clear(self) -> None:
        self.hash = np.zeros(0, np.uint64)
        self.start = self.size = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _learn(self, data: np.ndarray, hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        at = np.searchsorted(self.hash, hashes)
        known = np.zeros(len(hashes), bool)
        inside = at < len(self.hash)
        known[inside] = self.hash[at[inside]] == hashes[inside]
        new, start, end, at = hashes[~known], start[~known], end[~known], at[~known]
        if not len(new):
            return
        raw = data.tobytes()
        texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(start.tolist(), end.tolist())]
        ids = [e.ids for i in range(0, len(texts), ENCODED_AT_ONCE) for e in self.tokenizer.encode_batch_fast(
            texts[i:i + ENCODED_AT_ONCE], add_special_tokens=False)]
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        self.hash = np.insert(self.hash, at, new)
        self.start = np.insert(self.start, at, len(self.pool) + np.cumsum(size) - size)
        self.size = np.insert(self.size, at, size)
        self.pool = np.concatenate([self.pool, np.fromiter((i for x in ids for i in x), np.uint32, int(size.sum()))])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, each text closed by ``END_ID``, and the offsets between texts."""
        data, offsets = text_bytes(column)
        data = LOWER[data]
        begin, end = word_parts(data, offsets)
        hashes = span_hashes(data, begin, end)
        if len(self.hash) > CACHED_WORDS:
            self._clear()
        hashes, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        self._learn(data, hashes, begin[first], end[first])
        at = np.searchsorted(self.hash, hashes)[place]
        size, start = self.size[at], self.start[at]
        text = np.searchsorted(offsets, begin, side="right") - 1
        length = np.bincount(text, size, minlength=len(offsets) - 1).astype(np.int64) + 1
        bounds = np.concatenate([[0], np.cumsum(length)])
        out = np.empty(bounds[-1], np.uint32)
        inner = np.ones(bounds[-1], bool)
        inner[bounds[1:] - 1] = False
        out[~inner] = END_ID
        before = np.cumsum(size) - size
        out[inner] = self.pool[np.arange(int(size.sum())) + np.repeat(start - before, size)]
        return out, bounds


def token_pieces(docs: DataFrame, id_col: str, text_col: str, tokenizer: str | None, sequence: int,
                 with_ids: bool, packed: bool = False) -> DataFrame:
    """Cut every document's ids into pieces of ``sequence`` tokens; only the last may be shorter.

    With ``packed`` the task that cuts the pieces of a partition also packs them, in their order; a step of
    its own would start a second Python process for each task.
    """
    schema = f"`{id_col}` {dict(docs.dtypes)[id_col]}, piece int, start bigint, length bigint, ids_crc32 bigint" + (
        ", ids array<int>" if with_ids else "") + (PLACES if packed else "")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                ids, bounds = encoder.encode(part.column("text"))
                length = np.diff(bounds)
                count = -(-length // sequence)
                doc = np.repeat(np.arange(len(length)), count)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
                start = piece * sequence
                size = np.minimum(length[doc] - start, sequence)
                begin = bounds[doc] + start
                raw = memoryview(ids.astype("<u4").tobytes())
                crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(begin.tolist(), (begin + size).tolist())]
                columns = [part.column(0).take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(size),
                           pa.array(crc, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(
                        pa.array(np.append(begin, bounds[-1]), pa.int32()), pa.array(ids.view(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names=[
                    id_col, "piece", "start", "length", "ids_crc32", *["ids"] * with_ids])

    def cut_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_sequences(cut(batches), sequence)

    return docs.select(docs[id_col], docs[text_col].alias("text")).mapInArrow(cut_and_pack if packed else cut, schema)


class SumOfSquares:
    """Bins of one size, filled so that the open bins stay spread over all residual gaps.

    A piece goes to the open bin that leaves the smallest sum of squared counts of open bins per
    gap. That keeps some bin open for every size to come. A new bin is opened if none has room.
    """

    def __init__(self, size: int, first: int):
        self.size, self.next = size, first
        self.count = np.zeros(size + 1, np.int64)
        self.open: list[list[int]] = [[] for _ in range(size + 1)]

    def place(self, length: int) -> tuple[int, int]:
        """The bin of a piece and its offset there."""
        gaps = self.count[length:self.size]
        # Moving a bin from gap g to g - length changes the sum by 2 * (n[g - length] - n[g] + 1);
        # a bin that gets full leaves the sum altogether.
        change = 2 * (self.count[:self.size - length] - gaps + 1)
        if len(change):
            change[0] = 1 - 2 * gaps[0]
            change[gaps == 0] = np.iinfo(np.int64).max
            best = int(change.argmin())
        if len(change) and gaps[best]:
            gap = length + best
            number = self.open[gap].pop()
            self.count[gap] -= 1
        else:
            gap, number = self.size, self.next
            self.next += 1
        if gap > length:
            self.count[gap - length] += 1
            self.open[gap - length].append(number)
        return number, self.size - gap


def in_sequences(pieces: Iterator[pa.RecordBatch], sequence: int) -> Iterator[pa.RecordBatch]:
    """The pieces of one task with the sequence and the offset there at which each is placed."""
    bins = SumOfSquares(sequence, TaskContext.get().partitionId() << 40)
    for batch in pieces:
        placed = np.array([bins.place(n) for n in batch.column("length").to_pylist()], np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(placed[:, 0]), pa.array(placed[:, 1])],
                                         names=[*batch.schema.names, "sequence_id", "offset"])


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None,
                   sequence: int = SEQUENCE, with_ids: bool = False, pieces_per_task: int = PIECES_PER_TASK,
                   in_order: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``sequence`` tokens.

    Returns one row per piece of a document: the id, ``piece``, ``start`` (ids of the document
    before it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``sequence_id`` and ``offset``, and the ``ids`` themselves on request. ``tokenizer`` is a
    tokenizers file present on every executor, by default one in the folder TOKENIZER_DIR names.

    Tokenising needs no shuffle. Only the short rows about pieces are dealt out again, many to a
    task and longest first; each task packs its own with ``SumOfSquares``, so at most the last
    open sequences of each task are not full, however large the corpus.

    With ``in_order`` every partition of ``docs`` is packed as it stands, for documents that were
    stored in the order of training: neighbours stay near each other, at the cost of a few more
    sequences. Nothing is shuffled then, and ``pieces_per_task`` has no effect.

    Null and empty texts are one piece holding the end id. Rows with the same id are packed
    separately. Other columns are ignored. An empty table gives no rows.
    """
    pieces = token_pieces(docs, id_col, text_col, tokenizer, sequence, with_ids, packed=in_order)
    if in_order:
        return pieces
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + PLACES
    pieces = pieces.checkpoint()
    tasks = max(1, -(-pieces.count() // pieces_per_task))
    return pieces.repartition(tasks).sortWithinPartitions(F.desc("length"), id_col, "piece").mapInArrow(
        lambda batches: in_sequences(batches, sequence), schema)
