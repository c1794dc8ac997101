"""Byte-level byte-pair encoding of texts by the ranks of a vocabulary file, and decoding of the ids."""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcheck.llm.words import keys, slices

RANKS = "byte_bpe_multi_50k.tiktoken"
# Contractions, words, numbers and signs with the blank before them, and runs of white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = np.iinfo(np.int32).max
WIDEST = 256  # bytes of the longest pieces that are merged in a matrix
MATRIX_CELLS = 1 << 20
CACHED_PIECES = 1 << 19
SLICE_BYTES = 1 << 20  # of texts that are encoded together
DECODED_ROWS = 256  # lists of ids that are decoded together
PART_CHARS = 1 << 22  # of very long texts, so many characters are split into pieces at once


class PairTable:
    """Ranks of token pairs in an open-addressed hash table that is searched for many pairs at once."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        left, right = np.array(list(pairs), np.int64).reshape(-1, 2).T
        key, rank = self._key(left, right), np.fromiter(pairs.values(), np.int32, len(pairs))
        self.bits = np.uint64(max(4, 2 + len(pairs).bit_length()))
        self.key = np.full(1 << int(self.bits), -1, np.int64)
        self.rank = np.full(1 << int(self.bits), NO_PAIR, np.int32)
        place = self._place(key)
        while len(key):
            free = self.key[place] < 0
            self.key[place[free]] = key[free]  # of several keys for one slot the last stays
            here = self.key[place] == key
            self.rank[place[here]] = rank[here]
            key, rank, place = key[~here], rank[~here], place[~here] + 1 & len(self.key) - 1

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 31 | right

    def _place(self, key: np.ndarray) -> np.ndarray:
        return (key.view(np.uint64) * keys(1)[0] >> np.uint64(64) - self.bits).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, ``NO_PAIR`` where the two do not merge or one is negative."""
        out = np.full(left.shape, NO_PAIR, np.int32)
        open_ = np.flatnonzero((left >= 0) & (right >= 0))
        key = self._key(left.ravel()[open_], right.ravel()[open_])
        place = self._place(key)
        while len(open_):
            held = self.key[place]
            found = held == key
            out.ravel()[open_[found]] = self.rank[place[found]]
            on = ~found & (held >= 0)
            open_, key, place = open_[on], key[on], place[on] + 1 & len(self.key) - 1
        return out


class Vocabulary:
    """Tokens of a rank file (a base64 token and its rank per line); a token's rank is its id."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.rank = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        size = np.zeros(max(self.rank.values()) + 2, np.int64)  # the last one stands for unknown ids
        size[list(self.rank.values())] = [len(token) for token in self.rank]
        self.size, self.start = size, np.cumsum(size) - size
        self.data = np.frombuffer(b"".join(sorted(self.rank, key=self.rank.get)), np.uint8)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids one after another, and where each id's bytes end."""
        ids = np.where((ids < 0) | (ids >= len(self.size)), len(self.size) - 1, ids)
        size = self.size[ids]
        ends = np.cumsum(size)
        return self.data[np.arange(int(size.sum())) + np.repeat(self.start[ids] - (ends - size), size)], ends


class Encoder:
    """Encodes each distinct piece of text once and keeps its ids."""

    def __init__(self, path: str, pattern: str = PATTERN):
        self.rank = Vocabulary(path).rank
        self.split = regex.compile(pattern).findall
        self.byte = np.array([self.rank[bytes([b])] for b in range(256)], np.int32)
        self.merged = {
            (self.rank[token[:cut]], self.rank[token[cut:]]): rank for token, rank in self.rank.items()
            for cut in range(1, len(token)) if token[:cut] in self.rank and token[cut:] in self.rank}
        self.pairs = PairTable(self.merged)
        self._clear()

    def _clear(self) -> None:
        class Numbers(dict):
            def __missing__(self, piece: str) -> int:
                self[piece] = number = len(self)
                return number

        self.number = Numbers()
        self.start = self.size = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.int32)

    def merge_rows(self, tokens: np.ndarray) -> np.ndarray:
        """Merge the leftmost pair of least rank in every row, round by round, until none is left.

        Rows are padded with -1 at the end. Finished rows leave the matrix, which gets narrower
        with its longest row.
        """
        out, row = np.full_like(tokens, -1), np.arange(len(tokens))
        rank = self.pairs(tokens[:, :-1], tokens[:, 1:])
        while len(row):
            at = rank.argmin(1)
            least = rank[np.arange(len(row)), at]
            done = least == NO_PAIR
            if done.any():
                out[row[done], :tokens.shape[1]] = tokens[done]
                tokens, rank, row, at, least = tokens[~done], rank[~done], row[~done], at[~done], least[~done]
                width = max(2, int((tokens >= 0).any(0).sum()))
                tokens, rank = tokens[:, :width], rank[:, :width - 1]
            every = np.arange(len(row))
            behind = np.arange(tokens.shape[1] - 1) > at[:, None]
            tokens = np.column_stack([np.where(behind, tokens[:, 1:], tokens[:, :-1]), np.full(len(row), -1, np.int32)])
            rank = np.column_stack([np.where(behind[:, :-1], rank[:, 1:], rank[:, :-1]), np.full(len(row), NO_PAIR, np.int32)])
            tokens[every, at] = least
            rank[every, at] = self.pairs(least, tokens[every, at + 1])
            inner = np.flatnonzero(at)
            rank[inner, at[inner] - 1] = self.pairs(tokens[inner, at[inner] - 1], least[inner])
        return out

    def merge_long(self, piece: bytes) -> list[int]:
        """The same for one long piece, whose pairs wait in a heap: a round over it for each merge would take too long."""
        token = self.byte[np.frombuffer(piece, np.uint8)].tolist()
        before, behind = list(range(-1, len(token) - 1)), [*range(1, len(token)), -1]
        merged = self.merged.get
        heap = [(rank, i) for i in range(len(token) - 1) if (rank := merged((token[i], token[i + 1]))) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = behind[i]
            if j < 0 or token[i] < 0 or merged((token[i], token[j])) != rank:
                continue  # one of the two has been merged otherwise
            token[i], token[j], behind[i] = rank, -1, behind[j]
            if behind[i] >= 0:
                before[behind[i]] = i
            for a, b in ((before[i], i), (i, behind[i])):
                if a >= 0 and b >= 0 and (rank := merged((token[a], token[b]))) is not None:
                    heapq.heappush(heap, (rank, a))
        return [t for t in token if t >= 0]

    def _learn(self) -> None:
        """Encode the pieces that have a number but no ids yet."""
        new = [p.encode("utf-8", "replace") for p in islice(reversed(self.number), len(self.number) - len(self.size))][::-1]
        if not new:
            return
        length = np.fromiter(map(len, new), np.int64, len(new))
        known = np.array([p in self.rank for p in new])
        size, start = np.ones(len(new), np.int64), np.zeros(len(new), np.int64)
        pools, held = [self.pool], len(self.pool)

        def keep(rows: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
            nonlocal held
            size[rows], start[rows] = sizes, held + np.cumsum(sizes) - sizes
            pools.append(ids.astype(np.int32))
            held += len(ids)

        whole = np.flatnonzero(known)
        keep(whole, np.array([self.rank[new[i]] for i in whole], np.int32), np.ones(len(whole), np.int64))
        for i in np.flatnonzero(~known & (length > WIDEST)):
            ids = np.array(self.merge_long(new[i]), np.int32)
            keep(np.array([i]), ids, np.array([len(ids)]))
        width = 4
        while width <= WIDEST:
            bucket = np.flatnonzero(~known & (length <= width) & (length > (width // 2 if width > 4 else 0)))
            for first in range(0, len(bucket), MATRIX_CELLS // width):
                rows = bucket[first:first + MATRIX_CELLS // width]
                tokens = np.full((len(rows), width), -1, np.int32)
                tokens[np.arange(width) < length[rows, None]] = self.byte[np.frombuffer(b"".join([new[i] for i in rows]), np.uint8)]
                tokens = self.merge_rows(tokens)
                keep(rows, tokens[tokens >= 0], (tokens >= 0).sum(1))
            width *= 2
        self.size, self.start = np.concatenate([self.size, size]), np.concatenate([self.start, start])
        self.pool = np.concatenate(pools)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the number of ids of each text."""
        if len(self.number) > CACHED_PIECES:
            self._clear()
        number = [np.fromiter(map(self.number.__getitem__, pieces), np.int64, len(pieces)) for pieces in map(self.split, texts)]
        self._learn()
        count, number = [*map(len, number)], np.concatenate(number)
        size, start = self.size[number], self.start[number]
        before = np.cumsum(size)
        ids = self.pool[np.arange(int(size.sum())) + np.repeat(start - (before - size), size)]
        return ids, np.diff(np.append(0, before)[np.append(0, np.cumsum(count))])


def parts(text: str) -> Iterator[str]:
    """A long text, cut where white space follows another character: there a piece always ends."""
    start, end = 0, regex.compile(r"(?<=\S)\s")
    while len(text) - start > PART_CHARS and (cut := end.search(text, start + PART_CHARS)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def _file(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks: str | None = None,
                 pattern: str = PATTERN) -> DataFrame:
    """Encode every text as token ids; returns the id column and ``ids``.

    ``ranks`` is a rank file present on every executor, by default one in the folder TOKENIZER_DIR
    names. Each match of ``pattern`` is encoded by itself: as one token if the vocabulary has it,
    else by merging its bytes. Distinct pieces are gathered in padded matrices by length, where
    each round merges the leftmost pair of least rank in every row. Special tokens are ordinary text.

    Null and empty texts have no ids. Repeated rows stay; other columns are ignored. Texts need no
    shuffle, and one of any length is encoded part by part. Letters newer than Unicode 16 count as
    letters here, which other encoders may take for signs.
    """
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, ids array<int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(_file(ranks), pattern)
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                texts = rows.column("text").to_pylist()
                if len(texts) == 1:
                    ids = np.concatenate([encoder.encode([part])[0] for part in parts(texts[0])])
                    count = [len(ids)]
                else:
                    ids, count = encoder.encode(texts)
                bounds = pa.array(np.append(0, np.cumsum(count)), pa.int32())
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.ListArray.from_arrays(bounds, pa.array(ids))], names=[id_col, "ids"])

    return docs.select(docs[id_col], F.coalesce(docs[text_col], F.lit("")).alias("text")).mapInArrow(run, schema)


def decode_ids(tokens: DataFrame, ids_col: str = "ids", ranks: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that the ids of each row stand for.

    Null lists decode to no bytes, as do null ids and ids that the rank file lacks. A column
    that is named ``decoded`` already is replaced.
    """
    tokens = tokens.drop("decoded") if ids_col != "decoded" else tokens
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema if f.name != "decoded") + ", decoded binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(_file(ranks))
        for whole in batches:
            for start in range(0, whole.num_rows, DECODED_ROWS):
                batch = whole.slice(start, DECODED_ROWS)
                ids = batch.column(ids_col).fill_null([])
                data, ends = vocabulary.decode(ids.flatten().fill_null(-1).to_numpy(zero_copy_only=False))
                count = ids.value_lengths().to_numpy(zero_copy_only=False)
                bounds = np.append(0, ends)[np.append(0, np.cumsum(count))]
                decoded = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(ids), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())
                names = [n for n in batch.schema.names if n != "decoded"]
                yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), decoded], names=[*names, "decoded"])

    return tokens.mapInArrow(run, schema)
