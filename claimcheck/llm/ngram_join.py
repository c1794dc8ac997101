"""Similarity join of texts on their sets of word n-grams, exact for a Jaccard threshold."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcheck.llm.components import components
from claimcheck.llm.words import LOWER, mix, slices, text_bytes, windows, words

COUNTERS = 16  # bits; frequent n-grams are told by 2 ** COUNTERS counters, whatever the corpus size
SKETCH_WORDS = 8  # at least; larger sets have longer sketches
# For every EXTRA n-grams of a set its prefix is one longer, and similar sets share one token more.
EXTRA = 64
# Sets of LARGE n-grams or more have prefixes that are longer by a LARGE_EXTRA-th of the set, of which about
# KEPT / LARGE_EXTRA tokens a set's lists would hold in common are kept: 35, or 28 where sizes differ most.
# So similar sets have none in common once in 10 ** 12 times.
LARGE, LARGE_EXTRA, KEPT = 512, 4, 140
BLOCK_TOKENS = 4 << 20
MARKS = 18  # bits of the table that tells which texts a second reading needs


def ngram_sets(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of every text, and the offsets between texts.

    The lowest 16 of the 64 bits are 0: a text's number takes their place while one plain sort
    puts all texts' hashes in order. A text with fewer than ``n`` words has its whole word sequence
    as its only n-gram.
    """
    data, offsets = text_bytes(column)
    w = words(LOWER[data], offsets)
    value, at = windows(w, n)
    text = w.text[at]
    count = np.bincount(w.text, minlength=len(offsets) - 1)
    for length in range(1, n):
        short, first = windows(w, length)
        whole = count[w.text[first]] == length
        value, text = np.concatenate([value, short[whole]]), np.concatenate([text, w.text[first[whole]]])
    value = np.sort(text.astype(np.uint64) << np.uint64(48) | value >> np.uint64(16))
    value = value[np.append(True, value[1:] != value[:-1])[:len(value)]]
    return value << np.uint64(16), np.searchsorted(value, np.arange(len(offsets), dtype=np.uint64) << np.uint64(48))


def needed_overlap(a, b, percent: int):
    """Least common size of two sets of sizes a and b with 100 * intersection >= percent * union."""
    return -(-percent * (a + b) // (100 + percent))


def _map(docs: DataFrame, schema: str, of_slice: Callable[[pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield of_slice(part)

    return docs.mapInArrow(run, schema)


def rarity(docs: DataFrame, n: int) -> np.ndarray:
    """A class for each counter: 0 for n-grams of usual frequency, one more for each doubling above it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTERS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                value, _ = ngram_sets(part.column("text"), n)
                total += np.bincount((value >> np.uint64(64 - COUNTERS)).astype(np.int64), minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["counter", "n"])

    found = docs.mapInArrow(run, "counter bigint, n bigint").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    total = np.ones(1 << COUNTERS)
    total[found["counter"].to_numpy(np.int64)] = found["n"].to_numpy(float)
    return np.clip(np.log2(total / np.median(total)), 0, 15).astype(np.uint8)


def _node(value: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each whole set; equal sets share it."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(value))])
    return mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def ordered_sets(docs: DataFrame, n: int, classes: np.ndarray) -> DataFrame:
    """(node, size, key, tokens): each set once per slice, rare n-grams first, as 32-bit tokens."""
    def of_slice(part: pa.RecordBatch) -> pa.RecordBatch:
        value, bounds = ngram_sets(part.column("text"), n)
        size = np.diff(bounds)
        text = np.repeat(np.arange(len(size), dtype=np.uint64), size)
        kind = classes[(value >> np.uint64(64 - COUNTERS)).astype(np.int64)].astype(np.uint64)
        node, value = _node(mix(value), bounds), mix(value)
        value = np.sort(text << np.uint64(48) | kind << np.uint64(44) | value >> np.uint64(20)) << np.uint64(16)
        _, first = np.unique(node, return_index=True)
        first = np.sort(first[size[first] > 0])
        tokens = (mix(value) >> np.uint64(32)).astype(np.uint32)
        return pa.RecordBatch.from_arrays([
            pa.array(node[first]), pa.array(size[first], pa.int32()), pa.array(value[bounds[first]].view(np.int64)),
            pa.array([tokens[a:b].tobytes() for a, b in zip(bounds[first], bounds[first + 1])], pa.binary())],
            names=["node", "size", "key", "tokens"])

    return _map(docs, "node bigint, size int, key bigint, tokens binary", of_slice)


class Block:
    """Sets that share their rarest n-gram, joined with each other inside one task.

    An index lists for every token the sets that hold it, in order of size. The overlaps of a set
    with all others are derived from those of the set before it: only the lists of tokens in
    which the two differ are read. Sets reached by a link are not searched again from elsewhere.
    """

    def __init__(self, tokens: list[np.ndarray], percent: int):
        self.percent, self.size = percent, np.array([len(t) for t in tokens])
        owner = np.repeat(np.arange(len(tokens)), self.size)
        names, token = np.unique(np.concatenate(tokens), return_inverse=True)
        order = np.argsort(token, kind="stable")
        self.lists, self.at = owner[order], np.searchsorted(token[order], np.arange(len(names) + 1))
        ends = np.cumsum(self.size)
        self.sets = [np.unique(token[e - s:e]) for s, e in zip(self.size, ends)]
        self.before, self.overlap = np.zeros(0, np.int64), np.zeros(len(tokens), np.int64)

    def _count(self, tokens: np.ndarray) -> np.ndarray:
        start, length = self.at[tokens], self.at[tokens + 1] - self.at[tokens]
        place = np.arange(int(length.sum())) + np.repeat(start - (np.cumsum(length) - length), length)
        return np.bincount(self.lists[place], minlength=len(self.size))

    def links(self, i: int) -> np.ndarray:
        """Sets similar enough to set ``i``, itself included."""
        own = self.sets[i]
        gone = np.setdiff1d(self.before, own, assume_unique=True)
        new = np.setdiff1d(own, self.before, assume_unique=True)
        if len(gone) + len(new) < len(own):
            self.overlap = self.overlap - self._count(gone) + self._count(new)
        else:
            self.overlap = self._count(own)
        self.before = own
        return np.flatnonzero(self.overlap >= needed_overlap(self.size, len(own), self.percent))

    def roots(self) -> np.ndarray:
        """For each set the first set of its component."""
        root = np.full(len(self.size), -1)
        for first in range(len(root)):
            if root[first] < 0:
                root[first], todo = first, [first]
                while todo:
                    near = self.links(todo.pop())
                    near = near[root[near] < 0]
                    root[near] = first
                    todo += near.tolist()
        return root


def prefix_places(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Places of the tokens by which a set is found; two similar sets have at least one of these tokens in common.

    A small set has its first ones. A large set has a sample of more of them, chosen by token, so that
    its number stays the same however large the set. Sets that may be similar to sets of both kinds have both.
    """
    n = len(tokens)
    first = n - -(-percent * n // 100) + 1
    places = np.arange(first + n // EXTRA if n < LARGE else 0)
    if 100 * n >= percent * LARGE:
        sample = np.flatnonzero(tokens[:first + n // LARGE_EXTRA] < KEPT / n * 2 ** 32)
        places = np.union1d(places, sample)
    return places


def sketch_of(tokens: np.ndarray) -> bytes:
    """The parity of the tokens in each of at least 0.75 bits per token, a power of two."""
    bits = 64 * SKETCH_WORDS
    while bits < 0.75 * len(tokens):
        bits *= 2
    parity = np.bincount((mix(tokens.astype(np.uint64)) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(parity.astype(np.uint8)).tobytes()


class Sketches:
    """Sketches of several sets. The halves of a longer one, combined, are the sketch of half the length."""

    def __init__(self, sketches: list[bytes]):
        self.words = np.array([len(s) // 8 for s in sketches], np.int64)
        self.start = np.cumsum(self.words) - self.words
        self.data = np.frombuffer(b"".join(sketches), np.uint64)

    def _folded(self, rows: np.ndarray, words: int) -> np.ndarray:
        out = np.empty((len(rows), words), np.uint64)
        for length in np.unique(self.words[rows]).tolist():
            same = self.words[rows] == length
            part = self.data[self.start[rows[same], None] + np.arange(length)]
            while part.shape[1] > words:
                part = part[:, :part.shape[1] // 2] ^ part[:, part.shape[1] // 2:]
            out[same] = part
        return out

    def differ(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """In how many bits each two sketches differ, which is no more than the sets differ in tokens, and of how many words."""
        words, found = np.minimum(self.words[a], self.words[b]), np.zeros(len(a), np.int64)
        for length in np.unique(words).tolist():
            same = np.flatnonzero(words == length)
            for at in np.array_split(same, 1 + len(same) * length // (1 << 22)):
                found[at] = np.bitwise_count(self._folded(a[at], length) ^ self._folded(b[at], length)).sum(1, dtype=np.int64)
        return found, words


def join_blocks(sets: DataFrame, percent: int) -> DataFrame:
    """Join sets that share their rarest n-gram, and prepare the search for all other links.

    Returns each set once per block as (node, root, size, block, sketch, place, prefix): see
    ``sketch_of``, and ``prefix_places`` for the places and tokens by which it is found.
    """
    def finish(rows: list[tuple], number: int) -> pa.RecordBatch:
        node, size, key, tokens = zip(*rows)
        root = Block(list(tokens), percent).roots() if len(rows) > 1 else np.zeros(1, np.int64)
        places = [prefix_places(t, percent) for t in tokens]
        prefix = [t[at].view(np.int32) for t, at in zip(tokens, places)]
        block = int(mix(np.array([key[0]], np.int64).view(np.uint64) + np.uint64(number)).view(np.int64)[0])
        node = np.array(node)
        return pa.RecordBatch.from_arrays(
            [pa.array(node), pa.array(node[root]), pa.array(size, pa.int32()), pa.array([block] * len(rows)),
             pa.array(map(sketch_of, tokens), pa.binary()), pa.array(places, pa.list_(pa.int32())), pa.array(prefix, pa.list_(pa.int32()))],
            names=["node", "root", "size", "block", "sketch", "place", "prefix"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        held = number = 0
        for batch in batches:
            for node, size, key, tokens in zip(*(c.to_pylist() for c in batch.columns)):
                if rows and (key != rows[0][2] or held > BLOCK_TOKENS):
                    yield finish(rows, number)
                    # A full block hands its last set on, so that the next one is linked to it.
                    number, rows = (number + 1, rows[-1:]) if key == rows[0][2] else (0, [])
                    held = 0
                if not rows or node != rows[-1][0]:
                    rows.append((node, size, key, np.frombuffer(tokens, np.uint32)))
                    held += size
        if rows:
            yield finish(rows, number)

    return sets.repartition("key").sortWithinPartitions("key", "size", "node").mapInArrow(
        run, "node bigint, root bigint, size int, block bigint, sketch binary, place array<int>, prefix array<int>")


def shared_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows in order of their first column, those whose value there is not alone."""
    last, paired = None, False
    for batch in batches:
        if last is not None:
            batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
        token = batch.column(0).to_numpy()
        same = token[1:] == token[:-1]
        keep = np.append(False, same) | np.append(same, False)
        keep[:1] |= paired
        if len(token):  # the last row waits for the next batch
            yield batch.slice(0, len(token) - 1).filter(pa.array(keep[:-1]))
            last, paired = batch.slice(len(token) - 1), bool(keep[-1])
    if paired:
        yield last


def nearest(a: np.ndarray, b: np.ndarray, differ: np.ndarray) -> np.ndarray:
    """Of edges between groups ``a`` and ``b``, those of a spanning forest that differ least."""
    order = np.argsort(differ, kind="stable")
    names, ends = np.unique(np.concatenate([a[order], b[order]]), return_inverse=True)
    ends = np.sort(ends.reshape(2, -1), 0)
    _, first = np.unique(ends[0] * len(names) + ends[1], return_index=True)
    parent, kept = list(range(len(names))), []
    for k in np.sort(first).tolist():
        x, y = int(ends[0, k]), int(ends[1, k])
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        while parent[y] != y:
            parent[y] = y = parent[parent[y]]
        if x != y:
            parent[x] = y
            kept.append(k)
    return order[kept]


def within_reach(token: np.ndarray, size: np.ndarray, place: np.ndarray, percent: int, old: int = 0) -> Iterator[tuple[np.ndarray, ...]]:
    """Pairs (i, j, least overlap) in one token's list, i before j, that size and position allow to be similar.

    Rows are in order of token, size and place. In a block of sets of one size, those that can be
    similar to a set lie side by side; the sets before and behind them are skipped at once.
    Pairs among the first ``old`` rows are left out.
    """
    block = np.cumsum(np.append(False, (token[1:] != token[:-1]) | (size[1:] != size[:-1]))[:len(token)])
    order = block << 32 | place
    i = np.arange(len(token))
    j = np.maximum(i + 1, old)
    while len(i):
        inside = j < len(token)
        i, j = i[inside], j[inside]
        inside = (token[i] == token[j]) & (100 * size[i] >= percent * size[j])
        i, j = i[inside], j[inside]
        need = needed_overlap(size[i], size[j], percent)
        first, last = place[i] - size[i] + need, place[i] + size[j] - need
        fits = (first <= place[j]) & (place[j] <= last)
        yield i[fits], j[fits], need[fits]
        goal = np.where(place[j] < first, block[j] << 32 | np.maximum(first, 0), block[j] + 1 << 32)
        j = j + 1
        j[~fits] = np.searchsorted(order, goal[~fits])


def candidates(batches: Iterator[pa.RecordBatch], percent: int, sure: bool) -> Iterator[pa.RecordBatch]:
    """Pairs of sets in one token's list that size, position and sketch allow to be similar.

    Lists are in order of size and place. Each set is compared with those behind it that are
    ``within_reach``, and stops at the first that is too large, so the rest of the list is skipped.
    ``least`` is the number of lists in which a similar pair must be found. With ``sure``, only pairs come that the
    sketch can judge, and of these no more than it takes to join their groups.
    """
    held = None
    for batch in batches:
        old = held.num_rows if held is not None else 0
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        token, place, size, node, group, block = (batch.column(i).to_numpy() for i in range(6))
        sketches = Sketches(batch.column(6).to_pylist())
        size, place = size.astype(np.int64), place.astype(np.int64)
        found = []
        for i, j, need in within_reach(token, size, place, percent, old):
            open_pair = np.flatnonzero((group[i] != group[j]) & (block[i] != block[j]))
            a, b = i[open_pair], j[open_pair]
            differ, words = sketches.differ(a, b)
            most = size[a] + size[b] - 2 * need[open_pair]
            near = (differ <= most) & ((not sure) | (most < 24 * words))
            found.append(np.stack([a[near], b[near], differ[near]]))
        a, b, differ = np.concatenate(found, 1) if found else np.zeros((3, 0), np.int64)
        if sure:
            best = nearest(group[a], group[b], differ)
            a, b = a[best], b[best]
        least = 1 + np.where(np.maximum(size[a], size[b]) < LARGE, np.minimum(size[a], size[b]) // EXTRA, 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.minimum(node[a], node[b])), pa.array(np.maximum(node[a], node[b])), pa.array(least)], names=["a", "b", "least"])
        if len(token):
            held = batch.filter(pa.array((token == token[-1]) & (100 * size >= percent * size[-1])))


def ngram_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 3, percent: int = 90) -> DataFrame:
    """Link texts whose n-gram sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per document: the id, ``n_shingles`` (size of its set) and ``component_id``, the
    smallest id that links reach. Words are split at ASCII white space and A-Z is lower-cased.

    Equal sets are one node. Sets that share their rarest n-gram meet in one task and are joined
    there (``Block``), which settles almost all links. The lists of all other rare n-grams then give
    the pairs that are still in different groups and may be similar; their full sets decide. So no
    link is missed, and a group of copies never becomes a table of its pairs.

    Null and blank texts have no set and are linked with nothing. Rows with one id are one
    document when equal. Other columns are ignored. Ids are whole numbers. N-grams are compared by
    hashes: of 64 bits for sizes and equality, of 32 bits for overlaps.
    """
    docs = docs.select(docs[id_col].cast("bigint").alias("id"), docs[text_col].alias("text"))
    classes = rarity(docs.select("text"), n)

    def label(part: pa.RecordBatch) -> pa.RecordBatch:
        value, bounds = ngram_sets(part.column("text"), n)
        size = np.diff(bounds)
        return pa.RecordBatch.from_arrays([part.column("id"), pa.array(_node(mix(value), bounds), mask=size == 0), pa.array(size)],
                                          names=["id", "node", "size"])

    labels = _map(docs, "id bigint, node bigint, size bigint", label).checkpoint()
    blocks = join_blocks(ordered_sets(docs.select("text"), n, classes), percent).checkpoint()
    first_links = blocks.where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b"))
    shared = blocks.select(F.explode(F.arrays_zip("prefix", "place")).alias("at"), "node", "block").select(
        F.col("at.prefix").alias("token"), "at.place", "node", "block")
    shared = shared.repartition("token").sortWithinPartitions("token").mapInArrow(
        shared_only, "token int, place int, node bigint, block bigint")
    held = shared.groupBy("node", "block").agg(F.collect_list(F.struct("token", "place")).alias("at")).checkpoint()
    sketches = blocks.select("node", "block", "size", "sketch")
    links = first_links
    # The first search joins groups by their closest sets; the second tries all pairs still apart.
    for sure in (True, False):
        lists = held.join(sketches, ["node", "block"]).join(components(links), "node", "left").select(
            F.explode("at").alias("at"), "size", "node", F.coalesce("component", "node").alias("component"), "block", "sketch")
        lists = lists.select("at.token", "at.place", "size", "node", "component", "block", "sketch").repartition("token")
        pairs = lists.sortWithinPartitions("token", "size", "place", "node").mapInArrow(
            lambda b, sure=sure: candidates(b, percent, sure), "a bigint, b bigint, least bigint")
        pairs = pairs.groupBy("a", "b").agg(F.count("least").alias("common"), F.max("least").alias("least")).where(
            F.lit(sure) | (F.col("common") >= F.col("least"))).select("a", "b").checkpoint()
        links = links.unionByName(similar_pairs(docs, labels, pairs, n, percent)).checkpoint()

    groups = components(links)
    firsts = labels.where("node is not null").groupBy("node").agg(F.min("id").alias("first"))
    groups = firsts.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    ids = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = groups.join(ids, "component").select("node", "component_id")
    return labels.join(ids, "node", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def similar_pairs(docs: DataFrame, labels: DataFrame, pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of the pairs of nodes whose full sets are similar enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    firsts = labels.join(wanted, "node", "left_semi").groupBy("node").agg(F.min("id").alias("id"))
    # A table of fixed size marks the ids to read again, so that few other texts are shuffled.
    mark = F.pmod(F.xxhash64("id"), F.lit(1 << MARKS))
    marks = firsts.select(mark.alias("mark")).distinct()
    again = docs.withColumn("mark", mark).join(F.broadcast(marks), "mark", "left_semi").select("id", "text")

    def sets(part: pa.RecordBatch) -> pa.RecordBatch:
        value, bounds = ngram_sets(part.column("text"), n)
        return pa.RecordBatch.from_arrays(
            [part.column("id"), pa.array(_node(mix(value), bounds)),
             pa.array([value[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())], names=["id", "node", "set"])

    sets = _map(again, "id bigint, node bigint, set binary", sets).join(firsts, ["id", "node"]).select("node", "set")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("set").alias("x")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("set").alias("y")), "b")
    return both.select("a", "b", "x", "y").mapInArrow(compare, "a bigint, b bigint")
