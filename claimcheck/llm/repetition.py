"""Repetition rules: how much of a text lies inside word sequences and lines that it repeats."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimcheck.llm.words import keys, repeated, slices, span_hashes, split_spans, text_bytes, windows, words

SLICE_BYTES = 1 << 20  # text measured at once; its arrays take about forty times as much
BASE_WORDS = 5
# Largest share of a text's word characters that may lie in sequences of so many words found
# more than once. Longer sequences repeat less by chance, so less of them is allowed. A notice
# or signature that stands twice in a short text stays well below these limits.
MOST_REPEATED = {3: 0.40, 5: 0.25, 10: 0.20}
MOST_IN_REPEATED_LINES = 0.30
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True


def _sums(values: np.ndarray, group: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(group, values, minlength=n).astype(np.int64)


def measure(column: pa.Array, most_repeated: dict[int, float], most_in_lines: float) -> dict[str, np.ndarray]:
    """The measures of ``repetition_rules`` for a column of texts."""
    data, offsets = text_bytes(column)
    n = len(offsets) - 1
    w = words(data, offsets)
    # Characters are counted as bytes that do not continue a UTF-8 sequence.
    before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    size = before[w.end] - before[w.start]
    chars = _sums(size, w.text, n)
    n_words = np.bincount(w.text, minlength=n)

    out = {"n_words": n_words, "word_chars": chars}
    symbols = np.concatenate([[0], np.cumsum(SYMBOLS[data])])
    out["n_symbols"] = symbols[offsets[1:]] - symbols[offsets[:-1]]

    start, end = split_spans(data, data != 0x0A, offsets)
    first_word = np.searchsorted(w.start, start)
    has_word = first_word < np.searchsorted(w.start, end)
    start, end = start[has_word], end[has_word]
    line_text = np.searchsorted(offsets, start, side="right") - 1
    factor = keys(n + 1)
    _, earlier = repeated(span_hashes(data, start, end) * factor[line_text])
    out["n_dup_lines"] = np.bincount(line_text[earlier], minlength=n)
    in_lines = _sums((before[end] - before[start])[earlier], line_text[earlier], n)

    fails = in_lines > most_in_lines * np.maximum(chars, 1)
    shares = {}
    for length in sorted({BASE_WORDS, *most_repeated}):
        value, at = windows(w, length)
        twice = at[repeated(value * factor[w.text[at]])[0]]
        edges = np.bincount(twice, minlength=len(w.start) + 1) - np.bincount(twice + length, minlength=len(w.start) + 1)
        covered = np.cumsum(edges[:-1]) > 0
        if length == BASE_WORDS:
            out["n_repeat_words"] = np.bincount(w.text[covered], minlength=n)
        if length in most_repeated:
            shares[length] = _sums(size[covered], w.text[covered], n) / np.maximum(chars, 1)
            fails |= shares[length] > most_repeated[length]
    base = (n_words < 10) | (100 * out["n_repeat_words"] > 20 * n_words)
    return out | {"base_failed": base, "kept": ~base & ~fails, "line_share": in_lines / np.maximum(chars, 1)} | {
        f"share_{k}": v for k, v in shares.items()}


def repetition_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     most_repeated: dict[int, float] = MOST_REPEATED,
                     most_in_lines: float = MOST_IN_REPEATED_LINES) -> DataFrame:
    """Measure repetition in every text and say whether the text is kept.

    Rolling hashes of each n-gram length in ``most_repeated`` find the word sequences that a
    text holds more than once; ``share_<n>`` is the share of its word characters inside them and
    ``line_share`` the share inside lines equal to an earlier line. A text fails when a share is
    above its limit, when it has fewer than ten words, or when over a fifth of its words lie in
    repeated five-word sequences.

    Null and empty texts have no words and fail. Repeated rows each get their own result. Other
    columns of ``docs`` are ignored, so their names cannot clash. No shuffle is needed: each text
    is judged alone, in slices of about a megabyte.
    """
    kind = dict(docs.dtypes)[id_col]
    longs = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    shares = ["line_share", *(f"share_{n}" for n in sorted(most_repeated))]
    schema = ", ".join([f"`{id_col}` {kind}", *(f"{c} bigint" for c in longs), "base_failed boolean", "kept boolean",
                        *(f"{c} double" for c in shares)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                found = measure(part.column("text"), most_repeated, most_in_lines)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(found[c]) for c in [*longs, "base_failed", "kept", *shares])],
                    names=[id_col, *longs, "base_failed", "kept", *shares])

    return docs.select(docs[id_col], docs[text_col].alias("text")).mapInArrow(run, schema)


def without_repetitive(docs: DataFrame, text_col: str = "text", most_repeated: dict[int, float] = MOST_REPEATED,
                       most_in_lines: float = MOST_IN_REPEATED_LINES) -> DataFrame:
    """The rows of ``docs`` whose texts pass ``repetition_rules``, with all their columns and without a shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col, SLICE_BYTES):
                yield part.filter(pa.array(measure(part.column(text_col), most_repeated, most_in_lines)["kept"]))

    return docs.mapInArrow(run, docs.schema)
