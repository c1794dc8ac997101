"""Operators on documents against plain Python versions of what they promise."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from claimcheck.llm.exact_dedup import exact_duplicates
from claimcheck.llm.line_dedup import duplicate_lines, with_neighbour
from claimcheck.llm.mixing import mix_sources
from claimcheck.llm.ngram_join import Sketches, ngram_groups, prefix_places, sketch_of, within_reach
from claimcheck.llm.packing import TOKENIZER, pack_documents
from claimcheck.llm.repetition import repetition_rules, without_repetitive
from claimcheck.llm.secret_scan import find_secrets
from claimcheck.llm.substring_dedup import remove_repeats
from claimcheck.sources.storage import list_dirs, run_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t ", "one", "one", "Ünï cödé 漢字 \U0001F600 text", "a\x00b \x0b c"]


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyzäé", k=draw.randint(2, 9))) for _ in range(words))


def edited(text: str, at: int) -> str:
    words = text.split(" ")
    words[at] = "changed"
    return " ".join(words)


def table(spark, texts):
    """Documents with further columns named like those that operators use inside."""
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, i, None, "x", 1.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, source string, id bigint, node string, size string, n double")


def by_id(frame):
    rows = frame.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("operator", [
    exact_duplicates, duplicate_lines, mix_sources, ngram_groups, pack_documents, repetition_rules, without_repetitive,
    find_secrets, remove_repeats])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(table(spark, ["x"]).where("doc_id < 0")).count() == 0


def test_exact_duplicates(spark):
    texts = [*ODD_TEXTS, "a b c", "abc", "a  b  c", *["same text"] * 40, "sametext", prose(1, 30_000)]
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append(i)
    # A digest with two values makes different texts collide, so only their content tells them apart.
    for digest in ({}, {"digest": lambda c: c.substr(1, 1) == "a"}):
        found = by_id(exact_duplicates(table(spark, texts), **digest))
        for content, ids in groups.items():
            keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
            for i in ids:
                assert (found[i].keep_id, found[i].group_size, found[i].kept) == (keep, len(ids), i == keep)
                assert found[i].text_sha256 == hashlib.sha256(content.encode()).hexdigest()


def test_repetition_measures(spark):
    again = prose(3, 12)
    texts = [*ODD_TEXTS, prose(2, 200), f"{again} {again}", "\n".join([prose(4, 9)] * 5 + [prose(5, 40), "", ""]), "# * | <p> " * 9]
    found = by_id(repetition_rules(table(spark, texts)))
    for i, t in enumerate(texts):
        words, covered, seen, lines = WORD.findall(t or ""), set(), {}, set()
        for k in range(len(words) - 4):
            seen.setdefault(tuple(words[k:k + 5]), []).append(k)
        for places in seen.values():
            if len(places) > 1:
                covered |= {k + j for k in places for j in range(5)}
        repeated = 0
        for line in (t or "").split("\n"):
            repeated += bool(WORD.search(line)) and line in lines
            lines.add(line)
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(covered), repeated)
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in t or "")
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert found[7].kept and not found[8].kept and not found[9].kept
    kept = {i for i, r in found.items() if r.kept}
    assert {r.doc_id for r in without_repetitive(table(spark, texts)).collect()} == kept


def test_secrets(spark):
    # All credentials here are made up for the test.
    access, key = "AKIA" + "Q7RZ" * 4, "f3Kq9ZtL0vXw2PbN8sYc5RjD7mHg"
    texts = [*ODD_TEXTS, f"é\U0001F600 password = \"hunter22\" and api_key:'{key}' end", f"{access} {access[:12]}", "0123456789abcdef" * 2 + "Z",
             f"stored {key} there", "id 123e4567-e89b-12d3-a456-426614174000 is public", "token=abc secret: longer-value PASSWD=ABCDEF"]
    formats = [
        ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24)]
    found = by_id(find_secrets(table(spark, texts)))
    for i, t in enumerate(texts):
        wanted = [(m.start(), k, name, m.end()) for k, (name, p, group, least) in enumerate(formats)
                  for m in re.finditer(p, t or "") if len(m.group(group)) >= least]
        known = [(s.start, s.kind, s.stop) for s in found[i].secrets if s.kind != "entropy"]
        assert known == [(start, name, stop) for start, _, name, stop in sorted(wanted)]
    by_entropy = {i: [t[s.start:s.stop] for s in found[i].secrets if s.kind == "entropy"] for i, t in enumerate(texts)}
    assert {i: s for i, s in by_entropy.items() if s} == {10: [key]}


def test_secrets_joined_to_names(spark):
    # All keys here are made up for the test.
    key, mixed, slashes = "DC6486C479E84C94EFCE4BEA7169EF7D", "f3Kq9ZtL0vXw2PbN8sYc5RjD7mHg", "f3Kq9ZtL0v/Xw2PbN8sYc+5RjD7mHg"
    texts = {f"KEY={key}": [key], f"id_{key} sig={key}": [key, key], f"see samples/{mixed}": [mixed], f"example_id={slashes}": [f"id={slashes}"],
             f"/{mixed}/{key}": [f"/{mixed}/{key}"], f"sample{mixed}": [], "2024-01-02/some-long-example-name-17": []}
    found = by_id(find_secrets(table(spark, list(texts))))
    assert [[t[s.start:s.stop] for s in found[i].secrets] for i, t in enumerate(texts)] == list(texts.values())


def test_secrets_in_a_list_of_many(spark):
    # Made-up digests and tokens, one to a line.
    digests = [hashlib.md5(b"%d" % i).hexdigest() for i in range(30_000)]
    lines = [f"token={d}" if i % 3 == 0 else d for i, d in enumerate(digests)]
    wanted, at = [], 0
    for line in lines:
        if len(line) > 32:
            wanted.append(("assign", at, at + len(line)))
        wanted.append(("hex", at + len(line) - 32, at + len(line)))
        at += len(line) + 1
    found = by_id(find_secrets(table(spark, ["\n".join(lines)])))
    assert [tuple(s) for s in found[0].secrets] == wanted


def test_similar_texts_are_grouped(spark):
    base, other, large = prose(6, 200), prose(7, 90), prose(69, 1500)
    texts = [*ODD_TEXTS, base, edited(base, 50), edited(edited(base, 50), 150), edited(edited(edited(base, 50), 150), 100), base.upper(),
             other, edited(other, 0), edited(edited(other, 20), 70), *[prose(8, 60)] * 30,
             *(large[k:k + 3000] for k in range(0, 2400, 300)), large, edited(large, 700), prose(70, 1500), "two words", "Two  words", *(prose(9 + i, 40) for i in range(20))]
    sets = []
    for t in texts:
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
        sets.append({tuple(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))})
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 90 * len(a | sets[j]):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = [new if g == old else g for g in group]
    found = by_id(ngram_groups(table(spark, texts)))
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(texts))] == [(len(s), g) for s, g in zip(sets, group)]


def test_large_similar_sets_share_a_place_and_are_told_apart():
    draw = np.random.default_rng(10)
    for n in (400, 415, 500, 511, 512, 700, 1300, 9000):
        for percent in (80, 90):
            for _ in range(20):
                most = 2 * n * (100 - percent) // (100 + percent) // 2  # replaced tokens that leave the sets similar
                a = draw.permutation(np.unique(draw.integers(0, 1 << 32, n + 20, np.uint32)))[:n]
                b = a.copy()
                b[draw.choice(n, most, replace=False)] = draw.integers(0, 1 << 32, most, np.uint32)
                # Tokens in one order for all sets, here their own.
                a, b, other = np.sort(a), np.sort(b), np.sort(draw.integers(0, 1 << 32, n, np.uint32))
                assert np.intersect1d(a[prefix_places(a, percent)], b[prefix_places(b, percent)]).size
                differ, _ = Sketches([sketch_of(x) for x in (a, b, other)]).differ(np.array([0, 0]), np.array([1, 2]))
                assert differ[0] <= 2 * most < differ[1]
    long, short = draw.integers(0, 1 << 32, 1400, np.uint32), draw.integers(0, 1 << 32, 1300, np.uint32)
    folded = Sketches([sketch_of(long), sketch_of(short)])
    assert folded.words.tolist() == [32, 16] and folded.differ(np.array([0]), np.array([1]))[1] == 16
    assert folded.differ(np.array([0]), np.array([0]))[0] == 0


def test_lists_are_skipped_by_position():
    draw = random.Random(9)
    rows = sorted((draw.randrange(3), size := draw.randint(20, 40), draw.randrange(size)) for _ in range(400))
    for old in (0, 150):
        wanted = set()
        for j, (token, b, q) in enumerate(rows):
            for i, (other, a, p) in enumerate(rows[:j]):
                if j >= old and token == other and 100 * (min(p, q) + min(a - p, b - q)) >= 80 * (a + b - min(p, q) - min(a - p, b - q)):
                    wanted.add((i, j))
        found = [x for i, j, _ in within_reach(*np.array(rows).T, 80, old) for x in zip(i.tolist(), j.tolist())]
        assert len(found) == len(set(found)) and set(found) == wanted
    # Of 1000 sets of one size, none is near another, so each block is left after one look.
    far = np.arange(1000) * 1000
    assert len(list(within_reach(np.zeros(1000, int), np.full(1000, 1_000_000), far, 100))) < 5


def test_repeated_passages_are_removed(spark):
    shared, long = prose(30, 14), prose(31, 3000)
    texts = [*ODD_TEXTS, f"{prose(32, 20)} {shared} {prose(33, 20)}", f"{prose(34, 5)} {shared}", shared[:49], shared[3:53], f"x{shared[:60]}y{shared[20:90]}",
             long, edited(long, 1500), "ab" * 60, "ab" * 40, "c" + "ab" * 30, *[prose(35, 30)] * 5, "é" * 60, "xé" + "é" * 30]
    seen = set()
    # Small blocks make passages meet across tasks.
    found = by_id(remove_repeats(table(spark, texts), block_bytes=4096))
    for i, t in enumerate(texts):
        data = (t or "").encode()
        windows = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = [False] * len(data)
        for k, w in enumerate(windows):
            if w in seen:
                gone[k:k + 50] = [True] * 50
        seen |= set(windows)
        left = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        r = found[i]
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == (len(data), sum(gone), spans, left), i
        assert r.kept_sha256 == hashlib.sha256(left).hexdigest()


def test_long_copies_leave_the_first_text_whole(spark):
    """Texts so long that a block is searched in several parts."""
    text = prose(5, 250_000)
    found = by_id(remove_repeats(table(spark, [text, text])))
    assert [found[i].n_removed for i in range(2)] == [0, len(text.encode())]


def test_similar_lines_are_dropped(spark):
    line, other = prose(40, 40), prose(41, 15)
    texts = [*ODD_TEXTS, f"{line}\n{other}\n\n{prose(42, 9)}", f"{prose(43, 9)}\n{edited(line, 3)}", f"{other}\n{other.upper()}\n", f"{line}!",
             edited(edited(line, 3), 30), *["all rights reserved"] * 20, "All Rights Reserved.\nall", f"{other} {line}"]
    lines = [(i, k, "".join(c.lower() if "A" <= c <= "Z" else c for c in x)) for i, t in enumerate(texts)
             for k, x in enumerate((t or "").split("\n")) if WORD.search(x)]
    sets = [{x[j:j + 5] for j in range(max(len(x) - 4, 1))} for _, _, x in lines]
    group = list(range(len(lines)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = [new if g == old else g for g in group]
    dropped = {i: [] for i in range(len(texts))}
    for n, (i, k, _) in enumerate(lines):
        if group[n] != n:
            dropped[i].append(k)
    # Tiny parts make the lines of a bucket meet across tasks.
    for parts in ({}, {"part_bytes": 100}):
        found = by_id(duplicate_lines(table(spark, texts), **parts))
        assert {i: r.dropped for i, r in found.items()} == dropped
        assert [found[i].n_lines for i in range(len(texts))] == [sum(n == i for n, _, _ in lines) for i in range(len(texts))]
    assert dropped[8] == [1] and dropped[10] == [0]


def test_sketches_that_differ_in_the_highest_bit_are_near():
    """Two lines of 100 shingles in a bucket of their own, whose sketches differ in two bits."""
    columns = [[1, 2, 2, 3], [10, 20, 21, 30], [100] * 4, [104] * 4, [0, 0, 1 - 2 ** 63, 0], *[[0] * 4] * 7]
    rows = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list("abcdefghijkl"))
    near, = with_neighbour(iter([rows]), 80, 1 << 20)
    assert near.column("line").to_pylist() == [10, 20, 21, 30]


def test_similar_lines_leave_only_the_table_they_read(spark):
    stages = run_folder(spark, "stages")
    before = set(list_dirs(spark, stages))
    assert duplicate_lines(table(spark, [prose(44, 30), edited(prose(44, 30), 3)])).count() == 2
    new, = set(list_dirs(spark, stages)) - before
    assert list_dirs(spark, f"{stages}/{new}") == ["placed"]


def test_similar_long_lines_meet_past_others(spark):
    """A bucket of several megabytes whose middle line, by hash, is similar to neither of the others."""
    text = '7s*^}<?[l(o)j>]-@ie8n|b1/$ar{fq2&4,z%.hp!=_0vkdu5~6y9ct;wm:'
    other, near = text[:9] + 'g3x' + text[12:], text[:10] + '+' + text[11:]
    found = by_id(duplicate_lines(table(spark, [x * 76_271 for x in (text, other, near)])))
    assert [found[i].dropped for i in range(3)] == [[], [], [0]]


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    texts = [*ODD_TEXTS, "It's [UNK] <s> don't-stop (ok)... ÀÉ×÷ß $5,000.50", *(prose(50 + i, 7 * i) for i in range(30))]
    rows = pack_documents(table(spark, texts), sequence=64, with_ids=True).collect()
    for i, t in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [x for p in pieces for x in p.ids] == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
        assert all(p.length == 64 for p in pieces[:-1]) and [p.start for p in pieces] == [64 * p.piece for p in pieces]
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64
    assert len(sequences) <= 1.05 * sum(r.length for r in rows) / 64 + 1


def test_sources_reach_their_weights(spark):
    rows = [(i, "w " * 50, "large" if i % 10 else "small") for i in range(4000)] + [(-1, None, None), (-2, "", "empty")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    drawn = mix_sources(docs, evenness=0.9, most_repeats=3.0, block_tokens=20_000).collect()
    share = sum(r.mix_tokens for r in drawn if r.source == "small") / sum(r.mix_tokens for r in drawn)
    assert 0.28 < share < 0.32  # entropy 0.9 of one bit at 0.316, three uses of a tenth at 0.3
    assert max(r.mix_epoch for r in drawn) == 2
    assert len({(r.doc_id, r.mix_epoch) for r in drawn}) == len(drawn)
    blocks = {}
    for r in drawn:
        blocks.setdefault(r.mix_block, []).append(r)
    for block in blocks.values():
        assert sorted(r.mix_place for r in block) == list(range(len(block)))
        assert 0.25 < sum(r.source == "small" for r in block) / len(block) < 0.35


def test_mixing_keeps_its_limit_and_all_columns(spark):
    rows = [(i, "w " * 30 if i % 2 else "漢字" * 10, "ab"[i % 2], f"x{i}", i) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, _source string, _key bigint")
    drawn = mix_sources(docs, most_repeats=2.0, budget=40_000).collect()
    assert Counter(r.doc_id for r in drawn) == dict.fromkeys(range(200), 2)
    assert all((r._source, r._key, r.mix_tokens) == (f"x{r.doc_id}", r.doc_id, 15) for r in drawn)


def test_packing_in_order_takes_one_python_step(spark):
    """Each Python step of a plan holds a process and its memory for every running task."""
    texts = [f"word{i} " * (i % 90) for i in range(300)]
    packed = pack_documents(table(spark, texts).coalesce(1), sequence=64, in_order=True)
    plan = packed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1
    filled = {}
    for r in packed.collect():
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in filled.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
