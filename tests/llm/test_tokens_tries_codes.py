"""Token ids, conversation tries and vector codes against plain versions of what they promise."""

import hashlib
import os
import random

import numpy as np

from claimcheck.llm.byte_bpe import PATTERN, RANKS, Encoder, Vocabulary, decode_ids, encode_texts, parts
from claimcheck.llm.metric_tree import BallTree
from claimcheck.llm.prefix_trie import id_digests, prefix_trie
from claimcheck.llm.vector_codes import vector_codes


def test_token_ids_equal_those_of_tiktoken(spark):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    whole = tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=Vocabulary(path).rank, special_tokens={})
    draw = random.Random(1)
    texts = [None, "", " ", " \n\t ", "one", "one", "It's 12,000.50€ — naïve 漢字かな交じり文 \U0001F600\U0001F468‍\U0001F469 <|endoftext|>", "a\x00b\x1c\x85\xa0 c",
             "=" * 3000, "ab" * 999, "漢字" * 500, "".join(draw.choices("abcdefgh", k=5000)),
             *(" ".join("".join(draw.choices("abcdeéß漢 '\n", k=draw.randint(1, 40))) for _ in range(60)) for _ in range(30))]
    rows = [(i, t, "x", [1]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, decoded string, ids array<int>")
    found = decode_ids(encode_texts(docs)).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r.doc_id] or ""
        assert r.ids == whole.encode_ordinary(text), r.doc_id
        assert bytes(r.decoded) == text.encode()
    assert decode_ids(encode_texts(docs.where("doc_id < 0"))).count() == 0
    odd = spark.createDataFrame([(None,), ([],), ([None, -5, 1 << 30],)], "ids array<int>")
    assert [bytes(r.decoded) for r in decode_ids(odd).collect()] == [b""] * 3


def test_long_texts_are_encoded_in_parts(monkeypatch):
    monkeypatch.setattr("claimcheck.llm.byte_bpe.PART_CHARS", 50)
    text = "some words,  and \n\n more of them 12 " * 20 + "x" * 200
    encoder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    cut = list(parts(text))
    assert len(cut) > 5 and "".join(cut) == text
    assert np.concatenate([encoder.encode([p])[0] for p in cut]).tolist() == encoder.encode([text])[0].tolist()


def test_trie_of_conversation_beginnings(spark, monkeypatch):
    # Made up for the test: talks over a few short turns, so that many begin alike.
    draw, turns = random.Random(2), [("user", "hi"), ("assistant", "hello"), ("user", None), (None, ""), ("user", "h"), ("userh", "")]
    talks = {i: draw.choices(turns[:draw.randint(1, 6)], k=draw.randint(0, 6)) for i in range(-5, 200)}
    talks |= {i: turns[:2] * 2 for i in range(300, 340)} | {400: None, 401: turns * 5}
    nodes, children = {}, {}
    for conv, said in talks.items():
        said = tuple((role or "", text or "") for role, text in said or [])
        for depth in range(len(said) + 1):
            nodes.setdefault(said[:depth], []).append((conv, depth == len(said)))
    for node in nodes:
        children.setdefault(node[:-1] if node else None, []).append(node)
    leaves, saved, wanted = {}, {}, set()
    for node in sorted(nodes, key=len, reverse=True):
        below, members = children.get(node, []), nodes[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + (len(members) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c, last in sorted(members) if last)
        wanted.add((len(node), min(members)[0], min(nodes[node[:-1]])[0] if node else None, len(members), len(below), leaves[node], saved[node],
                    hashlib.sha256(ends.encode()).hexdigest() if ends else None))
    frame = spark.createDataFrame([(c, said, 1) for c, said in talks.items()],
                                  "conv_id bigint, turns array<struct<role:string,text:string>>, depth int")
    # Small batches leave many nodes open, which then take several rounds.
    monkeypatch.setattr("claimcheck.llm.prefix_trie.LAST_PATHS", 3)
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    for size in (10_000, 5):
        spark.conf.set(batch, size)
        found, ends = prefix_trie(frame)
        rows = found.join(id_digests(ends), "node", "left").drop("node").collect()
        spark.conf.unset(batch)
        assert len(rows) == len(wanted) and set(map(tuple, rows)) == wanted
    assert prefix_trie(frame.where("conv_id > 999"))[0].count() == 0


def test_ids_of_one_node_are_digested_in_runs(spark, monkeypatch):
    monkeypatch.setattr("claimcheck.llm.prefix_trie.RUN_CHARS", 100)
    ends = spark.range(-50, 1000).selectExpr("id as conv_id", "cast(if(id % 10 = 0, 'a', 'b') as binary) as node")
    found = {bytes(r.node): r.sha256 for r in id_digests(ends).collect()}
    for node, some in ((b"a", lambda i: i % 10 == 0), (b"b", lambda i: i % 10)):
        assert found[node] == hashlib.sha256(",".join(str(i) for i in range(-50, 1000) if some(i)).encode()).hexdigest()


def nearest(points, entries):
    apart = ((points[:, None] - entries) ** 2).sum(2)
    return apart.argmin(1), apart.min(1)


def test_balls_find_the_nearest_entries():
    draw = np.random.default_rng(3)
    for n, width, spread in ((1, 3, 5), (200, 4, 1), (3000, 4, 3), (3000, 2, 1000), (500, 40, 30)):
        points = draw.integers(-spread, spread, (n, width), endpoint=True)
        entries = points[draw.integers(0, n, 20)]
        owner, apart = nearest(points, entries)
        tree = BallTree(points)
        code, error = tree.codes(entries)
        assert (code == owner).all() and (error == apart).all()
        total, count = tree.sums(entries)
        assert (count == np.bincount(owner, minlength=20)).all()
        assert all((total[e] == points[owner == e].sum(0)).all() for e in range(20))


def test_vector_codes(spark):
    draw = np.random.default_rng(4)
    vectors = [*draw.normal(0, 0.3, (400, 8)).astype(np.float32).tolist(), *[[0.5] * 8] * 50]
    odd = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [1.0] * 7, [1e30] + [0.0] * 7]
    rows = [(i, v, i % 3 or None, "x") for i, v in enumerate(vectors + odd)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int, code string")
    codes, books = vector_codes(frame, keep=["label"], parts=4, entries=16)
    found = {r.vec_id: r for r in codes.collect()}
    kept = [*range(len(vectors)), len(vectors) + 6]
    assert sorted(found) == kept
    points = np.floor(np.array([*vectors, [65536.0] + [0.0] * 7]) * 256).astype(int).reshape(-1, 4, 2)
    wanted = points[:16].copy()
    for part in range(4):
        for _ in range(2):
            owner, _ = nearest(points[:, part], wanted[:, part])
            for e in set(owner.tolist()):
                wanted[e, part] = points[owner == e, part].sum(0) // (owner == e).sum()
    assert (books == wanted.transpose(1, 0, 2)).all()
    pairs = [nearest(points[:, part], wanted[:, part]) for part in range(4)]
    for k, i in enumerate(kept):
        assert found[i].code == "".join(f"{owner[k]:02x}" for owner, _ in pairs)
        assert found[i].error == sum(apart[k] for _, apart in pairs) and found[i].label == (i % 3 or None)
    assert vector_codes(frame.where("vec_id < 0"))[0].count() == 0
    assert vector_codes(frame.where("vec_id < 3"))[0].count() == 3
