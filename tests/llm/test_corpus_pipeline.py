"""The corpus pipeline on small, odd and empty tables."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, source string, text string, _row string, `mix_tokens` int"


def stored(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).repartition(1).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def prose(seed, words):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=pick.randint(2, 9))) for _ in range(words))


def test_every_stage_takes_effect(spark, tmp_path):
    near = prose(1, 300)
    texts = [near, near + " end", near.replace(" ", "  "), prose(2, 200), prose(2, 200), "too short", "", None, "same words " * 50]
    rows = [(i, None if i == 3 else "web", t, "x", 1) for i, t in enumerate(texts)] + [(3, None, texts[3], "x", 1)]
    docs = spark.read.parquet(stored(spark, rows, tmp_path) + "/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:3]:
        path = f"{tmp_path}/{name}"
        stage(spark, docs, str(tmp_path)).write.parquet(path)
        left = spark.read.parquet(path)
        assert left.columns == docs.columns
        docs = left
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept[0] == [0, 1, 2, 3, 3, 4]
    assert set(kept[1]) == {1, 2, 3}
    assert set(kept[2]) == {1, 3}
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {1, 3}


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None)]])
def test_nothing_to_keep(spark, tmp_path, rows):
    assert corpus_pipeline.run(spark, stored(spark, rows, tmp_path)).collect() == []


def test_sequences_hold_the_mix(spark, tmp_path):
    """Sources that are stored one behind the other stand side by side in the packed sequences."""
    rows = [(i, "ab"[i // 200], prose(i, 150), None, None) for i in range(400)]
    packed = corpus_pipeline.run(spark, stored(spark, rows, tmp_path)).collect()
    sources = {}
    for r in packed:
        sources.setdefault(r.sequence_id, []).append("ab"[r.doc_id // 200])
    mixed = sum(len(set(s)) == 2 for s in sources.values() if len(s) > 4)
    assert mixed > 0.9 * sum(len(s) > 4 for s in sources.values()) > 5
