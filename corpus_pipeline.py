"""From raw documents to packed training sequences, one stored table per stage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from claimcheck.llm.exact_dedup import exact_duplicates
from claimcheck.llm.mixing import mix_sources
from claimcheck.llm.ngram_join import ngram_groups
from claimcheck.llm.packing import pack_documents
from claimcheck.llm.repetition import without_repetitive
from claimcheck.sources.storage import run_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves."""
    return without_repetitive(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of all that are equal without white space."""
    return docs.join(exact_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group linked by 0.8 similarity on five-word shingles."""
    groups = ngram_groups(docs, n=5, percent=80)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the sources by their target weights; a document of a small source can be drawn again.

    The rows of a block are stored together and in their order, so packing finds the mix in every part of the table.
    """
    return mix_sources(docs).sortWithinPartitions("mix_block", "mix_place").select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences in the order of the mix."""
    return pack_documents(docs, in_order=True)


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("n-gram Jaccard join", near_dedup),
    ("source mixing", source_mix),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces.

    The tables between stages go to a new folder in the shared checkpoint storage, so a lost
    executor never makes a later stage start from the raw documents.
    """
    folder = run_folder(spark, "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
