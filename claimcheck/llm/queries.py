"""The corpus operators applied to whole tables, with digests that make large results easy to compare."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcheck.llm.byte_bpe import decode_ids, encode_texts
from claimcheck.llm.chat_format import chat_windows, loss_text, window_turns
from claimcheck.llm.exact_dedup import exact_duplicates
from claimcheck.llm.html_extract import extract_main_text
from claimcheck.llm.line_dedup import duplicate_lines
from claimcheck.llm.mixing import mix_sources
from claimcheck.llm.ngram_join import ngram_groups
from claimcheck.llm.packing import pack_documents
from claimcheck.llm.prefix_trie import id_digests, prefix_trie
from claimcheck.llm.repetition import repetition_rules
from claimcheck.llm.secret_scan import FORMATS, KINDS, find_secrets
from claimcheck.llm.substring_dedup import remove_repeats
from claimcheck.llm.vector_codes import vector_codes
from claimcheck.session import apply_runtime_conf


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    apply_runtime_conf(spark)  # among others, shuffle files go with the step that wrote them
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document: counts per known format, a digest of their spans, and all spans as text."""
    found = find_secrets(table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")
    known = F.filter("secrets", lambda s: s["kind"].isin(*FORMATS))
    return found.select("doc_id", *map(count, FORMATS), F.sha2(joined(known), 256).alias("base_sha256"),
                        joined("secrets").alias("spans"), count(KINDS[-1]))


def repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return repetition_rules(table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document stands in a mix of all sources that is about as large as the corpus."""
    mixed = mix_sources(table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "source", "mix_tokens", "mix_epoch", "mix_block", "mix_place")


def equal_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the one that stays of all that equal it without white space."""
    return exact_duplicates(table(spark, tables_dir, "documents"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: digests of all turns and of all text to learn."""
    windows = chat_windows(turns).select(
        "conv_id", "window", F.length("text").alias("chars"), window_turns(F.col("text"), F.col("n_repeated")).alias("turns"),
        loss_text(F.col("text"), F.col("loss")).alias("learn"))
    talks = windows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("window", "chars", "turns", "learn"))).alias("w"))
    turns, learn = F.flatten("w.turns"), F.array_join("w.learn", "")
    return talks.select(
        "conv_id", F.size(turns).cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform(turns, lambda t: F.concat(t, F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length(learn).cast("bigint").alias("loss_chars"), F.sha2(learn, 256).alias("loss_sha256"),
        F.aggregate("w.chars", F.lit(0).cast("bigint"), lambda a, x: a + x).alias("formatted_chars"),
        F.size("w").alias("n_windows"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces and their places in the packed training sequences."""
    return pack_documents(table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(table(spark, tables_dir, "pages"))


def similar_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.9 on their three-word shingles."""
    return ngram_groups(table(spark, tables_dir, "documents"), n=3, percent=90)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of every document that equal or resemble a line kept elsewhere."""
    return duplicate_lines(table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is left without passages of 50 bytes that an earlier one holds."""
    return remove_repeats(table(spark, tables_dir, "documents")).drop("kept")


def trie_digests(talks: DataFrame) -> DataFrame:
    """The trie of conversation beginnings, with a digest of the conversations that end at each node."""
    nodes, ends = prefix_trie(talks)
    return nodes.join(id_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document as byte-pair tokens and decode them again: digests of both."""
    tokens = decode_ids(encode_texts(table(spark, tables_dir, "documents")))
    return tokens.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every embedding, with its error, that of all vectors of its label, and a digest of the codebooks."""
    codes, books = vector_codes(table(spark, tables_dir, "embeddings"), keep=["label"])
    codes = codes.checkpoint()
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(labels, codes["label"].eqNullSafe(labels["of"])).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
