"""The corpus operators over the tables of one folder; each function takes (spark, sf_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import (
    byte_pairs,
    fingerprints,
    host_rules,
    html_blocks,
    mixing,
    phrases,
    repeated_bytes,
    shards,
    signature_join,
    similar_texts,
    suffix_tree_model,
    whitening,
)

SHARDS = 8


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def host_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality measures and verdict; its source is its host."""
    return host_rules.judge_documents(documents(spark, tables_dir), ["doc_id"])


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text encoded to token ids and decoded again, as counts and digests."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    encoded = byte_pairs.encode_texts(docs, tokenizer_path()).drop("text")
    decoded = byte_pairs.decode_ids(encoded, tokenizer_path())
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    mixed = mixing.mix_sources(documents(spark, tables_dir), ["doc_id"])
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, and its shard once one more is appended."""
    raw = F.coalesce("text", F.lit("")).cast("binary")
    rows = documents(spark, tables_dir).select(
        "doc_id",
        (F.octet_length(raw) + 1).cast("long").alias("size"),
        F.crc32(raw).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return shards.assign_shards(rows, "doc_id", SHARDS)


def syncmer_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, compared with an edited copy and with the next document."""
    compared = fingerprints.compare_neighbours(documents(spark, tables_dir), ["doc_id"])
    return compared.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near copies, and the number of texts its own is similar to."""
    return similar_texts.similar_texts(documents(spark, tables_dir), ["doc_id"])


def suffix_tree_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log probability by word counts and by the suffix tree."""
    return suffix_tree_model.score_texts(documents(spark, tables_dir), ["doc_id"])


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is left without passages that stand elsewhere too."""
    return repeated_bytes.remove_repeats(documents(spark, tables_dir), ["doc_id"]).drop("kept")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet")
    texts = html_blocks.extract_main_text(pages.select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's values on the first 16 principal components, each of unit variance."""
    vectors = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    grid = vectors.select("vec_id", whitening.to_grid(F.col("embedding"), 64, 1_000_000).alias("x"))
    return whitening.whiten(grid, ["vec_id"], "x")


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together more than their parts stand apart."""
    return phrases.collocations(documents(spark, tables_dir))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near copies of every document by two-word shingles, and the one of them that is kept."""
    return signature_join.near_copies(documents(spark, tables_dir), ["doc_id"])
