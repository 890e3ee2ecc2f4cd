"""One job per operator over the tables of a folder: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.llm import (byte_network, decontamination, infilling, order_minhash, quality_rules, secrets, sentencepieces,
                           sharding, suffix_dedup, suffix_tree, toxicity)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _outside_fold(folds: int, fold: int) -> Column:
    """Documents outside one of several folds, dealt by a checksum of doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds != fold


def tokenizer_file() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores from the byte-level network; a fifth of the documents is held out."""
    return byte_network.classify_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"), _outside_fold(5, 0))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight contiguous shards of near-equal bytes."""
    return sharding.byte_balanced_shards(_table(spark, folder, "documents"), 8)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts of the quality rules."""
    return quality_rules.apply_rules(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets by pattern and by randomness."""
    return secrets.scan_secrets(_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Suffix-tree scores; a seventh of the documents is held out."""
    return suffix_tree.corpus_scores(_table(spark, folder, "documents"), _outside_fold(7, 2))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores; a fifth of the documents is held out."""
    return toxicity.classify_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"), _outside_fold(5, 0))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of near-duplicate documents."""
    return order_minhash.near_duplicates(_table(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, decoded again as a check."""
    return sentencepieces.encode_documents(_table(spark, folder, "documents"), tokenizer_file())


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document earlier ones already have, and a checksum of the rest."""
    out = suffix_dedup.without_repeats(_table(spark, folder, "documents"))
    return out.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("text")).alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("text", 256).alias("kept_sha256"))


def document_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of all documents as fill-in-the-middle texts, and of the texts rebuilt from those."""
    out = infilling.infilling_texts(_table(spark, folder, "documents"))
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                      F.sha2(infilling.restored_text(F.col("text"), F.col("form")), 256).alias("restored_sha256"))
