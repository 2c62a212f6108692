"""Queries over the folder of input tables, one thin function per operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertcast.llm import (
    contamination,
    licenses,
    line_rules,
    minhash_groups,
    near_duplicates,
    quality_model,
    repeats,
    sharding,
    token_alignment,
    token_counts,
    toxicity,
)
from alertcast.llm.bpe_codec import BytePairTokenizer
from alertcast.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle set size and near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes."""
    return sharding.balanced_shards(_table(spark, tables_dir, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures and the verdict of the quality rules for every document."""
    return line_rules.quality_verdicts(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_boilerplate_words"
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is text of benchmark items, and of which ones."""
    report = contamination.contamination_report(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return report.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        "n_near_hit", F.size("near_items").cast("long").alias("n_near_items"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document keeps once passages that also stand elsewhere are removed."""
    return repeats.without_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "row.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    tokenizer = BytePairTokenizer(spark, path or tokenizer_file("word_bpe_49k.json"))
    return tokenizer.encode_and_decode(_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, tables_dir: str, path: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    counts = token_counts.token_counts(_table(spark, tables_dir, "documents"), path or tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names, in order."""
    return licenses.license_scan(_table(spark, tables_dir, "documents"))


def _fold(parts: int, held: int) -> Column:
    """Whether a document belongs to the fold that models never learn from."""
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)) == held
    return F.coalesce(fold, F.lit(False))


def _scored(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out."""
    labels = _table(spark, tables_dir, "labels").where(~_fold(3, 1)).select("doc_id", F.col("quality").alias("label"))
    return _scored(quality_model.quality_scores(_table(spark, tables_dir, "documents"), labels), _fold(3, 1), 0.5)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is held out."""
    labels = _table(spark, tables_dir, "labels").where(~_fold(4, 2)).select("doc_id", F.col("toxic").alias("label"))
    return _scored(toxicity.toxicity_scores(_table(spark, tables_dir, "documents"), labels), _fold(4, 2), toxicity.THRESHOLD)


def closest_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document under the stricter similarity of the MinHash join, and whether it stays."""
    groups = minhash_groups.near_duplicate_groups(_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"), "class_id")


def aligned_tokenizers(spark: SparkSession, tables_dir: str, path: str | None = None, other_path: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers share the bytes of every document."""
    return token_alignment.alignment_report(
        _table(spark, tables_dir, "documents"), path or tokenizer_file("byte_bpe_50k.json"), other_path or tokenizer_file("piece_bpe_32k.model")
    )
