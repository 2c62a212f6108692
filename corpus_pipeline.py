"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes the documents its predecessor kept and is written before the
next one starts, so a lost executor costs at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertcast.llm import contamination, line_rules, near_duplicates, repeats
from alertcast.llm.bpe_codec import BytePairTokenizer
from alertcast.llm.queries import tokenizer_file
from alertcast.llm.staging import staged
from alertcast.tables import table_path

TOKENIZER = "word_bpe_49k.json"


def _recounted(docs: DataFrame) -> DataFrame:
    """Make n_chars agree with the text again."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rejected documents, and boilerplate lines from the others."""
    return _recounted(line_rules.kept_documents(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.one_of_each_group(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that also stand elsewhere; documents that were nothing else go.

    Texts without such a passage stay as they are, line breaks included.
    """
    cut = repeats.without_repeats(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("row.text"))
    left = cut.where("n_removed = 0 OR n_removed < n_words").select(F.col("row").withField("text", text).alias("row"))
    return _recounted(left.select("row.*"))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text of benchmark items."""
    return contamination.uncontaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with a digest of what they decode to for readers to check against."""
    tokenizer = BytePairTokenizer(spark, tokenizer_file(TOKENIZER))
    return tokenizer.encode_and_decode(docs.select("doc_id", "lang", "source", "text")).select(
        "doc_id", "lang", "source", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), "tokens",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark decontamination", drop_benchmark_documents),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; the last one's result."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
