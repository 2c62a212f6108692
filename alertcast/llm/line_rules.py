"""Quality rules with cross-document line frequency.

A line found in many documents of one host (the ``source`` column) is
boilerplate: menus, footers, notices. Lines are hashed without case and spacing, the
distinct texts that hold each line are counted per host, lines above the limit are
removed, and documents left with little text are rejected, as are those that fail
the base rules (too few words, mostly repeated phrases).

Rows: a null text has no words and fails the base rules; documents without a
source form one host; equal texts of a host count once and get equal results;
further columns stay untouched in ``kept_documents``, whatever their names, and are
ignored elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertcast.llm.staging import staged

MAX_DOCUMENTS = 100
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_LEFT_PERCENT = 20

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, BLANKS), "")


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _line_digest(line: Column) -> Column:
    return _digest(F.concat_ws(" ", split_words(F.lower(line))))


def _keyed(docs: DataFrame) -> DataFrame:
    """The document as ``row``, its text, and its host and text digest: verdicts depend on these alone."""
    text = F.coalesce("text", F.lit(""))
    host = F.coalesce(F.col("source").cast("string"), F.lit(""))
    return docs.select(F.struct("*").alias("row"), text.alias("text"), host.alias("host"), _digest(text).alias("content"))


def text_measures(docs: DataFrame) -> DataFrame:
    """Word, symbol, line and phrase counts of each document, without any shuffle."""
    counted = _keyed(docs).select(
        "row.doc_id", "host", "content",
        split_words(F.col("text")).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.size(F.regexp_extract_all("text", F.lit(SYMBOLS), F.lit(0))).alias("n_symbols"),
    )
    phrases = counted.withColumn(
        "phrases",
        F.sort_array(F.expr("""
            transform(slice(words, 1, greatest(size(words) - 2, 0)),
                      (word, i) -> struct(xxhash64(word, words[i + 1], words[i + 2]) AS phrase, i AS place))""")),
    )
    repeats = phrases.withColumn(
        "places",
        F.sort_array(F.expr("""
            transform(filter(phrases, (x, i) -> coalesce(x.phrase = get(phrases, i + 1).phrase, false)
                                             OR coalesce(x.phrase = get(phrases, i - 1).phrase, false)),
                      x -> x.place)""")),
    )
    return repeats.select(
        "doc_id", "host", "content",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""aggregate(transform(places, (place, i) -> least(3, coalesce(get(places, i + 1) - place, 3))),
                            0L, (total, n) -> total + n)""").alias("n_repeat_words"),
    )


def boilerplate_lines(docs: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """(host, content, lines): the lines of a text that too many texts of its host hold.

    ``lines`` has place, digest and n_words of each. Texts are counted in two steps,
    so a line that stands in a large part of all documents is no hot key.
    """
    split = F.filter(
        F.transform(F.split("text", "\n"), lambda line: F.struct(_line_digest(line).alias("line"), F.size(split_words(line)).alias("n_words"))),
        lambda line: line["n_words"] > 0,
    )
    lines = staged(
        _keyed(docs).select("host", "content", F.posexplode(split).alias("place", "x")).select("host", "content", "place", "x.*"), "line-digests"
    )
    widespread = staged(
        lines.select("host", "line", "content").distinct().groupBy("host", "line").agg(F.count("*").alias("texts"))
        .where(F.col("texts") > max_documents).select("host", "line"),
        "widespread-lines",
    )
    return lines.join(widespread, ["host", "line"]).groupBy("host", "content").agg(
        F.collect_set(F.struct("place", "line", "n_words")).alias("lines")
    )


def quality_verdicts(docs: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """One row per document: the text measures, base_failed, n_boilerplate_words and kept."""
    base_failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT)
    left = (F.col("n_words") - F.col("n_boilerplate_words")) * 100 >= F.col("n_words") * MIN_LEFT_PERCENT
    lost = F.aggregate("lines", F.lit(0).cast("long"), lambda total, line: total + line["n_words"])
    # Written first: a filter on the verdict would otherwise be pushed below the word
    # arrays and split the text again for every word.
    measured = staged(text_measures(docs), "text-measures")
    return (
        measured.join(staged(boilerplate_lines(docs, max_documents), "boilerplate"), ["host", "content"], "left")
        .withColumn("n_boilerplate_words", F.coalesce(lost, F.lit(0)))
        .withColumn("base_failed", base_failed).withColumn("kept", ~F.col("base_failed") & left)
        .withColumn("boilerplate", F.col("lines.line")).drop("lines")
    )


def kept_documents(docs: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """The documents that pass, with all their columns and without their boilerplate lines."""
    passed = quality_verdicts(docs, max_documents).where("kept").select("host", "content", "boilerplate").distinct()
    lines = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("boilerplate", _line_digest(line)))
    text = F.when(F.col("boilerplate").isNull(), F.col("text")).otherwise(F.array_join(lines, "\n"))
    kept = _keyed(docs).join(staged(passed, "passed-texts"), ["host", "content"])
    return kept.select(F.col("row").withField("text", text).alias("row")).select("row.*")
