"""Benchmark decontamination with a distributed positional inverted index.

Benchmark items are cut into windows of ten words. Each window is looked up by
its rarest terms, one more than may differ, so every match has one of them: the
index stores, for those terms only, every position in the corpus together with
the terms around it. A posting is moved by the term's offset in the window, and
the remaining terms are matched at their own offsets: all of them for an exact
phrase, a share of them for a proximity match.

The benchmark is the query set. It is broadcast in blocks of a fixed number of
bytes, so a larger benchmark takes more passes and not more memory.

Rows: null and wordless texts have no words and no hits; an item of fewer than
ten words is one window; items without words or without an id match nothing;
repeated rows get equal results; further columns are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertcast.llm.staging import staged

WINDOW_WORDS = 10
NEAR_SHARE = 0.9
BLOCK_BYTES = 8 << 20

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def terms(text: Column) -> Column:
    """Words of letters and digits, with A-Z in lower case and other letters as they are."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.length(text)
    return F.array_remove(F.split(F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER)), _GAPS), "")


def item_windows(items: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """(item_id, phrase): every run of ``width`` words of each item."""
    return (
        items.where("item_id IS NOT NULL").select("item_id", terms(F.col("text")).alias("words")).where("size(words) > 0")
        .select("item_id", F.explode(F.expr(
            f"transform(sequence(1, greatest(size(words) - {width - 1}, 1)), i -> slice(words, i, {width}))"
        )).alias("phrase"))
        .distinct()
    )


def _blocks(items: DataFrame) -> list[DataFrame]:
    """The items in parts of about BLOCK_BYTES of text each."""
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = total // BLOCK_BYTES + 1
    return [items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k) for k in range(n)]


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.xxhash64("text").alias("content"), terms(F.col("text")).alias("words"))


def _least_equal(share: float) -> Column:
    """How many terms of a phrase a match must have."""
    return F.ceil(F.round(F.size("phrase") * F.lit(float(share)), 6)).cast("int")


def _anchored(docs: DataFrame, windows: DataFrame, share: float) -> DataFrame:
    """Windows with their rarest terms and the offsets of these, one more than may differ.

    Terms that the corpus lacks are the rarest and have no postings.
    """
    vocabulary = windows.select(F.explode("phrase").alias("term")).distinct()
    found = staged(
        _keyed(docs).select(F.explode("words").alias("term")).join(F.broadcast(vocabulary), "term").groupBy("term").count(),
        "term-counts",
    )
    placed = windows.select("item_id", "phrase", F.posexplode("phrase").alias("offset", "term"))
    return (
        placed.join(F.broadcast(found), "term", "left").withColumn("count", F.coalesce("count", F.lit(0)))
        .groupBy("item_id", "phrase").agg(F.sort_array(F.collect_list(F.struct("count", "term", "offset"))).alias("rarest"))
        .select("item_id", "phrase", F.explode(F.slice("rarest", F.lit(1), F.size("phrase") - _least_equal(share) + 1)).alias("x"))
        .where("x.count > 0").select("item_id", "phrase", "x.term", "x.offset")
    )


def _postings(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The index: (term, doc_id, content, place, around, first) for every position of the wanted terms."""
    reach = width - 1
    return (
        _keyed(docs).select("doc_id", "content", "words", F.posexplode("words").alias("place", "term"))
        .join(F.broadcast(wanted), "term")
        .select(
            "term", "doc_id", "content", "place", F.greatest(F.col("place") - reach, F.lit(0)).alias("first"),
            F.expr(f"slice(words, greatest(place - {reach}, 0) + 1, place - greatest(place - {reach}, 0) + {width})").alias("around"),
        )
    )


def benchmark_matches(docs: DataFrame, items: DataFrame, width: int = WINDOW_WORDS, share: float = 1.0) -> DataFrame:
    """(doc_id, content, item_id, start, length, exact): where windows of the items occur in documents.

    With ``share`` 1 the windows are exact phrases. A smaller share also returns
    proximity matches: places where at least that share of the window's terms
    stand at their own offsets.
    """
    found = []
    for block in _blocks(items):
        anchored = staged(_anchored(docs, item_windows(block, width), share), "anchored-windows")
        postings = staged(_postings(docs, anchored.select("term").distinct(), width), "postings")
        met = postings.join(F.broadcast(anchored), "term").where("place >= offset").withColumn(
            "there", F.expr("slice(around, place - offset - first + 1, size(phrase))")
        )
        if share >= 1:
            met = met.where("there = phrase")
        else:
            agree = F.size(F.filter(F.zip_with("there", "phrase", lambda x, y: x.eqNullSafe(y)), lambda same: same))
            met = met.where(agree >= _least_equal(share))
        found.append(met.select(
            "doc_id", "content", "item_id", (F.col("place") - F.col("offset")).alias("start"), F.size("there").alias("length"),
            (F.col("there") == F.col("phrase")).alias("exact"),
        ))
    return reduce(DataFrame.unionByName, found)


def contamination_report(docs: DataFrame, items: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit words inside exact matches, and the sorted item_ids.

    n_near_hit and near_items also count proximity matches.
    """
    matches = staged(benchmark_matches(docs, items, width, NEAR_SHARE).distinct(), "benchmark-matches")
    key = ["doc_id", "content"]
    hit = (
        matches.select(*key, "start", "length", "exact").distinct()
        .select(*key, "exact", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("place"))
        .groupBy(*key, "place").agg(F.max("exact").alias("exact"))
        .groupBy(*key).agg(F.count_if("exact").alias("n_hit"), F.count("*").alias("n_near_hit"))
    )
    sources = (
        matches.groupBy(*key, F.col("item_id").cast("string").alias("item_id")).agg(F.max("exact").alias("exact"))
        .groupBy(*key).agg(
            F.array_sort(F.collect_list(F.when(F.col("exact"), F.col("item_id")))).alias("items"),
            F.array_sort(F.collect_list("item_id")).alias("near_items"),
        )
    )
    per_text = hit.join(sources, [hit[c].eqNullSafe(sources[c]) for c in key]).select(hit["doc_id"], hit["content"], "n_hit", "items", "n_near_hit", "near_items")
    counted = _keyed(docs).select("doc_id", "content", F.size("words").cast("long").alias("n_words"))
    return counted.join(per_text, [counted[c].eqNullSafe(per_text[c]) for c in key], "left").select(
        counted["doc_id"], "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("n_near_hit", F.lit(0)).alias("n_near_hit"),
        F.coalesce("near_items", F.array().cast("array<string>")).alias("near_items"),
    )


def uncontaminated(docs: DataFrame, items: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """The documents, with all their columns, in which no window of the items occurs."""
    hit = benchmark_matches(docs, items, width).select("content").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("content"))
    return rows.join(hit, "content", "left_anti").select("row.*")
