"""N-gram Jaccard join: find documents whose word shingle sets nearly agree.

Two documents are linked when the Jaccard similarity of their sets of five-word
shingles reaches a percentage. Shingles are put in one global order, rare ones
first; two sets that are similar enough share a shingle within the first few of
that order, so documents meet on those prefixes only. Pairs that meet pass
length, positional and suffix filters, and each remaining pair is compared once
on its whole sets.

Large groups of copies are never expanded into all pairs. Documents with equal
sets are one node. The others are first compared with one pivot per prefix
shingle; only pairs that this leaves in different components are compared
afterwards, so every link between components is found.

Rows: a null text or one without words has an empty set and no links; rows
without a doc_id take no part in links; rows that share a doc_id are one node;
further columns are ignored.
"""

from __future__ import annotations

import hashlib
import operator
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from alertcast.llm.components import connected_components
from alertcast.llm.staging import rows_with, staged
from alertcast.llm.words import sequence_hashes, slices, word_chunks
from alertcast.session import ship_package

SHINGLE_WORDS = 5
PERCENT = 75
ORDER_BITS = 20
TABLE_SLICES = 16
SKETCH_BITS = 10
GROUP_ROWS = 100_000


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    for chunk in word_chunks(column, fold_case=True):
        runs = sequence_hashes(chunk.hashes, width)
        for _, first, end in chunk.rows():
            if end - first >= width:
                yield np.unique(runs[first : end - width + 1])
            else:
                yield sequence_hashes(chunk.hashes[first:end], end - first) if end > first else runs[:0]


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - ORDER_BITS)).astype(np.int64)


def shingle_frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """How many shingles of all documents fall into each of 2**20 hash buckets.

    The table has a fixed size whatever the corpus and defines the order of shingles: any
    fixed order finds all links, and this one puts frequent shingles last. Tasks sum it in
    slices, so that the driver gets one table and not one from every task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << ORDER_BITS, np.int64)
        for batch in batches:
            # Runs across two neighbouring texts count too; they cannot change which pairs are found.
            for chunk in word_chunks(batch.column(0), fold_case=True):
                total += np.bincount(_bucket(sequence_hashes(chunk.hashes, width)), minlength=len(total))
        yield pa.RecordBatch.from_pydict({"counts": pa.array([total.tobytes()], pa.binary())})

    tables = docs.select("text").mapInArrow(count, "counts binary").coalesce(docs.sparkSession.sparkContext.defaultParallelism)
    cut = tables.rdd.flatMap(lambda row: enumerate(np.split(np.frombuffer(row[0], np.int64), TABLE_SLICES)))
    total = np.zeros((TABLE_SLICES, (1 << ORDER_BITS) // TABLE_SLICES), np.int64)
    for k, counts in cut.reduceByKey(operator.add, TABLE_SLICES).collect():
        total[k] = counts
    return total.ravel()


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit per hash range: whether it holds an odd number of the shingles."""
    ranges = (shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)
    return np.packbits(np.bincount(ranges, minlength=1 << SKETCH_BITS) & 1).view(np.int64)


def sketches_may_agree(percent: int, n: str, sketch: str, other_n: str, other_sketch: str) -> Column:
    """Whether two sets may be similar enough by their sketches.

    Each hash range that holds an odd number in one set and an even number in the
    other has at least one shingle that only one of them has.
    """
    words = [F.bit_count(F.get(sketch, F.lit(i)).bitwiseXOR(F.get(other_sketch, F.lit(i)))) for i in range((1 << SKETCH_BITS) // 64)]
    total = F.col(n) + F.col(other_n)
    return (total - sum(words[1:], words[0])) * (100 + percent) >= total * (2 * percent)


def _describe(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document: set size, a 128-bit digest of the set, and its sketch."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, digests, sketches = [], [], []
            for shingles in shingle_sets(batch.column(1), width):
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                sketches.append(parity_sketch(shingles))
            flat = pa.array(np.concatenate(sketches) if sketches else np.empty(0, np.int64))
            edges = pa.array(np.arange(len(sketches) + 1, dtype=np.int32) * ((1 << SKETCH_BITS) // 64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(edges, flat)],
                ["doc_id", "n_shingles", "set_id", "sketch"],
            )

    return describe


def _prefixes(width: int, percent: int, frequencies) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(shingle, part, doc_id, n, pos) for the rarest shingles of each document.

    ``part`` splits the few shingles that stand out as very frequent, so none of
    them gathers its documents in one task. Their parts are numbered from 1, and
    part 0 holds all documents of a shingle.
    """

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = frequencies.value
        parts = np.maximum(table - 4 * int(table.mean() + 1), 0) // GROUP_ROWS + 1
        for batch in slices(batches):
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            keys, splits, docs, sizes, places = [], [], [], [], []
            for doc_id, shingles in zip(ids, shingle_sets(batch.column(1), width), strict=True):
                n = len(shingles)
                if not n:
                    continue
                buckets = _bucket(shingles)
                length = n + percent * -n // 100 + 1
                first = np.argsort(table[buckets], kind="stable")[:length]
                keys.append(shingles[first].view(np.int64))
                split = parts[buckets[first]]
                splits.append(np.where(split > 1, int(doc_id) % split + 1, 0))
                docs.append(np.full(length, doc_id, np.int64))
                sizes.append(np.full(length, n, np.int32))
                places.append(np.arange(length, dtype=np.int32))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x)) for x in (keys, splits, docs, sizes, places)],
                    ["shingle", "part", "doc_id", "n", "pos"],
                )

    return prefixes


def _may_agree(percent: int, n: str, pos: str, other_n: str, other_pos: str) -> Column:
    """Length and positional filters for two sets whose first common shingle has these positions.

    Nothing before it is common. Where two similar sets share several prefix
    shingles, the row of the first one passes, and that is enough.
    """
    n, pos, other_n, other_pos = (F.col(c) for c in (n, pos, other_n, other_pos))
    most = F.least(n - pos, other_n - other_pos)
    return (F.least(n, other_n) * 100 >= F.greatest(n, other_n) * percent) & (
        most * (100 + percent) >= (n + other_n) * percent
    )


def _suffix_filter(pairs: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """Drop pairs whose sets differ in too many shingles wherever these stand."""
    side = described.select("doc_id", "n_shingles", "sketch")
    left = side.toDF("a", "n_a", "sketch_a")
    right = side.toDF("b", "n_b", "sketch_b")
    return (
        pairs.join(left, "a").join(right, "b")
        .where(sketches_may_agree(percent, "n_a", "sketch_a", "n_b", "sketch_b"))
        .select("a", "b").distinct()
    )


def verified_links(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keep = []
            for x, y in zip(shingle_sets(batch.column(2), width), shingle_sets(batch.column(3), width), strict=True):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs, texts = staged(pairs, "pairs"), docs.select("doc_id", "text")

    def side(name: str) -> DataFrame:
        ids = pairs.select(F.col(name).alias("doc_id")).distinct()
        return rows_with(texts, ids, "doc_id").toDF(name, f"text_{name}")

    return (
        pairs.join(side("b"), "b").join(side("a"), "a")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(compare, "a long, b long")
    )


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, class_id, component_id.

    ``class_id`` is the smallest doc_id with the same shingle set, and
    ``component_id`` the smallest doc_id reachable over links.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = docs.where("doc_id IS NOT NULL")
    frequencies = spark.sparkContext.broadcast(shingle_frequencies(docs, width))
    described = staged(
        docs.mapInArrow(_describe(width), "doc_id long, n_shingles long, set_id binary, sketch array<long>"), "shingle-sets"
    )
    classes = described.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("class_id"))
    members = staged(
        described.drop("sketch").join(classes, "set_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id")),
        "shingle-classes",
    )

    prefixes = known.mapInArrow(
        _prefixes(width, percent, frequencies), "shingle long, part long, doc_id long, n int, pos int"
    )
    meeting = prefixes.withColumn("met", F.count("*").over(Window.partitionBy("shingle", "part")))
    met = staged(
        meeting.where("met > 1 OR part > 0")
        .join(members.select("doc_id", "class_id").distinct(), "doc_id")
        .select("shingle", F.col("class_id").alias("doc"), "n", "pos").distinct(),
        "shared-prefixes",
    )
    pivots = met.groupBy("shingle").agg(F.min(F.struct("doc", "n", "pos")).alias("pivot"), F.count("*").alias("docs"))
    met = met.join(pivots.where("docs > 1"), "shingle").select(
        "shingle", "doc", "n", "pos", F.col("pivot.doc").alias("pivot"),
        F.col("pivot.n").alias("pivot_n"), F.col("pivot.pos").alias("pivot_pos"),
    )
    with_pivot = (
        met.where("doc <> pivot").where(_may_agree(percent, "n", "pos", "pivot_n", "pivot_pos"))
        .select(F.col("pivot").alias("a"), F.col("doc").alias("b")).distinct()
    )
    links = staged(verified_links(_suffix_filter(with_pivot, described, percent), known, width, percent), "pivot-links")

    roots = connected_components(links)
    placed = (
        met.join(roots.toDF("doc", "root"), "doc", "left").withColumn("root", F.coalesce("root", "doc"))
        .join(roots.toDF("pivot", "pivot_root"), "pivot", "left").withColumn("pivot_root", F.coalesce("pivot_root", "pivot"))
        .select("shingle", "doc", "n", "pos", "root", (F.col("root") != F.col("pivot_root")).alias("apart"), "pivot")
    )
    apart = placed.where("apart").select(
        "shingle", F.col("doc").alias("b"), F.col("n").alias("n_b"), F.col("pos").alias("pos_b"), F.col("root").alias("root_b")
    )
    across = (
        placed.where("doc <> pivot").join(apart, "shingle")
        .where("root <> root_b AND (NOT apart OR doc < b)")
        .where(_may_agree(percent, "n", "pos", "n_b", "pos_b"))
        .select(F.least("doc", "b").alias("a"), F.greatest("doc", "b").alias("b")).distinct()
    )
    crossing = verified_links(_suffix_filter(across, described, percent), known, width, percent)
    groups = connected_components(links.unionByName(crossing))
    return members.join(groups.toDF("class_id", "root"), "class_id", "left").select(
        "doc_id", "n_shingles", "class_id", F.coalesce("root", "class_id").alias("component_id")
    )


def one_of_each_group(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The document with the smallest doc_id of each group, with all its columns, once.

    Rows without a doc_id stay.
    """
    first = near_duplicate_groups(docs, width, percent).where("doc_id = component_id").select("doc_id").distinct()
    rows = docs.select("doc_id", F.xxhash64("text").alias("order"), F.struct("*").alias("row"))
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy("order"))
    named = rows.join(first, "doc_id").withColumn("copy", copy).where("copy = 1")
    return named.select("row.*").unionByName(docs.where("doc_id IS NULL"))
