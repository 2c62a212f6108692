"""Near duplicates by a multi-index Hamming join over MinHash signatures.

A signature has 60 symbols of 16 bits, each from the smallest of a document's
shingles under one hash function; two documents differ in as many symbols as
their sets are dissimilar. Signatures are cut into 12 chunks of five symbols. If
two of them differ in at most 23 symbols, then by pigeonhole one chunk differs in
at most one, so each chunk is indexed five times, without one of its symbols each
time, and every such pair meets under a common key. At a Jaccard similarity of
0.85 about two pairs in a million differ in more than 23 symbols.

Pairs that meet are compared by signature first, then on their whole shingle
sets. Documents with equal sets are one node. Under each key the others are first
compared with a pivot, three times with different ones and only while they are in
different groups. What this leaves apart is then compared with all others under the
key, so every link between groups is found and groups of copies never expand into
all pairs. Texts made from one original by many changes would still all meet; two
bounds leave out the pairs that cannot be similar enough: the shingles that a set
shares with no other, and the hash ranges in which two sets surely differ.

Rows: a null text or one without words has an empty set and no links; rows
without a doc_id are returned without links; rows that share a doc_id are one
node; further columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertcast.llm.components import connected_components
from alertcast.llm.near_duplicates import SHINGLE_WORDS, parity_sketch, shingle_sets, sketches_may_agree, verified_links
from alertcast.llm.staging import rows_with, staged
from alertcast.llm.words import mix, slices
from alertcast.session import ship_package

PERCENT = 85
CHUNKS = 12
CHUNK_SYMBOLS = 5
CHUNK_ERRORS = 1
PIVOT_ROUNDS = 3
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
MAX_DISTANCE = CHUNKS * (CHUNK_ERRORS + 1) - 1
LEFT_OUT_BITS = np.uint64(SYMBOLS.bit_length())

_DRAWN = np.random.default_rng(85).integers(0, 1 << 63, (2, SYMBOLS), dtype=np.uint64)
_FACTORS, _SHIFTS = _DRAWN[0] * np.uint64(2) + np.uint64(1), _DRAWN[1]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """(sets, symbols) array of 16-bit symbols; the sets must not be empty."""
    shingles = np.concatenate(sets)
    first = np.cumsum([0, *map(len, sets[:-1])])
    lowest = np.stack([np.minimum.reduceat(shingles * a + b, first) for a, b in zip(_FACTORS, _SHIFTS, strict=True)], axis=1)
    return (mix(lowest) >> np.uint64(48)).astype(np.uint16)


def _describe(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Set size, a 128-bit digest of the set, the signature and the sketch of each document."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                sets = list(shingle_sets(batch.column(1), width))
                filled = [s for s in sets if len(s)]
                made = iter(signatures(filled).view(np.int16) if filled else ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                     pa.array([next(made) if len(s) else None for s in sets], pa.list_(pa.int16())),
                     pa.array([parity_sketch(s) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_id", "signature", "sketch"],
                )

    return describe


def _list_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, doc): every chunk of a signature without each of its symbols in turn.

    The last bits of a key say which symbol it leaves out.
    """
    kept = np.array([[k for k in range(CHUNK_SYMBOLS) if k != left_out] for left_out in range(CHUNK_SYMBOLS)])
    for batch in batches:
        n = batch.num_rows
        symbols = batch.column(1).flatten().to_numpy().view(np.uint16).reshape(n, CHUNKS, CHUNK_SYMBOLS)
        keys = mix(np.ascontiguousarray(symbols[:, :, kept]).view(np.uint64).reshape(n, -1) + mix(np.arange(CHUNKS * CHUNK_SYMBOLS, dtype=np.uint64)))
        keys = keys >> LEFT_OUT_BITS << LEFT_OUT_BITS | np.arange(SYMBOLS, dtype=np.uint64)
        docs = np.repeat(batch.column(0).to_numpy(), keys.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(docs)], ["key", "doc"])


def _differing(first: int | Column = 1, symbols: int = SYMBOLS) -> Column:
    """In how many of ``symbols`` symbols, from the ``first`` on, signature_a and signature_b differ."""
    x, y = (F.slice(name, first, symbols) for name in ("signature_a", "signature_b"))
    return F.size(F.filter(F.zip_with(x, y, lambda p, q: p != q), lambda differs: differs))


def _close_pairs(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs whose signatures differ in no more symbols than the index is made for, and whose sets may agree."""
    side = classes.select("class_id", "signature", "n", "sketch")
    return (
        pairs.join(side.toDF("b", "signature_b", "n_b", "sketch_b"), "b").join(side.toDF("a", "signature_a", "n_a", "sketch_a"), "a")
        .where(sketches_may_agree(percent, "n_a", "sketch_a", "n_b", "sketch_b")).where(_differing() <= MAX_DISTANCE)
        .select("a", "b").distinct()
    )


def _close_and_first_met() -> Column:
    """Whether two documents under a key are close enough by signature and have no earlier common key.

    As a condition of the join under keys, it makes each such pair once.
    """
    left_out = F.col("key").bitwiseAND((1 << int(LEFT_OUT_BITS)) - 1).cast("int")
    agreeing = F.filter(
        F.array(*[F.lit(first) for first in range(0, SYMBOLS, CHUNK_SYMBOLS)]),
        lambda first: _differing(first + 1, CHUNK_SYMBOLS) <= CHUNK_ERRORS,
    )
    # An equal chunk gives a common key for each of its symbols, the first of which counts.
    first_of_chunk = (left_out % CHUNK_SYMBOLS == 0) | (F.get("signature_a", left_out) != F.get("signature_b", left_out))
    return first_of_chunk & (F.get(agreeing, F.lit(0)) == left_out - left_out % CHUNK_SYMBOLS) & (_differing() <= MAX_DISTANCE)


def _list_shingles(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(doc, shingle) for every shingle of each document."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = list(shingle_sets(batch.column(1), width))
            docs = np.repeat(batch.column(0).to_numpy(), [len(s) for s in sets])
            yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(np.concatenate(sets).view(np.int64))], ["doc", "shingle"])

    return shingles


def _shared_sizes(ids: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """(doc, n_shared): how many shingles each of the documents ``ids`` (doc_id) has that another of them has too."""
    texts = rows_with(docs.select("doc_id", "text"), ids, "doc_id")
    listed = staged(texts.mapInArrow(_list_shingles(width), "doc long, shingle long"), "shingles")
    shared = listed.groupBy("shingle").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    return listed.join(shared, "shingle").groupBy("doc").agg(F.count("*").alias("n_shared"))


def _placed(met: DataFrame, roots: DataFrame, order: int) -> DataFrame:
    """(key, doc, root, pivot, pivot_root): every document under a key with the key's pivot, and the group of both.

    Each ``order`` prefers other pivots, and the same ones under most keys of a group.
    """
    chosen = F.min(F.struct(F.xxhash64("doc", F.lit(order)).alias("order"), "doc"))
    pivots = staged(met.groupBy("key").agg(chosen.alias("x")).select("key", F.col("x.doc").alias("pivot")), "pivots")
    return (
        met.join(pivots, "key").join(roots.toDF("doc", "root"), "doc", "left").join(roots.toDF("pivot", "pivot_root"), "pivot", "left")
        .select("key", "doc", F.coalesce("root", "doc").alias("root"), "pivot", F.coalesce("pivot_root", "pivot").alias("pivot_root"))
    )


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, class_id, component_id.

    ``class_id`` is the smallest doc_id with the same shingle set, and
    ``component_id`` the smallest doc_id reachable over links.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = docs.where("doc_id IS NOT NULL")
    described = staged(
        docs.mapInArrow(_describe(width), "doc_id long, n_shingles long, set_id binary, signature array<short>, sketch array<long>"), "signatures"
    )
    classes = staged(
        described.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_id")
        .agg(F.min(F.struct("doc_id", "signature", "n_shingles", "sketch")).alias("x"))
        .select("set_id", F.col("x.doc_id").alias("class_id"), "x.signature", F.col("x.n_shingles").alias("n"), "x.sketch"),
        "signature-classes",
    )

    keys = staged(classes.select("class_id", "signature").mapInArrow(_list_keys, "key long, doc long"), "signature-keys")
    shared = keys.groupBy("key").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last").select("key")
    met = staged(keys.join(staged(shared, "shared-keys"), "key"), "meeting-documents")
    links = tested = docs.sparkSession.createDataFrame([], "a long, b long")
    roots = docs.sparkSession.createDataFrame([], "node long, root long")
    for order in range(PIVOT_ROUNDS):
        with_pivot = _placed(met, roots, order).where("root <> pivot_root").select(
            F.least("doc", "pivot").alias("a"), F.greatest("doc", "pivot").alias("b")
        ).distinct()
        close = staged(_close_pairs(with_pivot.join(tested, ["a", "b"], "left_anti"), classes, percent), "pivot-pairs")
        links = links.unionByName(staged(verified_links(close, known, width, percent), "pivot-links"))
        tested = tested.unionByName(close)
        roots = staged(connected_components(links), "pivot-groups")

    placed = staged(_placed(met, roots, PIVOT_ROUNDS - 1), "placed-documents")
    some_apart = placed.where("root <> pivot_root").select("key").distinct()
    placed = staged(placed.join(some_apart, "key", "left_semi"), "documents-to-compare")
    shared = _shared_sizes(placed.select(F.col("doc").alias("doc_id")).distinct(), known, width)
    able = classes.select(F.col("class_id").alias("doc"), "signature", "n", "sketch").join(shared, "doc").where(F.col("n_shared") * 100 >= F.col("n") * percent)
    placed = staged(
        placed.join(able, "doc")
        .select("key", "doc", "root", (F.col("root") != F.col("pivot_root")).alias("apart"), F.col("signature").alias("signature_a"), "n", "sketch", "n_shared"),
        "documents-that-may-agree",
    )
    renamed = {"doc": "b", "signature_a": "signature_b"} | {name: f"{name}_b" for name in ("root", "n", "sketch", "n_shared")}
    apart = placed.where("apart").drop("apart").withColumnsRenamed(renamed)
    enough = F.least("n_shared", "n_shared_b") * (100 + percent) >= (F.col("n") + F.col("n_b")) * percent
    enough &= sketches_may_agree(percent, "n", "sketch", "n_b", "sketch_b")
    across = (
        placed.join(apart, "key").where("root <> root_b AND (NOT apart OR doc < b)").where(enough & _close_and_first_met())
        .select(F.least("doc", "b").alias("a"), F.greatest("doc", "b").alias("b"))
    )
    crossing = verified_links(across.join(tested, ["a", "b"], "left_anti"), known, width, percent)
    groups = staged(connected_components(links.unionByName(crossing)), "groups").toDF("class_id", "root")
    return (
        described.select("doc_id", "n_shingles", "set_id").join(classes.select("set_id", "class_id"), "set_id", "left")
        .withColumn("class_id", F.coalesce("class_id", "doc_id")).join(groups, "class_id", "left")
        .select("doc_id", "n_shingles", "class_id", F.coalesce("root", "class_id").alias("component_id"))
    )
