"""Hard negatives for contrastive training, found with rotated one-bit codes.

An anchor's positives are the rows of its own label with the largest inner
product; its hard negatives are rows of other labels that score almost as high.
Anchors are searched against all rows, a block of anchors at a time.

Every vector is rotated at random and coded by five sign vectors, each counting half
as much as the one before, with its alignment (how long its projection on that code
is) and the length of what the code leaves over. The inner product of two codes
needs XOR and popcount only, and by Cauchy-Schwarz the true product lies within the
left-over lengths of that estimate. Rows whose interval cannot reach the best ones
so far are skipped; the others are scored exactly on integers, so results do not
depend on the codes.

Rows: components become floor(scale * x). Rows take no part if their id or label
is null, if the vector or a component is null or not finite, or if the vector is
longer than 2**31 after scaling, where products would not fit 64 bits. Shorter
vectors count as if filled up with zeros. Equal rows count once; different rows
that share an id are all searched, and the smallest of them is the anchor.
Further columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from alertcast.llm.staging import staged
from alertcast.session import ship_package
from alertcast.workspace import fresh_dir

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
PERCENT_BAND = (30, 90)
LEVELS = 5
BLOCK_ANCHORS = 2048
SLICE_ROWS = 1024
SCORED_NUMBERS = 1 << 20
ROUNDING = 1e-5
CODED = "id long, label long, vector array<int>, signs array<long>, gains array<double>, rest double, length double"
MATCHES = "anchor_id long, band int, id long, score long"


@dataclass
class CodedVectors:
    """Integer vectors with their sign codes: ``signs`` is (rows, levels, words of 64 signs)."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    signs: np.ndarray
    gains: np.ndarray
    rest: np.ndarray
    length: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch | pa.Table) -> CodedVectors:
        n = batch.num_rows

        def column(name: str) -> np.ndarray:
            values = batch.column(name)
            return (values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values)

        flat = lambda name: column(name).flatten().to_numpy(zero_copy_only=False)
        gains = flat("gains").reshape(n, LEVELS)
        return cls(
            *(column(c).to_numpy(zero_copy_only=False) for c in ("id", "label")),
            flat("vector").astype(np.int64).reshape(n, -1 if n else 0),
            flat("signs").view(np.uint64).reshape(n, LEVELS, -1 if n else 0), gains,
            *(column(c).to_numpy(zero_copy_only=False) for c in ("rest", "length")),
        )

    def part(self, rows: slice) -> CodedVectors:
        return CodedVectors(*(getattr(self, name)[rows] for name in self.__dataclass_fields__))


def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def _encode(size: int, scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Scale, round and code each vector; ``size`` is a multiple of 64."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotation = _rotation(size)
        for batch in batches:
            lists = batch.column(2)
            lengths = np.diff(lists.offsets.to_numpy())
            scaled = np.zeros((len(lists), size))
            scaled[np.arange(size) < lengths[:, None]] = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(float))
            length = np.linalg.norm(scaled, axis=1)
            fits = length < 2**31
            scaled, length = scaled[fits], length[fits]
            rotated = scaled @ rotation
            left, signs = rotated.copy(), []
            steps = np.abs(rotated).max(axis=1, initial=0)[:, None] / 2.0 ** np.arange(1, LEVELS + 1)
            for level in range(LEVELS):
                positive = left >= 0
                left -= np.where(positive, 1, -1) * steps[:, level, None]
                signs.append(np.packbits(positive, axis=1).view(np.int64))
            code = rotated - left
            alignment = (rotated * code).sum(axis=1) / np.maximum((code * code).sum(axis=1), 1e-9)
            rest = np.linalg.norm(rotated - alignment[:, None] * code, axis=1)
            rows = lambda parts, kind: pa.FixedSizeListArray.from_arrays(pa.array(np.ascontiguousarray(parts).ravel(), kind), max(1, parts[0].size if len(parts) else 1)).cast(pa.list_(kind))
            keep = pa.array(fits)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(keep), batch.column(1).filter(keep), rows(scaled.astype(np.int32), pa.int32()),
                 rows(np.stack(signs, axis=1), pa.int64()), rows(steps * alignment[:, None], pa.float64()),
                 pa.array(rest), pa.array(length)],
                ["id", "label", "vector", "signs", "gains", "rest", "length"],
            )

    return encode


def score_intervals(rows: CodedVectors, anchors: CodedVectors) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner product of every row with every anchor, and how far off it can be at most."""
    n_signs = 64 * rows.signs.shape[2]
    estimate = np.zeros((len(rows.ids), len(anchors.ids)), np.float32)
    for i in range(LEVELS):
        level = np.zeros_like(estimate)
        for k in range(LEVELS):
            differing = sum(
                np.bitwise_count(rows.signs[:, i, w, None] ^ anchors.signs[None, :, k, w]).astype(np.float32) for w in range(rows.signs.shape[2])
            )
            level += (n_signs - 2 * differing) * anchors.gains[:, k].astype(np.float32)
        estimate += level * rows.gains[:, i, None].astype(np.float32)
    error = np.outer(rows.rest, anchors.length) + np.outer(rows.length + rows.rest, anchors.rest)
    return estimate, (error + ROUNDING * np.outer(rows.length, anchors.length) + 1e-6).astype(np.float32)


def exact_scores(rows: np.ndarray, anchors: np.ndarray, row: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Integer inner products of the listed pairs, some at a time to bound memory."""
    step = max(1, SCORED_NUMBERS // max(1, rows.shape[1]))
    parts = [np.einsum("ij,ij->i", rows[row[k : k + step]], anchors[anchor[k : k + step]]) for k in range(0, len(row), step)]
    return np.concatenate(parts) if parts else np.empty(0, np.int64)


def _first(keys: np.ndarray, ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` best distinct (score, id) of each key: larger scores, then smaller ids."""
    order = np.lexsort((ids, -scores, keys))
    keys, ids, scores = keys[order], ids[order], scores[order]
    new = np.ones(len(order), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1]) | (scores[1:] != scores[:-1])
    order, keys = order[new], keys[new]
    return order[np.arange(len(keys)) - np.searchsorted(keys, keys) < count]


def _search(anchors, bands, same_label: bool, count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The best rows of a partition for each anchor and band of allowed scores.

    ``bands`` is (anchors, bands, 2): lowest and highest score, none allowed where
    they cross.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, limits = anchors.value, bands.value
        n_bands = limits.shape[1]
        reached = limits[:, :, 0].astype(float)
        keys, ids, scores = (np.empty(0, np.int64) for _ in range(3))
        for batch in batches:
            coded = CodedVectors.read(batch)
            for start in range(0, len(coded.ids), SLICE_ROWS):
                rows = coded.part(slice(start, start + SLICE_ROWS))
                estimate, error = score_intervals(rows, held)
                allowed = ((rows.labels[:, None] == held.labels) == same_label) & (rows.ids[:, None] != held.ids)
                for band in range(n_bands):
                    may = allowed & (estimate + error >= reached[:, band]) & (estimate - error <= limits[:, band, 1])
                    row, anchor = np.nonzero(may)
                    exact = exact_scores(rows.vectors, held.vectors, row, anchor)
                    fits = (exact >= limits[anchor, band, 0]) & (exact <= limits[anchor, band, 1])
                    keys = np.r_[keys, anchor[fits] * n_bands + band]
                    ids, scores = np.r_[ids, rows.ids[row[fits]]], np.r_[scores, exact[fits]]
                best = _first(keys, ids, scores, count)
                keys, ids, scores = keys[best], ids[best], scores[best]
                found, n_found = np.unique(keys, return_counts=True)
                full = found[n_found == count]
                last = np.searchsorted(keys, full, "right") - 1
                reached[full // n_bands, full % n_bands] = scores[last]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (held.ids[keys // n_bands], (keys % n_bands).astype(np.int32), ids, scores)],
            ["anchor_id", "band", "id", "score"],
        )

    return search


def _ranked(matches: DataFrame, count: int) -> DataFrame:
    best = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "id")
    return matches.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame, every: int = 100, positives: int = POSITIVES, negatives: int = NEGATIVES,
    percent_band: tuple[int, int] = PERCENT_BAND, scale: int = SCALE,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, label and embedding; anchors are the rows whose vec_id
    is a multiple of ``every``. A negative's score lies within ``percent_band`` of
    the positive's, both ends included. Ties go to the smaller id.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = vectors.where("""
        vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL
        AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))
    """).select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), "embedding")
    longest = usable.agg(F.max(F.size("embedding"))).first()[0] or 1
    coded = staged(usable.mapInArrow(_encode(-(-longest // 64) * 64, scale), CODED), "coded-vectors")
    columns = coded.columns
    anchors = staged(
        coded.where(F.col("id") % every == 0).groupBy("id").agg(F.min(F.struct(*columns[1:])).alias("x")).select("id", "x.*"), "anchors"
    )
    blocks = math.ceil(anchors.count() / BLOCK_ANCHORS)
    mined = fresh_dir(spark, "hard-negatives")
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], columns).write.parquet(mined)
    for block in range(blocks):
        held = CodedVectors.read(anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow())
        shared = spark.sparkContext.broadcast(held)
        widest = np.iinfo(np.int64).max
        everything = spark.sparkContext.broadcast(np.tile(np.array([-widest, widest]), (len(held.ids), 1, 1)))
        near = _ranked(coded.mapInArrow(_search(shared, everything, True, positives), MATCHES), positives).collect()
        place = {anchor: k for k, anchor in enumerate(held.ids.tolist())}
        bands = np.tile(np.array([1, 0]), (len(held.ids), positives, 1))
        for row in near:
            low, high = percent_band
            bands[place[row.anchor_id], row.rank - 1] = -(-row.score * low // 100), row.score * high // 100
        shared_bands = spark.sparkContext.broadcast(bands)
        chosen = spark.createDataFrame(
            [(r.anchor_id, r.rank - 1, r.id, r.score) for r in near], "anchor_id long, band int, positive_id long, positive_score long"
        )
        far = _ranked(coded.mapInArrow(_search(shared, shared_bands, False, negatives), MATCHES), negatives)
        far.join(F.broadcast(chosen), ["anchor_id", "band"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.mode("append").parquet(mined)
    return spark.read.schema(columns).parquet(mined)
