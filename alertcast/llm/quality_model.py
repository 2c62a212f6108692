"""Quality classifier: ridge regression on random Fourier features, calibrated.

Each text becomes a few statistics of its bytes, words and lines. Random cosines
of them approximate a Gaussian kernel, so a ridge regression on the cosines is a
kernel machine whose normal equations are sums over partitions. Isotonic
regression over score bins then turns its output into probabilities.

Rows: null and wordless texts have statistics of zero and are scored like any
other; rows without a doc_id are scored but never trained on; repeated labels of
a document count again; null labels are left out and
without any label every score is 0.5; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertcast.llm.staging import staged, summed
from alertcast.llm.words import sequence_hashes, word_chunks
from alertcast.session import ship_package

N_COSINES = 256
RIDGE = 1.0
BINS = 200
SEED = 7

_CLASSES = ["upper", "lower", "digit", "blank", "line end", "stop", "mark", "symbol", "other"]


def _byte_classes() -> np.ndarray:
    table = np.full(256, _CLASSES.index("other"), np.int64)
    groups = {
        "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "blank": b" \t\r\x0b\x0c", "line end": b"\n",
        "stop": b".,;:", "mark": b"!?'\"()-", "symbol": b"#*$%&|<>@^_~`=+/\\[]{}",
    }
    for name, members in groups.items():
        table[list(members)] = _CLASSES.index(name)
    return table


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics per text."""
    classes, n = _byte_classes(), len(_CLASSES)
    out = np.zeros((len(column), n + 8))
    for chunk in word_chunks(column, fold_case=True):
        kinds = classes[chunk.data]
        lengths = (chunk.ends - chunk.starts).astype(float)
        triples = sequence_hashes(chunk.hashes, 3)
        edges = np.r_[0, chunk.starts[1:], len(chunk.data)] if len(chunk.starts) else np.array([0, len(chunk.data)])
        for row, first, end in chunk.rows():
            words = end - first
            if not words:
                continue
            share = np.bincount(kinds[edges[first] : edges[end]], minlength=n) / (edges[end] - edges[first])
            own = lengths[first:end]
            phrases = triples[first : max(first, end - 2)]
            out[row, :n] = np.sqrt(share)
            out[row, n:] = [
                np.log1p(words), own.mean(), own.std(), np.log(own.max()), (own <= 3).mean(),
                len(np.unique(chunk.hashes[first:end])) / words, len(np.unique(phrases)) / max(1, len(phrases)),
                share[_CLASSES.index("line end")] * (edges[end] - edges[first]) / words,
            ]
    return out


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.empty((0, 0))


def _packed_sum(rows: DataFrame, measure) -> np.ndarray:
    """Sum ``measure(statistics, labels)`` over the batches of all partitions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(_matrix(batch.column(0)), batch.column(1).to_numpy().astype(float))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    return summed(rows.select("statistics", "label").mapInArrow(run, "total binary"), np.float64)


def pool_adjacent(weights: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Isotonic regression of positives / weights over ordered bins."""
    blocks: list[list[float]] = []
    for weight, positive in zip(weights.tolist(), positives.tolist(), strict=True):
        blocks.append([positive, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            positive, weight, n = blocks.pop()
            blocks[-1] = [blocks[-1][0] + positive, blocks[-1][1] + weight, blocks[-1][2] + n]
    return np.concatenate([np.full(int(n), positive / weight) for positive, weight, n in blocks])


class QualityModel:
    """A fitted model: scaling, random cosines, ridge weights and calibration."""

    def __init__(self, rows: DataFrame):
        """Fit on ``rows`` (statistics array<double>, label)."""

        def moments(x: np.ndarray, _: np.ndarray) -> np.ndarray:
            return np.r_[len(x), x.sum(0), (x * x).sum(0)]

        sums = _packed_sum(rows, moments)
        n, first, second = sums[0], *np.split(sums[1:], 2)
        self.mean = first / n
        self.scale = np.sqrt(np.maximum(second / n - self.mean**2, 1e-6))
        random = np.random.default_rng(SEED)
        self.directions = random.normal(0, 1 / np.sqrt(len(self.mean)), (len(self.mean), N_COSINES))
        self.phases = random.uniform(0, 2 * np.pi, N_COSINES)

        def normal_equations(x: np.ndarray, label: np.ndarray) -> np.ndarray:
            z = self.cosines(x)
            return (z.T @ np.c_[z, label]).ravel()

        gram = _packed_sum(rows, normal_equations).reshape(N_COSINES + 1, N_COSINES + 2)
        self.weights = np.linalg.solve(gram[:, :-1] + RIDGE * np.eye(N_COSINES + 1), gram[:, -1])

        def by_bin(x: np.ndarray, label: np.ndarray) -> np.ndarray:
            place = np.clip(self.raw(x) * BINS, 0, BINS - 1).astype(int)
            return np.r_[np.bincount(place, minlength=BINS), np.bincount(place, label, BINS)]

        counts, positives = np.split(_packed_sum(rows, by_bin), 2)
        filled = np.flatnonzero(counts)
        self.centres = (filled + 0.5) / BINS
        self.levels = pool_adjacent(counts[filled], positives[filled])

    def cosines(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -6, 6)
        return np.c_[np.sqrt(2 / N_COSINES) * np.cos(z @ self.directions + self.phases), np.ones(len(x))]

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.cosines(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """Calibrated scores; a small share of the raw score keeps an order inside flat steps."""
        raw = self.raw(x)
        return np.clip(0.99 * np.interp(raw, self.centres, self.levels) + 0.01 * np.clip(raw, 0, 1), 0, 1)


def with_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics) of every document, written once for fitting and scoring."""
    ship_package(docs.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = text_statistics(batch.column(1))
            edges = pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(edges, pa.array(x.ravel()))], ["doc_id", "statistics"]
            )

    return staged(docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, statistics array<double>"), "text-statistics")


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) of every document, learnt from ``labels`` (doc_id, label 0 or 1)."""
    measured = with_statistics(docs)
    labelled = staged(measured.join(labels.where("label IS NOT NULL"), "doc_id"), "labelled-statistics")
    if labelled.isEmpty():
        return measured.select("doc_id", F.lit(0.5).alias("score"))
    model = QualityModel(labelled)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = shared.value.score(_matrix(batch.column(1)))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id long, score double")
