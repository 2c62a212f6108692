"""Toxicity scores from a small convolutional text classifier, trained in numpy.

A word's vector is the sum of hashed embeddings of the word and of its first
letters. Filters over one, two and three words slide over the whole text, the
strongest response of each filter is kept, and a logistic layer scores them.
Thresholds are chosen per language on labelled texts kept out of the training;
the language is guessed from the text's own function words.

Every labelled document takes part: three quarters train the classifier, the
others set the thresholds. The training texts are dealt over shares. In each epoch
every share trains its own copy of the classifier, and the copies are averaged.

Rows: null and wordless texts are scored as texts without any response; rows
without a doc_id are scored but never trained on; null labels are left out;
further columns are ignored.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertcast.llm.staging import BROADCAST_IDS, summed
from alertcast.llm.words import word_chunks, word_hashes
from alertcast.session import ship_package

SHARE = 12000
BUCKETS = 1 << 16
OPENINGS = (3, 5)
DIMENSIONS = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
EPOCHS = 8
BATCH = 64
RATE = 0.05
THRESHOLD = 0.3
BINS = 4000
PAD = max(WIDTHS) - 1

# Frequent function words that tell the languages apart.
FUNCTION_WORDS = {
    "en": "the of and to in is that was with are",
    "de": "der die das und ist den von nicht mit auf",
    "fr": "le les des est dans pour par une du sur",
    "es": "el los las del por con para una y se",
}


def text_buckets(column: pa.Array) -> Iterator[tuple[np.ndarray, int]]:
    """Embedding buckets of each text's words (one row per word) and its guessed language."""
    languages = [np.sort(word_hashes(words)) for words in FUNCTION_WORDS.values()]
    for chunk in word_chunks(column, fold_case=True):
        keys = np.stack([chunk.hashes, *(chunk.openings(n) + np.uint64(n) for n in OPENINGS)], axis=1)
        buckets = (keys % np.uint64(BUCKETS - 1) + np.uint64(1)).astype(np.int32)
        known = [np.r_[0, np.cumsum(np.isin(chunk.hashes, words))] for words in languages]
        for _, first, end in chunk.rows():
            yield buckets[first:end], int(np.argmax([seen[end] - seen[first] for seen in known]))


class TextClassifier:
    """Embeddings, filters and logistic weights; bucket 0 is the blank between texts."""

    def __init__(self, log_odds: np.ndarray):
        random = np.random.default_rng(11)
        self.embeddings = random.normal(0, 0.05, (BUCKETS, DIMENSIONS)).astype(np.float32)
        self.embeddings[:, 0] += log_odds
        self.embeddings[0] = 0
        self.filters = [random.normal(0, 0.3, (width, DIMENSIONS, FILTERS)).astype(np.float32) for width in WIDTHS]
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.weights = random.normal(0, 0.1, len(self.bias) + 1).astype(np.float32)
        self.squares = [np.full_like(x, 1e-2) for x in self._parameters()]

    def _parameters(self) -> list[np.ndarray]:
        return [self.embeddings, *self.filters, self.bias, self.weights]

    def packed(self) -> np.ndarray:
        """Parameters and the sums of their squared steps, as one row of numbers."""
        return np.concatenate([x.ravel() for x in (*self._parameters(), *self.squares)])

    def unpack(self, numbers: np.ndarray) -> None:
        at = 0
        for values in (*self._parameters(), *self.squares):
            values[...] = numbers[at : at + values.size].reshape(values.shape)
            at += values.size

    def _responses(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Strongest response of each filter in each text, and where it is."""
        blank = np.zeros((PAD, 1 + len(OPENINGS)), np.int32)
        flat = np.concatenate([x for text in texts for x in (text, blank)])
        ends = np.cumsum([len(text) + PAD for text in texts])
        vectors = self.embeddings[flat[:, 0]]
        for k in range(1, flat.shape[1]):
            vectors += self.embeddings[flat[:, k]]
        length = len(flat) - PAD
        response = np.concatenate(
            [sum(vectors[j : j + length] @ part for j, part in enumerate(filters)) for filters in self.filters], axis=1
        )
        best, where = np.zeros((len(texts), len(self.bias)), np.float32), np.zeros((len(texts), len(self.bias)), np.int64)
        start = 0
        for k, end in enumerate(ends):
            if end - PAD > start:
                own = response[start : end - PAD]
                where[k] = own.argmax(axis=0) + start
                best[k] = np.maximum(own[where[k] - start, np.arange(own.shape[1])] + self.bias, 0)
            start = end
        return best, where, flat

    def predict(self, texts: list[np.ndarray]) -> np.ndarray:
        best, _, _ = self._responses(texts)
        return 1 / (1 + np.exp(-(best @ self.weights[:-1] + self.weights[-1])))

    def step(self, texts: list[np.ndarray], labels: np.ndarray) -> None:
        best, where, flat = self._responses(texts)
        error = (1 / (1 + np.exp(-(best @ self.weights[:-1] + self.weights[-1]))) - labels) / len(texts)
        back = np.where(best > 0, error[:, None] * self.weights[:-1], 0).astype(np.float32)
        rows, moves, filter_moves = [], [], []
        for group, filters in enumerate(self.filters):
            own = slice(group * FILTERS, (group + 1) * FILTERS)
            change = np.zeros_like(filters)
            for j in range(len(filters)):
                buckets = flat[where[:, own] + j]
                vectors = self.embeddings[buckets].sum(axis=2)
                change[j] = np.einsum("tf,tfd->df", back[:, own], vectors)
                move = back[:, own, None] * filters[j].T[None]
                for k in range(buckets.shape[2]):
                    rows.append(buckets[:, :, k].ravel())
                    moves.append(move.reshape(-1, DIMENSIONS))
            filter_moves.append(change)
        touched, place = np.unique(np.concatenate(rows), return_inverse=True)
        total = np.zeros((len(touched), DIMENSIONS), np.float32)
        np.add.at(total, place, np.concatenate(moves))
        self.squares[0][touched] += total**2
        self.embeddings[touched] -= RATE * total / np.sqrt(self.squares[0][touched])
        self.embeddings[0] = 0
        changes = [*filter_moves, back.sum(0), np.r_[error @ best, error.sum()]]
        for values, squares, change in zip((*self.filters, self.bias, self.weights), self.squares[1:], changes, strict=True):
            squares += change**2
            values -= RATE * change / np.sqrt(squares)


def log_odds(seen: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """How much likelier a bucket's presence makes the label, shrunk towards none.

    ``seen`` counts the texts of each label (0, 1) that hold a bucket, ``texts`` all of them."""
    share = texts[1] / texts.sum() if texts.sum() else 0.5
    odds = np.log((seen[1] + 4 * share) / (seen.sum(0) + 4) / max(share, 1e-6))
    return np.maximum(odds, 0).astype(np.float32)


def best_threshold(counts: np.ndarray) -> float:
    """The score that separates the labels with the highest F1, half-way to the next lower score.

    ``counts`` holds the texts of label 0 and 1 in each of ``BINS`` equal steps of the score.
    """
    filled = np.flatnonzero(counts.sum(0))[::-1]
    hits, taken = np.cumsum(counts[1, filled]), np.cumsum(counts[:, filled].sum(0))
    if not len(filled) or not hits[-1]:
        return 0.5
    k = int(np.argmax(2 * hits / (taken + hits[-1])))
    return float(np.clip((filled[k] + filled[min(k + 1, len(filled) - 1)] + 1) / 2 / BINS, 0.01, 0.99))


def _text_rows(words: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(packed, np.uint16).reshape(-1, 1 + len(OPENINGS)).astype(np.int32) for packed in words.to_pylist()]


def _total(
    rows: DataFrame, measure: Callable[[Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray]]], np.ndarray], size: int, dtype: type = np.float64
) -> np.ndarray:
    """Sum over the partitions of the ``size`` numbers that ``measure`` makes of a partition's texts, labels and languages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = (
            (_text_rows(some.column("words")), some.column("label").to_numpy().astype(float), some.column("language").to_numpy())
            for batch in batches
            for some in (batch.slice(at, BATCH) for at in range(0, batch.num_rows, BATCH))
        )
        yield pa.RecordBatch.from_arrays([pa.array([measure(groups).tobytes()], pa.binary())], ["total"])

    return np.zeros(size, dtype) + summed(rows.select("words", "label", "language").mapInArrow(run, "total binary"), dtype)


def trained_classifier(rows: DataFrame) -> TextClassifier:
    """Fit on all ``rows`` (words, label, language): in every epoch each partition trains a copy, and the copies are averaged."""
    context = rows.sparkSession.sparkContext

    def presence(groups) -> np.ndarray:
        seen = np.zeros((2, BUCKETS + 1))
        for texts, labels, _ in groups:
            for buckets, label in zip(texts, labels.astype(int), strict=True):
                seen[label, np.unique(buckets)] += 1
                seen[label, BUCKETS] += 1
        return seen.ravel()

    counts = _total(rows, presence, 2 * (BUCKETS + 1)).reshape(2, BUCKETS + 1)
    model = TextClassifier(log_odds(counts[:, :BUCKETS], counts[:, BUCKETS]))
    for _ in range(EPOCHS):
        start = context.broadcast(model)

        def epoch(groups, start=start) -> np.ndarray:
            own, n = copy.deepcopy(start.value), 0
            for texts, labels, _ in groups:
                own.step(texts, labels)
                n += len(texts)
            return np.r_[own.packed() * np.float32(n), np.float32(n)]

        total = _total(rows, epoch, model.packed().size + 1, np.float32)
        if total[-1]:
            model.unpack(total[:-1] / total[-1])
        start.unpersist()
    return model


def language_thresholds(rows: DataFrame, model: TextClassifier) -> np.ndarray:
    """The best threshold of every language on ``rows`` that the model has not learnt from."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def by_score(groups) -> np.ndarray:
        counts = np.zeros((len(FUNCTION_WORDS), 2, BINS))
        for texts, labels, languages in groups:
            place = np.clip(shared.value.predict(texts) * BINS, 0, BINS - 1).astype(int)
            np.add.at(counts, (languages, labels.astype(int), place), 1)
        return counts.ravel()

    counts = _total(rows, by_score, len(FUNCTION_WORDS) * 2 * BINS).reshape(len(FUNCTION_WORDS), 2, BINS)
    return np.array([best_threshold(own) for own in counts])


def toxicity_scores(docs: DataFrame, labels: DataFrame, share: int = SHARE) -> DataFrame:
    """(doc_id, score) of every document, learnt from ``labels`` (doc_id, label 0 or 1).

    Scores are scaled so that each language's threshold is 0.3. About ``share`` texts
    train one copy of the classifier.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(words.astype(np.uint16).tobytes(), language) for words, language in text_buckets(batch.column(2))]
            packed, languages = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(packed, pa.binary()), pa.array(languages, pa.int32())],
                ["place", "label", "words", "language"],
            )

    known = labels.where("label IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("label").cast("int"))
    n_known = known.count()
    shares = max(1, round(n_known / share))
    known = F.broadcast(known) if n_known <= BROADCAST_IDS else known
    # Dealt and ordered by hash, so that the outcome does not depend on how the tables are stored.
    rows = (
        docs.join(known, "doc_id").select(F.xxhash64("doc_id").alias("place"), "label", "text")
        .mapInArrow(buckets, "place long, label int, words binary, language int")
        .repartition(shares, "place").sortWithinPartitions("place", "label").persist(StorageLevel.DISK_ONLY)
    )
    held = F.pmod(F.xxhash64("words"), F.lit(4)) == 0
    model = trained_classifier(rows.where(~held))
    thresholds = language_thresholds(rows.where(held), model)
    rows.unpersist()
    powers = np.log(THRESHOLD) / np.log(thresholds)
    shared = spark.sparkContext.broadcast((model.embeddings, model.filters, model.bias, model.weights, powers))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = TextClassifier.__new__(TextClassifier)
        trained.embeddings, trained.filters, trained.bias, trained.weights, scale = shared.value
        for batch in batches:
            scores, some = [], []
            for words, guessed in text_buckets(batch.column(1)):
                some.append((words, guessed))
                if len(some) == BATCH:
                    scores.append(trained.predict([w for w, _ in some]) ** scale[[g for _, g in some]])
                    some = []
            if some:
                scores.append(trained.predict([w for w, _ in some]) ** scale[[g for _, g in some]])
            values = np.concatenate(scores).astype(float) if scores else np.empty(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
