"""Alignment of two tokenizers' tokens over the same texts.

Each text is tokenised whole by a byte-level vocabulary (A) and a sentencepiece
model (B). Their tokens are laid out over the same bytes. Where both begin a token
with a space at the same byte, the text is cut, which leaves short windows of
token ids. What a window's tokens share depends on their ids alone, so it is worked
out once for each pair of id tuples and remembered.

A group is the shortest stretch at whose ends both tokenizers end a token. A link
is a token of A and a token of B that share bytes. Links are counted over the
whole corpus, and each document is told how usual its own links are.

Rows: texts that are null or empty, or that a tokenizer does not give back byte
for byte after a leading space, have no tokens and all figures are 0; repeated
rows count each time; further columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as Rows

from alertcast.llm.bpe_files import Vocabulary, byte_letters, read_vocabulary
from alertcast.llm.staging import staged
from alertcast.session import ship_package

#: How byte-level vocabularies of this kind split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_IDS = 2_000_000
CHUNK_LETTERS = 1 << 19
PAIR_SHIFT = 32
FREQUENT_PAIRS = 100_000


def byte_encoder(vocabulary: Vocabulary) -> tuple[tiktoken.Encoding, dict[int, bytes]]:
    """The vocabulary's encoder, in which special tokens are plain text, and the bytes of each token."""
    made = [vocabulary.ids[left + right] for left, right in vocabulary.merges]
    if made != sorted(made):
        raise ValueError("token ids are not in merge order")
    values = {letter: byte for byte, letter in byte_letters().items()}
    tokens = {i: bytes(values[letter] for letter in token) for token, i in vocabulary.ids.items() if token not in vocabulary.special}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in tokens.items()}, special_tokens={}), tokens


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> dict[int, bytes]:
    piece = model.id_to_piece
    return {
        i: bytes([int(piece(i)[3:5], 16)]) if model.is_byte(i) else piece(i).replace("▁", " ").encode() for i in range(model.vocab_size())
    }


#: The ids of A, then those of B raised by the size of A's vocabulary.
Window = tuple[int, ...]
MARKS = (",", "|", ";")


@dataclass
class Alignments:
    """Number of groups and of linked pairs, and the written groups, of each window; all pairs in one array."""

    n_groups: np.ndarray
    n_pairs: np.ndarray
    pairs: np.ndarray
    written: list[str]

    def extended(self, more: Alignments) -> Alignments:
        join = lambda name: np.concatenate([getattr(self, name), getattr(more, name)])
        return Alignments(join("n_groups"), join("n_pairs"), join("pairs"), self.written + more.written)


def align(windows: list[Window], a_lengths: np.ndarray, b_lengths: np.ndarray, marked_ids: list[str]) -> Alignments:
    """What the tokens of each window share.

    Both sides of a window cover the same bytes, so all windows are laid end to end
    and aligned at once. ``marked_ids`` has every id followed by each of MARKS.
    """
    ids = np.fromiter(chain.from_iterable(windows), np.int64)
    bounds = np.cumsum(np.fromiter(map(len, windows), np.int64, len(windows)))
    of_a = ids < len(a_lengths)
    a, b = ids[of_a], ids[~of_a] - len(a_lengths)
    a_ends, b_ends = np.cumsum(a_lengths[a]), np.cumsum(b_lengths[b])
    # Between two neighbouring ends lies one token of each side, and each linked pair has one such stretch.
    ends = np.union1d(a_ends, b_ends)
    pairs = (a[np.searchsorted(a_ends, ends)] << PAIR_SHIFT) | b[np.searchsorted(b_ends, ends)]
    shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
    # A group is written as its ids of A, then its ids of B; each id carries the mark that follows it.
    part = np.concatenate([2 * np.searchsorted(shared, a_ends), 2 * np.searchsorted(shared, b_ends) + 1])
    order = np.argsort(part, kind="stable")
    part = part[order]
    mark = np.where(np.diff(part, append=-1) == 0, 0, 1 + part % 2)
    letters = list(map(marked_ids.__getitem__, (np.concatenate([a, b])[order] * len(MARKS) + mark).tolist()))
    window_ends = a_ends[np.cumsum(of_a)[bounds - 1] - 1]
    bounds = bounds.tolist()
    n_groups, n_pairs = (np.diff(np.searchsorted(x, window_ends, "right"), prepend=0) for x in (shared, ends))
    return Alignments(n_groups, n_pairs, pairs, ["".join(letters[i:k]) for i, k in zip([0, *bounds], bounds, strict=False)])


class Aligner:
    """Both tokenizers and the windows seen so far."""

    def __init__(self, vocabulary: str, model: bytes):
        self.encoder, self.a_bytes = byte_encoder(Vocabulary.parse(vocabulary))
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.b_bytes = piece_bytes(self.model)
        self.a_lengths, self.a_spaced = self._table(self.a_bytes)
        self.b_lengths, self.b_spaced = self._table(self.b_bytes)
        self.marked_ids = [f"{i}{mark}" for i in range(max(len(self.a_lengths), len(self.b_lengths))) for mark in MARKS]
        self.forget()

    @staticmethod
    def _table(tokens: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
        listed = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        return np.array([len(t) for t in listed]), np.array([t[:1] == b" " for t in listed])

    def forget(self) -> None:
        self.known: dict[Window, int] = {}
        self.seen = Alignments(*(np.empty(0, np.int64) for _ in range(3)), [])
        self.held = 0

    def tokens(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Token ids of each text under both tokenizers; none where B changes the text. A keeps every byte."""
        spaced = [" " + text if text else "" for text in texts]
        a = self.encoder.encode_ordinary_batch(spaced, num_threads=1)
        b = self.model.encode([text or "" for text in texts], num_threads=1)
        for k, text in enumerate(spaced):
            if b"".join(map(self.b_bytes.__getitem__, b[k])) != text.encode():
                a[k], b[k] = [], []
        return a, b

    def windows(self, a: list[int], b: list[int]) -> list[Window]:
        """Both id lists, cut where tokens with a leading space start at the same byte."""
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        a_starts, b_starts = np.cumsum(self.a_lengths[a]) - self.a_lengths[a], np.cumsum(self.b_lengths[b]) - self.b_lengths[b]
        shared = np.intersect1d(a_starts[self.a_spaced[a]], b_starts[self.b_spaced[b]], assume_unique=True)
        i, k = (np.append(np.searchsorted(starts, shared), len(starts)) for starts in (a_starts, b_starts))
        both = np.empty(len(a) + len(b), np.int64)
        both[np.arange(len(a)) + np.repeat(k[:-1], np.diff(i))] = a
        both[np.arange(len(b)) + np.repeat(i[1:], np.diff(k))] = b + len(self.a_lengths)
        ids, bounds = tuple(both.tolist()), (i + k).tolist()
        return [ids[start:end] for start, end in zip(bounds, bounds[1:])]

    def describe(self, texts: list[str | None]) -> dict[str, list]:
        """Token, group and link figures of each text, with its distinct linked pairs and how often each occurs."""
        if self.held > CACHED_IDS:
            self.forget()
        known, new, places, found = self.known, [], [], defaultdict(list)
        unused = len(known)
        for a, b in zip(*self.tokens(texts), strict=True):
            own = []
            for window in self.windows(a, b):
                place = known.setdefault(window, unused)
                if place == unused:
                    new.append(window)
                    unused += 1
                own.append(place)
            found["n_a"].append(len(a))
            found["n_b"].append(len(b))
            places.append(own)
        if new:
            self.seen = self.seen.extended(align(new, self.a_lengths, self.b_lengths, self.marked_ids))
            self.held += sum(map(len, new))
        starts = np.cumsum(self.seen.n_pairs) - self.seen.n_pairs
        for own in places:
            at = np.array(own, np.int64)
            counts = self.seen.n_pairs[at]
            place = np.arange(counts.sum()) + np.repeat(starts[at] - np.cumsum(counts) + counts, counts)
            pairs, times = np.unique(self.seen.pairs[place], return_counts=True)
            written = "".join(map(self.seen.written.__getitem__, own))[:-1]
            row = {
                "n_groups": int(self.seen.n_groups[at].sum()), "n_links": len(place), "pairs": pairs, "times": times,
                "groups_sha256": hashlib.sha256(written.encode()).hexdigest() if own else "",
            }
            for name, value in row.items():
                found[name].append(value)
        return found


@lru_cache(maxsize=1)
def _aligner(vocabulary: str, model: bytes) -> Aligner:
    """One aligner for each worker process."""
    return Aligner(vocabulary, model)


ALIGNED = pa.schema({
    "doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(),
    "groups_sha256": pa.string(), "pairs": pa.list_(pa.int64()), "times": pa.list_(pa.int32()),
})


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """Rows of about half a million letters at a time."""
    texts, start, letters = [], 0, 0
    for text in batch.column(1):
        texts.append(text.as_py())
        letters += len(texts[-1] or "")
        if letters > CHUNK_LETTERS:
            yield batch.column(0).slice(start, len(texts)), texts
            texts, start, letters = [], start + len(texts), 0
    yield batch.column(0).slice(start), texts


def aligned_tokens(docs: DataFrame, vocabulary_path: str, model_path: str) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, groups_sha256, and the linked pairs with their ``times``.

    A pair is the id of A times 2**32 plus the id of B. ``groups_sha256`` is the
    digest of the groups written as ``a1,a2|b1;a3|b2,b3``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    files = spark.sparkContext.broadcast((read_vocabulary(vocabulary_path), Path(model_path).read_bytes()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch in batches:
            for ids, texts in _slices(batch):
                found = aligner.describe(texts)
                columns = [pa.array(found[name], ALIGNED.field(name).type) for name in ALIGNED.names[1:]]
                yield pa.RecordBatch.from_arrays([ids, *columns], schema=ALIGNED)

    columns = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, columns)


def alignment_report(docs: DataFrame, vocabulary_path: str, model_path: str) -> DataFrame:
    """One row per document: its figures, n_best and count_sum.

    A pair's count is the number of links that hold it in all documents.
    ``n_best`` is how many of a document's links have the highest count of their B
    token, ``count_sum`` the sum of their counts. Pairs that hold at least one link in
    100,000 are at most 100,000 pairs, so they are broadcast; all others are rare
    enough to be joined by a shuffle without a hot key.
    """
    row = F.monotonically_increasing_id().alias("row")
    aligned = staged(aligned_tokens(docs, vocabulary_path, model_path).select(row, "*"), "aligned-tokens")
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("row", "x.pairs", "x.times")
    counts = links.groupBy("pairs").agg(F.sum("times").alias("held"))
    highest = F.max("held").over(Rows.partitionBy(F.expr(f"pairs & {(1 << PAIR_SHIFT) - 1}L")))
    counts = staged(counts.withColumn("best", F.col("held") == highest), "pair-counts")
    total = counts.agg(F.sum("held")).first()[0] or 0
    frequent = F.col("held") * FREQUENT_PAIRS >= total
    known = links.join(F.broadcast(counts.where(frequent)), "pairs", "left")
    summed = lambda rows: rows.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("held")).alias("count_sum")
    )
    rare = known.where("held IS NULL").drop("held", "best").join(counts.where(~frequent).hint("shuffle_hash"), "pairs")
    scores = summed(known.where("held IS NOT NULL")).unionByName(summed(rare)).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")
    )
    return aligned.drop("pairs", "times").join(scores, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"), "groups_sha256",
    )
