"""Substring deduplication by seed and extend.

A repeat is a run of at least 35 words that also starts somewhere else, in
another document or the same one. Seeds are winnowed: of the 18-word runs inside
each 35-word window, the one with the smallest hash is the window's anchor, so
equal windows always have equal anchors. Documents meet on anchors that occur
more than once. There each anchor is extended over every window it stands for,
to the left and to the right, and windows found twice are repeats; overlapping
ones join to maximal repeats.

Copies of a text are extended once. Passages that stand in several texts extend to
equal window lists, which are counted together before they are spread, so a group
of copies costs one list and not all pairs. Texts that share no anchor stay where
they were read: only the others are shuffled, to be extended and to be cut.

Rows: null texts and texts shorter than a window lose nothing; results depend on
the text alone, so repeated rows and repeated or null doc_ids get equal results;
further columns are ignored. The rows are read several times, so they must come out the same each time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertcast.llm.staging import split_by_keys, staged
from alertcast.llm.words import WordChunk, sequence_hashes, slices, word_chunks
from alertcast.session import ship_package

WINDOW_WORDS = 35
SEED_WORDS = 18


def _anchors(chunk: WordChunk, width: int, seed: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(row, first word, seed hashes, anchor of each window) for rows with a whole window."""
    seeds = sequence_hashes(chunk.hashes, seed)
    for row, first, end in chunk.rows():
        if end - first >= width:
            own = seeds[first : end - seed + 1]
            views = np.lib.stride_tricks.sliding_window_view(own, width - seed + 1)
            yield row, first, own, np.arange(len(views)) + views.argmin(axis=1)


def _list_anchors(width: int, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            content = batch.column(0).to_numpy()
            for chunk in word_chunks(batch.column(1)):
                keys, texts = [], []
                for row, _, own, anchor in _anchors(chunk, width, seed):
                    keys.append(own[np.unique(anchor)].view(np.int64))
                    texts.append(np.full(len(keys[-1]), content[row]))
                if keys:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (keys, texts)], ["anchor", "content"])

    return anchors


def _extend(width: int, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(content, copies, start, windows): the windows around each shared anchor of a text, as hashes."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            content, shared, copies = batch.column(0), batch.column(2), batch.column(3)
            for chunk in word_chunks(batch.column(1)):
                windows = sequence_hashes(chunk.hashes, width).view(np.int64)
                rows, starts, lengths, runs = [], [], [], []
                for row, first, own, anchor in _anchors(chunk, width, seed):
                    edges = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1], True])
                    here = shared[row].values.to_numpy().view(np.uint64)
                    for k in np.flatnonzero(np.isin(own[anchor[edges[:-1]]], here)):
                        rows.append(row)
                        starts.append(edges[k])
                        lengths.append(edges[k + 1] - edges[k])
                        runs.append(windows[first + edges[k] : first + edges[k + 1]])
                if rows:
                    bounds = np.r_[0, np.cumsum(lengths)].astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [content.take(pa.array(rows)), copies.take(pa.array(rows)), pa.array(np.array(starts, np.int32)),
                         pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(runs)))],
                        ["content", "copies", "start", "windows"],
                    )

    return extend


def _cut(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Remove the words covered by the listed windows from each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n_words, n_removed, kept_text = [], [], []
            for chunk in word_chunks(batch.column(0).field("text")):
                raw = chunk.data.tobytes()
                for row, first, end in chunk.rows():
                    n = end - first
                    covered = np.zeros(n + 1, np.int64)
                    found = batch.column(1)[row].values
                    if found is not None and len(found):
                        starts = np.unique(found.to_numpy())
                        np.add.at(covered, starts, 1)
                        np.add.at(covered, starts + width, -1)
                    keep = np.flatnonzero(np.cumsum(covered)[:n] == 0) + first
                    n_words.append(n)
                    n_removed.append(n - len(keep))
                    kept_text.append(b" ".join([raw[a:b] for a, b in zip(chunk.starts[keep].tolist(), chunk.ends[keep].tolist(), strict=True)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(kept_text, pa.binary()).cast(pa.string())],
                ["row", "n_words", "n_removed", "kept_text"],
            )

    return cut


def without_repeats(docs: DataFrame, width: int = WINDOW_WORDS, seed: int = SEED_WORDS) -> DataFrame:
    """One row per document: all its columns as ``row``, n_words, n_removed and kept_text.

    ``kept_text`` holds the words outside repeats, one blank apart.
    """
    ship_package(docs.sparkSession)
    keyed = docs.select(F.struct("*").alias("row"), "text", F.xxhash64("text").alias("content"))
    anchors = staged(keyed.select("content", "text").mapInArrow(_list_anchors(width, seed), "anchor long, content long"), "anchors")
    shared = anchors.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1")
    wanted = staged(
        anchors.join(shared, "anchor").groupBy("content").agg(F.collect_set("anchor").alias("anchors")), "shared-anchors"
    )
    sharing, others = split_by_keys(keyed, wanted.select("content"), "content")
    extended = staged(
        sharing.groupBy("content").agg(F.first("text").alias("text"), F.count("*").alias("copies"))
        .join(wanted, "content").select("content", "text", "anchors", "copies")
        .mapInArrow(_extend(width, seed), "content long, copies long, start int, windows array<long>")
        .withColumn("run", F.xxhash64("windows")),
        "extended-anchors",
    )
    runs = extended.groupBy("run").agg(F.sum("copies").alias("times"), F.first("windows").alias("windows"))
    spread = runs.select("run", "times", F.posexplode("windows").alias("shift", "window"))
    repeated = spread.withColumn("times", F.sum("times").over(Window.partitionBy("window"))).where("times > 1")
    shifts = repeated.groupBy("run").agg(F.collect_list("shift").alias("shifts"))
    covered = (
        extended.select("run", "content", "start").join(shifts, "run")
        .select("content", F.transform("shifts", lambda shift: shift + F.col("start")).alias("starts"))
        .groupBy("content").agg(F.flatten(F.collect_list("starts")).alias("starts"))
    )
    found = sharing.join(covered, "content", "left").select("row", "starts")
    untouched = others.select("row", F.lit(None).cast("array<int>").alias("starts"))
    kind = keyed.schema["row"].dataType.simpleString()
    return found.union(untouched).mapInArrow(
        _cut(width), f"row {kind}, n_words long, n_removed long, kept_text string"
    )
