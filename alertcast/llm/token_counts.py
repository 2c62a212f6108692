"""Token counts by byte-pair merging, without token ids.

Each word is a linked list of symbols and a heap of its adjacent pairs. The
lowest-rank pair is popped and merged until none is left; the count is the
number of initial symbols minus the number of merges.

Rows: a null text counts like an empty one, zero tokens; special tokens inside a
text count as one token each; repeated rows get equal counts; further columns
are ignored.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from alertcast.llm.bpe_files import Vocabulary, read_vocabulary
from alertcast.session import ship_package

CACHED_PARTS = 1_000_000

# A blank run and what follows it. Splits never cross from a word into the blanks after it.
_PARTS = re.compile(r"\s*\S+|\s+")
# Blank to Python, but not to the splitting rules of tokenizer files.
_SEPARATORS = re.compile("[\x1c-\x1f]")


class TokenCounter:
    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.ranks = {pair: rank for rank, pair in enumerate(vocabulary.merges)}
        self.cache: dict[str, int] = {}

    def piece_tokens(self, piece: str) -> int:
        """Initial symbols minus merges of one piece in byte letters."""
        ranks = self.ranks
        symbols = list(piece)
        symbols[-1] += self.vocabulary.suffix
        n = len(symbols)
        heap = [(ranks[pair], k, pair) for k, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapq.heapify(heap)
        following, before = list(range(1, n + 1)), list(range(-1, n - 1))
        merges = 0
        while heap:
            _, left, pair = heapq.heappop(heap)
            right = following[left]
            if right >= n or symbols[left] != pair[0] or symbols[right] != pair[1]:
                continue
            merges += 1
            symbols[left], symbols[right] = pair[0] + pair[1], None
            after = following[left] = following[right]
            if after < n:
                before[after] = left
                new = (symbols[left], symbols[after])
                if new in ranks:
                    heapq.heappush(heap, (ranks[new], left, new))
            if before[left] >= 0:
                new = (symbols[before[left]], symbols[left])
                if new in ranks:
                    heapq.heappush(heap, (ranks[new], before[left], new))
        return n - merges

    def part_tokens(self, part: str) -> int:
        return sum(1 if isinstance(piece, int) else self.piece_tokens(piece) for piece in self.vocabulary.pieces(part))

    def count(self, text: str) -> int:
        if _SEPARATORS.search(text):
            return self.part_tokens(text)
        cache, total = self.cache, 0
        for part in _PARTS.findall(text):
            n = cache.get(part)
            if n is None:
                if len(cache) >= CACHED_PARTS:
                    cache.clear()
                n = cache[part] = self.part_tokens(part)
            total += n
        return total


@lru_cache(maxsize=2)
def _counter(vocabulary: str) -> TokenCounter:
    """One counter for each vocabulary and worker process."""
    return TokenCounter(Vocabulary.parse(vocabulary))


def token_counts(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every whole text under the tokenizer file at ``path``."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(read_vocabulary(path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in batches:
            texts = (value.as_py() or "" for value in batch.column(1))
            sizes = [(len(text.encode()), counter.count(text)) for text in texts]
            n_bytes, n_tokens = zip(*sizes, strict=True) if sizes else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
