"""Byte-pair encoding and decoding of whole texts in batched merge rounds.

The symbols of many words lie in one flat array. A round looks up every adjacent
pair by binary search in the sorted pair keys, finds the lowest rank within each
word and merges all its occurrences; words without a known pair are finished.

Rows: a null text encodes like an empty one, to no tokens; special tokens inside
a text get their ids; other columns are kept, except that ``tokens`` and
``decoded`` are replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from alertcast.llm.bpe_files import Vocabulary, byte_letters, read_vocabulary
from alertcast.session import ship_package

CACHED_WORDS = 500_000
ROWS_AT_ONCE = 500

_NO_RANK = np.iinfo(np.int32).max


class Codec:
    """Encoder and decoder over one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        ids, suffix = vocabulary.ids, vocabulary.suffix
        self.inner = np.zeros(0x200, np.int64)
        self.last = np.zeros(0x200, np.int64)
        for letter in byte_letters().values():
            self.inner[ord(letter)], self.last[ord(letter)] = ids[letter], ids[letter + suffix]
        pairs = np.array([(ids[a] << 32) | ids[b] for a, b in vocabulary.merges], np.int64)
        order = np.argsort(pairs)
        self.keys, self.ranks = pairs[order], order.astype(np.int32)
        self.results = np.array([ids[a + b] for a, b in vocabulary.merges], np.int64)
        tokens = {i: token for token, i in (ids | vocabulary.special).items()}
        self.tokens = [tokens.get(i, "") for i in range(max(tokens) + 1)]
        self.cache: dict[str, bytes] = {}

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of each word as far as ranks go; both arrays stay in word order."""
        done = []
        while len(symbols):
            keys = (symbols[:-1] << 32) | symbols[1:]
            place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = (self.keys[place] == keys) & (word[:-1] == word[1:])
            rank = np.append(np.where(known, self.ranks[place], _NO_RANK), _NO_RANK)
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.minimum.reduceat(rank, first)
            lengths = np.diff(np.r_[first, len(word)])
            merged = (rank == np.repeat(lowest, lengths)) & (rank != _NO_RANK)
            # In a run such as "aaa" of one pair with itself, only every other pair can merge.
            at = np.flatnonzero(merged)
            run = np.maximum.accumulate(np.where(np.r_[True, np.diff(at) != 1], np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            symbols[at] = self.results[rank[at]]
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            open_word = np.repeat(lowest != _NO_RANK, lengths)
            done.append((symbols[~open_word], word[~open_word]))
            symbols, word = symbols[stays & open_word], word[stays & open_word]
        if not done:
            return symbols, word
        symbols, word = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _learn(self, parts: list[str]) -> None:
        """Encode stretches without blanks and remember their ids."""
        pieces, owner, special = [], [], []
        for k, part in enumerate(parts):
            for piece in self.vocabulary.pieces(part):
                special.append(piece if isinstance(piece, int) else -1)
                pieces.append("!" if isinstance(piece, int) else piece)
                owner.append(k)
        letters = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        symbols = self.inner[letters]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[letters[ends]]
        symbols, word = self.merge(symbols, np.repeat(np.arange(len(pieces)), lengths))
        special, owner = np.array(special, np.int64), np.array(owner, np.int64)
        if len(symbols):
            symbols = np.where(special[word] >= 0, special[word], symbols)
        packed = symbols.astype("<u4").tobytes()
        bounds = (np.searchsorted(owner[word] if len(word) else owner, np.arange(len(parts) + 1)) * 4).tolist()
        self.cache.update((part, packed[bounds[k] : bounds[k + 1]]) for k, part in enumerate(parts))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        new = {part for parts in split for part in parts} - self.cache.keys()
        self._learn(sorted(new))
        return [b"".join(map(self.cache.__getitem__, parts)) for parts in split]

    def decode(self, packed: bytes) -> str:
        """The text of the tokens; the vocabulary has no decoder, so tokens stand as they are, one blank apart."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@lru_cache(maxsize=2)
def _codec(vocabulary: str) -> Codec:
    """One codec for each vocabulary and worker process."""
    return Codec(Vocabulary.parse(vocabulary))


def _with_columns(batch: pa.RecordBatch, made: dict[str, pa.Array]) -> pa.RecordBatch:
    kept = [k for k, column in enumerate(batch.schema.names) if column not in made]
    return pa.RecordBatch.from_arrays(
        [*(batch.column(k) for k in kept), *made.values()], [*(batch.schema.names[k] for k in kept), *made]
    )


def _encoded(codec: Codec, texts: pa.Array) -> pa.Array:
    return pa.array(codec.encode(texts.fill_null("").to_pylist()), pa.binary())


def _decoded(codec: Codec, tokens: pa.Array) -> pa.Array:
    return pa.array([codec.decode(ids or b"") for ids in tokens.to_pylist()], pa.string())


class BytePairTokenizer:
    """Encodes and decodes columns of a DataFrame with one tokenizer file."""

    def __init__(self, spark, path: str):
        ship_package(spark)
        self.shared = spark.sparkContext.broadcast(read_vocabulary(path))

    def _mapped(self, df: DataFrame, source: str, kinds: dict[str, str], make: Callable) -> DataFrame:
        shared = self.shared

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            codec = _codec(shared.value)
            for whole in batches:
                for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                    batch = whole.slice(at, ROWS_AT_ONCE)
                    yield _with_columns(batch, make(codec, batch.column(batch.schema.names.index(source))))

        rest = df.drop(*kinds)
        fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema.fields]
        fields += [f"{name} {kind}" for name, kind in kinds.items()]
        return df.select(*(f"`{name}`" for name in rest.columns)).mapInArrow(run, ", ".join(fields))

    def encode(self, df: DataFrame, text: str = "text") -> DataFrame:
        """Add ``tokens``: packed little-endian unsigned 32-bit ids of the whole text."""
        return self._mapped(df, text, {"tokens": "binary"}, lambda codec, column: {"tokens": _encoded(codec, column)})

    def decode(self, df: DataFrame, tokens: str = "tokens") -> DataFrame:
        """Add ``decoded``: the text of packed ids."""
        return self._mapped(df, tokens, {"decoded": "string"}, lambda codec, column: {"decoded": _decoded(codec, column)})

    def encode_and_decode(self, df: DataFrame, text: str = "text") -> DataFrame:
        """Add ``tokens`` and ``decoded``, the text they decode to, in one pass with one worker a task."""

        def make(codec: Codec, column: pa.Array) -> dict[str, pa.Array]:
            tokens = _encoded(codec, column)
            return {"tokens": tokens, "decoded": _decoded(codec, tokens)}

        return self._mapped(df, text, {"tokens": "binary", "decoded": "string"}, make)
