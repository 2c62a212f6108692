"""Vectorised word splitting and hashing of Arrow text columns.

Separators are ASCII bytes, so UTF-8 texts are split on their bytes without
decoding. Hashes are 64-bit and depend on the words alone, never on where a
word stands, so equal word sequences hash alike in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLANKS = b"\x20\x09\x0a\x0b\x0c\x0d"
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]


@dataclass
class WordChunk:
    """Words of some consecutive rows: hash and byte span of each word, and where rows begin."""

    first_row: int
    data: np.ndarray
    values: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def rows(self) -> Iterator[tuple[int, int, int]]:
        """(row, first word, end word) of each row."""
        for k in range(len(self.bounds) - 1):
            yield self.first_row + k, int(self.bounds[k]), int(self.bounds[k + 1])

    def openings(self, n_bytes: int) -> np.ndarray:
        """Hash of the first bytes of each word."""
        return _span_hashes(self.values, self.starts, np.minimum(self.starts + n_bytes, self.ends))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values (the splitmix finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept for the next call."""
    table = _powers.get(int(base))
    if table is None or len(table) < n:
        table = np.full(max(n, CHUNK_BYTES + 2), base, np.uint64)
        table[0] = 1
        _powers[int(base)] = table = np.multiply.accumulate(table)
    return table[:n]


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Position-free hash of values[start:end] for each span, from one prefix sum."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table(_BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(values) + 1)[starts])


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive word hashes (none if there are fewer)."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    starts = np.arange(len(words) - n + 1)
    return _span_hashes(words, starts, starts + n)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a string column; null rows are empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8), offsets


def word_chunks(column: pa.Array, fold_case: bool = False) -> Iterator[WordChunk]:
    """Split whole texts into words, a megabyte of text at a time.

    ``fold_case`` hashes A-Z like a-z. A text longer than that is one chunk of its own, so memory follows the
    longest text and not the number of rows.
    """
    data, offsets = text_buffers(column)
    in_word = np.ones(256, bool)
    in_word[list(BLANKS)] = False
    values = _FOLDED_VALUES if fold_case else _BYTE_VALUES
    row, n_rows = 0, len(column)
    while row < n_rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        end = min(end, n_rows)
        part, edges = data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        word = in_word[part]
        inner = edges[edges < len(part)]
        opens = word.copy()
        opens[1:] &= ~word[:-1]
        opens[inner] = word[inner]
        closes = word.copy()
        closes[:-1] &= ~word[1:]
        closes[inner[inner > 0] - 1] = word[inner[inner > 0] - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        mapped = values.take(part, mode="clip")
        hashes = _span_hashes(mapped, starts, ends)
        yield WordChunk(row, part, mapped, starts, ends, hashes, np.searchsorted(starts, edges))
        row = end


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for steps that make much more of a row than it holds."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def word_hashes(text: str) -> np.ndarray:
    """Hashes of the words of one short text, with A-Z read as a-z."""
    return np.concatenate([chunk.hashes for chunk in word_chunks(pa.array([text]), fold_case=True)])
