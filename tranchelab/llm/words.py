"""Words of many documents at once, as NumPy arrays over the Arrow text buffer.

A word is a run of bytes other than space and the controls 9 to 13, which in
UTF-8 is the same as a run of characters other than those six.  Splitting and
hashing work on whole batches, so a task's cost per word is a few
nanoseconds and no Python object is made per word.

Hashes are 64-bit polynomial hashes with a final mix.  They depend only on
the bytes (not on the process), so equal words hash equally on all executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes handled at a time; bounds the temporary arrays (about 40 bytes each).
CHUNK_BYTES = 500_000

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_WORD = np.ones(256, np.int8)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = 0
# 0: space, 1: letter, digit or part of a non-ASCII character, 2: other sign.
_KIND = _IS_WORD * np.int8(2)
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value (a bijection)."""
    x = np.asarray(x).astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257))
_LOWER_VALUES = _BYTE_VALUES[_LOWER]


def byte_values(data: np.ndarray) -> np.ndarray:
    """What ``range_hashes`` adds up for each byte."""
    return _BYTE_VALUES[data]


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = max(n, CHUNK_BYTES + 1)
        table = np.full(size, base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if n <= 2 * CHUNK_BYTES:
            _powers[base] = table
    return table[:n]


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for every pair, from one running sum."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table(_BASE, len(values)), out=total[1:])
    part = total[end] - total[start]
    return mix(part * _power_table(_BASE_INVERSE, len(values) + 1)[start])


@dataclass
class Words:
    """Words of consecutive rows: byte range, row index and hash of each."""

    data: np.ndarray
    n_rows: int
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray

    def first(self) -> np.ndarray:
        """Index of each row's first word, with the total at the end."""
        return np.searchsorted(self.row, np.arange(self.n_rows + 1))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words inside one row."""
        n = len(self.hash) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.row[:n] == self.row[size - 1:])
        return at, range_hashes(self.hash, at, at + size)


def _split(data: np.ndarray, bounds: np.ndarray, kind: np.ndarray, values: np.ndarray) -> Words:
    """Runs of one kind of byte inside one row; bytes of kind 0 separate."""
    begins, ends = kind > 0, np.zeros(len(data) + 1, bool)
    ends[1:] = begins
    same = kind[1:] == kind[:-1]
    begins[1:] &= ~same
    ends[1:-1] &= ~same
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    begins[inner] = kind[inner] > 0
    ends[inner] = kind[inner - 1] > 0
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    row = np.searchsorted(bounds, start, side="right") - 1
    return Words(data, len(bounds) - 1, start, end, row, range_hashes(values[data], start, end))


def split_words(data: np.ndarray, bounds: np.ndarray, lower: bool = False) -> Words:
    """Words of the rows data[bounds[i]:bounds[i + 1]], hashed with A-Z as a-z if ``lower``."""
    return _split(data, bounds, _IS_WORD[data], _LOWER_VALUES if lower else _BYTE_VALUES)


def split_tokens(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Like ``split_words`` in lower case, but letters and digits part from other signs."""
    return _split(data, bounds, _KIND[data], _LOWER_VALUES)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that results made per batch stay small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into (first row, end row, bytes, row bounds).

    A chunk holds about ``limit`` bytes, or one longer text whole.  Null
    texts are empty.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, stop, data[bounds[row]:bounds[stop]], bounds[row:stop + 1] - bounds[row]
        row = stop
