"""Vectorised 64-bit hashes of words and word sequences, for use inside Arrow tasks.

Texts arrive as Arrow batches whose bytes lie in one buffer, so NumPy handles all words of
about a megabyte of text at once. A hash of any stretch comes from two prefix sums: with odd
``P``, hash(a, b) = (C[b] − C[a]) · P^−a modulo 2^64, where C sums value · P^position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are taken together until they reach this many bytes; a longer text is taken alone.
CHUNK_BYTES = 1 << 20

_P = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**64, 256, dtype=np.uint64)
_LOWERED = np.arange(256)
_LOWERED[65:91] += 32
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Stretches:
    """Hashes of stretches of ``values``: equal sequences, wherever they stand, hash alike."""

    def __init__(self, values: np.ndarray):
        n = len(values) + 1
        if len(_powers[0]) < n:
            for i, base in enumerate((_P, pow(_P, -1, 2**64))):
                factors = np.full(2 * n, base, np.uint64)
                factors[0] = 1
                _powers[i] = np.multiply.accumulate(factors)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(values * _powers[0][:n - 1], out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * _powers[1][start]
                   + (end - start).astype(np.uint64))


def chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a text column: (first row, bytes, offsets of the rows' texts). NULL is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][:len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(ends, ends[first] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        offsets = ends[first:last + 1]
        yield first, data[offsets[0]:offsets[-1]], offsets - offsets[0]
        first = last


def byte_values(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """A random 64-bit value for every byte; with ``lower``, A-Z count as a-z."""
    return (_BYTE_VALUES[_LOWERED] if lower else _BYTE_VALUES)[data]


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = False
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words between ASCII white space: (hashes, starts, ends, first word of each text)."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64)
    space = _IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begin, end = ~space, ~space
    begin[1:] &= space[:-1] | edge[1:-1]
    end[:-1] &= space[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
    hashes = Stretches(byte_values(data, lower)).hash(starts, ends)
    return hashes, starts, ends, np.searchsorted(starts, offsets)


def as_long(x: np.ndarray) -> pa.Array:
    """Unsigned hashes as the signed longs of Spark."""
    return pa.array(np.ascontiguousarray(x).view(np.int64))
