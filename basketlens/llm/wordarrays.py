"""Whole columns of text as numpy arrays: word boundaries and 64-bit word and window hashes, without a Python loop.

Words are runs of bytes other than space, tab, newline, vertical tab, form feed and carriage return. Those
separators are ASCII, so boundaries found on UTF-8 bytes never fall inside a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[9, 10, 11, 12, 13, 32]] = True

# Text handled at once; arrays of eight bytes per character stay below some tens of megabytes.
BLOCK_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240131).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, 1 << 16)
        _powers[:] = [
            np.cumprod(np.append(np.ones(1, dtype=np.uint64), np.full(size - 1, b, dtype=np.uint64)), dtype=np.uint64)
            for b in (_BASE, _INVERSE)
        ]
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _sums(values: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power_tables(len(values) + 1)[0][: len(values)], out=total[1:])
    return total


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each byte range data[start:end]; equal bytes give equal hashes wherever they stand."""
    total = _sums(_BYTE_VALUES[data])
    return mix((total[end] - total[start]) * _power_tables(len(data) + 1)[1][start])


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every `size` consecutive values; one fewer than `size` results than values."""
    if len(values) < size:
        return np.zeros(0, dtype=np.uint64)
    total = _sums(values)
    return mix((total[size:] - total[:-size]) * _power_tables(len(values) + 1)[1][: len(values) - size + 1])


@dataclass
class Words:
    """The words of several texts: those of text i are first[i]:first[i + 1] of `start`, `end`, `text` and `hash`."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    def within(self, size: int) -> np.ndarray:
        """Whether `size` words from each position on belong to one text; as long as `window_hashes`."""
        n = len(self.text)
        return self.text[: n - size + 1] == self.text[size - 1 :] if n >= size else np.zeros(0, dtype=bool)


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows in them; nulls count as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, dtype=np.uint8)
    return data, offsets - offsets[0]


def find_words(column: pa.Array) -> Words:
    """Locate and hash the words of every text in a column."""
    data, offsets = string_bytes(column)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~SEPARATOR[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    start = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    end = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    text = np.searchsorted(offsets, start, side="right") - 1
    return Words(data, start, end, text, np.searchsorted(start, offsets), hash_ranges(data, start, end))


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about `size` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, stop - at)
            at = stop
