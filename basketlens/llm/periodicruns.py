"""Find runs, stretches in which a text repeats the same words over and over, and reduce each to one repetition.

A run with period q holds a stretch of at least q words that all equal the word q further on. Any stretch of twice a
block's size holds a whole aligned block, so at every dyadic scale the words are cut into blocks and each block is looked
for in the window that follows it. One convolution gives the sum of squared differences between the block and every
place of its window, in whole numbers, and the places where it is zero are the block's occurrences. Each distance found
so is a seed, which is extended in both directions as far as the words agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.tables import in_text
from basketlens.llm.wordarrays import blocks, mix

Batches = Iterator[pa.RecordBatch]

# Primes k * 2**m + 1 below 2**32 with a primitive root of each; their product exceeds every sum of squares.
FIELDS = ((2013265921, 31), (469762049, 3), (3221225473, 5))

CELLS = 1 << 19  # numbers transformed at once


@lru_cache(maxsize=64)
def _roots(prime: int, root: int, half: int, inverse: bool) -> np.ndarray:
    """The first `half` powers of a root of unity of order 2 * half."""
    step = pow(root, (prime - 1) // (2 * half), prime)
    step = pow(step, -1, prime) if inverse else step
    powers = np.ones(1, dtype=np.uint64)
    while len(powers) < half:
        powers = np.append(powers, powers * np.uint64(pow(step, len(powers), prime)) % np.uint64(prime))
    return powers


def _transform(rows: np.ndarray, prime: int, root: int) -> np.ndarray:
    """The number-theoretic transform of each row, in bit-reversed order."""
    n, p, half = rows.shape[1], np.uint64(prime), rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack(((a + b) % p, (a + (p - b)) % p * _roots(prime, root, half, False) % p), axis=2)
        half //= 2
    return rows.reshape(-1, n)


def _restore(rows: np.ndarray, prime: int, root: int) -> np.ndarray:
    """The rows that `_transform` turns into these."""
    n, p, half = rows.shape[1], np.uint64(prime), 1
    while half < n:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1] * _roots(prime, root, half, True) % p
        rows = np.stack(((a + b) % p, (a + (p - b)) % p), axis=2)
        half *= 2
    return rows.reshape(-1, n) * np.uint64(pow(n, -1, prime)) % p


def occurrences(block: np.ndarray, window: np.ndarray) -> np.ndarray:
    """Where each row's block stands in the same row's window: True at every place without a mismatch.

    The sums of squares are taken modulo one prime after the other until the primes' product exceeds any possible sum;
    only a sum of zero is zero modulo all of them.
    """
    size, places = block.shape[1], window.shape[1] - block.shape[1] + 1
    n = 1 << (window.shape[1] - 1).bit_length()
    bound, covered = size * int(max(block.max(), window.max())) ** 2, 1
    found, rows = np.ones((len(block), places), dtype=bool), np.arange(len(block))
    for prime, root in FIELDS:
        p = np.uint64(prime)
        x, y = (np.zeros((len(rows), n), dtype=np.uint64) for _ in range(2))
        x[:, 0], x[:, n - size + 1 :] = block[rows, 0], block[rows, :0:-1]
        y[:, : window.shape[1]] = window[rows]
        products = _restore(_transform(x, prime, root) * _transform(y, prime, root) % p, prime, root)[:, :places]
        squares = np.zeros((len(rows), window.shape[1] + 1), dtype=np.uint64)
        np.cumsum((y * y % p)[:, : window.shape[1]], axis=1, out=squares[:, 1:])
        own = (x * x % p).sum(axis=1)[:, None]
        total = own + squares[:, size:] - squares[:, :places] + np.uint64(2) * (p - products)
        found[rows] &= total % p == 0
        covered *= prime
        rows = np.flatnonzero(found.any(axis=1))
        if covered > bound or not len(rows):
            break
    return found


def _agreement(ids: np.ndarray, a: np.ndarray, b: np.ndarray, room: np.ndarray) -> np.ndarray:
    """For how many words, up to `room`, the sequence from each position a on equals that from b on.

    Halving steps compare polynomial hashes. Equal words always have equal ones, so no answer is too small.
    """
    base = 0x9E3779B97F4A7C15
    powers = np.cumprod(np.append(np.uint64(1), np.full(len(ids), base, dtype=np.uint64)))
    sums = np.append(np.uint64(0), np.cumsum(mix(ids.astype(np.uint64) + np.uint64(1)) * powers[:-1]))
    reach, step = np.zeros(len(a), dtype=np.int64), 1 << int(room.max(initial=0)).bit_length()
    while step:
        longer = reach + step
        fits = np.flatnonzero(longer <= room)
        x, y, n = a[fits], b[fits], longer[fits]
        same = (sums[x + n] - sums[x]) * powers[y - x] == sums[y + n] - sums[y]
        reach[fits[same]] = n[same]
        step //= 2
    return reach


def _seeds(ids: np.ndarray, stop: np.ndarray, again: np.ndarray, covered: np.ndarray, size: int, low: int, high: int) -> np.ndarray:
    """Pairs (position, distance) of aligned blocks that stand again `low` to `high` - 1 words further on in their text.

    Skipped are blocks with a pair of words that doesn't come again so soon, and places in a run known to cover both.
    """
    at = np.arange(0, len(ids) - size + 1, size)
    soon = (again < high)[: len(at) * size].reshape(-1, size)[:, : size - 1].all(axis=1)
    at = at[soon]
    at = at[(at + low + size <= stop[at]) & (covered[at] < np.minimum(at + high - 1 + size, stop[at]))]
    width, pairs = high - low + size - 1, [np.zeros((0, 2), dtype=np.int64)]
    for some in np.array_split(at, min(len(at) * 4 * size // CELLS + 1, len(at))) if len(at) else ():
        place = some[:, None] + np.arange(low, low + width)
        window = np.where(place < stop[some][:, None], ids[np.minimum(place, len(ids) - 1)], ids.max() + 1)
        row, distance = np.nonzero(occurrences(ids[some[:, None] + np.arange(size)], window))
        position, distance = some[row], distance + low
        new = covered[position] < position + distance + size
        pairs.append(np.stack((position[new], distance[new]), axis=1))
    position, distance = np.concatenate(pairs).T
    order = np.argsort(distance, kind="stable")
    position, distance = position[order], distance[order]
    # Of neighbouring blocks that come again at the same distance the first one is seed enough.
    chained = (np.diff(position) == size) & (np.diff(distance) == 0)
    return np.stack((position, distance), axis=1)[~np.append(False, chained)[: len(position)]]


def runs_of(ids: np.ndarray, text: np.ndarray, shortest: int = 12) -> np.ndarray:
    """The runs of several texts as rows (start, end, period), sorted; `text` numbers the text of each word.

    A run has at least `shortest` words and two whole periods, its period is the smallest, and no word beside it keeps it.
    """
    runs = np.zeros((0, 3), dtype=np.int64)
    if len(ids) < shortest:
        return runs
    ids = ids.astype(np.int64)
    first = np.searchsorted(text, text)
    stop = np.searchsorted(text, text, side="right")
    pair = ids[:-1] * (ids.max() + 1) + ids[1:]
    order = np.argsort(pair, kind="stable")
    again = np.full(len(ids), len(ids) + 1)
    follows = (pair[order[1:]] == pair[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    again[order[:-1][follows]] = np.diff(order)[follows]
    low, high = 1, 8
    while low * 2 <= (stop - first).max():
        size = max(low // 2, 3)
        covered = np.zeros(len(ids), dtype=np.int64)
        known = runs[runs[:, 2] <= size]
        np.maximum.at(covered, known[:, 0], known[:, 1])
        seeds = _seeds(ids, stop, again, np.maximum.accumulate(covered), size, low, high)
        if len(seeds):
            at, distance = seeds.T
            right = _agreement(ids, at, at + distance, stop[at] - at - distance)
            back, last = ids[::-1], len(ids)
            left = _agreement(back, last - at - distance, last - at, at - first[at])
            found = np.stack((at - left, at + right + distance, distance, at), axis=1)
            found = found[(right + left >= distance) & (right + left + distance >= shortest)]
            found = found[np.unique(found[:, :3], axis=0, return_index=True)[1]]
            runs = np.concatenate((runs, [run for row in found.tolist() for run in _confirmed(ids, *row, shortest)] or runs[:0]))
        low, high = high, high * 2
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _confirmed(ids: np.ndarray, start: int, end: int, period: int, seed: int, shortest: int) -> list[tuple[int, int, int]]:
    """The run around a seed, compared word by word."""
    differ = np.flatnonzero(ids[start : end - period] != ids[start + period : end]) + start
    if len(differ):
        after = np.searchsorted(differ, seed)
        start = int(differ[after - 1]) + 1 if after else start
        end = int(differ[after]) + period if after < len(differ) else end
    return [(start, end, period)] if end - start >= max(shortest, 2 * period) else []


def _collapse(shortest: int):
    def run(batches: Batches) -> Batches:
        for batch in blocks(batches):
            words = [text.split() for text in pa.array(batch.column("text")).cast(pa.binary()).to_pylist()]
            count = np.array([len(w) for w in words])
            first = np.append(0, np.cumsum(count))
            flat = np.empty(first[-1], dtype=object)
            flat[:] = [word for text in words for word in text]
            runs = runs_of(pd.factorize(flat)[0], np.repeat(np.arange(len(words)), count), shortest)
            start, end, period = runs.T
            change = np.zeros(len(flat) + 1, dtype=np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, end, -1)
            kept = np.cumsum(change)[:-1] == 0
            collapsed = [b" ".join(compress(text, kept[at : at + len(text)].tolist())) for text, at in zip(words, first.tolist())]
            owner = np.searchsorted(first, start, side="right") - 1
            offsets = np.searchsorted(owner, np.arange(len(words) + 1)).astype(np.int32)
            found = pa.StructArray.from_arrays([pa.array(x) for x in (start - first[owner], end - start, period)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("carried"), pa.ListArray.from_arrays(pa.array(offsets), found), pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["carried", "runs", "collapsed"])
    return run


def collapse_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """Add the `runs` of each text, and the text `collapsed` to the words that no run repeats, joined by one space.

    A run is a stretch of at least `shortest` words and two periods in which words one period apart are equal; the period
    is the smallest, and no word beside the run keeps it. `runs` holds `start` (a word's number, from 0), `length` and
    `period` of each, by start and period. Of every run the first period stays. Runs lie within one text; NULL, empty and blank
    texts have none and collapse to an empty string. Rows that repeat others get equal results. Other columns stay as they
    are; those named `runs` or `collapsed` are replaced. A task holds one text, or about two megabytes of shorter ones.
    """
    carried = [c for c in docs.columns if c not in ("runs", "collapsed")]
    texts = docs.select(F.struct(*carried).alias("carried"), in_text().alias("text"))
    kind = texts.schema["carried"].dataType.simpleString()
    found = texts.mapInArrow(_collapse(shortest), f"carried {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return found.select("carried.*", "runs", "collapsed")
