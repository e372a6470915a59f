"""Find passages of a benchmark in a corpus by SimHash fingerprints of item-sized windows.

An item is fingerprinted over its first, middle and last words, each time a quarter of the largest power of two that fits
in it, but at least eight words where it has them. Changed words that stand together and leave an item similar enough thus
leave one of these windows intact. Every run of as many words in a text gets a fingerprint too. Fingerprints that differ in at most seven of 64 bits
differ in at most one bit of one of four blocks of 16 bits, so looking up each block among the items' blocks and their
one-bit neighbours finds all of them. For each find, the n-grams of the item and of as long a stretch of the text are
compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from basketlens.llm.tables import in_text
from basketlens.llm.wordarrays import Words, blocks, find_words, mix, window_hashes

Batches = Iterator[pa.RecordBatch]

SIZE = 5  # words in an n-gram
BLOCKS, BLOCK_BITS = 4, 16
RADIUS = 2 * BLOCKS - 1
MOST_ITEMS = 20_000  # items searched for at once; a larger benchmark takes several passes


def plain_words(text: Column) -> Column:
    """A text in lower case with everything but letters and digits made a space."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")


def fingerprints(hashes: np.ndarray, sizes: list[int]) -> dict[int, np.ndarray]:
    """For each power of two in `sizes`, which bits most of that many words from each position on have set.

    `digits` holds the binary digits of 64 counts side by side: bit i of digits[k] is digit k of how many words of a
    window have bit i set. Adding the counts of two neighbouring windows gives those of one twice as long.
    """
    digits, size, found = [mix(hashes)], 1, {}
    while size < max(sizes, default=0) and 2 * size <= len(hashes):
        carry, double = np.uint64(0), []
        for digit in digits:
            a, b = digit[:-size], digit[size:]
            differ = a ^ b
            double.append(differ ^ carry)
            carry = (a & b) | (differ & carry)
        digits, size = [*double, carry], 2 * size
        if size in sizes:
            found[size] = digits[-1] | (digits[-2] & np.bitwise_or.reduce(digits[:-2])) if size > 2 else digits[-1]
    return found


def _block(prints: np.ndarray, b: int) -> np.ndarray:
    return (prints >> np.uint64(b * BLOCK_BITS)).astype(np.uint16)


@dataclass
class Target:
    """The fingerprints of one window size, and how far their windows start into their items."""

    size: int
    item: np.ndarray
    skip: np.ndarray
    print: np.ndarray
    lookup: list[tuple[np.ndarray, np.ndarray]]  # per block: fingerprints ordered by its value or a neighbour, and where a value starts


class Benchmark:
    """The items of a benchmark, ready to be searched for."""

    def __init__(self, rows: list[Row]):
        words = find_words(pa.array([r.text for r in rows], pa.string()))
        self.ids = [r.id for r in rows]
        self.length = np.diff(words.first)
        self.known = np.unique(words.hash)
        at = np.flatnonzero(words.within(SIZE))
        item, gram = words.text[at], window_hashes(words.hash, SIZE)[at] if len(at) else np.zeros(0, np.uint64)
        pairs = np.unique(np.rec.fromarrays([item, gram], names="item,gram"))
        _, inverse, found = np.unique(pairs["gram"], return_inverse=True, return_counts=True)
        # An n-gram that many items share says little about any of them.
        weight = 1.0 / found[inverse]
        first = np.searchsorted(pairs["item"], np.arange(len(rows) + 1))
        self.grams = [dict(zip(pairs["gram"][a:b].tolist(), weight[a:b].tolist())) for a, b in zip(first[:-1], first[1:])]
        power = np.where(self.length >= SIZE, 1 << np.floor(np.log2(np.maximum(self.length, 1))).astype(int), 0)
        window = np.maximum(power // 4, np.minimum(power, 8))
        self.targets = []
        changes = np.append(0, 1 << np.arange(BLOCK_BITS)).astype(np.uint16)
        for size, prints in fingerprints(words.hash, np.unique(window[window > 0]).tolist()).items():
            items = np.flatnonzero(window == size)
            spare = self.length[items] - size
            item, skip = np.tile(items, 3), np.concatenate([np.zeros(len(items), int), spare // 2, spare])
            prints, lookup = prints[words.first[item] + skip], []
            for b in range(BLOCKS):
                values = (_block(prints, b)[:, None] ^ changes).ravel()
                order = np.argsort(values, kind="stable")
                first = np.searchsorted(values[order], np.arange((1 << BLOCK_BITS) + 1))
                lookup.append(((order // len(changes)).astype(np.int32), first.astype(np.int32)))
            self.targets.append(Target(size, item, skip, prints, lookup))

    def similarity(self, item: int, grams: np.ndarray) -> float:
        """Weighted Jaccard similarity of an item and a stretch of text; n-grams of the text alone weigh 1."""
        own = self.grams[item]
        text = set(grams.tolist())
        shared = sum(own[g] for g in text if g in own)
        return shared / (sum(own.values()) + sum(g not in own for g in text))

    def search(self, words: Words, least: float) -> dict[tuple[int, int], tuple[float, int]]:
        """Per (text, item) found, the highest similarity and the word it starts at."""
        best: dict[tuple[int, int], tuple[float, int]] = {}
        if not self.targets:
            return best
        n = len(words.hash)
        at = np.minimum(np.searchsorted(self.known, words.hash), len(self.known) - 1)
        familiar = np.append(0, np.cumsum(self.known[at] == words.hash))
        grams, prints = window_hashes(words.hash, SIZE), fingerprints(words.hash, [t.size for t in self.targets])
        for target in self.targets:
            size = target.size
            # Where half of the words occur nowhere in the benchmark, the window is none of an item's.
            start = np.flatnonzero(words.within(size))
            start = start[(familiar[start + size] - familiar[start]) * 2 > size]
            if not len(start):
                continue
            seen, near = prints[size][start], []
            for b, (order, first) in enumerate(target.lookup):
                value = _block(seen, b).astype(int)
                hit = np.flatnonzero(first[value + 1] > first[value])
                begin = first[value[hit]]
                found = first[value[hit] + 1] - begin
                window = np.repeat(hit, found)
                entry = order[np.arange(len(window)) + np.repeat(begin - (np.cumsum(found) - found), found)]
                close = np.bitwise_count(seen[window] ^ target.print[entry]) <= RADIUS
                near.append(np.stack([start[window[close]] - target.skip[entry[close]], target.item[entry[close]], words.text[start[window[close]]]]))
            for begin, item, text in np.unique(np.concatenate(near, axis=1), axis=1).T.tolist():
                a = max(begin, int(words.first[text]))
                b = min(begin + int(self.length[item]), int(words.first[text + 1]), n)
                if b - a >= SIZE and (s := self.similarity(item, grams[a : b - SIZE + 1])) >= least:
                    best[text, item] = max(best.get((text, item), (0.0, 0)), (s, int(words.first[text]) - a), key=lambda x: x)
        return {k: (s, -offset) for k, (s, offset) in best.items()}


def _search(benchmark: Benchmark, least: float, item_type: pa.DataType) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in blocks(batches, size=500_000):
            found = benchmark.search(find_words(batch.column("text")), least)
            keys = sorted(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("carried").take(pa.array([k[0] for k in keys], pa.int64())), pa.array([benchmark.ids[k[1]] for k in keys], item_type),
                 pa.array([found[k][1] for k in keys], pa.int64()), pa.array([int(benchmark.length[k[1]]) for k in keys], pa.int64()),
                 pa.array([found[k][0] for k in keys], pa.float64())], ["carried", "item_id", "first_word", "n_words", "similarity"])
    return run


def _keep_clean(benchmark: Benchmark, least: float) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in blocks(batches, size=500_000):
            clean = np.ones(batch.num_rows, dtype=bool)
            clean[[text for text, _ in benchmark.search(find_words(batch.column("text")), least)]] = False
            yield batch.select(["carried"]).filter(pa.array(clean))
    return run


def _parts(benchmark: DataFrame) -> Iterator[Benchmark]:
    """The benchmark's distinct items in parts of about half of `MOST_ITEMS`, split by hash."""
    items = benchmark.select(F.col("item_id").alias("id"), plain_words(in_text()).alias("text")).distinct()
    parts = -(-items.count() // (MOST_ITEMS // 2)) or 1
    for part in range(parts):
        yield Benchmark(items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect())


def drop_leaking(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The rows of `docs`, unchanged, that hold no item of the benchmark as `find_leaks` finds them."""
    for part in _parts(benchmark):
        texts = docs.select(F.struct(*docs.columns).alias("carried"), plain_words(in_text()).alias("text"))
        docs = texts.mapInArrow(_keep_clean(part, similarity), texts.select("carried").schema).select("carried.*")
    return docs


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Every benchmark item that a document holds a copy or near copy of.

    Returns the columns of `docs` except `text`, with `item_id`, the word where the passage starts, the item's length
    in words and the weighted similarity of their word 5-grams added (or replaced); one row per document and item,
    none for clean documents. Case and punctuation don't count. Items of fewer than five words, NULL ones included,
    are too short to tell from chance and are not searched for; a benchmark without others finds nothing.
    NULL texts hold nothing; repeated rows are searched alike. The benchmark is taken to the workers in parts of at most
    `MOST_ITEMS` items, each part one pass.
    """
    made = ["item_id", "first_word", "n_words", "similarity"]
    carried = F.struct(*(c for c in docs.columns if c not in ("text", *made))).alias("carried")
    texts = docs.select(carried, plain_words(in_text()).alias("text"))
    kind, id_type = texts.schema["carried"].dataType.simpleString(), benchmark.schema["item_id"].dataType
    item_type = pa.string() if id_type.typeName() == "string" else pa.int64()
    out = None
    for part in _parts(benchmark):
        found = texts.mapInArrow(_search(part, similarity, item_type),
                                 f"carried {kind}, item_id {id_type.simpleString()}, first_word long, n_words long, similarity double")
        out = found if out is None else out.unionByName(found)
    return out.select("carried.*", *made)
