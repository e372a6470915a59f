"""Pack tokenised documents into training sequences together with their lexical neighbours.

Whole windows of a long document become sequences of their own. What is left of each document, less than one window,
goes to a shard of an inverted index; there a seed text asks by BM25 for its nearest unused neighbours, which fill
its window one after the other. The last one is cut to fit, and its rest seeds the next window.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.tables import in_text, stored
from basketlens.llm.wordarrays import blocks, mix, window_hashes

Batches = Iterator[pa.RecordBatch]

# How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

END_MARK = "<|endoftext|>"

PIECES = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def encoder(ranks_file: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a rank file, whose next free id marks the end of a text."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_MARK: len(ranks)})


class ShardIndex:
    """A BM25 inverted index over a few texts given as token ids; postings hold each term's weight in each text."""

    def __init__(self, texts: list[np.ndarray], k1: float = 1.2, b: float = 0.75):
        self.n = len(texts)
        length = np.array([len(t) for t in texts])
        owner = np.repeat(np.arange(self.n), length)
        terms, term = np.unique(np.concatenate(texts), return_inverse=True)
        pairs, count = np.unique(term * self.n + owner, return_counts=True)
        self.text = pairs % self.n
        found = np.bincount(pairs // self.n, minlength=len(terms))
        self.first = np.append(0, np.cumsum(found))
        rarity = np.log1p((self.n - found + 0.5) / (found + 0.5))[pairs // self.n]
        damped = k1 * (1 - b + b * length / max(length.mean(), 1))[self.text]
        self.weight = rarity * count * (k1 + 1) / (count + damped)
        by_text = np.argsort(self.text, kind="stable")
        self.terms = (pairs // self.n)[by_text]
        self.terms_first = np.searchsorted(self.text[by_text], np.arange(self.n + 1))

    def scores(self, text: int) -> np.ndarray:
        """The score of every text for a query made of one text's terms."""
        terms = self.terms[self.terms_first[text] : self.terms_first[text + 1]]
        size = self.first[terms + 1] - self.first[terms]
        at = np.arange(size.sum()) + np.repeat(self.first[terms] - (np.cumsum(size) - size), size)
        return np.bincount(self.text[at], weights=self.weight[at], minlength=self.n)


def fill_windows(texts: list[np.ndarray], size: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Cut and arrange texts, each shorter than `size`, into full windows: (window, offset, text, start, length).

    What is left at the end is less than a window; it goes to windows whose sizes are powers of two.
    """
    index = ShardIndex(texts)
    length = np.array([len(t) for t in texts])
    start = np.zeros(len(texts), dtype=np.int64)
    unused = length > 0
    window, seed = 0, None
    while unused.any():
        seed = int(np.argmax(unused)) if seed is None else seed
        room, filled = min(size, int((length - start)[unused].sum())), 0
        room = 1 << (room.bit_length() - 1) if room < size else size
        scores = np.where(unused, index.scores(seed), -1.0)
        scores[seed] = np.inf
        seed = None
        while filled < room:
            text = int(np.argmax(scores))
            take = int(min(length[text] - start[text], room - filled))
            yield window, filled, text, int(start[text]), take
            filled += take
            start[text] += take
            scores[text] = -1.0
            unused[text] = start[text] < length[text]
            seed = text if unused[text] else None
        window += 1


def _encode(ranks_file: str, size: int, end_id: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        tokens = encoder(ranks_file)
        encode = lambda text: tokens.encode(text, allowed_special="all") if END_MARK in text else tokens.encode_ordinary(text)
        for batch in blocks(batches):
            total, whole, rest, near = [], [], [], []
            for text in batch.column("text").to_pylist():
                ids = np.array([*encode(text), end_id], dtype="<u4")
                cut = len(ids) - len(ids) % size
                total.append(len(ids))
                whole.append([zlib.crc32(ids[i : i + size].tobytes()) for i in range(0, cut, size)])
                rest.append(ids[cut:].tobytes())
                pairs = window_hashes(mix(ids[cut:].astype(np.uint64)), 2)
                near.append(int(pairs.min() >> np.uint64(1)) if len(pairs) else 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("carried"), pa.array(total, pa.int64()), pa.array(whole, pa.list_(pa.int64())),
                 pa.array(rest, pa.binary()), pa.array(near, pa.int64())], ["carried", "doc_tokens", "whole", "rest", "near"])
    return run


def _pack(size: int, shard: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        sequence = TaskContext.get().partitionId() << 33
        for batch in (b.slice(at, shard) for b in batches for at in range(0, b.num_rows, shard)):
            total = batch.column("doc_tokens").to_pylist()
            texts = [np.frombuffer(x, dtype="<u4") for x in batch.column("rest").to_pylist()]
            rows = []
            for text, sums in enumerate(batch.column("whole").to_pylist()):
                for i, crc in enumerate(sums):
                    rows.append((text, i * size, size, crc, total[text], sequence, 0))
                    sequence += 1
            window = -1
            for window, offset, text, start, length in fill_windows(texts, size):
                crc = zlib.crc32(texts[text][start : start + length].tobytes())
                before = total[text] - len(texts[text])
                rows.append((text, before + start, length, crc, total[text], sequence + window, offset))
            sequence += window + 1
            columns = np.array(rows, dtype=np.int64).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("carried").take(pa.array(columns[0])), *map(pa.array, columns[1:])],
                ["carried", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
    return run


def pack_sequences(docs: DataFrame, size: int = 1024, ranks_file: str | None = None, end_id: int = 0,
                   shard: int = 1024) -> DataFrame:
    """Place every token of every document in exactly one sequence of at most `size` tokens.

    A document is its text's tokens and one `end_id`; an end mark written out in a text is one token; a NULL text is an empty one, and rows that repeat others are
    packed like any row. Returns one row per piece with the columns of `docs` except `text`: `start` and `length` of
    the piece in its document, the CRC-32 of its ids as little-endian 32-bit numbers, the document's token count, and
    the piece's place, `offset` in `sequence_id`. Columns of `docs` with these names are replaced. Sequences are full
    but for the last few of each shard, whose lengths are powers of two. Texts that share rare word pairs are brought
    to the same shard of `shard` texts, which bounds a task's memory; long runs of equal texts fill several shards.
    """
    if size < 2 or size & (size - 1):
        raise ValueError("size must be a power of two")
    made = [part.split()[0] for part in PIECES.split(", ")]
    carried = [c for c in docs.columns if c not in ("text", *made)]
    texts = docs.select(F.struct(*carried).alias("carried"), in_text().alias("text"))
    kind = texts.schema["carried"].dataType.simpleString()
    encoded = stored(texts.mapInArrow(
        _encode(ranks_file or default_ranks(), size, end_id),
        f"carried {kind}, doc_tokens long, whole array<long>, rest binary, near long"), "encoded-texts")
    spread = encoded.repartitionByRange("near", F.xxhash64("rest", "carried")).sortWithinPartitions("near")
    packed = spread.drop("near").mapInArrow(_pack(size, shard), f"carried {kind}, {PIECES}")
    return packed.select("carried.*", *made)
