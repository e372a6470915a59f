"""Align two tokenizers' tokens of the same texts and count in how many documents each pair of tokens meets.

Both tokenizers spell the same bytes, so the places where a token of each ends cut a text into groups, and a token of one
is linked to the tokens of the other whose bytes it shares. Counting pairs over a corpus takes more records than fit in
memory. Tasks therefore collect records of (pair, document), sort them by pair, deal them out by the first token's id and
keep each part as one compressed run. For every part a heap merges the runs and counts each pair's documents. As pairs come
in the order of their first token, the highest count of each such token is known as soon as its pairs have passed; then the
runs are read once more and every document is credited with the counts of its links.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.packing import default_ranks, encoder
from basketlens.llm.tables import in_text, stored
from basketlens.llm.wordarrays import blocks

Batches = Iterator[pa.RecordBatch]

MADE = "n_a long, n_b long, n_groups long, n_links long, groups string, links binary"

B_IDS = 1 << 15  # a pair of ids is one number below 2**32, A's id times this plus B's
A_IDS = (1 << 32) // B_IDS

# No token of either kind goes on from a visible character to a space, so long texts can be cut there.
BREAK = re.compile(r"[!-~] (?=[!-~])")


def default_pieces() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _parts(text: str, size: int) -> Iterator[str]:
    """Cut a text at spaces, which go, into parts little longer than `size`, so that no tokenizer takes it whole."""
    at = 0
    while len(text) - at > size and (gap := BREAK.search(text, at + size)):
        yield text[at : gap.start() + 1]
        at = gap.end()
    yield text[at:]


class TokenPair:
    """A byte-level tokenizer (A) and a piece tokenizer (B) with the bytes of all their tokens."""

    def __init__(self, ranks_file: str, piece_file: str):
        self.ranks = encoder(ranks_file)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        spelled = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in enumerate(spelled)]
        self.size_a = np.array([len(self.ranks.decode_single_token_bytes(i)) for i in range(self.ranks.n_vocab)])
        self.size_b = np.array([len(b) for b in self.bytes_b])
        if len(self.size_a) > A_IDS or len(self.size_b) > B_IDS:
            raise ValueError("the vocabularies have too many tokens to count their pairs")
        # Every id as text with the mark that follows it: within its side of a group, and at that side's end.
        self.written = [f"{i}{mark}" for n, marks in ((len(self.size_a), ",|"), (len(self.size_b), ",;")) for i in range(n) for mark in marks]

    def encode(self, text: str, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of both for a space and the text; none if the text is empty or B spells it otherwise."""
        none = np.zeros(0, dtype=np.int64)
        a, b = [none], [none]
        for part in _parts(text, size) if text else ():
            ids = self.pieces.encode(part, num_threads=1)
            if b"".join(map(self.bytes_b.__getitem__, ids)) != b" " + part.encode():
                return none, none
            a.append(self.ranks.encode_to_numpy(" " + part, disallowed_special=()).astype(np.int64))
            b.append(np.array(ids))
        return np.concatenate(a), np.concatenate(b)


@lru_cache(maxsize=1)
def token_pair(ranks_file: str, piece_file: str) -> TokenPair:
    return TokenPair(ranks_file, piece_file)


def _align(ranks_file: str, piece_file: str, size: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        both = token_pair(ranks_file, piece_file)
        for batch in blocks(batches, size=500_000):
            rows = batch.num_rows
            encoded = [both.encode(text, size) for text in batch.column("text").to_pylist()]
            a, b = (np.concatenate([ids[side] for ids in encoded]) for side in (0, 1))
            n_a, n_b = (np.array([len(ids[side]) for ids in encoded]) for side in (0, 1))
            # Each text has as many bytes in A as in B, so its tokens' ends can be counted from the first text's start.
            end_a, end_b = np.cumsum(both.size_a[a]), np.cumsum(both.size_b[b])
            ends = np.zeros((3, int(end_a[-1]) + 1 if len(a) else 1), dtype=bool)
            ends[0, end_a], ends[1, end_b] = True, True
            ends[2] = ends[0] & ends[1]
            before = np.cumsum(ends, axis=1, dtype=np.int32) - ends
            last, meet = np.flatnonzero(ends[2]), np.flatnonzero(ends[0] | ends[1])
            text = np.repeat(np.arange(rows), n_a)
            upto_a, upto_b = before[0, last] + 1, np.append(0, before[1, last] + 1)
            order = np.empty(len(a) + len(b), dtype=np.int64)
            order[np.arange(len(a)) + upto_b[before[2, end_a]]] = 2 * a + ends[2, end_a]
            order[np.arange(len(b)) + upto_a[before[2, end_b]]] = 2 * (len(both.size_a) + b) + ends[2, end_b]
            first = np.append(0, np.cumsum(n_a + n_b)).tolist()
            groups = ["".join(map(both.written.__getitem__, order[i:j].tolist()))[:-1] for i, j in zip(first, first[1:])]
            at_a, at_b = before[0, meet], before[1, meet]
            pair = (text[at_a] << 32) + a[at_a] * B_IDS + b[at_b]
            pair, count = np.unique(pair, return_counts=True)
            own = np.searchsorted(pair, np.arange(rows + 1) << 32).tolist()
            links = [_packed(pair[i:j] & 0xFFFFFFFF, count[i:j]) for i, j in zip(own, own[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("carried"), pa.array(n_a), pa.array(n_b), pa.array(np.bincount(text[before[0, last]], minlength=rows)),
                 pa.array(np.bincount(text[at_a], minlength=rows)), pa.array(groups), pa.array(links, pa.binary())],
                ["carried", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])
    return run


def align_tokens(docs: DataFrame, ranks_file: str | None = None, piece_file: str | None = None, part: int = 1_000_000) -> DataFrame:
    """Add the alignment of a byte-level tokenizer's tokens (A) with a piece tokenizer's (B) for each text.

    Both encode a space and the text, in which special tokens' names are plain text. Added are the numbers of tokens
    `n_a` and `n_b`; `groups`, the ids between places where both end, as `a1,a2|b1;a3|b2`, and their number `n_groups`;
    `n_links`, how many pairs of an A and a B token share bytes; and `links`, how often each pair of ids does, packed for
    `credit_links`. NULL and empty texts and those that B cannot spell have zeros and nothing. Columns with these names are replaced and `text` is
    left out; other columns, and rows that repeat others, stay. Texts are encoded in parts of about `part` characters, with the same result.
    """
    made = ["n_a", "n_b", "n_groups", "n_links", "groups", "links"]
    carried = [c for c in docs.columns if c not in ("text", *made)]
    texts = docs.select(F.struct(*carried).alias("carried"), in_text().alias("text"))
    kind = texts.schema["carried"].dataType.simpleString()
    aligned = texts.mapInArrow(_align(ranks_file or default_ranks(), piece_file or default_pieces(), part), f"carried {kind}, {MADE}")
    return aligned.select("carried.*", *made)


def _packed(*arrays: np.ndarray) -> bytes:
    """Equally long arrays of numbers below 2**32 as one compressed string, all their lowest bytes first."""
    planes = np.stack(arrays).astype("<u4").view(np.uint8).reshape(len(arrays), -1, 4).transpose(0, 2, 1)
    return zstandard.compress(planes.tobytes(), 3)


def _unpacked(run: bytes, arrays: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(run), dtype=np.uint8).reshape(arrays, 4, -1).transpose(0, 2, 1)
    return np.ascontiguousarray(planes).view("<u4")[:, :, 0]


def _spill(parts: int, records: int) -> Callable[[Batches], Batches]:
    """Pass documents on without their links, numbered within a run, and the runs of all links, one row per part."""
    def rows_of(held: list[np.ndarray], run: int, kind: pa.DataType) -> pa.RecordBatch:
        pair, count, document = np.concatenate(held, axis=1)
        order = np.argsort(pair, kind="stable")
        pair, document, count = pair[order], document[order], count[order]
        part = pair // B_IDS % parts
        rows = []
        for i in range(parts):
            mine = np.flatnonzero(part == i)
            distinct, documents = np.unique(pair[mine], return_counts=True)
            rows.append((i, _packed(distinct, documents), _packed(document[mine], count[mine])))
        columns = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))]
        return pa.RecordBatch.from_arrays([pa.nulls(parts, kind), pa.array([run] * parts), pa.nulls(parts, pa.int32()), *columns], names)

    names = ["carried", "run", "nth", "part", "pairs", "records"]

    def run(batches: Batches) -> Batches:
        number, nth, held, kind = TaskContext.get().partitionId() << 33, 0, [], None
        for batch in blocks(batches, "links", records):
            kind, n = batch.column("carried").type, batch.num_rows
            links = [_unpacked(x, 2) if x else np.zeros((2, 0), dtype="<u4") for x in batch.column("links").to_pylist()]
            document = np.repeat(np.arange(nth, nth + n, dtype="<u4"), [x.shape[1] for x in links])
            held.append(np.stack((*np.concatenate(links, axis=1), document)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("carried"), pa.array([number] * n), pa.array(range(nth, nth + n), pa.int32()),
                 *(pa.nulls(n, t) for t in (pa.int32(), pa.binary(), pa.binary()))], names)
            nth += n
            if sum(h.shape[1] for h in held) >= records:
                yield rows_of(held, number, kind)
                number, nth, held = number + 1, 0, []
        if held:
            yield rows_of(held, number, kind)
    return run


def _counted(run: bytes, step: int = 4096) -> Iterator[tuple[int, int]]:
    """The pairs of a run in order, each with its documents."""
    pairs, documents = _unpacked(run, 2)
    for at in range(0, len(pairs), step):
        yield from zip(pairs[at : at + step].tolist(), documents[at : at + step].tolist())


def _rows(batches: Batches, *columns: str) -> Iterator[tuple]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield tuple(batch.column(c)[i] for c in columns)


def _merge(batches: Batches) -> Batches:
    """Merge the runs of each part and group through a heap and add up each pair's documents."""
    for _, runs in groupby(_rows(batches, "part", "gathered", "pairs"), key=lambda row: (row[0].as_py(), row[1].as_py())):
        merged = heapq.merge(*(_counted(row[2].as_py()) for row in runs))
        found = []
        for pair, entries in groupby(merged, key=itemgetter(0)):
            found.append((pair, sum(n for _, n in entries)))
            if len(found) == 100_000:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*found))], ["pair", "documents"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*found))], ["pair", "documents"])


def _credit(batches: Batches) -> Batches:
    """Give each document the counts of its links; the counts of a part come before its runs."""
    pairs = documents = best = np.zeros(0, dtype=np.int64)
    for run, counts, keys, records in _rows(batches, "run", "counts", "pairs", "records"):
        if counts.is_valid:
            pairs, documents, best = (counts.values.field(i).to_numpy(zero_copy_only=False) for i in range(3))
            continue
        distinct, repeats = _unpacked(keys.as_py(), 2)
        nth, links = _unpacked(records.as_py(), 2).astype(np.int64)
        if not len(nth):
            continue
        at = np.repeat(np.searchsorted(pairs, distinct), repeats)
        total, highest = np.zeros((2, nth.max() + 1), dtype=np.int64)
        np.add.at(total, nth, links * documents[at])
        np.add.at(highest, nth, links * best[at])
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([run.as_py()] * len(some), pa.int64()), pa.array(some.astype(np.int32)), pa.array(highest[some]), pa.array(total[some])],
            ["run", "nth", "n_best", "count_sum"])


def credit_links(aligned: DataFrame, parts: int = 16, records: int = 1_000_000, fan: int = 256) -> DataFrame:
    """Replace `links` by how common they are: `n_best` and `count_sum` of each row.

    The count of a pair of ids is the number of rows whose `links` hold it. `count_sum` adds the counts of a row's links, and
    `n_best` is how many links have the highest count of all pairs with the same A id, ties included; rows without links
    have zeros. Rows that repeat others count like any row. A task holds about `records` pairs of a row and a pair of ids while
    it makes a run, and later merges up to about `fan` runs of one of `parts` parts at once, so the records of a token
    that every text holds are spread over more tasks the more runs there are.
    Drop or shorten large columns first: `aligned` is stored once, without `links`.
    """
    carried = [c for c in aligned.columns if c not in ("links", "n_best", "count_sum")]
    rows = aligned.select(F.struct(*carried).alias("carried"), "links")
    kind = rows.schema["carried"].dataType.simpleString()
    spilled = stored(rows.mapInArrow(_spill(parts, records), f"carried {kind}, run long, nth int, part int, pairs binary, records binary"),
                     "token-links")
    runs = spilled.filter("part is not null")
    groups = runs.filter("part = 0").count() // fan + 1
    runs = runs.withColumn("gathered", F.pmod(F.xxhash64("run"), F.lit(groups)))
    merged = (runs.select("part", "gathered", "pairs").repartition("part", "gathered").sortWithinPartitions("part", "gathered")
              .mapInArrow(_merge, "pair long, documents long"))
    counted = merged.groupBy("pair").agg(F.sum("documents").alias("documents")).withColumn("a", F.expr(f"pair div {B_IDS}"))
    # The pairs of one A id are at most as many as B has tokens.
    best = (F.col("documents") == F.max("documents").over(Window.partitionBy("a"))).cast("long")
    tables = (counted.select((F.col("a") % parts).cast("int").alias("part"), F.struct("pair", "documents", best.alias("best")).alias("entry"))
              .groupBy("part").agg(F.sort_array(F.collect_list("entry")).alias("counts"))
              .withColumn("gathered", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))))
    credits = (runs.select("part", "gathered", "run", "pairs", "records").unionByName(tables, allowMissingColumns=True)
               .repartition("part", "gathered").sortWithinPartitions("part", "gathered", F.col("run").asc_nulls_first())
               .select("run", "counts", "pairs", "records").mapInArrow(_credit, "run long, nth int, n_best long, count_sum long"))
    totals = credits.groupBy("run", "nth").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    found = spilled.filter("part is null").select("carried", "run", "nth").join(totals, ["run", "nth"], "left")
    return found.select("carried.*", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")))
