"""Find documents whose sets of word 5-grams have a Jaccard similarity of 0.8 or more, by a chosen-path join.

Documents with the same set are one node. In every run the nodes are split again and again by a token that each node
draws from its own set with a shared hash, so similar sets tend to draw the same one and stay together. Groups that
have become small are compared pair by pair. Sets that still keep together in a large group when splitting ends are mostly
near copies of each other. Such groups that share a set form a crowd, and a crowd is compared once, block by block, inside
tasks, which send on how many links each set has and one link for each set to hold it to its class, never the pairs.
Every link is checked on the two whole texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.components import component_labels
from basketlens.llm.tables import in_text, row_key, spread_again, stored
from basketlens.llm.wordarrays import blocks, find_words, mix, window_hashes

Batches = Iterator[pa.RecordBatch]

SHALLOWEST, DEEPEST = 3, 5  # tokens on a path when groups are first compared, and when splitting ends
GRAMS = 2048  # n-grams of a crowd's sets compared at once


def shingle_sets(column: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word n-grams of each text as (text, hash), sorted; a shorter text is one n-gram of all its words."""
    words = find_words(column)
    at = np.flatnonzero(words.within(size))
    text, hashes = words.text[at], window_hashes(words.hash, size)[at] if len(at) else np.zeros(0, dtype=np.uint64)
    count = np.diff(words.first)
    for n in range(1, size):
        short = np.flatnonzero(count == n)
        if len(short):
            text = np.append(text, short)
            hashes = np.append(hashes, window_hashes(words.hash, n)[words.first[short]])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.append(True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])) if len(text) else np.zeros(0, dtype=bool)
    return text[new], hashes[new]


def _draw(size: int, runs: int) -> Callable[[Batches], Batches]:
    """For each text a hash of its set and the tokens it draws, one per run and level."""
    def run(batches: Batches) -> Batches:
        seeds = mix(np.arange(1, runs * DEEPEST + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)) | np.uint64(1)
        for batch in blocks(batches, size=1_000_000):
            text, hashes = shingle_sets(batch.column("text"), size)
            rows, first = np.unique(text, return_index=True)
            if not len(rows):
                continue
            whole = mix(np.add.reduceat(mix(hashes), first) + np.diff(np.append(first, len(text))).astype(np.uint64))
            drawn = np.empty((len(rows), len(seeds)), dtype=np.int32)
            for i, seed in enumerate(seeds):
                value = (hashes ^ (hashes >> np.uint64(29))) * seed
                drawn[:, i] = (np.minimum.reduceat(value ^ (value >> np.uint64(32)), first) >> np.uint64(20)).astype(np.uint32).view(np.int32)
            offsets = np.arange(0, drawn.size + 1, len(seeds), dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(rows)), batch.column("id").take(pa.array(rows)), pa.array(whole.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(drawn.ravel()))], ["key", "id", "whole", "drawn"])
    return run


def _compare(size: int) -> Callable[[Batches], Batches]:
    """The exact similarity of the two texts of each row."""
    def run(batches: Batches) -> Batches:
        for batch in blocks(batches, "text_a", 500_000):
            (text_a, a), (text_b, b) = (shingle_sets(batch.column(c), size) for c in ("text_a", "text_b"))
            text, both = np.append(text_a, text_b), np.append(a, b)
            order = np.lexsort((both, text))
            text, both = text[order], both[order]
            shared = np.bincount(text[1:][(both[1:] == both[:-1]) & (text[1:] == text[:-1])], minlength=batch.num_rows)
            union = np.bincount(text, minlength=batch.num_rows) - shared
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(shared / np.maximum(union, 1))],
                                             ["a", "b", "similarity"])
    return run


def _alike(a: Column, b: Column, least: float) -> Column:
    """Whether two nodes drew equal tokens often enough to be worth a comparison."""
    same = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    return same >= least * F.size(a)


def _similar(text: np.ndarray, hashes: np.ndarray, rows: int, columns: np.ndarray, least: float) -> np.ndarray:
    """Which of the sets are similar to which of the `columns`, counted by products of 0/1 matrices of some n-grams at a time."""
    found, gram, often = np.unique(hashes, return_inverse=True, return_counts=True)
    size = np.bincount(text, minlength=rows)
    place = np.cumsum(often > 1) - 1
    text, gram = text[often[gram] > 1], place[gram[often[gram] > 1]]
    order = np.argsort(gram, kind="stable")
    text, gram = text[order], gram[order]
    shared = np.zeros((rows, len(columns)), dtype=np.float32)
    for at in range(0, int(gram[-1]) + 1 if len(gram) else 0, GRAMS):
        some = slice(*np.searchsorted(gram, (at, at + GRAMS)))
        held = np.zeros((rows, GRAMS), dtype=np.float32)
        held[text[some], gram[some] - at] = 1
        shared += held @ held[columns].T
    return shared / np.maximum(size[:, None] + size[columns] - shared.astype(np.float64), 1) >= least


def _links_in_cell(cell: pa.Table, size: int, least: float) -> pa.RecordBatch:
    """Each set's links between the two blocks of a cell, and the first set of the class that it belongs to there."""
    first = cell.column("first").to_numpy()
    rows, columns = len(first), np.flatnonzero(~first) if not first.all() else np.arange(len(first))
    text, hashes = shingle_sets(cell.column("text").combine_chunks(), size)
    similar = _similar(text, hashes, rows, columns, least)
    if first.all():
        np.fill_diagonal(similar, False)
        links = similar.sum(axis=1)
    else:
        similar[columns] = False  # within the second block pairs meet in another cell
        links = similar.sum(axis=1)
        links[columns] = similar.sum(axis=0)
    label, before = np.arange(rows), None
    while before is None or (label != before).any():
        before = label
        label = np.minimum(label, np.where(similar, label[columns], rows).min(axis=1, initial=rows))
        around = np.where(similar, label[:, None], rows).min(axis=0, initial=rows)
        label = label.copy()
        np.minimum.at(label, columns, around)
        label = label[label]
    node = cell.column("node").combine_chunks()
    return pa.RecordBatch.from_arrays([node, node.take(pa.array(label)), pa.array(links.astype(np.int64))], ["a", "b", "links"])


def _compare_cells(size: int, least: float) -> Callable[[Batches], Batches]:
    """Compare the sets of each cell; rows come sorted by cell, and the last, perhaps unfinished cell waits."""
    def run(batches: Batches) -> Batches:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            cells = batch.column("cell").to_numpy()
            ends = [*(np.flatnonzero(np.diff(cells)) + 1), len(cells)]
            for start, end in zip([0, *ends], ends):
                if held and end > start and held[-1].column("cell")[0].as_py() != cells[start]:
                    yield _links_in_cell(pa.Table.from_batches(held), size, least)
                    held = []
                if end > start:
                    held.append(batch.slice(start, end - start))
        if held:
            yield _links_in_cell(pa.Table.from_batches(held), size, least)
    return run


def candidate_pairs(nodes: DataFrame, runs: int, similarity: float, small: int) -> tuple[DataFrame, DataFrame | None]:
    """Pairs `a` < `b` of nodes that meet in a small group, and each node's `crowd` if it stays in large ones.

    `nodes` has `node` and its tokens `drawn`. Nodes of one crowd are not paired; without any crowd there is no second table.
    """
    least = similarity - 4 * (similarity * (1 - similarity) / (runs * DEEPEST)) ** 0.5
    left = nodes.select("node", "drawn", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run")).select(
        "node", "run", F.slice("drawn", F.col("run") * DEEPEST + 1, DEEPEST).alias("tokens"))
    met, crowds = None, None
    for depth in range(SHALLOWEST, DEEPEST + 1):
        placed = left.withColumn("path", F.xxhash64("run", F.slice("tokens", 1, depth)))
        groups = placed.groupBy("path").agg(F.count("*").alias("n"), F.min("node").alias("head")).filter("n > 1")
        grouped = stored(placed.join(spread_again(groups, "path"), "path"), "path-groups")
        few = grouped.filter(F.col("n") <= small).groupBy("path").agg(F.sort_array(F.collect_list("node")).alias("members"))
        pairs = few.select("members", F.posexplode("members").alias("i", "a")).select(
            "a", F.explode(F.slice("members", F.col("i") + 2, F.size("members"))).alias("b"))
        met = pairs if met is None else met.unionByName(pairs)
        crowd = grouped.filter(F.col("n") > small)
        if not crowd.take(1):
            break
        left = crowd.select("node", "run", "tokens")
        if depth == DEEPEST:
            together = component_labels(crowd.select(F.col("head").alias("a"), F.col("node").alias("b")).distinct())
            crowds = stored(together.select("node", F.col("label").alias("crowd")), "crowds")
    met = met.distinct()
    if crowds is not None:
        for end in ("a", "b"):
            met = met.join(crowds.select(F.col("node").alias(end), F.col("crowd").alias(f"crowd_{end}")), end, "left")
        met = met.filter("crowd_a is null or crowd_b is null or crowd_a <> crowd_b").select("a", "b")
    tokens = lambda end: nodes.select(F.col("node").alias(end), F.col("drawn").alias(f"drawn_{end}"))
    return (met.join(tokens("a"), "a").join(tokens("b"), "b")
            .filter(_alike(F.col("drawn_a"), F.col("drawn_b"), least)).select("a", "b")), crowds


def crowd_links(crowds: DataFrame, texts: DataFrame, size: int, similarity: float, block: int) -> DataFrame:
    """Compare all sets of each crowd: per set and cell its number of `links`, and a link `a`, `b` that holds it to its class.

    A crowd is dealt out to blocks of about `block` sets, and every two blocks meet in a cell of their own.
    """
    blocks_of = crowds.groupBy("crowd").agg(F.ceil(F.count("*") / block).alias("blocks"))
    own = crowds.join(spread_again(blocks_of, "crowd"), "crowd").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
    cells = own.join(texts.select(F.col("key").alias("node"), "text"), "node").select(
        "node", "text", "crowd", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    placed = cells.select(F.xxhash64("crowd", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
                          "node", (F.col("own") <= F.col("other")).alias("first"), "text")
    return placed.repartition("cell").sortWithinPartitions("cell").mapInArrow(_compare_cells(size, similarity), "a long, b long, links long")


def similar_documents(docs: DataFrame, id_column: str = "doc_id", similarity: float = 0.8, size: int = 5,
                      recall: float = 0.99, small: int = 32, block: int = 1000) -> DataFrame:
    """Group documents by chains of links between texts whose word n-gram sets have at least `similarity`.

    Returns one row per row of `docs`: its id, `key` (see `row_key`), `class_id`, the smallest id of its class, `class_key`,
    which tells classes apart whose ids are NULL or repeat,
    `n_copies`, how many other rows have the same set, and `n_links`, to how many different sets a checked link leads.
    `recall` is the least chance to compare a pair of exactly `similarity`, whatever the sizes of its groups; more runs raise
    it. Groups of up to `small` sets are compared pair by pair, larger ones in blocks of about `block` sets. Texts without words are alone in
    their class, `key` of none being linked; NULL ids come last in a class. Words are compared as they stand.
    """
    runs = ceil(log(1 - recall) / log(1 - similarity ** DEEPEST))
    texts = docs.select(row_key(id_column).alias("key"), F.col(id_column).alias("id"), in_text().alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    drawn = stored(texts.mapInArrow(_draw(size, runs), f"key long, id {kind}, whole long, drawn array<int>"), "drawn-tokens")
    nodes = stored(drawn.groupBy("whole").agg(F.min(F.struct("key", "drawn")).alias("x"), F.count("*").alias("n"), F.min("id").alias("least"))
                   .select("whole", F.col("x.key").alias("node"), F.col("x.drawn").alias("drawn"), "n", "least"), "text-sets")
    pairs, crowds = candidate_pairs(nodes.select("node", "drawn"), runs, similarity, small)
    pairs = stored(pairs, "pairs")
    involved = pairs.select(F.explode(F.array("a", "b")).alias("key"))
    involved = (involved if crowds is None else involved.unionByName(crowds.select(F.col("node").alias("key")))).distinct()
    # Near copies grow with the corpus, so their keys are never broadcast, however few they may be today.
    needed = stored(texts.select("key", "text").join(involved.hint("merge"), "key", "left_semi").dropDuplicates(["key"]), "pair-texts")
    links = stored(
        pairs.join(needed.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
        .join(needed.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
        .mapInArrow(_compare(size), "a long, b long, similarity double").filter(F.col("similarity") >= similarity), "links")
    ends, held = links.select(F.explode(F.array("a", "b")).alias("node"), F.lit(1).cast("long").alias("links")), links.select("a", "b")
    if crowds is not None:
        crowded = stored(crowd_links(crowds, needed, size, similarity, block), "crowd-links")
        ends = ends.unionByName(crowded.select(F.col("a").alias("node"), "links"))
        held = held.unionByName(crowded.filter("a <> b").select("a", "b"))
    ends = ends.groupBy("node").agg(F.sum("links").alias("n_links"))
    member = nodes.drop("drawn").join(component_labels(held), "node", "left").join(ends, "node", "left").select(
        "whole", "n", "least", F.coalesce("label", "node").alias("label"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    member = stored(member, "set-classes")
    classes = member.groupBy("label").agg(F.min("least").alias("class_id"))
    found = member.join(classes, "label").select("whole", F.col("label").alias("class_key"), "class_id", (F.col("n") - 1).alias("n_copies"), "n_links")
    placed = drawn.select("key", "id", "whole").join(found, "whole").drop("whole")
    wordless = texts.filter(~F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(
        "key", "id", F.col("key").alias("class_key"), F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_copies"), F.lit(0).cast("long").alias("n_links"))
    return placed.unionByName(wordless).withColumnRenamed("id", id_column)
