"""Remove passages that occur more than once in a corpus, found as deep nodes of prefix-partitioned suffix trees.

A suffix is the text from one word on. Two suffixes that agree for `window` words meet in a node at least that deep
in the corpus's suffix tree, so a passage is repeated exactly where such a node has two leaves or more. The tree is
never built whole. Its top is cut by content: every window contains one *anchor*, its word sequence with the
smallest hash, and equal windows have equal anchors. Anchors found once lead to single leaves and are dropped;
suffixes below the others are grouped by it, with their words, and each group is small enough to build its subtree in
memory: its suffixes are sorted word by word, and those that agree for the whole window share a deep node. Below
crowded anchors the prefix is lengthened to the whole window, whose leaves are counted by its hash before they are moved,
so a passage in a third of all documents does not meet in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.tables import in_text, row_key, spread_again
from basketlens.llm.wordarrays import Words, blocks, find_words, string_bytes, window_hashes

Batches = Iterator[pa.RecordBatch]


def _anchors(words: Words, window: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of every full window, the anchor position that governs it, and the hash of each anchor-sized sequence."""
    short = window_hashes(words.hash, width)
    starts = np.flatnonzero(words.within(window))
    if not len(starts):
        return starts, starts, short
    # The position in the low bits breaks ties towards the first of equal sequences, alike in equal windows.
    bits = np.uint64(max(len(short), 2).bit_length())
    least = ((short >> bits) << bits) | np.arange(len(short), dtype=np.uint64)
    span, have = window - width + 1, 1
    while have * 2 <= span:
        least = np.minimum(least[:-have], least[have:])
        have *= 2
    if have < span:
        least = np.minimum(least[: len(least) - (span - have)], least[span - have :])
    position = (least[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return starts, position, short


def _anchor_rows(window: int, width: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in blocks(batches):
            words = find_words(batch.column("text"))
            _, governing, short = _anchors(words, window, width)
            at = np.unique(governing)
            text = words.text[at]
            yield pa.RecordBatch.from_arrays(
                [pa.array(short[at].view(np.int64)), batch.column("key").take(pa.array(text)),
                 pa.array((at - words.first[text]).astype(np.int32))], ["anchor", "key", "position"])
    return run


def _suffix_rows(window: int, width: int, crowd: int) -> Callable[[Batches], Batches]:
    """The suffixes below repeated anchors: one row per anchor, for the windows that it governs.

    They come as the words from the first window's start to the last one's end; below crowded anchors, as the hash of each window.
    """
    def run(batches: Batches) -> Batches:
        for batch in blocks(batches):
            words = find_words(batch.column("text"))
            starts, governing, short = _anchors(words, window, width)
            if not len(starts):
                continue
            marks = batch.column("anchors")
            owner = np.repeat(np.arange(batch.num_rows), marks.value_lengths().to_numpy(zero_copy_only=False))
            entry = marks.flatten()
            size = np.zeros(len(words.hash) + 1, dtype=np.int64)
            size[words.first[owner] + entry.field("position").to_numpy()] = entry.field("suffixes").to_numpy()
            repeated = size[governing] > 1
            starts, governing = starts[repeated], governing[repeated]
            first = np.flatnonzero(np.append(True, governing[1:] != governing[:-1])) if len(starts) else starts
            anchor, text = governing[first], words.text[starts[first]]
            count, crowded = np.diff(np.append(first, len(starts))), size[anchor] > crowd
            full = window_hashes(words.hash, window)[starts[np.repeat(crowded, count)]]
            offsets = pa.array(np.append(0, np.cumsum(np.where(crowded, count, 0))).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(short[anchor].view(np.int64)), pa.array(crowded), batch.column("key").take(pa.array(text)),
                 pa.array((starts[first] - words.first[text]).astype(np.int32)),
                 _stretches(words, starts[first], np.where(crowded, 0, count + window - 1)),
                 pa.ListArray.from_arrays(offsets, pa.array(full.view(np.int64)))],
                ["prefix", "crowded", "key", "position", "words", "suffixes"])
    return run


def _stretches(words: Words, first: np.ndarray, count: np.ndarray) -> pa.Array:
    """The text of `count` words from each word `first` on, with the space behind them."""
    edges = np.append(words.start, len(words.data)).astype(np.int32)
    single = pa.Array.from_buffers(pa.string(), len(words.start), [None, pa.py_buffer(edges), pa.py_buffer(words.data)])
    ends = np.cumsum(count)
    taken = single.take(pa.array(np.arange(ends[-1]) + np.repeat(first - (ends - count), count)))
    _, edges = string_bytes(taken)
    return pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(edges[np.append(0, ends)].astype(np.int32)), taken.buffers()[2]])


def _sorted_suffixes(word: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """The rank of each suffix among all by its first `window` words; those that agree in all of them share it.

    Ranks of short sequences are put side by side, as many as fit into 63 bits, and ranked again until they span the window.
    """
    rank, have = word.astype(np.int64), 1
    while True:
        bits = max(int(rank.max()).bit_length(), 1)
        span = min(63 // bits * have, window)
        length = len(rank) - (span - have)
        joined = np.zeros(length, dtype=np.int64)
        for at in [*range(0, span - have, have), span - have]:
            joined = joined << bits | rank[at : at + length]
        if span == window:
            return np.unique(joined[starts], return_inverse=True)[1]
        rank, have = np.unique(joined, return_inverse=True)[1], span


def _shared(group: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Of whole groups of suffixes, the start positions of those that end in a node with other suffixes."""
    words = pc.ascii_split_whitespace(pc.ascii_rtrim_whitespace(group.column("words")))
    length = words.value_lengths().to_numpy()
    count = length - window + 1
    row = np.repeat(np.arange(group.num_rows), count)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    word = words.flatten().dictionary_encode().indices.to_numpy()
    node = _sorted_suffixes(word, (np.cumsum(length) - length)[row] + nth, window)
    deep = np.bincount(node)[node] > 1
    position = (group.column("position").to_numpy()[row] + nth)[deep].astype(np.int32)
    offsets = np.append(0, np.cumsum(np.bincount(row[deep], minlength=group.num_rows))).astype(np.int32)
    starts = pa.ListArray.from_arrays(pa.array(offsets), pa.array(position))
    return pa.RecordBatch.from_arrays([group.column("key"), starts], ["key", "starts"]).filter(pa.array(np.diff(offsets) > 0))


def _subtrees(window: int) -> Callable[[Batches], Batches]:
    """Build the subtree below each prefix from rows sorted by prefix; the last, perhaps unfinished group waits."""
    def run(batches: Batches) -> Batches:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            prefix = batch.column("prefix").to_numpy()
            last = int(np.flatnonzero(prefix == prefix[-1])[0])
            if held and (last or prefix[0] != held[-1].column("prefix")[-1].as_py()):
                held.append(batch.slice(0, last))
                yield _shared(pa.Table.from_batches(held).combine_chunks().to_batches()[0], window)
                held = []
            elif last:
                yield _shared(batch.slice(0, last), window)
            held.append(batch.slice(last))
        if held:
            yield _shared(pa.Table.from_batches(held).combine_chunks().to_batches()[0], window)
    return run


def _cut(window: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in blocks(batches):
            words = find_words(batch.column("text"))
            marks = batch.column("starts")
            owner = np.repeat(np.arange(batch.num_rows), marks.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            change = np.zeros(len(words.hash) + window + 1, dtype=np.int64)
            at = np.unique(words.first[owner] + marks.flatten().to_numpy())
            change[at] += 1
            change[at + window] -= 1
            kept = np.cumsum(change)[: len(words.hash)] == 0
            n_words = np.diff(words.first)
            removed = np.bincount(words.text[~kept], minlength=batch.num_rows)
            out = batch.drop_columns(["starts"])
            out = out.set_column(out.schema.get_field_index("text"), "text", _without(batch.column("text"), words, kept))
            yield out.append_column("n_words", pa.array(n_words)).append_column("n_removed", pa.array(removed))
    return run


def _without(column: pa.Array, words: Words, kept: np.ndarray) -> pa.Array:
    """The texts without their runs of unkept words; what stands before and after a run stays as it is."""
    _, offsets = string_bytes(column)
    gone, apart = ~kept, words.text[1:] != words.text[:-1]
    first = gone & np.append(True, kept[:-1] | apart)[: len(gone)]
    last = gone & np.append(kept[1:] | apart, True)[: len(gone)]
    change = np.zeros(len(words.data) + 1, dtype=np.int8)
    change[words.start[first]] += 1
    change[words.end[last]] -= 1
    stays = np.cumsum(change[:-1], dtype=np.int8) == 0
    left = np.append(0, np.cumsum(stays))[offsets].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(column), [None, pa.py_buffer(left.tobytes()), pa.py_buffer(words.data[stays].tobytes())])


def cut_repeated_passages(docs: DataFrame, id_column: str = "doc_id", window: int = 35, anchor: int = 8,
                          crowd: int = 20_000) -> DataFrame:
    """Remove every word that lies in a run of `window` words occurring more than once in the corpus.

    Occurrences count within one text as well as across texts, and all of them go. Returns the rows of `docs` with
    these passages cut out of `text` and the counts `n_words` and `n_removed` added. All else in a text stays, line breaks
    and indentation included. NULL texts become empty strings; texts shorter than the window lose nothing; rows that
    repeat an earlier row are copies of it, so longer ones end up without words. Existing columns named like the two counts
    are replaced. `anchor` is the length of the sequences that the tree is cut at; those found more than `crowd`
    times are lengthened to the window itself. Neither changes the result.
    """
    carried = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    whole = docs.select(row_key(id_column).alias("key"), in_text().alias("text"), F.struct(*carried).alias("carried"))
    anchors = whole.select("key", "text").mapInArrow(_anchor_rows(window, anchor), "anchor long, key long, position int")
    repeated = anchors.groupBy("anchor").agg(F.count("*").alias("suffixes")).filter("suffixes > 1")
    per_text = (anchors.join(spread_again(repeated, "anchor"), "anchor").groupBy("key")
                .agg(F.collect_set(F.struct("position", "suffixes")).alias("anchors")))
    # Both joins take the same columns of the texts, so Spark moves the texts only once.
    suffixes = whole.join(per_text, "key").mapInArrow(
        _suffix_rows(window, anchor, crowd), "prefix long, crowded boolean, key long, position int, words string, suffixes array<long>")
    leaves = (suffixes.filter("not crowded").select("prefix", "key", "position", "words")
              .repartition("prefix").sortWithinPartitions("prefix").mapInArrow(_subtrees(window), "key long, starts array<int>"))
    dense = suffixes.filter("crowded").select("key", "position", F.posexplode("suffixes").alias("nth", "suffix"))
    nodes = dense.groupBy("suffix").agg(F.count("*").alias("n")).filter("n > 1").select("suffix")
    met = dense.join(spread_again(nodes, "suffix"), "suffix").select("key", F.array(F.col("position") + F.col("nth")).alias("starts"))
    # Rows that repeat one another share a key and bring the same lists; a set keeps each list once.
    starts = leaves.unionByName(met).groupBy("key").agg(F.flatten(F.collect_set("starts")).alias("starts"))
    schema = whole.drop("key").withColumn("n_words", F.lit(0).cast("long")).withColumn("n_removed", F.lit(0).cast("long")).schema
    done = whole.join(starts, "key", "left").drop("key").mapInArrow(_cut(window), schema)
    return done.select(*(F.col("text") if c == "text" else F.col("carried")[c].alias(c)
                         for c in docs.columns if c not in ("n_words", "n_removed")), "n_words", "n_removed")
