"""Count word pieces by greedy longest match in one pass over each word, without building the pieces.

The vocabulary forms a trie with two roots, one for pieces that begin a word and one for pieces that continue it.
Each node has a failure link: the node to go on from when the next character has no edge, and the number of pieces
that are settled by that step. A word's count is then the sum of the steps taken, linear in its length.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.tables import in_text

# Runs of letters, digits and underscores, and runs of other visible characters.
WORD = re.compile(r"\w+|[^\w\s]+")
MAX_REMEMBERED = 500_000  # words whose count a worker keeps


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_vocabulary(model_file: str) -> tuple[list[str], list[str]]:
    """The pieces of a SentencePiece model that begin a word (without their mark) and those that continue one.

    The mark alone is a piece too, given as an empty one: it begins words whose first letters have no marked piece.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    return [p[1:] for p in pieces if p[0] == "▁"], [p for p in pieces if "▁" not in p]


class PieceCounter(dict):
    """Word piece counts by word, computed on first use; 0 for a word that the vocabulary can't spell."""

    BEGIN, CONTINUE = 0, 1

    def __init__(self, beginning: Iterable[str], continuing: Iterable[str]):
        super().__init__()
        self.next: list[dict[str, int]] = [{}, {}]
        ends = [False, False]
        for root, pieces in ((self.BEGIN, beginning), (self.CONTINUE, continuing)):
            for piece in pieces:
                node = root
                for char in piece:
                    if char not in self.next[node]:
                        self.next[node][char] = len(self.next)
                        self.next.append({})
                        ends.append(False)
                    node = self.next[node][char]
                ends[node] = node != self.CONTINUE
        self.link: list[int] = [-1] * len(self.next)
        self.settled = [0] * len(self.next)
        if ends[self.BEGIN]:
            self.link[self.BEGIN], self.settled[self.BEGIN] = self.CONTINUE, 1
        queue = deque([self.BEGIN, self.CONTINUE])
        while queue:
            parent = queue.popleft()
            for char, node in self.next[parent].items():
                queue.append(node)
                if ends[node]:
                    self.link[node], self.settled[node] = self.CONTINUE, 1
                    continue
                at, count = self.link[parent], self.settled[parent]
                while at >= 0 and char not in self.next[at]:
                    count += self.settled[at]
                    at = self.link[at]
                if at >= 0:
                    self.link[node], self.settled[node] = self.next[at][char], count

    def __missing__(self, word: str) -> int:
        node, count = self.BEGIN, 0
        for char in word:
            while char not in self.next[node]:
                count += self.settled[node]
                node = self.link[node]
                if node < 0:
                    break
            if node < 0:
                break
            node = self.next[node][char]
        while node > self.CONTINUE:
            count += self.settled[node]
            node = self.link[node]
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        self[word] = count = count if node == self.CONTINUE else 0
        return count


@lru_cache(maxsize=2)
def _counter(model_file: str) -> PieceCounter:
    return PieceCounter(*read_vocabulary(model_file))


def _count(model_file: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model_file)
        for batch in batches:
            words, tokens, unknown = [], [], []
            for text in batch.column("text"):
                counts = [counter[word] for word in WORD.findall(text.as_py())]
                words.append(len(counts))
                unknown.append(counts.count(0))
                tokens.append(sum(counts) + unknown[-1])
            made = [pa.array(x, pa.int64()) for x in (words, tokens, unknown)]
            yield pa.RecordBatch.from_arrays([batch.column("carried"), *made],
                                             ["carried", "n_words", "n_tokens", "n_unknown"])
    return run


def count_word_pieces(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """The number of word pieces of every text, by greedy longest match with a SentencePiece model's vocabulary.

    Returns the columns of `docs` except `text`, with `n_words`, `n_tokens` and `n_unknown` added (or replaced). A
    word that no sequence of pieces spells counts as one unknown token. NULL, empty and blank texts have zero counts.
    """
    made = ["n_words", "n_tokens", "n_unknown"]
    carried = F.struct(*(c for c in docs.columns if c not in ("text", *made))).alias("carried")
    texts = docs.select(carried, in_text().alias("text"))
    kind = texts.schema["carried"].dataType.simpleString()
    schema = f"carried {kind}, " + ", ".join(f"{c} long" for c in made)
    return texts.mapInArrow(_count(model_file or default_vocabulary()), schema).select("carried.*", *made)
