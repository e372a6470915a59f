"""Score documents by a convolutional network over their bytes, trained in numpy.

Filters slide over the bytes of overlapping chunks that together cover the whole document. Each filter keeps its
strongest response per chunk; the largest and the mean of these over all chunks are combined into one probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.tables import in_text, lowest
from basketlens.llm.wordarrays import blocks, string_bytes

Batches = Iterator[pa.RecordBatch]

# Responses take about 200 bytes per byte of text, so a long text is pooled a part at a time.
CHUNKS_AT_ONCE = 256


@dataclass
class ByteFilters:
    """A byte embedding, filters of `width` positions over it, and the weights that combine the pooled responses."""

    embed: np.ndarray    # 256 x dimensions
    kernel: np.ndarray   # width x dimensions x filters
    offset: np.ndarray   # filters
    weight: np.ndarray   # 2 x filters
    bias: np.ndarray     # 1
    chunk: int = 256

    @classmethod
    def random(cls, rng: np.random.Generator, dimensions: int = 8, width: int = 6, filters: int = 24) -> ByteFilters:
        normal = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
        return cls(normal(1, 256, dimensions), normal((dimensions * width) ** -0.5, width, dimensions, filters),
                   np.zeros(filters, np.float32), normal(0.1, 2, filters), np.zeros(1, np.float32))

    def parameters(self) -> list[np.ndarray]:
        return [self.embed, self.kernel, self.offset, self.weight, self.bias]

    def tables(self) -> np.ndarray:
        """The response of each filter position to each byte value."""
        return np.einsum("be,kef->kbf", self.embed, self.kernel)

    def pooled(self, text: np.ndarray, tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per chunk the strongest response of every filter, not below 0, and where it is."""
        width = len(tables)
        if len(text) < width:
            text = np.append(text, np.zeros(width - len(text), dtype=text.dtype))
        n = len(text) - width + 1
        chunks = -(-n // self.chunk)
        # The last chunk reaches back so that all are full; chunks share the bytes that a filter spans at their edges.
        start = np.minimum(np.arange(chunks) * self.chunk, max(n - self.chunk, 0))
        best, at = [], []
        for some in np.split(start, range(CHUNKS_AT_ONCE, chunks, CHUNKS_AT_ONCE)):
            low, high = some[0], min(some[-1] + self.chunk, n)
            response = tables[0][text[low:high]]
            for k in range(1, width):
                response += tables[k][text[low + k : high + k]]
            top = np.stack([response[s : s + self.chunk].argmax(0) + s for s in some - low])
            best.append(np.take_along_axis(response, top, 0))
            at.append(top + low)
        return np.maximum(np.concatenate(best) + self.offset, 0), np.concatenate(at)

    def logit(self, best: np.ndarray) -> float:
        return float(best.max(0) @ self.weight[0] + best.mean(0) @ self.weight[1] + self.bias[0])

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        tables = self.tables()
        return 1 / (1 + np.exp(-np.array([self.logit(self.pooled(t, tables)[0]) for t in texts])))

    def gradients(self, texts: list[np.ndarray], labels: np.ndarray) -> list[np.ndarray]:
        """The mean gradient of the log loss over some texts, by back propagation through the pooled positions."""
        tables = self.tables()
        width, filters = len(tables), len(self.offset)
        to_tables = np.zeros_like(tables)
        to_offset, to_weight, to_bias = np.zeros_like(self.offset), np.zeros_like(self.weight), np.zeros_like(self.bias)
        each = np.arange(filters)
        for text, label in zip(texts, labels):
            best, at = self.pooled(text, tables)
            error = np.float32(1 / (1 + np.exp(-self.logit(best))) - label)
            to_weight += error * np.stack([best.max(0), best.mean(0)])
            to_bias += error
            back = np.repeat(self.weight[1:] / len(best), len(best), 0)
            back[best.argmax(0), each] += self.weight[0]
            back = error * back * (best > 0)
            to_offset += back.sum(0)
            padded = np.append(text, np.zeros(width, dtype=text.dtype))
            for k in range(width):
                np.add.at(to_tables[k], (padded[at + k], each), back)
        to_embed = np.einsum("kbf,kef->be", to_tables, self.kernel)
        to_kernel = np.einsum("kbf,be->kef", to_tables, self.embed)
        return [g / len(texts) for g in (to_embed, to_kernel, to_offset, to_weight, to_bias)]


class Adam:
    """Step sizes adapted to each parameter's own gradients; changes the arrays in place."""

    def __init__(self, parameters: list[np.ndarray], rate: float):
        self.parameters, self.rate, self.step = parameters, rate, 0
        self.mean = [np.zeros_like(p) for p in parameters]
        self.square = [np.zeros_like(p) for p in parameters]

    def update(self, gradients: list[np.ndarray]) -> None:
        self.step += 1
        for p, g, m, s in zip(self.parameters, gradients, self.mean, self.square):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= self.rate * (m / (1 - 0.9**self.step)) / (np.sqrt(s / (1 - 0.999**self.step)) + 1e-7)


def train(texts: list[np.ndarray], labels: np.ndarray, updates: int = 1000, batch: int = 16, rate: float = 0.01,
          seed: int = 7) -> ByteFilters:
    """Fit the network to texts as byte arrays with 0/1 labels; without texts it scores everything alike."""
    rng = np.random.default_rng(seed)
    model = ByteFilters.random(rng)
    if not len(texts):
        model.weight[:] = 0
        return model
    share = np.clip(np.mean(labels), 0.01, 0.99)
    model.bias[:] = np.log(share / (1 - share))
    adam = Adam(model.parameters(), rate)
    for update in range(updates):
        adam.rate = rate * (1 - update / updates)
        pick = rng.integers(0, len(texts), batch)
        adam.update(model.gradients([texts[i] for i in pick], labels[pick]))
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, longest: int) -> DataFrame:
    """Up to `rows` labelled texts of at most `longest` characters, by the hash of their id: `text`, `label`."""
    known = labels.select("doc_id", F.col(label).cast("double").alias("label"), F.xxhash64("doc_id").alias("order")).filter("label is not null")
    return (docs.filter(F.length("text") <= longest).select("doc_id", "text")
            .join(F.broadcast(lowest(known, rows, "label")), "doc_id").select("doc_id", "text", "label"))


def _score(model: ByteFilters) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in blocks(batches):
            data, offsets = string_bytes(batch.column("text"))
            scores = model.scores([data[a:b] for a, b in zip(offsets[:-1], offsets[1:])])
            yield pa.RecordBatch.from_arrays([batch.column("carried"), pa.array(scores, pa.float64())], ["carried", "score"])
    return run


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = 6000, longest: int = 8000) -> DataFrame:
    """The probability that each document has label 1, from its whole text.

    The network is trained on at most `rows` rows of `labels` (`doc_id` and `label`), texts longer than `longest`
    characters left out; every document is then scored over all its bytes. Returns the columns of `docs` except
    `text`, with `score` added or replaced. NULL texts score as empty ones, rows with equal texts alike.
    """
    sample = labelled_sample(docs, labels, label, rows, longest).toPandas().sort_values(["doc_id", "label"])
    model = train([np.frombuffer(t.encode(), dtype=np.uint8) for t in sample["text"]], sample["label"].to_numpy(np.float32))
    carried = F.struct(*(c for c in docs.columns if c not in ("text", "score"))).alias("carried")
    texts = docs.select(carried, in_text().alias("text"))
    kind = texts.schema["carried"].dataType.simpleString()
    return texts.mapInArrow(_score(model), f"carried {kind}, score double").select("carried.*", "score")
