"""Name the language of documents by a bidirectional gated recurrent network over their bytes, trained in numpy.

Text is read in stretches of 64 bytes, once forwards and once backwards. At every byte the two states give a
probability for each language; a document's probabilities are the means over all of its bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.bytequality import Adam
from basketlens.llm.tables import in_text, lowest
from basketlens.llm.wordarrays import blocks, string_bytes

Batches = Iterator[pa.RecordBatch]

STRETCH = 64
TOGETHER = 2048  # stretches read side by side
UNKNOWN = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class Reader:
    """A layer of gated recurrent units in one direction; arrays hold units in rows and stretches in columns."""

    table: np.ndarray      # 3 x units by 256: what each byte adds to the update gate, reset gate and candidate
    recurrent: np.ndarray  # 3 x units by units

    def read(self, steps: np.ndarray, keep: list[tuple[np.ndarray, ...]] | None = None) -> np.ndarray:
        """The state after each step, for byte values by step and stretch; `keep` receives what training needs."""
        n = self.recurrent.shape[1]
        state = np.zeros((n, steps.shape[1]), dtype=np.float32)
        states = np.empty((len(steps), *state.shape), dtype=np.float32)
        for t, step in enumerate(steps):
            given, before = self.table[:, step], self.recurrent @ state
            gates = _sigmoid(given[: 2 * n] + before[: 2 * n])
            update, reset = gates[:n], gates[n:]
            candidate = np.tanh(given[2 * n :] + reset * before[2 * n :])
            if keep is not None:
                keep.append((state, update, reset, candidate, before[2 * n :]))
            state = states[t] = state + update * (candidate - state)
        return states

    def gradients(self, steps: np.ndarray, kept: list[tuple[np.ndarray, ...]], errors: np.ndarray) -> list[np.ndarray]:
        """Back propagation through time of the errors at each step's state."""
        n = self.recurrent.shape[1]
        to_recurrent = np.zeros_like(self.recurrent)
        given = np.empty((len(steps), 3 * n, steps.shape[1]), dtype=np.float32)
        back = np.zeros_like(errors[0])
        for t in range(len(steps) - 1, -1, -1):
            state, update, reset, candidate, before = kept[t]
            back = back + errors[t]
            to_candidate = back * update * (1 - candidate**2)
            given[t, :n] = back * (candidate - state) * update * (1 - update)
            given[t, n : 2 * n] = to_candidate * before * reset * (1 - reset)
            given[t, 2 * n :] = to_candidate
            through = np.concatenate([given[t, : 2 * n], to_candidate * reset])
            to_recurrent += through @ state.T
            back = back * (1 - update) + self.recurrent.T @ through
        order = np.argsort(steps, axis=None, kind="stable")
        value, first = np.unique(steps.ravel()[order], return_index=True)
        to_table = np.zeros_like(self.table)
        to_table[:, value] = np.add.reduceat(given.transpose(0, 2, 1).reshape(-1, 3 * n)[order], first).T
        return [to_table, to_recurrent]


@dataclass
class LanguageModel:
    languages: list[str]
    forwards: Reader
    backwards: Reader
    output: np.ndarray  # languages by 2 x units + 1

    @classmethod
    def random(cls, languages: list[str], units: int, rng: np.random.Generator) -> LanguageModel:
        normal = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
        reader = lambda: Reader(normal(0.5, 3 * units, 256), normal(units**-0.5, 3 * units, units))
        return cls(languages, reader(), reader(), normal(0.1, len(languages), 2 * units + 1))

    def parameters(self) -> list[np.ndarray]:
        return [self.forwards.table, self.forwards.recurrent, self.backwards.table, self.backwards.recurrent, self.output]

    def label(self, states: np.ndarray) -> np.ndarray:
        """Probabilities by step, language and stretch."""
        odds = np.exp(self.output[:, :-1] @ states + self.output[:, -1:])
        return odds / odds.sum(1, keepdims=True)

    def read(self, steps: np.ndarray) -> np.ndarray:
        return np.concatenate([self.forwards.read(steps), self.backwards.read(steps[::-1])[::-1]], axis=1)

    def gradients(self, steps: np.ndarray, weight: np.ndarray, answer: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weighted log loss with `answer` (language by stretch, one-hot) at every step."""
        kept_f, kept_b = [], []
        states = np.concatenate([self.forwards.read(steps, kept_f), self.backwards.read(steps[::-1], kept_b)[::-1]], axis=1)
        error = (self.label(states) - answer) * (weight / max(weight.sum(), 1e-9))[:, None, :]
        to_output = np.append(np.einsum("tlb,thb->lh", error, states, optimize=True), error.sum((0, 2))[:, None], axis=1)
        back = np.swapaxes(self.output[:, :-1], 0, 1) @ error
        n = states.shape[1] // 2
        return [*self.forwards.gradients(steps, kept_f, back[:, :n]),
                *self.backwards.gradients(steps[::-1], kept_b, back[::-1, n:]), to_output]

    def pooled(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean probabilities, text by language, over every byte of texts data[offsets[i]:offsets[i + 1]]."""
        length = np.diff(offsets)
        count = -(-length // STRETCH)
        text = np.repeat(np.arange(len(length)), count)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
        start = offsets[text] + nth * STRETCH
        total = np.zeros((len(length), len(self.languages)))
        step = np.arange(STRETCH)[:, None]
        for a in range(0, len(text), TOGETHER):
            at, end = start[a : a + TOGETHER] + step, offsets[text[a : a + TOGETHER] + 1]
            real = at < end
            found = self.label(self.read(np.where(real, data[np.minimum(at, len(data) - 1)], 0)))
            np.add.at(total, text[a : a + TOGETHER], np.einsum("tlb,tb->bl", found, real.astype(np.float32)))
        return total / np.maximum(length, 1)[:, None]


def train(pieces: list[bytes], languages: list[str], units: int = 8, updates: int = 300, batch: int = 128,
          rate: float = 0.02, seed: int = 11) -> LanguageModel:
    """Fit the network to pieces of text with their languages; rare languages weigh as much as common ones."""
    rng = np.random.default_rng(seed)
    names, answer = np.unique(np.array(languages, dtype=object).astype(str), return_inverse=True)
    model = LanguageModel.random(names.tolist(), units, rng)
    steps = np.zeros((len(pieces), STRETCH), dtype=np.uint8)
    real = np.zeros(steps.shape, dtype=np.float32)
    for i, piece in enumerate(pieces):
        steps[i, : len(piece)] = np.frombuffer(piece[:STRETCH], dtype=np.uint8)
        real[i, : len(piece)] = 1
    importance = (1 / np.bincount(answer))[answer].astype(np.float32)
    adam = Adam(model.parameters(), rate)
    for update in range(updates):
        adam.rate = rate * (1 - update / updates)
        pick = rng.integers(0, len(pieces), batch)
        adam.update(model.gradients(steps[pick].T, (real[pick] * importance[pick, None]).T, np.eye(len(names), dtype=np.float32)[:, answer[pick]]))
    return model


def labelled_pieces(docs: DataFrame, rows: int, pieces: int) -> DataFrame:
    """`pieces` stretches spread over each of up to `rows` texts of known language, by the hash of their ids."""
    spread = F.transform(F.sequence(F.lit(0), F.lit(pieces - 1)), lambda i: F.substring(
        F.col("text"), (F.length("text") * i / pieces).cast("int") + 1, F.lit(STRETCH)))
    known = docs.filter("lang is not null and text rlike '\\\\p{L}'")
    return lowest(known.select("lang", F.xxhash64("doc_id").alias("order"), spread.alias("pieces")), rows, "lang")


def _label(model: LanguageModel | None) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in blocks(batches):
            letters = batch.column("letters").to_pylist()
            if model:
                found = model.pooled(*string_bytes(batch.column("text")))
                names = [model.languages[i] if known else UNKNOWN for i, known in zip(found.argmax(1), letters)]
                score = np.where(letters, np.clip(found.max(1), 0, 1), 0.0)
            else:
                names = [None if known else UNKNOWN for known in letters]
                score = [None if known else 0.0 for known in letters]
            yield pa.RecordBatch.from_arrays([batch.column("carried"), pa.array(names, pa.string()), pa.array(score, pa.float64())],
                                             ["carried", "lang_pred", "score"])
    return run


def name_languages(docs: DataFrame, known: DataFrame, rows: int = 4000, pieces: int = 8) -> DataFrame:
    """The most probable language of every whole text in `docs`, as `lang_pred`, and its probability, `score`.

    The network learns from at most `rows` rows of `known` (`doc_id`, `text`, `lang`), `pieces` stretches of each. Texts that
    are NULL or hold no letter are `und` with score 0; if no language is known, all others get NULL. Returns the
    columns of `docs` except `text`, those two added or replaced; equal texts get equal answers.
    """
    sample = labelled_pieces(known, rows, pieces).collect()
    parts = [(part.encode()[:STRETCH], row.lang) for row in sample for part in row.pieces if part]
    model = train([p for p, _ in parts], [lang for _, lang in parts]) if parts else None
    carried = F.struct(*(c for c in docs.columns if c not in ("text", "lang_pred", "score"))).alias("carried")
    texts = docs.select(carried, in_text().alias("text")).withColumn("letters", F.col("text").rlike(r"\p{L}"))
    kind = texts.schema["carried"].dataType.simpleString()
    return texts.mapInArrow(_label(model), f"carried {kind}, lang_pred string, score double").select("carried.*", "lang_pred", "score")
