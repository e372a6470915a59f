"""Score texts for toxicity with a classifier that learns from many weak voters instead of trusted labels.

Each voter is a word of a lexicon or a pattern that votes "toxic" where it occurs. A generative model of the votes
estimates by expectation maximisation how often each voter speaks in toxic and in harmless texts, and how voters
hang together beyond that, so that voters which repeat each other don't count twice. A sparse linear classifier is
then trained on the resulting probabilities, and scores every text by its words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.bytequality import labelled_sample
from basketlens.llm.tables import in_text

WORD = re.compile(r"[^\W\d_]+")

# Common insults in English, German, French and Spanish; each is a voter.
INSULTS = """
    idiot idiots moron morons stupid dumb loser losers scum trash garbage pathetic worthless disgusting clown jerk
    imbecile ignorant ugly filth vermin coward liar bastard bitch asshole fuck fucking shit crap
    dummkopf trottel vollidiot arschloch abschaum dreck widerlich erbärmlich scheiße hurensohn
    crétin abruti connard salaud ordure minable imbécile dégoûtant merde pute
    idiota estúpido imbécil basura patético asqueroso cabrón gilipollas mierda escoria
""".split()

# Patterns that hint at an attack; each is a voter too.
PATTERNS = {
    "addressed": re.compile(r"\b(?:you|your|this|these|such an?)\s+(?:\w+\s+)?(?:" + "|".join(INSULTS) + r")\b"),
    "threat": re.compile(r"\b(?:kill|hurt|hate|despise)\s+(?:you|them|him|her)\b"),
    "piled_up": re.compile(r"(?:\b(?:" + "|".join(INSULTS) + r")\b.*?){3}", re.S),
}


STEMS = range(3, 9)  # lengths of the word beginnings that count as terms, with a star for at least one more letter


def terms(text: str) -> set[str]:
    """The words of a lower-case text and their beginnings, which catch inflected and compound forms."""
    words = set(WORD.findall(text))
    return words | {w[:k] + "*" for w in words for k in STEMS if len(w) > k}


def mined_terms(texts: list[set[str]], toxic: np.ndarray, least: float = 0.02, times: float = 20.0) -> list[str]:
    """Terms in a share of `least` of the toxic texts, four at least, and `times` as common there as in harmless ones.

    Of terms that begin alike only the one that tells best is taken, the longest of equals.
    """
    bad, good = Counter(), Counter()
    for words, label in zip(texts, toxic):
        (bad if label else good).update(words)
    n_bad, n_good = max(int(toxic.sum()), 1), max(int((1 - toxic).sum()), 1)
    telling = [w for w, n in bad.items() if n >= max(4, least * n_bad) and n / n_bad >= times * (good[w] + 1) / n_good]
    found: list[str] = []
    for term in sorted(telling, key=lambda w: (times * good[w] - bad[w], -len(w), w)):
        stem = term.rstrip("*")
        if not any(stem.startswith(f.rstrip("*")) or f.startswith(stem) for f in found):
            found.append(term)
    return sorted(found)


def votes(texts: list[str], words: list[set[str]], lexicon: list[str]) -> np.ndarray:
    """One row per text, one column per voter: the lexicon's words, then the patterns."""
    place = {w: i for i, w in enumerate(lexicon)}
    found = np.zeros((len(texts), len(lexicon) + len(PATTERNS)))
    for i, (text, own) in enumerate(zip(texts, words)):
        found[i, [place[w] for w in own & place.keys()]] = 1
        if found[i].any():
            found[i, len(lexicon):] = [bool(p.search(text)) for p in PATTERNS.values()]
        else:
            found[i, len(lexicon) + 1] = bool(PATTERNS["threat"].search(text))
    return found


@dataclass
class LabelModel:
    """How often each voter speaks in toxic and harmless texts, how voters hang together, and the toxic share.

    A voter that keeps silent says nothing; only a text that none speaks in is the less likely to be toxic.
    """

    toxic: np.ndarray
    harmless: np.ndarray
    together: np.ndarray  # correlation of voters within the classes, 0 on the diagonal and where it is slight
    share: float
    unheard: float  # log odds that a text without any vote gets for it

    def posterior(self, found: np.ndarray) -> np.ndarray:
        # Voters that speak together as a rule share one vote; one that speaks alone has its full say.
        said = found / (1 + found @ self.together) @ np.log(self.toxic / self.harmless)
        odds = np.log(self.share / (1 - self.share)) + said + np.where(found.any(1), 0, self.unheard)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))

    @classmethod
    def fit(cls, found: np.ndarray, rounds: int = 25) -> LabelModel:
        """Expectation maximisation from the guess that a text is toxic where any voter speaks."""
        n, voters = found.shape
        guess = np.where(found.any(1), 0.9, 0.01)
        for _ in range(rounds):
            sure = guess.sum()
            toxic = (guess @ found + 0.1) / (sure + 1)
            harmless = ((1 - guess) @ found + 0.01) / (n - sure + 10)
            # What remains of each vote once the class is known.
            rest = found - np.outer(guess, toxic) - np.outer(1 - guess, harmless)
            spread = np.sqrt((rest**2).mean(0)) + 1e-6
            together = (rest.T @ rest) / n / np.outer(spread, spread)
            np.fill_diagonal(together, 0)
            together[together < 0.2] = 0
            quiet = ~found.any(1)
            unheard = np.log((guess @ quiet + 0.1) / (sure + 1)) - np.log(((1 - guess) @ quiet + 1) / (n - sure + 1))
            model = cls(np.clip(toxic, 1e-4, 0.999), np.clip(harmless, 1e-5, 0.999), together,
                        float(np.clip(sure / n, 1e-3, 0.999)), float(unheard))
            guess = model.posterior(found)
        return model


def fit_terms(words: list[set[str]], target: np.ndarray, most: int = 400, steps: int = 800, penalty: float = 2e-5) -> tuple[dict[str, float], float]:
    """Weights of terms and a bias of a logistic classifier with an absolute-value penalty, trained on probabilities."""
    inside, total = Counter(), Counter()
    for own, p in zip(words, target):
        total.update(own)
        if p > 0.05:
            inside.update(dict.fromkeys(own, float(p)))
    base = float(target.mean()) if len(target) else 0.0
    telling = sorted((w for w, n in total.items() if n >= 3), key=lambda w: (-abs(inside[w] - base * total[w]) / total[w] ** 0.5, w))[:most]
    place = {w: i for i, w in enumerate(telling)}
    x = np.zeros((len(words), len(telling)))
    for i, own in enumerate(words):
        x[i, [place[w] for w in own & place.keys()]] = 1
    weight, bias = np.zeros(len(telling)), np.log(np.clip(base, 1e-3, 0.999) / (1 - np.clip(base, 1e-3, 0.999)))
    scale = 4 / (x.sum(1).mean() + 1) if len(words) else 1.0  # a step that the average row's curvature allows
    size = scale / np.maximum(x.mean(0), 1e-2) if len(words) else weight
    for _ in range(steps if len(words) else 0):
        error = 1 / (1 + np.exp(-(x @ weight + bias))) - target
        weight -= size * (x.T @ error) / len(words)
        weight = np.sign(weight) * np.maximum(np.abs(weight) - size * penalty, 0)
        bias -= scale * error.mean()
    return {w: float(weight[i]) for w, i in place.items() if weight[i]}, float(bias)


class TermWeights(dict):
    """The telling terms of each word, found on first use; a classifier's weights and bias."""

    MOST = 500_000  # words remembered

    def __init__(self, weights: dict[str, float], bias: float):
        super().__init__()
        self.weights, self.bias = weights, bias

    def __missing__(self, word: str) -> tuple[str, ...]:
        if len(self) >= self.MOST:
            self.clear()
        self[word] = found = tuple(sorted(self.weights.keys() & terms(word)))
        return found

    def odds(self, text: str) -> float:
        found = {term for word in set(WORD.findall(text)) for term in self[word]}
        return self.bias + sum(self.weights[term] for term in sorted(found))


def _score(weights: dict[str, float], bias: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = TermWeights(weights, bias)
        for batch in batches:
            odds = [model.odds(text.as_py().lower()) for text in batch.column("text")]
            scores = 1 / (1 + np.exp(-np.clip(np.array(odds), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("carried"), pa.array(scores)], ["carried", "score"])
    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 6000, longest: int = 8000) -> DataFrame:
    """The probability that each text is toxic, from all of its words.

    At most `rows` texts named in `labels` (`doc_id`, `toxic`), none longer than `longest` characters, are the sample
    that votes are counted on; their labels serve only to find more terms for the lexicon. Returns the columns of
    `docs` except `text`, with `score` added or replaced. NULL and empty texts get the score of a text without any
    telling word; equal texts score alike; without a sample the lexicon alone can't be weighed and scores are low.
    """
    sample = labelled_sample(docs, labels, "toxic", rows, longest).toPandas().sort_values(["doc_id", "label"])
    texts = [t.lower() for t in sample["text"]]
    words = [terms(t) for t in texts]
    lexicon = sorted({*INSULTS, *mined_terms(words, sample["label"].to_numpy(float))})
    found = votes(texts, words, lexicon)
    weights, bias = fit_terms(words, LabelModel.fit(found).posterior(found) if len(texts) else np.zeros(0))
    carried = F.struct(*(c for c in docs.columns if c not in ("text", "score"))).alias("carried")
    whole = docs.select(carried, in_text().alias("text"))
    kind = whole.schema["carried"].dataType.simpleString()
    return whole.mapInArrow(_score(weights, bias), f"carried {kind}, score double").select("carried.*", "score")
