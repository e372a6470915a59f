"""Repetitive runs against a search over all periods, on small invented texts."""

import numpy as np
import pytest

from basketlens.llm.periodicruns import collapse_runs, occurrences, runs_of
from basketlens.llm.queries import run_digests


def _all_runs(words, shortest=12):
    """Try every period at every word; of equal stretches the smallest period counts."""
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(shortest, 2 * period) and end > start:
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def _collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def _texts(rng, n):
    """Few different words, often made periodic and then disturbed."""
    for _ in range(n):
        words = rng.integers(0, rng.integers(2, 6), rng.integers(0, 250)).astype(str)
        if len(words) and rng.random() < 0.7:
            words = np.resize(words[: rng.integers(1, len(words) + 1)], len(words))
            words[rng.integers(0, len(words), rng.integers(0, 4))] = "odd"
        yield words.tolist()


def test_runs_equal_a_search_over_all_periods(spark):
    texts = [*_texts(np.random.default_rng(8), 150), ["la"] * 5000, [str(i % 700) for i in range(5000)]]
    docs = spark.createDataFrame([(i, " \n".join(w), "clash") for i, w in enumerate(texts)], "doc_id long, text string, runs string")
    rows = {r.doc_id: r for r in collapse_runs(docs.repartition(3)).collect()}
    for i, words in enumerate(texts):
        want = _all_runs(words) if i < 150 else [(0, 5000, (1, 700)[i - 150])]
        assert [tuple(r) for r in rows[i].runs] == want
        assert rows[i].collapsed == _collapsed(words, want)


def test_runs_stay_within_a_text():
    ids, text = np.tile(np.arange(10), 4), np.repeat(np.arange(4), 10)
    assert len(runs_of(ids, text)) == 0 and runs_of(ids, text * 0).tolist() == [[0, 40, 10]]


@pytest.mark.parametrize("largest", [3, 10**8])
def test_occurrences_are_exact(largest):
    rng = np.random.default_rng(2)
    block, window = rng.integers(0, largest, (20, 4)), rng.integers(0, largest, (20, 30))
    window[:, 7:11] = block
    want = [[(w[i : i + 4] == b).all() for i in range(27)] for b, w in zip(block, window)]
    assert (occurrences(block, window) == want).all()


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \t\n"), (None, "a " * 12), (4, "a " * 12), (4, "a " * 12), (5, "a " * 11), (6, "é 😀 ü " * 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in run_digests(docs).collect()), key=repr)
    none = (0, None, None, None, None)
    once = (1, 0, 12, 1, 12000)
    assert found == sorted([(1, *none), (2, *none), (3, *none), (None, *once), (4, *once), (4, *once), (5, *none), (6, 1, 0, 12, 2, 6000)], key=repr)
    assert collapse_runs(docs.limit(0)).count() == 0
