"""Walks that reach far hosts, very long texts and many copies of one row."""

import tracemalloc

import numpy as np

from basketlens.llm import bytequality
from basketlens.llm.hostgraph import spread_trust
from basketlens.llm.substrings import cut_repeated_passages


def _page_rank(links, start, damping=0.85, steps=400):
    """Power iteration over a matrix of link weights, row by row from source to target."""
    out = links.sum(1, keepdims=True)
    moves = np.divide(links, out, out=np.zeros_like(links), where=out > 0)
    rank = start / start.sum()
    for _ in range(steps):
        rank = damping * rank @ moves + (1 - damping) * start / start.sum()
    return rank


def test_walks_reach_hosts_far_from_every_seed(spark):
    n = 20
    links = np.zeros((n, n))
    for i in range(n - 1):
        links[i, i + 1] = 1
    links[3, 7], links[9, 2] = 2, 1
    trust, distrust = np.eye(n)[0], np.eye(n)[n - 1]
    edges = spark.createDataFrame([(f"h{i}", f"h{j}", int(links[i, j])) for i, j in np.argwhere(links)],
                                  "source string, target string, weight long")
    seeds = spark.createDataFrame([(f"h{i}", float(trust[i]), float(distrust[i])) for i in range(n)], "host string, trust double, distrust double")
    got = {r.host: r for r in spread_trust(edges, seeds).collect()}
    for i, (good, bad) in enumerate(zip(_page_rank(links, trust), _page_rank(links.T, distrust))):
        assert good > 0 and bad > 0
        assert abs(got[f"h{i}"].trust - good) <= 0.03 * good
        assert abs(got[f"h{i}"].distrust - bad) <= 0.03 * bad


def test_long_texts_are_pooled_in_parts(monkeypatch):
    model = bytequality.ByteFilters.random(np.random.default_rng(3))
    text = np.random.default_rng(4).integers(0, 256, 150_001).astype(np.uint8)
    best, at = model.pooled(text, model.tables())
    monkeypatch.setattr(bytequality, "CHUNKS_AT_ONCE", 10**9)
    whole, where = model.pooled(text, model.tables())
    assert np.array_equal(best, whole) and np.array_equal(at, where)


def test_pooling_takes_little_memory():
    model = bytequality.ByteFilters.random(np.random.default_rng(3))
    text = np.zeros(8_000_000, dtype=np.uint8)
    tracemalloc.start()
    model.scores([text])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * len(text)


def test_many_copies_of_one_row(spark):
    """Each copy loses all its words; lists of positions must not pile up under the key that the copies share."""
    text = " ".join(f"w{i}" for i in range(300))
    rows = spark.range(4000).selectExpr("1L as doc_id", f"'{text}' as text").union(spark.sql("select 2L, 'a text of its own'"))
    got = cut_repeated_passages(rows).groupBy("doc_id", "n_words", "n_removed").count().collect()
    assert {tuple(r) for r in got} == {(1, 300, 300, 4000), (2, 5, 0, 1)}
