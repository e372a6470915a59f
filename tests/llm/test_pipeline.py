"""Every stage of the corpus pipeline on small invented documents with odd rows and columns of clashing names."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

EXTRA = ("score", "whole", "lang_pred", "n_words", "n_removed", "key", "class_id", "row")
SCHEMA = "doc_id long, text string, lang string, n_chars int, " + ", ".join(f"{c} string" for c in EXTRA)


def _prose(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choice(list(letters), 7)) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = np.random.default_rng(4)
    base, passage, item = _prose(rng, 200), _prose(rng, 40), _prose(rng, 60)
    texts = [(1, None), (2, ""), (3, "1 2 3"), (4, base), (4, base), (4, base + " more"), (None, base + " other"), (None, _prose(rng, 80)), (5, _prose(rng, 30_000)),
             (6, f"{_prose(rng, 50)}\n{passage}\n  end"), (7, f"{passage} {_prose(rng, 50)}"), (8, f"{_prose(rng, 20)} {item}")]
    texts += [(100 + i, _prose(rng, 60, "abcdefgh" if i % 2 else "stuvwxyz")) for i in range(80)]
    rows = [(i, t, (None if i is None or i < 100 else "ab"[i % 2]), len(t or ""), *EXTRA) for i, t in texts]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns and found.dtypes == docs.dtypes
        rows = found.collect()
        assert all(tuple(r[c] for c in EXTRA) == EXTRA for r in rows)
        kept[name] = sorted((r.doc_id, len((r.text or "").split())) for r in rows if r.doc_id is not None and r.doc_id < 100)
        assert stage(spark, docs.limit(0), folder).count() == 0
        docs = spark.createDataFrame(rows, docs.schema)
    assert [i for i, _ in kept["language"]] == [4, 4, 4, 5, 6, 7, 8]
    assert [i for i, _ in kept["near copies"]] == [4, 5, 6, 7, 8]
    assert dict(kept["repeated passages"]) == dict(kept["near copies"]) | {6: 51, 7: 50}
    assert [i for i, _ in kept["benchmark items"]] == [4, 5, 6, 7]
    assert docs.filter("doc_id is null").count() == 1 and docs.filter("n_chars <> length(text)").count() == 0


def test_run_packs_what_is_left(spark, folder):
    packed = pipeline.run(spark, folder)
    filled = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"))
    assert packed.filter("doc_id in (1, 2, 3, 8)").count() == 0 and packed.filter("doc_id = 5").count() > 50
    assert filled.filter("n > 1024").count() == 0
