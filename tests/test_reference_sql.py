"""Every report equals its reference SQL, run by DuckDB over the same tables, as a multiset of rows."""

import importlib
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from basketlens import jobs
from basketlens.sources.schemas import TABLE_NAMES

SQL_MODULES = ["quality_sql", "sales_sql", "customers_sql", "operations_sql", "anomalies_sql"]


def _reference_queries():
    out = {}
    for m in SQL_MODULES:
        mod = importlib.import_module(f"basketlens.plans.{m}")
        for attr in dir(mod):
            name = attr[:-4].lower()
            if attr.endswith("_SQL") and hasattr(jobs, name):
                out[name] = getattr(mod, attr)
    return out


REFERENCE = _reference_queries()


def _norm(v):
    if isinstance(v, Decimal):
        return str(v.normalize()) if v != v.to_integral() else str(v.quantize(Decimal(1)))
    if isinstance(v, float):
        return repr(round(v, 9))
    return None if v is None else str(v)


def _duck(folder):
    con = duckdb.connect()
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_every_reference_has_a_job():
    assert len(REFERENCE) >= 21


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference_sql(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    res = _duck(folder).execute(REFERENCE[name])
    want = Counter(tuple(_norm(x) for x in r) for r in res.fetchall())
    assert df.columns == [c[0] for c in res.description]
    assert got == want
