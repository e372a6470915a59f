"""Approximate reports stay within their stated error bounds of the exact answers."""

import math
import os

from pyspark.sql import functions as F

from basketlens.plans import anomalies
from basketlens.sources.tables import load_tables


def _orders(spark, data_root):
    return load_tables(spark, os.path.join(data_root, "sf0.01")).shop_orders


def test_monthly_active_customers_within_two_percent(spark, data_root):
    o = _orders(spark, data_root)
    exact = {r.m: r.c for r in o.groupBy(F.date_format("order_date", "yyyy-MM").alias("m"))
             .agg(F.count_distinct("customer_id").alias("c")).collect()}
    approx = {r.order_month: r.approx_active_customers for r in anomalies.approx_monthly_active_customers(o).collect()}
    assert set(exact) == set(approx)
    for m, c in exact.items():
        assert abs(approx[m] - c) <= 0.02 * c


def test_quantiles_within_rank_bounds(spark, data_root):
    o = _orders(spark, data_root)
    vals = sorted(r.order_total_gbp for r in o.where("order_total_gbp IS NOT NULL").collect())
    n = len(vals)
    rows = anomalies.approx_order_value_quantiles(o).orderBy("quantile").collect()
    assert [r.quantile for r in rows] == [0.5, 0.9, 0.99]
    for r in rows:
        lo = max(0, math.floor((r.quantile - 0.01) * n))
        hi = min(n - 1, math.ceil((r.quantile + 0.01) * n) - 1)
        assert vals[lo] <= r.order_total_gbp <= vals[hi]


def test_p99_threshold_within_rank_bounds(spark, data_root):
    o = _orders(spark, data_root)
    vals = sorted(r.order_total_gbp for r in o.where("order_total_gbp IS NOT NULL").collect())
    n = len(vals)
    got = anomalies.approx_orders_above_p99(o).collect()
    must = sum(1 for v in vals if v >= vals[math.ceil(0.991 * n) - 1])
    never = vals[math.floor(0.989 * n)]
    assert len(got) >= must
    assert all(r.order_total_gbp >= never for r in got)
