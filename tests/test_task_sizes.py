"""Joins and groups with about as many keys as rows get more partitions as a table grows. All rows are made up."""

import re

import pytest
from conftest import make_tables

from basketlens.operators import spreading
from basketlens.plans import baskets, models, operations, quality


@pytest.fixture(autouse=True)
def small_partitions(monkeypatch):
    monkeypatch.setattr(spreading, "ROWS", 20)


def partitions(df, *keys):
    """How many partitions the plan hashes these columns into."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {int(n) for n in re.findall(r"hashpartitioning\(" + ", ".join(rf"{k}#\d+L?" for k in keys) + r", (\d+)\)", plan)}


def test_return_rate_spreads_lines(spark):
    lines = spark.range(1000).selectExpr("id as order_item_id", "if(id < 900, 'a', null) as category_name")
    returns = spark.range(2000).selectExpr("id as return_id", "id div 10 * 10 as order_item_id")
    found = operations.return_rate_by_category(lines.union(lines), returns)
    assert 100 in partitions(found, "order_item_id")
    assert {r.category_name: (r.returns_count, r.sold_order_items) for r in found.collect()} == {"a": (1800, 900), None: (200, 100)}


def test_products_bought_together_spreads_orders_and_pairs(spark):
    lines = spark.range(1200).selectExpr("id div 2 as order_id", "id % 2 + 2 * (id div 400) as product_id")
    found = baskets.products_bought_together(lines)
    assert 60 in partitions(found, "order_id") and 30 in partitions(found, "product_id", "other_product_id")
    assert {(r.product_id, r.other_product_id): (r.orders_together, r.confidence, r.lift) for r in found.collect()} == {
        pair: (200, 1.0, 3.0) for p in (0, 2, 4) for pair in ((p, p + 1), (p + 1, p))}


def test_key_checks_spread_rows(spark):
    t = make_tables(spark, shop_orders=[dict(order_id=i) for i in range(500)], payments=[dict(payment_id=i, order_id=i) for i in range(1000)])
    found = quality.foreign_key_violations(t)
    assert 50 in partitions(found, "missing_value")
    assert sorted(r.missing_value for r in found.collect()) == list(range(500, 1000))
    score = quality.quality_scorecard(t)
    assert 50 in partitions(score, "payment_id")
    assert {r.check_name: r.flagged for r in score.collect()}["foreign_key_violations"] == 500


def test_training_reads_small_parts(spark, monkeypatch):
    parts = []
    monkeypatch.setattr(models, "spread", lambda df: parts.append(spreading.spread(df)) or parts[-1])
    rows = spark.range(1000).selectExpr("cast(id as double) as x", "cast(id % 3 as string) as kind", "cast(id > 500 as double) as label")
    models._fit(rows, ["x"], ["kind"], "label")
    assert parts[0].rdd.getNumPartitions() == 50


def test_lines_of_a_best_seller_are_spread(spark):
    t = make_tables(spark, order_items=[dict(order_item_id=i or None, order_id=i, product_id=7) for i in range(200)],
                    products=[dict(product_id=7, category_id=3)], shop_orders=[dict(order_id=1)])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = models.line_features(t.order_items, t.products, t.shop_orders, t.item_returns)
        assert partitions(found, "product_id", "_piece") and not partitions(found, "product_id")
        assert [r.category_key for r in found.collect()] == ["3"] * 200
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
