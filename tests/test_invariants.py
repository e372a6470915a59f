"""Laws that tie the reports together, and independence from the number of partitions."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from basketlens import jobs
from basketlens.plans import customers, sales, views
from basketlens.sources.tables import load_tables
from conftest import odd_folder


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    if request.param == "odd":
        return odd_folder(data_root)
    return os.path.join(data_root, request.param)


def test_monthly_revenue_sums_to_the_table_total(spark, folder):
    t = load_tables(spark, folder)
    total = t.shop_orders.agg(F.sum("order_total_gbp")).first()[0]
    assert sum(r.gross_revenue_gbp or 0 for r in sales.revenue_by_month(t.shop_orders).collect()) == total


def test_monthly_net_revenue_sums_to_the_headline(spark, folder):
    t = load_tables(spark, folder)
    facts = views.order_facts(t.shop_orders, t.payments, t.shipments)
    monthly = views.monthly_kpis(facts).collect()
    head = sales.executive_kpis(facts).first()
    assert sum(r.net_revenue_gbp or 0 for r in monthly) == head.net_revenue_gbp
    assert sum(r.gross_revenue_gbp or 0 for r in monthly) == head.gross_revenue_gbp
    assert sum(r.orders for r in monthly) == head.total_orders


def test_category_months_sum_to_category_performance(spark, folder):
    by_month = defaultdict(lambda: [0, 0])
    for r in jobs.category_month_revenue(spark, folder).collect():
        by_month[r.category_name][0] += r.revenue_gbp or 0
        by_month[r.category_name][1] += r.units_sold or 0
    perf = {r.category_name: [r.revenue_gbp or 0, r.units_sold or 0]
            for r in jobs.category_performance(spark, folder).collect()}
    assert {k: list(v) for k, v in by_month.items()} == perf


def test_channel_months_sum_to_channel_orders(spark, folder):
    months = defaultdict(int)
    for r in jobs.channel_month_kpis(spark, folder).collect():
        months[r.channel_name] += r.orders
    assert dict(months) == {r.channel_name: r.orders for r in jobs.channel_efficiency(spark, folder).collect()}


def test_customer_scores_roll_up_to_segments(spark, folder):
    t = load_tables(spark, folder)
    facts = views.order_facts(t.shop_orders, t.payments, t.shipments)
    scores = customers.customer_rfm_scores(facts).groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("n"), F.sum("monetary_gbp").alias("v"))
    want = {r.customer_segment: (r.n, r.v) for r in scores.collect()}
    got = {r.customer_segment: (r.customers, r.total_value_gbp) for r in customers.rfm_segments(facts).collect()}
    assert got == want
    groups = facts.select("customer_id").distinct().count()
    assert sum(n for n, _ in got.values()) == groups


@pytest.mark.parametrize("name", ["monthly_kpis", "customer_rfm_scores", "top_bucket_orders", "purchase_cadence",
                                  "order_anomaly_report", "return_reasons_ranked"])
def test_results_do_not_depend_on_partition_count(spark, data_root, name):
    folder = odd_folder(data_root)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(map(tuple, getattr(jobs, name)(spark, folder).collect()), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        many = sorted(map(tuple, getattr(jobs, name)(spark, folder).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
