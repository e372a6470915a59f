"""Physical plans stay in the JVM and never funnel orders or customers through one task."""

import os

import pytest

from basketlens import jobs

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                    "PythonUDF", "FlatMapCoGroupsInPandas")

# Reports over orders, order lines or customers whose plans move no data into one task. (One-row reports such
# as executive_kpis end in a single-partition exchange of one partial aggregate per partition, which is fine.)
NO_SINGLE_PARTITION = ["order_customer_sequence", "purchase_cadence", "customers_dedup", "cohort_retention",
                       "monthly_kpis", "orders_clean", "order_items_enriched",
                       "customer_360_profile", "customer_duplicate_merge", "product_scorecard",
                       "foreign_key_violations", "primary_key_violations", "customer_cadence_summary",
                       "order_payment_summary", "returns_refund_reconciliation"]

PLAIN_JOBS = [name for name in NO_SINGLE_PARTITION] + [
    "executive_kpis", "rfm_segments", "top_bucket_orders", "orders_above_percentile", "top_products_by_revenue_share",
    "return_reasons_ranked", "rating_by_shipping_delay", "channel_efficiency", "category_month_revenue",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_no_python_in_plan(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    assert not any(op in plan for op in PYTHON_OPERATORS)


@pytest.mark.parametrize("name", NO_SINGLE_PARTITION)
def test_no_single_partition_exchange(spark, folder, name):
    assert "SinglePartition" not in _plan(getattr(jobs, name)(spark, folder))


def test_single_partition_check_sees_a_global_window(spark, folder):
    # The month-over-month window orders the months (a calendar-bounded table) in one task, so it must show.
    assert "SinglePartition" in _plan(jobs.monthly_revenue_growth(spark, folder))
