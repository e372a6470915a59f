"""The whole analysis end to end: clean views, every business report, each written to its own output.

The shared intermediate results (per-order facts, enriched order lines, surviving customers, order quality flags)
are written once to the output folder and every report reads them back, so each is computed once and a lost
executor recomputes only from stored data, not from the raw tables.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.plans import anomalies, customers, operations, quality, sales, views
from basketlens.session import scratch_path
from basketlens.sources.tables import Tables


def _materialise(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.parquet(path)


def report_builders(t: Tables, facts: DataFrame, enriched: DataFrame, survivors: DataFrame,
                    flags: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    o = t.shop_orders
    return {
        "table_row_counts": lambda: quality.table_row_counts(t),
        "duplicate_customer_emails": lambda: quality.duplicate_customer_emails(t.customers),
        "category_name_mismatches": lambda: quality.category_name_mismatches(t.categories),
        "missing_customer_fields": lambda: quality.missing_customer_fields(t.customers),
        "missing_payment_methods": lambda: quality.missing_payment_methods(t.payments),
        "missing_review_text": lambda: quality.missing_review_text(t.reviews),
        "payment_exceptions": lambda: quality.payment_exceptions(t.payments, o),
        "shipping_sequence_exceptions": lambda: quality.shipping_sequence_exceptions(t.shipments, o),
        "discount_exceptions": lambda: quality.discount_exceptions(t.order_items),
        "monthly_kpis": lambda: views.monthly_kpis(facts),
        "top_orders": lambda: sales.top_orders(o),
        "orders_by_status": lambda: sales.orders_by_status(o),
        "revenue_by_month": lambda: sales.revenue_by_month(o),
        "avg_order_value_by_region": lambda: sales.avg_order_value_by_region(o),
        "category_performance": lambda: sales.category_performance(enriched),
        "top_customers": lambda: customers.top_customers(survivors, facts),
        "above_average_orders": lambda: sales.above_average_orders(o),
        "return_rate_by_category": lambda: operations.return_rate_by_category(enriched, t.item_returns),
        "monthly_revenue_growth": lambda: sales.monthly_revenue_growth(facts),
        "repeat_rate_by_acquisition_channel": lambda: customers.repeat_rate_by_acquisition_channel(
            survivors, facts, t.marketing_channels),
        "rfm_segments": lambda: customers.rfm_segments(facts),
        "purchase_cadence": lambda: customers.purchase_cadence(facts),
        "top_products_by_revenue_share": lambda: sales.top_products_by_revenue_share(enriched),
        "cohort_retention": lambda: customers.cohort_retention(facts),
        "shipping_speed_kpis": lambda: operations.shipping_speed_kpis(t.shipments, o),
        "rating_by_shipping_delay": lambda: operations.rating_by_shipping_delay(t.reviews, t.shipments, o),
        "return_reasons_ranked": lambda: operations.return_reasons_ranked(t.item_returns),
        "channel_efficiency": lambda: sales.channel_efficiency(facts, t.marketing_channels),
        "executive_kpis": lambda: sales.executive_kpis(facts),
        "repeat_customer_rate": lambda: customers.repeat_customer_rate(facts),
        "orders_above_percentile": lambda: anomalies.orders_above_percentile(o),
        "top_bucket_orders": lambda: anomalies.top_bucket_orders(o),
        "manual_review_orders": lambda: anomalies.manual_review_orders(flags),
        "duplicate_order_signatures": lambda: anomalies.duplicate_order_signatures(o),
    }


def full_business_report(spark: SparkSession, t: Tables, out_dir: str | None = None) -> DataFrame:
    """Write every report to `<out_dir>/<report>` and return (report_name, rows, path) read back from storage."""
    out = out_dir or scratch_path(spark, "business-report")
    shared = os.path.join(out, "_shared")
    facts = _materialise(spark, views.order_facts(t.shop_orders, t.payments, t.shipments),
                         os.path.join(shared, "order_facts"))
    cats = views.categories_clean(t.categories)
    enriched = _materialise(spark, views.order_items_enriched(t.order_items, t.products, cats),
                            os.path.join(shared, "order_items_enriched"))
    survivors = _materialise(spark, views.customers_dedup(t.customers), os.path.join(shared, "customers_dedup"))
    flags = _materialise(spark, views.order_quality_flags_weighted(t.shop_orders, t.payments, t.shipments),
                         os.path.join(shared, "order_quality_flags"))
    results = []
    for name, build in report_builders(t, facts, enriched, survivors, flags).items():
        path = os.path.join(out, name)
        build().write.parquet(path)
        results.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
            .select(F.lit(name).alias("report_name"), "rows", F.lit(path).alias("path"))
        )
    out_df = results[0]
    for r in results[1:]:
        out_df = out_df.unionByName(r)
    return out_df
