"""Publishing the tables and the cleaning and reporting views by name for ad-hoc SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.plans import views
from basketlens.sources.tables import Tables

VIEW_PREFIX = "vw_"
VIEW_NAMES = (
    "categories_clean", "customers_dedup", "order_quality_flags", "orders_clean", "order_items_enriched",
    "order_customer_sequence", "monthly_kpis",
)


def view_frames(t: Tables) -> dict[str, DataFrame]:
    cats = views.categories_clean(t.categories)
    return {
        "categories_clean": cats,
        "customers_dedup": views.customers_dedup(t.customers),
        "order_quality_flags": views.order_quality_flags(t.shop_orders, t.payments, t.shipments),
        "orders_clean": views.orders_clean(t.shop_orders, t.payments, t.shipments),
        "order_items_enriched": views.order_items_enriched(t.order_items, t.products, cats),
        "order_customer_sequence": views.order_customer_sequence_view(t.shop_orders, t.payments, t.shipments),
        "monthly_kpis": views.monthly_kpis(views.order_facts(t.shop_orders, t.payments, t.shipments)),
    }


def register_views(spark: SparkSession, t: Tables) -> list[str]:
    """Register the ten tables under their own names and the seven views as vw_<name>, replacing older ones.

    The views are lazy: each query over a view re-plans it from the registered tables, like a database view.
    Returns the registered names.
    """
    names = []
    for name, df in t.items():
        df.createOrReplaceTempView(name)
        names.append(name)
    for name, df in view_frames(t).items():
        df.createOrReplaceTempView(VIEW_PREFIX + name)
        names.append(VIEW_PREFIX + name)
    return names


def publish_reporting_views(spark: SparkSession, t: Tables) -> DataFrame:
    """Register everything, then read the monthly KPI view back by name, in month order."""
    register_views(spark, t)
    return spark.sql(f"SELECT * FROM {VIEW_PREFIX}monthly_kpis ORDER BY order_month ASC NULLS FIRST")
