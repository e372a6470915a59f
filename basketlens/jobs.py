"""Runnable jobs: each takes a SparkSession and the folder holding the ten tables and returns a DataFrame.

These are the entry points a scheduler or the command line calls. The DataFrame-level logic lives in
`basketlens.plans`; a job only reads the tables it needs and wires the views together.
"""

from __future__ import annotations

import datetime as dt
import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from basketlens.plans import (anomalies, baskets, complaints, customers, demand, journeys, ledger, models, operations, profit, quality,
                              recommendations, report, sales, segments, views)
from basketlens.sources import catalog, redaction, typed
from basketlens.streaming import queries as streams
from basketlens.sources.tables import Tables, load_tables


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    return load_tables(spark, data_dir)


# --- views --------------------------------------------------------------------------------------------------


def categories_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One display name per category, with known raw spellings mapped to the standard names."""
    return views.categories_clean(_tables(spark, data_dir).categories)


def customers_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The surviving account of every normalised email, for customer-level reporting."""
    return views.customers_dedup(_tables(spark, data_dir).customers)


def order_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with its payments and shipments and four 0/1 data-quality flags."""
    t = _tables(spark, data_dir)
    return views.order_quality_flags(t.shop_orders, t.payments, t.shipments)


def orders_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned order fact: trimmed ship location, defaulted payment fields, net revenue, review flag."""
    t = _tables(spark, data_dir)
    return views.orders_clean(t.shop_orders, t.payments, t.shipments)


def order_items_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with product, clean category and a gross profit proxy."""
    t = _tables(spark, data_dir)
    return views.order_items_enriched(t.order_items, t.products, views.categories_clean(t.categories))


def order_customer_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned order rows numbered per customer in date order, to separate first and repeat orders."""
    t = _tables(spark, data_dir)
    return views.order_customer_sequence(t.shop_orders, t.payments, t.shipments)


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, active customers, gross and net revenue and average order value per month."""
    t = _tables(spark, data_dir)
    return views.monthly_kpis(views.order_facts(t.shop_orders, t.payments, t.shipments))


def _facts(t: Tables) -> DataFrame:
    return views.order_facts(t.shop_orders, t.payments, t.shipments)


def _enriched(t: Tables) -> DataFrame:
    return views.order_items_enriched(t.order_items, t.products, views.categories_clean(t.categories))


# --- data quality ---------------------------------------------------------------------------------------------


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each of the ten tables, as a first profile of a load."""
    return quality.table_row_counts(_tables(spark, data_dir))


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values that are NULL or repeated, per table."""
    return quality.primary_key_violations(_tables(spark, data_dir))


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose foreign key matches no parent row, for every relationship."""
    return quality.foreign_key_violations(_tables(spark, data_dir))


def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values longer than their column's declared width, per table and column."""
    return quality.type_violations(_tables(spark, data_dir))


def duplicate_customer_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised emails shared by several accounts: the duplicate customers."""
    return quality.duplicate_customer_emails(_tables(spark, data_dir).customers)


def category_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories whose curated and raw names really differ."""
    return quality.category_name_mismatches(_tables(spark, data_dir).categories)


def missing_customer_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers lack a city or an email."""
    return quality.missing_customer_fields(_tables(spark, data_dir).customers)


def missing_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many payments lack a payment method."""
    return quality.missing_payment_methods(_tables(spark, data_dir).payments)


def missing_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many reviews lack a body."""
    return quality.missing_review_text(_tables(spark, data_dir).reviews)


def payment_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments refunded beyond what was paid, or failed yet paid, with the order total."""
    t = _tables(spark, data_dir)
    return quality.payment_exceptions(t.payments, t.shop_orders)


def shipping_sequence_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments dispatched before the order or delivered before dispatch."""
    t = _tables(spark, data_dir)
    return quality.shipping_sequence_exceptions(t.shipments, t.shop_orders)


def discount_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines discounted by more than their gross value."""
    return quality.discount_exceptions(_tables(spark, data_dir).order_items)


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows or values each data-quality check flags, in one job."""
    return quality.quality_scorecard(_tables(spark, data_dir))


# --- sales ----------------------------------------------------------------------------------------------------


def top_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest orders by total."""
    return sales.top_orders(_tables(spark, data_dir).shop_orders)


def orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows per status as stored."""
    return sales.orders_by_status(_tables(spark, data_dir).shop_orders)


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows and gross revenue per month of the raw order table."""
    return sales.revenue_by_month(_tables(spark, data_dir).shop_orders)


def avg_order_value_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average order value per ship region as stored."""
    return sales.avg_order_value_by_region(_tables(spark, data_dir).shop_orders)


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and profit proxy per clean category."""
    return sales.category_performance(_enriched(_tables(spark, data_dir)))


def above_average_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose total exceeds the mean order total."""
    return sales.above_average_orders(_tables(spark, data_dir).shop_orders)


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly net revenue and its change over the previous listed month."""
    return sales.monthly_revenue_growth(_facts(_tables(spark, data_dir)))


def top_products_by_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-selling products with their share of all product revenue and a dense rank."""
    return sales.top_products_by_revenue_share(_enriched(_tables(spark, data_dir)))


def channel_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order KPIs per marketing channel of the order."""
    t = _tables(spark, data_dir)
    return sales.channel_efficiency(_facts(t), t.marketing_channels)


def channel_month_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order KPIs per marketing channel and month."""
    t = _tables(spark, data_dir)
    return sales.channel_month_kpis(_facts(t), t.marketing_channels)


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of headline KPIs for the whole period."""
    return sales.executive_kpis(_facts(_tables(spark, data_dir)))


def category_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line revenue and units per clean category and order month."""
    t = _tables(spark, data_dir)
    return sales.category_month_revenue(_enriched(t), t.shop_orders)


def region_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and gross revenue per cleaned ship region and month."""
    return sales.region_month_revenue(_tables(spark, data_dir).shop_orders)


# --- customers ------------------------------------------------------------------------------------------------


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surviving accounts with the highest net revenue."""
    t = _tables(spark, data_dir)
    return customers.top_customers(views.customers_dedup(t.customers), _facts(t))


def repeat_rate_by_acquisition_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of surviving accounts that ordered more than once, per acquisition channel."""
    t = _tables(spark, data_dir)
    return customers.repeat_rate_by_acquisition_channel(
        views.customers_dedup(t.customers), _facts(t), t.marketing_channels
    )


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and value per recency-frequency-monetary segment (recency scored as in the original analysis)."""
    return customers.rfm_segments(_facts(_tables(spark, data_dir)))


def rfm_segments_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM segments with recent buyers scoring highest on recency."""
    return customers.rfm_segments(_facts(_tables(spark, data_dir)), recent_scores_high=True)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's RFM values, quartiles, score and segment, for targeting."""
    return customers.customer_rfm_scores(_facts(_tables(spark, data_dir)))


def purchase_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between each order row and the customer's previous one."""
    return customers.purchase_cadence(_facts(_tables(spark, data_dir)))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers per first-order month and months since."""
    return customers.cohort_retention(_facts(_tables(spark, data_dir)))


def cohort_retention_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort retention as a share of each cohort's first month."""
    return customers.cohort_retention_rates(customers.cohort_retention(_facts(_tables(spark, data_dir))))


def repeat_customer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of ordering customers with more than one order."""
    return customers.repeat_customer_rate(_facts(_tables(spark, data_dir)))


def customer_cadence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repeat customer: orders, mean and longest gap between orders."""
    return customers.customer_cadence_summary(_tables(spark, data_dir).shop_orders)


def customer_360_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per account: dedup status, orders, spend, returns and reviews."""
    t = _tables(spark, data_dir)
    return customers.customer_360_profile(
        t.customers, views.customers_dedup(t.customers), t.shop_orders, t.item_returns, t.reviews
    )


def customer_duplicate_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order mapped to the surviving account of its customer's email."""
    t = _tables(spark, data_dir)
    return customers.customer_duplicate_merge(t.shop_orders, t.customers, views.customers_dedup(t.customers))


# --- operations -----------------------------------------------------------------------------------------------


def return_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned lines as a share of sold lines, per clean category."""
    t = _tables(spark, data_dir)
    return operations.return_rate_by_category(_enriched(t), t.item_returns)


def shipping_speed_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average dispatch and transit days and the late-dispatch rate."""
    t = _tables(spark, data_dir)
    return operations.shipping_speed_kpis(t.shipments, t.shop_orders)


def carrier_delivery_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatch and transit speed and late-dispatch rate per carrier."""
    t = _tables(spark, data_dir)
    return operations.carrier_delivery_kpis(t.shipments, t.shop_orders)


def carrier_month_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatch and transit speed and late-dispatch rate per carrier and order month."""
    t = _tables(spark, data_dir)
    return operations.carrier_month_kpis(t.shipments, t.shop_orders)


def rating_by_shipping_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count and average rating by dispatch delay bucket."""
    t = _tables(spark, data_dir)
    return operations.rating_by_shipping_delay(t.reviews, t.shipments, t.shop_orders)


def return_reasons_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and refund value per reason, dense-ranked."""
    return operations.return_reasons_ranked(_tables(spark, data_dir).item_returns)


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: units, revenue, returns, reviews and average rating."""
    t = _tables(spark, data_dir)
    return operations.product_scorecard(t.products, t.order_items, t.item_returns, t.reviews)


def order_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order with its payments collapsed, free of join fan-out."""
    return operations.order_payment_summary(_tables(spark, data_dir).payments)


def returns_refund_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose item-level return refunds disagree with their payment refunds."""
    t = _tables(spark, data_dir)
    return operations.returns_refund_reconciliation(t.item_returns, t.payments)


# --- anomalies ------------------------------------------------------------------------------------------------


def orders_above_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders at or above the exact 99th percentile of order total."""
    return anomalies.orders_above_percentile(_tables(spark, data_dir).shop_orders)


def top_bucket_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders in the top of 100 equal-count buckets by order total."""
    return anomalies.top_bucket_orders(_tables(spark, data_dir).shop_orders)


def manual_review_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows raising any quality flag, for manual review."""
    t = _tables(spark, data_dir)
    return anomalies.manual_review_orders(views.order_quality_flags_weighted(t.shop_orders, t.payments, t.shipments))


def duplicate_order_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer, date and total combinations seen on several order rows."""
    return anomalies.duplicate_order_signatures(_tables(spark, data_dir).shop_orders)


def order_anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per suspicious order: high value, flagged, or duplicate-looking."""
    t = _tables(spark, data_dir)
    return anomalies.order_anomaly_report(
        t.shop_orders, views.order_quality_flags_weighted(t.shop_orders, t.payments, t.shipments))


def approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per month, cheap at scale (HyperLogLog++)."""
    return anomalies.approx_monthly_active_customers(_tables(spark, data_dir).shop_orders)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order total."""
    return anomalies.approx_order_value_quantiles(_tables(spark, data_dir).shop_orders)


def approx_orders_above_p99(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders above an approximate 99th percentile, cheaper than the exact one at scale."""
    return anomalies.approx_orders_above_p99(_tables(spark, data_dir).shop_orders)


# --- loading, publishing and the full report -------------------------------------------------------------------


def load_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ten tables typed and unchanged under the storage root and count what was stored."""
    return typed.load_typed_tables(spark, data_dir)


def load_with_constraint_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tables enforcing keys, foreign keys and widths; quarantine rejected rows."""
    return typed.load_with_constraint_quarantine(spark, data_dir)


def redacted_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write copies of the ten tables without personal data that join and add up like the originals.

    The environment variable REDACTION_KEY holds the secret that makes releases comparable; without it each
    release gets a new one, which nobody knows.
    """
    key = os.environ.get("REDACTION_KEY", "").encode() or secrets.token_bytes(32)
    return redaction.redacted_release(spark, data_dir, key)


def publish_reporting_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the tables and views for SQL and read the monthly KPI view back."""
    return catalog.publish_reporting_views(spark, _tables(spark, data_dir))


def full_business_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every view and report and write each result to its own output."""
    return report.full_business_report(spark, _tables(spark, data_dir))


# --- streaming ------------------------------------------------------------------------------------------------


def streaming_order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live order counts per status from the order stream."""
    return streams.streaming_order_status_counts(
        spark, streams.table_paths(data_dir)["shop_orders"], streams.default_root(spark, "order-status-stream"))


def streaming_duplicate_order_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated order signatures tracked across the order stream."""
    return streams.streaming_duplicate_order_signatures(
        spark, streams.table_paths(data_dir)["shop_orders"], streams.default_root(spark, "signature-stream"))


def streaming_payment_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment exceptions joined to their orders as both stream in."""
    paths = streams.table_paths(data_dir)
    return streams.streaming_payment_exceptions(
        spark, paths["payments"], paths["shop_orders"], streams.default_root(spark, "payment-exception-stream"))


def streaming_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly KPI table kept current from streaming orders, payments and shipments."""
    return streams.streaming_monthly_kpis(
        spark, streams.table_paths(data_dir), streams.default_root(spark, "monthly-kpi-stream"))


def monthly_kpis_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly KPI table built up from four consecutive parts of the order tables, merged one after another."""
    return streams.monthly_kpis_incremental_merge(
        spark, streams.parts_in_file_order(spark, data_dir, 4), streams.default_root(spark, "monthly-kpi-merge"))


def streaming_manual_review_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review alerts kept exact as orders, payments and shipments stream in."""
    return streams.streaming_manual_review_alerts(
        spark, streams.table_paths(data_dir), streams.default_root(spark, "review-alert-stream"))


# --- segmentation ---------------------------------------------------------------------------------------------


def rfm_kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer segments found by k-means on recency, frequency and value."""
    return segments.rfm_kmeans_segments(_facts(_tables(spark, data_dir)))


def rfm_kmeans_segments_fixed_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's k-means segment from fixed starting centres, the same in every run."""
    return segments.rfm_segments_from_seeds(_facts(_tables(spark, data_dir)))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that share orders, and how much more often than chance, for cross-selling."""
    return baskets.products_bought_together(_tables(spark, data_dir).order_items)


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units that each product should sell in the last quarter of 2025, and how many were ordered."""
    t = _tables(spark, data_dir)
    return demand.demand_forecast(t.products, t.order_items, t.shop_orders, dt.date(2025, 10, 1), 92)


def order_ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose header disagrees with their lines, their own total or the money paid."""
    t = _tables(spark, data_dir)
    return ledger.order_ledger_reconciliation(t.shop_orders, t.order_items, t.payments)


def order_line_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each order line earned after discounts, refunds and cost, to find loss-making products and promotions."""
    t = _tables(spark, data_dir)
    return profit.order_line_profit(t.order_items, t.shop_orders, t.products, t.item_returns)


def order_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The routes that orders take from payment to return, how often and how long, to find detours and stuck orders."""
    t = _tables(spark, data_dir)
    return journeys.order_journeys(t.shop_orders, t.payments, t.shipments, t.item_returns)


def complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that set poor reviews apart in each category, to see what customers complain about."""
    t = _tables(spark, data_dir)
    return complaints.complaint_words(t.reviews, t.products, views.categories_clean(t.categories))


def customer_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for every customer that go best with their purchases, for mailings and the front page."""
    t = _tables(spark, data_dir)
    return recommendations.customer_product_recommendations(t.shop_orders, t.order_items, t.products)


def return_risk_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order line's return risk from what was known at checkout, held out from July 2025 on."""
    t = _tables(spark, data_dir)
    checkout = spark.read.parquet(f"{data_dir}/checkout_context.parquet")
    return models.return_risk_by_date(t.order_items, t.products, t.shop_orders, t.item_returns, checkout, dt.date(2025, 7, 1))


def repeat_purchase_propensity_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each known customer's chance of ordering in the last quarter of 2025, learned from earlier history."""
    t = _tables(spark, data_dir)
    return models.repeat_purchase_by_date(t.customers, t.shop_orders, t.item_returns, t.reviews, dt.date(2025, 10, 1), 92)


def return_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order line's predicted return risk, from a model trained on earlier orders."""
    t = _tables(spark, data_dir)
    return models.return_risk_model(t.order_items, t.products, t.shop_orders, t.item_returns)


def repeat_purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's predicted chance of ordering again within 90 days."""
    t = _tables(spark, data_dir)
    return models.repeat_purchase_propensity(t.customers, t.shop_orders, t.item_returns, t.reviews)
