"""Fulfilment, returns and payment reconciliation reports.

Shipments and reviews are paired with every order row of their order. Repeated order rows are exact copies, so
the order side is reduced to one row per order with its copy count, and each pair is counted with that weight:
the join stays one-to-one on the order and the results equal those of the full pairing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.exprs import norm_text, ratio, round_money
from basketlens.operators.ranking import global_row_number
from basketlens.operators.spreading import spread

# Dispatch-lag buckets for ratings, in report order: (label, largest lag in days; None for the open bucket).
SHIP_LAG_BUCKETS = (("0-1 days", 1), ("2-3 days", 3), ("4-7 days", 7), ("8+ days", None))
LATE_AFTER_DAYS = 3


def _order_weights(orders: DataFrame) -> DataFrame:
    return orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_r"), F.any_value("order_date").alias("order_date")
    )


def return_rate_by_category(enriched: DataFrame, returns: DataFrame) -> DataFrame:
    """Return records per sold line, per clean category (a line returned twice counts twice)."""
    sold = enriched.select("order_item_id", "category_name")
    rows = sold.count()  # decides the partitions of both tables, as a join would take over those of the smaller one
    per_line = spread(returns.select("order_item_id", "return_id").dropna(), "order_item_id", rows=rows).groupBy("order_item_id").agg(
        F.count_distinct("return_id").alias("_returns")
    )
    j = spread(sold, "order_item_id", rows=rows).join(per_line, "order_item_id", "left")
    lines = j.groupBy("order_item_id", "category_name").agg(F.sum("_returns").alias("_returns"))
    returns_count = F.coalesce(F.sum("_returns"), F.lit(0)).cast("bigint")
    sold_lines = F.count("order_item_id").cast("bigint")
    return (
        lines.groupBy("category_name")
        .agg(returns_count.alias("returns_count"), sold_lines.alias("sold_order_items"))
        .withColumn("return_rate", ratio(F.col("returns_count"), F.col("sold_order_items"), 4))
        .orderBy(F.col("return_rate").desc_nulls_last(), F.col("returns_count").desc())
    )


def _shipment_pairs(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    j = shipments.select("shipment_id", "order_id", "carrier", "shipped_date", "delivered_date").join(
        _order_weights(orders), "order_id", "inner"
    )
    return j.select(
        "*",
        F.datediff("shipped_date", "order_date").alias("_lag"),
        F.datediff("delivered_date", "shipped_date").alias("_transit"),
    )


def _speed_aggregates() -> list[Column]:
    r = F.col("_r")
    lag, transit = F.col("_lag"), F.col("_transit")
    return [
        ratio(F.sum(lag * r), F.sum(F.when(lag.isNotNull(), r)), 2).alias("avg_days_to_ship"),
        ratio(F.sum(transit * r), F.sum(F.when(transit.isNotNull(), r)), 2).alias("avg_days_in_transit"),
        ratio(F.sum(F.when(lag > LATE_AFTER_DAYS, r).otherwise(0)), F.sum(r), 4).alias("late_dispatch_rate"),
    ]


def shipping_speed_kpis(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Mean days to dispatch and in transit, and the share dispatched after more than three days."""
    return _shipment_pairs(shipments, orders).agg(*_speed_aggregates())


def carrier_delivery_kpis(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """The shipping speed KPIs per carrier, compared ignoring case and outer spaces."""
    pairs = _shipment_pairs(shipments, orders)
    carrier = norm_text("carrier")
    return (
        pairs.groupBy(F.when(carrier != "", carrier).alias("carrier"))
        .agg(F.count_distinct("shipment_id").cast("bigint").alias("shipments"), *_speed_aggregates())
        .orderBy(F.col("shipments").desc())
    )


def carrier_month_kpis(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """The shipping speed KPIs per carrier (as in carrier_delivery_kpis) and 'yyyy-MM' order month, for trends."""
    pairs = _shipment_pairs(shipments, orders)
    carrier = norm_text("carrier")
    return (
        pairs.groupBy(F.when(carrier != "", carrier).alias("carrier"),
                      F.date_format("order_date", "yyyy-MM").alias("order_month"))
        .agg(F.count_distinct("shipment_id").cast("bigint").alias("shipments"), *_speed_aggregates())
        .orderBy(F.col("carrier").asc_nulls_first(), F.col("order_month").asc_nulls_first())
    )


def ship_lag_bucket(lag: Column) -> Column:
    out: Column = F.lit(SHIP_LAG_BUCKETS[-1][0])
    for label, upper in reversed(SHIP_LAG_BUCKETS[:-1]):
        out = F.when(lag <= upper, F.lit(label)).otherwise(out)
    return out


def rating_by_shipping_delay(reviews: DataFrame, shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Review count and mean rating per dispatch-lag bucket; a review counts once per (shipment, order row).

    Shipment-order pairs are first counted per (order, bucket), at most four rows per order, and only then
    joined to the reviews.
    """
    pairs = _shipment_pairs(shipments, orders)
    per_bucket = pairs.groupBy("order_id", ship_lag_bucket(F.col("_lag")).alias("ship_lag_bucket")).agg(
        F.sum("_r").alias("_pairs")
    )
    j = reviews.select("order_id", "rating").join(per_bucket, "order_id", "inner")
    n = F.col("_pairs")
    labels = F.array(*[F.lit(label) for label, _ in SHIP_LAG_BUCKETS])
    return (
        j.groupBy("ship_lag_bucket")
        .agg(
            F.sum(n).cast("bigint").alias("reviews"),
            ratio(F.sum(F.col("rating") * n), F.sum(F.when(F.col("rating").isNotNull(), n)), 2).alias("avg_rating"),
        )
        .orderBy(F.array_position(labels, F.col("ship_lag_bucket")))
    )


def return_reasons_ranked(returns: DataFrame) -> DataFrame:
    """Return count and refund value per reason as stored, dense-ranked by count (no tie-breaker).

    The dense rank is the position of the reason's count among the distinct counts, ranked by the distributed
    ranking operator, so no global window sees all reasons.
    """
    per_reason = returns.groupBy("return_reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("returns_count"),
        round_money(F.sum("refund_gbp")).alias("refund_value_gbp"),
    )
    counts = per_reason.select("returns_count").distinct()
    ranked = global_row_number(counts, [F.col("returns_count").desc()], out="return_reason_rank")
    return (
        per_reason.join(ranked, "returns_count", "inner")
        .select("return_reason", "returns_count", "refund_value_gbp",
                F.col("return_reason_rank").cast("int"))
        .orderBy("return_reason_rank", F.col("return_reason").asc_nulls_first())
    )


def product_scorecard(products: DataFrame, order_items: DataFrame, returns: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per product: units, revenue, returned lines, return records, reviews and mean rating.

    Lines are aggregated per product with partial aggregation, so a product that dominates the order lines is
    summed on every partition before the shuffle.
    """
    per_line = returns.where(F.col("order_item_id").isNotNull()).groupBy("order_item_id").agg(
        F.count(F.lit(1)).alias("_records")
    )
    lines = order_items.where(F.col("product_id").isNotNull()).select(
        "order_item_id", "product_id", "quantity", "line_total_gbp"
    ).join(per_line, "order_item_id", "left")
    line_agg = lines.groupBy("product_id").agg(
        F.sum("quantity").alias("_units"),
        F.sum("line_total_gbp").alias("_revenue"),
        F.count(F.when(F.col("_records") > 0, 1)).alias("_returned"),
        F.sum("_records").alias("_return_records"),
    )
    review_agg = reviews.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_reviews"),
        F.sum("rating").alias("_rating_sum"),
        F.count("rating").alias("_rating_n"),
    )
    j = products.select("product_id").join(line_agg, "product_id", "left").join(review_agg, "product_id", "left")
    zero = F.lit(0)
    return j.select(
        "product_id",
        F.coalesce(F.col("_units"), zero).cast("bigint").alias("units_sold"),
        F.coalesce(round_money(F.col("_revenue")), zero.cast("decimal(38,2)")).alias("revenue_gbp"),
        F.coalesce(F.col("_returned"), zero).cast("bigint").alias("returned_lines"),
        F.coalesce(F.col("_return_records"), zero).cast("bigint").alias("return_records"),
        F.coalesce(F.col("_reviews"), zero).cast("bigint").alias("reviews"),
        ratio(F.col("_rating_sum"), F.col("_rating_n"), 2).alias("avg_rating"),
    )


def _distinct_payments(payments: DataFrame) -> DataFrame:
    return payments.where(F.col("order_id").isNotNull()).select(
        "payment_id", "order_id", "payment_status", "amount_paid_gbp", "refund_amount_gbp"
    ).distinct()


def order_payment_summary(payments: DataFrame) -> DataFrame:
    """One row per order with its distinct payments collapsed: counts, money paid and refunded, failures."""
    failed = F.lower(F.trim("payment_status")) == "failed"
    zero = F.lit(0).cast("decimal(38,2)")
    agg = _distinct_payments(payments).groupBy("order_id").agg(
        F.count_distinct("payment_id").cast("bigint").alias("payments"),
        F.coalesce(F.sum("amount_paid_gbp").cast("decimal(38,2)"), zero).alias("paid_gbp"),
        F.coalesce(F.sum("refund_amount_gbp").cast("decimal(38,2)"), zero).alias("refunded_gbp"),
        F.count(F.when(failed, 1)).cast("bigint").alias("failed_payments"),
    )
    return agg.withColumn("net_paid_gbp", (F.col("paid_gbp") - F.col("refunded_gbp")).cast("decimal(38,2)"))


def returns_refund_reconciliation(returns: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose item-level return refunds differ from their payment-level refunds."""
    zero = F.lit(0).cast("decimal(38,2)")
    r = returns.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum("refund_gbp").cast("decimal(38,2)").alias("_ret")
    )
    p = _distinct_payments(payments).groupBy("order_id").agg(
        F.sum("refund_amount_gbp").cast("decimal(38,2)").alias("_pay")
    )
    j = r.join(p, "order_id", "full_outer").select(
        "order_id",
        F.coalesce(F.col("_ret"), zero).alias("return_refund_gbp"),
        F.coalesce(F.col("_pay"), zero).alias("payment_refund_gbp"),
    )
    diff = (F.col("payment_refund_gbp") - F.col("return_refund_gbp")).cast("decimal(38,2)")
    return j.withColumn("difference_gbp", diff).where(F.col("difference_gbp") != 0)
