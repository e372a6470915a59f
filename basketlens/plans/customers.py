"""Customer reports: top customers, repeat rates, RFM segments, purchase cadence, cohorts and profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.exprs import avg2, norm_text, ratio, round_money
from basketlens.operators.ranking import with_ntile
from basketlens.operators.replicate import replicate
from basketlens.plans.views import sequence_starts, surviving_account_map

# RFM recency is measured in days up to this date.
RFM_AS_OF = dt.date(2025, 12, 31)
# Score thresholds for the RFM segments, highest first.
RFM_SEGMENTS = (("Champions", 10), ("Loyal", 8), ("Promising", 6))
RFM_DEFAULT_SEGMENT = "At-Risk"


def _per_customer(facts: DataFrame) -> DataFrame:
    """Distinct orders, net revenue and latest order date per customer_id_clean (NULL is one customer)."""
    return facts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("net_sum").alias("net_total"),
        F.max("order_date").alias("last_order_date"),
    )


def top_customers(survivors: DataFrame, facts: DataFrame, n: int = 20) -> DataFrame:
    """Surviving accounts with the highest net revenue over their own orders."""
    per = _per_customer(facts).where(F.col("customer_id").isNotNull())
    j = survivors.select("customer_id", "first_name", "last_name").join(per, "customer_id", "inner")
    return j.select(
        "customer_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
        F.col("orders").cast("bigint"),
        round_money(F.col("net_total")).alias("net_revenue_gbp"),
    ).orderBy(F.col("net_revenue_gbp").desc_nulls_last(), F.col("customer_id").asc_nulls_first()).limit(n)


def repeat_rate_by_acquisition_channel(survivors: DataFrame, facts: DataFrame, channels: DataFrame) -> DataFrame:
    """Share of surviving accounts with more than one order, per acquisition channel name."""
    per = _per_customer(facts).where(F.col("customer_id").isNotNull()).select("customer_id", "orders")
    j = (
        survivors.select("customer_id", "acquisition_channel_id")
        .join(per, "customer_id", "left")
        .join(
            channels.select(F.col("channel_id").alias("acquisition_channel_id"), "channel_name"),
            "acquisition_channel_id", "left",
        )
    )
    return (
        j.groupBy("channel_name")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("customers"),
            ratio(F.count(F.when(F.col("orders") > 1, 1)), F.count(F.lit(1)), 4).alias("repeat_purchase_rate"),
        )
        .orderBy(F.col("repeat_purchase_rate").desc_nulls_last())
    )


def customer_rfm_scores(facts: DataFrame, as_of: dt.date = RFM_AS_OF, recent_scores_high: bool = False) -> DataFrame:
    """Per customer: recency, frequency, monetary value, their quartiles, the RFM score and segment.

    Quartiles are NTILE(4) over all customers, computed by the distributed ranking operator. By default the
    recency quartile is taken over days-since-last-order descending, so the stalest customers land in quartile 1
    and gain the most points from (5 - R); `recent_scores_high=True` orders it ascending instead.
    """
    per = _per_customer(facts).select(
        "customer_id",
        F.datediff(F.lit(as_of), F.col("last_order_date")).cast("int").alias("recency_days"),
        F.col("orders").cast("bigint").alias("frequency"),
        F.col("net_total").cast("decimal(38,2)").alias("monetary_gbp"),
    )
    cid = F.col("customer_id").asc_nulls_first()
    recency = F.col("recency_days").asc_nulls_first() if recent_scores_high else F.col("recency_days").desc_nulls_last()
    scored = with_ntile(per, [recency, cid], 4, "recency_quartile")
    scored = with_ntile(scored, [F.col("frequency").asc_nulls_first(), cid], 4, "frequency_quartile")
    scored = with_ntile(scored, [F.col("monetary_gbp").asc_nulls_first(), cid], 4, "monetary_quartile")
    score = (5 - F.col("recency_quartile")) + F.col("frequency_quartile") + F.col("monetary_quartile")
    segment: Column = F.lit(RFM_DEFAULT_SEGMENT)
    for label, threshold in reversed(RFM_SEGMENTS):
        segment = F.when(F.col("rfm_score") >= threshold, F.lit(label)).otherwise(segment)
    return scored.withColumn("rfm_score", score.cast("int")).withColumn("customer_segment", segment).select(
        "customer_id", "recency_days", "frequency", "monetary_gbp", "recency_quartile", "frequency_quartile",
        "monetary_quartile", "rfm_score", "customer_segment",
    )


def rfm_segments(facts: DataFrame, as_of: dt.date = RFM_AS_OF, recent_scores_high: bool = False) -> DataFrame:
    """Customers, mean and total value per RFM segment, by total value."""
    scores = customer_rfm_scores(facts, as_of, recent_scores_high)
    return (
        scores.groupBy("customer_segment")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("customers"),
            avg2("monetary_gbp").alias("avg_customer_value_gbp"),
            round_money(F.sum("monetary_gbp")).alias("total_value_gbp"),
        )
        .orderBy(F.col("total_value_gbp").desc_nulls_last())
    )


def purchase_cadence(weighted_per_order: DataFrame) -> DataFrame:
    """Days between each orders_clean row and the same customer's preceding row.

    `weighted_per_order` has one row per order with its orders_clean row count `weight`. The first row of an
    order follows the customer's previous order; its other rows are copies that follow a row of the same order,
    so their gap is 0.
    """
    starts = sequence_starts(weighted_per_order)
    first = starts.select(
        "customer_id", "order_id", "order_date", "previous_order_date", F.lit(1).cast("bigint").alias("_n")
    )
    copies = starts.select(
        "customer_id", "order_id", "order_date", F.col("order_date").alias("previous_order_date"),
        (F.col("weight") - 1).alias("_n"),
    )
    rows = replicate(first.unionByName(copies).where(F.col("previous_order_date").isNotNull()), "_n")
    return rows.select(
        F.col("customer_id").alias("customer_id_clean"), "order_id", "order_date", "previous_order_date",
        F.datediff("order_date", "previous_order_date").cast("int").alias("days_since_previous_order"),
    ).orderBy(F.col("days_since_previous_order").desc_nulls_last(), F.col("customer_id_clean").asc_nulls_first())


def _month_index(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d)


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Distinct active customers per (first-order month, whole months since then).

    Each customer's set of active months is collected in one aggregate; its size is bounded by the calendar,
    so a customer with a huge number of orders still yields a small row.
    """
    per = facts.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.collect_set(F.trunc("order_date", "month")).alias("months"),
        F.max(F.when(F.col("order_date").isNull(), 1).otherwise(0)).alias("has_null_month"),
        F.min("order_date").alias("first_date"),
    )
    cohort = F.trunc("first_date", "month")
    active = per.select(
        "customer_id", cohort.alias("cohort"),
        F.explode(
            F.when(F.col("has_null_month") == 1, F.concat(F.col("months"), F.array(F.lit(None).cast("date"))))
            .otherwise(F.col("months"))
        ).alias("month"),
    )
    since = (_month_index(F.col("month")) - _month_index(F.col("cohort"))).cast("bigint")
    return (
        active.groupBy(F.date_format("cohort", "yyyy-MM-01").alias("cohort_month"),
                       since.alias("months_since_first_purchase"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("active_customers"))
        .orderBy(F.col("cohort_month").asc_nulls_first(), F.col("months_since_first_purchase").asc_nulls_first())
    )


def cohort_retention_rates(retention: DataFrame) -> DataFrame:
    """Cohort retention as a share of each cohort's month-0 customers."""
    known = retention.where(F.col("cohort_month").isNotNull() & F.col("months_since_first_purchase").isNotNull())
    base = known.where(F.col("months_since_first_purchase") == 0).select(
        "cohort_month", F.col("active_customers").alias("_base")
    )
    return (
        known.join(base, "cohort_month", "left")
        .select(
            "cohort_month", "months_since_first_purchase", "active_customers",
            ratio(F.col("active_customers"), F.col("_base"), 4).alias("retention_rate"),
        )
        .orderBy("cohort_month", "months_since_first_purchase")
    )


def repeat_customer_rate(facts: DataFrame) -> DataFrame:
    """Share of ordering customers with more than one distinct order."""
    per = _per_customer(facts).where(F.col("customer_id").isNotNull())
    return per.agg(
        F.count(F.lit(1)).cast("bigint").alias("active_customers"),
        F.count(F.when(F.col("orders") > 1, 1)).cast("bigint").alias("repeat_customers"),
        ratio(F.count(F.when(F.col("orders") > 1, 1)), F.count(F.lit(1)), 4).alias("repeat_customer_rate"),
    )


def customer_cadence_summary(orders: DataFrame) -> DataFrame:
    """Per customer with two or more orders: order count, mean and longest gap in days between orders.

    The mean gap telescopes to (last - first) / (orders - 1). The longest gap is found on the customer's sorted
    distinct order dates, whose number is bounded by the calendar.
    """
    distinct_orders = (
        orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", "order_id", "order_date")
        .distinct()
    )
    per = distinct_orders.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.array_sort(F.collect_set("order_date")).alias("dates"),
    ).where(F.col("orders") >= 2)
    gaps = F.transform(
        F.sequence(F.lit(2), F.greatest(F.size("dates"), F.lit(2))),
        lambda i: F.coalesce(F.datediff(F.try_element_at("dates", i), F.try_element_at("dates", i - 1)), F.lit(0)),
    )
    span = F.datediff(F.try_element_at("dates", F.lit(-1)), F.try_element_at("dates", F.lit(1)))
    return per.select(
        "customer_id",
        F.col("orders").cast("bigint"),
        ratio(span, F.col("orders") - 1, 2).alias("mean_gap_days"),
        F.array_max(gaps).cast("int").alias("max_gap_days"),
    )


def customer_360_profile(
    customers: DataFrame, survivors: DataFrame, orders: DataFrame, returns: DataFrame, reviews: DataFrame
) -> DataFrame:
    """One profile row per account: dedup status, orders, spend, returns and reviews."""
    order_rows = orders.select("order_id", "customer_id", "order_date", "order_total_gbp").distinct()
    known = order_rows.where(F.col("customer_id").isNotNull())
    order_agg = known.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum("order_total_gbp").alias("gross"),
    )
    order_owner = known.select("order_id", "customer_id").distinct()
    ret_agg = (
        returns.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))
        .join(order_owner, "order_id", "inner")
        .groupBy("customer_id").agg(F.sum("_n").alias("returns"))
    )
    rev_agg = reviews.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("reviews"), avg2("rating", scale=0).alias("avg_rating")
    )
    surv = survivors.select("customer_id", F.lit(1).alias("_survivor"))
    j = (
        customers.select("customer_id", norm_text("email").alias("email_norm"))
        .join(surv, "customer_id", "left")
        .join(order_agg, "customer_id", "left")
        .join(ret_agg, "customer_id", "left")
        .join(rev_agg, "customer_id", "left")
    )
    return j.select(
        "customer_id", "email_norm",
        F.coalesce(F.col("_survivor"), F.lit(0)).cast("int").alias("is_survivor"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        "first_order_date", "last_order_date",
        F.coalesce(round_money(F.col("gross")), F.lit(0).cast("decimal(38,2)")).alias("gross_spend_gbp"),
        F.coalesce(F.col("returns"), F.lit(0)).cast("bigint").alias("returns"),
        F.coalesce(F.col("reviews"), F.lit(0)).cast("bigint").alias("reviews"),
        "avg_rating",
    )


def customer_duplicate_merge(orders: DataFrame, customers: DataFrame, survivors: DataFrame) -> DataFrame:
    """Every order row with the surviving account of its customer's normalised email.

    Guest orders (NULL customer) can never match and skip the join, so they do not pile up in one partition.
    """
    mapping = surviving_account_map(customers, survivors)
    o = orders.select("order_id", "customer_id")
    guests = o.where(F.col("customer_id").isNull()).select(
        "order_id", "customer_id", F.col("customer_id").alias("merged_customer_id")
    )
    known = o.where(F.col("customer_id").isNotNull()).join(mapping, "customer_id", "left").select(
        "order_id", "customer_id", F.coalesce(F.col("survivor_id"), F.col("customer_id")).alias("merged_customer_id")
    )
    return known.unionByName(guests)
