"""Unusual and suspicious orders: high-value outliers, flagged orders and duplicate-looking orders."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.ranking import global_row_number, value_at_position
from basketlens.operators.replicate import replicate
from basketlens.plans.views import ORDER_QUALITY_FLAGS_COLUMNS

ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "order_total_gbp")
SIGNATURE = ("customer_id", "order_date", "order_total_gbp")
# Relative accuracy parameter of Spark's approximate percentile; the rank error is at most n / accuracy.
APPROX_ACCURACY = 10000
# Relative standard deviation of the approximate distinct counts (HyperLogLog++ with 2^16 registers, so
# a bound of 2% on the error is about four standard deviations).
APPROX_DISTINCT_RSD = 0.005


# Width, in quantile units, of the candidate band around an approximate threshold. It is twenty times the rank
# error of the approximate percentile, and the band is verified with exact counts before it is used.
BAND = 0.002


def _exact_threshold(totals: DataFrame, pos: int, p: float, accuracy: int) -> DataFrame:
    """The non-NULL total at ascending position `pos`, as a one-row DataFrame.

    An approximate percentile brackets the position with a narrow band of values; exact counts confirm that the
    position falls inside the band, and only the band is ranked. If the check fails the whole column is ranked.
    """
    spark = totals.sparkSession
    lo_q, hi_q = max(0.0, p - BAND), min(1.0, p + BAND)
    lo, hi = totals.agg(F.percentile_approx("order_total_gbp", [lo_q, hi_q], accuracy)).first()[0]
    v = F.col("order_total_gbp")
    below, inside = totals.agg(
        F.count(F.when(v < lo, 1)), F.count(F.when((v >= lo) & (v <= hi), 1))
    ).first()
    if below <= pos < below + inside:
        band = totals.where((v >= lo) & (v <= hi))
        at = spark.createDataFrame([(pos - below,)], "_pos bigint")
        return value_at_position(band, "order_total_gbp", at, "_pos")
    at = spark.createDataFrame([(pos,)], "_pos bigint")
    return value_at_position(totals, "order_total_gbp", at, "_pos")


def _above_percentile(orders: DataFrame, p: float = 0.99, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """`orders_above_percentile` in no order.

    Being at or above the interpolated value is the same as being at or above the value at sorted position
    ceil(p * (n - 1)), so the threshold is an exact order statistic, found in integer arithmetic on a narrow,
    verified band of candidate values rather than by ranking every order.
    """
    totals = orders.select("order_total_gbp").where(F.col("order_total_gbp").isNotNull())
    n = totals.count()
    if n == 0:
        return orders.select(*ORDER_COLUMNS).where(F.lit(False))
    pos = ceil(Fraction(str(p)) * (n - 1))
    threshold = _exact_threshold(totals, pos, p, accuracy).select(F.col("order_total_gbp").alias("_threshold"))
    return (
        orders.select(*ORDER_COLUMNS)
        .crossJoin(F.broadcast(threshold))
        .where(F.col("order_total_gbp") >= F.col("_threshold"))
        .select(*ORDER_COLUMNS)
    )


def orders_above_percentile(orders: DataFrame, p: float = 0.99, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Order rows at or above the linearly interpolated p-th percentile of order total, largest first."""
    return _above_percentile(orders, p, accuracy).orderBy(F.col("order_total_gbp").desc())


def top_bucket_orders(orders: DataFrame, buckets: int = 100, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Order rows in the last of `buckets` equal-count buckets by (total, order id), NULL totals first.

    NTILE puts the larger buckets first, so the last bucket is exactly the last floor(n / buckets) rows. Only
    rows at or above an approximate cut-off below that bucket are ranked: every other row sorts before all of
    them, so the last rows among the candidates are the last rows overall. If the candidates turn out too few,
    all rows are ranked.
    """
    rows = orders.select(*ORDER_COLUMNS)
    order = [F.col("order_total_gbp").asc_nulls_first(), F.col("order_id").asc_nulls_first()]
    n, m = rows.agg(F.count(F.lit(1)), F.count("order_total_gbp")).first()
    k = n // buckets
    tag = F.lit(buckets).cast("int").alias("percentile_bucket")
    if k == 0:
        return rows.select(*ORDER_COLUMNS, tag).where(F.lit(False))
    candidates, skipped = rows, 0
    if k <= m:
        cut = rows.agg(F.percentile_approx("order_total_gbp", max(0.0, (m - k) / m - BAND), accuracy)).first()[0]
        pool = rows.where(F.col("order_total_gbp") >= F.lit(cut))
        size = pool.count()
        if size >= k:
            candidates, skipped = pool, n - size
    ranked = global_row_number(candidates, order, out="_rn", total="_n")
    return (
        ranked.where(F.col("_rn") + skipped > n - k)
        .select(*ORDER_COLUMNS, tag)
        .orderBy(F.col("order_total_gbp").desc())
    )


FLAG_COLUMNS = ("refund_mismatch_flag", "negative_ship_lag_flag", "delivery_sequence_flag", "cancelled_but_paid_flag")


def _flagged(flags: DataFrame) -> DataFrame:
    return flags.where(reduce(lambda a, b: a | b, [F.col(c) == 1 for c in FLAG_COLUMNS]))


def manual_review_orders(flags: DataFrame) -> DataFrame:
    """order_quality_flags rows that raise any of the four flags, by date then order id.

    Given the weighted form (with a `mult` column), rows are filtered first and only flagged rows are expanded.
    """
    flagged = _flagged(flags)
    if "mult" in flags.columns:
        flagged = replicate(flagged, "mult")
    return flagged.select(*ORDER_QUALITY_FLAGS_COLUMNS).orderBy(
        F.col("order_date").asc_nulls_first(), F.col("order_id").asc_nulls_first())


def _repeated_signatures(orders: DataFrame) -> DataFrame:
    return (
        orders.groupBy(*SIGNATURE)
        .agg(F.count(F.lit(1)).cast("bigint").alias("duplicate_count"))
        .where(F.col("duplicate_count") > 1)
    )


def duplicate_order_signatures(orders: DataFrame) -> DataFrame:
    """(customer, date, total) combinations on more than one order row; NULLs group together."""
    return _repeated_signatures(orders).orderBy(F.col("duplicate_count").desc(), F.col("order_date").asc_nulls_first())


def order_anomaly_report(orders: DataFrame, flags: DataFrame) -> DataFrame:
    """One row per order raising at least one of: high value, manual review, duplicate signature.

    `flags` is order_quality_flags in its weighted or its expanded form.
    """
    high_value, review = _above_percentile(orders), _flagged(flags)
    sig = _repeated_signatures(orders).select(*[F.col(c).alias("_s_" + c) for c in SIGNATURE])
    match = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col("_s_" + c)) for c in SIGNATURE])
    dup_ids = orders.select("order_id", *SIGNATURE).join(sig, match, "left_semi")
    tagged = reduce(
        lambda a, b: a.unionByName(b),
        [
            high_value.select("order_id", F.lit(1).alias("h"), F.lit(0).alias("r"), F.lit(0).alias("d")),
            review.select("order_id", F.lit(0).alias("h"), F.lit(1).alias("r"), F.lit(0).alias("d")),
            dup_ids.select("order_id", F.lit(0).alias("h"), F.lit(0).alias("r"), F.lit(1).alias("d")),
        ],
    )
    agg = tagged.groupBy("order_id").agg(
        F.max("h").cast("int").alias("high_value"),
        F.max("r").cast("int").alias("needs_review"),
        F.max("d").cast("int").alias("duplicate_signature"),
    )
    return agg.withColumn(
        "flags", (F.col("high_value") + F.col("needs_review") + F.col("duplicate_signature")).cast("int")
    )


def approx_monthly_active_customers(orders: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers per 'yyyy-MM' month, by HyperLogLog++ sketches merged across partitions."""
    return orders.groupBy(F.date_format("order_date", "yyyy-MM").alias("order_month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_active_customers")
    )


APPROX_QUANTILES = (0.5, 0.9, 0.99)


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order total, from mergeable quantile summaries."""
    q = orders.agg(
        F.percentile_approx("order_total_gbp", list(APPROX_QUANTILES), accuracy).alias("_v")
    )
    labels = F.array(*[F.lit(x) for x in APPROX_QUANTILES])
    return q.select(F.posexplode("_v").alias("_i", "_value")).select(
        F.element_at(labels, F.col("_i") + 1).cast("double").alias("quantile"),
        F.col("_value").cast("decimal(12,2)").alias("order_total_gbp"),
    ).where(F.col("order_total_gbp").isNotNull())


def approx_orders_above_p99(orders: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Order rows at or above an approximate 99th percentile of order total (rank error at most n / accuracy)."""
    t = orders.agg(F.percentile_approx("order_total_gbp", 0.99, accuracy).alias("_t"))
    return (
        orders.select(*ORDER_COLUMNS)
        .crossJoin(F.broadcast(t))
        .where(F.col("order_total_gbp") >= F.col("_t"))
        .select(*ORDER_COLUMNS)
        .orderBy(F.col("order_total_gbp").desc())
    )
