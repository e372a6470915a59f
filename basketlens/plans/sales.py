"""Revenue, order and product reports.

Reports over the cleaned order fact read `views.order_facts` (one row per order with the exact totals over its
joined rows); reports over the raw order table read `shop_orders` directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.exprs import avg2, month_str, ratio, round_money
from basketlens.plans.views import kpi_aggregates

ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "order_total_gbp")


def top_orders(orders: DataFrame, n: int = 15) -> DataFrame:
    """The n largest orders by total (NULL totals last, ties by order id); a distributed top-k."""
    return orders.select(*ORDER_COLUMNS).orderBy(
        F.col("order_total_gbp").desc_nulls_last(), F.col("order_id").asc_nulls_first()
    ).limit(n)


def orders_by_status(orders: DataFrame) -> DataFrame:
    """Order rows per status exactly as stored."""
    return orders.groupBy("order_status").agg(F.count(F.lit(1)).cast("bigint").alias("orders")).orderBy(
        F.desc("orders")
    )


def revenue_by_month(orders: DataFrame) -> DataFrame:
    """Order rows and gross revenue per 'yyyy-MM' month of the raw order table, every status included."""
    return (
        orders.groupBy(month_str("order_date").alias("order_month"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("orders"),
            round_money(F.sum("order_total_gbp")).alias("gross_revenue_gbp"),
        )
        .orderBy(F.col("order_month").asc_nulls_first())
    )


def avg_order_value_by_region(orders: DataFrame) -> DataFrame:
    """Mean order total per ship_region exactly as stored, highest first."""
    return (
        orders.groupBy("ship_region")
        .agg(avg2("order_total_gbp").alias("avg_order_value_gbp"))
        .orderBy(F.col("avg_order_value_gbp").desc_nulls_last())
    )


def category_performance(enriched: DataFrame) -> DataFrame:
    """Revenue, units and gross profit proxy per clean category name, by revenue."""
    return (
        enriched.groupBy("category_name")
        .agg(
            round_money(F.sum("line_total_gbp")).alias("revenue_gbp"),
            F.sum("quantity").cast("bigint").alias("units_sold"),
            round_money(F.sum("gross_profit_proxy_gbp")).alias("gross_profit_proxy_gbp"),
        )
        .orderBy(F.col("revenue_gbp").desc_nulls_last())
    )


def above_average_orders(orders: DataFrame) -> DataFrame:
    """Order rows whose total is strictly above the exact mean total.

    total > sum / count is tested as total * count > sum, so no rounded mean is involved. The mean is a one-row
    aggregate, broadcast to every partition.
    """
    stats = orders.agg(F.sum("order_total_gbp").alias("_sum"), F.count("order_total_gbp").alias("_cnt"))
    return (
        orders.select("order_id", "customer_id", "order_total_gbp")
        .crossJoin(F.broadcast(stats))
        .where((F.col("_cnt") > 0) & (F.col("order_total_gbp") * F.col("_cnt") > F.col("_sum")))
        .select("order_id", "customer_id", "order_total_gbp")
        .orderBy(F.col("order_total_gbp").desc())
    )


def monthly_revenue_growth(facts: DataFrame) -> DataFrame:
    """Monthly net revenue and its percentage change over the previous listed month.

    The grouped table has one row per calendar month, so the month-over-month window runs on a table whose size
    is bounded by the calendar, not by the data.
    """
    monthly = facts.groupBy(month_str("order_date").alias("order_month")).agg(
        round_money(F.sum("net_sum")).alias("net_revenue_gbp")
    )
    prev = F.lag("net_revenue_gbp").over(Window.orderBy(F.col("order_month").asc_nulls_first()))
    growth = ratio((F.col("net_revenue_gbp") - F.col("_prev")) * 100, F.col("_prev"), 2, num_scale=2, den_scale=2)
    return (
        monthly.withColumn("_prev", prev)
        .select("order_month", "net_revenue_gbp", growth.alias("mom_growth_pct"))
        .orderBy(F.col("order_month").asc_nulls_first())
    )


def top_products_by_revenue_share(enriched: DataFrame, max_rank: int = 15) -> DataFrame:
    """Products whose revenue is among the `max_rank` highest distinct revenues, with share and dense rank.

    Only the top distinct revenue values are ranked (a distributed top-k over distinct values), and the
    grand total is a one-row aggregate; neither needs a global window over all products.
    """
    per_product = enriched.groupBy("product_id", "product_name").agg(
        round_money(F.sum("line_total_gbp")).alias("revenue_gbp")
    )
    grand = per_product.agg(F.sum("revenue_gbp").alias("_all"))
    top_values = (
        per_product.select("revenue_gbp").distinct()
        .orderBy(F.col("revenue_gbp").desc_nulls_last())
        .limit(max_rank)
    )
    ranked_values = top_values.select(
        F.col("revenue_gbp").alias("_rev"),
        F.row_number().over(Window.orderBy(F.col("revenue_gbp").desc_nulls_last())).alias("revenue_rank"),
    )
    share = ratio(F.col("revenue_gbp") * 100, F.col("_all"), 2, num_scale=2, den_scale=2)
    return (
        per_product.join(F.broadcast(ranked_values), F.col("revenue_gbp").eqNullSafe(F.col("_rev")), "inner")
        .crossJoin(F.broadcast(grand))
        .select(
            "product_id", "product_name", "revenue_gbp", share.alias("revenue_share_pct"),
            F.col("revenue_rank").cast("int"),
        )
        .orderBy("revenue_rank", "product_id")
    )


def _with_channel(facts: DataFrame, channels: DataFrame) -> DataFrame:
    return facts.join(channels.select("channel_id", "channel_name"), "channel_id", "inner")


def channel_efficiency(facts: DataFrame, channels: DataFrame) -> DataFrame:
    """Order KPIs per name of the order's marketing channel; orders without a known channel drop out."""
    j = _with_channel(facts, channels)
    return j.groupBy("channel_name").agg(*kpi_aggregates(j, "customers")).orderBy(F.col("net_revenue_gbp").desc_nulls_last())


def channel_month_kpis(facts: DataFrame, channels: DataFrame) -> DataFrame:
    """Order KPIs per (channel name, 'yyyy-MM' month)."""
    j = _with_channel(facts, channels)
    return (
        j.groupBy("channel_name", month_str("order_date").alias("order_month"))
        .agg(*kpi_aggregates(j, "customers"))
        .orderBy(F.col("channel_name").asc_nulls_first(), F.col("order_month").asc_nulls_first())
    )


def executive_kpis(facts: DataFrame) -> DataFrame:
    """Headline KPIs over all order_customer_sequence rows, one row.

    Every customer group (NULL customers are one group) has exactly one row numbered 1, so the rows numbered
    above 1 are all rows minus the number of groups; no row numbering is needed.
    """
    total = F.col("order_total_gbp")
    w = F.col("weight")
    rows = F.sum(w)
    groups = F.count_distinct("customer_id") + F.max(F.when(F.col("customer_id").isNull(), 1).otherwise(0))
    return facts.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_orders"),
        F.count_distinct("customer_id").cast("bigint").alias("active_customers"),
        round_money(F.sum(total * w)).alias("gross_revenue_gbp"),
        round_money(F.sum("net_sum")).alias("net_revenue_gbp"),
        ratio(F.sum(total * w), F.sum(F.when(total.isNotNull(), w)), 2, num_scale=2).alias("avg_order_value_gbp"),
        ratio(rows - groups, rows, 4).alias("repeat_order_share"),
    )


def category_month_revenue(enriched: DataFrame, orders: DataFrame) -> DataFrame:
    """Line revenue, units and lines per (clean category, order month)."""
    order_dates = orders.groupBy("order_id").agg(F.any_value("order_date").alias("order_date"))
    j = enriched.join(order_dates, "order_id", "left")
    return (
        j.groupBy("category_name", month_str("order_date").alias("order_month"))
        .agg(
            round_money(F.sum("line_total_gbp")).alias("revenue_gbp"),
            F.sum("quantity").cast("bigint").alias("units_sold"),
            F.count(F.lit(1)).cast("bigint").alias("lines"),
        )
        .orderBy(F.col("category_name").asc_nulls_first(), F.col("order_month").asc_nulls_first())
    )


def region_month_revenue(orders: DataFrame) -> DataFrame:
    """Orders and gross revenue per trimmed ship region and month, over distinct order rows."""
    region = F.trim("ship_region")
    distinct_rows = orders.select("order_id", "ship_region", "order_date", "order_total_gbp").distinct()
    return (
        distinct_rows.groupBy(
            F.when(region != "", region).alias("region"), month_str("order_date").alias("order_month")
        )
        .agg(
            F.count_distinct("order_id").cast("bigint").alias("orders"),
            round_money(F.sum("order_total_gbp")).alias("gross_revenue_gbp"),
        )
        .orderBy(F.col("region").asc_nulls_first(), F.col("order_month").asc_nulls_first())
    )
