"""Cleaning and reporting views: the shared layer every business report reads.

The order views are defined over the rows of one-to-many joins: an order row times each payment of the order
times each (order row x payment x shipment) combination. Materialising those joins makes the data grow with the
square of the payments per order, so the reports work from `order_facts`, one row per order carrying the number
of joined rows it stands for and the exact sums over them. The row views expand the weighted form only at the end.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions.exprs import (
    avg_money,
    equals_ci,
    flag,
    month_str,
    norm_text,
    round_money,
)
from basketlens.operators.ranking import grouped_running_sum
from basketlens.operators.replicate import replicate
from basketlens.session import storage_root

# Known raw category spellings (lower-cased, trimmed) and the standard display name each one maps to.
DEFAULT_CATEGORY_ALIASES: Mapping[str, str] = {
    "home and kitchen": "Home & Kitchen",
    "fashion": "Fashion",
    "beauty": "Beauty",
    "books and stationery": "Books & Stationery",
}

# Payment status given to orders with no payment row, or a payment with no status.
UNKNOWN_PAYMENT_STATUS = "Unknown"


def categories_clean(categories: DataFrame, aliases: Mapping[str, str] = DEFAULT_CATEGORY_ALIASES) -> DataFrame:
    """One display name per category: a known raw spelling maps to its standard name, else the curated name."""
    raw = norm_text("category_name_raw")
    name: Column = F.col("category_name")
    for key, value in reversed(list(aliases.items())):
        name = F.when(raw == F.lit(key), F.lit(value)).otherwise(name)
    return categories.select("category_id", "category_code", F.trim(name).alias("category_name_clean"))


def customers_dedup(customers: DataFrame) -> DataFrame:
    """One surviving account per normalised email (NULL emails form one group, blank ones another).

    The survivor is the smallest (is_duplicate_seed, signup_date, customer_id), NULLs first. This is a
    min-by aggregate, so partial aggregation collapses even a very large email group before the shuffle.
    """
    cols = customers.columns
    ranked = customers.withColumn("email_norm", norm_text("email"))
    best = F.min(F.struct("is_duplicate_seed", "signup_date", "customer_id", *[F.col(c).alias("_" + c) for c in cols]))
    return (
        ranked.groupBy("email_norm")
        .agg(best.alias("_s"))
        .select(*[F.col("_s._" + c).alias(c) for c in cols], "email_norm", F.lit(1).alias("rn"))
    )


def surviving_account_map(customers: DataFrame, survivors: DataFrame | None = None) -> DataFrame:
    """customer_id -> survivor customer_id, for accounts whose normalised email is neither NULL nor blank."""
    survivors = customers_dedup(customers) if survivors is None else survivors
    emails = customers.select("customer_id", norm_text("email").alias("_email")).where(
        F.col("_email").isNotNull() & (F.col("_email") != "")
    )
    winners = survivors.select(F.col("email_norm").alias("_email"), F.col("customer_id").alias("survivor_id"))
    return emails.join(winners, "_email", "inner").select("customer_id", "survivor_id")


def merge_duplicate_accounts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with customer_id replaced by the surviving account of its normalised email (others unchanged).

    Guest orders (NULL customer) skip the join, so they do not pile up in one partition.
    """
    mapping = surviving_account_map(customers)
    guests = orders.where(F.col("customer_id").isNull())
    known = orders.where(F.col("customer_id").isNotNull()).join(mapping, "customer_id", "left").withColumn(
        "customer_id", F.coalesce(F.col("survivor_id"), F.col("customer_id"))
    ).drop("survivor_id")
    return known.select(*orders.columns).unionByName(guests)


def _ship_flags(order_date: Column) -> tuple[Column, Column]:
    neg = flag(F.col("shipped_date") < order_date)
    seq = flag(F.col("delivered_date") < F.col("shipped_date"))
    return neg, seq


_FLAG_ORDER_COLS = ("customer_id", "order_date", "order_status", "channel_id", "order_total_gbp")
ORDER_QUALITY_FLAGS_COLUMNS = (
    "order_id", "customer_id", "order_date", "order_status", "channel_id", "order_total_gbp",
    "payment_status", "amount_paid_gbp", "refund_amount_gbp", "shipped_date", "delivered_date",
    "refund_mismatch_flag", "negative_ship_lag_flag", "delivery_sequence_flag", "cancelled_but_paid_flag",
)


def order_quality_flags_weighted(orders: DataFrame, payments: DataFrame, shipments: DataFrame) -> DataFrame:
    """order_quality_flags as distinct rows with a multiplicity `mult`.

    Copies of an order row, of a payment and of a shipment are collapsed before the joins, so the joins see one
    row per order and per distinct payment or shipment, however many copies the data holds.
    """
    o = orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_r"), *[F.any_value(c).alias(c) for c in _FLAG_ORDER_COLS])
    p = payments.where(F.col("order_id").isNotNull()).groupBy(
        "order_id", "payment_status", "amount_paid_gbp", "refund_amount_gbp").agg(F.count(F.lit(1)).alias("_cp"))
    s = shipments.where(F.col("order_id").isNotNull()).groupBy(
        "order_id", "shipped_date", "delivered_date").agg(F.count(F.lit(1)).alias("_cs"))
    joined = o.join(p, "order_id", "left").join(s, "order_id", "left")
    neg, seq = _ship_flags(F.col("order_date"))
    mult = F.col("_r") * F.coalesce(F.col("_cp"), F.lit(1)) * F.coalesce(F.col("_cs"), F.lit(1))
    return joined.select(
        "order_id", *_FLAG_ORDER_COLS,
        "payment_status", "amount_paid_gbp", "refund_amount_gbp", "shipped_date", "delivered_date",
        flag(F.col("refund_amount_gbp") > F.col("amount_paid_gbp")).alias("refund_mismatch_flag"),
        neg.alias("negative_ship_lag_flag"),
        seq.alias("delivery_sequence_flag"),
        flag(equals_ci("order_status", "Cancelled") & equals_ci("payment_status", "Paid")).alias(
            "cancelled_but_paid_flag"
        ),
        mult.cast("bigint").alias("mult"),
    )


def order_quality_flags(orders: DataFrame, payments: DataFrame, shipments: DataFrame) -> DataFrame:
    """Every order row with each of its payments and each of its shipments (or none) and four 0/1 flags."""
    return replicate(order_quality_flags_weighted(orders, payments, shipments), "mult").select(
        *ORDER_QUALITY_FLAGS_COLUMNS)


# ---------------------------------------------------------------------------------------------------------------
# Weighted order facts
# ---------------------------------------------------------------------------------------------------------------

_ORDER_COLS = (
    "customer_id", "order_date", "order_status", "channel_id", "ship_city", "ship_region", "total_units",
    "subtotal_gbp", "discount_gbp", "shipping_fee_gbp", "order_total_gbp",
)


def _orders_by_id(orders: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """One row per order_id with its copy count `r`; repeated rows of an order are exact copies."""
    return orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("r"), *[F.any_value(c).alias(c) for c in cols]
    )


def _is_failed(status: Column) -> Column:
    return equals_ci(status, "Failed")


def failure_and_refund() -> tuple[Column, Column]:
    """Of a payment row: 1 if it failed (else NULL), and its refund if it did not."""
    failed = _is_failed(F.col("payment_status"))
    return F.when(failed, 1), F.when(~failed, F.coalesce(F.col("refund_amount_gbp"), F.lit(0)))


def _payment_counts(payments: DataFrame) -> DataFrame:
    """Per order: payment rows, failed rows, refunds of the non-failed rows, rows without a refund mismatch."""
    failure, refund = failure_and_refund()
    return payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("p"),
        F.count(failure).alias("p_failed"),
        F.sum(refund).alias("refund_not_failed"),
        F.count(F.when(~F.coalesce(F.col("refund_amount_gbp") > F.col("amount_paid_gbp"), F.lit(False)), 1)).alias(
            "p_ok"
        ),
    )


def _shipment_counts(shipments: DataFrame, order_dates: DataFrame) -> DataFrame:
    """Per order: shipment rows and rows that raise neither shipping flag (which depends on the order date)."""
    s = shipments.where(F.col("order_id").isNotNull()).select("order_id", "shipped_date", "delivered_date")
    neg, seq = _ship_flags(F.col("order_date"))
    return (
        s.join(order_dates.select("order_id", "order_date"), "order_id", "left")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("s"), F.count(F.when((neg == 0) & (seq == 0), 1)).alias("s_ok"))
    )


def _one_at_least(count: str) -> Column:
    return F.greatest(F.coalesce(F.col(count), F.lit(0)), F.lit(1)).cast("bigint")


def weight_and_net_sum() -> tuple[Column, Column]:
    """`weight` and `net_sum` of `order_facts`, from an order's total and its counts (NULL: none).

    The counts are `r` order rows, `p` payments, `p_failed` of them failed, `refund_not_failed` and `s` shipments.
    """
    r, p1, s1 = F.col("r").cast("bigint"), _one_at_least("p"), _one_at_least("s")
    failed, total = F.coalesce(F.col("p_failed"), F.lit(0)).cast("bigint"), F.col("order_total_gbp")
    per_payment_sum = F.when(total.isNull(), F.when(failed > 0, F.lit(0))).otherwise(
        total * (p1 - failed) - F.coalesce(F.col("refund_not_failed"), F.lit(0)))
    flag_rows = r * p1 * s1
    return (r * p1 * flag_rows).alias("weight"), (r * flag_rows * per_payment_sum).alias("net_sum")


def order_facts(orders: DataFrame, payments: DataFrame, shipments: DataFrame,
                customers: DataFrame | None = None, merge_duplicates: bool = False) -> DataFrame:
    """One row per order_id with the exact totals over its orders_clean rows.

    With `merge_duplicates=True` (and `customers`), each order is credited to the surviving account of its
    customer's normalised email, so duplicate accounts count as one customer in every report built on it.

    Columns: order_id, customer_id, order_date, channel_id, order_total_gbp, order_status, ship_region, plus
      r          copies of the order row
      p1, s1     payments and shipments, counting "none" as one
      weight     orders_clean rows of the order (r^2 * p1^2 * s1)
      net_sum    sum of net_revenue_gbp over those rows (NULL when every row's net revenue is NULL)
      review_rows rows whose needs_review_flag is 1
    """
    if merge_duplicates:
        orders = merge_duplicate_accounts(orders, customers)
    o = _orders_by_id(orders, _ORDER_COLS)
    pc = _payment_counts(payments)
    sc = _shipment_counts(shipments, o)
    j = o.join(pc, "order_id", "left").join(sc, "order_id", "left")
    p1, s1 = _one_at_least("p"), _one_at_least("s")
    failed = F.coalesce(F.col("p_failed"), F.lit(0)).cast("bigint")
    ok_b = F.when(F.col("p").isNull(), F.lit(1)).otherwise(F.col("p_ok")).cast("bigint")
    ok_c = F.when(F.col("s").isNull(), F.lit(1)).otherwise(F.col("s_ok")).cast("bigint")
    r = F.col("r").cast("bigint")
    return j.select(
        "order_id", "customer_id", "order_date", "channel_id", "order_total_gbp", "order_status", "ship_region",
        "ship_city", r.alias("r"), p1.alias("p1"), s1.alias("s1"), failed.alias("p_failed"),
        ok_b.alias("p_ok"), ok_c.alias("s_ok"),
        *weight_and_net_sum(),
        (r * p1 * r * (p1 * s1 - ok_b * ok_c)).alias("review_rows"),
    )


def orders_clean_weighted(orders: DataFrame, payments: DataFrame, shipments: DataFrame,
                          customers: DataFrame | None = None, merge_duplicates: bool = False) -> DataFrame:
    """orders_clean as distinct rows with a multiplicity `mult`; expanding it gives orders_clean exactly.

    A row of orders_clean is (order row, payment row, flags row). Its content depends on the order, on the
    payment's status and amounts, and on whether the flags row raises a review; so distinct rows are
    (order, distinct payment content, review flag), and the multiplicity is
    r (order copy) * payment copies * r * (flags rows of the order with that review flag).
    `merge_duplicates` credits orders to surviving accounts, as in `order_facts`.
    """
    if merge_duplicates:
        orders = merge_duplicate_accounts(orders, customers)
    o = _orders_by_id(orders, _ORDER_COLS)
    pay_groups = (
        payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id", "payment_status", "amount_paid_gbp", "refund_amount_gbp")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    pc = _payment_counts(payments)
    sc = _shipment_counts(shipments, o)
    base = o.join(pc.select("order_id", "p", "p_ok"), "order_id", "left").join(sc, "order_id", "left")
    p1 = F.greatest(F.coalesce(F.col("p"), F.lit(0)), F.lit(1)).cast("bigint")
    s1 = F.greatest(F.coalesce(F.col("s"), F.lit(0)), F.lit(1)).cast("bigint")
    ok_b = F.when(F.col("p").isNull(), F.lit(1)).otherwise(F.col("p_ok")).cast("bigint")
    ok_c = F.when(F.col("s").isNull(), F.lit(1)).otherwise(F.col("s_ok")).cast("bigint")
    base = base.select(
        "order_id", *_ORDER_COLS, F.col("r").cast("bigint").alias("r"),
        (ok_b * ok_c).alias("rows_ok"), (p1 * s1 - ok_b * ok_c).alias("rows_review"),
    )
    with_pay = base.join(pay_groups, "order_id", "left")
    copies = F.coalesce(F.col("c"), F.lit(1)).cast("bigint")
    review = F.explode(F.array(F.lit(0), F.lit(1))).alias("needs_review_flag")
    expanded = with_pay.select("*", review)
    mult = (
        F.col("r") * copies * F.col("r")
        * F.when(F.col("needs_review_flag") == 1, F.col("rows_review")).otherwise(F.col("rows_ok"))
    )
    status = F.coalesce(F.col("payment_status"), F.lit(UNKNOWN_PAYMENT_STATUS))
    refund = F.coalesce(F.col("refund_amount_gbp"), F.lit(0).cast(T.DecimalType(12, 2)))
    net = F.when(_is_failed(status), F.lit(0).cast(T.DecimalType(13, 2))).otherwise(
        F.col("order_total_gbp") - refund
    )
    return expanded.select(
        "order_id",
        F.col("customer_id").alias("customer_id_clean"),
        "order_date", "order_status", "channel_id",
        F.trim("ship_city").alias("ship_city_clean"),
        F.trim("ship_region").alias("ship_region_clean"),
        "total_units", "subtotal_gbp", "discount_gbp", "shipping_fee_gbp", "order_total_gbp",
        status.alias("payment_status"),
        F.coalesce(F.col("amount_paid_gbp"), F.lit(0).cast(T.DecimalType(12, 2))).alias("amount_paid_gbp"),
        refund.cast(T.DecimalType(12, 2)).alias("refund_amount_gbp"),
        net.cast(T.DecimalType(13, 2)).alias("net_revenue_gbp"),
        F.col("needs_review_flag").cast("int").alias("needs_review_flag"),
        mult.cast("bigint").alias("mult"),
    ).where(F.col("mult") > 0)


ORDERS_CLEAN_COLUMNS = (
    "order_id", "customer_id_clean", "order_date", "order_status", "channel_id", "ship_city_clean",
    "ship_region_clean", "total_units", "subtotal_gbp", "discount_gbp", "shipping_fee_gbp", "order_total_gbp",
    "payment_status", "amount_paid_gbp", "refund_amount_gbp", "net_revenue_gbp", "needs_review_flag",
)


def orders_clean(orders: DataFrame, payments: DataFrame, shipments: DataFrame,
                 customers: DataFrame | None = None, merge_duplicates: bool = False) -> DataFrame:
    """The central cleaned order fact, one row per (order row, payment or none, flags row or none).

    customer_id_clean equals customer_id unless `merge_duplicates=True`, which maps it to the surviving account
    of the customer's normalised email (`customers` is then required).
    """
    weighted = orders_clean_weighted(orders, payments, shipments, customers, merge_duplicates)
    return replicate(weighted, "mult").select(*ORDERS_CLEAN_COLUMNS)


def order_items_enriched(order_items: DataFrame, products: DataFrame, categories_clean_df: DataFrame) -> DataFrame:
    """Order lines with product name, brand, cost, clean category and line total minus cost times quantity.

    Lines whose product or category is missing drop out. Spark picks broadcast or shuffle joins from the measured
    sizes of the product and category tables; a product that dominates the lines is split by adaptive skew
    handling when the product table is too large to broadcast.
    """
    items = order_items.select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price_gbp", "discount_gbp", "line_total_gbp"
    )
    prod = products.select("product_id", "product_name", "brand", "cost_gbp", "category_id")
    cats = categories_clean_df.select("category_id", F.col("category_name_clean").alias("category_name"))
    j = items.join(prod, "product_id", "inner").join(cats, "category_id", "inner")
    profit = F.col("line_total_gbp") - F.col("cost_gbp") * F.col("quantity")
    return j.select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price_gbp", "discount_gbp", "line_total_gbp",
        "product_name", "brand", "cost_gbp", "category_name",
        profit.cast(T.DecimalType(38, 2)).alias("gross_profit_proxy_gbp"),
    )


# ---------------------------------------------------------------------------------------------------------------
# Per-customer order sequence
# ---------------------------------------------------------------------------------------------------------------


def sequence_starts(facts: DataFrame) -> DataFrame:
    """Per order: rows of the same customer that come before it in (order_date, order_id) order, and the date of
    the customer's preceding order.

    Uses the distributed grouped running sum, so a customer with a large share of all orders is still split
    over many tasks.
    """
    return grouped_running_sum(
        facts, ["customer_id"], [F.col("order_date").asc_nulls_first(), F.col("order_id").asc_nulls_first()],
        weight="weight", lag_of="order_date", out_before="rows_before", out_previous="previous_order_date",
    )


def order_customer_sequence(orders: DataFrame, payments: DataFrame, shipments: DataFrame) -> DataFrame:
    """orders_clean rows numbered 1..n within each customer by order_date, then order_id (NULLs first)."""
    # Both the per-order weights and the numbered rows come from the weighted rows: store them once.
    storage_root(orders.sparkSession)
    weighted = orders_clean_weighted(orders, payments, shipments).checkpoint(eager=True)
    per_order = weighted.groupBy(
        F.col("order_id"), F.col("customer_id_clean").alias("customer_id"), "order_date"
    ).agg(F.sum("mult").alias("weight"))
    starts = sequence_starts(per_order).select(
        "order_id", F.col("rows_before").alias("_before")
    )
    w_order = Window.partitionBy("order_id").orderBy(
        "payment_status", "amount_paid_gbp", "refund_amount_gbp", "needs_review_flag"
    )
    offset = F.coalesce(F.sum("mult").over(w_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbered = weighted.select("*", offset.alias("_offset")).join(starts, "order_id", "inner")
    rows = replicate(numbered, "mult", index_col="_k")
    seq = (F.col("_before") + F.col("_offset") + F.col("_k") + 1).cast("int")
    return rows.select(*ORDERS_CLEAN_COLUMNS, seq.alias("customer_order_sequence"))


def order_customer_sequence_view(orders: DataFrame, payments: DataFrame, shipments: DataFrame) -> DataFrame:
    """`order_customer_sequence` as one lazy query, for a view that follows later changes of the tables.

    Rows are numbered within each customer's day and moved up by the rows of the customer's earlier days, which are summed
    over one row per day. So all orders without a customer, or those of a trade account, are spread over their days.
    """
    days = order_facts(orders, payments, shipments).groupBy(F.col("customer_id").alias("_customer"), F.col("order_date").alias("_day")).agg(
        F.sum("weight").alias("_rows"))
    earlier = Window.partitionBy("_customer").orderBy(F.col("_day").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("_customer", "_day", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("customer_id_clean", "order_date").orderBy(
        F.col("order_id").asc_nulls_first(), "payment_status", "amount_paid_gbp", "refund_amount_gbp", "needs_review_flag")
    same_day = F.col("customer_id_clean").eqNullSafe(F.col("_customer")) & F.col("order_date").eqNullSafe(F.col("_day"))
    sequence = (F.col("_before") + F.col("_number")).cast("int").alias("customer_order_sequence")
    return (orders_clean(orders, payments, shipments).withColumn("_number", F.row_number().over(within)).join(days, same_day)
            .select(*ORDERS_CLEAN_COLUMNS, sequence))


# ---------------------------------------------------------------------------------------------------------------
# Monthly KPIs
# ---------------------------------------------------------------------------------------------------------------


def kpi_aggregates(facts: DataFrame, customers_name: str = "active_customers") -> list[Column]:
    """orders, active_customers, gross, net and average order value over the orders_clean rows of `facts`.

    `facts` has one row per order, so counting rows counts distinct orders.
    """
    total = F.col("order_total_gbp")
    w = F.col("weight")
    return [
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count_distinct("customer_id").cast("bigint").alias(customers_name),
        round_money(F.sum(total * w)).alias("gross_revenue_gbp"),
        round_money(F.sum("net_sum")).alias("net_revenue_gbp"),
        avg_money(F.sum(total * w), F.sum(F.when(total.isNotNull(), w))).alias("avg_order_value_gbp"),
    ]


def monthly_kpis(facts: DataFrame) -> DataFrame:
    """Per 'yyyy-MM' order month: orders, active customers, gross and net revenue, average order value."""
    return (
        facts.groupBy(month_str("order_date").alias("order_month"))
        .agg(*kpi_aggregates(facts))
        .orderBy(F.col("order_month").asc_nulls_first())
    )
