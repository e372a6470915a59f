"""Data-quality profiling: key audits, missing values and impossible payments, shipments and discounts.

The stored files enforce nothing, so the constraints a database would have refused (keys, foreign keys, text
widths) are re-expressed as audits that list or count the offending rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions.exprs import equals_ci, missing_count, norm_text
from basketlens.operators.replicate import replicate
from basketlens.operators.spreading import spread
from basketlens.sources.schemas import FOREIGN_KEYS, SCHEMAS, TABLE_NAMES, primary_key, string_columns, text_limit
from basketlens.sources.tables import Tables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_row_counts(tables: Tables) -> DataFrame:
    """One row per table with its number of rows, repeated rows included."""
    return _union(
        [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    )


def primary_key_violations(tables: Tables) -> DataFrame:
    """Key values that are NULL or carried by more than one row, per table."""
    frames = []
    for name in TABLE_NAMES:
        pk = primary_key(name)
        counted = spread(tables.get(name).select(pk), pk).groupBy(pk).agg(F.count(F.lit(1)).alias("row_count"))
        frames.append(
            counted.where(F.col(pk).isNull() | (F.col("row_count") > 1)).select(
                F.lit(name).alias("table_name"),
                F.col(pk).cast("string").alias("key_value"),
                F.col("row_count").cast("bigint"),
            )
        )
    return _union(frames)


def foreign_key_violations(tables: Tables) -> DataFrame:
    """Child rows whose non-NULL foreign key matches no parent key, for every declared relationship."""
    frames = []
    for child, column, parent, key in FOREIGN_KEYS:
        c = tables.get(child)
        row_key = c.columns[0]
        keys = tables.get(parent).select(F.col(key).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
        rows = c.select(F.col(row_key).alias("row_key"), F.col(column).alias("missing_value")).where(F.col("missing_value").isNotNull())
        # Few rows share an order or a line, but many share a product, a customer or a channel; Spark splits those itself.
        if parent in ("shop_orders", "order_items"):
            rows = spread(rows, "missing_value")
        orphans = rows.join(keys, F.col("missing_value") == F.col("_parent_key"), "left_anti")
        frames.append(
            orphans.select(
                F.lit(child).alias("table_name"), F.lit(column).alias("column_name"),
                F.col("row_key").cast("bigint"), F.col("missing_value").cast("bigint"),
            )
        )
    return _union(frames)


def too_long(table: str, column: str) -> F.Column:
    """True when a non-NULL value exceeds the column's declared width."""
    limit, unit = text_limit(table, column)
    measure = F.octet_length(column) if unit == "bytes" else F.char_length(column)
    return F.coalesce(measure > F.lit(limit), F.lit(False))


def type_violations(tables: Tables) -> DataFrame:
    """Per (table, text column): values longer than the declared width. One aggregate pass per table."""
    frames = []
    for name in TABLE_NAMES:
        cols = string_columns(name)
        if not cols:
            continue
        counts = tables.get(name).agg(
            *[F.count(F.when(too_long(name, c), 1)).cast("bigint").alias(c) for c in cols]
        )
        pairs = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("violations")) for c in cols])
        ).alias("_p")
        frames.append(
            counts.select(pairs)
            .select(F.lit(name).alias("table_name"), "_p.column_name", "_p.violations")
            .where(F.col("violations") > 0)
        )
    return _union(frames)


def staged_type_violations(staged: dict[str, DataFrame]) -> DataFrame:
    """On all-text staged tables: per (table, column, check), values too long for their width or not castable.

    `check` is 'too_long' for text columns and 'not_castable' for the others (a non-NULL value that does not
    convert to the declared type). One aggregate pass per table; only non-zero counts are returned.
    """
    frames = []
    for name, df in staged.items():
        checks = []
        for f in SCHEMAS[name].fields:
            if isinstance(f.dataType, T.StringType):
                checks.append((f.name, "too_long", too_long(name, f.name)))
            else:
                bad = F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull()
                checks.append((f.name, "not_castable", bad))
        counts = df.agg(*[F.count(F.when(c, 1)).cast("bigint").alias(f"{col}__{kind}") for col, kind, c in checks])
        pairs = F.explode(F.array(*[
            F.struct(F.lit(col).alias("column_name"), F.lit(kind).alias("check"),
                     F.col(f"{col}__{kind}").alias("violations"))
            for col, kind, _ in checks
        ])).alias("_p")
        frames.append(
            counts.select(pairs).select(F.lit(name).alias("table_name"), "_p.column_name", "_p.check",
                                        "_p.violations").where(F.col("violations") > 0)
        )
    return _union(frames)


def duplicate_customer_emails(customers: DataFrame) -> DataFrame:
    """Normalised emails held by more than one account (NULL and blank each form one group)."""
    return (
        customers.groupBy(norm_text("email").alias("email_norm"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("duplicate_count"))
        .where(F.col("duplicate_count") > 1)
        .orderBy(F.desc("duplicate_count"), F.col("email_norm").asc_nulls_first())
    )


def names_differ() -> F.Column:
    return norm_text("category_name") != norm_text("category_name_raw")


def category_name_mismatches(categories: DataFrame) -> DataFrame:
    """Categories whose curated and raw names differ beyond case and outer spaces (NULL names not reported)."""
    return categories.where(names_differ()).select("category_id", "category_name", "category_name_raw")


def missing_customer_fields(customers: DataFrame) -> DataFrame:
    return customers.agg(
        missing_count("city").alias("customers_missing_city"),
        missing_count("email").alias("customers_missing_email"),
    )


def missing_payment_methods(payments: DataFrame) -> DataFrame:
    return payments.agg(missing_count("payment_method").alias("payments_missing_method"))


def missing_review_text(reviews: DataFrame) -> DataFrame:
    return reviews.agg(missing_count("review_text").alias("reviews_missing_text"))


def payment_exception_condition() -> F.Column:
    """Refunded by more than was paid, or failed while money was taken."""
    over_refund = F.col("refund_amount_gbp") > F.col("amount_paid_gbp")
    failed_paid = equals_ci("payment_status", "Failed") & (F.col("amount_paid_gbp") > 0)
    return F.coalesce(over_refund, F.lit(False)) | F.coalesce(failed_paid, F.lit(False))


def _order_copies(orders: DataFrame, *cols: str) -> DataFrame:
    """One row per order id with its number of stored rows; repeated order rows are exact copies."""
    return spread(orders.select("order_id", *cols), "order_id").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_copies"), *[F.any_value(c).alias(c) for c in cols])


def _exception_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Exception payments with their order's total and its number of stored rows, `_copies`."""
    flagged = payments.where(payment_exception_condition()).select(
        "order_id", "amount_paid_gbp", "refund_amount_gbp", "payment_status"
    )
    return flagged.join(_order_copies(orders, "order_total_gbp"), "order_id", "inner")


def payment_exceptions(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Exception payments, one row per (payment row, order row) of the same order, with the order total.

    Orders are reduced to one row per id with a copy count before the join and expanded after it, so a heavily
    repeated order does not concentrate the join.
    """
    return replicate(_exception_payments(payments, orders), "_copies").select(
        "order_id", "amount_paid_gbp", "refund_amount_gbp", "order_total_gbp", "payment_status"
    )


def _exception_shipments(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Shipments out of sequence with their order's date and its number of stored rows, `_copies`."""
    j = shipments.select("shipment_id", "order_id", "shipped_date", "delivered_date").join(
        _order_copies(orders, "order_date"), "order_id", "inner"
    )
    cond = F.coalesce(F.col("shipped_date") < F.col("order_date"), F.lit(False)) | F.coalesce(
        F.col("delivered_date") < F.col("shipped_date"), F.lit(False)
    )
    return j.where(cond)


def shipping_sequence_exceptions(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Shipments dispatched before their order date, or delivered before dispatch, once per order row."""
    return replicate(_exception_shipments(shipments, orders), "_copies").select(
        "shipment_id", "order_id", "order_date", "shipped_date", "delivered_date")


def discount_too_large() -> F.Column:
    return F.col("discount_gbp") > F.col("quantity") * F.col("unit_price_gbp")


def discount_exceptions(order_items: DataFrame) -> DataFrame:
    """Lines whose discount is strictly larger than quantity times unit price."""
    return order_items.where(discount_too_large()).select(
        "order_item_id", "order_id", "quantity", "unit_price_gbp", "discount_gbp"
    )


def quality_scorecard(tables: Tables) -> DataFrame:
    """How many rows or values each data-quality check flags, all twelve checks in one job.

    Checks that look at one row at a time share one pass over their table.
    """
    t = tables
    passes = {name: [("type_violations", F.count_if(too_long(name, c))) for c in string_columns(name)]
              for name in TABLE_NAMES}
    passes["categories"].append(("category_name_mismatches", F.count_if(names_differ())))
    passes["order_items"].append(("discount_exceptions", F.count_if(discount_too_large())))
    passes["customers"] += [("missing_customer_city", missing_count("city")), ("missing_customer_email", missing_count("email"))]
    passes["payments"].append(("missing_payment_method", missing_count("payment_method")))
    passes["reviews"].append(("missing_review_text", missing_count("review_text")))

    def counts(df: DataFrame, checks: list[tuple[str, F.Column]]) -> DataFrame:
        return df.agg(F.array(*[
            F.struct(F.lit(name).alias("check_name"), F.coalesce(n, F.lit(0)).cast("bigint").alias("flagged"))
            for name, n in checks]).alias("_c")).select(F.inline("_c"))

    rows = F.count(F.lit(1))
    copies = F.sum("_copies")
    found = [counts(t.get(name), checks) for name, checks in passes.items() if checks] + [
        counts(primary_key_violations(t), [("primary_key_violations", rows)]),
        counts(foreign_key_violations(t), [("foreign_key_violations", rows)]),
        counts(duplicate_customer_emails(t.customers), [("duplicate_customer_emails", rows)]),
        counts(_exception_payments(t.payments, t.shop_orders), [("payment_exceptions", copies)]),
        counts(_exception_shipments(t.shipments, t.shop_orders), [("shipping_sequence_exceptions", copies)]),
    ]
    return _union(found).groupBy("check_name").agg(F.sum("flagged").alias("flagged"))
