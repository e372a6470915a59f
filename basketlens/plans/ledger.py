"""Order headers held against their lines, their own total and the money paid, for the finance team."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_ledger_reconciliation(orders: DataFrame, order_items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders with a gap between subtotal and lines, total and its parts, or total and money paid; gaps are signed.

    Repeated order and payment rows count once. Missing amounts, lines and payments count as 0. Refunds and statuses
    don't matter.
    """
    amount = lambda name: F.coalesce(F.col(name), F.lit(0).cast("decimal(12,2)"))
    lines = order_items.groupBy("order_id").agg(F.sum("line_total_gbp").alias("lines_gbp"))
    paid = payments.dropDuplicates(["payment_id"]).groupBy("order_id").agg(F.sum("amount_paid_gbp").alias("paid_gbp"))
    gaps = {
        "lines_gap_gbp": amount("subtotal_gbp") - amount("lines_gbp"),
        "total_gap_gbp": amount("order_total_gbp") - (amount("subtotal_gbp") - amount("discount_gbp") + amount("shipping_fee_gbp")),
        "paid_gap_gbp": amount("order_total_gbp") - amount("paid_gbp"),
    }
    found = orders.dropDuplicates(["order_id"]).join(lines, "order_id", "left").join(paid, "order_id", "left").select(
        "order_id", "order_status", *(gap.cast("decimal(38,2)").alias(name) for name, gap in gaps.items()))
    return found.where(reduce(lambda a, b: a | b, [F.col(name) != 0 for name in gaps]))
