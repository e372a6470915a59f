"""What each order line earned, so that loss-making products and promotions show."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.exprs import MONEY

PENCE = "decimal(14,0)"


def _discount_shares(lines: DataFrame) -> DataFrame:
    """Split each order's discount over its lines in whole pence, so that the shares add up to it exactly.

    Shares follow the line totals. What the cut to whole pence leaves over goes, a penny each, to the lines that lost most
    by the cut, then to the lower line ids.
    """
    order = Window.partitionBy("order_id")
    value = F.greatest(F.coalesce("line_total_gbp", F.lit(0)), F.lit(0)) * 100
    lines = lines.withColumns({"_pence": (F.abs("discount_gbp") * 100).cast(PENCE), "_weight": value.cast(PENCE)})
    lines = lines.withColumn("_weight", F.when(F.sum("_weight").over(order) > 0, F.col("_weight")).otherwise(F.lit(1).cast(PENCE)))
    lines = lines.withColumn("_all", F.sum("_weight").over(order))
    lines = lines.withColumns({"_share": F.expr("(_pence * _weight) div _all"), "_cut": F.expr("(_pence * _weight) % _all")})
    left = F.col("_pence") - F.sum("_share").over(order)
    place = F.row_number().over(order.orderBy(F.desc("_cut"), "order_item_id"))
    pence = F.col("_share") + F.when(place <= left, 1).otherwise(0)
    return lines.withColumn("order_discount_gbp", (F.signum("discount_gbp").cast("int") * pence * F.lit(0.01).cast("decimal(3,2)")).cast(MONEY))


def order_line_profit(order_items: DataFrame, orders: DataFrame, products: DataFrame, item_returns: DataFrame) -> DataFrame:
    """Each order line's total less its share of the order's discount, its refunds and its cost.

    Repeated order rows count once. A line without an order has no discount and no status; a missing cost, quantity or line
    total leaves the profit open (NULL). An order's lines meet in one task, where they are sorted on disk if need be; lines
    without an order id stay where they are.
    """
    lines = order_items.select("order_item_id", "order_id", "product_id", "quantity", "line_total_gbp")
    headers = orders.dropDuplicates(["order_id"]).select("order_id", "order_status", F.coalesce("discount_gbp", F.lit(0).cast("decimal(12,2)")).alias("discount_gbp"))
    placed = lines.where("order_id is not null").join(headers, "order_id", "left")
    shared = _discount_shares(placed).unionByName(lines.where("order_id is null"), allowMissingColumns=True)
    refunds = item_returns.where("order_item_id is not null").groupBy("order_item_id").agg(F.sum("refund_gbp").alias("refund_gbp"))
    zero = F.lit(0).cast(MONEY)
    found = shared.join(products.select("product_id", "cost_gbp"), "product_id", "left").join(refunds, "order_item_id", "left").select(
        "order_item_id", "order_id", "product_id", "order_status", F.coalesce("order_discount_gbp", zero).alias("order_discount_gbp"),
        F.coalesce(F.col("refund_gbp").cast(MONEY), zero).alias("refund_gbp"),
        (F.col("quantity") * F.col("cost_gbp")).cast(MONEY).alias("cost_gbp"), "line_total_gbp")
    profit = F.col("line_total_gbp") - F.col("order_discount_gbp") - F.col("refund_gbp") - F.col("cost_gbp")
    return found.withColumn("profit_gbp", profit.cast(MONEY)).drop("line_total_gbp")
