"""Which products are bought together, for cross-selling and bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.spreading import spread


def products_held(order_items: DataFrame) -> DataFrame:
    """The products of every order, each once. A best-seller's lines stay spread over its orders."""
    return spread(order_items.select("order_id", "product_id").dropna(), "order_id").distinct()


def shared_orders(held: DataFrame) -> tuple[DataFrame, int]:
    """Every two products that share orders, the smaller id first, with how many they share; and the number of all orders."""
    sizes = held.groupBy("order_id").agg(F.count("*").alias("n"))
    orders, couples = sizes.agg(F.count("*"), F.coalesce(F.sum(F.expr("n * (n - 1) div 2")), F.lit(0))).first()
    other = held.select("order_id", F.col("product_id").alias("other_product_id"))
    both = held.join(other, "order_id").where("product_id < other_product_id").select("product_id", "other_product_id")
    return (spread(both, "product_id", "other_product_id", rows=couples).groupBy("product_id", "other_product_id")
            .agg(F.count("*").alias("orders_together"))), orders


def products_bought_together(order_items: DataFrame) -> DataFrame:
    """Every two products that share an order, one row each way, with their confidence and lift.

    Repeated lines and quantities don't matter. Each pair is counted once and then turned round.
    """
    held = products_held(order_items)
    pairs, all_orders = shared_orders(held)
    both_ways = F.explode(F.array(F.struct("product_id", "other_product_id"), F.struct(
        F.col("other_product_id").alias("product_id"), F.col("product_id").alias("other_product_id")))).alias("pair")
    orders = held.groupBy("product_id").agg(F.count("*").alias("product_orders"))
    others = orders.select(F.col("product_id").alias("other_product_id"), F.col("product_orders").alias("other_orders"))
    return (pairs.select(both_ways, "orders_together").select("pair.*", "orders_together")
            .join(orders, "product_id").join(others, "other_product_id")
            .select("product_id", "other_product_id", "orders_together", "product_orders",
                    (F.col("orders_together") / F.col("product_orders")).alias("confidence"),
                    (F.col("orders_together") * F.lit(float(all_orders))
                     / (F.col("product_orders").cast("double") * F.col("other_orders"))).alias("lift")))
