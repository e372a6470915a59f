"""What to recommend to each customer, for mailings and the shop's front page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.plans.baskets import products_held, shared_orders
from basketlens.session import written

LEAST_ORDERS = 2  # that hold both products: one may be chance
FIRST = 3  # products most like each purchase that set the score others must reach
SLOT = 2000  # purchases of a customer for each slot that their products are split into


def similar_products(held: DataFrame) -> DataFrame:
    """Every two products that share orders, one row each way, with how alike their orders are.

    The similarity is the square of the shared orders over the product of both products' orders. `rank_key` holds its first
    36 decimal places, which tell any two such fractions apart, so that only real ties are ties.
    """
    pairs = shared_orders(held)[0].toDF("product_id", "other_id", "together").where(F.col("together") >= LEAST_ORDERS)
    orders = held.groupBy("product_id").agg(F.count("*").cast("decimal(10,0)").alias("orders"))
    others = orders.select(F.col("product_id").alias("other_id"), F.col("orders").alias("other_orders"))
    shift = "cast(1000000000000000000 as decimal(19,0))"
    scored = pairs.join(orders, "product_id").join(others, "other_id").selectExpr(
        "product_id", "other_id", "cast(together * together as decimal(19,0)) as top", "cast(orders * other_orders as decimal(19,0)) as bottom")
    key = F.struct(F.expr(f"top * {shift} div bottom"), F.expr(f"(top * {shift} % bottom) * {shift} div bottom"))
    score = F.col("top").cast("double") / F.col("bottom").cast("double")
    both_ways = F.array(F.struct("product_id", "other_id"), F.struct(F.col("other_id").alias("product_id"), F.col("product_id").alias("other_id")))
    return scored.select(F.explode(both_ways).alias("pair"), key.alias("rank_key"), score.alias("score")).select("pair.*", "rank_key", "score")


def _level(place: Column) -> Column:
    """The number of binary digits: places 1, 2-3, 4-7 and so on share a level."""
    return F.length(F.bin(place))


def _best_unbought(found: DataFrame, bought: DataFrame, count: int) -> DataFrame:
    """The `count` best rows of `found` for each customer that name a product they haven't bought, numbered by `place`.

    Both tables have customer_id, product_id and `purchases`, the customer's number of products bought; `found` has the `best`
    value to judge by. Customers who bought thousands of products are split into slots, and each slot has its own best rows.
    """
    slot = F.pmod(F.xxhash64("product_id"), F.floor(F.col("purchases") / SLOT) + 1).alias("slot")
    columns = ["customer_id", slot, "product_id"]
    none = F.lit(None).cast(found.schema["best"].dataType).alias("best")
    rows = found.select(*columns, "best", F.lit(False).alias("has")).union(bought.select(*columns, none, F.lit(True)))
    single = rows.repartition("customer_id", "slot").groupBy("customer_id", "slot", "product_id").agg(F.max("best").alias("best"), F.max("has").alias("has"))
    place = F.row_number().over(Window.partitionBy("customer_id", "slot").orderBy(F.desc("best"), "product_id"))
    return single.where(~F.col("has")).withColumn("place", place).where(F.col("place") <= count).drop("slot", "has")


def candidates(bought: DataFrame, similar: DataFrame, count: int) -> DataFrame:
    """Rows of `similar` for each customer's purchases that hold the `count` best products they haven't bought, and few others.

    The first `FIRST` products most like each purchase are looked at for all customers. The last of the `count` best among
    them sets the score that any other product must reach, so that little more than the result is read from the long
    lists. Of a list, a customer with n purchases needs the first n + `count` at most, because at most n of them are
    bought. Lists are joined in levels that double in length, so a best-seller's long list is not read for each of its buyers.
    """
    first = similar.where(F.col("place") <= FIRST).groupBy("product_id").agg(F.collect_list(F.struct("other_id", "score")).alias("first"))
    tried = bought.join(first, "product_id").select("customer_id", "purchases", F.inline("first").alias("product_id", "best"))
    least = _best_unbought(tried, bought, count).where(F.col("place") == count).groupBy("customer_id").agg(F.max("best").alias("least"))
    levels = similar.groupBy("product_id", "level").agg(F.max("score").alias("top")).groupBy("product_id").agg(
        F.collect_list(F.struct("level", "top")).alias("levels"))
    reach = F.col("purchases") + count
    wanted = (bought.join(least, "customer_id", "left").join(levels, "product_id").select("*", F.inline("levels")).drop("levels")
              .where("least is null or top >= least").where(F.col("level") <= _level(reach)))
    found = wanted.join(similar, ["product_id", "level"]).where("least is null or score >= least").where(F.col("place") <= reach)
    return found.select("customer_id", "purchases", F.col("other_id").alias("product_id"), F.struct("rank_key", "score").alias("best"))


def customer_product_recommendations(orders: DataFrame, order_items: DataFrame, products: DataFrame, count: int = 10) -> DataFrame:
    """Up to `count` active products for every customer that they haven't bought and that are most like one they have.

    Repeated order rows and lines change nothing.
    """
    held = products_held(order_items)
    buyers = orders.select("customer_id", "order_id").dropna().distinct()
    bought = written(buyers.join(held, "order_id").select("customer_id", "product_id").distinct(), "bought-products")
    bought = bought.join(bought.groupBy("customer_id").agg(F.count("*").alias("purchases")), "customer_id")
    best_first = Window.partitionBy("product_id").orderBy(F.desc("rank_key"), "other_id")
    active = products.where("is_active = 1").select(F.col("product_id").alias("other_id"))
    similar = similar_products(held).join(active, "other_id", "left_semi").withColumn("place", F.row_number().over(best_first))
    similar = written(similar.withColumn("level", _level(F.col("place"))), "similar-products")
    position = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("best.rank_key"), "product_id"))
    return (_best_unbought(candidates(bought, similar, count), bought, count).withColumn("position", position)
            .where(F.col("position") <= count).select("customer_id", "position", "product_id", F.col("best.score").alias("score")))
