"""The routes that orders take through payment, dispatch, delivery and return, to find detours and stuck orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.exprs import norm_text

STEPS = ("ordered", "payment failed", "paid", "shipped", "delivered", "returned")  # also their order within one day


def _step(day: Column | str, name: Column | str) -> Column:
    """A dated step; NULL without a date."""
    day = (F.col(day) if isinstance(day, str) else day).cast("date")
    place = F.lit(STEPS.index(name)) if isinstance(name, str) else name
    return F.when(day.isNotNull() & place.isNotNull(), F.struct(day.alias("day"), place.alias("place")))


def order_journeys(orders: DataFrame, payments: DataFrame, shipments: DataFrame, item_returns: DataFrame) -> DataFrame:
    """How many orders took each route, by their status, and how many days lay between the first and the last step.

    Every order counts once, also without any dated step. Repeated rows change nothing, since an order's steps are kept as a
    set, which is small however many rows an order has. All tables meet in one shuffle by order id.
    """
    failed = F.coalesce(norm_text("payment_status") == "failed", F.lit(False))
    kind = F.when(failed, STEPS.index("payment failed")).when(F.col("amount_paid_gbp") > 0, STEPS.index("paid"))
    status = F.coalesce(norm_text("order_status"), F.lit("unknown"))
    sources = (payments.select("order_id", _step("payment_date", kind).alias("step")),
               shipments.select("order_id", F.explode(F.array(_step("shipped_date", "shipped"), _step("delivered_date", "delivered"))).alias("step")),
               item_returns.select("order_id", _step("return_date", "returned").alias("step")))
    rows = orders.select("order_id", status.alias("order_status"), _step("order_date", "ordered").alias("step"))
    for source in sources:
        rows = rows.unionByName(source.where("order_id is not null and step is not null"), allowMissingColumns=True)
    # Only rows of the order table have a status.
    taken = rows.groupBy("order_id").agg(F.max("order_status").alias("order_status"), F.array_sort(F.collect_set("step")).alias("steps"))
    places = F.col("steps.place")
    changes = F.filter(places, lambda place, i: ~place.eqNullSafe(F.get(places, i - 1)))
    names = F.transform(changes, lambda place: F.get(F.array(*map(F.lit, STEPS)), place))
    days = F.datediff(F.try_element_at("steps", F.lit(-1))["day"], F.get("steps", F.lit(0))["day"])
    return (taken.where("order_status is not null").select(F.array_join(names, " > ").alias("journey"), "order_status", days.alias("days"))
            .groupBy("journey", "order_status")
            .agg(F.count("*").alias("orders"), F.median("days").alias("median_days"), F.max("days").alias("longest_days")))
