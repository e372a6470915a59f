"""How many units of each product will be sold in the coming period, for restocking."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HISTORY = 730  # days before the cut-off that a product's level is taken from


def demand_forecast(products: DataFrame, order_items: DataFrame, shop_orders: DataFrame, cutoff: dt.date, days: int) -> DataFrame:
    """Forecast every product's units for `days` days from `cutoff` on, beside the units that were then ordered.

    A product's units of the two years before the cut-off are scaled to the coming period: by the share of their lines that
    the last period has, and by how the number of lines changed a year before between the same two periods (1 without
    sales then). Lines are steadier than units, of which a few large orders make up much. Only orders before the cut-off
    count, so later ones change no forecast. An order row that repeats counts once; lines without a dated order are left out.
    Lines are summed by order and product before they meet their orders, which are spread evenly.
    """
    dated = shop_orders.groupBy("order_id").agg(F.max("order_date").alias("order_date")).where("order_date is not null")
    lines = (order_items.where("product_id is not null").groupBy("order_id", "product_id")
             .agg(F.sum("quantity").alias("units"), F.count("*").alias("lines")))
    age = F.datediff(F.lit(cutoff), "order_date")  # 1 on the day before the cut-off

    def total(column: str, first: int, last: int) -> Column:
        return F.coalesce(F.sum(F.when(age.between(first, last), F.col(column))), F.lit(0))

    sold = lines.join(dated, "order_id").groupBy("product_id").agg(
        total("units", 1 - days, 0).alias("actual_units"), total("units", 1, HISTORY).alias("units"), total("lines", 1, HISTORY).alias("lines"),
        total("lines", 1, days).alias("latest"), total("lines", 366 - days, 365).alias("year_ago"), total("lines", 366, 365 + days).alias("before_that"))
    change = F.when((F.sum("year_ago") > 0) & (F.sum("before_that") > 0), F.sum("year_ago") / F.sum("before_that")).otherwise(1.0)
    scale = sold.agg(F.coalesce(F.try_divide(F.sum("latest"), F.sum("lines")) * change, F.lit(0.0)).alias("scale"))
    return products.select("product_id").join(sold, "product_id", "left").crossJoin(F.broadcast(scale)).select(
        "product_id", F.greatest(F.coalesce(F.col("units") * F.col("scale"), F.lit(0.0)), F.lit(0.0)).alias("forecast_units"),
        F.coalesce("actual_units", F.lit(0)).cast("bigint").alias("actual_units"))
