"""A stored order table with every earlier status, kept current from full deliveries that carry no history themselves.

Only changes are stored: a row for every version of an order, with the day of the delivery that began it. The next version
closes it. A delivery counts once its mark is written, which is the last step, so what an interrupted attempt wrote is never
read, and a delivery offered again is skipped. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

VERSION = "order_id bigint, order_status string, valid_from date"
MARK = "delivered date, run string"


class OrderHistory:
    """The versions of all orders delivered so far, under `root` on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _marks(self) -> list[Row]:
        """One short row per delivery."""
        try:
            return self.spark.read.schema(MARK).parquet(os.path.join(self.root, "marks")).collect()
        except AnalysisException:
            return []

    def _versions(self, marks: list[Row]) -> DataFrame:
        if not marks:
            return self.spark.createDataFrame([], VERSION)
        return self.spark.read.schema(VERSION).parquet(*(os.path.join(self.root, "versions", m.run) for m in marks))

    def take_in(self, day: dt.date, delivery: DataFrame) -> bool:
        """Store what the delivery of `day` changed; False if it was taken in before.

        The delivery has `order_id` and `order_status`. Orders that it leaves out stay as they are; of an order that it holds
        more than once the highest status counts, and rows without an id are left out. Deliveries come in the order of their
        days: one that is older than the newest stored one and was never taken in is refused.
        """
        marks = self._marks()
        if any(m.delivered == day for m in marks):
            return False
        if any(m.delivered > day for m in marks):
            raise ValueError(f"the delivery of {day} comes after a newer one")
        stored = self._versions(marks).groupBy("order_id").agg(F.max_by("order_status", "valid_from").alias("stored_status"), F.lit(True).alias("known"))
        arrived = delivery.where("order_id is not null").groupBy("order_id").agg(F.max("order_status").alias("order_status"))
        changed = arrived.join(stored, "order_id", "left").where(F.col("known").isNull() | ~F.col("order_status").eqNullSafe(F.col("stored_status")))
        run = uuid.uuid4().hex
        changed.select("order_id", "order_status", F.lit(day).alias("valid_from")).write.parquet(os.path.join(self.root, "versions", run))
        self.spark.createDataFrame([(day, run)], MARK).coalesce(1).write.mode("append").parquet(os.path.join(self.root, "marks"))
        return True

    def versions(self) -> DataFrame:
        """Every version of every order with the days between which it held; the current one has no end."""
        following = F.lead("valid_from").over(Window.partitionBy("order_id").orderBy("valid_from"))
        return self._versions(self._marks()).withColumn("valid_to", following)

    def as_of(self, day: dt.date) -> DataFrame:
        """The orders and their status as the newest delivery up to `day` told them."""
        known = self._versions([m for m in self._marks() if m.delivered <= day])
        return known.groupBy("order_id").agg(F.max_by("order_status", "valid_from").alias("order_status"))
