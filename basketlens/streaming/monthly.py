"""A stored monthly KPI table kept current batch by batch, reading only the months and orders that a batch touches.

What a batch adds to an order is stored as one short row of counts and sums, which simply add up over batches. It is
stored under the month of the order. For payments and shipments of earlier orders, an index from order id to month tells
it; those whose order has not come yet wait. The index is sorted by order id, so a lookup skips the parts of its files
that hold none of a batch's ids. Each batch writes a run of its own, and every `FAN` runs of one size are merged into a
larger one, so the number of runs grows with the logarithm of the number of batches.

A run counts once its mark is written, which is the last step: what an interrupted attempt wrote is never read, and a
batch offered again is skipped. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from basketlens.functions.exprs import month_str
from basketlens.operators.spreading import spread
from basketlens.plans import views

ORDER_MONTH = "order_month"
WAITING = "waiting"  # stands for the month of payments and shipments whose order has not come yet
FAN = 16
ORDER = {"customer_id": T.LongType(), "order_date": T.DateType(), "order_total_gbp": T.DecimalType(12, 2)}
COUNTS = {"r": T.LongType(), "p": T.LongType(), "p_failed": T.LongType(), "refund_not_failed": T.DecimalType(22, 2), "s": T.LongType()}
CHANGES = T.StructType([T.StructField(name, kind) for name, kind in ({"order_id": T.LongType()} | ORDER | COUNTS).items()])
INDEX = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("month", T.StringType())])
MARK = "first bigint, last bigint, level int, batch bigint, run string"


def changes(orders: DataFrame, payments: DataFrame, shipments: DataFrame) -> DataFrame:
    """What each row adds to its order, in the terms of `views.weight_and_net_sum`; `r` is NULL but for order rows."""
    failure, refund = views.failure_and_refund()
    paid = payments.where("order_id is not null").select(
        "order_id", F.lit(1).alias("p"), failure.alias("p_failed"), refund.alias("refund_not_failed"))
    sent = shipments.where("order_id is not null").select("order_id", F.lit(1).alias("s"))
    rows = orders.select("order_id", *ORDER, F.lit(1).alias("r"))
    return rows.unionByName(paid, allowMissingColumns=True).unionByName(sent, allowMissingColumns=True)


def per_order(rows: DataFrame) -> DataFrame:
    """Changes added up to one row per order. Repeated rows of an order are exact copies."""
    return spread(rows, "order_id").groupBy("order_id").agg(
        *(F.max_by(c, "r").alias(c) for c in ORDER), *(F.sum(c).cast(kind).alias(c) for c, kind in COUNTS.items()))


def id_ranges(ids: DataFrame, pieces: int = 64) -> Column:
    """A condition on `order_id` that holds for all of `ids` and few others: at most `pieces` ranges.

    File statistics can answer it, so a scan of sorted files skips what lies between the ranges.
    """
    wide = F.col("order_id").cast("decimal(20,0)")
    low, high = ids.agg(F.min("order_id"), F.max("order_id")).first()
    if low is None:
        return F.lit(False)
    piece = F.floor((wide - low) / ((high - low) // pieces + 1))
    found = ids.where("order_id is not null").groupBy(piece).agg(F.min("order_id").alias("low"), F.max("order_id").alias("high")).collect()
    return reduce(or_, [F.col("order_id").between(r.low, r.high) for r in found])


def live_runs(marks: list[Row]) -> list[Row]:
    """The runs that together hold every row once, newest first: a merged run stands for those it was made of."""
    runs: list[Row] = []
    for mark in sorted(marks, key=lambda m: (-m["last"], -m["level"])):
        if not runs or mark["last"] < runs[-1]["first"]:
            runs.append(mark)
    return runs


class MonthlyKpiStore:
    """What is known of the orders received so far and their monthly KPIs, under `root` on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _marks(self) -> list[Row]:
        """One short row per batch and per merge."""
        try:
            return self.spark.read.schema(MARK).parquet(os.path.join(self.root, "marks")).collect()
        except AnalysisException:
            return []

    def _mark(self, first: int, last: int, level: int, batch: int | None, run: str) -> None:
        row = self.spark.createDataFrame([(first, last, level, batch, run)], MARK)
        row.coalesce(1).write.mode("append").parquet(os.path.join(self.root, "marks"))

    def _path(self, table: str, run: str) -> str:
        return os.path.join(self.root, table, f"run={run}")

    def _read(self, runs: list[str]) -> DataFrame:
        schema = T.StructType([*CHANGES.fields, T.StructField(ORDER_MONTH, T.StringType())])
        if not runs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", os.path.join(self.root, "changes")).parquet(
            *(self._path("changes", run) for run in runs)).select(*schema.names)

    def _write(self, rows: DataFrame, run: str) -> None:
        """Rows in one folder per month; large months are spread over several files, small ones have one."""
        rows.hint("rebalance", F.col(ORDER_MONTH)).write.partitionBy(ORDER_MONTH).parquet(self._path("changes", run))

    def _read_index(self, runs: list[str]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], INDEX)
        return self.spark.read.schema(INDEX).parquet(*(self._path("index", run) for run in runs))

    def _write_index(self, rows: DataFrame, run: str) -> None:
        rows.repartitionByRange("order_id").sortWithinPartitions("order_id").write.parquet(self._path("index", run))

    def apply(self, batch_id: int, orders: DataFrame, payments: DataFrame, shipments: DataFrame) -> bool:
        """Take in one batch of new rows; returns False if it was taken in before."""
        marks = self._marks()
        if any(m.level == 0 and m.batch == batch_id for m in marks):
            return False
        stored, run = [m.run for m in live_runs(marks)], uuid.uuid4().hex
        newest = max((m for m in marks if m.level == 0), key=lambda m: m["last"], default=None)
        arrived = changes(orders, payments, shipments)
        if newest is not None:
            arrived = arrived.unionByName(self._read([newest.run]).where(F.col(ORDER_MONTH) == WAITING).drop(ORDER_MONTH))
        arrived = per_order(arrived).persist()
        try:
            dated = arrived.where("r is not null").withColumn(ORDER_MONTH, month_str("order_date"))
            self._write_index(dated.select("order_id", F.col(ORDER_MONTH).alias("month")), run)
            others = arrived.where("r is null")
            # An order that is stored more than once has one month all the same.
            months = self._read_index(stored).where(id_ranges(others.select("order_id"))).groupBy("order_id").agg(
                F.min("month").alias("month"), F.lit(True).alias("known"))
            month = F.when(F.col("known"), F.col("month")).otherwise(WAITING).alias(ORDER_MONTH)
            self._write(dated.unionByName(others.join(months, "order_id", "left").select(*CHANGES.names, month)), run)
        finally:
            arrived.unpersist()
        self._merge_months(stored, newest, run)
        step = 0 if newest is None else newest["last"] + 1
        self._mark(step, step, 0, batch_id, run)
        self._merge_runs()
        return True

    def _merge_months(self, stored: list[str], newest: Row | None, run: str) -> None:
        """Compute the months with new rows from all their orders, and take over the other months as they are."""
        new = self._read([run]).select(ORDER_MONTH).distinct()
        # One value per calendar month: a list that prunes the stored folders.
        months = [r[0] for r in new.collect() if r[0] != WAITING]
        touched = F.coalesce(F.col(ORDER_MONTH).isin([m for m in months if m is not None]), F.lit(None in months))
        orders = per_order(self._read([*stored, run]).where(touched).drop(ORDER_MONTH))
        kpis = views.monthly_kpis(orders.select(*CHANGES.names, *views.weight_and_net_sum()))
        if newest is not None:
            kpis = kpis.unionByName(self.spark.read.parquet(self._path("kpis", newest.run)).where(~touched))
        kpis.coalesce(1).write.parquet(self._path("kpis", run))

    def _merge_runs(self) -> None:
        """Merge the newest runs of one level once there are `FAN` of them, then those of the next level."""
        level = 0
        while len(runs := [m for m in live_runs(self._marks()) if m.level == level]) >= FAN:
            run, parts = uuid.uuid4().hex, [m.run for m in runs]
            self._write(self._read(parts).where(F.coalesce(F.col(ORDER_MONTH) != WAITING, F.lit(True))), run)
            self._write_index(self._read_index(parts).distinct(), run)
            level += 1
            self._mark(min(m["first"] for m in runs), max(m["last"] for m in runs), level, None, run)

    def current(self) -> DataFrame | None:
        """The KPI table after the newest batch, in month order; None before the first."""
        newest = max((m for m in self._marks() if m.level == 0), key=lambda m: m["last"], default=None)
        return None if newest is None else self.spark.read.parquet(self._path("kpis", newest.run)).orderBy(F.col(ORDER_MONTH).asc_nulls_first())
