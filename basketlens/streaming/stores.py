"""Stored tables kept current batch by batch, with restart safety.

Rows arrive in numbered batches (a streaming micro-batch id, or a batch number chosen by a loader). Every attempt
at a batch appends its raw rows under its own (batch, attempt) partition and writes what it derives from them in a
folder of its own; a commit marker naming the batch and attempt is appended last. Readers only see committed
attempts (and the attempt in progress), so an attempt cut short by a failure is simply never read, and a
committed batch is skipped when it is offered again. Nothing is overwritten or deleted. Everything lives under
one root folder on shared storage.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from basketlens.functions.exprs import month_str
from basketlens.operators.replicate import replicate
from basketlens.plans import views
from basketlens.plans.anomalies import manual_review_orders
from basketlens.sources.schemas import SCHEMAS

BATCH = "batch"
ATTEMPT = "attempt"
ORDER_MONTH = "order_month"
MARK = f"{BATCH} bigint, {ATTEMPT} string"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class BatchStore:
    """Raw append-only tables plus a versioned derived table and commit markers under `root`."""

    derived_name = "derived"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._attempt: str | None = None

    def _path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def _marks(self, name: str = "commits") -> DataFrame:
        """The finished batches (or other numbered steps) with the attempt that finished each."""
        marks = _read_or_none(self.spark, self._path(name))
        return self.spark.createDataFrame([], MARK) if marks is None else marks.select(BATCH, ATTEMPT)

    def _mark(self, batch_id: int, name: str = "commits") -> None:
        self.spark.createDataFrame([(batch_id, self._attempt)], MARK).write.mode("append").parquet(self._path(name))

    def last(self, name: str = "commits") -> Row | None:
        return self._marks(name).orderBy(F.desc(BATCH)).first()

    def _append_raw(self, table: str, df: DataFrame, batch_id: int, by_month: bool = False) -> None:
        cols = [F.col(f.name) for f in SCHEMAS[table].fields]
        out = df.select(*cols, F.lit(batch_id).cast("bigint").alias(BATCH), F.lit(self._attempt).alias(ATTEMPT))
        parts = [BATCH, ATTEMPT]
        if by_month:
            out = out.withColumn(ORDER_MONTH, month_str("order_date"))
            parts = [ORDER_MONTH, BATCH, ATTEMPT]
        out.write.mode("append").partitionBy(*parts).parquet(self._path("raw", table))

    def raw(self, table: str) -> DataFrame:
        """All rows of committed attempts and of the attempt in progress."""
        df = _read_or_none(self.spark, self._path("raw", table))
        if df is None:
            none = F.lit(None).cast("string")
            return self.spark.createDataFrame([], SCHEMAS[table]).withColumns({BATCH: none.cast("bigint"), ORDER_MONTH: none})
        live = self._marks().select(ATTEMPT)
        if self._attempt:
            live = live.unionByName(self.spark.createDataFrame([(self._attempt,)], f"{ATTEMPT} string"))
        return df.join(live, ATTEMPT, "left_semi")

    def _version_path(self, batch_id: int, attempt: str) -> str:
        return self._path(self.derived_name, f"{BATCH}={batch_id}", f"{ATTEMPT}={attempt}")

    def current(self) -> DataFrame | None:
        last = self.last()
        return None if last is None else self.spark.read.parquet(self._version_path(*last))

    def apply(self, batch_id: int, orders: DataFrame, payments: DataFrame, shipments: DataFrame) -> bool:
        """Process one batch; returns False when the batch was already committed."""
        if self._marks().where(F.col(BATCH) == batch_id).take(1):
            return False
        self._attempt = uuid.uuid4().hex
        try:
            self._append_raw("shop_orders", orders, batch_id, by_month=True)
            self._append_raw("payments", payments, batch_id)
            self._append_raw("shipments", shipments, batch_id)
            self._derive(batch_id, orders, payments, shipments)
            self._mark(batch_id)
        finally:
            self._attempt = None
        return True

    def _derive(self, batch_id: int, orders: DataFrame, payments: DataFrame, shipments: DataFrame) -> None:
        """Write what follows from the stored rows and this batch's; a store may leave that for later."""


def _orders_of(raw_orders: DataFrame) -> DataFrame:
    return raw_orders.select(*[f.name for f in SCHEMAS["shop_orders"].fields])


class ManualReviewStore(BatchStore):
    """An append-only log of review alerts, one row per flagged order_quality_flags row.

    An order's payments and shipments may come in any order, so batches only store rows. Orders are judged when the
    waiting input has been read to its end: `emit` then logs the alerts of every order touched since it last ran, each
    once, with `change` 1. If rows that come later alter an alert, the next `emit` logs the new one and takes the old
    one back by the same row with `change` -1.
    """

    derived_name = "alerts"
    emitted = "emitted"

    def log(self) -> DataFrame | None:
        """All alerts and corrections of finished emissions; None before the first."""
        rows = _read_or_none(self.spark, self._path(self.derived_name))
        return None if rows is None else rows.join(self._marks(self.emitted).select(ATTEMPT), ATTEMPT, "left_semi").drop(BATCH, ATTEMPT)

    def emit(self) -> bool:
        """Log what the batches since the last emission changed; False if there were none."""
        last, done = self.last(), self.last(self.emitted)
        if last is None or (done is not None and done[BATCH] >= last[BATCH]):
            return False
        new = F.lit(True) if done is None else F.col(BATCH) > done[BATCH]
        raw = {name: self.raw(name) for name in ("shop_orders", "payments", "shipments")}
        touched = reduce(DataFrame.unionByName, [df.where(new).select("order_id") for df in raw.values()]).dropna().distinct()
        orders, payments, shipments = (df.join(touched, "order_id", "left_semi") for df in raw.values())
        flags = views.order_quality_flags_weighted(_orders_of(orders), payments, shipments)
        change, logged = manual_review_orders(flags).withColumn("change", F.lit(1)), self.log()
        if logged is not None:
            change = change.unionByName(logged.join(touched, "order_id", "left_semi").withColumn("change", -F.col("change")))
        change = change.groupBy(*views.ORDER_QUALITY_FLAGS_COLUMNS).agg(F.sum("change").alias("n")).where("n != 0")
        rows = replicate(change.select("*", F.signum("n").cast("int").alias("change"), F.abs("n").alias("copies")).drop("n"), "copies")
        self._attempt = uuid.uuid4().hex
        try:
            rows.write.parquet(self._version_path(last[BATCH], self._attempt))
            self._mark(last[BATCH], self.emitted)
        finally:
            self._attempt = None
        return True

    def current(self) -> DataFrame | None:
        """The alerts that stand: those logged and not taken back."""
        log = self.log()
        return None if log is None else replicate(
            log.groupBy(*views.ORDER_QUALITY_FLAGS_COLUMNS).agg(F.sum("change").alias("copies")), "copies")
