"""Structured Streaming versions of the order reports.

Each query reads the tables as file streams with their declared schemas, keeps its state in a checkpoint folder
and can be stopped and restarted at any point without losing or double counting rows. Aggregates that Spark's
state store can keep (counts per status or signature, the payment-order join) run as plain streaming
operators; reports whose rows can change when a late row arrives (monthly KPIs, review alerts) are maintained by
a batch store that recomputes only what each micro-batch can have changed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.plans.anomalies import SIGNATURE
from basketlens.plans.quality import payment_exception_condition
from basketlens.session import scratch_path
from basketlens.sources.schemas import SCHEMAS
from basketlens.sources.tables import load_tables
from basketlens.streaming.monthly import MonthlyKpiStore
from basketlens.streaming.stores import ATTEMPT, BATCH, BatchStore, ManualReviewStore

KIND = "_table"
ORDER_STREAM_TABLES = ("shop_orders", "payments", "shipments")


def stream_path(path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a one-file glob."""
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_stream(spark: SparkSession, name: str, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _latest_version(spark: SparkSession, path: str) -> DataFrame:
    """The complete result of the newest micro-batch whose write finished (its marker was appended)."""
    marks = spark.read.parquet(os.path.join(path, "_marks"))
    batch, attempt = marks.orderBy(F.desc(BATCH), ATTEMPT).first()
    return spark.read.parquet(os.path.join(path, f"{BATCH}={batch}", f"{ATTEMPT}={attempt}"))


def _complete_result_sink(path: str):
    """foreachBatch sink storing each micro-batch's complete result in a new folder, then appending a marker.

    A replayed micro-batch writes a second, identical copy under a new attempt id; nothing is overwritten.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        batch.write.parquet(os.path.join(path, f"{BATCH}={batch_id}", f"{ATTEMPT}={attempt}"))
        batch.sparkSession.createDataFrame([(batch_id, attempt)], f"{BATCH} bigint, {ATTEMPT} string").write.mode(
            "append").parquet(os.path.join(path, "_marks"))

    return write


def streaming_order_status_counts(spark: SparkSession, orders_path: str, root: str,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Live order rows per status as stored; returns the stored result when the input is exhausted."""
    counts = read_stream(spark, "shop_orders", orders_path, max_files_per_trigger).groupBy("order_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"))
    out = os.path.join(root, "result")
    _run(counts.writeStream.outputMode("complete").foreachBatch(_complete_result_sink(out)),
         os.path.join(root, "checkpoint"))
    return _latest_version(spark, out).orderBy(F.desc("orders"))


def streaming_duplicate_order_signatures(spark: SparkSession, orders_path: str, root: str,
                                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Signature counts kept in the state store across micro-batches; repeated signatures read back.

    Each micro-batch appends only the signatures that it raised to two or more. A count never falls, so the highest one
    stored is the latest, and a micro-batch that is written twice changes nothing.
    """
    counts = read_stream(spark, "shop_orders", orders_path, max_files_per_trigger).groupBy(*SIGNATURE).agg(
        F.count(F.lit(1)).cast("bigint").alias("duplicate_count"))
    out = os.path.join(root, "result")
    # The folder must be there even if no signature repeats.
    spark.createDataFrame([], counts.schema).write.mode("append").parquet(out)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.where("duplicate_count > 1").write.mode("append").parquet(out)

    _run(counts.writeStream.outputMode("update").foreachBatch(append), os.path.join(root, "checkpoint"))
    return (
        spark.read.schema(counts.schema).parquet(out).groupBy(*SIGNATURE).agg(F.max("duplicate_count").alias("duplicate_count"))
        .orderBy(F.col("duplicate_count").desc(), F.col("order_date").asc_nulls_first())
    )


def streaming_payment_exceptions(spark: SparkSession, payments_path: str, orders_path: str, root: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Exception payments joined to their orders as both stream in, in either order.

    A stream-stream inner join: each side is kept in the state store so a payment can meet an order that
    arrives later. Output goes to a Parquet file sink, which commits each micro-batch exactly once.
    """
    pay = read_stream(spark, "payments", payments_path, max_files_per_trigger).where(payment_exception_condition())
    orders = read_stream(spark, "shop_orders", orders_path, max_files_per_trigger).select(
        F.col("order_id").alias("_oid"), "order_total_gbp")
    joined = pay.join(orders, pay["order_id"] == orders["_oid"], "inner").select(
        "order_id", "amount_paid_gbp", "refund_amount_gbp", "order_total_gbp", "payment_status")
    out = os.path.join(root, "result")
    _run(joined.writeStream.outputMode("append").format("parquet").option("path", out),
         os.path.join(root, "checkpoint"))
    return spark.read.parquet(out)


def _order_tables_stream(spark: SparkSession, paths: dict[str, str], max_files_per_trigger: int | None) -> DataFrame:
    """The three order tables as one stream of tagged rows (columns of the other tables are NULL)."""
    parts = [
        read_stream(spark, name, paths[name], max_files_per_trigger).withColumn(KIND, F.lit(name))
        for name in ORDER_STREAM_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def _store_sink(store: BatchStore | MonthlyKpiStore):
    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        split = {
            name: batch.where(F.col(KIND) == name).select(*[f.name for f in SCHEMAS[name].fields])
            for name in ORDER_STREAM_TABLES
        }
        store.apply(batch_id, split["shop_orders"], split["payments"], split["shipments"])
        batch.unpersist()

    return apply


def _maintained(spark, store: BatchStore | MonthlyKpiStore, paths, root, max_files_per_trigger):
    stream = _order_tables_stream(spark, paths, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(_store_sink(store)), os.path.join(root, "checkpoint"))
    return store.current()


def streaming_monthly_kpis(spark: SparkSession, paths: dict[str, str], root: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """The monthly KPI table kept current while orders, payments and shipments stream in, late rows included."""
    store = MonthlyKpiStore(spark, os.path.join(root, "store"))
    return _maintained(spark, store, paths, root, max_files_per_trigger)


def streaming_manual_review_alerts(spark: SparkSession, paths: dict[str, str], root: str,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Review alerts for flagged order rows, each logged once when the waiting input has been read to its end."""
    store = ManualReviewStore(spark, os.path.join(root, "store"))
    _maintained(spark, store, paths, root, max_files_per_trigger)
    store.emit()
    return store.current()


def table_paths(data_dir: str) -> dict[str, str]:
    return {name: os.path.join(data_dir, f"{name}.parquet") for name in ORDER_STREAM_TABLES}


def monthly_kpis_incremental_merge(spark: SparkSession, batches: list[dict[str, DataFrame]], root: str) -> DataFrame:
    """Apply numbered batches of appended order, payment and shipment rows to a stored monthly KPI table.

    Batches already committed under `root` are skipped, so calling this again after a stop resumes where it
    left off. Returns the stored table after the last batch.
    """
    store = MonthlyKpiStore(spark, root)
    for i, b in enumerate(batches):
        store.apply(i, *(b[name] for name in ORDER_STREAM_TABLES))
    return store.current()


def parts_in_file_order(spark: SparkSession, data_dir: str, parts: int) -> list[dict[str, DataFrame]]:
    """The order tables of a folder as `parts` batches of consecutive rows, to load a long history bit by bit.

    A row's place is known from its file and its position there, so nothing is sorted or moved but one row per file.
    """
    tables, out = load_tables(spark, data_dir), [{} for _ in range(parts)]
    for name in ORDER_STREAM_TABLES:
        rows = tables.get(name).select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
        files = rows.groupBy("_file").agg(F.count("*").alias("_n"))
        placed = files.select("_file", (F.sum("_n").over(Window.orderBy("_file")) - F.col("_n")).alias("_before"),
                              F.sum("_n").over(Window.partitionBy(F.lit(0))).alias("_all"))
        part = F.floor((F.col("_before") + F.col("_row")) * parts / F.col("_all"))
        for i in range(parts):
            out[i][name] = rows.join(F.broadcast(placed), "_file").where(part == i).select(*SCHEMAS[name].names)
    return out


def default_root(spark: SparkSession, label: str) -> str:
    return scratch_path(spark, label)
