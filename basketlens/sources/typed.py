"""Loading the raw tables into stored typed tables, optionally enforcing the declared constraints.

Both loads read every table with its declared schema (nothing inferred), write the result as Parquet under an
output folder, and report row counts taken back from what was written.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.plans.quality import too_long
from basketlens.session import scratch_path, written
from basketlens.sources.schemas import FOREIGN_KEYS, TABLE_NAMES, primary_key, string_columns
from basketlens.sources.tables import load_table, table_path

ROW_ORDER = "_stored_row"
STATUSES = ("null_key", "duplicate_key", "too_long", "orphan_key", "accepted")


def load_typed_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Read the ten tables with their declared schemas, store each unchanged, and count the stored rows.

    `out_dir` must not hold the tables yet; without it a new folder under the shared storage root is used.
    """
    out = out_dir or scratch_path(spark, "typed")
    counts = []
    for name in TABLE_NAMES:
        target = os.path.join(out, name)
        load_table(spark, name, table_path(data_dir, name, fmt), fmt).write.parquet(target)
        counts.append(
            spark.read.parquet(target).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count")
        )
    return reduce(lambda a, b: a.unionByName(b), counts)


def _with_stored_order(df: DataFrame) -> DataFrame:
    """Number the rows as they are stored: by their file's path, then by their place in the file."""
    rows = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    files = rows.groupBy("_file").agg((F.max("_index") + 1).alias("_n"))
    # One row per file: ordering this small table in one task is cheap.
    placed = files.select("_file", (F.sum("_n").over(Window.orderBy("_file")) - F.col("_n")).alias("_before"))
    return rows.join(F.broadcast(placed), "_file").select(*df.columns, (F.col("_before") + F.col("_index")).alias(ROW_ORDER))


def _rejected(name: str, rows: DataFrame, accepted_keys: dict[str, DataFrame]) -> DataFrame:
    """The numbers of the rows that break a constraint, with the first one they break. Only keys are shuffled, not whole rows."""
    pk = primary_key(name)
    parents = [(column, parent, key) for child, column, parent, key in FOREIGN_KEYS if child == name]
    long_text = reduce(lambda a, b: a | b, [too_long(name, c) for c in string_columns(name)], F.lit(False))
    keys = rows.select(ROW_ORDER, F.col(pk).alias("_key"), long_text.alias("_long"), *(F.col(c).alias(f"_fk_{c}") for c, _, _ in parents))
    known = keys.where(F.col("_key").isNotNull())
    first = known.groupBy("_key").agg(F.min(ROW_ORDER).alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    broken = [keys.where(F.col("_key").isNull()).select(ROW_ORDER, F.lit(0).alias("_check")),
              known.join(first, "_key").where(F.col(ROW_ORDER) != F.col("_first")).select(ROW_ORDER, F.lit(1)),
              keys.where("_long").select(ROW_ORDER, F.lit(2))]
    for column, parent, key in parents:
        there = accepted_keys[parent].select(F.col(key).alias(f"_fk_{column}"))
        orphans = keys.select(ROW_ORDER, f"_fk_{column}").dropna().join(there, f"_fk_{column}", "left_anti")
        broken.append(orphans.select(ROW_ORDER, F.lit(3)))
    first_check = reduce(DataFrame.union, broken).groupBy(ROW_ORDER).agg(F.min("_check").alias("_check"))
    return first_check.select(ROW_ORDER, F.element_at(F.array(*map(F.lit, STATUSES)), F.col("_check") + 1).alias("status"))


def load_with_constraint_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the ten tables enforcing keys, foreign keys and text widths; quarantine rejected rows.

    Each row gets the first failing check in the order null key, duplicate key (an earlier stored row has the
    same key), text too long, orphan foreign key (no accepted parent row). Parents are loaded first and children
    are checked against the accepted parent rows read back from storage. Accepted rows are stored unchanged as
    typed tables; rejected rows go to one quarantine table with table name, status and the row as JSON.
    """
    out = out_dir or scratch_path(spark, "quarantine-load")
    accepted: dict[str, DataFrame] = {}
    counts = []
    for name in TABLE_NAMES:
        raw = load_table(spark, name, table_path(data_dir, name))
        rows = _with_stored_order(raw)
        rejected = written(_rejected(name, rows, accepted), "rejected-rows")
        target, quarantine = os.path.join(out, "accepted", name), os.path.join(out, "quarantine", f"table_name={name}")
        rows.join(rejected, ROW_ORDER, "left_anti").select(*raw.columns).write.parquet(target)
        # One quarantine table for all ten, partitioned by table_name (the folder supplies that column).
        rows.join(rejected, ROW_ORDER).select("status", F.to_json(F.struct(*raw.columns)).alias("row_json")).write.parquet(quarantine)
        accepted[name] = spark.read.schema(raw.schema).parquet(target)
        stored = accepted[name].select(F.lit("accepted").alias("status")).union(
            spark.read.schema("status string").parquet(quarantine))
        counts.append(
            stored.groupBy("status").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
            .select(F.lit(name).alias("table_name"), "status", "rows")
        )
    return reduce(lambda a, b: a.unionByName(b), counts)
