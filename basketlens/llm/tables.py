"""Helpers shared by the corpus operators: written intermediate tables and row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.session import scratch_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` once to the shared storage folder and read it back, so later uses neither recompute nor lose it."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(id_column: str, text_column: str = "text") -> Column:
    """A 64-bit key of a row's id and text; rows that repeat both share it, NULL ids and texts have one too."""
    return F.xxhash64(F.col(id_column).isNull(), F.col(id_column), F.col(text_column).isNull(), F.col(text_column))


def in_text(column: str = "text") -> Column:
    """The text column as a string whatever its type, NULL as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def lowest(df: DataFrame, rows: int, *ties: str) -> DataFrame:
    """The `rows` rows with the lowest 64-bit hash `order`.

    A count comes first and tells how low about twice as many hashes lie. Rows above are dropped where they are, so what
    the tasks send to be ordered doesn't grow with the table.
    """
    different = df.agg(F.approx_count_distinct("order")).first()[0]
    share = (2 * rows + 100) / max(different, 1)
    return (df if share >= 1 else df.filter(F.col("order") < int((share - 0.5) * 2**64))).orderBy("order", *ties).limit(rows)


def spread_again(df: DataFrame, key: str) -> DataFrame:
    """Hide that `df` is already partitioned by its 64-bit `key`, as it is after a grouping.

    A join then shuffles both sides by itself, and only such joins have their crowded partitions split at run time.
    """
    return df.withColumn(key, F.bitwise_not(F.bitwise_not(key)))
