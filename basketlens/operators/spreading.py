"""Partitions whose size stays the same when the table grows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

ROWS = 250_000  # in one partition


def spread(df: DataFrame, *keys: str | Column, rows: int | None = None) -> DataFrame:
    """`df` with equal keys in one partition and about `ROWS` rows in each, for joins and groups with about as many keys as rows.

    Such groups gain nothing from being aggregated before the shuffle, and Spark's own number of partitions is fixed: the
    memory of a task would grow with the table. `rows` is the number of rows if it is known; otherwise they are counted.
    """
    rows = df.count() if rows is None else rows
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS)), *keys)
