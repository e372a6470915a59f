"""Turning weighted rows back into plain rows.

Several reports are defined over rows produced by one-to-many joins (an order times its payments times its
shipments). Instead of materialising those joins, the jobs carry one row per distinct combination plus a
multiplicity, and expand only where the rows themselves are the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows are expanded in chunks of this many copies, so no single generated array grows with the multiplicity.
CHUNK = 4096


def replicate(df: DataFrame, count_col: str, index_col: str | None = None) -> DataFrame:
    """Repeat each row `count_col` times (rows with a count of 0 or NULL vanish) and drop the count column.

    With `index_col`, each copy also carries its 0-based index among the copies of its row.
    """
    n = F.col(count_col)
    chunked = df.where(n > 0).withColumn(
        "_rep_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / CHUNK).cast("bigint")))
    )
    in_chunk = F.least(F.lit(CHUNK).cast("bigint"), n - F.col("_rep_chunk") * CHUNK)
    out = chunked.withColumn("_rep_k", F.explode(F.sequence(F.lit(0).cast("bigint"), in_chunk - 1)))
    if index_col:
        out = out.withColumn(index_col, F.col("_rep_chunk") * CHUNK + F.col("_rep_k"))
    return out.drop("_rep_chunk", "_rep_k", count_col)
