"""Exact global ranks, equal-count buckets and order statistics without a single-partition window.

`Window.orderBy(...)` with no partition key moves every row into one task. Here the rows are range-partitioned
on the ordering (so a value shared by many rows is still split by the tie-breaker columns), sorted within each
partition, tagged with their position, and written once to the checkpoint folder so the partition assignment
cannot change on recomputation. Ranks are then the position inside the partition plus the row count of all
earlier partitions, a table with one row per partition that is safe to broadcast.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.session import storage_root

_PID = "_rank_pid"
_POS = "_rank_pos"


def _partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)


def _sorted_and_tagged(df: DataFrame, order: list[Column]) -> DataFrame:
    storage_root(df.sparkSession)
    # Range partitioning samples its input in one job and shuffles it in the next; keep the input between the two
    # so the plan that produces it runs once.
    src = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tagged = (
            src.repartitionByRange(_partitions(df), *order)
            .sortWithinPartitions(*order)
            .withColumn(_PID, F.spark_partition_id())
            .withColumn(_POS, F.monotonically_increasing_id())
        )
        return tagged.checkpoint(eager=True)
    finally:
        src.unpersist()


def _partition_offsets(tagged: DataFrame, weight: Column | None = None) -> DataFrame:
    w = F.lit(1) if weight is None else weight
    stats = tagged.groupBy(_PID).agg(F.sum(w).alias("_cnt"), F.min(_POS).alias("_first"))
    # One row per partition: ordering this small table in one task is cheap and bounded.
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    return stats.select(
        _PID,
        "_first",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy()).alias("_total"),
    )


def global_row_number(df: DataFrame, order: list[Column], out: str = "row_number", total: str | None = None):
    """Add a 1-based row number in the given order (ties broken arbitrarily); optionally the row count too."""
    tagged = _sorted_and_tagged(df, order)
    offsets = _partition_offsets(tagged)
    j = tagged.join(F.broadcast(offsets), _PID)
    rn = F.col("_offset") + (F.col(_POS) - F.col("_first")) + 1
    cols = [*(F.col(c) for c in df.columns), rn.cast("bigint").alias(out)]
    if total:
        cols.append(F.col("_total").cast("bigint").alias(total))
    return j.select(*cols)


def ntile_of(rank: Column, n: Column, k: int) -> Column:
    """NTILE(k) bucket of a 1-based rank among n rows: k runs whose sizes differ by at most one, larger first."""
    q = F.floor(n / k).cast("bigint")
    m = (n % k).cast("bigint")
    big = m * (q + 1)
    return F.when(rank <= big, F.floor((rank - 1) / (q + 1)) + 1).otherwise(
        m + F.floor((rank - 1 - big) / F.when(q > 0, q)) + 1
    ).cast("int")


def with_ntile(df: DataFrame, order: list[Column], k: int, out: str) -> DataFrame:
    """Add NTILE(k) over the whole DataFrame in the given order, as `out` (int)."""
    ranked = global_row_number(df, order, out="_nt_rank", total="_nt_n")
    return ranked.withColumn(out, ntile_of(F.col("_nt_rank"), F.col("_nt_n"), k)).drop("_nt_rank", "_nt_n")


def value_at_position(values: DataFrame, value_col: str, position: DataFrame, position_col: str) -> DataFrame:
    """The value at a 0-based ascending position among the non-NULL values of `values[value_col]`.

    `position` is a one-row DataFrame. The values are first reduced to a histogram (value, count), so a value
    repeated on many rows costs one row; the histogram is then ranked by cumulative count as above. Returns a
    one-row DataFrame with column `value_col` (no row when the position is out of range).
    """
    hist = values.where(F.col(value_col).isNotNull()).groupBy(value_col).agg(F.count(F.lit(1)).alias("_n"))
    tagged = _sorted_and_tagged(hist, [F.col(value_col)])
    offsets = _partition_offsets(tagged, F.col("_n"))
    within = Window.partitionBy(_PID).orderBy(_POS).rowsBetween(Window.unboundedPreceding, -1)
    cum = tagged.select(
        value_col, "_n", _PID, F.coalesce(F.sum("_n").over(within), F.lit(0)).alias("_before_in_part")
    ).join(F.broadcast(offsets.select(_PID, "_offset")), _PID)
    start = F.col("_offset") + F.col("_before_in_part")
    pos = F.col(position_col)
    return (
        cum.crossJoin(F.broadcast(position.select(position_col)))
        .where((start <= pos) & (pos < start + F.col("_n")))
        .select(value_col)
    )


def grouped_running_sum(
    df: DataFrame, group: list[str], order: list[Column], weight: str, lag_of: str, out_before: str = "rows_before",
    out_previous: str = "previous_value",
) -> DataFrame:
    """Per row: the sum of `weight` over earlier rows of its group, and `lag_of` from the preceding row of the group.

    Groups (NULL keys form one group) are ordered by `order`. The rows are range-partitioned on (group, order), so
    a group holding most of the data is spread over many partitions; sums and lags are taken inside each
    (partition, group) piece, and each partition's first group receives the carry from earlier partitions. The
    carries come from one summary row per partition, so no task ever holds more than one range partition.
    """
    spark = df.sparkSession
    keys = [F.col(g).asc_nulls_first() for g in group] + order
    tagged = _sorted_and_tagged(df, keys)
    piece = Window.partitionBy(_PID, *group).orderBy(_POS)
    local = tagged.select(
        "*",
        F.coalesce(F.sum(weight).over(piece.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_lb"),
        F.lag(lag_of).over(piece).alias("_lp"),
        F.row_number().over(piece).alias("_ln"),
    )
    gkey = F.struct(*[F.col(g) for g in group])
    pieces = tagged.groupBy(_PID, *group).agg(
        F.sum(weight).alias("_w"), F.min(_POS).alias("_first_pos"), F.max(_POS).alias("_last_pos"),
        F.max_by(F.col(lag_of), F.col(_POS)).alias("_last_value"),
    )
    per_partition = pieces.groupBy(_PID).agg(
        F.min_by(gkey, F.col("_first_pos")).alias("_first_group"),
        F.max_by(F.struct(gkey.alias("g"), F.col("_w").alias("w"), F.col("_last_value").alias("v")),
                 F.col("_last_pos")).alias("_last"),
        F.count(F.lit(1)).alias("_groups"),
    ).collect()
    # One summary row per partition: walk them in order and carry the open group across boundaries.
    carries = []
    open_group, open_weight, open_value, seen = None, 0, None, False
    for row in sorted(per_partition, key=lambda r: r[_PID]):
        first = tuple(row["_first_group"])
        continues = seen and first == open_group
        carries.append((row[_PID], list(first), open_weight if continues else 0,
                        open_value if continues else None, continues))
        last_group = tuple(row["_last"]["g"])
        if row["_groups"] == 1 and continues:
            open_weight += row["_last"]["w"]
        else:
            open_weight = row["_last"]["w"]
        open_group, open_value, seen = last_group, row["_last"]["v"], True
    lag_type = df.schema[lag_of].dataType.simpleString()
    group_types = ", ".join(f"{g} {df.schema[g].dataType.simpleString()}" for g in group)
    carry_df = spark.createDataFrame(
        [(p, tuple(g), w, v, c) for p, g, w, v, c in carries],
        f"{_PID} int, _cg struct<{group_types}>, _cw bigint, _cv {lag_type}, _cont boolean",
    )
    j = local.join(F.broadcast(carry_df), _PID)
    same = F.col("_cont") & reduce_and([F.col(g).eqNullSafe(F.col(f"_cg.{g}")) for g in group])
    before = F.col("_lb") + F.when(same, F.col("_cw")).otherwise(F.lit(0))
    previous = F.when(F.col("_ln") > 1, F.col("_lp")).when(same, F.col("_cv"))
    return j.select(*[F.col(c) for c in df.columns], before.cast("bigint").alias(out_before),
                    previous.alias(out_previous))


def reduce_and(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out
