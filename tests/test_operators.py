"""The distributed ranking and row-expansion operators against brute-force forms."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from basketlens.operators.ranking import global_row_number, value_at_position, with_ntile
from basketlens.operators.replicate import CHUNK, replicate


def test_ntile_equals_window_ntile_with_heavy_ties(spark):
    rng = random.Random(7)
    for n in (0, 1, 3, 4, 5, 99, 1000):
        rows = [(i, rng.choice([None, 1, 1, 1, 2, 3])) for i in range(n)]
        df = spark.createDataFrame(rows, "id bigint, v int")
        order = [F.col("v").asc_nulls_first(), F.col("id")]
        mine = {r.id: r.q for r in with_ntile(df, order, 4, "q").collect()}
        ref = {r.id: r.q for r in df.select("id", F.ntile(4).over(Window.orderBy(*order)).alias("q")).collect()}
        assert mine == ref


def test_global_row_number_is_a_permutation(spark):
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("k"), F.col("id"))
    ranked = global_row_number(df, [F.col("k"), F.col("id")], out="rn", total="n").collect()
    assert sorted(r.rn for r in ranked) == list(range(1, 5001))
    assert {r.n for r in ranked} == {5000}
    by_rank = [(r.k, r.id) for r in sorted(ranked, key=lambda r: r.rn)]
    assert by_rank == sorted(by_rank)


def test_value_at_position_matches_sorting(spark):
    rng = random.Random(3)
    vals = [rng.choice([None, 5, 5, 5, 7, 9, 11]) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in vals], "v int")
    ordered = sorted(v for v in vals if v is not None)
    for pos in (0, 1, len(ordered) // 2, len(ordered) - 1):
        p = spark.createDataFrame([(pos,)], "p bigint")
        assert value_at_position(df, "v", p, "p").first().v == ordered[pos]
    p = spark.createDataFrame([(len(ordered),)], "p bigint")
    assert value_at_position(df, "v", p, "p").count() == 0


def test_replicate_repeats_rows_and_indexes_copies(spark):
    df = spark.createDataFrame([(1, 0), (2, 1), (3, CHUNK * 2 + 5), (4, None)], "k int, n bigint")
    out = replicate(df, "n", index_col="i")
    counts = {r.k: r.c for r in out.groupBy("k").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert counts == {2: 1, 3: CHUNK * 2 + 5}
    idx = sorted(r.i for r in out.where("k = 3").collect())
    assert idx == list(range(CHUNK * 2 + 5))


def test_grouped_running_sum_matches_a_per_group_window(spark):
    from basketlens.operators.ranking import grouped_running_sum
    rng = random.Random(5)
    rows = []
    for i in range(4000):
        # One group holds most rows, so it spans several range partitions; NULL is a group too.
        g = rng.choice([1] * 12 + [2, 3, None])
        rows.append((g, rng.randint(0, 40), i, rng.randint(1, 3)))
    df = spark.createDataFrame(rows, "g bigint, d int, id bigint, w bigint")
    order = [F.col("d").asc_nulls_first(), F.col("id")]
    got = {r.id: (r.rows_before, r.previous_value)
           for r in grouped_running_sum(df, ["g"], order, "w", "d").collect()}
    win = Window.partitionBy("g").orderBy(*order)
    ref = df.select("id", F.coalesce(F.sum("w").over(win.rowsBetween(Window.unboundedPreceding, -1)),
                                      F.lit(0)).alias("b"), F.lag("d").over(win).alias("p"))
    assert got == {r.id: (r.b, r.p) for r in ref.collect()}
