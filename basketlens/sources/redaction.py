"""Copies of the tables that name no customer but still join and give the same business figures.

Customer ids are enciphered and e-mail addresses replaced by keyed hashes, so that nobody without the key can link a
pseudonym to a person, not even by trying all ids. The key travels as a row of data, never as text in a query plan,
and so appears neither in what is written nor in event logs.
"""

from __future__ import annotations

import hashlib
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.exprs import norm_text
from basketlens.session import scratch_path
from basketlens.sources.schemas import TABLE_NAMES
from basketlens.sources.tables import load_table, table_path

ERASED = {"customers": ("first_name", "last_name"), "reviews": ("review_title", "review_text")}
CUSTOMER_ID, EMAIL = "customer_id", "email"
ROUNDS = 8  # four make the cipher of two halves as good as random; more leave a margin


def _keyed_hash(purpose: str, value: Column) -> Column:
    """A hash of a text that can't be computed, nor continued to a longer text's, without the key."""
    inner = F.sha2(F.concat_ws("|", "_secret", F.lit(purpose), value), 256)
    return F.when(value.isNotNull(), F.sha2(F.concat_ws("|", "_secret", inner), 256))


def enciphered(df: DataFrame, column: str) -> DataFrame:
    """Replace a 64-bit id by another one: equal ids get equal ones, different ids different ones, NULL stays.

    In every round one half of the id is changed by a keyed hash of the other half. This can be undone with the key, so no
    two ids can meet. `df` has the key in its column `_secret`.
    """
    others = [c for c in df.columns if c != column]
    halves = df.select("*", F.shiftrightunsigned(column, 32).alias("_left"), F.col(column).bitwiseAND(0xFFFFFFFF).alias("_right"))
    for i in range(ROUNDS):
        mask = F.conv(F.substring(_keyed_hash(f"{column} {i}", F.col("_right").cast("string")), 1, 8), 16, 10).cast("bigint")
        halves = halves.select(*others, F.col("_right").alias("_left"), F.col("_left").bitwiseXOR(mask).alias("_right"))
    return halves.select(*others, F.shiftleft("_left", 32).bitwiseOR(F.col("_right")).alias(column))


def redact(name: str, table: DataFrame, key: bytes) -> DataFrame:
    """A table without names, addresses, free text and original customer ids; all else, and every row, stays."""
    secret = hashlib.sha256(key).hexdigest()
    df = table.crossJoin(F.broadcast(table.sparkSession.createDataFrame([(secret,)], "_secret string")))
    if CUSTOMER_ID in table.columns:
        df = enciphered(df, CUSTOMER_ID)
    made = {c: F.lit(None).cast(table.schema[c].dataType) for c in ERASED.get(name, ())}
    if name == "customers":
        made[EMAIL] = F.when(F.trim(EMAIL) == "", "").otherwise(_keyed_hash(EMAIL, norm_text(EMAIL)))
    return df.select(*(made.get(c, F.col(c)).alias(c) for c in table.columns))


def redacted_release(spark: SparkSession, data_dir: str, key: bytes, out_dir: str | None = None) -> DataFrame:
    """Write a redacted copy of each of the ten tables and count its rows and redacted values.

    `out_dir` must not hold the tables yet; without it a new folder under the shared storage root is used. The same
    `key` gives the same pseudonyms in every release.
    """
    out = out_dir or scratch_path(spark, "redacted")
    counts = []
    for name in TABLE_NAMES:
        table, target = load_table(spark, name, table_path(data_dir, name)), os.path.join(out, f"{name}.parquet")
        redact(name, table, key).write.parquet(target)
        personal = [c for c in (CUSTOMER_ID, *ERASED.get(name, ())) if c in table.columns] + [EMAIL] * (name == "customers")
        values = reduce(lambda a, b: a + b, (F.count(c) for c in personal), F.lit(0))
        written = spark.read.schema(table.schema).parquet(target).agg(F.count("*").alias("row_count"))
        redacted = table.agg(values.cast("bigint").alias("redacted_values")) if personal else written.select(F.lit(0).cast("bigint").alias("redacted_values"))
        counts.append(written.crossJoin(redacted).select(F.lit(name).alias("table_name"), "row_count", "redacted_values"))
    return reduce(lambda a, b: a.unionByName(b), counts)
