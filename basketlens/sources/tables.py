"""Reading the ten retail tables with their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.sources.schemas import SCHEMAS, TABLE_NAMES


def _conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns in declared order with declared types.

    Casts are no-ops when the stored type already matches, so Parquet column pruning and filter pushdown still
    reach the scan.
    """
    cols = []
    for f in SCHEMAS[name].fields:
        c = F.col(f.name)
        if df.schema[f.name].dataType != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


CSV_NULL_MARKER = "\u0000"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header, keeping padding; NULL is an empty field, a blank string is "".

    Refuses to write over an existing folder.
    """
    (
        df.write
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("escape", '"')
        .csv(path)
    )


def _read_csv(spark: SparkSession, path: str, declared: T.StructType, multi_line: bool, mode: str) -> DataFrame:
    """Read CSV files with a header, matching the declared columns by name; other columns are left out.

    The files of one folder must share one header. Lines are read one by one, so that Spark can split a large file;
    values that hold line breaks need `multi_line`, which reads each file in one task.
    """
    header = spark.read.option("header", True).csv(path).columns
    kinds = {f.name.lower(): f.dataType for f in declared.fields}
    missing = kinds.keys() - {h.strip().lower() for h in header}
    if missing:
        raise ValueError(f"{path} has no column {', '.join(sorted(missing))}")
    stored = T.StructType([T.StructField(h, kinds.get(h.strip().lower(), T.StringType()), True) for h in header])
    df = (
        spark.read.schema(stored)
        .option("header", True)
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        # Only an unquoted empty field maps to this marker, so blank strings stay distinct from NULL.
        .option("nullValue", CSV_NULL_MARKER)
        .option("emptyValue", "")
        .option("mode", mode)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .csv(path)
    )
    by_name = {h.strip().lower(): h for h in header}
    return df.select(*(F.col(f"`{by_name[f.name.lower()]}`").alias(f.name) for f in declared.fields))


def load_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet", multi_line: bool = False) -> DataFrame:
    """Read one table with its declared schema.

    CSV files must have a header, whose names may come in any order; padding inside values is kept. An unquoted
    empty field is NULL and a quoted empty field ("") is an empty string, the convention `write_csv` follows. Set
    `multi_line` if values hold line breaks.
    """
    schema = SCHEMAS[name]
    if fmt == "parquet":
        # Columns are matched by name and read with the declared types; no file footer is read up front.
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return _read_csv(spark, path, schema, multi_line, "FAILFAST")
    return _conform(spark.read.format(fmt).load(path), name)


def load_staged_csv(spark: SparkSession, name: str, path: str, multi_line: bool = False) -> DataFrame:
    """Read a table's CSV with every declared column as text, to audit values before they are typed."""
    staged = T.StructType([T.StructField(f.name, T.StringType(), True) for f in SCHEMAS[name].fields])
    return _read_csv(spark, path, staged, multi_line, "PERMISSIVE")


@dataclass(frozen=True)
class Tables:
    """The ten retail tables as typed DataFrames."""

    categories: DataFrame
    marketing_channels: DataFrame
    customers: DataFrame
    products: DataFrame
    shop_orders: DataFrame
    order_items: DataFrame
    payments: DataFrame
    shipments: DataFrame
    item_returns: DataFrame
    reviews: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(f.name, getattr(self, f.name)) for f in fields(self)]

    def replace(self, **frames: DataFrame) -> "Tables":
        current = dict(self.items())
        current.update(frames)
        return Tables(**current)


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(folder, f"{name}.{fmt}")


def load_tables(spark: SparkSession, folder: str, fmt: str = "parquet") -> Tables:
    """Read all ten tables from `folder`, one file or directory per table named `<table>.<fmt>`."""
    return Tables(**{n: load_table(spark, n, table_path(folder, n, fmt), fmt) for n in TABLE_NAMES})
