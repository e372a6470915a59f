"""Turn a table of documents into packed training sequences: clean, deduplicate, decontaminate, pack.

Each stage takes the rows that the one before it kept. All but the last return the columns of `documents`, whatever the names of
further columns. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.benchmarkleaks import drop_leaking
from basketlens.llm.bytelanguage import name_languages
from basketlens.llm.chosenpath import similar_documents
from basketlens.llm.packing import pack_sequences
from basketlens.llm.substrings import cut_repeated_passages
from basketlens.llm.tables import row_key, stored

LEAST_SURE = 0.5  # a document is in none of the known languages if the likeliest is less probable than all others together


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those that look like none of the languages that others are marked with.

    Repeated rows and rows with NULL ids are judged like any; if no document is marked, all with letters stay.
    """
    found = name_languages(docs.select(F.struct(*docs.columns).alias("row"), "text"), docs)
    return found.filter((F.col("lang_pred").isNull()) | (F.col("score") >= LEAST_SURE)).select("row.*")


def one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents linked by near copies keep one: the one with the smallest id, and of equal ids any single one.

    NULL ids come last. Repeated rows count once. Of rows with the same id and text, but other columns that differ, one stays.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    first = similar_documents(docs.select("doc_id", "text")).groupBy("class_key").agg(F.min_by("key", order).alias("key"))
    keyed = docs.select(row_key("doc_id").alias("key"), F.struct(*docs.columns).alias("row"))
    return keyed.join(first, "key").groupBy("key").agg(F.first("row").alias("row")).select("row.*")


def no_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 35 words that occur more than once, and count characters anew; a document with nothing else goes.

    A passage goes wherever it stands, also in repeated rows and in rows with NULL ids.
    """
    cut = cut_repeated_passages(docs.select("doc_id", F.struct(*docs.columns).alias("row"), "text")).filter("n_removed < n_words")
    changed = {"text": F.col("text"), "n_chars": F.length("text")}
    return cut.select(*(changed.get(c, F.col("row")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns))


def no_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the `benchmark` table; those with NULL texts or ids are judged like any."""
    return drop_leaking(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the remaining documents in sequences of 1024 tokens beside their lexical neighbours; only their ids are kept."""
    return pack_sequences(docs.select("doc_id", "text"))


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each_class),
    ("repeated passages", no_repeated_passages),
    ("benchmark items", no_benchmark_items),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in a folder; each stage's rows are written before the next reads them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
