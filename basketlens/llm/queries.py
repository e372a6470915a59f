"""The corpus operators as jobs: each reads its tables from a folder and returns one operator's full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.benchmarkleaks import find_leaks
from basketlens.llm.bytelanguage import name_languages
from basketlens.llm.bytequality import score_quality
from basketlens.llm.chosenpath import similar_documents
from basketlens.llm.hostgraph import judge_urls
from basketlens.llm.packing import pack_sequences
from basketlens.llm.periodicruns import collapse_runs
from basketlens.llm.personaldata import KINDS, find_personal_data
from basketlens.llm.qualityrules import keep_good_documents
from basketlens.llm.substrings import cut_repeated_passages
from basketlens.llm.tokenlinks import align_tokens, credit_links
from basketlens.llm.weaktoxicity import score_toxicity
from basketlens.llm.wordpieces import count_word_pieces

URL_RULES = (
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def lexical_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents, packed with their lexical neighbours into sequences of 1024 tokens."""
    return pack_sequences(_table(spark, data_dir, "documents").select("doc_id", "text"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words kept and removed per document when every passage of 35 words found twice is cut out."""
    kept = cut_repeated_passages(_table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))  # the same words give the same checksum, however spaced
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word piece counts of every document, for sizing a corpus before it is tokenised."""
    return count_word_pieces(_table(spark, data_dir, "documents").select("doc_id", "text"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl each page again: by the address rules, else by trust and distrust in the host graph."""
    judged = judge_urls(_table(spark, data_dir, "pages").select("page_id", "url", "html"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")


def certified_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether rules of certified risk keep it."""
    return keep_good_documents(_table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "labels"))


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to, with its links to other texts."""
    return similar_documents(_table(spark, data_dir, "documents").select("doc_id", "text")).drop("key", "class_key")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold benchmark items, one row for each item found in one."""
    return find_leaks(_table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "benchmark"))


def _fold(folds: int) -> Column:
    """The part of the rows that a document belongs to, by the checksum of its id's text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def byte_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = name_languages(docs.select("doc_id", "text"), docs.filter(_fold(3) != 1))
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def weak_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from four fifths of the labelled ones."""
    labels = _table(spark, data_dir, "labels").filter(_fold(5) != 0)
    found = score_toxicity(_table(spark, data_dir, "documents").select("doc_id", "text"), labels)
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def byte_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is of good quality, learned from four fifths of the labelled ones."""
    labels = _table(spark, data_dir, "labels").filter(_fold(5) != 0)
    found = score_quality(_table(spark, data_dir, "documents").select("doc_id", "text"), labels)
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The number of repetitive runs in each document, the longest one, and checksums of all runs and of what stays of the text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("short"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(docs).withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.short")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.back")).alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers' tokens meet in every document, and how common these meetings are in the corpus."""
    aligned = align_tokens(_table(spark, data_dir, "documents").select("doc_id", "text"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return credit_links(aligned.withColumn("groups_sha256", digest).drop("groups"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The well-formed personal data in every document, by kind, and all spans that should be masked."""
    found = find_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))
    plain = F.filter("spans", lambda s: ~s["learned"])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(written(plain), 256).alias("base_sha256"), written("spans").alias("spans"))
