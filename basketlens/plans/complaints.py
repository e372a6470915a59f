"""The words that set poor reviews apart, so that buyers see what customers complain about."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{M}\p{Nd}]+"
POOR = 2  # the highest rating of a poor review


def complaint_words(reviews: DataFrame, products: DataFrame, categories_clean: DataFrame) -> DataFrame:
    """Words that are commoner in a category's poor reviews than in its reviews as a whole, with their lift.

    Reviews with a rating from 1 to 5 count; a word counts once per review. Reviews without a known category name form a
    group of their own. Counts are summed before they are shuffled, so common words and large categories cost no more.
    """
    names = products.select("product_id", "category_id").join(categories_clean, "category_id").select(
        "product_id", F.col("category_name_clean").alias("category_name"))
    rated = reviews.where("rating between 1 and 5").join(names, "product_id", "left").withColumn("poor", (F.col("rating") <= POOR).cast("long"))
    groups = rated.groupBy(F.col("category_name").alias("group_name")).agg(F.sum("poor").alias("group_poor"), F.count("*").alias("group_reviews"))
    word = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("review_text"), F.lit(WORD), F.lit(0)))).alias("word")
    words = rated.select("category_name", "poor", word).groupBy("category_name", "word").agg(
        F.sum("poor").alias("poor_reviews"), F.count("*").alias("reviews"))
    found = words.join(groups, F.col("category_name").eqNullSafe(F.col("group_name")))
    whole = lambda name: F.col(name).cast("decimal(19,0)")
    above = whole("poor_reviews") * whole("group_reviews") > whole("group_poor") * whole("reviews")
    lift = (F.col("poor_reviews") / F.col("reviews")) / (F.col("group_poor") / F.col("group_reviews"))
    return found.where(above).select("category_name", "word", "poor_reviews", "reviews", lift.alias("lift"))
