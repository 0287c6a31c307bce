"""The prepared tables the reports build on, and the data profiles shown beside them."""

from __future__ import annotations

from pyspark.ml.feature import Tokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import ratings, text
from revlens.operators import explore, joined_profiles, prepare
from revlens.session import new_work_dir
from revlens.sources import profiles, tables


def _reviews(spark, d):
    return tables.reviews(spark, d)


def _businesses(spark, d):
    return tables.businesses(spark, d)


def review_business_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews joined to their directory rows: raw review fields plus name and categories."""
    return prepare.review_business_join(_reviews(spark, tables_dir), _businesses(spark, tables_dir))


def rated_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reports' prepared table: parsed rating, lower-cased text, normalized categories, label."""
    stops = profiles.load_stop_words(spark, tables_dir, profiles.FULL)
    return prepare.prepared_rows(_reviews(spark, tables_dir), _businesses(spark, tables_dir), stops)


def run_rated_reviews(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the prepared table to ``out_dir`` (which must not exist) and return it read back."""
    rated_reviews(spark, tables_dir).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def published_rated_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared table, written to a fresh folder and read back."""
    return run_rated_reviews(spark, tables_dir, new_work_dir(spark, "rated-reviews"))


def parse_star_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review row's raw rating and its lenient integer parse."""
    return _reviews(spark, tables_dir).select(
        "review_id", "ingested_at", F.col("stars").alias("stars_raw"),
        ratings.parse_stars(F.col("stars")).alias("stars"))


def normalize_business_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each directory row's category tokens, as the cuisine filters search them."""
    stops = profiles.load_stop_words(spark, tables_dir, profiles.FULL)
    tokens = prepare.category_tokens(F.col("categories"), stops)
    return _businesses(spark, tables_dir).select(
        "business_id", F.col("categories").alias("categories_raw"), tokens.alias("tokens")
    ).withColumn("categories", text.bracketed(F.col("tokens")))


def review_word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report words of every review row."""
    stops = profiles.load_stop_words(spark, tables_dir, profiles.FULL)
    return _reviews(spark, tables_dir).select(
        "review_id", "ingested_at", text.report_words(F.lower(F.col("text")), stops).alias("words"))


def review_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word occurrence, with its 1-based position in the review's word list."""
    words = review_word_tokens(spark, tables_dir)
    return words.select("review_id", "ingested_at", F.posexplode("words").alias("pos", "word")) \
        .select("review_id", "ingested_at", (F.col("pos") + 1).cast("int").alias("pos"), "word")


def ml_review_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classifier's own tokens: lower-cased text split at each white-space character."""
    rows = _reviews(spark, tables_dir).select("review_id", "ingested_at", "text") \
        .where(F.col("text").isNotNull())
    return Tokenizer(inputCol="text", outputCol="tokens").transform(rows) \
        .select("review_id", "ingested_at", "tokens")


def category_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory rows and joined review rows carrying each category token."""
    stops = profiles.load_stop_words(spark, tables_dir, profiles.FULL)
    tokens = F.array_distinct(prepare.category_tokens(F.col("categories"), stops))
    per_row = _businesses(spark, tables_dir).select("business_id", F.explode(tokens).alias("token"))
    reviews_per_business = (_reviews(spark, tables_dir).where(F.col("business_id").isNotNull())
                            .groupBy("business_id").agg(F.count(F.lit(1)).alias("reviews")))
    joined = per_row.join(reviews_per_business, "business_id", "left")
    return joined.groupBy("token").agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("reviews"), F.lit(0)).cast("bigint").alias("reviews"))


# ------------------------------------------------------------ data profiles

def joined_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: joined rows whose parsed rating, text or categories is NULL (aggregated before the join)."""
    return joined_profiles.joined_null_counts(_reviews(spark, tables_dir), _businesses(spark, tables_dir))


def review_stars_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined rows per parsed rating, NULL and out-of-scale values included."""
    counts = joined_profiles.joined_counts_by_review_value(
        _reviews(spark, tables_dir), _businesses(spark, tables_dir), ratings.parse_stars(F.col("stars")))
    return counts.select(F.col("value").alias("stars"), F.col("n").cast("bigint"))


def raw_categories_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined rows per raw category string of their business."""
    counts = joined_profiles.joined_counts_by_business_value(
        _reviews(spark, tables_dir), _businesses(spark, tables_dir), "categories")
    return counts.select("categories", F.col("n").cast("bigint"))


def review_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: NULLs per column of the raw review feed (empty strings are not NULL)."""
    return explore.null_counts(_reviews(spark, tables_dir), tables.REVIEW_COLUMNS)


def business_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: NULLs per column of the raw business directory (NaN and '' are not NULL)."""
    return explore.null_counts(_businesses(spark, tables_dir), tables.BUSINESS_COLUMNS)


def describe_joined_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of the prepared columns."""
    return explore.describe_columns(rated_reviews(spark, tables_dir), ["stars"], ["text", "categories"])


def cast_all_float(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared columns as floats; anything that is not a plain decimal number is NULL."""
    rated = rated_reviews(spark, tables_dir)
    return rated.select("review_id", "ingested_at", F.col("stars").cast("float").alias("stars"),
                        explore.to_float("text").alias("text"),
                        explore.to_float("categories").alias("categories"))


def drop_null_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared rows with no NULL among rating, text and categories."""
    return rated_reviews(spark, tables_dir).na.drop("any", subset=["stars", "text", "categories"])


def drop_null_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared rows where at least one of rating, text and categories is present."""
    return rated_reviews(spark, tables_dir).na.drop("all", subset=["stars", "text", "categories"])


def distinct_text_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (lower-cased text, normalized categories) pairs of the prepared table; NULL equals NULL."""
    return rated_reviews(spark, tables_dir).select("text", "categories").distinct()
