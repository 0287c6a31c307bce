"""Validation and de-duplication of the raw review feed and business directory.

Rows of the feed are keyed by ``(review_id, ingested_at)``: two rows with the
same key are exact re-deliveries. An edited review is a new version with a later
``ingested_at``; the current state of a review is its newest version. Few rows
repeat, so combining rows before the shuffle would only sort all text once more:
rows are shuffled by key once, and the first of each key stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from revlens.functions import dates, ratings
from revlens.sources import tables

REVIEW_KEY = ("review_id", "ingested_at")
REVIEW_ID_PATTERN = r"^[A-Za-z0-9_-]{22}\z"

# Validation rules in the order they are checked; the first failure is the reason.
REASONS = ("bad_review_id", "missing_business", "bad_stars", "bad_date", "missing_text")


def first_rows(df: DataFrame, window: WindowSpec) -> DataFrame:
    """The first row of each window partition, with one shuffle and one sort.

    A running count does what ``row_number`` would, for which Spark plans another
    sort before the shuffle.
    """
    place = F.count(F.lit(1)).over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn("_place", place).where("_place = 1").drop("_place")


def distinct_versions(reviews: DataFrame) -> DataFrame:
    """One row per ``(review_id, ingested_at)``: exact re-deliveries collapse."""
    return first_rows(reviews, Window.partitionBy(*REVIEW_KEY))


def rejection_reason(df: DataFrame) -> Column:
    """The first validation rule a raw review row breaks, or NULL if it is valid."""
    stars = ratings.parse_stars(F.col("stars"))
    written = dates.parse_written_at(F.col("date"))
    return (F.when(~F.coalesce(F.col("review_id").rlike(REVIEW_ID_PATTERN), F.lit(False)),
                   F.lit(REASONS[0]))
            .when(F.col("business_id").isNull(), F.lit(REASONS[1]))
            .when(~F.coalesce(ratings.in_scale(stars), F.lit(False)), F.lit(REASONS[2]))
            .when(written.isNull(), F.lit(REASONS[3]))
            .when(F.col("text").isNull(), F.lit(REASONS[4])))


def checked_reviews(reviews: DataFrame) -> DataFrame:
    """Distinct review rows with ``reason`` (NULL when valid), typed ``stars`` and ``written_at``."""
    rows = distinct_versions(reviews)
    return rows.select(
        *[c for c in tables.REVIEW_COLUMNS],
        rejection_reason(rows).alias("reason"),
        ratings.parse_stars(F.col("stars")).alias("stars_int"),
        dates.parse_written_at(F.col("date")).alias("written_at"))


def valid_reviews(checked: DataFrame) -> DataFrame:
    """The typed review table: valid rows only."""
    return checked.where(F.col("reason").isNull()).select(
        "review_id", "user_id", "business_id", F.col("stars_int").alias("stars"), "written_at",
        "text", "useful", "funny", "cool", "ingested_at")


def rejected_reviews(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select("review_id", "ingested_at", "reason")


def latest_versions(reviews: DataFrame) -> DataFrame:
    """The newest version of every review, all columns unchanged.

    Rows of one version that differ rank by their columns in order, the largest first.
    """
    newest_first = [F.col(c).desc() for c in ("ingested_at", *tables.REVIEW_COLUMNS)]
    return first_rows(reviews.select(*tables.REVIEW_COLUMNS), Window.partitionBy("review_id").orderBy(*newest_first))


def newest(reviews: DataFrame, *columns: str) -> DataFrame:
    """``review_id`` and the named columns of the newest version of every review.

    Unlike ``latest_versions`` it reads no other columns, so jobs that need no text shuffle none.
    """
    newest_first = [F.col(c).desc() for c in ("ingested_at", *columns)]
    rows = first_rows(reviews.select("review_id", "ingested_at", *columns),
                      Window.partitionBy("review_id").orderBy(*newest_first))
    return rows.drop("ingested_at")


def distinct_listings(businesses: DataFrame) -> DataFrame:
    """Different directory rows, with ``listings``: how many of them their business has."""
    return businesses.dropDuplicates().withColumn(
        "listings", F.count(F.lit(1)).over(Window.partitionBy("business_id")))


def clean_businesses(businesses: DataFrame) -> DataFrame:
    """The directory rows of all businesses whose rows agree, one each, as they were exported."""
    return distinct_listings(businesses).where("listings = 1").drop("listings")


def copies(reviews: DataFrame) -> DataFrame:
    """``(review_id, ingested_at, copies)`` for rows delivered more than once."""
    counted = reviews.groupBy(*REVIEW_KEY).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2)


def category_list(categories: Column) -> Column:
    """Categories split at ';' and ',', trimmed, empties dropped, repeats kept once at first place."""
    parts = F.transform(F.split(categories, "[;,]", -1),
                        lambda p: F.regexp_replace(p, r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$", ""))
    return F.array_distinct(F.filter(parts, lambda p: p != F.lit("")))


def nan_to_null(c: str) -> Column:
    return F.when(F.isnan(F.col(c)), F.lit(None).cast("double")).otherwise(F.col(c)).alias(c)
