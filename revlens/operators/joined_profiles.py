"""Profiles of the review-business join computed without materialising the join.

A joined row is a pair (review row, directory row) with equal business_id,
so any count over joined rows factors into a per-business count on each side.
The reviews are first aggregated per business (and per grouping value),
which Spark combines inside each task before shuffling, so a business holding
a third of the feed costs one partial row per task. The much smaller
per-business aggregates are then joined and multiplied out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import ratings


def directory_rows(businesses: DataFrame, *group: str) -> DataFrame:
    """``(business_id, *group, rows)``: directory rows per business (and group values)."""
    return (businesses.where(F.col("business_id").isNotNull())
            .groupBy("business_id", *group).agg(F.count(F.lit(1)).alias("rows")))


def joined_counts_by_review_value(reviews: DataFrame, businesses: DataFrame, value) -> DataFrame:
    """``(value, n)``: joined rows per value of a review-side expression."""
    per_business = (reviews.where(F.col("business_id").isNotNull())
                    .groupBy("business_id", value.alias("value"))
                    .agg(F.count(F.lit(1)).alias("reviews")))
    joined = per_business.join(directory_rows(businesses), "business_id")
    return joined.groupBy("value").agg(F.sum(F.col("reviews") * F.col("rows")).alias("n"))


def joined_counts_by_business_value(reviews: DataFrame, businesses: DataFrame, column: str) -> DataFrame:
    """``(column, n)``: joined rows per value of a directory column."""
    per_business = (reviews.where(F.col("business_id").isNotNull())
                    .groupBy("business_id").agg(F.count(F.lit(1)).alias("reviews")))
    joined = directory_rows(businesses, column).join(per_business, "business_id")
    return joined.groupBy(column).agg(F.sum(F.col("reviews") * F.col("rows")).alias("n"))


def joined_null_counts(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """One row: joined rows whose parsed rating, text or categories is NULL."""
    stars = ratings.parse_stars(F.col("stars"))
    per_business = (reviews.where(F.col("business_id").isNotNull())
                    .groupBy("business_id")
                    .agg(F.count(F.lit(1)).alias("reviews"),
                         F.count_if(stars.isNull()).alias("null_stars"),
                         F.count_if(F.col("text").isNull()).alias("null_text")))
    per_directory = (businesses.where(F.col("business_id").isNotNull())
                     .groupBy("business_id")
                     .agg(F.count(F.lit(1)).alias("rows"),
                          F.count_if(F.col("categories").isNull()).alias("null_categories")))
    joined = per_business.join(per_directory, "business_id")
    return joined.agg(
        F.coalesce(F.sum(F.col("null_stars") * F.col("rows")), F.lit(0)).cast("bigint").alias("stars"),
        F.coalesce(F.sum(F.col("null_text") * F.col("rows")), F.lit(0)).cast("bigint").alias("text"),
        F.coalesce(F.sum(F.col("reviews") * F.col("null_categories")), F.lit(0)).cast("bigint")
        .alias("categories"))
