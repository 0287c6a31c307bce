"""Feed quality: validation, de-duplication, current versions and key statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions import dates
from revlens.operators import quality
from revlens.session import new_work_dir
from revlens.sources import tables
from revlens.streaming import storage

# Delay beyond which a review counts as late.
LATE_AFTER_SECONDS = 30 * 86_400
# Authors of a business that are counted rather than estimated; above 100 by more than an estimate's error.
EXACT_BELOW = 150


def ingest_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed review table: distinct valid rows with integer ``stars`` and ``written_at``."""
    return quality.valid_reviews(quality.checked_reviews(tables.reviews(spark, tables_dir)))


def review_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct review rows that validation rejects, with the first rule each breaks."""
    # Only whether there is a text matters here, so no text is shuffled.
    reviews = tables.reviews(spark, tables_dir).withColumn("text", F.when(F.col("text").isNotNull(), F.lit("")))
    return quality.rejected_reviews(quality.checked_reviews(reviews))


def run_review_ingest(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the typed table and the quarantine; a rerun adds only the rows that are new."""
    keys = list(quality.REVIEW_KEY)
    _add_new(spark, ingest_reviews(spark, tables_dir), f"{out_dir}/reviews", keys)
    _add_new(spark, review_quarantine(spark, tables_dir), f"{out_dir}/quarantine", keys)


def _add_new(spark: SparkSession, df: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows whose keys, NULL ones too, the output does not hold yet."""
    if storage.exists(spark, path):
        held = spark.read.schema(df.schema).parquet(path).select(*(F.col(key).alias(f"held_{key}") for key in keys))
        df = df.join(held, [df[key].eqNullSafe(held[f"held_{key}"]) for key in keys], "left_anti")
    df.write.mode("append").parquet(path)


def ingest_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean directory: one row per business, categories as a list, NaN positions NULL."""
    clean, _ = _directory(spark, tables_dir)
    return clean


def business_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business ids whose directory rows disagree, with reason ``conflicting_rows``."""
    _, conflicts = _directory(spark, tables_dir)
    return conflicts


def _directory(spark: SparkSession, tables_dir: str):
    rows = quality.distinct_listings(tables.businesses(spark, tables_dir))
    single = rows.where("listings = 1")
    clean = single.select(
        "business_id", "name", "neighborhood", "address", "city", "state", "postal_code",
        quality.nan_to_null("latitude"), quality.nan_to_null("longitude"),
        "stars", F.col("review_count").cast("bigint"), F.col("is_open").cast("int"),
        quality.category_list(F.col("categories")).alias("categories"))
    conflicts = rows.where("listings > 1").select("business_id", F.lit("conflicting_rows").alias("reason")).distinct()
    return clean, conflicts


def run_business_ingest(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the clean directory to ``out_dir/businesses`` and conflicting ids to ``out_dir/business_quarantine``.

    A rerun adds only businesses that are new.
    """
    clean, conflicts = _directory(spark, tables_dir)
    _add_new(spark, clean, f"{out_dir}/businesses", ["business_id"])
    _add_new(spark, conflicts, f"{out_dir}/business_quarantine", ["business_id"])


def published_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the feed into a fresh folder (typed table and quarantine); returns the typed table."""
    out_dir = new_work_dir(spark, "review-ingest")
    run_review_ingest(spark, tables_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/reviews")


def published_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the directory into a fresh folder (clean table and quarantine); returns the clean table."""
    out_dir = new_work_dir(spark, "business-ingest")
    run_business_ingest(spark, tables_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/businesses")


def latest_review_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest delivered version of every review_id, as an upsert would leave it."""
    return quality.latest_versions(tables.reviews(spark, tables_dir))


def duplicate_review_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review rows delivered more than once, with their number of copies."""
    return quality.copies(tables.reviews(spark, tables_dir))


def orphan_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per business_id value (NULL included) that names no listed business."""
    per_id = tables.reviews(spark, tables_dir).groupBy("business_id") \
        .agg(F.count(F.lit(1)).alias("reviews"))
    listed = tables.businesses(spark, tables_dir).select("business_id").distinct()
    return per_id.join(listed, "business_id", "left_anti")


def businesses_without_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed business ids that no review row refers to."""
    listed = tables.businesses(spark, tables_dir).select("business_id").distinct()
    reviewed = tables.reviews(spark, tables_dir).select("business_id").distinct()
    return listed.join(reviewed, "business_id", "left_anti")


def late_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct review rows that reached the feed more than 30 days after they were written."""
    rows = quality.distinct_versions(tables.reviews(spark, tables_dir)).select(
        "review_id", "ingested_at", dates.parse_written_at(F.col("date")).alias("written_at"))
    delay = F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.col("written_at"))
    return rows.where(delay > F.lit(LATE_AFTER_SECONDS * 1_000_000)).select(
        "review_id", "ingested_at", "written_at",
        F.floor(delay / F.lit(86_400 * 1_000_000)).cast("bigint").alias("delay_days"))


def reviewers_per_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct authors and rows per business.

    Spark plans the distinct count as two aggregations, first by
    ``(business_id, user_id)``, so a very busy business is spread over many
    tasks by author before its final count.
    """
    rows = tables.reviews(spark, tables_dir).where(F.col("business_id").isNotNull())
    return rows.groupBy("business_id").agg(
        F.count_distinct("user_id").alias("reviewers"), F.count(F.lit(1)).alias("reviews"))


def approx_reviewers_per_business(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """Distinct authors per business: exact for small businesses, estimated for large ones.

    Each task ships one HLL sketch per business, so a business holding a large share of the
    feed costs little. Where the sketches show fewer than EXACT_BELOW authors, these are counted.
    """
    rows = tables.reviews(spark, tables_dir).where(F.col("business_id").isNotNull()).select("business_id", "user_id")
    estimates = rows.groupBy("business_id").agg(
        F.coalesce(F.round(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k))), F.lit(0))
        .cast("bigint").alias("estimate"))
    small = estimates.where(F.col("estimate") < EXACT_BELOW).select("business_id")
    exact = (rows.join(small, "business_id", "left_semi").groupBy("business_id")
             .agg(F.count_distinct("user_id").alias("counted")))
    return estimates.join(exact, "business_id", "left").select(
        "business_id", F.coalesce("counted", "estimate").alias("reviewers"))


def hot_key_report(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Businesses and authors holding the largest shares of the feed, to plan for skew."""
    reviews = tables.reviews(spark, tables_dir)
    total = reviews.select(F.count(F.lit(1))).scalar()
    parts = []
    for kind, column in (("business", "business_id"), ("user", "user_id")):
        counts = (reviews.where(F.col(column).isNotNull()).groupBy(column)
                  .agg(F.count(F.lit(1)).alias("rows")))
        top = counts.orderBy(F.col("rows").desc(), F.col(column).asc()).limit(k)
        ranked = top.withColumn("rank", F.row_number().over(
            Window.partitionBy(F.lit(kind)).orderBy(F.col("rows").desc(), F.col(column).asc())))
        parts.append(ranked.select(F.lit(kind).alias("kind"), F.col("rank").cast("bigint"),
                                   F.col(column).alias("value"), "rows",
                                   (F.col("rows") / total).cast("double").alias("share")))
    return parts[0].unionByName(parts[1])
