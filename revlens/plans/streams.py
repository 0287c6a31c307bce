"""The incremental and streaming jobs, run once over the whole feed.

Each function starts its job on a fresh folder under the checkpoint root,
lets it consume everything that has arrived (``availableNow``), and returns
the resulting table. Restarting on the same folders resumes the job; the
tests stop and restart them mid-feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.session import new_work_dir
from revlens.sources import profiles, tables
from revlens.streaming import jobs, merge

TOP_WORDS_SCHEMA = "cuisine string, polarity string, rank bigint, word string, n bigint"
DAILY_SCHEMA = "day date, cuisine string, polarity string, n bigint"


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    # As a pattern the path may name a single file or a folder of part files.
    return jobs.review_stream(spark, f"{tables_dir.rstrip('/')}/reviews.parque[t]")


def merge_review_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed into the current-review table day by day and return the target."""
    target = f"{new_work_dir(spark, 'merge-review-batches')}/reviews"
    merge.merge_daily_batches(spark, tables.reviews(spark, tables_dir), target)
    return merge.current_reviews(spark, target)


def streaming_review_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the feed as a stream; returns the typed table."""
    work = new_work_dir(spark, "streaming-review-ingest")
    jobs.run_review_ingest(spark, _feed(spark, tables_dir), f"{work}/out", f"{work}/checkpoint")
    return jobs.read_batches(spark, f"{work}/out/reviews", jobs.VALID_SCHEMA) \
        .select(*[c.split(" ")[0] for c in jobs.VALID_SCHEMA.split(", ")])


def streaming_latest_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the stream into the current-review table; returns the target."""
    work = new_work_dir(spark, "streaming-latest-reviews")
    jobs.run_latest_reviews(spark, _feed(spark, tables_dir), f"{work}/target", f"{work}/checkpoint")
    return merge.current_reviews(spark, f"{work}/target")


def streaming_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report kept current over the stream; returns the last published report."""
    work = new_work_dir(spark, "streaming-top-words")
    profile = profiles.load_profile(spark, tables_dir, profiles.FULL)
    jobs.run_top_words(spark, _feed(spark, tables_dir), tables.businesses(spark, tables_dir), profile,
                       f"{work}/out", f"{work}/checkpoint")
    return jobs.latest_report(spark, f"{work}/out", TOP_WORDS_SCHEMA)


def streaming_daily_polarity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per day of writing, cuisine and polarity over the stream."""
    work = new_work_dir(spark, "streaming-daily-polarity")
    profile = profiles.load_profile(spark, tables_dir, profiles.FULL)
    jobs.run_daily_polarity_counts(spark, _feed(spark, tables_dir), tables.businesses(spark, tables_dir),
                                   profile, f"{work}/out", f"{work}/checkpoint")
    return jobs.latest_report(spark, f"{work}/out", DAILY_SCHEMA)


def streaming_windowed_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly word counts per cuisine; windows are emitted once final."""
    work = new_work_dir(spark, "streaming-windowed-words")
    profile = profiles.load_profile(spark, tables_dir, profiles.FULL)
    jobs.run_windowed_word_counts(spark, _feed(spark, tables_dir), tables.businesses(spark, tables_dir),
                                  profile, f"{work}/out", f"{work}/checkpoint")
    return spark.read.schema("window_start timestamp, window_end timestamp, cuisine string, "
                             "word string, n bigint").parquet(f"{work}/out/counts")


def streaming_business_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running review totals per business over the stream."""
    work = new_work_dir(spark, "streaming-business-sentiment")
    jobs.run_business_sentiment(spark, _feed(spark, tables_dir), f"{work}/out", f"{work}/checkpoint")
    return jobs.current_business_sentiment(spark, f"{work}/out")
