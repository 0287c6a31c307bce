"""The current-review table: every delivered version, merged in daily batches of arrival.

A batch only appends the rows that the table does not hold yet, so replaying it, in full or
after a stop half-way, changes nothing. Each merged day is recorded with a digest of the
keys it had. A later run takes only days whose keys differ from that: new days, and old
ones that got more rows. Files are ordered by ``ingested_at``, whose bounds in the Parquet
footers let a batch skip the files of all other days. Readers take the newest version of
each review.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import dates
from revlens.operators import quality
from revlens.sources import tables
from revlens.streaming import storage

KEY = list(quality.REVIEW_KEY)


DAYS_SCHEMA = "day date, rows bigint, keys bigint"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows under ``path``, or none before the first run."""
    return spark.read.schema(schema).parquet(path) if storage.exists(spark, path) else spark.createDataFrame([], schema)


def stored_versions(spark: SparkSession, target: str) -> DataFrame:
    """All rows that the target holds."""
    return _stored(spark, f"{target}/versions", tables.REVIEWS_SCHEMA)


def merged_days(spark: SparkSession, target: str) -> DataFrame:
    """The merged batches: each UTC day of arrival with the number and a digest of its rows' keys."""
    return _stored(spark, f"{target}/days", DAYS_SCHEMA)


def current_reviews(spark: SparkSession, target: str) -> DataFrame:
    """The newest version of every review in the target."""
    return quality.latest_versions(stored_versions(spark, target))


def arrived_between(first: int, last: int) -> Column:
    """Whether a row came between two instants, in microseconds; scans skip other files."""
    return F.col("ingested_at").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))


def add_versions(spark: SparkSession, reviews: DataFrame, target: str) -> None:
    """Append the rows that the target lacks."""
    at = F.unix_micros("ingested_at")
    first, last = reviews.agg(F.min(at), F.max(at)).first()
    if first is None:
        return
    held = stored_versions(spark, target).where(arrived_between(first, last)).select(KEY)
    new = quality.distinct_versions(reviews.select(*tables.REVIEW_COLUMNS)).join(held, KEY, "left_anti")
    (new.repartitionByRange("ingested_at").sortWithinPartitions("ingested_at")
     .write.mode("append").parquet(f"{target}/versions"))


def open_days(spark: SparkSession, reviews: DataFrame, target: str) -> DataFrame:
    """The days of arrival whose rows differ from what was merged, in the form of ``merged_days``.

    Only the keys of the feed are read, and summed up by day before they are shuffled.
    """
    arrived = reviews.groupBy(dates.utc_day(F.col("ingested_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64(*KEY)).alias("keys"))
    return arrived.join(merged_days(spark, target), ["day", "rows", "keys"], "left_anti")


def merge_daily_batches(spark: SparkSession, reviews: DataFrame, target: str, max_days: int | None = None) -> None:
    """Merge every open day of arrival, the oldest first, and record it.

    A backlog of many days takes one Spark job. If that stops half-way, its days are still open, and the
    next run adds what is missing. ``max_days`` ends the run after so many days.
    """
    days = open_days(spark, reviews, target).orderBy("day")
    # One row per calendar day, so they fit on the driver; the feed may grow in the meantime.
    batch = spark.createDataFrame((days if max_days is None else days.limit(max_days)).collect(), DAYS_SCHEMA)
    first, last = batch.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return
    start = F.timestamp_micros(F.unix_date(F.lit(first)).cast("bigint") * dates.MICROS_PER_DAY)
    end = F.timestamp_micros((F.unix_date(F.lit(last)) + 1).cast("bigint") * dates.MICROS_PER_DAY)
    rows = (reviews.where((F.col("ingested_at") >= start) & (F.col("ingested_at") < end))
            .withColumn("day", dates.utc_day(F.col("ingested_at")))
            .join(F.broadcast(batch.select("day")), "day", "left_semi"))
    add_versions(spark, rows.drop("day"), target)
    batch.coalesce(1).write.mode("append").parquet(f"{target}/days")
