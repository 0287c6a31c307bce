"""Structured Streaming jobs over the review feed.

Every job reads the feed as a file stream, drops exact re-deliveries by
``(review_id, ingested_at)`` however late they come, and keeps its progress and
state in a checkpoint folder, so a stopped job restarts where it left off. Each
micro-batch appends its rows to the outputs, in a folder named by the time it was published.
A stop can make Spark replay the last batch, whose rows then exist twice. Readers
therefore take each review version once, and of reports and totals the newest.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import dates, ratings, text
from revlens.operators import prepare, quality, words
from revlens.sources import tables
from revlens.streaming import merge, storage


def review_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                  file_pattern: str | None = None) -> DataFrame:
    """The review feed as a stream of Parquet files arriving in ``folder``.

    ``file_pattern`` restricts the stream to matching file names (for a
    folder that also holds other tables); ``max_files_per_trigger`` bounds
    the size of each micro-batch.
    """
    reader = spark.readStream.schema(tables.REVIEWS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(folder)


def distinct_stream(stream: DataFrame) -> DataFrame:
    """Exact re-deliveries dropped, across batches.

    The state holds the two key columns of every review seen, so no review is
    lost for arriving late. For long feeds keep it on disk with the RocksDB
    state store (``spark.sql.streaming.stateStore.providerClass``).
    """
    return stream.dropDuplicates(["review_id", "ingested_at"])


def _run(query_builder, checkpoint: str, once: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    query = writer.start()
    query.awaitTermination()
    return query


def publish(batch: DataFrame, path: str) -> None:
    """Append a batch's rows, marked with the time, to an output."""
    (batch.withColumn("published", F.lit(time.time_ns())).write.mode("append").partitionBy("published").parquet(path))


def published(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of an output, with ``published``; none before the first batch."""
    schema = f"{schema}, published bigint"
    return spark.read.schema(schema).parquet(path) if storage.exists(spark, path) else spark.createDataFrame([], schema)


def last_published(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of the newest batch of an output. Its folder is found by name, without reading the others."""
    rows = published(spark, path, schema)
    newest = rows.agg(F.max("published")).first()[0]
    return rows.where(F.col("published") == newest).drop("published")


# ------------------------------------------------------------ validation


def run_review_ingest(spark: SparkSession, stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Validate the stream: typed rows to ``out_dir/reviews``, rejects to ``out_dir/quarantine``."""
    rows = distinct_stream(stream)

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = batch.select(
            *tables.REVIEW_COLUMNS,
            quality.rejection_reason(batch).alias("reason"),
            ratings.parse_stars(F.col("stars")).alias("stars_int"),
            dates.parse_written_at(F.col("date")).alias("written_at")).persist()
        try:
            publish(quality.valid_reviews(checked), f"{out_dir}/reviews")
            publish(quality.rejected_reviews(checked), f"{out_dir}/quarantine")
        finally:
            checked.unpersist()

    _run(rows.writeStream.foreachBatch(write), checkpoint)


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Every row of a review output, once even if a batch or a new checkpoint brought it again."""
    return quality.distinct_versions(published(spark, root, schema).drop("published"))


VALID_SCHEMA = ("review_id string, user_id string, business_id string, stars int, "
                "written_at timestamp, text string, useful bigint, funny bigint, cool bigint, "
                "ingested_at timestamp")
QUARANTINE_SCHEMA = "review_id string, ingested_at timestamp, reason string"


# ---------------------------------------------------------- current state


def run_latest_reviews(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str) -> None:
    """Add each micro-batch to the current-review table (later ``ingested_at`` wins)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            merge.add_versions(spark, batch, target)
        finally:
            batch.unpersist()

    _run(stream.writeStream.foreachBatch(write), checkpoint)


# ----------------------------------------------------------- aggregations


def run_top_words(spark: SparkSession, stream: DataFrame, businesses: DataFrame, profile,
                  out_dir: str, checkpoint: str) -> None:
    """Keep word counts in streaming state and publish the complete report after each batch."""
    tags = prepare.business_tags(businesses, profile)
    polar = prepare.polar_reviews(distinct_stream(stream), "review_id", "ingested_at")
    tagged = prepare.dealt_join(polar, tags).select("polarity", "tags", "text")
    exploded = prepare.explode_tags(text.explode_report_words(tagged, "text", profile.stop_words))
    counts = exploded.groupBy("cuisine", "polarity", "word").agg(F.sum("weight").alias("n"))

    def write(batch: DataFrame, batch_id: int) -> None:
        publish(words.top_words(batch, profile), f"{out_dir}/reports")

    _run(counts.writeStream.outputMode("complete").foreachBatch(write), checkpoint)


def latest_report(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """The report published by the newest batch."""
    return last_published(spark, f"{out_dir}/reports", schema)


def run_daily_polarity_counts(spark: SparkSession, stream: DataFrame, businesses: DataFrame, profile,
                              out_dir: str, checkpoint: str) -> None:
    """Joined reviews per day of writing, cuisine and polarity; late reviews still count."""
    weights = prepare.business_cuisine_weights(businesses, profile)
    rows = distinct_stream(stream).select(
        "business_id", "review_id", "ingested_at",
        ratings.polarity(ratings.parse_stars(F.col("stars"))).alias("polarity"),
        dates.utc_day(dates.parse_written_at(F.col("date"))).alias("day"))
    rows = rows.where(F.col("polarity").isNotNull() & F.col("day").isNotNull())
    counts = (prepare.dealt_join(rows, weights)
              .groupBy("day", "cuisine", "polarity").agg(F.sum("weight").alias("n")))

    def write(batch: DataFrame, batch_id: int) -> None:
        publish(batch, f"{out_dir}/reports")

    _run(counts.writeStream.outputMode("complete").foreachBatch(write), checkpoint)


def run_windowed_word_counts(spark: SparkSession, stream: DataFrame, businesses: DataFrame, profile,
                             out_dir: str, checkpoint: str, lateness: str = "2 days") -> None:
    """Hourly word counts per cuisine by writing time; reviews later than ``lateness`` are dropped.

    Windows are finalised once the watermark on the writing time passes them
    (append mode), so each emitted row is final and state stays bounded.
    """
    tags = prepare.business_tags(businesses, profile)
    rows = (stream.select("review_id", "ingested_at", "business_id", F.lower(F.col("text")).alias("text"),
                          dates.parse_written_at(F.col("date")).alias("written_at"))
            .where(F.col("written_at").isNotNull() & F.col("business_id").isNotNull())
            .withWatermark("written_at", lateness)
            .dropDuplicatesWithinWatermark(["review_id", "ingested_at"]))
    tagged = prepare.dealt_join(rows, tags).select("written_at", "tags", "text")
    exploded = prepare.explode_tags(text.explode_report_words(tagged, "text", profile.stop_words))
    counts = (exploded.groupBy(F.window("written_at", "1 hour").alias("window"), "cuisine", "word")
              .agg(F.sum("weight").alias("n"))
              .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "cuisine", "word", "n"))
    query = (counts.writeStream.outputMode("append").format("parquet")
             .option("path", f"{out_dir}/counts"))
    _run(query, checkpoint)


def run_business_sentiment(spark: SparkSession, stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Running totals per business; each batch publishes those that it changed."""
    stars = ratings.parse_stars(F.col("stars"))
    rows = distinct_stream(stream).where(F.col("business_id").isNotNull()) \
        .select("business_id", stars.alias("stars"))
    rated = ratings.in_scale(F.col("stars"))
    totals = rows.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("stars") >= 4).alias("positive"),
        F.count_if(F.col("stars") <= 2).alias("negative"),
        F.count_if(rated).alias("rated"),
        F.sum(F.when(rated, F.col("stars"))).alias("stars_total"))

    def write(batch: DataFrame, batch_id: int) -> None:
        publish(batch, f"{out_dir}/updates")

    _run(totals.writeStream.outputMode("update").foreachBatch(write), checkpoint)


SENTIMENT_UPDATES_SCHEMA = ("business_id string, reviews bigint, positive bigint, negative bigint, "
                            "rated bigint, stars_total bigint")


def current_business_sentiment(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest totals of every business.

    A stream with a new checkpoint counts from zero, so it should read the whole feed again.
    """
    updates = published(spark, f"{out_dir}/updates", SENTIMENT_UPDATES_SCHEMA)
    newest = updates.groupBy("business_id").agg(
        F.max(F.struct("published", "reviews", "positive", "negative", "rated", "stars_total")).alias("v"))
    return newest.select(
        "business_id", F.col("v.reviews").alias("reviews"), F.col("v.positive").alias("positive"),
        F.col("v.negative").alias("negative"), F.col("v.rated").alias("rated"),
        F.try_divide(F.col("v.stars_total"), F.col("v.rated")).cast("double").alias("mean_rating"))
