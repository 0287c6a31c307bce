"""Nothing is lost when reviews come late, in part files, or after a first run."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from revlens.functions import dates, ratings
from revlens.plans import feed, streams
from revlens.sources import tables
from revlens.streaming import jobs, merge
from tests.compare import rows_of_spark
from tests.conftest import tables_dir

D = "sf0.001"


def test_stream_reads_a_folder_table_whose_older_half_arrives_last(spark, scratch):
    reviews = tables.reviews(spark, tables_dir(D))
    middle = reviews.selectExpr("percentile_approx(unix_micros(ingested_at), 0.5)").first()[0]
    older = F.unix_micros("ingested_at") < middle
    folder = os.path.join(scratch, "reviews.parquet")
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")
    for part in (reviews.where(~older), reviews.where(older), reviews.where(older).limit(20)):
        part.coalesce(1).write.mode("append").parquet(folder)
        jobs.run_review_ingest(spark, jobs.review_stream(spark, folder), out, checkpoint)
    found = jobs.read_batches(spark, f"{out}/reviews", jobs.VALID_SCHEMA)
    assert rows_of_spark(found) == rows_of_spark(feed.ingest_reviews(spark, tables_dir(D)).select(found.columns))


def test_streams_take_tables_of_part_files(spark, scratch):
    reviews = tables.reviews(spark, tables_dir(D))
    reviews.repartition(3).write.parquet(f"{scratch}/reviews.parquet")
    assert rows_of_spark(streams.streaming_business_sentiment(spark, scratch)) \
        == rows_of_spark(streams.streaming_business_sentiment(spark, tables_dir(D))) != []


def test_ingest_adds_only_new_rows(spark, scratch):
    reviews = tables.reviews(spark, tables_dir(D))
    out = os.path.join(scratch, "out")
    for name, rows in (("first", reviews.limit(200)), ("grown", reviews)):
        rows.write.parquet(f"{scratch}/{name}/reviews.parquet")
        feed.run_review_ingest(spark, f"{scratch}/{name}", out)
    assert rows_of_spark(spark.read.parquet(f"{out}/reviews")) \
        == rows_of_spark(feed.ingest_reviews(spark, tables_dir(D)))


def test_merge_completes_a_day_that_was_open(spark, scratch):
    day = tables.reviews(spark, tables_dir(D)).limit(2).withColumn("ingested_at", F.lit("2021-05-01 10:00:00").cast(
        "timestamp")).withColumn("review_id", F.concat(F.lit("r"), F.monotonically_increasing_id())).persist()
    for rows in (day.where("review_id = 'r0'"), day):
        merge.merge_daily_batches(spark, rows, scratch)
    assert merge.current_reviews(spark, scratch).count() == 2


def test_merges_lose_nothing_however_the_feed_is_cut(spark, scratch):
    reviews = tables.reviews(spark, tables_dir(D)).persist()
    part = F.pmod(F.xxhash64("review_id", "ingested_at"), F.lit(3))
    # Three disjoint parts that share most days of arrival, the latest day's rows first, one part twice.
    for i in (2, 0, 2, 1):
        merge.merge_daily_batches(spark, reviews.where(part == i), scratch)
    assert rows_of_spark(merge.current_reviews(spark, scratch)) \
        == rows_of_spark(feed.latest_review_versions(spark, tables_dir(D)))
    merge.merge_daily_batches(spark, reviews, scratch)
    days = reviews.select(dates.utc_day(F.col("ingested_at")).alias("day")).distinct()
    assert merge.open_days(spark, reviews, scratch).count() == 0
    assert days.join(merge.merged_days(spark, scratch), "day", "left_anti").count() == 0


def test_ingest_keeps_rows_without_an_id_once(spark, scratch):
    reviews = tables.reviews(spark, tables_dir(D)).limit(5)
    reviews.withColumn("review_id", F.when(F.col("stars") != "5", F.col("review_id"))).write.parquet(f"{scratch}/reviews.parquet")
    sizes = []
    for _ in range(2):
        feed.run_review_ingest(spark, scratch, f"{scratch}/out")
        sizes.append(spark.read.parquet(f"{scratch}/out/quarantine").count())
    assert sizes[0] == sizes[1] > 0


def test_a_rating_with_a_line_break_is_not_a_number(spark):
    rows = spark.createDataFrame([("4 ",), ("4\n",)], "stars string").select(ratings.parse_stars(F.col("stars")))
    assert [row[0] for row in rows.collect()] == [4, None]
