"""Restarts of the incremental and streaming jobs give the same tables as one run."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from revlens.operators import ordering, quality, words
from revlens.plans import feed, reports
from revlens.sources import profiles, tables
from revlens.streaming import jobs, merge
from tests.compare import rows_of_spark
from tests.conftest import tables_dir

D = "sf0.01"


def _landing(spark, scratch, parts: int):
    """Split the feed into ``parts`` arrival files in ingestion order."""
    reviews = spark.read.parquet(tables.table_path(tables_dir(D), "reviews"))
    ranked = reviews.withColumn("_part", F.ntile(parts).over(Window.orderBy("ingested_at", "review_id")))
    folders = []
    for i in range(1, parts + 1):
        folder = os.path.join(scratch, f"arrivals-{i}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def _arrive(folder: str, landing: str):
    os.makedirs(landing, exist_ok=True)
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            os.link(os.path.join(folder, name), os.path.join(landing, f"{os.path.basename(folder)}-{name}"))


def test_merge_batches_resume(spark, scratch):
    reviews = tables.reviews(spark, tables_dir("sf0.001"))
    target = os.path.join(scratch, "target")
    merge.merge_daily_batches(spark, reviews, target, max_days=100)
    days = merge.stored_versions(spark, target).select(F.to_date("ingested_at")).distinct()
    assert days.count() == 100
    merge.merge_daily_batches(spark, reviews, target)
    want = rows_of_spark(feed.latest_review_versions(spark, tables_dir("sf0.001")))
    assert rows_of_spark(merge.current_reviews(spark, target)) == want
    held = merge.stored_versions(spark, target).count()
    merge.add_versions(spark, reviews, target)
    assert merge.stored_versions(spark, target).count() == held == reviews.dropDuplicates(
        ["review_id", "ingested_at"]).count()


def test_new_checkpoint_on_an_old_target_loses_nothing(spark, scratch):
    reviews = tables.reviews(spark, tables_dir("sf0.001"))
    early = F.col("ingested_at") < "2019-01-01"
    out = os.path.join(scratch, "out")
    for name, rows in (("old", reviews.where(early)), ("new", reviews.where(~early)), ("all", reviews)):
        rows.coalesce(1).write.parquet(f"{scratch}/{name}")
        for run in (jobs.run_review_ingest, jobs.run_latest_reviews, jobs.run_business_sentiment):
            run(spark, jobs.review_stream(spark, f"{scratch}/{name}"), f"{out}/{run.__name__}",
                f"{scratch}/checkpoint-{name}/{run.__name__}")
    valid = jobs.read_batches(spark, f"{out}/run_review_ingest/reviews", jobs.VALID_SCHEMA)
    want = feed.ingest_reviews(spark, tables_dir("sf0.001"))
    assert rows_of_spark(valid) == rows_of_spark(want.select(valid.columns))
    assert rows_of_spark(merge.current_reviews(spark, f"{out}/run_latest_reviews")) \
        == rows_of_spark(feed.latest_review_versions(spark, tables_dir("sf0.001")))
    totals = jobs.current_business_sentiment(spark, f"{out}/run_business_sentiment").selectExpr("sum(reviews)").first()
    assert totals[0] == reviews.dropDuplicates(["review_id", "ingested_at"]).where("business_id IS NOT NULL").count()


def test_stream_restarts(spark, scratch):
    parts = _landing(spark, scratch, 3)
    landing = os.path.join(scratch, "landing")
    d = tables_dir(D)
    profile = profiles.load_profile(spark, d, profiles.FULL)
    businesses = tables.businesses(spark, d)
    ckpt = os.path.join(scratch, "ckpt")
    out = os.path.join(scratch, "out")
    for part in parts:
        _arrive(part, landing)
        stream = jobs.review_stream(spark, landing, max_files_per_trigger=1)
        jobs.run_review_ingest(spark, stream, f"{out}/ingest", f"{ckpt}/ingest")
        jobs.run_latest_reviews(spark, jobs.review_stream(spark, landing, 1), f"{out}/latest", f"{ckpt}/latest")
        jobs.run_top_words(spark, jobs.review_stream(spark, landing, 1), businesses, profile,
                           f"{out}/top", f"{ckpt}/top")
        jobs.run_business_sentiment(spark, jobs.review_stream(spark, landing, 1), f"{out}/biz", f"{ckpt}/biz")
    valid = jobs.read_batches(spark, f"{out}/ingest/reviews", jobs.VALID_SCHEMA) \
        .select(*[c.split(" ")[0] for c in jobs.VALID_SCHEMA.split(", ")])
    assert rows_of_spark(valid) == rows_of_spark(feed.ingest_reviews(spark, d))
    quarantine = jobs.read_batches(spark, f"{out}/ingest/quarantine", jobs.QUARANTINE_SCHEMA) \
        .select("review_id", "ingested_at", "reason")
    assert rows_of_spark(quarantine) == rows_of_spark(feed.review_quarantine(spark, d))
    latest = merge.current_reviews(spark, f"{out}/latest")
    assert rows_of_spark(latest) == rows_of_spark(feed.latest_review_versions(spark, d))
    top = jobs.latest_report(spark, f"{out}/top", "cuisine string, polarity string, rank bigint, word string, n bigint")
    distinct_reviews = tables.reviews(spark, d).dropDuplicates(["review_id", "ingested_at"])
    want_top = words.top_words(words.cuisine_word_counts(distinct_reviews, businesses, profile), profile)
    assert rows_of_spark(top) == rows_of_spark(want_top)
    biz = jobs.current_business_sentiment(spark, f"{out}/biz")
    assert biz.count() == tables.reviews(spark, d).where("business_id IS NOT NULL") \
        .select("business_id").distinct().count()


def test_number_rows_matches_global_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), F.col("id")).repartition(7)
    got = ordering.number_rows(df, ["k", "id"]).select("position", "k", "id").collect()
    ordered = sorted((r["k"], r["id"]) for r in df.collect())
    assert sorted((r["position"], r["k"], r["id"]) for r in got) == [
        (i + 1, k, v) for i, (k, v) in enumerate(ordered)]


def test_word_count_lines_are_the_counts(spark, scratch):
    d = tables_dir("sf0.001")
    out = os.path.join(scratch, "lines")
    reports.write_word_counts(spark, d, out)
    lines = spark.read.text(out).count()
    assert lines == reports.full_word_counts(spark, d).count()


def test_replayed_batches_change_nothing(spark, scratch):
    d = tables_dir("sf0.001")
    reviews = tables.reviews(spark, d)
    valid, rejected = quality.valid_reviews(quality.checked_reviews(reviews)), feed.review_quarantine(spark, d)
    for _ in range(2):
        jobs.publish(valid, f"{scratch}/reviews")
        jobs.publish(rejected, f"{scratch}/reports")
    assert rows_of_spark(jobs.read_batches(spark, f"{scratch}/reviews", jobs.VALID_SCHEMA)) == rows_of_spark(valid)
    assert rows_of_spark(jobs.latest_report(spark, scratch, jobs.QUARANTINE_SCHEMA)) == rows_of_spark(rejected)
