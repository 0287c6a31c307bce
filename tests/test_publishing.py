"""Jobs that publish tables: outputs land where documented, and reruns add nothing."""

from __future__ import annotations

import os

from revlens.plans import feed, prepared, reports
from tests.compare import rows_of_spark
from tests.conftest import tables_dir

D = "sf0.01"


def test_sample_report_publishes_side_outputs(spark, scratch):
    d = tables_dir(D)
    out = os.path.join(scratch, "sample")
    top = reports.run_sample_report(spark, d, out)
    assert rows_of_spark(top) == rows_of_spark(reports.sample_top_words(spark, d))
    assert len(spark.read.text(f"{out}/report").collect()) == 24
    nulls = spark.read.parquet(f"{out}/joined_null_counts").first()
    hist = spark.read.parquet(f"{out}/raw_categories_histogram").collect()
    assert sum(r["n"] for r in hist) == min(1500, prepared.review_business_join(spark, d).count())
    assert nulls["stars"] >= 0 and nulls["text"] >= 0 and nulls["categories"] >= 0


def test_ingests_are_idempotent(spark, scratch):
    d = tables_dir(D)
    out = os.path.join(scratch, "ingest")
    for _ in range(2):
        feed.run_review_ingest(spark, d, out)
        feed.run_business_ingest(spark, d, out)
    assert rows_of_spark(spark.read.parquet(f"{out}/reviews")) == rows_of_spark(feed.ingest_reviews(spark, d))
    assert rows_of_spark(spark.read.parquet(f"{out}/quarantine").select("review_id", "ingested_at", "reason")) \
        == rows_of_spark(feed.review_quarantine(spark, d))
    assert rows_of_spark(spark.read.parquet(f"{out}/businesses")) == rows_of_spark(feed.ingest_businesses(spark, d))


def test_rated_reviews_table(spark, scratch):
    d = tables_dir("sf0.001")
    back = prepared.run_rated_reviews(spark, d, os.path.join(scratch, "rated"))
    assert rows_of_spark(back) == rows_of_spark(prepared.rated_reviews(spark, d))
