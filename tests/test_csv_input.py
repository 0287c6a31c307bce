"""Jobs run from folders of CSV exports as they do from Parquet tables."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from revlens.functions import dates
from revlens.operators import prepare
from revlens.plans import exports, feed, reports
from revlens.sources import tables
from tests.compare import rows_of_spark
from tests.conftest import tables_dir


def export(table, folder: str, files: int = 2) -> None:
    """Write a table as CSV files."""
    in_utc = [dates.utc_text(F.col(c)).alias(c) if kind == "timestamp" else F.col(c) for c, kind in table.dtypes]
    (table.select(*in_utc).repartition(files).write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder))


def test_jobs_give_the_same_from_csv(spark, scratch):
    d = tables_dir("sf0.001")
    for name in ("reviews", "businesses", "cuisine_keywords", "stop_words"):
        export(tables.read_table(spark, d, name), f"{scratch}/{name}.csv")
    for job in (reports.full_top_words, feed.ingest_reviews, feed.ingest_businesses):
        assert rows_of_spark(job(spark, scratch)) == rows_of_spark(job(spark, d))


def test_ids_keep_their_leading_zeros(spark, scratch):
    # Made-up ids that a reader would take for numbers.
    export(spark.createDataFrame([("007", "Pizza", 1.5), ("7", "Thai", 2.0), ("070", "Thai", 3.0)],
                                 "business_id string, categories string, latitude double"), f"{scratch}/businesses.csv")
    export(spark.createDataFrame([("r1", "007"), ("r2", "7"), ("r3", "0070")], "review_id string, business_id string"),
           f"{scratch}/reviews.csv")
    businesses, reviews = tables.businesses(spark, scratch), tables.reviews(spark, scratch)
    joined = prepare.review_business_join(reviews, businesses, ["review_id"], ["categories", "latitude"]).collect()
    assert sorted(map(tuple, joined)) == [("007", "r1", "Pizza", 1.5), ("7", "r2", "Thai", 2.0)]


def test_all_reports_from_exports(spark, scratch):
    d = tables_dir("sf0.001")
    for name, files in (("reviews", 3), ("businesses", 1), ("cuisine_keywords", 1), ("stop_words", 1)):
        export(tables.read_table(spark, d, name), f"{scratch}/in/{name}.csv", files)
    found = exports.run_exported_reports(spark, f"{scratch}/in", f"{scratch}/out")
    for profile, job in (("full", reports.full_top_words), ("sample", reports.sample_top_words)):
        assert rows_of_spark(found.where(F.col("profile") == profile).drop("profile")) == rows_of_spark(job(spark, d))
    assert spark.read.text(f"{scratch}/out/full/report").count() == 24
    model = PipelineModel.load(f"{scratch}/out/classifier/model")
    assert model.stages and spark.read.parquet(f"{scratch}/out/classifier/predictions").count() > 0
