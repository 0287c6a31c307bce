"""A business holding a large share of the feed is split across tasks in joins."""

from __future__ import annotations

import pytest

from revlens.plans import analytics, classifier, reports
from revlens.sources import tables
from tests.compare import rows_of_spark
from tests.conftest import tables_dir

# Thresholds scaled down so the sample feed's busiest business counts as skewed.
SMALL_SKEW = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
    # Every part file is read by a task of its own, as in a large feed.
    "spark.sql.files.openCostInBytes": "1GB",
}


@pytest.fixture(scope="module")
def many_files(spark, tmp_path_factory):
    """The sample tables with the feed in eight part files: partitions are split by the tasks that wrote them."""
    d, folder = tables_dir("sf0.1"), str(tmp_path_factory.mktemp("tables"))
    tables.reviews(spark, d).repartition(8).write.parquet(f"{folder}/reviews.parquet")
    for name in ("businesses", "cuisine_keywords", "stop_words"):
        tables.read_table(spark, d, name).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _run_skewed(spark, query, folder):
    """The rows and the final plan of a query under the scaled-down thresholds."""
    saved = {k: spark.conf.get(k, None) for k in SMALL_SKEW}
    try:
        for k, v in SMALL_SKEW.items():
            spark.conf.set(k, v)
        df = query(spark, folder)
        got = rows_of_spark(df)
        return got, df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@pytest.mark.parametrize("query", [reports.full_top_words, classifier.untagged_reviews])
def test_hot_business_partition_is_split(spark, many_files, query):
    want = rows_of_spark(query(spark, many_files))
    got, plan = _run_skewed(spark, query, many_files)
    assert "SortMergeJoin(skew=true)" in plan
    assert got == want


def test_rating_bias_deals_out_busy_businesses(spark, many_files):
    want = rows_of_spark(analytics.reviewer_rating_bias(spark, many_files))
    got, plan = _run_skewed(spark, analytics.reviewer_rating_bias, many_files)
    assert plan.count("hashpartitioning(business_id") >= 2 and "_share" in plan
    assert got == want
