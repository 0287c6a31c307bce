"""Plan shapes the jobs rely on for scale."""

from __future__ import annotations

import re

from revlens.plans import analytics, classifier, feed, reports, trends
from tests.conftest import tables_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    """The final adaptive plan, after running the query."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_flagship_plan(spark):
    plan = _plan(reports.full_top_words(spark, tables_dir("sf0.01")))
    review_scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "reviews.parquet" in line]
    assert len(review_scans) == 1
    read = re.search(r"ReadSchema: struct<([^>]*)>", review_scans[0]).group(1)
    assert sorted(f.split(":")[0] for f in read.split(",")) == ["business_id", "stars", "text"]
    assert "IsNotNull(business_id)" in review_scans[0]
    assert plan.count("WindowGroupLimit") >= 2
    assert not any(node in plan for node in PYTHON_NODES)


def test_hashed_features_stay_in_the_jvm(spark):
    plan = _plan(classifier.hashed_term_features(spark, tables_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_hashed_features_are_shuffled_without_their_terms(spark):
    plan = _plan(classifier.hashed_term_features(spark, tables_dir("sf0.001")))
    assert plan.count("Exchange") == 1 and "tokens" not in plan.split("Exchange")[0]
    assert "json" not in plan


def test_weekly_words_are_shuffled_once_and_counted_after(spark):
    plan = _plan(trends.business_weekly_top_words(spark, tables_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "HashAggregate" not in plan.split("Exchange hashpartitioning")[1]


def test_reviews_are_sorted_once_to_drop_repeats(spark):
    for query in (feed.ingest_reviews, feed.latest_review_versions):
        plan = _plan(query(spark, tables_dir("sf0.001")))
        assert plan.count("Sort [") == 1 and plan.count("Exchange hashpartitioning") == 1
        assert "SortAggregate" not in plan


def test_sample_rows_are_chosen_without_their_text(spark):
    plan = _plan(reports.sample_joined_rows(spark, tables_dir("sf0.001")))
    chosen = next(line for line in plan.split("\n") if "TakeOrderedAndProject" in line)
    assert "text" not in chosen


def test_approximate_counts_stay_in_the_jvm(spark):
    plan = _plan(analytics.approx_top_words(spark, tables_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)
