"""Jobs without reference SQL, checked against brute-force versions or their stated laws."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from revlens.functions import dates, text
from revlens.operators import prepare
from revlens.plans import classifier, streams
from revlens.sources import profiles, tables
from tests.conftest import tables_dir

D = "sf0.01"


def test_score_untagged_reviews(spark):
    d = tables_dir(D)
    profile = profiles.load_profile(spark, d, profiles.CLASSIFIER)
    joined = prepare.review_business_join(tables.reviews(spark, d), tables.businesses(spark, d))
    tokens = prepare.category_tokens(F.col("categories"), profile.stop_words)
    want = {(r["review_id"], r["ingested_at"]) for r in joined
            .where(F.col("text").isNotNull() & (F.size(prepare.matched_cuisines(tokens, profile.cuisines)) == 0))
            .select("review_id", "ingested_at").distinct().collect()}
    rows = classifier.score_untagged_reviews(spark, d).collect()
    assert {(r["review_id"], r["ingested_at"]) for r in rows} == want
    assert len(rows) == len(want)
    allowed = set(profile.names) | {None}
    assert all(r["predicted_cat"] in allowed for r in rows)


def test_param_search_small_grid(spark):
    rows = classifier.classifier_param_search(spark, tables_dir("sf0.001"), reg_params=(0.01, 0.1),
                                              max_iters=(3,), folds=2, num_features=1024).collect()
    assert len(rows) == 2
    assert sum(r["chosen"] for r in rows) == 1
    assert all(0.0 <= r["mean_accuracy"] <= 1.0 for r in rows)
    best = max(rows, key=lambda r: r["mean_accuracy"])
    assert best["chosen"] or best["mean_accuracy"] == [r for r in rows if r["chosen"]][0]["mean_accuracy"]


def test_windowed_word_counts_match_batch(spark):
    d = tables_dir(D)
    profile = profiles.load_profile(spark, d, profiles.FULL)
    got = streams.streaming_windowed_word_counts(spark, d)
    reviews = (tables.reviews(spark, d).dropDuplicates(["review_id", "ingested_at"])
               .select("business_id", F.lower(F.col("text")).alias("text"),
                       dates.parse_written_at(F.col("date")).alias("written_at"))
               .where(F.col("written_at").isNotNull()))
    weights = prepare.business_cuisine_weights(tables.businesses(spark, d), profile)
    words = text.explode_report_words(reviews.join(weights, "business_id"), "text", profile.stop_words)
    exact = (words.groupBy(F.window("written_at", "1 hour").alias("w"), "cuisine", "word")
             .agg(F.sum("weight").alias("n"))
             .select(F.col("w.start").alias("window_start"), "cuisine", "word", "n"))
    exact_rows = {(r["window_start"], r["cuisine"], r["word"]): r["n"] for r in exact.collect()}
    got_rows = {(r["window_start"], r["cuisine"], r["word"]): r["n"] for r in got.collect()}
    assert got_rows and all(exact_rows.get(k) == n for k, n in got_rows.items())
    newest = reviews.agg(F.max("written_at")).first()[0]
    cutoff = newest - dt.timedelta(days=3)
    assert all(k in got_rows for k in exact_rows if k[0] < cutoff)
