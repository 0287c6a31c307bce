"""Model jobs: laws on their outputs, and feature hashing against Spark ML itself."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from revlens.operators import classify
from revlens.plans import classifier
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def predictions(spark):
    return classifier.cuisine_classifier(spark, tables_dir("sf0.01")).cache()


def test_cuisine_classifier_beats_majority(predictions):
    rows = predictions.collect()
    assert rows
    hits = sum(1 for r in rows if r["predicted_cat"] == r["label_cat"])
    counts = {}
    for r in rows:
        counts[r["label_cat"]] = counts.get(r["label_cat"], 0) + 1
    assert hits / len(rows) > max(counts.values()) / len(rows)


def test_test_rows_are_the_test_split(spark, predictions):
    split = classifier.classifier_split(spark, tables_dir("sf0.01"))
    training = classifier.classifier_training_set(spark, tables_dir("sf0.01")).where("text IS NOT NULL")
    want = (training.join(split.dropDuplicates(["review_id"]).select("review_id", "split"), "review_id")
            .where("split = 'test'").count())
    assert predictions.count() == want


def test_split_is_disjoint_and_complete(spark):
    split = classifier.classifier_split(spark, tables_dir("sf0.01"))
    sides = split.groupBy("review_id").agg(F.countDistinct("split").alias("k"))
    assert sides.where("k > 1").count() == 0
    assert split.count() == classifier.classifier_training_set(spark, tables_dir("sf0.01")).count()


def test_probabilities_sum_to_one(spark):
    probs = classifier.classifier_probabilities(spark, tables_dir("sf0.01"))
    per = probs.groupBy("review_id", "ingested_at", "label_cat").agg(
        F.sum("probability").alias("s"), F.count("*").alias("k"),
        F.min("probability").alias("lo"), F.max("probability").alias("hi")).collect()
    assert per
    # A repeated test example (a business listed twice) repeats its seven rows.
    assert all(r["k"] % 7 == 0 and abs(r["s"] - r["k"] / 7) < 1e-9 and r["lo"] >= 0 and r["hi"] <= 1
               for r in per)


def test_evaluation_laws(spark):
    rows = classifier.classifier_evaluation(spark, tables_dir("sf0.01")).collect()
    assert rows
    assert all(r["correct"] <= r["support"] and r["correct"] <= r["predicted"] for r in rows)
    total = sum(r["support"] for r in rows)
    assert sum(r["correct"] for r in rows) / total > max(r["support"] for r in rows) / total


def test_polarity_classifier_laws(spark):
    rows = classifier.polarity_classifier(spark, tables_dir("sf0.01")).collect()
    assert rows and all(0 <= r["probability"] <= 1 for r in rows)
    acc = sum(1 for r in rows if r["prediction"] == r["label"]) / len(rows)
    share = max(sum(r["label"] for r in rows), sum(1 - r["label"] for r in rows)) / len(rows)
    assert acc > share


def test_feature_slots_match_hashing_tf(spark, scratch):
    # A made-up one-review feed whose terms cover short, long, accented and non-Latin forms.
    terms = ["", "a", "ab", "abc", "abcd", "food,", "great!", "jalapeño", "crème", "日本語", "🙂"]
    rows = [("r1", "u1", "b1", "5", "2020-01-01", " ".join(terms[1:]), 0, 0, 0,
             dt.datetime(2020, 1, 1))]
    spark.createDataFrame(rows, "review_id string, user_id string, business_id string, stars string, "
                                "date string, text string, useful bigint, funny bigint, cool bigint, "
                                "ingested_at timestamp").write.parquet(f"{scratch}/reviews.parquet")
    slots = {r["slot"] for r in classifier.hashed_term_features(spark, scratch).collect()}
    tf = HashingTF(numFeatures=262_144)
    assert slots == {tf.indexOf(t.lower()) for t in terms[1:]}


def test_hashed_features_of_repeated_empty_and_missing_texts(spark, scratch):
    # Made-up reviews: one delivered twice, one edited, one empty, one without text and one without a business.
    first, later = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)
    rows = [("r1", "b1", "Good good pizza", first), ("r1", "b1", "Good good pizza", first),
            ("r1", "b1", "pizza", later), ("r2", "b1", "", first), ("r3", "b1", None, first), ("r4", None, "ok", first)]
    spark.createDataFrame(rows, "review_id string, business_id string, text string, ingested_at timestamp") \
        .write.parquet(f"{scratch}/reviews.parquet")
    slot = HashingTF(numFeatures=262_144).indexOf
    found = sorted(map(tuple, classifier.hashed_term_features(spark, scratch).collect()))
    assert found == sorted([("r1", first, slot("good"), 2.0), ("r1", first, slot("pizza"), 1.0),
                            ("r1", later, slot("pizza"), 1.0), ("r2", first, slot(""), 1.0),
                            ("r4", first, slot("ok"), 1.0)])


def test_hashed_features_sum_to_token_counts(spark):
    d = tables_dir("sf0.01")
    feats = classifier.hashed_term_features(spark, d).groupBy("review_id", "ingested_at") \
        .agg(F.sum("value").alias("slots"))
    terms = classifier.review_term_counts(spark, d).groupBy("review_id", "ingested_at") \
        .agg(F.sum("n").alias("tokens"))
    diff = feats.join(terms, ["review_id", "ingested_at"], "full_outer") \
        .where(F.col("slots").isNull() | F.col("tokens").isNull() | (F.col("slots") != F.col("tokens")))
    assert diff.count() == 0


def test_classes_without_examples_keep_their_place(spark):
    rows = spark.createDataFrame([("good pizza", 1), ("hot noodles", 3), ("fresh pizza", 1), ("noodles", 3)],
                                 "text string, label int")
    model = classify.fit(rows, classify.pipeline(num_features=64), classes=7)
    probabilities = classify.probability_rows(model.transform(rows), "text")
    assert {r["label_id"] for r in probabilities.collect()} == set(range(7))


def test_model_has_coefficients_only_for_features_that_vary(spark):
    # Made-up reviews; "and" stands once in each and so tells nothing.
    rows = spark.createDataFrame([("good and pizza", 1), ("hot and noodles", 3), ("fresh and pizza", 1),
                                  ("and noodles", 3)], "text string, label int")
    estimator = classify.pipeline(num_features=4096)
    model, plain = classify.fit(rows, estimator, classes=4), estimator.fit(rows)
    assert model.stages[-1].numFeatures == 5 and plain.stages[-1].numFeatures == 4096
    found, want = ({(r["text"], r["label_id"]): r["probability"] for r in
                    classify.probability_rows(m.transform(rows), "text").collect()} for m in (model, plain))
    assert found == pytest.approx(want, abs=1e-6)
