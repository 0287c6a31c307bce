"""Prepared tables, data profiles and classifier inputs, with every expected row worked out by hand."""

from __future__ import annotations

import math

import pytest

from revlens.plans import classifier, prepared, reports
from tests import hand_tables
from tests.conftest import tables_dir

THAI, BOTH, AMERICAN = "[Thai, Restaurants]", "[Thai, Chinese]", "[Latin, American, American, New]"
POSITIVE, MIDDLE, NEGATIVE = "Positive review", "Somewhat Positive", "Negative review"
RATED = [
    ("r1", 5, "great curry, great service!", THAI, POSITIVE),
    ("r2", 4, 'the curry was "hot".\nwould go again', THAI, POSITIVE),
    ("r3", 1, "i don't like cold noodles", BOTH, NEGATIVE),
    ("r4", 3, "average noodles", BOTH, MIDDLE),
    ("r5", 2, "cold stir-fry, $12.50... cold jalapeño", AMERICAN, NEGATIVE),
    ("r6", 5, "nice crust", "[thai]", POSITIVE),
    ("r7", 5, "no category", None, POSITIVE),
    ("r9", None, "unrated curry", THAI, None),
    ("r10", 5, None, THAI, POSITIVE),
    ("r11", 4, "fresh cold bread bread", "[Bakeries]", POSITIVE),
    ("r12", 0, " 1.5e2 ", "[Bakeries]", NEGATIVE),
    ("r13", None, None, None, None),
    ("r15", 4, "fresh cold bread bread", "[Bakeries]", POSITIVE),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return hand_tables.write(spark, str(tmp_path_factory.mktemp("hand")), tables_dir("sf0.001"), hand_tables.MORE_REVIEWS)


def rows(df, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=str)


def test_rating_labels(spark, folder):
    found = prepared.rated_reviews(spark, folder)
    assert rows(found, "review_id", "stars", "text", "categories", "rating_label") == sorted(RATED, key=str)


def test_rows_without_nulls(spark, folder):
    assert {row[0] for row in rows(prepared.drop_null_any(spark, folder))} == {
        "r1", "r2", "r3", "r4", "r5", "r6", "r11", "r12", "r15"}
    assert {row[0] for row in rows(prepared.drop_null_all(spark, folder))} == {row[0] for row in RATED} - {"r13"}


def test_distinct_texts(spark, folder):
    # r11 and r15 differ only in the case of their texts.
    assert rows(prepared.distinct_text_categories(spark, folder)) == sorted(
        ((row[2], row[3]) for row in RATED if row[0] != "r15"), key=str)


def test_reviews_per_category_string(spark, folder):
    assert {row["categories"]: row["n"] for row in prepared.raw_categories_histogram(spark, folder).collect()} == {
        "Thai;Restaurants": 4, "Thai;Chinese": 2, "Latin American;American (New)": 1, "thai;Pizza-Bar": 1, None: 2,
        "Bakeries": 3}


def test_statistics_of_columns(spark, folder):
    # 5 + 4 + 1 + 3 + 2 + 5 + 5 + 5 + 4 + 0 + 4 = 38, and the squares sum to 162.
    found = {row["column"]: tuple(row)[1:] for row in prepared.describe_joined_columns(spark, folder).collect()}
    assert found == {
        "stars": (11, pytest.approx(38 / 11), pytest.approx(math.sqrt((162 - 38 * 38 / 11) / 10)), "0", "5"),
        "text": (11, None, None, " 1.5e2 ", "unrated curry"),
        "categories": (11, None, None, "[Bakeries]", "[thai]")}


def test_columns_as_floats(spark, folder):
    assert rows(prepared.cast_all_float(spark, folder), "review_id", "stars", "text", "categories") == sorted(
        ((row[0], row[1] if row[1] is None else float(row[1]), 150.0 if row[0] == "r12" else None, None) for row in RATED),
        key=str)


def test_saved_word_counts(spark, folder):
    # Thai and Chinese reviews share r3, so its words stand in both sets.
    assert [row[0] for row in rows(reports.word_counts_text_sink(spark, folder))] == sorted([
        "('curry', 2)", "('great', 2)", "('hot', 1)", "('service', 1)", "('cold', 1)", "('noodles', 1)",
        "('cold', 1)", "('noodles', 1)", "('cold', 2)", "('jalapeño', 1)"], key=lambda line: str((line,)))


@pytest.mark.parametrize("limit, ids", [(3, ["r1", "r10", "r11"]), (5, ["r1", "r10", "r11", "r12", "r13"]), (99, None)])
def test_first_joined_rows(spark, folder, limit, ids):
    found = [row[0] for row in rows(reports.sample_joined_rows(spark, folder, limit), "review_id")]
    assert found == (ids or sorted(row[0] for row in RATED))


def test_labelled_examples(spark, folder):
    # b2 is Thai and Chinese. Bakery is the name for the keyword Bakeries.
    assert rows(classifier.classifier_training_set(spark, folder), "review_id", "text", "label_cat", "label") == sorted([
        ("r1", "great curry, great service!", "Thai", 1), ("r2", 'the curry was "hot".\nwould go again', "Thai", 1),
        ("r3", "i don't like cold noodles", "Thai", 1), ("r3", "i don't like cold noodles", "Chinese", 5),
        ("r4", "average noodles", "Thai", 1), ("r4", "average noodles", "Chinese", 5),
        ("r5", "cold stir-fry, $12.50... cold jalapeño", "American", 4), ("r9", "unrated curry", "Thai", 1),
        ("r10", None, "Thai", 1), ("r11", "fresh cold bread bread", "Bakery", 3), ("r12", " 1.5e2 ", "Bakery", 3),
        ("r15", "fresh cold bread bread", "Bakery", 3)], key=str)
    assert {row["label_cat"]: row["n"] for row in classifier.cuisine_label_counts(spark, folder).collect()} == {
        "Thai": 6, "Chinese": 2, "American": 1, "Bakery": 3}


def test_classifier_tokens(spark, folder):
    found = {row["review_id"]: row["tokens"] for row in prepared.ml_review_tokens(spark, folder).collect()}
    assert found["r2"] == ["the", "curry", "was", '"hot".', "would", "go", "again"]
    assert found["r12"] == ["", "1.5e2"] and found["r8"] == ["orphan"] and "r10" not in found


def test_term_weights(spark, folder):
    # Of the examples with text, r5, r9, r11 and r12 are for training. Only "cold" occurs in two of them.
    rare, cold = math.log(5 / 2), math.log(5 / 3)
    found = {row["term"]: (row["df"], row["idf"]) for row in classifier.vocabulary_document_frequency(spark, folder).collect()}
    assert found == {"cold": (2, pytest.approx(cold))} | dict.fromkeys(
        ["stir-fry,", "$12.50...", "jalapeño", "unrated", "curry", "fresh", "bread", "", "1.5e2"], (1, pytest.approx(rare)))
    top = {(row["label_cat"], row["rank"]): (row["term"], pytest.approx(row["weight"]))
           for row in classifier.tfidf_top_terms_per_cuisine(spark, folder).collect()}
    assert top == {
        ("American", 1): ("cold", 2 * cold), ("American", 2): ("$12.50...", rare), ("American", 3): ("jalapeño", rare),
        ("American", 4): ("stir-fry,", rare), ("Bakery", 1): ("bread", 2 * rare), ("Bakery", 2): ("", rare),
        ("Bakery", 3): ("1.5e2", rare), ("Bakery", 4): ("fresh", rare), ("Bakery", 5): ("cold", cold),
        ("Thai", 1): ("curry", rare), ("Thai", 2): ("unrated", rare)}
