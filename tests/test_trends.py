"""Rising words, weekly words, rating shifts, subtotals and category bundles, by plain counting."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from revlens.plans import trends
from tests import plain
from tests.conftest import tables_dir

SIZES = ["sf0.01", "odd"]


@pytest.mark.parametrize("sf", SIZES)
def test_rising_words_equal_plain_counting(spark, sf):
    folder = tables_dir(sf)
    words = plain.Words(spark, folder)
    cuisines, reviews = plain.joined_cuisines(words, folder), plain.table(folder, "reviews")
    tokens = words.of([row["text"] for row in reviews])
    total, holding = Counter(), defaultdict(Counter)
    for row in reviews:
        at = plain.written_at(row["date"])
        for cuisine, times in cuisines[row["business_id"]].items() if at else ():
            total[cuisine, at.year] += times
            for word in set(tokens[row["text"]]):
                holding[cuisine, at.year][word] += times
    expected = {}
    for (cuisine, year), n in total.items():
        if total[cuisine, year - 1]:
            before = {word: Fraction(holding[cuisine, year - 1][word], total[cuisine, year - 1])
                      for word in holding[cuisine, year]}
            share = {word: Fraction(times, n) for word, times in holding[cuisine, year].items() if times >= 5}
            gains = {word: part - before[word] for word, part in share.items() if part > before[word]}
            for rank, word in plain.ranked(gains, 10):
                expected[cuisine, year, rank] = (word, float(share[word]), float(before[word]))
    found = trends.rising_cuisine_words(spark, folder).collect()
    assert expected and len(found) == len(expected)
    for row in found:
        word, share, before = expected[row["cuisine"], row["year"], row["rank"]]
        assert (row["word"], row["share"], row["previous_share"]) == (word, pytest.approx(share), pytest.approx(before))


def test_first_years_have_no_rising_words(spark):
    years = {(row["cuisine"], row["year"]) for row in trends.rising_cuisine_words(spark, tables_dir("sf0.01")).collect()}
    assert min(year for _, year in years) == 2013


@pytest.mark.parametrize("sf", SIZES)
def test_weekly_words_equal_plain_counting(spark, sf):
    folder = tables_dir(sf)
    reviews = [row for row in plain.table(folder, "reviews") if row["business_id"] is not None
               and plain.polarity(row["stars"]) and plain.written_at(row["date"])]
    tokens = plain.Words(spark, folder).of([row["text"] for row in reviews])
    counts = defaultdict(Counter)
    for row in reviews:
        day = plain.written_at(row["date"]).date()
        week = day - dt.timedelta(days=day.weekday())
        counts[row["business_id"], week, plain.polarity(row["stars"])].update(tokens[row["text"]])
    expected = {(*key, rank, word, own[word]) for key, own in counts.items() for rank, word in plain.ranked(own, 10)}
    found = trends.business_weekly_top_words(spark, folder).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_weekly_words_of_repeated_empty_and_missing_values(spark, scratch):
    # Made-up reviews: one delivered twice, the others each without a business, text, word, date or rating.
    rows = [("b1", "5", "2021-01-03", "Pizza pizza curry"), ("b1", "5", "2021-01-03", "Pizza pizza curry"),
            (None, "5", "2021-01-03", "pizza"), ("b1", "5", "2021-01-03", None), ("b1", "5", "2021-01-03", ""),
            ("b1", "5", None, "pizza"), ("b1", None, "2021-01-03", "pizza"), ("b1", "1", "2021-01-04", "curry")]
    reviews = spark.createDataFrame(rows, "business_id string, stars string, date string, text string")
    for name, feed in (("some", reviews), ("none", reviews.limit(0))):
        feed.write.parquet(f"{scratch}/{name}/reviews.parquet")
        for table in ("cuisine_keywords", "stop_words"):
            spark.read.parquet(f"{tables_dir('sf0.001')}/{table}.parquet").write.parquet(f"{scratch}/{name}/{table}.parquet")
    sunday, monday = dt.date(2020, 12, 28), dt.date(2021, 1, 4)
    found = trends.business_weekly_top_words(spark, f"{scratch}/some").collect()
    assert sorted(map(tuple, found)) == [("b1", sunday, "Positive", 1, "pizza", 4), ("b1", sunday, "Positive", 2, "curry", 2),
                                         ("b1", monday, "Negative", 1, "curry", 1)]
    assert trends.business_weekly_top_words(spark, f"{scratch}/none").collect() == []


def shift(own: list[tuple[dt.datetime, str, int]]) -> tuple:
    own = sorted(own)
    values = [value for _, _, value in own]
    n, mean = len(values), Fraction(sum(values), len(values))
    gaps = [abs(sum(values[:k]) - k * mean) for k in range(1, n)]
    k = gaps.index(max(gaps)) + 1
    deviation = math.sqrt(sum((value - mean) ** 2 for value in values) / n)
    strength = float(gaps[k - 1]) / (deviation * math.sqrt(n))
    return own[k][0], k, sum(values[:k]) / k, n - k, sum(values[k:]) / (n - k), strength, strength > 1.36


def assert_shifts(found: list, own: dict[str, list]) -> None:
    expected = {key: shift(rows) for key, rows in own.items() if len({value for _, _, value in rows}) > 1}
    assert expected and len(found) == len(expected)
    for row in found:
        assert tuple(row)[1:] == tuple(pytest.approx(value) if isinstance(value, float) else value
                                       for value in expected[row["business_id"]])


@pytest.mark.parametrize("sf", SIZES)
def test_shift_points_equal_a_search_of_all_cuts(spark, sf):
    own = defaultdict(list)
    for row in plain.current(plain.table(tables_dir(sf), "reviews")):
        at, value = plain.written_at(row["date"]), plain.rating(row["stars"])
        if at and row["business_id"] is not None and 1 <= (value or 0) <= 5:
            own[row["business_id"]].append((at, row["review_id"], value))
    assert_shifts(trends.rating_shift_points(spark, tables_dir(sf)).collect(), own)


def test_planted_shifts_are_found(spark, scratch):
    # Made up: "drop" falls from 5 to 2 within a day, "steady" alternates, "equal" never changes.
    start, own = dt.datetime(2021, 3, 1, 9), {"drop": [], "steady": [], "equal": []}
    for i in range(40):
        at = start + dt.timedelta(hours=i)
        own["drop"].append((at, f"d{i:02}", 5 if i < 17 else 2))
        own["steady"].append((at, f"s{i:02}", 3 + i % 2))
        own["equal"].append((at, f"e{i:02}", 4))
    rows = [(review, key, str(value), str(at), dt.datetime(2021, 4, 1)) for key, made in own.items() for at, review, value in made]
    spark.createDataFrame(rows, "review_id string, business_id string, stars string, date string, ingested_at timestamp") \
        .write.parquet(f"{scratch}/reviews.parquet")
    found = trends.rating_shift_points(spark, scratch).collect()
    assert_shifts(found, own)
    by_id = {row["business_id"]: row for row in found}
    assert by_id["drop"]["n_before"] == 17 and by_id["drop"]["significant"] and not by_id["steady"]["significant"]


@pytest.mark.parametrize("sf", SIZES)
def test_every_level_equals_its_own_grouping(spark, sf):
    listed = plain.clean_businesses(tables_dir(sf))
    groups = defaultdict(list)
    for row in plain.current(plain.table(tables_dir(sf), "reviews")):
        if row["business_id"] in listed:
            place = listed[row["business_id"]]
            path = (place["state"], place["city"], row["business_id"])
            for level in range(4):
                groups[(level, *path[:level], *[None] * (3 - level))].append(row["stars"])
    expected = {}
    for key, stars in groups.items():
        rated = [plain.rating(value) for value in stars if 1 <= (plain.rating(value) or 0) <= 5]
        signs = Counter(map(plain.polarity, stars))
        expected[key] = (len(stars), signs["Positive"], signs["Negative"], pytest.approx(sum(rated) / len(rated)) if rated else None)
    found = trends.polarity_rollup(spark, tables_dir(sf)).collect()
    assert len(found) == len(expected)
    assert all(tuple(row)[4:] == expected[tuple(row)[:4]] for row in found)


@pytest.mark.parametrize("sf", SIZES)
def test_bundles_equal_a_count_of_all_subsets(spark, sf):
    lists = [set(filter(None, (part.strip(" \t\n\x0b\f\r") for part in (row["categories"] or "").replace(",", ";").split(";"))))
             for row in plain.clean_businesses(tables_dir(sf)).values()]
    counts = Counter(chosen for own in lists for size in range(1, len(own) + 1)
                     for chosen in itertools.combinations(sorted(own), size))
    expected = {(";".join(chosen), len(chosen), n): n / len(lists) / math.prod(counts[name,] / len(lists) for name in chosen)
                for chosen, n in counts.items() if len(chosen) > 1 and 100 * n >= len(lists)}
    found = trends.category_bundles(spark, tables_dir(sf)).collect()
    assert expected and len(found) == len(expected)
    assert all(row["lift"] == pytest.approx(expected[tuple(row)[:3]]) for row in found)


@pytest.mark.parametrize("rows", [0, 1, 700])
def test_bundles_at_exactly_one_percent(spark, scratch, rows):
    # Seven of 700 businesses are one percent, which 0.01 * 700 misses in floating point.
    names = spark.range(rows).select(F.format_string("b%d", "id").alias("business_id"),
                                     F.when(F.col("id") < 7, "x;y").when(F.col("id") < 13, "v;w").alias("categories"))
    names.write.parquet(f"{scratch}/businesses.parquet")
    found = {row["bundle"]: row["businesses"] for row in trends.category_bundles(spark, scratch).collect()}
    assert found == {0: {}, 1: {"x;y": 1}, 700: {"x;y": 7}}[rows]
