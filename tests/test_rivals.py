"""Complaints against and ratings beside rivals, by comparing every business with every other."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from revlens.plans import rivals
from tests import plain
from tests.conftest import tables_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_complaints_equal_plain_counting(spark, sf):
    folder = tables_dir(sf)
    words = plain.Words(spark, folder)
    listed = {key: row for key, row in plain.clean_businesses(folder).items()
              if row["city"] is not None and row["state"] is not None}
    cuisines = words.cuisines([row["categories"] for row in listed.values()])
    complaints = [row for row in plain.current(plain.table(folder, "reviews"))
                  if plain.polarity(row["stars"]) == "Negative" and row["business_id"] in listed]
    tokens = words.of([row["text"] for row in complaints])
    number, holding = Counter(), defaultdict(Counter)
    for row in complaints:
        number[row["business_id"]] += 1
        holding[row["business_id"]].update(set(tokens[row["text"]]))
    expected = {}
    for key, row in listed.items():
        for cuisine in cuisines[row["categories"]]:
            rivals_of = [other for other, at in listed.items() if other != key and at["city"] == row["city"]
                         and at["state"] == row["state"] and cuisine in cuisines[at["categories"]]]
            pool = sum(number[other] for other in rivals_of)
            if not pool or not number[key]:
                continue
            shares = {word: (Fraction(n, number[key]), Fraction(sum(holding[other][word] for other in rivals_of), pool))
                      for word, n in holding[key].items() if n >= 3}
            leads = {word: share - other for word, (share, other) in shares.items() if share > other}
            for rank, word in plain.ranked(leads, 10):
                expected[key, cuisine, rank] = (word, *map(float, shares[word]))
    found = rivals.local_rival_complaints(spark, folder).collect()
    assert expected and len(found) == len(expected)
    for row in found:
        word, share, other = expected[row["business_id"], row["cuisine"], row["rank"]]
        assert row["word"] == word and row["share"] == pytest.approx(share) and row["rival_share"] == pytest.approx(other)


def kilometres(a: dict, b: dict) -> float:
    """Distance by the angle between two vectors, another formula than the job's."""
    def vector(row: dict) -> tuple[float, float, float]:
        north, east = math.radians(row["latitude"]), math.radians(row["longitude"])
        return math.cos(north) * math.cos(east), math.cos(north) * math.sin(east), math.sin(north)

    one, other = vector(a), vector(b)
    cross = math.hypot(one[1] * other[2] - one[2] * other[1], one[2] * other[0] - one[0] * other[2],
                       one[0] * other[1] - one[1] * other[0])
    return 6371.0088 * math.atan2(cross, sum(x * y for x, y in zip(one, other, strict=True)))


def nearby(spark, folder: str) -> dict:
    words = plain.Words(spark, folder)
    placed = {key: row for key, row in plain.clean_businesses(folder).items()
              if row["latitude"] is not None and row["longitude"] is not None and abs(row["latitude"]) <= 90
              and abs(row["longitude"]) <= 180 and (row["latitude"] or row["longitude"])}
    cuisines = words.cuisines([row["categories"] for row in placed.values()])
    ratings = defaultdict(list)
    for row in plain.current(plain.table(folder, "reviews")):
        if 1 <= (plain.rating(row["stars"]) or 0) <= 5:
            ratings[row["business_id"]].append(plain.rating(row["stars"]))
    mean = {key: Fraction(sum(own), len(own)) for key, own in ratings.items()}
    expected = {}
    for key, row in placed.items():
        for cuisine in cuisines[row["categories"]]:
            near = {other: kilometres(row, at) for other, at in placed.items()
                    if other != key and cuisine in cuisines[at["categories"]] and kilometres(row, at) <= 10}
            own = mean.get(key)
            better = None if own is None else sum(mean.get(other, 0) > own for other in near)
            expected[key, cuisine] = (own and float(own), len(near), min(near.values(), default=None), better)
    return expected


def assert_nearby(spark, folder: str) -> dict:
    expected, found = nearby(spark, folder), rivals.nearby_rivals(spark, folder).collect()
    assert len(found) == len(expected)
    for row in found:
        mean, number, nearest, better = expected[row["business_id"], row["cuisine"]]
        assert (row["rivals"], row["better_rivals"]) == (number, better)
        assert row["mean_rating"] == (mean and pytest.approx(mean))
        assert row["nearest_km"] == (nearest if nearest is None else pytest.approx(nearest, abs=1e-6))
    return expected


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_nearby_rivals_equal_all_pairs(spark, sf):
    assert any(number for _, number, _, _ in assert_nearby(spark, tables_dir(sf)).values())


def test_nearby_rivals_across_the_date_line_and_the_pole(spark, scratch):
    # Made-up places: pairs over the 180th meridian, at a pole, and on both sides of cube borders.
    places = [(0.0, 179.98), (0.0, -179.98), (0.0, 179.9), (89.99, 0.0), (89.99, 180.0), (89.97, 90.0), (-90.0, 5.0),
              (0.0, 0.0), (0.0, 1e-9), (0.0, 0.0899), (0.0, 0.08995), (45.0, 45.0), (45.0, 45.12), (45.05, 45.0),
              (91.0, 0.0), (float("nan"), 1.0), (None, 1.0)]
    rows = [(f"b{i:02}", place[0], place[1], "Pizza", "c", "s") for i, place in enumerate(places)]
    spark.createDataFrame(rows, "business_id string, latitude double, longitude double, categories string, "
                                "city string, state string").coalesce(1).write.parquet(f"{scratch}/businesses.parquet")
    reviews = spark.read.parquet(f"{tables_dir('sf0.001')}/reviews.parquet").limit(40)
    reviews.withColumn("business_id", F.format_string("b%02d", F.pmod(F.hash("review_id"), F.lit(12)))).coalesce(1) \
        .write.parquet(f"{scratch}/reviews.parquet")
    for name in ("cuisine_keywords", "stop_words"):
        spark.read.parquet(f"{tables_dir('sf0.001')}/{name}.parquet").coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
    expected = assert_nearby(spark, scratch)
    assert expected["b00", "Pizza"][1] == 2 and expected["b03", "Pizza"][1] == 2 and len(expected) == 13
