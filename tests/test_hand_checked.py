"""Token rules and report results checked by hand on tiny tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revlens.functions import ratings, text
from revlens.plans import prepared, reports
from tests import hand_tables
from tests.conftest import tables_dir

TOKEN_CASES = [
    ("Great curry. Slow service!", ["Great", "curry", "Slow", "service"]),
    ("I don't like the chef's stir-fry", ["I", "do", "like", "the", "chef"]),
    ("can't won't cannot gonna", ["ca", "wo", "can", "not", "gon", "na"]),
    ("don’t", ["don", "t"]),
    ("$12.50 for 2nd taco,salsa 1,000", ["for", "taco", "salsa"]),
    ("good...but pricey--really", ["good", "but", "pricey", "really"]),
    ("and/or good.bad", []),
    ("ask dr. lee", ["ask", "dr", "lee"]),
    ("Crème brûlée, jalapeño", ["Crème", "brûlée", "jalapeño"]),
    ("American (New);Tex-Mex;Coffee & Tea", ["American", "New", "Coffee", "Tea"]),
    ("", []),
    (None, None),
]


def test_word_rules(spark):
    df = spark.createDataFrame([(t,) for t, _ in TOKEN_CASES], "t string")
    got = [r["w"] for r in df.select(text.report_words(F.col("t"), []).alias("w")).collect()]
    assert got == [want for _, want in TOKEN_CASES]


def test_explode_matches_array_form(spark):
    rows = [(i, t) for i, (t, _) in enumerate(TOKEN_CASES)]
    df = spark.createDataFrame(rows, "i int, t string")
    stops = ["the", "for"]
    exploded = text.explode_report_words(df, "t", stops).groupBy("i").agg(F.count("*").alias("n"))
    arrays = df.select("i", F.size(text.report_words(F.col("t"), stops)).alias("n")).where("n > 0")
    assert sorted(map(tuple, exploded.collect())) == sorted(map(tuple, arrays.collect()))


@pytest.mark.parametrize("raw,want", [
    (" 4", 4), ("5 ", 5), ("4.0", 4), ("3.5", 3), ("2.", 2), ("+5", 5), ("-1", -1), ("6", 6),
    ("five", None), ("n/a", None), ("", None), (None, None), ("\t4", None), ("99999999999", None),
])
def test_star_parsing(spark, raw, want):
    got = spark.createDataFrame([(raw,)], "s string").select(ratings.parse_stars(F.col("s"))).first()[0]
    assert got == want


@pytest.fixture(scope="module")
def hand_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hand"))
    return hand_tables.write(spark, folder, tables_dir("sf0.001"))


def _section(df, cuisine, polarity):
    rows = df.where((F.col("cuisine") == cuisine) & (F.col("polarity") == polarity)).orderBy("rank").collect()
    return [(r["word"], r["n"]) for r in rows]


def test_full_report_by_hand(spark, hand_dir):
    top = reports.full_top_words(spark, hand_dir).cache()
    assert _section(top, "Thai", "Positive") == [("curry", 2), ("great", 2), ("hot", 1), ("service", 1)]
    assert _section(top, "Thai", "Negative") == [("cold", 1), ("noodles", 1)]
    assert _section(top, "Chinese", "Negative") == [("cold", 1), ("noodles", 1)]
    assert _section(top, "American", "Negative") == [("cold", 2), ("jalapeño", 1)]
    assert _section(top, "Pizza", "Positive") == []


def test_sample_report_keeps_profile_words(spark, hand_dir):
    top = reports.sample_top_words(spark, hand_dir)
    assert ("go", 1) in _section(top, "Thai", "Positive")
    assert ("like", 1) in _section(top, "Thai", "Negative")


def test_report_lines_by_hand(spark, hand_dir):
    lines = [r["line"] for r in reports.full_report_lines(spark, hand_dir).orderBy("line_no").collect()]
    assert len(lines) == 24
    assert lines[0] == "Thai Positive:"
    assert lines[1] == "[('curry', 2), ('great', 2), ('hot', 1), ('service', 1)]"
    assert lines.count("[]") == 8


def test_join_and_profiles_by_hand(spark, hand_dir):
    assert prepared.review_business_join(spark, hand_dir).count() == 9
    nulls = prepared.joined_null_counts(spark, hand_dir).first().asDict()
    assert nulls == {"stars": 1, "text": 1, "categories": 1}
    hist = {r["stars"]: r["n"] for r in prepared.review_stars_histogram(spark, hand_dir).collect()}
    assert hist == {5: 4, 4: 1, 3: 1, 2: 1, 1: 1, None: 1}


def test_report_write_refuses_existing_folder(spark, hand_dir, scratch):
    out = f"{scratch}/run"
    reports.run_full_report(spark, hand_dir, out)
    lines = [r["value"] for r in spark.read.text(f"{out}/report").collect()]
    assert len(lines) == 24 and lines[0] == "Thai Positive:"
    with pytest.raises(Exception):
        reports.run_full_report(spark, hand_dir, out)


def test_split_keeps_non_words(spark):
    df = spark.createDataFrame([("$12.50 for 2nd taco,salsa 1,000",), ("  ",), (None,)], "t string")
    got = [r["w"] for r in df.select(text.word_tokens(F.col("t")).alias("w")).collect()]
    assert got == [["12.50", "for", "2nd", "taco", "salsa", "1,000"], [], None]
