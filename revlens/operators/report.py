"""Rendering ranked words as the saved text report.

Each section is a heading such as ``Thai Positive:`` followed by the ranked
list written as ``[('curry', 2), ('hot', 1)]``. Sections come from the
profile's cuisine grid, not from the data, so a cuisine and polarity with no
words still gets its heading and an empty list ``[]``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.ratings import POLARITIES
from revlens.sources.profiles import Profile


def section_grid(spark: SparkSession, profile: Profile) -> DataFrame:
    """``(section, cuisine, polarity)`` numbered 1.. in report order (positive first)."""
    rows = [(i * len(POLARITIES) + j + 1, c.name, p)
            for i, c in enumerate(profile.cuisines) for j, p in enumerate(POLARITIES)]
    return spark.createDataFrame(rows, "section bigint, cuisine string, polarity string")


def pair_list(pairs) -> F.Column:
    """An array of ``struct(word, n)`` written as ``[('w', 1), ('v', 2)]``."""
    items = F.transform(pairs, lambda s: F.format_string("('%s', %d)", s["word"], s["n"]))
    return F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]"))


def report_sections(spark: SparkSession, top: DataFrame, profile: Profile) -> DataFrame:
    """``(position, review_type, top_words)``: one row per section of the report."""
    lists = (top.groupBy("cuisine", "polarity")
             .agg(F.sort_array(F.collect_list(F.struct("rank", "word", "n"))).alias("pairs")))
    grid = section_grid(spark, profile)
    joined = grid.join(F.broadcast(lists), ["cuisine", "polarity"], "left")
    return joined.select(
        F.col("section").alias("position"),
        F.concat_ws(" ", "cuisine", "polarity").alias("review_type"),
        F.coalesce(pair_list(F.col("pairs")), F.lit("[]")).alias("top_words"),
    )


def report_lines(spark: SparkSession, top: DataFrame, profile: Profile) -> DataFrame:
    """``(line_no, line)``: heading and list line for each section, numbered from 1."""
    sections = report_sections(spark, top, profile)
    both = F.array(
        F.struct((F.col("position") * 2 - 1).alias("line_no"),
                 F.concat(F.col("review_type"), F.lit(":")).alias("line")),
        F.struct((F.col("position") * 2).alias("line_no"), F.col("top_words").alias("line")))
    return sections.select(F.inline(both)).select(F.col("line_no").cast("bigint"), "line")


def word_count_lines(counts: DataFrame) -> DataFrame:
    """``(line)``: one ``('word', n)`` line per row of a word-count table."""
    return counts.select(F.format_string("('%s', %d)", F.col("word"), F.col("n")).alias("line"))
