"""Approximate top words from frequent-item sketches.

Every task keeps one sketch of bounded size per group, and only sketches are
shuffled, however large the vocabulary grows. With W words in a group, a sketch
of M slots misses a count by at most 3.5 W / M.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators import words


def approximate_counts(weighted_words: DataFrame, capacity: int = 2000) -> DataFrame:
    """``(cuisine, polarity, word, n)``: frequent words, with counts within W/capacity of the true ones."""
    # A sketch for this many items has at least 4 * capacity slots.
    items = 3 * capacity
    occurrences = weighted_words.select("cuisine", "polarity", "word", F.explode(F.sequence(F.lit(1), F.col("weight"))))
    return (occurrences.groupBy("cuisine", "polarity")
            .agg(F.expr(f"approx_top_k(word, {items}, {items})").alias("frequent"))
            .select("cuisine", "polarity", F.inline("frequent").alias("word", "n")))


def approximate_top_words(weighted_words: DataFrame, profile, capacity: int = 2000) -> DataFrame:
    return words.top_words(approximate_counts(weighted_words, capacity), profile)
