"""Word counting and per-group top-k ranking.

Counts are plain hash aggregations: Spark combines partial counts inside each
task before the shuffle, so a very common word or a very busy business costs
one partial row per task rather than one row per occurrence. Ranking uses
``row_number`` with a literal upper bound, which Spark plans as a
``WindowGroupLimit`` applied before the shuffle as well as after it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import ratings, text
from revlens.operators import prepare
from revlens.sources.profiles import Profile


def top_k(counts: DataFrame, keys: Sequence[str], item: str, k: int | Mapping[str, int],
          k_key: str | None = None, value: str = "n", descending: bool = True) -> DataFrame:
    """Rows ranked 1..k within each group by ``value`` (descending), ties by ``item`` ascending.

    ``k`` is one bound for all groups, or a mapping from the values of
    ``k_key`` to their bound. Adds ``rank`` (bigint).
    """
    order = [F.col(value).desc() if descending else F.col(value).asc(), F.col(item).asc()]
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = counts.withColumn("rank", F.row_number().over(w))
    if isinstance(k, Mapping):
        bound = max(k.values()) if k else 0
        limit: Column = F.element_at(
            F.create_map(*[F.lit(x) for kv in sorted(k.items()) for x in kv]), F.col(k_key))
        ranked = ranked.where(F.col("rank") <= bound).where(F.col("rank") <= limit)
    else:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.withColumn("rank", F.col("rank").cast("bigint"))


def cuisine_word_counts(reviews: DataFrame, businesses: DataFrame, profile: Profile) -> DataFrame:
    """``(cuisine, polarity, word, n)`` over every review joined to its businesses.

    Reviews are tagged through the compact per-business tag table, tokenized
    after the join, and counted with the directory multiplicity as weight.
    """
    return tagged_word_counts(prepare.tagged_polar_reviews(reviews, businesses, profile), profile)


def tagged_word_counts(tagged: DataFrame, profile: Profile, *extra: str) -> DataFrame:
    """``(*extra, cuisine, polarity, word, n)`` from tagged reviews, by the ``extra`` columns too."""
    words = text.explode_report_words(tagged.select(*extra, "polarity", "tags", "text"), "text", profile.stop_words)
    per_cuisine = prepare.explode_tags(words)
    return per_cuisine.groupBy(*extra, "cuisine", "polarity", "word").agg(F.sum("weight").alias("n"))


def joined_word_counts(joined: DataFrame, profile: Profile) -> DataFrame:
    """``(cuisine, polarity, word, n)`` from already-joined rows (raw stars, text, categories)."""
    stars = ratings.parse_stars(F.col("stars"))
    rows = joined.select(ratings.polarity(stars).alias("polarity"),
                         F.lower(F.col("text")).alias("text"), "categories")
    rows = prepare.tag_joined_rows(rows.where(F.col("polarity").isNotNull()), profile).drop("categories")
    words = text.explode_report_words(rows, "text", profile.stop_words)
    return words.groupBy("cuisine", "polarity", "word").agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, profile: Profile, k: int | None = None) -> DataFrame:
    """``(cuisine, polarity, rank, word, n)``: each cuisine's top_k words per polarity."""
    bound = k if k is not None else profile.top_k_of()
    ranked = top_k(counts, ["cuisine", "polarity"], "word", bound, k_key="cuisine")
    return ranked.select("cuisine", "polarity", "rank", "word", F.col("n").cast("bigint").alias("n"))
