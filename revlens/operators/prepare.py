"""Joining reviews to businesses and tagging them with cuisines.

Cuisine membership is decided on the business side, which is small next to
the review feed: a business row belongs to every cuisine whose keyword occurs
(case-sensitively) inside one of its category tokens. The tags are then
collapsed to one row per business with a weight per cuisine, the number of
directory rows of that business that carry the cuisine. Joining reviews to
that compact table keeps the join output at one row per review, however many
duplicate directory rows a business has, while the weights preserve the
multiplicity an inner join with the raw directory would give.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions import ratings, text
from revlens.sources.profiles import Cuisine, Profile

JOIN_REVIEW_COLUMNS = ("review_id", "user_id", "stars", "date", "text", "ingested_at")
JOIN_BUSINESS_COLUMNS = ("name", "categories")
# Tasks that share the reviews of one business in a dealt join.
SHARES = 32


def review_business_join(reviews: DataFrame, businesses: DataFrame,
                         review_columns: Sequence[str] = JOIN_REVIEW_COLUMNS,
                         business_columns: Sequence[str] = JOIN_BUSINESS_COLUMNS) -> DataFrame:
    """Inner equi-join on ``business_id``; NULL keys match nothing, repeats multiply.

    Only the named columns are read from each side. The business's own
    ``stars`` never enters the output, so ``stars`` is the review's rating.
    """
    r = reviews.select("business_id", *review_columns)
    b = businesses.select("business_id", *business_columns)
    return r.join(b, "business_id", "inner")


def dealt_join(reviews: DataFrame, per_business: DataFrame) -> DataFrame:
    """Inner join on ``business_id`` with each business's reviews dealt to SHARES tasks.

    For joins that adaptive execution cannot split: those of streams, and those whose
    other side is already grouped by business. That side, small next to the reviews,
    is repeated for every share. Reviews need ``review_id`` and ``ingested_at``.
    """
    share = F.pmod(F.xxhash64("review_id", "ingested_at"), F.lit(SHARES)).cast("int")
    repeated = per_business.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    return reviews.withColumn("_share", share).join(repeated, ["business_id", "_share"]).drop("_share")


def category_tokens(categories: Column, stop_words) -> Column:
    """The category string as report tokens (no lower-casing); NULL stays NULL."""
    return text.report_words(categories, stop_words)


def _contains(keyword: str):
    return lambda token: token.contains(F.lit(keyword))


def matched_cuisines(tokens: Column, cuisines: Sequence[Cuisine]) -> Column:
    """Names of the cuisines whose keyword occurs inside some token, in profile order.

    A keyword found in several tokens still gives its cuisine once; NULL tokens match nothing.
    """
    flags = [F.when(F.exists(tokens, _contains(c.keyword)), F.lit(c.name)) for c in cuisines]
    if not flags:
        return F.array().cast("array<string>")
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def business_cuisine_weights(businesses: DataFrame, profile: Profile) -> DataFrame:
    """``(business_id, cuisine, weight)``: directory rows of each business carrying each cuisine."""
    tokens = (businesses.where(F.col("business_id").isNotNull())
              .select("business_id", category_tokens(F.col("categories"), profile.stop_words).alias("tokens")))
    tagged = tokens.select("business_id",
                           F.explode(matched_cuisines(F.col("tokens"), profile.cuisines)).alias("cuisine"))
    return tagged.groupBy("business_id", "cuisine").agg(F.count(F.lit(1)).alias("weight"))


def business_tags(businesses: DataFrame, profile: Profile) -> DataFrame:
    """``(business_id, tags)`` with ``tags`` an array of ``struct(cuisine, weight)``.

    One row per tagged business; the array holds at most one entry per cuisine
    of the profile, so its size is bounded whatever the directory holds.
    """
    weights = business_cuisine_weights(businesses, profile)
    return weights.groupBy("business_id").agg(
        F.collect_list(F.struct("cuisine", "weight")).alias("tags"))


def polar_reviews(reviews: DataFrame, *extra: str) -> DataFrame:
    """Review rows with a positive or negative rating, keyed by business, text lower-cased."""
    stars = ratings.parse_stars(F.col("stars"))
    return (reviews.select("business_id", *extra,
                           ratings.polarity(stars).alias("polarity"),
                           F.lower(F.col("text")).alias("text"))
            .where(F.col("business_id").isNotNull() & F.col("polarity").isNotNull()))


def tagged_polar_reviews(reviews: DataFrame, businesses: DataFrame, profile: Profile,
                         *extra: str) -> DataFrame:
    """Polar reviews joined to their business's cuisine weights: one row per review and cuisine.

    Columns: ``business_id``, extras, ``polarity``, ``text`` (lower-cased) and ``tags``
    (a one-entry array of ``struct(cuisine, weight)``).

    The weight table is aggregated by (business, cuisine), so the join gets
    its own shuffle on ``business_id`` on both sides, which is the shape
    adaptive execution needs to split the partition of a very busy business
    across several tasks.
    """
    weights = business_cuisine_weights(businesses, profile)
    joined = polar_reviews(reviews, *extra).join(weights, "business_id")
    return joined.withColumn("tags", F.array(F.struct("cuisine", "weight"))).drop("cuisine", "weight")


def explode_tags(df: DataFrame) -> DataFrame:
    """Replace ``tags`` by one row per cuisine with its ``weight``."""
    keep = [c for c in df.columns if c != "tags"]
    return df.select(*keep, F.inline("tags"))


def tag_joined_rows(joined: DataFrame, profile: Profile) -> DataFrame:
    """Joined rows (with raw ``categories``) exploded to one row per matching cuisine."""
    tokens = joined.withColumn("_tokens", category_tokens(F.col("categories"), profile.stop_words))
    return tokens.withColumn("cuisine", F.explode(matched_cuisines(F.col("_tokens"), profile.cuisines))) \
        .drop("_tokens")


def prepared_rows(reviews: DataFrame, businesses: DataFrame, stop_words) -> DataFrame:
    """The reports' prepared table: one row per joined row.

    ``stars`` parsed to int, ``text`` lower-cased, ``categories`` as ``[tok, tok]``
    from the category tokens, and the rating label. Categories are normalized
    on the directory side, once per directory row, before the join.
    """
    directory = businesses.select(
        "business_id", text.bracketed(category_tokens(F.col("categories"), stop_words)).alias("categories"))
    joined = review_business_join(reviews, directory, ("review_id", "stars", "text", "ingested_at"),
                                  ("categories",))
    stars = ratings.parse_stars(F.col("stars"))
    return joined.select(
        "review_id", "ingested_at",
        stars.alias("stars"),
        F.lower(F.col("text")).alias("text"),
        "categories",
    ).withColumn("rating_label", ratings.rating_label(F.col("stars")))
