"""Where a business stands among its rivals: complaints held against it, and ratings nearby."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import ratings, text
from revlens.operators import prepare, quality, words
from revlens.sources import profiles, tables

#: Complaints of a business that must hold a word before it is reported.
LEAST_COMPLAINTS = 3
EARTH_KM = 6371.0088
NEARBY_KM = 10.0


def _cuisines(profile: profiles.Profile) -> Column:
    """The cuisines of a directory row, from its raw categories."""
    return prepare.matched_cuisines(
        prepare.category_tokens(F.col("categories"), profile.stop_words), profile.cuisines)


def local_rival_complaints(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Words that the complaints about a business hold more often than those about its rivals do.

    Rivals share the cuisine, the city and the state. ``share`` is the part of the business's
    negative reviews with the word, ``rival_share`` that of all its rivals' together.
    """
    profile = profiles.load_profile(spark, tables_dir, profiles.FULL)
    located = (quality.clean_businesses(tables.businesses(spark, tables_dir)).dropna(subset=["city", "state"])
               .select("business_id", "city", "state", F.explode(_cuisines(profile)).alias("cuisine")))
    complaints = (quality.latest_versions(tables.reviews(spark, tables_dir))
                  .where(ratings.polarity(ratings.parse_stars(F.col("stars"))) == ratings.NEGATIVE))
    # Each review counts once as a whole, under the empty word, and once for each of its words.
    held = F.array_distinct(text.report_words(F.lower("text"), profile.stop_words))
    counts = (complaints.select("business_id", F.explode(F.concat(
                  F.array(F.lit("")), F.coalesce(held, F.array().cast("array<string>")))).alias("word"))
              .groupBy("business_id", "word").agg(F.count(F.lit(1)).alias("own")))
    market = ["cuisine", "city", "state"]
    local = counts.join(located, "business_id")
    pooled = local.groupBy(*market, "word").agg(F.sum("own").alias("pooled"))

    whole = F.col("word") == ""
    all_own = local.where(whole).select("business_id", "cuisine", F.col("own").alias("all_own"))
    all_pooled = pooled.where(whole).select(*market, F.col("pooled").alias("all_pooled"))
    rows = (local.where(~whole & (F.col("own") >= LEAST_COMPLAINTS)).join(pooled, [*market, "word"])
            .join(all_own, ["business_id", "cuisine"]).join(all_pooled, market)
            .withColumn("rivals", F.col("all_pooled") - F.col("all_own")).where("rivals > 0"))
    # Both shares of a business have fixed denominators, so their numerators rank them exactly.
    rows = rows.withColumn("lead", F.expr("own * rivals - (pooled - own) * all_own")).where("lead > 0")
    ranked = words.top_k(rows, ["business_id", "cuisine"], "word", k, value="lead")
    return ranked.select("business_id", "cuisine", "rank", "word", (F.col("own") / F.col("all_own")).alias("share"),
                         ((F.col("pooled") - F.col("own")) / F.col("rivals")).alias("rival_share"))


def distance_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Great-circle distance of two places given in degrees."""
    def half_sine(one: Column, other: Column) -> Column:
        return F.pow(F.sin(F.radians(other - one) / 2), 2)

    part = half_sine(latitude, other_latitude) + (
        F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * half_sine(longitude, other_longitude))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def cube(latitude: Column, longitude: Column, side: float) -> list[Column]:
    """The cube of space around the Earth's centre that a place lies in, by three whole numbers.

    Places within ``side`` km of each other lie in the same cube or in touching ones. Unlike
    cells of degrees, cubes have no seam at the 180th meridian and do not narrow at the poles.
    """
    north, east = F.radians(latitude), F.radians(longitude)
    return [F.floor(part * (EARTH_KM / side)) for part in (
        F.cos(north) * F.cos(east), F.cos(north) * F.sin(east), F.sin(north))]


def nearby_rivals(spark: SparkSession, tables_dir: str, within_km: float = NEARBY_KM) -> DataFrame:
    """How each business's mean rating compares with those of its cuisine within 10 km.

    Each place is sent to the 27 cubes around its own, so that near ones meet in an ordinary
    join by cuisine and cube. Pairs are counted where they arise and never shuffled.
    """
    profile = profiles.load_profile(spark, tables_dir, profiles.FULL)
    placed = quality.clean_businesses(tables.businesses(spark, tables_dir)).where(
        "latitude between -90 and 90 and longitude between -180 and 180 and (latitude <> 0 or longitude <> 0)")
    stars = ratings.parse_stars(F.col("stars"))
    rated = (quality.newest(tables.reviews(spark, tables_dir), "business_id", "stars")
             .select("business_id", stars.alias("rating")).where(ratings.in_scale(F.col("rating")))
             .groupBy("business_id").agg(F.sum("rating").alias("total"), F.count(F.lit(1)).alias("rated")))
    at = cube(F.col("latitude"), F.col("longitude"), within_km)
    own = (placed.select("business_id", "latitude", "longitude", F.explode(_cuisines(profile)).alias("cuisine"),
                         *(part.alias(name) for part, name in zip(at, "xyz")))
           .join(rated, "business_id", "left"))
    other = own.select(F.col("business_id").alias("other_id"), "cuisine", F.col("latitude").alias("other_latitude"),
                       F.col("longitude").alias("other_longitude"), F.col("total").alias("other_total"),
                       F.col("rated").alias("other_rated"), "x", "y", "z")
    for name in "xyz":
        other = other.withColumn(name, F.explode(F.array(*(F.col(name) + step for step in (-1, 0, 1)))))
    distance = distance_km(*(F.col(name) for name in ("latitude", "longitude", "other_latitude", "other_longitude")))
    near = (own.join(other, ["cuisine", "x", "y", "z"]).where("business_id <> other_id")
            .withColumn("km", distance).where(F.col("km") <= within_km))
    counted = near.groupBy("business_id", "cuisine").agg(
        F.count(F.lit(1)).alias("rivals"), F.min("km").alias("nearest_km"),
        # Means compared as fractions: other_total / other_rated > total / rated.
        F.count_if(F.col("other_total") * F.col("rated") > F.col("total") * F.col("other_rated")).alias("better"))
    return own.join(counted, ["business_id", "cuisine"], "left").select(
        "business_id", "cuisine", (F.col("total") / F.col("rated")).alias("mean_rating"),
        F.coalesce("rivals", F.lit(0)).alias("rivals"), "nearest_km",
        F.when(F.col("rated").isNotNull(), F.coalesce("better", F.lit(0))).alias("better_rivals"))
