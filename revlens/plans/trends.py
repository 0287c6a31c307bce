"""How words and ratings change over time, and how they add up over regions and categories."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions import dates, ratings, text
from revlens.operators import prepare, quality, words
from revlens.sources import profiles, tables
from revlens.sources.sinks import staged

#: Reviews of a year that must hold a word before it can rise.
LEAST_REVIEWS = 5
#: A shift is significant beyond this strength: the 95 % point of its distribution in steady ratings.
SIGNIFICANT = 1.36
#: Tasks that count the words of one task's share of the feed, which take far more memory than its compressed text.
COUNTING_TASKS = 8


def rising_cuisine_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Words whose share of a cuisine's reviews grew most since the year before.

    Years are those of writing. A year without a previous one in its cuisine gives no rows.
    """
    profile = profiles.load_profile(spark, tables_dir, profiles.FULL)
    weights = prepare.business_cuisine_weights(tables.businesses(spark, tables_dir), profile)
    dated = tables.reviews(spark, tables_dir).select(
        "business_id", F.lower("text").alias("text"),
        dates.utc_year(dates.parse_written_at(F.col("date"))).alias("year")).where("year is not null")
    # Each review counts once as a whole, under the empty word, and once for each of its words.
    held = F.array_distinct(text.report_words(F.col("text"), profile.stop_words))
    counts = (dated.join(weights, "business_id")
              .select("cuisine", "year", "weight", F.explode(F.concat(
                  F.array(F.lit("")), F.coalesce(held, F.array().cast("array<string>")))).alias("word"))
              .groupBy("cuisine", "word", "year").agg(F.sum("weight").alias("n")))
    by_year = Window.partitionBy("cuisine", "word").orderBy("year")
    before = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("n").over(by_year))
    counts = counts.withColumn("before", before)
    totals = (counts.where("word = '' and before is not null")
              .select("cuisine", "year", F.col("n").alias("total"), F.col("before").alias("total_before")))
    rows = (counts.where((F.col("word") != "") & (F.col("n") >= LEAST_REVIEWS))
            # One row per cuisine and year.
            .join(F.broadcast(totals), ["cuisine", "year"])
            .withColumn("before", F.coalesce("before", F.lit(0))))
    # The shares of one year have fixed denominators, so their numerators rank them exactly.
    rows = rows.withColumn("gain", F.expr("n * total_before - before * total")).where("gain > 0")
    return words.top_k(rows, ["cuisine", "year"], "word", k, value="gain").select(
        "cuisine", "year", "rank", "word", (F.col("n") / F.col("total")).alias("share"),
        (F.col("before") / F.col("total_before")).alias("previous_share"))


def business_weekly_top_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top words of each business's positive and negative reviews per week of writing, by its Monday.

    Few words repeat within a week of one business, so counting them before the shuffle would only fill
    memory. Words are shuffled once, by week, to several times as many tasks as read the feed, and each
    task counts and ranks its own weeks.
    """
    stops = profiles.load_stop_words(spark, tables_dir, profiles.FULL)
    day = dates.utc_day(dates.parse_written_at(F.col("date")))
    dated = (tables.reviews(spark, tables_dir).withColumn("week", F.trunc(day, "week")).where("week is not null"))
    exploded = text.explode_report_words(prepare.polar_reviews(dated, "week"), "text", stops)
    keys = ["business_id", "week", "polarity"]
    tasks = max(1, COUNTING_TASKS * dated.rdd.getNumPartitions())
    counts = exploded.repartition(tasks, *keys).groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))
    return words.top_k(counts, keys, "word", k).select(*keys, "rank", "word", "n")


def rating_shift_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The moment at which each business's ratings changed most, by their running sum.

    Running sums are taken by day first and then within each day, so that the ratings of
    a very busy business are spread over as many tasks as it has days.
    """
    rating = ratings.parse_stars(F.col("stars"))
    rows = (quality.newest(tables.reviews(spark, tables_dir), "business_id", "stars", "date")
            .select("business_id", "review_id", rating.alias("rating"),
                    dates.parse_written_at(F.col("date")).alias("written_at"))
            .where(ratings.in_scale(F.col("rating"))).dropna()
            .withColumn("day", dates.utc_day(F.col("written_at"))))
    by_day = rows.groupBy("business_id", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("sum"),
        F.sum(F.col("rating") * F.col("rating")).alias("squares"))
    whole = Window.partitionBy("business_id")
    earlier = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    by_day = by_day.select(
        "business_id", "day",
        *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}_before") for name in ("n", "sum")),
        *(F.sum(name).over(whole).alias(f"all_{name}") for name in ("n", "sum", "squares")))
    # n squared times the variance, which is 0 if all ratings are equal.
    by_day = by_day.withColumn("spread", F.expr("all_n * all_squares - all_sum * all_sum")).where("spread > 0")

    same_day = (Window.partitionBy("business_id", "day").orderBy("written_at", "review_id")
                .rowsBetween(Window.unboundedPreceding, -1))
    steps = (rows.select("*", F.count(F.lit(1)).over(same_day).alias("n_today"),
                         F.coalesce(F.sum("rating").over(same_day), F.lit(0)).alias("sum_today"))
             .join(by_day, ["business_id", "day"])
             .withColumn("k", F.col("n_before") + F.col("n_today")).where("k > 0")
             .withColumn("head", F.col("sum_before") + F.col("sum_today"))
             .withColumn("gap", F.expr("abs(all_n * head - k * all_sum)")))
    best = steps.groupBy("business_id").agg(F.max_by(
        F.struct("written_at", "k", "head", "gap", "all_n", "all_sum", "spread"),
        F.struct("gap", -F.col("k"))).alias("at"))
    n, k, head = F.col("all_n"), F.col("k"), F.col("head")
    return best.select("business_id", "at.*").withColumn(
        "strength", F.col("gap") / F.sqrt(F.col("spread").cast("double") * n)).select(
        "business_id", F.col("written_at").alias("shifted_at"), k.alias("n_before"), (head / k).alias("mean_before"),
        (n - k).alias("n_after"), ((F.col("all_sum") - head) / (n - k)).alias("mean_after"), "strength",
        (F.col("strength") > SIGNIFICANT).alias("significant"))


def polarity_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current reviews by polarity for every business, city and state and in all, as one table.

    ``level`` tells subtotals (0 all, 1 state, 2 city) from businesses (3), and thus a subtotal's
    NULLs from those of the directory.
    """
    stars = ratings.parse_stars(F.col("stars"))
    rated = F.when(ratings.in_scale(stars), stars)
    sums = ("reviews", "positive", "negative", "rated", "total")
    per_business = quality.newest(tables.reviews(spark, tables_dir), "business_id", "stars").groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(stars >= 4).alias("positive"),
        F.count_if(stars <= 2).alias("negative"), F.count(rated).alias("rated"), F.sum(rated).alias("total"))
    listed = quality.clean_businesses(tables.businesses(spark, tables_dir)).select("business_id", "state", "city")
    rolled = (per_business.join(listed, "business_id").rollup("state", "city", "business_id")
              .agg(F.grouping_id().alias("grouped"), *(F.sum(name).alias(name) for name in sums)))
    level = 3 - F.bit_count("grouped")
    return rolled.select(level.cast("int").alias("level"), "state", "city", "business_id", "reviews", "positive",
                         "negative", (F.col("total") / F.nullif("rated", F.lit(0))).alias("mean_rating"))


def category_bundles(spark: SparkSession, tables_dir: str, percent: int = 1) -> DataFrame:
    """Sets of categories that at least ``percent`` of all businesses carry together.

    ``lift`` compares their number with that expected if categories were given by chance.
    """
    lists = quality.clean_businesses(tables.businesses(spark, tables_dir)).select(
        F.coalesce(quality.category_list(F.col("categories")), F.array().cast("array<string>")).alias("items"))
    n = lists.count()
    if not n:
        return spark.createDataFrame([], "bundle string, size int, businesses bigint, lift double")
    # Half a business below the bound, so that no rounding decides.
    support = max(0.0, (-(-n * percent // 100) - 0.5) / n)
    sets = staged(FPGrowth(itemsCol="items", minSupport=support).fit(lists).freqItemsets, "category-sets")
    single = sets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("item"), (F.col("freq") / n).alias("share"))
    bundles = (sets.where(F.size("items") > 1)
               .select(F.array_join(F.array_sort("items"), ";").alias("bundle"), F.size("items").alias("size"),
                       F.col("freq").alias("businesses"), F.explode("items").alias("item"))
               .join(single, "item").groupBy("bundle", "size", "businesses").agg(F.product("share").alias("chance")))
    return bundles.select("bundle", "size", "businesses", (F.col("businesses") / n / F.col("chance")).alias("lift"))
