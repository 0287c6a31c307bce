"""Cuisine analytics beyond the flagship report.

Counting jobs that need only review-side values (label, month, year, rating)
aggregate the reviews per business first and multiply by the business's
cuisine weights afterwards, so the join sees one row per business and value
rather than one per review. Jobs that need the words tokenize after joining
the compact tag table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions import dates, hashing, ratings, text
from revlens.operators import approx, prepare, words
from revlens.sources import profiles, tables


def _load(spark: SparkSession, tables_dir: str, profile: str = profiles.FULL):
    return (tables.reviews(spark, tables_dir), tables.businesses(spark, tables_dir),
            profiles.load_profile(spark, tables_dir, profile))


def _weighted_counts(per_business: DataFrame, weights: DataFrame, keys: list[str],
                     sums: dict[str, str]) -> DataFrame:
    """Multiply per-business aggregates by cuisine weights and sum them per ``keys``."""
    joined = per_business.join(weights, "business_id")
    return joined.groupBy(*keys).agg(
        *[F.sum(F.col(src) * F.col("weight")).cast("bigint").alias(dst) for dst, src in sums.items()])


def cuisine_sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined rows per full-profile cuisine and rating label (NULL label its own group)."""
    reviews, businesses, profile = _load(spark, tables_dir)
    label = ratings.rating_label(ratings.parse_stars(F.col("stars")))
    per_business = (reviews.where(F.col("business_id").isNotNull())
                    .groupBy("business_id", label.alias("rating_label"))
                    .agg(F.count(F.lit(1)).alias("rows")))
    weights = prepare.business_cuisine_weights(businesses, profile)
    return _weighted_counts(per_business, weights, ["cuisine", "rating_label"], {"n": "rows"})


def cuisine_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses, joined reviews, positive and negative reviews captured by each cuisine keyword."""
    reviews, businesses, profile = _load(spark, tables_dir)
    stars = ratings.parse_stars(F.col("stars"))
    per_business = (reviews.where(F.col("business_id").isNotNull())
                    .groupBy("business_id")
                    .agg(F.count(F.lit(1)).alias("all_rows"),
                         F.count_if(stars >= 4).alias("pos_rows"),
                         F.count_if(stars <= 2).alias("neg_rows")))
    weights = prepare.business_cuisine_weights(businesses, profile)
    matched = weights.groupBy("cuisine").agg(F.count(F.lit(1)).alias("businesses"))
    joined = _weighted_counts(per_business, weights, ["cuisine"],
                              {"reviews": "all_rows", "positive": "pos_rows", "negative": "neg_rows"})
    grid = spark.createDataFrame([(c.name,) for c in profile.cuisines], "cuisine string")
    out = grid.join(F.broadcast(matched), "cuisine", "left").join(F.broadcast(joined), "cuisine", "left")
    return out.select("cuisine", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                   for c in ("businesses", "reviews", "positive", "negative")])


def cuisine_monthly_polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and negative joined reviews per month of writing and cuisine."""
    reviews, businesses, profile = _load(spark, tables_dir)
    pol = ratings.polarity(ratings.parse_stars(F.col("stars")))
    month = dates.utc_month(dates.parse_written_at(F.col("date")))
    per_business = (reviews.where(F.col("business_id").isNotNull())
                    .select("business_id", month.alias("month"), pol.alias("polarity"))
                    .where(F.col("month").isNotNull() & F.col("polarity").isNotNull())
                    .groupBy("business_id", "month", "polarity").agg(F.count(F.lit(1)).alias("rows")))
    weights = prepare.business_cuisine_weights(businesses, profile)
    return _weighted_counts(per_business, weights, ["month", "cuisine", "polarity"], {"n": "rows"})


def yearly_cuisine_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated joined reviews and their mean rating per year of writing and cuisine."""
    reviews, businesses, profile = _load(spark, tables_dir)
    stars = ratings.parse_stars(F.col("stars"))
    year = dates.utc_year(dates.parse_written_at(F.col("date")))
    per_business = (reviews.where(F.col("business_id").isNotNull())
                    .select("business_id", year.alias("year"), stars.alias("stars"))
                    .where(F.col("year").isNotNull() & ratings.in_scale(F.col("stars")))
                    .groupBy("business_id", "year")
                    .agg(F.count(F.lit(1)).alias("rows"), F.sum("stars").alias("stars_sum")))
    weights = prepare.business_cuisine_weights(businesses, profile)
    sums = _weighted_counts(per_business, weights, ["year", "cuisine"],
                            {"reviews": "rows", "stars_total": "stars_sum"})
    return sums.select(F.col("year").cast("int"), "cuisine", "reviews",
                       (F.col("stars_total") / F.col("reviews")).cast("double").alias("mean_rating"))


def business_rating_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed business's directory rating against the mean rating of its reviews."""
    reviews, businesses = tables.reviews(spark, tables_dir), tables.businesses(spark, tables_dir)
    stars = ratings.parse_stars(F.col("stars"))
    per_business = (reviews.select("business_id", stars.alias("stars"))
                    .where(F.col("business_id").isNotNull() & ratings.in_scale(F.col("stars")))
                    .groupBy("business_id")
                    .agg(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("review_mean")))
    listed = businesses.groupBy("business_id").agg(F.max("stars").alias("listed_stars"))
    joined = per_business.join(listed, "business_id")
    return joined.select("business_id", F.col("listed_stars").cast("double"), "reviews",
                         F.col("review_mean").cast("double"),
                         (F.col("review_mean") - F.col("listed_stars")).cast("double").alias("drift"))


def _word_count(profile) -> F.Column:
    """Report words in the (lower-cased) ``text`` column; NULL text has none."""
    return F.when(F.col("text").isNull(), F.lit(0)).otherwise(
        F.size(text.report_words(F.col("text"), profile.stop_words)))


def _polar_words(spark: SparkSession, tables_dir: str, *extra: str):
    reviews, businesses, profile = _load(spark, tables_dir)
    tagged = prepare.tagged_polar_reviews(reviews, businesses, profile, *extra)
    return tagged, profile


def cuisine_word_review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined rows of each cuisine and polarity whose words contain each word at least once."""
    tagged, profile = _polar_words(spark, tables_dir)
    rows = tagged.select("polarity", "tags",
                         F.array_distinct(text.report_words(F.col("text"), profile.stop_words)).alias("w"))
    exploded = prepare.explode_tags(rows.select("polarity", "tags", F.explode("w").alias("word")))
    return exploded.groupBy("cuisine", "polarity", "word").agg(F.sum("weight").alias("n"))


def review_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined reviews, total words, mean and longest word count per cuisine and polarity."""
    tagged, profile = _polar_words(spark, tables_dir)
    length = _word_count(profile)
    rows = prepare.explode_tags(tagged.select("polarity", "tags", length.alias("len")))
    out = rows.groupBy("cuisine", "polarity").agg(
        F.sum("weight").alias("reviews"),
        F.sum(F.col("len") * F.col("weight")).alias("words"),
        F.max("len").alias("max_words"))
    return out.select("cuisine", "polarity", F.col("reviews").cast("bigint"),
                      F.col("words").cast("bigint"),
                      (F.col("words") / F.col("reviews")).cast("double").alias("mean_words"),
                      F.col("max_words").cast("bigint"))


def approx_review_length_quantiles(spark: SparkSession, tables_dir: str,
                                   accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of words per joined review.

    ``percentile_approx`` keeps a fixed-size summary per group that merges
    across tasks, so a cuisine holding most of the feed costs no more than
    a small one. Each weighted row is expanded to its multiplicity first.
    """
    tagged, profile = _polar_words(spark, tables_dir)
    length = _word_count(profile)
    rows = prepare.explode_tags(tagged.select("polarity", "tags", length.alias("len")))
    rows = rows.select("cuisine", "polarity", "len",
                       F.explode(F.array_repeat(F.lit(1), F.col("weight").cast("int"))).alias("_copy"))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("cuisine", "polarity").agg(q.alias("q"))
    return out.select("cuisine", "polarity", *[F.col("q")[i].cast("bigint").alias(n)
                                               for i, n in enumerate(("p50", "p90", "p99"))])


def approx_distinct_words(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated vocabulary per cuisine and polarity, from mergeable HLL sketches.

    Sketches are built from the exploded words directly, so no shuffle by
    word is needed: each task ships one small sketch per group.
    """
    tagged, profile = _polar_words(spark, tables_dir)
    exploded = text.explode_report_words(tagged.select("polarity", "tags", "text"), "text",
                                         profile.stop_words)
    rows = exploded.select("polarity", "word", F.explode("tags.cuisine").alias("cuisine"))
    return rows.groupBy("cuisine", "polarity").agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k))).cast("bigint").alias("distinct_words"))


def _word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews, businesses, profile = _load(spark, tables_dir)
    return words.cuisine_word_counts(reviews, businesses, profile)


def cuisine_distinctive_words(spark: SparkSession, tables_dir: str, k: int = 15,
                              min_count: int = 5) -> DataFrame:
    """Words most typical of each cuisine's positive versus negative reviews, by smoothed log-odds.

    score = ln((p+1)/(P+V)) - ln((q+1)/(Q+V)), evaluated as one logarithm of
    ``(p+1)/(q+1)`` times a per-cuisine constant, so words whose count ratios
    are equal get bit-identical scores and tie exactly (then rank by word).
    """
    counts = _word_counts(spark, tables_dir)
    per_word = counts.groupBy("cuisine", "word").agg(
        F.sum(F.when(F.col("polarity") == ratings.POSITIVE, F.col("n")).otherwise(0)).alias("p"),
        F.sum(F.when(F.col("polarity") == ratings.NEGATIVE, F.col("n")).otherwise(0)).alias("q"))
    totals = per_word.groupBy("cuisine").agg(F.sum("p").alias("pos_total"), F.sum("q").alias("neg_total"),
                                             F.count(F.lit(1)).alias("vocab"))
    # One row per cuisine of the profile.
    scored = per_word.join(F.broadcast(totals), "cuisine").select(
        "cuisine", "word", "p", "q",
        F.log(((F.col("p") + 1) / (F.col("q") + 1))
              * ((F.col("neg_total") + F.col("vocab")) / (F.col("pos_total") + F.col("vocab"))))
        .alias("score"))
    scored = scored.where(F.col("p") + F.col("q") >= min_count)
    pos = words.top_k(scored.withColumn("polarity", F.lit(ratings.POSITIVE)), ["cuisine"], "word", k,
                      value="score", descending=True)
    neg = words.top_k(scored.withColumn("polarity", F.lit(ratings.NEGATIVE)), ["cuisine"], "word", k,
                      value="score", descending=False)
    cols = ["cuisine", "polarity", "rank", "word", F.col("score").cast("double").alias("score")]
    return pos.select(*cols).unionByName(neg.select(*cols))


def cuisine_bigram_top(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """Top adjacent word pairs in each cuisine's positive and negative reviews."""
    tagged, profile = _polar_words(spark, tables_dir)
    w = text.report_words(F.col("text"), profile.stop_words)
    rows = tagged.select("polarity", "tags", w.alias("w"))
    pairs = F.zip_with(F.slice("w", 1, F.greatest(F.size("w") - 1, F.lit(0))),
                       F.slice("w", 2, F.greatest(F.size("w") - 1, F.lit(0))),
                       lambda a, b: F.concat(a, F.lit(" "), b))
    grams = prepare.explode_tags(rows.select("polarity", "tags", F.explode(pairs).alias("bigram")))
    counts = grams.groupBy("cuisine", "polarity", "bigram").agg(F.sum("weight").alias("n"))
    ranked = words.top_k(counts, ["cuisine", "polarity"], "bigram", k)
    return ranked.select("cuisine", "polarity", "rank", "bigram", F.col("n").cast("bigint"))


def city_cuisine_top_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top words of positive and negative reviews per city, state and cuisine."""
    reviews, businesses, profile = _load(spark, tables_dir)
    tokens = prepare.category_tokens(F.col("categories"), profile.stop_words)
    located = (businesses.where(F.col("business_id").isNotNull())
               .select("business_id", "city", "state",
                       F.explode(prepare.matched_cuisines(tokens, profile.cuisines)).alias("cuisine"))
               .groupBy("business_id", "city", "state", "cuisine").agg(F.count(F.lit(1)).alias("weight")))
    tagged = (prepare.polar_reviews(reviews).join(located, "business_id")
              .select("polarity", F.array(F.struct("city", "state", "cuisine", "weight")).alias("tags"), "text"))
    exploded = text.explode_report_words(tagged, "text", profile.stop_words)
    counts = (prepare.explode_tags(exploded)
              .groupBy("city", "state", "cuisine", "polarity", "word").agg(F.sum("weight").alias("n")))
    ranked = words.top_k(counts, ["city", "state", "cuisine", "polarity"], "word", k)
    return ranked.select("city", "state", "cuisine", "polarity", "rank", "word", F.col("n").cast("bigint"))


def business_top_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top words of each business's positive and negative reviews (no join; orphans included)."""
    reviews = tables.reviews(spark, tables_dir)
    stops = profiles.load_stop_words(spark, tables_dir, profiles.FULL)
    polar = prepare.polar_reviews(reviews)
    exploded = text.explode_report_words(polar, "text", stops)
    counts = exploded.groupBy("business_id", "polarity", "word").agg(F.count(F.lit(1)).alias("n"))
    ranked = words.top_k(counts, ["business_id", "polarity"], "word", k)
    return ranked.select("business_id", "polarity", "rank", "word", F.col("n").cast("bigint"))


def top_words_per_star(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Top words of all reviews for each star rating 1 to 5, regardless of cuisine."""
    reviews = tables.reviews(spark, tables_dir)
    stops = profiles.load_stop_words(spark, tables_dir, profiles.FULL)
    rated = (reviews.select(ratings.parse_stars(F.col("stars")).alias("stars"),
                            F.lower(F.col("text")).alias("text"))
             .where(ratings.in_scale(F.col("stars"))))
    exploded = text.explode_report_words(rated, "text", stops)
    counts = exploded.groupBy("stars", "word").agg(F.count(F.lit(1)).alias("n"))
    ranked = words.top_k(counts, ["stars"], "word", k)
    return ranked.select(F.col("stars").cast("int"), "rank", "word", F.col("n").cast("bigint"))


def per_cuisine_review_sample(spark: SparkSession, tables_dir: str, size: int = 100) -> DataFrame:
    """A stable sample of review versions per cuisine: the smallest MD5 keys.

    ``dense_rank`` over the sample key is bounded by a literal, so Spark keeps
    only the leading keys of each cuisine inside every task before the shuffle
    (a partial window group limit); no full de-duplication of the join is needed.
    """
    reviews, businesses, profile = _load(spark, tables_dir)
    weights = prepare.business_cuisine_weights(businesses, profile)
    rows = (reviews.where(F.col("business_id").isNotNull())
            .select("business_id", "review_id", "ingested_at")
            .join(weights, "business_id")
            .select("review_id", "ingested_at", "cuisine")
            .withColumn("key", hashing.review_digest(F.col("review_id"))))
    w = Window.partitionBy("cuisine").orderBy("key", "review_id", "ingested_at")
    ranked = rows.withColumn("r", F.dense_rank().over(w)).where(F.col("r") <= size)
    return ranked.select("cuisine", "review_id", "ingested_at").distinct()


def keyword_near_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory entries mentioning a cuisine keyword in another case or form, yet not matched."""
    profile = profiles.load_profile(spark, tables_dir, profiles.FULL)
    rows = tables.businesses(spark, tables_dir).select("business_id", "categories").distinct()
    tokens = prepare.category_tokens(F.col("categories"), profile.stop_words)
    matched = prepare.matched_cuisines(tokens, profile.cuisines)
    lowered = F.lower(F.col("categories"))
    misses = [F.when(F.contains(lowered, F.lower(F.lit(c.keyword)))
                     & ~F.array_contains(matched, F.lit(c.name)), F.lit(c.name))
              for c in profile.cuisines]
    flagged = rows.select("business_id", "categories",
                          F.filter(F.array(*misses), lambda x: x.isNotNull()).alias("m"))
    return flagged.select("business_id", "categories", F.explode("m").alias("cuisine"))


def approx_top_words(spark: SparkSession, tables_dir: str, capacity: int = 2000) -> DataFrame:
    """The flagship report from bounded word sketches (see ``operators.approx``).

    Estimates are within W/capacity of the true counts (W the group's word
    total); the shuffle carries one sketch per group and task.
    """
    tagged, profile = _polar_words(spark, tables_dir)
    exploded = text.explode_report_words(tagged.select("polarity", "tags", "text"), "text",
                                         profile.stop_words)
    return approx.approximate_top_words(prepare.explode_tags(exploded), profile, capacity)


def reviewer_rating_bias(spark: SparkSession, tables_dir: str, min_reviews: int = 20) -> DataFrame:
    """How much each prolific author rates above or below the businesses' listed ratings.

    Over distinct review versions with a 1..5 rating whose business is listed:
    ``reviews`` (such rows), ``mean_rating`` (their mean), ``mean_listed`` (mean
    of the reviewed businesses' largest listed rating, one term per review),
    ``bias`` = mean_rating - mean_listed. Authors with fewer than
    ``min_reviews`` such reviews, or a NULL author, are left out. The directory
    is reduced to one rating per business before the join, which deals out the
    reviews of busy businesses. Authors are aggregated with partial sums, so a
    prolific author costs one row per task.
    """
    stars = ratings.parse_stars(F.col("stars"))
    rows = (tables.reviews(spark, tables_dir).dropDuplicates(["review_id", "ingested_at"])
            .select("user_id", "business_id", "review_id", "ingested_at", stars.alias("stars"))
            .where(F.col("user_id").isNotNull() & ratings.in_scale(F.col("stars"))))
    listed = (tables.businesses(spark, tables_dir).groupBy("business_id")
              .agg(F.max("stars").alias("listed")).where(F.col("listed").isNotNull()))
    per_user = prepare.dealt_join(rows, listed).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("mean_rating"),
        F.avg("listed").alias("mean_listed"))
    return per_user.where(F.col("reviews") >= min_reviews).select(
        "user_id", "reviews", F.col("mean_rating").cast("double"), F.col("mean_listed").cast("double"),
        (F.col("mean_rating") - F.col("mean_listed")).cast("double").alias("bias"))


def cuisine_keyword_suggestions(spark: SparkSession, tables_dir: str, k: int = 10,
                                min_support: int = 3) -> DataFrame:
    """Category tokens over-represented on each cuisine's businesses, to find missed keywords.

    Over distinct (business_id, categories) rows: for each full-profile cuisine
    and category token, ``support`` = rows carrying both, and
    ``lift`` = P(token | cuisine) / P(token). Tokens equal to the keyword are
    skipped; only ``support >= min_support`` counts. Ranks 1..k per cuisine by
    lift descending, then token ascending.
    """
    profile = profiles.load_profile(spark, tables_dir, profiles.FULL)
    rows = (tables.businesses(spark, tables_dir).select("business_id", "categories").distinct()
            .select(F.array_distinct(prepare.category_tokens(F.col("categories"), profile.stop_words))
                    .alias("tokens"))
            .where(F.col("tokens").isNotNull()))
    rows = rows.select("tokens", prepare.matched_cuisines(F.col("tokens"), profile.cuisines).alias("cuisines"))
    total = rows.select(F.count(F.lit(1))).scalar()
    token_rows = rows.select(F.explode("tokens").alias("token")).groupBy("token") \
        .agg(F.count(F.lit(1)).alias("token_rows"))
    cuisine_rows = rows.select(F.explode("cuisines").alias("cuisine")).groupBy("cuisine") \
        .agg(F.count(F.lit(1)).alias("cuisine_rows"))
    both = (rows.select(F.explode("cuisines").alias("cuisine"), "tokens")
            .select("cuisine", F.explode("tokens").alias("token"))
            .groupBy("cuisine", "token").agg(F.count(F.lit(1)).alias("support")))
    keywords = F.create_map(*[F.lit(x) for c in profile.cuisines for x in (c.name, c.keyword)])
    scored = (both.where((F.col("support") >= min_support) & (F.col("token") != F.element_at(keywords, F.col("cuisine"))))
              .join(F.broadcast(cuisine_rows), "cuisine").join(token_rows, "token")
              .select("cuisine", "token", "support",
                      ((F.col("support") / F.col("cuisine_rows")) / (F.col("token_rows") / total))
                      .cast("double").alias("lift")))
    ranked = words.top_k(scored, ["cuisine"], "token", k, value="lift")
    return ranked.select("cuisine", "rank", "token", F.col("support").cast("bigint"), "lift")
