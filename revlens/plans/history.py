"""The flagship report over time: brought up to date with new reviews, and as it stood at earlier dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions import dates
from revlens.operators import prepare, quality, report, words
from revlens.plans import spam
from revlens.session import new_work_dir
from revlens.sources import profiles, sinks, tables

KEY = list(quality.REVIEW_KEY)
SPAM = "spam_burst"
GROUP = ["cuisine", "polarity", "word"]


def _bursts_among(reviews: DataFrame, pending: DataFrame) -> DataFrame:
    """Ids of pending reviews that belong to a burst, found without shuffling the whole feed.

    Only posts by the authors and about the businesses of pending reviews can matter.
    """
    both = reviews.unionByName(pending)
    ids = pending.select("review_id").distinct()
    pairs = both.join(ids, "review_id", "left_semi").select("user_id", "business_id").distinct()
    near = both.join(pairs, ["user_id", "business_id"], "left_semi")
    return spam.bursts(spam.posts(near)).select("review_id").distinct()


def judged_pending(reviews: DataFrame, pending: DataFrame) -> DataFrame:
    """Distinct pending rows with the ``reason`` to reject them or NULL, and whether each is ``published`` already."""
    rows = quality.distinct_versions(pending.select(*tables.REVIEW_COLUMNS))
    # The few pending keys are looked for in the feed, not the other way round.
    published = (reviews.select(KEY).join(rows.select(KEY), KEY, "left_semi").distinct()
                 .withColumn("published", F.lit(True)))
    flagged = _bursts_among(reviews, pending).withColumn("burst", F.lit(True))
    rows = rows.join(published, KEY, "left").join(flagged, "review_id", "left")
    reason = F.coalesce(quality.rejection_reason(rows), F.when(F.col("burst"), F.lit(SPAM)))
    return rows.select(*tables.REVIEW_COLUMNS, reason.alias("reason"),
                       F.coalesce("published", F.lit(False)).alias("published"))


def run_report_refresh(spark: SparkSession, tables_dir: str, out_dir: str, totals_dir: str | None = None) -> DataFrame:
    """Publish the pending reviews that pass all checks and say what that changes in the report.

    Writes under ``out_dir``: ``reviews`` (the accepted rows, which belong to the published
    reviews from now on), ``quarantine`` (rejected rows with the reason), ``word_counts`` (new
    totals), ``changes`` (the result) and ``report`` (the new report's text lines). Only
    accepted rows are counted anew if ``totals_dir`` names the ``word_counts`` of the run
    before, whose accepted rows the feed holds by now.
    """
    profile = profiles.load_profile(spark, tables_dir, profiles.FULL)
    reviews, businesses = tables.reviews(spark, tables_dir), tables.businesses(spark, tables_dir)
    sinks.write_table(judged_pending(reviews, tables.pending_reviews(spark, tables_dir)), f"{out_dir}/judged")
    judged = spark.read.parquet(f"{out_dir}/judged")
    new = judged.where("reason is null and not published")
    sinks.write_table(new.drop("reason", "published"), f"{out_dir}/reviews")
    sinks.write_table(judged.where("reason is not null").drop("published"), f"{out_dir}/quarantine")

    accepted = spark.read.parquet(f"{out_dir}/reviews")
    old = (spark.read.parquet(totals_dir).select(*GROUP, F.col("n").alias("old_n")) if totals_dir else
           words.cuisine_word_counts(reviews, businesses, profile).withColumnRenamed("n", "old_n"))
    added = words.cuisine_word_counts(accepted, businesses, profile).withColumnRenamed("n", "added")
    totals = (old.withColumn("added", F.lit(0)).unionByName(added.withColumn("old_n", F.lit(0)))
              .groupBy(*GROUP).agg(F.sum("old_n").alias("old_n"), (F.sum("old_n") + F.sum("added")).alias("n")))
    sinks.write_table(totals, f"{out_dir}/word_counts")
    totals = spark.read.parquet(f"{out_dir}/word_counts")

    before = words.top_words(totals.select(*GROUP, F.col("old_n").alias("n")).where("n > 0"), profile)
    after = words.top_words(totals, profile)
    listed = (before.select(*GROUP, F.col("rank").alias("old_rank"))
              .join(after.select(*GROUP, F.col("rank").alias("new_rank")), GROUP, "full"))
    changes = totals.join(listed, GROUP).select(*GROUP, "old_rank", "new_rank", "old_n", F.col("n").alias("new_n"))
    sinks.write_table(changes, f"{out_dir}/changes")
    sinks.write_text_lines(report.report_lines(spark, after, profile), f"{out_dir}/report", order_by="line_no")
    return spark.read.parquet(f"{out_dir}/changes")


def report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the accepted pending reviews change in the flagship report, published in a fresh folder."""
    return run_report_refresh(spark, tables_dir, new_work_dir(spark, "report-refresh"))


def report_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report over the reviews as they stood at each turn of the year.

    A version of a review counts from the first turn after its arrival to the last one before
    its successor's. So every text is tokenized once, however many years it counts for, and
    versions replaced within a year never are.
    """
    profile = profiles.load_profile(spark, tables_dir, profiles.FULL)
    reviews = tables.reviews(spark, tables_dir)
    arrived = dates.utc_year(F.col("ingested_at"))
    last = reviews.agg(F.max(arrived)).first()[0]
    successor = F.lead("ingested_at").over(Window.partitionBy("review_id").orderBy("ingested_at"))
    versions = (reviews.select("review_id", "ingested_at", "business_id", "stars", "text", successor.alias("successor"))
                .withColumn("first_year", arrived + 1)
                .withColumn("last_year", F.coalesce(dates.utc_year(F.col("successor")), F.lit((last or 0) + 1)))
                .where("first_year <= last_year"))
    tagged = prepare.tagged_polar_reviews(versions, tables.businesses(spark, tables_dir), profile,
                                          "first_year", "last_year")
    counts = words.tagged_word_counts(tagged, profile, "first_year", "last_year")
    by_year = (counts.withColumn("year", F.explode(F.sequence("first_year", "last_year")))
               .groupBy("year", *GROUP).agg(F.sum("n").alias("n")))
    ranked = words.top_k(by_year, ["year", "cuisine", "polarity"], "word", profile.top_k_of(), k_key="cuisine")
    turn = F.make_date("year", F.lit(1), F.lit(1))
    return ranked.select(turn.alias("as_of"), "cuisine", "polarity", "rank", "word", "n")
