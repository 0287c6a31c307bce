"""Signs of organised spam: many posts about one business within a day, and shared texts.

Reviews that are published and those held back for moderation are looked at together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions import dates, text
from revlens.operators.components import connected_groups
from revlens.sources import tables
from revlens.sources.sinks import staged

#: Posts about one business within less than a day that make a burst.
BURST_POSTS = 3
DAY_MICROS = 86_400 * 1_000_000
#: Tokens that two texts must share in full before they link their authors.
SHARED_TOKENS = 10


def _all_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.reviews(spark, tables_dir).unionByName(tables.pending_reviews(spark, tables_dir))


def posts(reviews: DataFrame) -> DataFrame:
    """``(user_id, business_id, review_id, written_at)``, each review once with its earliest time."""
    rows = reviews.select("user_id", "business_id", "review_id",
                          dates.parse_written_at(F.col("date")).alias("written_at")).dropna()
    # One shuffle by author and business serves both this and the search for bursts.
    return (rows.repartition("user_id", "business_id").groupBy("user_id", "business_id", "review_id")
            .agg(F.min("written_at").alias("written_at")))


def bursts(made: DataFrame, least: int = BURST_POSTS) -> DataFrame:
    """The posts that belong to a burst, with ``burst_size``.

    That is the largest number of posts by the author about the business in any span that
    holds the post and is shorter than 24 hours.
    """
    by_time = Window.partitionBy("user_id", "business_id").orderBy(F.unix_micros("written_at"))
    # A span of the largest size can always begin with a post.
    following = F.count(F.lit(1)).over(by_time.rangeBetween(0, DAY_MICROS - 1))
    largest = F.max("following").over(by_time.rangeBetween(1 - DAY_MICROS, 0))
    return (made.withColumn("following", following).withColumn("burst_size", largest).drop("following")
            .where(F.col("burst_size") >= least))


def author_review_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews by authors who post three or more about one business within a day."""
    return bursts(posts(_all_reviews(spark, tables_dir)))


def reviewer_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of accounts that post the same texts, and how many reviews each account shares.

    Two authors are linked by a text of ten or more tokens that both posted, whatever its case,
    punctuation and white space. Every wording links its authors to the first of them, so
    a text posted by many makes one link per author, not one per pair.
    """
    tokens = text.report_words(F.lower("text"), ())
    rows = (_all_reviews(spark, tables_dir).where(F.col("user_id").isNotNull())
            # Behind a generator the filter reads the tokens instead of working them out again.
            .select("user_id", "review_id", F.explode(F.array(tokens)).alias("tokens"))
            .where(F.size("tokens") >= SHARED_TOKENS)
            .select("user_id", "review_id", F.sha2(F.array_join("tokens", " "), 256).alias("wording")))
    # Texts are tokenized once; from here on a wording is its hash.
    rows = staged(rows, "wordings")
    shared = (rows.groupBy("wording").agg(F.min("user_id").alias("first"), F.max("user_id").alias("last"))
              .where(F.col("first") != F.col("last")).drop("last"))
    copied = staged(rows.join(shared, "wording"), "shared-wordings")
    groups = connected_groups(copied.select(F.col("user_id").alias("a"), F.col("first").alias("b")))
    counts = copied.groupBy("user_id").agg(F.count_distinct("review_id").alias("copied_reviews"))
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("ring_size"))
    return (groups.join(sizes, "group").join(counts, groups["node"] == counts["user_id"])
            .select(F.col("group").alias("ring_id"), "user_id", "ring_size", "copied_reviews"))
