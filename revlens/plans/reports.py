"""The top-word reports: which words dominate each cuisine's positive and negative reviews.

Two profiles share one plan. The full profile runs over every review joined
to its businesses; the sample profile over the first rows of the join in a
fixed order, as a cheap debugging run. A report is a single pass over the
reviews: cuisine and polarity are grouping keys, not separate scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import ratings
from revlens.operators import joined_profiles, prepare, report, words
from revlens.session import new_work_dir
from revlens.sources import profiles, sinks, tables

SAMPLE_ROWS = 1500


def _inputs(spark: SparkSession, tables_dir: str):
    return tables.reviews(spark, tables_dir), tables.businesses(spark, tables_dir)


def full_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word's occurrence count per full-profile cuisine and polarity."""
    profile = profiles.load_profile(spark, tables_dir, profiles.FULL)
    reviews, businesses = _inputs(spark, tables_dir)
    return words.cuisine_word_counts(reviews, businesses, profile)


def full_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report: top_k words per full-profile cuisine and polarity."""
    profile = profiles.load_profile(spark, tables_dir, profiles.FULL)
    reviews, businesses = _inputs(spark, tables_dir)
    counts = words.cuisine_word_counts(reviews, businesses, profile)
    return words.top_words(counts, profile)


def full_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report as its 24 numbered text lines."""
    profile = profiles.load_profile(spark, tables_dir, profiles.FULL)
    return report.report_lines(spark, full_top_words(spark, tables_dir), profile)


def report_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report as ``(position, review_type, top_words)``."""
    profile = profiles.load_profile(spark, tables_dir, profiles.FULL)
    return report.report_sections(spark, full_top_words(spark, tables_dir), profile)


def sample_joined_rows(spark: SparkSession, tables_dir: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """The first ``rows`` joined rows by review_id, ingested_at, then categories (NULL first).

    The rows are chosen by these columns alone, as a top-n. Only then are their
    texts read, so no text is shuffled but that of the chosen rows, which number
    at most ``rows`` and are broadcast to the scan.
    """
    reviews, businesses = _inputs(spark, tables_dir)
    key = ["review_id", "ingested_at"]
    order = [F.col("review_id").asc(), F.col("ingested_at").asc(), F.col("categories").asc_nulls_first()]
    chosen = (prepare.review_business_join(reviews, businesses, key, ("categories",))
              .orderBy(*order).limit(rows)
              .groupBy("business_id", *key, "categories").agg(F.count(F.lit(1)).alias("_copies")))
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"c.{c}")) for c in ("business_id", *key)]
    return (reviews.alias("r").join(F.broadcast(chosen).alias("c"), same)
            .select("r.business_id", "r.review_id", "r.stars", "r.text", "r.ingested_at", "c.categories", "c._copies")
            .dropDuplicates(["business_id", *key, "categories"])
            .withColumn("_copies", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_copies"))


def sample_top_words(spark: SparkSession, tables_dir: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Sample report: top words per sample-profile cuisine over the first joined rows."""
    profile = profiles.load_profile(spark, tables_dir, profiles.SAMPLE)
    counts = words.joined_word_counts(sample_joined_rows(spark, tables_dir, rows), profile)
    return words.top_words(counts, profile)


def run_sample_report(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Run the sample report and publish it with its side outputs under ``out_dir``.

    Writes ``top_words``, the 24 ``report`` lines (one text folder), and the
    data profiles ``joined_null_counts`` and ``raw_categories_histogram`` of
    the same first joined rows the report reads.
    """
    profile = profiles.load_profile(spark, tables_dir, profiles.SAMPLE)
    rows_path = f"{out_dir}/_rows"
    sample_joined_rows(spark, tables_dir).write.mode("errorifexists").parquet(rows_path)
    rows = spark.read.parquet(rows_path)
    top = words.top_words(words.joined_word_counts(rows, profile), profile)
    sinks.write_table(top, f"{out_dir}/top_words")
    published = spark.read.parquet(f"{out_dir}/top_words")
    sinks.write_text_lines(report.report_lines(spark, published, profile), f"{out_dir}/report", order_by="line_no")
    stars = ratings.parse_stars(F.col("stars"))
    nulls = rows.agg(F.count_if(stars.isNull()).alias("stars"), F.count_if(F.col("text").isNull()).alias("text"),
                     F.count_if(F.col("categories").isNull()).alias("categories"))
    sinks.write_table(nulls, f"{out_dir}/joined_null_counts")
    sinks.write_table(rows.groupBy("categories").agg(F.count(F.lit(1)).alias("n")),
                      f"{out_dir}/raw_categories_histogram")
    return published


def published_sample_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sample report's top words, published with its side outputs in a fresh folder."""
    return run_sample_report(spark, tables_dir, new_work_dir(spark, "sample-report"))


def sample_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sample report as its 24 numbered text lines, in the sample profile's cuisine order."""
    profile = profiles.load_profile(spark, tables_dir, profiles.SAMPLE)
    return report.report_lines(spark, sample_top_words(spark, tables_dir), profile)


def run_full_report(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Run the flagship job and publish its outputs under ``out_dir``.

    Writes ``top_words`` (Parquet), the 24 report lines as one text folder
    ``report`` (failing if it exists), and the two data-profile side outputs
    ``joined_null_counts`` and ``review_stars_histogram``. Returns the
    published top words, read back from the written table.
    """
    profile = profiles.load_profile(spark, tables_dir, profiles.FULL)
    reviews, businesses = _inputs(spark, tables_dir)
    top = words.top_words(words.cuisine_word_counts(reviews, businesses, profile), profile)
    top_path = f"{out_dir}/top_words"
    sinks.write_table(top, top_path)
    published = spark.read.parquet(top_path)
    sinks.write_text_lines(report.report_lines(spark, published, profile),
                           f"{out_dir}/report", order_by="line_no")
    sinks.write_table(joined_profiles.joined_null_counts(reviews, businesses),
                      f"{out_dir}/joined_null_counts")
    stars = joined_profiles.joined_counts_by_review_value(
        reviews, businesses, ratings.parse_stars(F.col("stars")))
    sinks.write_table(stars.select(F.col("value").alias("stars"), F.col("n").cast("bigint")),
                      f"{out_dir}/review_stars_histogram")
    return published


def published_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report's lines, written as one text folder in order and as a numbered table."""
    out_dir = new_work_dir(spark, "report-lines")
    sinks.write_table(full_report_lines(spark, tables_dir), f"{out_dir}/numbered")
    lines = spark.read.parquet(f"{out_dir}/numbered")
    sinks.write_text_lines(lines, f"{out_dir}/report", order_by="line_no")
    return lines


def write_word_counts(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Save every cuisine and polarity word-count set as ``('word', n)`` text lines.

    Each task writes its own part file; the folder must not exist yet.
    """
    sinks.write_text_lines(report.word_count_lines(full_word_counts(spark, tables_dir)), out_dir)


def word_counts_text_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the word-count lines to a fresh folder and read them back."""
    out_dir = new_work_dir(spark, "word-counts")
    write_word_counts(spark, tables_dir, out_dir)
    return spark.read.text(out_dir).withColumnRenamed("value", "line")
