"""Readers for the review platform's exports.

Every reader takes the folder holding the tables and returns a lazy
DataFrame; Spark prunes columns and pushes filters into the Parquet scan, so
callers select only what they use. A table that is not there as ``name.parquet``
is read from ``name.csv``, a file or a folder of files. Every job thus runs
from raw exports too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revlens.sources import csv
from revlens.streaming import storage

REVIEW_COLUMNS = ("review_id", "user_id", "business_id", "stars", "date", "text",
                  "useful", "funny", "cool", "ingested_at")
BUSINESS_COLUMNS = ("business_id", "name", "neighborhood", "address", "city", "state",
                    "postal_code", "latitude", "longitude", "stars", "review_count",
                    "is_open", "categories")

REVIEWS_SCHEMA = ("review_id string, user_id string, business_id string, stars string, "
                  "date string, text string, useful bigint, funny bigint, cool bigint, "
                  "ingested_at timestamp")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def csv_path(spark: SparkSession, tables_dir: str, name: str) -> str | None:
    """The table's CSV export, if the folder holds that and no Parquet table."""
    path = f"{tables_dir.rstrip('/')}/{name}.csv"
    if storage.exists(spark, table_path(tables_dir, name)) or not storage.exists(spark, path):
        return None
    return path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table whose column types are its own, or inferred from its CSV export."""
    export = csv_path(spark, tables_dir, name)
    return csv.read_businesses_csv(spark, export) if export else spark.read.parquet(table_path(tables_dir, name))


def reviews(spark: SparkSession, tables_dir: str, name: str = "reviews") -> DataFrame:
    """The review feed as delivered: raw string ratings and dates, repeats included.

    In a CSV export ``ingested_at`` is in UTC; columns that it lacks are NULL.
    """
    export = csv_path(spark, tables_dir, name)
    if not export:
        return read_table(spark, tables_dir, name)
    rows = csv.read_reviews_csv(spark, export)
    utc = {"ingested_at": F.concat(F.col("ingested_at"), F.lit("+00:00"))} if "ingested_at" in rows.columns else {}
    return rows.select(*((utc.get(f.name, F.col(f.name)) if f.name in rows.columns else F.lit(None))
                         .cast(f.dataType).alias(f.name) for f in StructType.fromDDL(REVIEWS_SCHEMA)))


def pending_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews held back for moderation, in the form of the review feed."""
    return reviews(spark, tables_dir, "pending_reviews")


def businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The business directory export, repeats and stale copies included."""
    return read_table(spark, tables_dir, "businesses")


def cuisine_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cuisine_keywords")


def stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stop_words")
