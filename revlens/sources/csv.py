"""CSV readers for the raw exports.

Both exports have a header row, double quotes around any field holding a
comma, quote or line break, and inner quotes doubled. Quoted fields may span
lines, so multi-line parsing is on by default. An unquoted empty field is
NULL and a quoted one ("") the empty string; a file parsed that way is read
by one task per file, so large exports should arrive as many files (or be
converted to Parquet once).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType


# The parser returns this for an unquoted empty field, which then reads as NULL,
# while a quoted empty field ("") keeps its empty string.
NULL_MARKER = "\u0000"


def _reader(spark: SparkSession, multi_line: bool):
    return (spark.read.option("header", True).option("multiLine", multi_line)
            .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE")
            .option("nullValue", NULL_MARKER).option("emptyValue", ""))


def read_reviews_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """The review export with every column a string (no type inference)."""
    return _reader(spark, multi_line).option("inferSchema", False).csv(path)


def read_businesses_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """The business export with column types inferred from the values (one extra pass).

    ``business_id`` stays text, so that ids keep their leading zeros.
    """
    inferred = _reader(spark, multi_line).option("inferSchema", True).csv(path).schema
    fields = [StructField(f.name, StringType()) if f.name == "business_id" else f for f in inferred]
    return _reader(spark, multi_line).schema(StructType(fields)).csv(path)
