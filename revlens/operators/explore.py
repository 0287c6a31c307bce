"""Data profiles: NULL counts, histograms and summary statistics.

Each profile is one aggregate over the input, so it costs one scan of the
columns it names and a shuffle of partial aggregates only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: for each column, the number of rows where it is NULL (NaN and '' are not NULL)."""
    cols = list(columns) if columns is not None else df.columns
    return df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in cols])


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """``(column, n)``: rows per distinct value, NULL being its own group."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def describe_columns(df: DataFrame, numeric: Sequence[str], textual: Sequence[str]) -> DataFrame:
    """``(column, count, mean, stddev, min, max)``, typed, in one aggregate.

    Numeric columns get a mean and sample standard deviation; string columns
    get their smallest and largest value by code point. All statistics are
    computed in one pass and then unpivoted.
    """
    aggs = []
    for c in numeric:
        aggs += [F.count(c).alias(f"{c}__count"), F.avg(c).cast("double").alias(f"{c}__mean"),
                 F.stddev_samp(c).cast("double").alias(f"{c}__stddev"),
                 F.min(c).cast("string").alias(f"{c}__min"), F.max(c).cast("string").alias(f"{c}__max")]
    for c in textual:
        aggs += [F.count(c).alias(f"{c}__count"), F.lit(None).cast("double").alias(f"{c}__mean"),
                 F.lit(None).cast("double").alias(f"{c}__stddev"),
                 F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    stats = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column"),
                        F.col(f"{c}__count").cast("bigint").alias("count"),
                        F.col(f"{c}__mean").alias("mean"),
                        F.col(f"{c}__stddev").alias("stddev"),
                        F.col(f"{c}__min").alias("min"),
                        F.col(f"{c}__max").alias("max"))
               for c in list(numeric) + list(textual)]
    return stats.select(F.inline(F.array(*entries)))


# A decimal number after trimming ASCII white space: sign, digits with an
# optional fraction (or a fraction alone), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def to_float(c) -> F.Column:
    """Cast to float, strings only when they are plain decimal numbers; else NULL."""
    col = F.col(c) if isinstance(c, str) else c
    trimmed = F.regexp_replace(col, r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$", "")
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("float"))
