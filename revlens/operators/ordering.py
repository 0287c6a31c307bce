"""Numbering rows 1..N in a global order without funnelling them through one task.

A window without a partition would move every row to a single task. Instead
the rows are range-partitioned and sorted on the order keys, checkpointed to
the shared checkpoint folder so the partitioning is fixed, and numbered as
``partition offset + position within partition``. Only one count per
partition (a table the size of the partition count) is gathered to compute
the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import checkpoint_root


def number_rows(df: DataFrame, order: Sequence[str], column: str = "position") -> DataFrame:
    """``df`` plus ``column`` (bigint, from 1) following ``order`` ascending."""
    checkpoint_root(df.sparkSession)
    cols = list(order)
    sorted_rows = df.repartitionByRange(*cols).sortWithinPartitions(*cols)
    fixed = sorted_rows.withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    # monotonically_increasing_id = (partition << 33) + index within the partition.
    local = fixed.withColumn("_idx", F.monotonically_increasing_id() - (F.col("_part").cast("bigint") * (1 << 33)))
    sizes = fixed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_part", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    numbered = local.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(column, (F.col("_offset") + F.col("_idx") + 1).cast("bigint")) \
        .drop("_part", "_idx", "_offset")
