"""Connected groups of a graph given by its links, without ever holding a whole group in one task.

Each round moves links closer to the smallest member: first every node tells its larger
neighbours of the smallest one it knows, then its smaller ones. Chains shrink by half or
more, so even very long ones take few rounds. Each round is written to the shared work
folder, and the rounds end when no link changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.sources.sinks import staged


def _to_smallest(links: DataFrame) -> DataFrame:
    """For each ``a`` its neighbours ``b`` beside ``least``, the smallest among them and itself."""
    smallest = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(smallest, "a").withColumn("least", F.least("a", "least"))


def _round(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    larger = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    smaller = _to_smallest(larger)
    return (smaller.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(smaller.select("a", "least")).where("a <> b").distinct())


def connected_groups(links: DataFrame) -> DataFrame:
    """``(node, group)`` for every node with a link to another; ``group`` is the smallest connected node.

    ``links`` has columns ``a`` and ``b``, in any order and with any repeats.
    """
    current = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .where("a <> b").distinct(), "links")
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
        current = staged(_round(current), "links")
    return current.union(current.select("b", "b").distinct()).toDF("node", "group")
