"""A Merkle tree over a corpus: which documents it holds, and a proof for each of them.

Every document is a leaf. Leaves of one source stand in the order of doc_id; three
neighbours at a time become the hash of their hashes until one node remains, the
source's subroot. The subroots form a tree of the same kind, whose top is the root. Whoever
holds the root can check any document from its siblings on the way up.

Trees are built in blocks of ``3 ** LEVELS`` neighbours. All levels of a block come from
windows over the same rows: the first row of each node holds its hash, and the rows a fixed
distance before and after it hold those of its siblings. The tops of all blocks are the
leaves of the next, far smaller round. So no task ever holds a whole source.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.batches import saved
from revlens.operators.ordering import number_rows

#: Neighbours that one parent covers.
RUN = 3
#: Levels of one block, which thus has 2,187 leaves.
LEVELS = 7
#: Fields of a document that its leaf covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before:string,after:string>>"


def leaf_hash(**changed: Column) -> Column:
    """SHA-256 of a document's fields, each with its length in bytes; a null is ``-``.

    ``changed`` puts another value in place of a field's own.
    """
    def part(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*(part(changed.get(name, F.col(name))) for name in FIELDS)), 256)


def height(leaves: Column) -> Column:
    """Levels above the leaves of a tree."""
    powers = F.array(*(F.lit(RUN**i) for i in range(40)))
    return F.size(F.filter(powers, lambda power: power < leaves))


def climbed(nodes: DataFrame, levels: int) -> DataFrame:
    """Add ``path``, the siblings of each node and its ancestors below its block's top, and ``top``.

    Nodes have a tree, their place in it from 0, its height and their hash; ``top`` is only
    given on the first row of each block.
    """
    nodes = nodes.withColumn("block", F.floor(F.col("place") / RUN**levels))
    window = Window.partitionBy("tree", "block").orderBy("place")
    steps = []
    for level in range(levels):
        stride, node = RUN**level, f"node{level}"
        if level == 0:
            nodes = nodes.withColumn(node, F.col("hash"))
        nodes = nodes.select("*", *(shift(node, i * stride).over(window).alias(name) for name, shift, i in (
            ("second_before", F.lag, 2), ("before", F.lag, 1), ("after", F.lead, 1), ("second_after", F.lead, 2))))
        slot = F.floor(F.col("place") / stride) % RUN
        before = F.concat(F.when(slot == 2, F.col("second_before")).otherwise(""),
                          F.when(slot > 0, F.col("before")).otherwise(""))
        # Beyond the end of a run there is no row, or none that begins a node.
        after = F.concat(F.when(slot < 2, F.coalesce("after", F.lit(""))).otherwise(""),
                         F.when(slot == 0, F.coalesce("second_after", F.lit(""))).otherwise(""))
        rises = F.col("height") > level
        nodes = (nodes.withColumn("siblings", F.when(
                    rises & (F.col("place") % stride == 0), F.struct(before.alias("before"), after.alias("after"))))
                 .withColumn(f"node{level + 1}", F.when(F.col("place") % (RUN * stride) == 0, F.when(
                     rises, F.sha2(F.concat(node, "siblings.after"), 256)).otherwise(F.col(node))))
                 .withColumnRenamed("siblings", f"siblings{level}")
                 .drop("second_before", "before", "after", "second_after", node))
        steps.append(f"siblings{level}")
    # All rows of a node share the siblings that its first row holds.
    so_far = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shared = nodes.select("*", *(F.last(step, ignorenulls=True).over(so_far).alias(f"all_{step}") for step in steps))
    spread = [f"all_{step}" for step in steps]
    return (shared.withColumn("path", F.array_compact(F.array(*spread)))
            .withColumn("top", F.col(f"node{levels}")).drop(f"node{levels}", *steps, *spread))


def built(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes, the tops of their blocks, the tops of those, and so on, up to one node per tree."""
    rounds = [nodes]
    highest = nodes.agg(F.max("height")).first()[0] or 0
    for _ in range(max(1, -(-highest // levels))):
        tops = climbed(rounds[-1], levels).where(F.col("top").isNotNull()).select(
            "tree", F.col("block").alias("place"), F.greatest(F.col("height") - levels, F.lit(0)).alias("height"),
            F.col("top").alias("hash"))
        rounds.append(saved(tops, "tree-tops"))
    return rounds


def proven(rounds: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The nodes of the first round with their ``path`` up to the root.

    ``above`` has tree, place, path and further columns, which go along, for the last round.
    """
    for i, nodes in reversed(list(enumerate(rounds[:-1]))):
        above = above.withColumnsRenamed({"place": "block", "path": "rest"})
        found = climbed(nodes, levels).drop("top").join(above, ["tree", "block"])
        above = found.withColumn("path", F.concat("path", "rest")).drop("block", "rest")
        if i:
            above = saved(above.drop("height", "hash"), "tree-paths")
    return above


def placed_leaves(leaves: DataFrame) -> DataFrame:
    """Leaves with their source's number from 1 (``tree``), its tree's height and their place in it.

    Leaves are sorted over all tasks at once. A source may span many tasks, so places are
    counted within each task's share of it first.
    """
    order = ["source", "doc_id", "hash"]
    leaves = saved(leaves, "leaves")
    leaves = saved(leaves.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("at")), "sorted-leaves")
    shares = leaves.groupBy("source", "task").agg(F.count("*").alias("leaves"), F.min("at").alias("first"))
    trees = saved(number_rows(shares.groupBy("source").agg(F.sum("leaves").alias("leaves")), ["source"], "tree"),
                  "sources")
    earlier = Window.partitionBy("source").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.withColumn("skipped", F.coalesce(F.sum("leaves").over(earlier), F.lit(0))).drop("leaves")
    shares = (shares.join(trees, shares["source"].eqNullSafe(trees["source"]))
              .select(shares["source"].alias("of"), F.col("task").alias("in"), "first", "skipped", "tree",
                      height(F.col("leaves")).alias("height")))
    placed = leaves.join(shares, leaves["source"].eqNullSafe(shares["of"]) & (leaves["task"] == shares["in"]))
    return placed.select("tree", (F.col("at") - F.col("first") + F.col("skipped")).alias("place"), "height",
                         "hash", "doc_id", "kept")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its way up lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_hash(path: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf's up to the root's."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def corpus_manifest(documents: DataFrame, keep: Iterable[str] = (), levels: int = LEVELS) -> DataFrame:
    """Each document's leaf, subroot, root and ``path``, its siblings from leaf to root.

    Documents without a source form a source of their own, which comes first; within a
    source those without doc_id come first. Rows with equal doc_id are leaves of their own, in
    the order of their hashes. Columns in ``keep`` go along, others are ignored, and no rows
    give no rows.
    """
    keep = list(keep)
    kept = F.struct(*keep) if keep else F.lit("")
    leaves = built(placed_leaves(documents.select(
        "source", "doc_id", leaf_hash().alias("hash"), kept.alias("kept"))), levels)
    # The top of each source's tree is a leaf of the tree of all sources.
    tops = leaves[-1].select(F.lit(0).alias("tree"), (F.col("tree") - 1).alias("place"), "hash")
    sources = built(tops.withColumn("height", F.lit(tops.select(height(F.count("*"))).first()[0])), levels)
    root = sources[-1].select("tree", "place", F.array().cast(PATH).alias("path"), F.col("hash").alias("root"))
    above = proven(sources, root, levels)
    above = above.select((F.col("place") + 1).alias("tree"), F.lit(0).alias("place"), "path",
                         F.col("hash").alias("subroot"), "root")
    found = proven(leaves, above, levels)
    return found.select("doc_id", F.col("hash").alias("leaf"), "subroot", "root", "path",
                        *(F.col(f"kept.{name}").alias(name) for name in keep))
