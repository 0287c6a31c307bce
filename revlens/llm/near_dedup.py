"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles, and a document's sketch is its smallest
values. Documents whose whole sets are equal are one class from the start. The
sketches are then read as inverted lists, from value to documents. Two similar
documents share most of their sketches, so they also share one of their rarest
values; only these are looked at. The pairs found pass an estimate on the two
sketches' union, and then the exact Jaccard similarity of the full sets decides.

In a large group of copies most pairs tell nothing new. So each document is first
compared with the most central document of each of its lists. After that it only
meets those documents of its lists that are not yet connected to it and that, by
what each has in common with the centre, can still be similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.batches import saved, slices, utf8_of
from revlens.llm.hashing import WindowHashes, mixed

SHINGLE_WORDS = 5
SKETCH_VALUES = 64
SIMILAR_PERCENT = 80
#: Standard errors of a sketch by which estimates may miss the true similarity.
SLACK = 4
#: The least share of their sketches' union that two similar documents have in common.
LEAST_COMMON = SIMILAR_PERCENT / 100
LEAST_COMMON -= SLACK * (LEAST_COMMON * (1 - LEAST_COMMON) / SKETCH_VALUES) ** 0.5
#: So each of their sketches holds at most this share of values that the other one lacks. That includes
#: values beyond the other sketch's reach, which a text has that is contained in a longer one.
UNSHARED = 2 * SKETCH_VALUES * (1 - LEAST_COMMON)
GAP = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def shingle_sets(text: np.ndarray, begins: np.ndarray, size: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles; texts lie one after another.

    Words lie between ASCII white space, and A-Z counts as a-z. A text with fewer
    words than a shingle has one shingle of all its words, one without words none.
    """
    lowered = np.where((text >= 65) & (text <= 90), text + 32, text).astype(np.uint8)
    gap = GAP[lowered]
    edge = np.ones(len(text) + 1, bool)
    edge[1:-1] = gap[1:] | gap[:-1]
    edge[begins] = True
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1], cuts[1:]
    inside = ~gap[starts]
    starts, ends = starts[inside], ends[inside]
    words = WindowHashes(lowered).of(starts, ends)
    first = np.searchsorted(starts, begins)
    joined = words[:max(len(words) - size + 1, 0)].copy()
    for i in range(1, size):
        joined = mixed(joined * np.uint64(31) + words[i:i + len(joined)])
    sets = []
    for start, end in zip(first[:-1], first[1:], strict=True):
        if end - start >= size:
            sets.append(np.unique(joined[start:end - size + 1]))
        elif end > start:
            value = words[start:start + 1]
            for i in range(start + 1, end):
                value = mixed(value * np.uint64(31) + words[i:i + 1])
            sets.append(mixed(value + np.uint64(end - start)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def signatures(documents: DataFrame, size: int) -> DataFrame:
    """doc_id, number of shingles, a 128-bit key of the whole set, and the sketch."""
    kind = dict(documents.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(*utf8_of(batch.column("text")), size)
            keys = [f"{len(own):x}-{int(own.sum()):x}-{int(mixed(own + np.uint64(1)).sum()):x}" for own in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(own) for own in sets], pa.int64()), pa.array(keys),
                 pa.array([(own[:SKETCH_VALUES] >> np.uint64(1)).view(np.int64) for own in sets],
                          pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_key", "sketch"])

    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_shingles long, set_key string, sketch array<long>")


def full_sets(documents: DataFrame, size: int) -> DataFrame:
    """id and the sorted hashes of all shingles, as bytes."""
    kind = dict(documents.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(*utf8_of(batch.column("text")), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([own.tobytes() for own in sets], pa.binary())],
                names=["id", "shingles"])

    return documents.select("doc_id", "text").mapInArrow(run, f"id {kind}, shingles binary")


def rare_values(classes: DataFrame) -> DataFrame:
    """The entries (value, id) of the inverted lists that similar documents must share one of.

    Of two sketches with ``shared`` common values at least, the rarest ``size - shared + 1``
    values of each have one in common. Values of a single document fill these places too,
    so documents without copies mostly have no entry.
    """
    entries = classes.select("id", F.explode("sketch").alias("value"))
    common = entries.groupBy("value").agg(F.count("*").alias("documents")).where("documents > 1")
    size = F.size("sketch")
    shared = F.greatest(F.lit(1), F.floor(
        size * SIMILAR_PERCENT / 100 - SLACK * F.sqrt(size * SIMILAR_PERCENT / 100 * (1 - SIMILAR_PERCENT / 100))))
    listed = (entries.join(common, "value").groupBy("id")
              .agg(F.sort_array(F.collect_list(F.struct("documents", "value"))).alias("ranked"))
              .join(classes, "id"))
    places = (size - shared + 1 - (size - F.size("ranked"))).cast("int")
    return (listed.where(places > 0)
            .select("id", "n_shingles", (size - F.size("ranked")).alias("own_values"),
                    F.slice(F.col("ranked.value"), F.lit(1), places).alias("rare")))


def overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """For each pair (a, b) the sizes of both full sets and of what they share."""
    joined = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
              .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = []
            for of_a, of_b in zip(batch.column("of_a"), batch.column("of_b"), strict=True):
                a, b = (np.frombuffer(side.as_buffer(), np.uint64) for side in (of_a, of_b))
                sizes.append((len(a), len(b), len(np.intersect1d(a, b, assume_unique=True))))
            counts = np.array(sizes, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), *map(pa.array, counts.T)],
                                             names=["a", "b", "size_a", "size_b", "shared"])

    kind = dict(pairs.dtypes)["a"]
    return joined.select("a", "b", "of_a", "of_b").mapInArrow(
        run, f"a {kind}, b {kind}, size_a long, size_b long, shared long")


def similar(size_a: Column, size_b: Column, shared: Column) -> Column:
    """Whether two sets of these sizes with so many common members are similar enough."""
    return 100 * shared >= SIMILAR_PERCENT * (size_a + size_b - shared)


def verified(pairs: DataFrame, sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sketches' union and then whose full sets are similar enough."""
    one, other = (sketches.select(F.col("id").alias(side), F.col("sketch").alias(f"sketch_{side}")) for side in "ab")
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH_VALUES)
    both = F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), union)
    likely = pairs.join(one, "a").join(other, "b").where(F.size(both) >= LEAST_COMMON * F.size(union)).select("a", "b")
    return overlaps(likely, sets).where(similar(F.col("size_a"), F.col("size_b"), F.col("shared"))).select("a", "b")


def own_shingles(sets: DataFrame) -> DataFrame:
    """id and the number of its shingles that no other of these sets has, if there are any."""
    kind = dict(sets.dtypes)["id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "shingles"):
            own = [np.frombuffer(held.as_buffer(), np.int64) for held in batch.column("shingles")]
            rows = np.repeat(np.arange(len(own)), [len(held) for held in own])
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows)), pa.array(np.concatenate(own))],
                                             names=["id", "shingle"])

    return (sets.select("id", "shingles").mapInArrow(run, f"id {kind}, shingle long")
            .groupBy("shingle").agg(F.count("*").alias("documents"), F.min("id").alias("id"))
            .where("documents = 1").groupBy("id").agg(F.count("*").alias("own")))


def open_pairs(listed: DataFrame, components: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of different components that share a list and may still be similar.

    Most pairs of a large group are ruled out without looking at them one by one. Both
    documents are measured once against their list's centre. They can share no more than
    the smaller of their parts inside the centre, plus the smaller of their parts outside
    it, where shingles that only one document has do not count.
    """
    entries = (listed.join(components, "id", "left")
               .select("id", "own_values", "rare", F.coalesce("component", "id").alias("component"))
               .withColumn("value", F.explode("rare")))
    split = (entries.groupBy("value")
             .agg(F.min("component").alias("low"), F.max("component").alias("high"),
                  F.min(F.struct("own_values", "id")).alias("central"))
             .where("low < high")
             .select("value", F.col("central.id").alias("centre"), F.col("central.own_values").alias("fewest")))
    entries = saved(entries.join(split, "value").where(F.col("own_values") + F.col("fewest") <= UNSHARED),
                    "open-lists")

    own = own_shingles(sets.join(entries.select("id").distinct(), "id", "left_semi"))
    size, shared = F.col("size_a"), F.col("shared")
    measured = (overlaps(entries.select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct(), sets)
                .join(own.withColumnRenamed("id", "a"), "a", "left")
                .select(F.col("a").alias("id"), F.col("b").alias("centre"), size.alias("size"), shared.alias("inside"),
                        F.greatest(F.lit(0), size - shared - F.coalesce("own", F.lit(0))).alias("outside")))
    entries = saved(entries.join(measured, ["id", "centre"]), "measured-lists")

    one, other = (entries.select("value", *(F.col(name).alias(f"{name}_{side}") for name in (
        "id", "component", "size", "inside", "outside", "own_values", "rare"))) for side in "ab")
    most = F.least("inside_a", "inside_b") + F.least("outside_a", "outside_b")
    return (one.join(other, "value")
            .where((F.col("id_a") < F.col("id_b")) & (F.col("component_a") != F.col("component_b"))
                   & similar(F.col("size_a"), F.col("size_b"), most)
                   & (F.col("own_values_a") + F.col("own_values_b") <= UNSHARED)
                   # Each pair comes from one of its common lists only.
                   & (F.array_min(F.array_intersect("rare_a", "rare_b")) == F.col("value")))
            .select(F.col("id_a").alias("a"), F.col("id_b").alias("b")))


def connected(links: DataFrame) -> DataFrame:
    """id and the smallest id that links lead to, for every id with a link.

    Each round points all neighbours of a node at the smallest among them, first
    the larger ones and then the smaller ones, until every node points at its
    component's smallest (Kiveris et al., 2014).
    """
    def pointed(edges: DataFrame, larger: bool) -> DataFrame:
        """Edges lead from b to a smaller a."""
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger \
            else edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
        lowest = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        moved = both.join(lowest, "a").select(F.col("least").alias("a"), F.col("a").alias("node"), "b")
        moved = moved.where(F.col("b") > F.col("node")).select("a", "b") if larger \
            else moved.select("a", "b").unionByName(moved.select("a", F.col("node").alias("b")))
        return moved.where("a < b").distinct()

    edges = saved(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                  .where("a < b").distinct(), "links")
    state = None
    while True:
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return edges.select(F.col("b").alias("id"), F.col("a").alias("component"))
        state = new
        edges = saved(pointed(pointed(edges, larger=True), larger=False), "links")


def near_duplicates(documents: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """Each document's number of shingles and its component: the smallest doc_id that links lead to.

    Documents are linked from a Jaccard similarity of 0.8 of their sets of ``size``-word
    shingles. Those without words are linked with nothing; a null text has none. Rows
    that share a doc_id count as linked, rows without doc_id as documents without
    copies. Other columns are ignored, and no rows give no rows.
    """
    own = saved(signatures(documents, size), "shingle-sketches")
    classes = saved(own.where("n_shingles > 0 and doc_id is not null").groupBy("set_key")
                    .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"),
                         F.first("sketch").alias("sketch")), "shingle-classes")
    listed = saved(rare_values(classes), "inverted-lists")
    sketches = classes.join(listed.select("id"), "id", "left_semi").select("id", "sketch")
    sets = saved(full_sets(documents.join(listed.select(F.col("id").alias("doc_id")), "doc_id", "left_semi"), size)
                 .dropDuplicates(["id"]), "shingle-sets")

    # The document with the fewest values of its own is nearest to what its list has in common.
    entries = listed.select("id", "own_values", F.explode("rare").alias("value"))
    centres = entries.groupBy("value").agg(F.min(F.struct("own_values", "id"))["id"].alias("centre"))
    first = (entries.join(centres, "value").where("id <> centre")
             .select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct())
    links = saved(verified(first, sketches, sets), "links")
    components = connected(links)

    second = saved(open_pairs(listed, components, sets), "pairs")
    components = connected(links.unionByName(verified(second, sketches, sets)))

    named = (classes.select("set_key", "id").join(components, "id", "left")
             .select("set_key", F.coalesce("component", "id").alias("component")))
    return (own.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def without_near_duplicates(documents: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each component; columns stay as they are.

    Of rows that share a doc_id one stays, too.
    """
    dropped = near_duplicates(documents, size).where("doc_id <> component_id").select("doc_id")
    kept = documents.join(dropped, "doc_id", "left_anti").select(documents.columns)
    repeated = (documents.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("rows"))
                .where("rows > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(documents.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(documents.columns).union(once)
