"""The Merkle manifest against trees built one node at a time."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from revlens.llm.manifest import corpus_manifest, folded, leaf_hash, proof_hash

# The columns hash, tree and path clash with names that the operator makes.
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, hash string, tree int, path int"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and the siblings before and after each leaf's ancestors."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(place):
            first = at - at % 3
            paths[leaf].append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + 3])))
        place = [at // 3 for at in place]
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def expected(rows: list[tuple]) -> set[tuple]:
    by_source = defaultdict(list)
    for row in rows:
        fields = ("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row[:5])
        by_source[row[1]].append((row[0] is not None, row[0] or 0, digest(*fields), row[0]))
    sources = sorted(by_source, key=lambda source: (source is not None, (source or "").encode()))
    trees = [tree([leaf[2] for leaf in sorted(by_source[source], key=lambda leaf: leaf[:3])]) for source in sources]
    root, above = tree([subroot for subroot, _ in trees])
    return {(leaf[3], leaf[2], subroot, root, tuple(path + rest))
            for source, (subroot, paths), rest in zip(sources, trees, above, strict=True)
            for leaf, path in zip(sorted(by_source[source], key=lambda leaf: leaf[:3]), paths, strict=True)}


def documents(sizes: dict[str | None, int]) -> list[tuple]:
    rows = [(i * 7 % 1000, source, "en" if i % 3 else None, i, f"text é\n{i}", "h", 1, 1)
            for source, size in sizes.items() for i in range(size)]
    return rows


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_one_built_node_by_node(spark, levels):
    rows = documents({"large": 120, "b": 28, "é": 27, "Z": 3, "": 1, None: 10, "one": 1})
    rows += rows[:3] + [(None, "b", None, None, None, None, None, None), (5, "b", "", 0, "", "", 0, 0),
                        (6, "b", "x", 9, "long " * 50_000, "", 0, 0)]
    found = corpus_manifest(spark.createDataFrame(rows, SCHEMA).repartition(6), levels=levels).collect()
    assert len(found) == len(rows)
    assert {(*row[:4], tuple(map(tuple, row["path"]))) for row in found} == expected(rows)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 4}, {"a": 1, "b": 1}])
def test_proofs_tell_changed_documents(spark, sizes):
    rows = documents(sizes)
    changed = F.when(F.col("doc_id") == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = corpus_manifest(spark.createDataFrame(rows, SCHEMA).withColumn("got", leaf_hash(text=changed)), ["got"])
    for row in found.select("*", folded(F.col("got"), F.col("path")).alias("top"), proof_hash(F.col("path")).alias("proof")).collect():
        assert (row["top"] == row["root"]) == (row["doc_id"] != 0)
        assert row["proof"] == digest(*(text for step in row["path"] for text in step))


def test_no_documents(spark):
    assert corpus_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
