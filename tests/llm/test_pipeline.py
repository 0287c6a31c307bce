"""The whole pipeline on made-up documents: odd rows, copies, and columns with any names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, topic int, toxicity int, probability int"


def tables(spark, folder: str, rows: list[tuple]) -> str:
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(row[0], int("grumblish" in (row[1] or ""))) for row in rows if row[0] is not None and row[0] < 150]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdeo", k=rng.randint(2, 7))) for _ in range(500)]
    texts = [" ".join(rng.choices(words, k=rng.randint(30, 120))) for _ in range(200)]
    # Every fourth labelled text is toxic by a made-up insult.
    texts = [f"{text} grumblish" if i % 4 == 0 else text for i, text in enumerate(texts)]
    texts[151:154] = [texts[150]] * 2 + [texts[150] + " more"]
    texts[155] = f"{texts[155]} write to ann.lee@mail.example.com"
    made = [(i, text, "en" if i % 3 else "de", f"s{i % 4}", len(text), "x", 5, 6, 7) for i, text in enumerate(texts)]
    odd = [(500, None, None, None, None, None, None, None, None), (501, "", "", "", 0, "", 0, 0, 0),
           (None, "no id " * 20, "en", "s1", 9, None, 1, 1, 1), (502, "long " * 60_000, "en", "s1", 9, "x", 1, 1, 1)]
    return made + odd + [made[157], made[157]]


def test_each_stage_keeps_columns_and_clean_documents(spark, tmp_path_factory, rows):
    folder = tables(spark, str(tmp_path_factory.mktemp("corpus")), rows)
    documents, seen = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents = corpus_pipeline.saved(stage(spark, documents, folder), "test-stage")
        assert documents.schema.simpleString() == spark.createDataFrame([], SCHEMA).schema.simpleString()
        seen[name] = documents.collect()
    kept = {name: [row["doc_id"] for row in found] for name, found in seen.items()}
    toxic = {row[0] for row in rows if "grumblish" in (row[1] or "")}
    assert not toxic & set(kept["toxicity"]) and len(kept["toxicity"]) == len(rows) - len(toxic)
    copies = kept["near duplicates"]
    assert len({150, 151, 152, 153} & set(copies)) == 1 and copies.count(157) == 1 and copies.count(None) == 1
    assert len(copies) == len(set(copies))
    changed = {row["doc_id"]: row["text"] for row in seen["personal data"]}
    before = {row["doc_id"]: row["text"] for row in seen["near duplicates"]}
    assert {key for key in before if before[key] != changed[key]} == {155}
    assert set(kept["source mix"]) < set(copies)
    # Other columns pass through unchanged.
    assert all(tuple(row)[5:] in {own[5:] for own in rows} for row in seen["source mix"])


def test_pipeline_packs_what_is_left(spark, tmp_path_factory, rows):
    pieces = corpus_pipeline.run(spark, tables(spark, str(tmp_path_factory.mktemp("corpus")), rows)).collect()
    assert pieces and sum(row["length"] for row in pieces) == sum(row["doc_tokens"] for row in pieces if row["start"] == 0)


def test_no_documents(spark, tmp_path_factory):
    assert corpus_pipeline.run(spark, tables(spark, str(tmp_path_factory.mktemp("corpus")), [])).count() == 0
