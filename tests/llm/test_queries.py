"""The corpus queries over whole sample tables, against plain Python versions of what they return."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from revlens.llm import queries
from tests.conftest import tables_dir

GAPS = " \t\n\v\f\r"


def read(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_text_counts_of_whole_documents(spark, sf):
    found = {row["doc_id"]: row for row in queries.document_quality(spark, tables_dir(sf)).collect()}
    documents = read(tables_dir(sf), "documents")
    assert len(found) == len({row["doc_id"] for row in documents})
    for document in documents:
        text, row = document["text"] or "", found[document["doc_id"]]
        words = text.translate(dict.fromkeys(map(ord, GAPS), " ")).split(" ")
        words = [word for word in words if word]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + step for i, window in enumerate(zip(words, words[1:], words[2:])) if windows[window] > 1 for step in range(3)}
        lines = [line for line in text.split("\n") if line.strip(GAPS)]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), sum(char in "#*$%&|<>" for char in text), len(lines) - len(set(lines)), len(repeated))
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert row["base_failed"] == failed and not (failed and row["kept"])


def test_quality_verdicts_follow_the_labels(spark):
    labels = {row["doc_id"]: row["quality"] for row in read(tables_dir("sf0.01"), "labels")}
    judged = [(labels[row["doc_id"]], row["kept"]) for row in queries.document_quality(spark, tables_dir("sf0.01")).collect()
              if row["doc_id"] in labels and not row["base_failed"]]
    assert sum(kept == (label == 1) for label, kept in judged) > 0.95 * len(judged) > 0


def test_tokens_of_each_line(spark):
    folder = tables_dir("sf0.001")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = Counter({(row["doc_id"], row["section"]): row["tokens"] for row in queries.line_token_counts(spark, folder).collect()})
    expected = Counter()
    for document in read(folder, "documents"):
        text = document["text"] or ""
        for start, _ in tokenizer.encode(text, add_special_tokens=False).offsets:
            expected[document["doc_id"], text.count("\n", 0, start)] += 1
    assert +found == expected


def test_scores_never_learn_from_held_out_labels(spark, scratch):
    folder = tables_dir("sf0.01")
    for name in ("documents", "pages"):
        os.symlink(f"{folder}/{name}.parquet", f"{scratch}/{name}.parquet")
    held_out = queries.held_out(queries.F.col("doc_id"))
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    # Made-up labels: those of the held-out documents are turned round.
    labels.withColumn("toxic", queries.F.when(held_out, 1 - labels["toxic"]).otherwise(labels["toxic"])) \
        .write.parquet(f"{scratch}/labels.parquet")
    scores = [{row["doc_id"]: row for row in queries.toxicity_scores(spark, where).collect()} for where in (folder, scratch)]
    assert {key: row["score"] for key, row in scores[0].items()} == pytest.approx({key: row["score"] for key, row in scores[1].items()})
    assert all(row["held_out"] == (zlib.crc32(str(key).encode()) % 3 == 1) and row["predicted"] == (row["score"] >= 0.7)
               and 0 <= row["score"] <= 1 for key, row in scores[0].items())
    told = {row["doc_id"]: row["toxic"] for row in read(folder, "labels") if scores[0][row["doc_id"]]["held_out"]}
    caught = [scores[0][key]["predicted"] for key, toxic in told.items() if toxic]
    assert sum(caught) >= 0.8 * len(caught) and sum(scores[0][key]["predicted"] for key, toxic in told.items() if not toxic) <= 0.02 * len(told)


def test_surrogates_change_only_documents_with_personal_data(spark):
    texts = {row["doc_id"]: row["text"] for row in read(tables_dir("sf0.01"), "documents")}
    found = queries.surrogate_documents(spark, tables_dir("sf0.01")).collect()
    assert len(found) == len(texts)
    changed = {row["doc_id"] for row in found if row["text"] != texts[row["doc_id"]]}
    assert changed == {row["doc_id"] for row in found if row["n_replaced"]} and 0 < len(changed) < 0.2 * len(texts)
    assert all(len(row["text"]) == len(texts[row["doc_id"]]) for row in found if row["doc_id"] in changed)
