"""Removing long passages that occur elsewhere in the corpus, byte for byte.

Every byte goes that lies in a string of 200 bytes which also starts anywhere
else. Sorting all suffixes of the corpus would tell which strings repeat, but is
far larger than the corpus. As in blockwise suffix sorting with a difference
cover, only few suffixes are ever sorted, one bucket at a time:

1. A difference cover picks about a tenth of all positions, so that any two
   positions reach picked ones by the same short step. Only where the strings at
   picked positions repeat can a long string repeat.
2. Long repeats are settled by the cover alone: where a longer string at a picked
   position repeats, all strings inside it do. One copy of it stands for all.
3. What lies near the ends of repeats is sorted together with those single copies.

Suffixes are told apart by 64-bit hashes of the strings they begin with, since only
their equality counts here. A bucket holds the hashes of one range.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.batches import slices, utf8_of
from revlens.llm.hashing import WindowHashes
from revlens.session import new_work_dir

REPEAT_BYTES = 200
#: A difference cover: every difference modulo PERIOD is one of two of these numbers.
PERIOD = 91
COVER = [0, 1, 3, 9, 27, 49, 56, 61, 77, 81]
BLOCK_BYTES = 2 << 20
#: Bytes of the corpus for each bucket; a task sorts one bucket.
BUCKET_BYTES = 16 << 20

Answer = tuple[np.ndarray, np.ndarray]
Steps = Generator[np.ndarray, Answer, np.ndarray]


def around(places: np.ndarray, before: int, after: int, size: int) -> np.ndarray:
    """Marks all positions from ``before`` places ahead of one of ``places`` to ``after`` behind it."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, np.maximum(places - before, 0), 1)
    np.add.at(change, np.minimum(places + after + 1, size), -1)
    return np.cumsum(change[:-1]) > 0


def repeated_windows(data: np.ndarray, begins: np.ndarray) -> Steps:
    """Marks the positions where a repeated string of full length starts.

    Yields hashes, and is sent for each whether it occurs elsewhere in the corpus,
    and whether this block is the one that stands for all with that hash.
    """
    size = len(data)
    hashes, position = WindowHashes(data), np.arange(size)
    room = np.repeat(begins[1:], np.diff(begins)) - position
    picked = np.zeros(PERIOD, bool)
    picked[COVER] = True

    short = REPEAT_BYTES - PERIOD + 1
    cover = np.flatnonzero(np.resize(picked, size) & (room >= short)) if size else position
    shared, _ = yield hashes.of(cover, cover + short)
    cover = cover[shared]

    longer = cover[room[cover] >= REPEAT_BYTES + PERIOD - 1]
    shared, first = yield hashes.of(longer, longer + REPEAT_BYTES + PERIOD - 1)
    repeated = around(longer[shared], 0, PERIOD - 1, size)
    standing = around(longer[shared & first], 0, PERIOD - 1, size)

    near = around(cover, PERIOD - 1, 0, size) & (room >= REPEAT_BYTES)
    rest = np.flatnonzero(near & ~repeated | standing)
    shared, _ = yield hashes.of(rest, rest + REPEAT_BYTES)
    repeated[rest[shared]] = True
    return repeated


ROUNDS = 3


class Question:
    """The distinct hashes of a block in order, and how they fall into buckets."""

    def __init__(self, hashes: np.ndarray, buckets: int) -> None:
        self.distinct, self._inverse, self._counts = np.unique(hashes, return_inverse=True, return_counts=True)
        bucket = ((self.distinct >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
        self.edges = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))

    def answered(self, answers: dict[int, bytes]) -> Answer:
        """For each hash whether another place holds it, and whether this block stands for it."""
        shared, first = self._counts > 1, np.zeros(len(self.distinct), bool)
        for bucket, bits in answers.items():
            size = self.edges[bucket + 1] - self.edges[bucket]
            told = np.unpackbits(np.frombuffer(bits, np.uint8), count=2 * size).astype(bool)
            part = slice(self.edges[bucket], self.edges[bucket + 1])
            shared[part] |= told[:size]
            first[part] = told[size:]
        return shared[self._inverse], first[self._inverse]


def replayed(steps: Steps, answers: list[dict[int, bytes]], buckets: int) -> Question | np.ndarray:
    """The next question after the given answers, or the final marks."""
    question = Question(next(steps), buckets)
    for round_answers in answers:
        try:
            question = Question(steps.send(question.answered(round_answers)), buckets)
        except StopIteration as done:
            return done.value
    return question


def by_round(answers: list[dict] | None, rounds: int) -> list[dict[int, bytes]]:
    found: list[dict[int, bytes]] = [{} for _ in range(rounds)]
    for answer in answers or []:
        found[answer["round"]][answer["bucket"]] = answer["bits"]
    return found


def text_blocks(documents: DataFrame) -> DataFrame:
    """Documents gathered into blocks and saved so that joins on the block move no text."""
    spark = documents.sparkSession
    kind = dict(documents.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(slices(batches, "text", BLOCK_BYTES)):
            data, begins = utf8_of(batch.column("text"))
            ids = batch.column("doc_id")
            yield pa.RecordBatch.from_arrays(
                [pa.array([(TaskContext.get().partitionId() << 32) + number]),
                 pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                 pa.array([begins.tolist()], pa.list_(pa.int64())),
                 pa.array([len(data)]), pa.array([pa.compress(data, "zstd", asbytes=True)], pa.binary())],
                names=["block", "doc_ids", "begins", "size", "text"])

    blocks = documents.select("doc_id", "text").mapInArrow(
        run, f"block long, doc_ids array<{kind}>, begins array<long>, size long, text binary")
    name = f"text_blocks_{uuid4().hex}"
    (blocks.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block")
     .option("path", new_work_dir(spark, "text-blocks")).saveAsTable(name))
    saved = spark.table(name)
    # The catalog is only needed to tell how the files are bucketed; they stay where they are.
    spark.sql(f"DROP TABLE {name}")
    return saved


def block_text(row: dict) -> tuple[np.ndarray, np.ndarray]:
    data = pa.decompress(row["text"], row["size"], "zstd") if row["size"] else b""
    return np.frombuffer(data, np.uint8), np.array(row["begins"], np.int64)


def with_answers(blocks: DataFrame, answers: DataFrame | None) -> DataFrame:
    if answers is None:
        return blocks.withColumn("answers", F.lit(None).cast("array<struct<round:int,bucket:int,bits:binary>>"))
    gathered = answers.groupBy("block").agg(F.collect_list(F.struct("round", "bucket", "bits")).alias("answers"))
    return blocks.join(gathered.hint("shuffle_hash"), "block", "left")


def asked(blocks: DataFrame, answers: DataFrame | None, number: int, buckets: int) -> DataFrame:
    """One round: every block's hashes go to their buckets, and the buckets tell which are shared."""
    # The first round only narrows the search, so half of each hash is enough.
    width = "<u4" if number == 0 else "<u8"

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (row for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
                question = replayed(repeated_windows(*block_text(row)), by_round(row["answers"], number), buckets)
                edges = question.edges
                used = np.flatnonzero(np.diff(edges))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used.astype(np.int32)), pa.array(np.full(len(used), row["block"])),
                     pa.array([question.distinct[edges[i]:edges[i + 1]].astype(width).tobytes() for i in used],
                              pa.binary())], names=["bucket", "block", "hashes"])

    def sort(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(value.as_buffer(), width) for value in table.column("hashes")]
        hashes = np.concatenate(parts)
        order = np.argsort(hashes, kind="stable")
        same = hashes[order[1:]] == hashes[order[:-1]]
        told = np.zeros((2, len(hashes)), bool)
        told[0, order[1:][same]] = True
        told[0, order[:-1][same]] = True
        told[1, order[np.concatenate([[True], ~same])]] = True
        ends = np.cumsum([len(part) for part in parts])
        bits = [np.packbits(part).tobytes() for part in np.split(told, ends[:-1], axis=1)]
        return pa.table({"block": table.column("block"), "round": pa.array([number] * len(bits), pa.int32()),
                         "bucket": pa.array([key[0].as_py()] * len(bits), pa.int32()),
                         "bits": pa.array(bits, pa.binary())})

    questions = with_answers(blocks, answers).select("block", "begins", "size", "text", "answers").mapInArrow(
        ask, "bucket int, block long, hashes binary")
    return questions.groupBy("bucket").applyInArrow(sort, "block long, round int, bucket int, bits binary")


def without_repeats(documents: DataFrame) -> DataFrame:
    """Each document's bytes without repeated passages, and the spans that were removed.

    Returns doc_id, n_bytes, spans (start and end in bytes) and kept. Strings are
    judged on the whole input and never cross documents. Null texts are empty, rows
    that share a doc_id are texts of their own, other columns are ignored.
    """
    blocks = text_blocks(documents)
    buckets = (blocks.agg(F.sum("size")).first()[0] or 0) // BUCKET_BYTES + 1
    spark, folder = documents.sparkSession, new_work_dir(documents.sparkSession, "shared-hashes")
    answers = None
    for number in range(ROUNDS):
        asked(blocks, answers, number, buckets).write.parquet(f"{folder}/round={number}")
        answers = spark.read.parquet(*(f"{folder}/round={i}" for i in range(number + 1)))
    kind = dict(documents.dtypes)["doc_id"]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                data, begins = block_text(row)
                starts = np.flatnonzero(replayed(repeated_windows(data, begins),
                                                 by_round(row["answers"], ROUNDS), buckets))
                gone = around(starts, 0, REPEAT_BYTES - 1, len(data))
                spans, kept = [], []
                for start, end in zip(begins[:-1], begins[1:], strict=True):
                    edges = np.flatnonzero(np.diff(gone[start:end], prepend=False, append=False)).tolist()
                    spans.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)])
                    kept.append(data[start:end][~gone[start:end]].tobytes())
                ids = batch.column("doc_ids").slice(i, 1).flatten()
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.diff(begins)),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                     pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "spans", "kept"])

    return with_answers(blocks, answers).mapInArrow(
        remove, f"doc_id {kind}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
