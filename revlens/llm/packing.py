"""Packing documents into training sequences of a fixed length.

Documents are dealt at random into groups that a task can hold. In each group
whole stretches of a sequence's length are cut from long documents, and what
remains is packed first-fit decreasing: the largest piece first, into the first
sequence with room for it. A tournament tree over the sequences' free room finds
that one in logarithmic time. At last the emptiest sequences are taken apart and
cut to fill the gaps of the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.encoder import column_encoder, tokenizer_folder

SEQUENCE_TOKENS = 2048
END_ID = 1
GROUP_BYTES = 6 << 20
#: Room left open rather than cut a document for it.
SMALLEST_CUT = 16


class RoomTree:
    """Free room per sequence; each inner node holds the larger room of its two children."""

    def __init__(self, sequences: int, room: int) -> None:
        self._leaves = 1 << max(1, (sequences - 1).bit_length())
        self._room = [room] * (2 * self._leaves)

    def place(self, size: int) -> int:
        """Put a piece into the first sequence with room for it; return that sequence."""
        room, node = self._room, 1
        while node < self._leaves:
            node *= 2
            if room[node] < size:
                node += 1
        sequence = node - self._leaves
        room[node] -= size
        while node > 1:
            node //= 2
            larger = max(room[2 * node], room[2 * node + 1])
            if room[node] == larger:
                break
            room[node] = larger
        return sequence


def packed(sizes: np.ndarray, capacity: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (document, first token, tokens) that hold all ``sizes`` tokens."""
    full = [[(document, at, capacity)] for document, size in enumerate(sizes)
            for at in range(0, size - capacity + 1, capacity)]
    rest = sizes % capacity
    order = np.argsort(-rest, kind="stable")
    order = order[rest[order] > 0]
    if not len(order):
        return full
    tree, sequences = RoomTree(len(order), capacity), []
    for document in order:
        size = int(rest[document])
        sequence = tree.place(size)
        if sequence == len(sequences):
            sequences.append([])
        sequences[sequence].append((int(document), int(sizes[document]) - size, size))

    used = [sum(piece[2] for piece in sequence) for sequence in sequences]
    by_use = sorted(range(len(sequences)), key=lambda i: -used[i])
    fuller, emptier = 0, len(by_use) - 1
    while fuller < emptier:
        target, source = by_use[fuller], by_use[emptier]
        gap = capacity - used[target]
        if gap < SMALLEST_CUT:
            fuller += 1
            continue
        document, at, size = sequences[source].pop()
        moved = min(gap, size)
        sequences[target].append((document, at, moved))
        used[target] += moved
        used[source] -= moved
        if moved < size:
            sequences[source].append((document, at + moved, size - moved))
        if not used[source]:
            emptier -= 1
    return full + [sequence for sequence in sequences if sequence]


def pack_documents(documents: DataFrame, tokenizers: str | None = None,
                   capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID, seed: int = 17) -> DataFrame:
    """One row per piece of a document, with its token ids and its place in a sequence.

    A document is its text's ids and then ``end_id``; a null or empty text is that
    id alone. ``start`` counts the document's ids before the piece, ``offset`` the
    sequence's. ``ids`` holds unsigned little-endian 32-bit ids. Rows with equal or
    null doc_id are packed each for itself. Other columns are ignored, and an empty
    table gives no rows.
    """
    folder = tokenizer_folder(tokenizers)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    groups = total // GROUP_BYTES + 1
    dealt = texts.withColumn("pack", F.pmod(F.xxhash64("doc_id", F.octet_length("text"), F.lit(seed)),
                                            F.lit(groups)))
    kind = dict(documents.dtypes)["doc_id"]

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        ids, begins = column_encoder(folder).encode(table.column("text"))
        sizes = np.diff(begins) + 1
        # Each document's ids are followed by the end id.
        ids = np.insert(ids.astype("<u4"), begins[1:], end_id)
        begins = begins + np.arange(len(begins))
        rows = []
        for number, sequence in enumerate(packed(sizes, capacity)):
            offset = 0
            for document, start, length in sequence:
                rows.append((document, start, length, number, offset))
                offset += length
        document, start, length, number, offset = np.array(rows, np.int64).reshape(-1, 5).T
        contents = [ids[at:at + size].tobytes() for at, size in zip(begins[document] + start, length, strict=True)]
        return pa.table({
            "doc_id": table.column("doc_id").take(pa.array(document)), "start": start, "length": length,
            "doc_tokens": sizes[document], "sequence_id": (key[0].as_py() << 32) + number, "offset": offset,
            "ids": pa.array(contents, pa.binary())})

    return dealt.groupBy("pack").applyInArrow(
        run, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, "
             "offset long, ids binary")
