"""Order MinHash fingerprints: likeness that follows edit distance, not only shared words.

Every k-mer of a text is numbered by its occurrence, so repeats count. For each
of the fingerprint's components the k-mers are ordered by their hash, read as a
circle from that component's own starting point. The smallest few are taken,
put back into text order, and hashed as one tuple. Two texts agree in a
component if they hold the same k-mers in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.llm.batches import slices, utf8_of
from revlens.llm.hashing import mixed

KMER_BYTES = 8
COMPONENTS = 64
TUPLE = 2
STARTS = np.arange(COMPONENTS, dtype=np.uint64) * np.uint64(2**64 // COMPONENTS)


def fingerprint(text: np.ndarray) -> str:
    """Fingerprint of one text's UTF-8 bytes, as hexadecimal digits.

    A text shorter than a k-mer is one k-mer, filled up with zero bytes; the
    empty text has a fingerprint of its own that no other text is like.
    """
    if len(text) == 0:
        return "0" * (8 * COMPONENTS)
    if len(text) < KMER_BYTES:
        text = np.concatenate([text, np.zeros(KMER_BYTES - len(text), np.uint8)])
    text = np.ascontiguousarray(text)
    n = len(text) - KMER_BYTES + 1
    hashes = mixed(np.ndarray((n,), "<u8", text, strides=(1,)) + np.uint64(0x9E3779B97F4A7C15))
    places = np.uint64(n.bit_length())
    low = (np.uint64(1) << places) - np.uint64(1)
    position = np.arange(n, dtype=np.uint64)

    # Equal k-mers become neighbours, in text order; the n-th of them gets number n.
    order = np.sort((hashes & ~low) | position)
    kmer = order >> places
    first = np.concatenate([[True], kmer[1:] != kmer[:-1]])
    index = np.arange(n)
    number = index - np.maximum.accumulate(np.where(first, index, 0))
    again = np.flatnonzero(number)
    where = (order[again] & low).astype(np.int64)
    hashes[where] = mixed(hashes[where] + number[again].astype(np.uint64))

    order = np.sort((hashes & ~low) | position)
    chosen = (np.searchsorted(order, STARTS)[:, None] + np.arange(TUPLE)) % n
    places_in_text = np.sort((order[chosen] & low).astype(np.int64), axis=1)
    joined = np.zeros(COMPONENTS, np.uint64)
    for column in hashes[places_in_text].T:
        joined = mixed(joined * np.uint64(31) + column)
    # Zero is left to the empty text.
    return np.maximum(joined >> np.uint64(32), np.uint64(1)).astype(">u4").tobytes().hex()


def with_fingerprints(texts: DataFrame, named: Mapping[str, str]) -> DataFrame:
    """Replace text columns by fingerprints; ``named`` maps each new column to its text column.

    All other columns pass through. A null text counts as empty. Within a batch
    equal texts are computed once, so columns that repeat each other's texts cost little.
    """
    rest = [field for field in texts.schema.fields if field.name not in set(named.values())]
    if clash := {field.name for field in rest} & set(named):
        raise ValueError(f"columns exist already: {sorted(clash)}")
    schema = T.StructType([*rest, *(T.StructField(name, T.StringType()) for name in named)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, next(iter(named.values()))):
            known: dict[bytes, str] = {}
            made = []
            for source in named.values():
                data, begins = utf8_of(batch.column(source))
                values = []
                for start, end in zip(begins[:-1], begins[1:], strict=True):
                    text = data[start:end]
                    key = text.tobytes()
                    if key not in known:
                        known[key] = fingerprint(text)
                    values.append(known[key])
                made.append(pa.array(values, pa.string()))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(field.name) for field in rest), *made],
                names=[field.name for field in schema.fields])

    return texts.mapInArrow(run, schema)


def likeness(one: Column, other: Column) -> Column:
    """Share of equal components of two fingerprints, from 0 to 1."""
    same = F.aggregate(
        F.sequence(F.lit(0), F.lit(COMPONENTS - 1)), F.lit(0),
        lambda total, i: total + (F.substring(one, i * 8 + 1, F.lit(8))
                                  == F.substring(other, i * 8 + 1, F.lit(8))).cast("int"))
    return same / F.lit(float(COMPONENTS))
