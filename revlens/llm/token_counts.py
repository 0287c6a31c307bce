"""Token counts per section of a document, from one encoding of the whole text.

Encoding each section alone gives other tokens than the model will see. Here the
whole text is encoded once, and its tokens' character spans are joined to the
sections' spans. A token that crosses a boundary counts where its first character
lies (rule ``first``), or where most of its characters lie, the earlier section on
a tie (rule ``most``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from revlens.llm.batches import slices, utf8_of
from revlens.llm.encoder import column_encoder, tokenizer_folder


def token_spans(ids: np.ndarray, byte_lengths: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First character of each token, and the character after its last one.

    A character whose bytes are shared by tokens counts for each of them.
    """
    ends = np.cumsum(byte_lengths[ids])
    leads = np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)])
    return leads[ends - byte_lengths[ids] + 1] - 1, leads[ends]


def attributed(first: np.ndarray, last: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               rule: str) -> np.ndarray:
    """The section of each token, or -1; sections are sorted and do not overlap."""
    if not len(starts):
        return np.full(len(first), -1)
    section = np.searchsorted(starts, first, side="right") - 1
    section[(section < 0) | (first >= ends[section])] = -1
    if rule == "most":
        for token in np.flatnonzero((section < 0) | (last > ends[section])):
            low = np.searchsorted(ends, first[token], side="right")
            high = np.searchsorted(starts, last[token], side="left")
            if high > low:
                shared = (np.minimum(ends[low:high], last[token])
                          - np.maximum(starts[low:high], first[token]))
                section[token] = low + int(np.argmax(shared))
    return section


def lines_of(text: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, number, start and end (in characters of the batch) of every line of every text.

    A line break belongs to the line it ends.
    """
    points = np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)])
    breaks = np.flatnonzero(text == 10)
    starts = np.concatenate([begins[:-1], breaks + 1])
    row = np.concatenate([np.arange(len(begins) - 1), np.searchsorted(begins, breaks, side="right") - 1])
    order = np.lexsort((starts, row))
    row, starts = row[order], starts[order]
    number = np.arange(len(row)) - np.searchsorted(row, row)
    ends = np.append(starts[1:], len(text))
    return row, number, points[starts], points[ends]


def section_tokens(documents: DataFrame, sections: str | None = None, tokenizers: str | None = None,
                   rule: str = "first") -> DataFrame:
    """One row per document and section with its characters' span and its token count.

    ``sections`` names a column of arrays of (section, start, end) in characters, in
    any order but without overlaps; by default the sections are the text's lines.
    Tokens outside all sections are counted in one row more, whose section is null,
    if there are any. Null texts are empty and null arrays have no sections. Other
    columns are ignored, and no rows give no rows.
    """
    if rule not in ("first", "most"):
        raise ValueError(f"unknown rule: {rule}")
    folder = tokenizer_folder(tokenizers)
    kind = dict(documents.dtypes)["doc_id"]
    names = ["doc_id", "section", "start", "end", "tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = column_encoder(folder)
        for batch in slices(batches, "text"):
            # Positions count through all texts of the batch, so one join serves them all.
            ids, _ = encoder.encode(batch.column("text"))
            text, begins = utf8_of(batch.column("text"))
            base = np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)])[begins]
            first, last = token_spans(ids, encoder.byte_lengths, text)
            if sections is None:
                row, number, start, end = lines_of(text, begins)
            else:
                column = batch.column(sections)
                lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy().astype(np.int64)
                row = np.repeat(np.arange(batch.num_rows), lengths)
                number, start, end = (column.flatten().field(i).to_numpy(zero_copy_only=False).astype(np.int64)
                                      for i in range(3))
                start, end = start + base[row], end + base[row]
                order = np.lexsort((end, start, row))
                row, number, start, end = row[order], number[order], start[order], end[order]
            section = attributed(first, last, start, end, rule)
            tokens = np.bincount(section[section >= 0], minlength=len(row))
            rest = np.bincount(np.searchsorted(base, first[section < 0], side="right") - 1,
                               minlength=batch.num_rows)
            more = np.flatnonzero(rest)
            null = np.concatenate([np.zeros(len(row), bool), np.ones(len(more), bool)])
            spans = [np.concatenate([values, np.zeros(len(more), np.int64)]).astype(np.int32)
                     for values in (number, start - base[row], end - base[row])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(np.concatenate([row, more]))),
                 *(pa.array(values, mask=null) for values in spans),
                 pa.array(np.concatenate([tokens, rest[more]]).astype(np.int64))], names=names)

    return (documents.select("doc_id", "text", *([sections] if sections else []))
            .mapInArrow(run, f"doc_id {kind}, section int, start int, end int, tokens long"))
