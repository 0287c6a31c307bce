"""Chat formatting: conversations as one training text each, with the spans that carry loss.

Turns are joined under a template of three control strings. Inside roles and
texts every ``<|`` gets a backslash more, so a control string can only come from
the template, and reading back takes the backslash away again.

The texts are put together by columns: numpy computes each part's length and
place, and all parts of a batch are copied into one buffer of the final size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.batches import ranges, utf8_of

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
FORMATTED = "conv_id {id}, n_turns long, formatted string, loss array<struct<start:int,end:int>>"
TURNS_AT_ONCE = 5_000


def escaped(column: pa.Array) -> pa.Array:
    """Put one more backslash into every ``<|``, ``<\\|`` and so on."""
    return pc.replace_substring_regex(column, r"<(\\*)\|", r"<\\\1|")


def unescaped(text: str) -> str:
    """Take away the backslash that ``escaped`` put in."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def assemble(role: pa.Array, text: pa.Array, per_conversation: np.ndarray,
             learned: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Formatted conversations, and for each the code-point spans of its learned turns' texts."""
    parts = [np.frombuffer(TURN.encode(), np.uint8), utf8_of(escaped(role)),
             np.frombuffer(TEXT.encode(), np.uint8), utf8_of(escaped(text)),
             np.frombuffer(END.encode(), np.uint8)]
    turns = len(role)
    lengths = np.stack([np.diff(part[1]) if isinstance(part, tuple)
                        else np.full(turns, len(part)) for part in parts], axis=1)
    ends = np.cumsum(lengths.ravel()).reshape(lengths.shape)
    starts = ends - lengths
    out = np.empty(int(ends[-1, -1]) if turns else 0, np.uint8)
    for part, start, length in zip(parts, starts.T, lengths.T, strict=True):
        content = part[0] if isinstance(part, tuple) else np.tile(part, turns)
        out[ranges(start, length)] = content

    last = np.cumsum(per_conversation)
    turn_ends = np.concatenate([[0], ends[:, -1]])
    begins = turn_ends[np.concatenate([[0], last])]
    formatted = pa.Array.from_buffers(
        pa.string(), len(per_conversation),
        [None, pa.py_buffer(begins.astype(np.int32)), pa.py_buffer(out)])

    points = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])
    conversation = np.repeat(np.arange(len(per_conversation)), per_conversation)
    base = points[begins[conversation]]
    spans = pa.StructArray.from_arrays(
        [pa.array((points[starts[learned, 3]] - base[learned]).astype(np.int32)),
         pa.array((points[ends[learned, 3]] - base[learned]).astype(np.int32))],
        names=["start", "end"])
    counts = np.bincount(conversation[learned], minlength=len(per_conversation))
    loss = pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), spans)
    return formatted, loss


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: its formatted text and the spans the loss covers.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by turn (null
    first), then role and text, and repeated rows all stay. Null roles and texts
    are empty. The spans count code points and cover exactly the texts of
    ``learned_role``. Other columns are ignored; no rows give no rows.
    """
    kind = dict(turns.dtypes)["conv_id"]
    gathered = (turns.groupBy("conv_id")
                .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pc.list_value_length(batch.column("turns")).to_numpy().astype(np.int64)
            group = np.cumsum(counts) // TURNS_AT_ONCE
            edges = np.flatnonzero(np.diff(group, prepend=-1))
            for start, end in zip(edges, [*edges[1:], batch.num_rows], strict=True):
                part = batch.slice(start, end - start)
                rows = part.column("turns").flatten()
                role, text = (pc.fill_null(rows.field(name), "") for name in ("role", "text"))
                learned = np.flatnonzero(pc.equal(role, learned_role).to_numpy(zero_copy_only=False))
                formatted, loss = assemble(role, text, counts[start:end], learned)
                yield pa.RecordBatch.from_arrays(
                    [part.column("conv_id"), pa.array(counts[start:end]), formatted, loss],
                    names=["conv_id", "n_turns", "formatted", "loss"])

    return gathered.mapInArrow(run, FORMATTED.format(id=kind))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs that a formatted conversation holds."""
    turns = []
    for turn in formatted.split(TURN)[1:]:
        role, text = turn.removesuffix(END).split(TEXT)
        turns.append((unescaped(role), unescaped(text)))
    return turns


def read_back(conversations: DataFrame) -> DataFrame:
    """Turns and learned text of each conversation, read from its formatted text and spans."""
    kind = dict(conversations.dtypes)["conv_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            yield pa.RecordBatch.from_pylist([
                {"conv_id": row["conv_id"],
                 "turns": [{"role": role, "text": text} for role, text in read_turns(row["formatted"])],
                 "learned": "".join(unescaped(row["formatted"][span["start"]:span["end"]])
                                    for span in row["loss"]),
                 "formatted_chars": len(row["formatted"])} for row in rows],
                schema=pa.schema([
                    ("conv_id", batch.schema.field("conv_id").type),
                    ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                    ("learned", pa.string()), ("formatted_chars", pa.int64())]))

    return conversations.mapInArrow(
        run, f"conv_id {kind}, turns array<struct<role:string,text:string>>, "
             "learned string, formatted_chars long")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and describe what was read by lengths and hashes."""
    back = read_back(format_conversations(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
