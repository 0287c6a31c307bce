"""Byte-pair encoding of whole columns, each distinct word encoded once.

A space that is followed by a visible character always begins a new piece of
the vocabulary's split pattern, so a text may be cut there and its parts encoded
apart. Most words repeat, and their ids are remembered.
"""

from __future__ import annotations

import base64
import os
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from revlens.llm.batches import ranges, slices, texts_of

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: The split pattern published with the vocabulary.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The vocabulary's one special token, which has its id wherever it stands in a text.
SPECIAL = {"<|endoftext|>": 50256}
WHITE = r"[\s\x0b\x{85}\p{Z}]"
#: A space between white space (or the end) on both sides, where cutting could change the ids.
UNSAFE_CUT = rf"{WHITE} (?:{WHITE}|$)"
#: Words that would join the white space before them.
UNSAFE_WORD = rf"^(?:{WHITE}|$)"
#: Words whose ids are remembered, at most.
KNOWN_WORDS = 500_000
#: Text bytes whose words are looked up at a time; this takes many times the memory of the ids.
STEP_BYTES = 2 << 20


def tokenizer_folder(folder: str | None = None) -> str:
    """The given folder, or the one that ``TOKENIZER_DIR`` names."""
    return folder or os.environ["TOKENIZER_DIR"]


class ColumnEncoder:
    """Encodes text columns."""

    def __init__(self, folder: str) -> None:
        with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks,
                                           special_tokens=SPECIAL)
        ranks |= {word.encode(): rank for word, rank in SPECIAL.items()}
        self.byte_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for word, rank in ranks.items():
            self.byte_lengths[rank] = len(word)
        self._forget()

    def _ids(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, allowed_special="all").astype(np.uint16)

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._flat, self._lengths = np.zeros(0, np.uint16), np.zeros(0, np.int64)

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """Each word's place among the remembered ones; new words are encoded after a space."""
        if len(self._words) > KNOWN_WORDS:
            self._forget()
        new = words.filter(pc.is_null(pc.index_in(words, value_set=self._words)))
        if len(new):
            alone = pc.match_substring_regex(new, UNSAFE_WORD)
            joined, others = new.filter(pc.invert(alone)), new.filter(alone)
            ids = self._ids(" " + " ".join(joined.to_pylist())) if len(joined) else np.zeros(0, np.uint16)
            ends = np.cumsum(pc.binary_length(joined).to_numpy().astype(np.int64) + 1)
            found = np.searchsorted(np.cumsum(self.byte_lengths[ids]), ends, side="right")
            singles = [self._ids(" " + word) for word in others.to_pylist()]
            self._words = pa.concat_arrays([self._words, joined, others])
            self._flat = np.concatenate([self._flat, ids, *singles])
            self._lengths = np.concatenate(
                [self._lengths, np.diff(found, prepend=0), np.array([len(ids) for ids in singles], np.int64)])
        return pc.index_in(words, value_set=self._words).to_numpy()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids begin (one entry more)."""
        texts = pa.RecordBatch.from_arrays([texts_of(column)], names=["text"])
        ids, lengths = [np.zeros(0, np.uint16)], [np.zeros(1, np.int64)]
        for part in slices([texts], "text", STEP_BYTES):
            found, begins = self._encoded(part.column("text"))
            ids.append(found)
            lengths.append(np.diff(begins))
        return np.concatenate(ids), np.cumsum(np.concatenate(lengths))

    def _encoded(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Texts with unusual white space are encoded whole, in place of their first word.
        whole = pc.match_substring_regex(texts, UNSAFE_CUT)
        parts = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        begins = parts.offsets.to_numpy().astype(np.int64)
        begins = begins - begins[0]
        words = parts.flatten()
        first = np.zeros(len(words), bool)
        first[begins[:-1]] = True
        heads = [self._ids(text) for text in
                 pc.if_else(whole, texts, words.filter(pa.array(first))).to_pylist()]
        rest = words.filter(pa.array(~first)).dictionary_encode()
        numbers = self._numbers(rest.dictionary)
        codes = np.empty(len(words), np.int64)
        codes[~first] = numbers[rest.indices.to_numpy()]
        codes[first] = len(self._lengths) + np.arange(len(heads))
        flat = np.concatenate([self._flat, *heads])
        lengths = np.concatenate([self._lengths, np.array([len(head) for head in heads], np.int64)])
        counts = lengths[codes]
        ends = np.concatenate([[0], np.cumsum(counts)])
        return flat[ranges((np.cumsum(lengths) - lengths)[codes], counts)], ends[begins]


@cache
def column_encoder(folder: str) -> ColumnEncoder:
    """One encoder for each worker process, so that its memory lasts."""
    return ColumnEncoder(folder)
