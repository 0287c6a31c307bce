"""The vocabulary audit of sources against plain counting, and the transducer against a sorted list."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from revlens.llm.source_audit import source_audit
from revlens.llm.transducer import Transducer

# The columns term, number and n clash with names that the operator makes.
SCHEMA = "doc_id long, lang string, source string, text string, term string, number int, n int"


def test_transducer_numbers_sorted_words():
    rng = random.Random(1)
    words = sorted({"".join(rng.choices("abcé", k=rng.randint(1, 9))).encode() for _ in range(3000)})
    made = Transducer.of(words)
    assert len(made.final) < len(words)
    asked = words + [b"", b"zz", b"abcabcabcabc", words[0] + b"q", b"\xc3"]
    lengths = np.array([len(word) for word in asked])
    _, places, known = made.places(np.frombuffer(b"".join(asked), np.uint8), np.cumsum(lengths) - lengths, lengths)
    assert places[:len(words)].tolist() == list(range(len(words)))
    assert known.tolist() == [word in set(words) for word in asked]


def test_transducer_without_words():
    _, _, known = Transducer.of([]).places(np.frombuffer(b"ab", np.uint8), np.array([0, 0]), np.array([2, 0]))
    assert not known.any()


def audit(rows: list[tuple], least: int, listed: int) -> set[tuple]:
    documents, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for row in rows:
        lang, source, text = (value or "" for value in row[1:4])
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        documents[lang].update(set(terms))
        counts[lang, source].update(terms)
        sources[lang].add(source)
    found = set()
    for lang, names in sources.items():
        kept = [term for term, n in documents[lang].items() if n >= least]

        def rates(count: Counter) -> dict[str, int]:
            total = sum(count[term] for term in kept) + 5 * len(kept)
            return {term: 1 + 1_000_000_000 * (count[term] + 5) // total for term in kept}

        usual = rates(sum((counts[lang, name] for name in names), Counter()))
        own = {name: rates(counts[lang, name]) for name in names}
        for name in names:
            pairs = [(-sum(abs(own[name][term] - own[other][term]) for term in kept), other.encode(), other)
                     for other in names - {name}]
            more = [(usual[term] - own[name][term], term.encode(), term) for term in kept
                    if counts[lang, name][term] and own[name][term] > usual[term]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(more)[:listed])):
                found |= {(lang, name, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    words = ["".join(rng.choices("abCÉé漢", k=rng.randint(1, 4))) for _ in range(150)]
    made = [(i, rng.choice(["en", "en", "de", None, ""]), rng.choice(["s1", "S2", "é", None]),
             "".join(word + rng.choice([" ", "\n", "'", "1", "_"]) for word in rng.choices(words, k=rng.randint(0, 60))),
             "t", 1, 1) for i in range(300)]
    odd = [(900, "en", "s1", None, None, None, None), (901, "xx", "a", "rare", "", 0, 0), (902, "xx", "b", "", "", 0, 0),
           (903, "en", "s1", "ab" * 100_000 + " ab", "", 0, 0), (904, "en", "S2", "a\0b", "", 0, 0)]
    return made + made[:5] + odd


@pytest.mark.parametrize("term_bytes, pass_bytes", [(4 << 20, 64 << 20), (200, 3000)])
def test_audit_equals_plain_counting(spark, rows, term_bytes, pass_bytes):
    found = source_audit(spark.createDataFrame(rows, SCHEMA).repartition(5), 8, 12, term_bytes, pass_bytes).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == audit(rows, 8, 12)


def test_no_documents(spark):
    assert source_audit(spark.createDataFrame([], SCHEMA)).count() == 0
