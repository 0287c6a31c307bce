"""How the vocabulary of each source differs from its language's and from other sources'.

Terms that enough documents of a language hold form its vocabulary. The sorted terms of all
languages are built into minimal transducers of bounded size, which number them in
lexicographic order. All texts are then read through these to count every term by source.
From there on terms are numbers, also where ties are broken by name.

Rates are whole billionths, so results are exact. They are smoothed: a term that a source
lacks has a small rate there, too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.batches import saved, slices, utf8_of
from revlens.llm.transducer import Transducer
from revlens.operators.ordering import number_rows

#: Documents of its language that must hold a term.
LEAST_DOCUMENTS = 30
#: Terms listed for each source.
LISTED_TERMS = 50
#: What every term's count is raised by, and the unit of rates.
SMOOTHING, UNIT = 5, 1_000_000_000
#: Bytes of terms in one transducer, and bytes of transducers that a task holds at a time.
TERM_BYTES, PASS_BYTES = 4 << 20, 128 << 20
#: Distinct counts that a task collects before it hands them on.
HELD_COUNTS = 2_000_000

#: Each byte with A-Z in lower case, and whether it belongs to a term: letters and all of non-ASCII.
LOWER = np.array([byte + 32 if 65 <= byte <= 90 else byte for byte in range(256)], np.uint8)
IN_TERM = np.array([97 <= byte <= 122 or byte >= 128 for byte in LOWER])

PIECE = "first long, keys binary, targets binary, skipped binary, final binary"


def terms_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Of each term in all texts: its text's number and its own among the distinct ones, also returned."""
    data, begins = utf8_of(texts)
    data = LOWER[data]
    inside = IN_TERM[data]
    # Terms end with their text, even if the next one goes on with a letter.
    after_term, before_term = np.roll(inside, 1), np.roll(inside, -1)
    edges = begins[:-1][np.diff(begins) > 0]
    after_term[edges] = False
    before_term[edges - 1] = False
    starts, ends = np.flatnonzero(inside & ~after_term), np.flatnonzero(inside & ~before_term) + 1
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    terms = pa.Array.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[inside])]).dictionary_encode()
    return np.searchsorted(begins, starts, side="right") - 1, terms.indices.to_numpy(), terms.dictionary


def counted(*columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct rows of several columns of small numbers, and how often each occurs."""
    packed, sizes = np.zeros(len(columns[0]), np.int64), [int(column.max(initial=0)) + 1 for column in columns]
    for column, size in zip(columns, sizes, strict=True):
        packed = packed * size + column
    packed, counts = np.unique(packed, return_counts=True)
    found = []
    for size in reversed(sizes):
        packed, column = np.divmod(packed, size)
        found.append(column)
    return (*reversed(found), counts)


def document_counts(documents: DataFrame) -> DataFrame:
    """lang, term and the number of documents of that language that hold it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            langs = batch.column("lang").dictionary_encode()
            text, term, names = terms_of(batch.column("text"))
            text, term, _ = counted(text, term)
            lang, term, documents = counted(langs.indices.to_numpy()[text], term)
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(lang)), names.take(pa.array(term)).cast(pa.large_string()),
                 pa.array(documents)], names=["lang", "term", "documents"])

    found = documents.select("lang", "text").mapInArrow(run, "lang string, term string, documents long")
    return found.groupBy("lang", "term").agg(F.sum("documents").alias("documents"))


def transducers(vocabulary: DataFrame, term_bytes: int) -> DataFrame:
    """Transducers of the sorted ``key`` column, each with the number of its first key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, keys, held = 0, [], 0

        def piece() -> pa.RecordBatch:
            made = Transducer.of(keys)
            parts = {name: getattr(made, name).tobytes() for name in ("keys", "targets", "skipped", "final")}
            return pa.RecordBatch.from_pylist([{"first": first, **parts}])

        for batch in batches:
            for number, key in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if keys and held + len(key) > term_bytes:
                    yield piece()
                    keys, held = [], 0
                first = number if not keys else first
                keys.append(key)
                held += len(key)
        if keys:
            yield piece()

    ordered = vocabulary.select("number", "key").repartitionByRange("number").sortWithinPartitions("number")
    return ordered.mapInArrow(run, PIECE)


def term_counts(documents: DataFrame, pieces: list[tuple[int, Transducer]]) -> DataFrame:
    """lang, source, number of the term and how often it occurs there, for the terms of some transducers."""
    shared = documents.sparkSession.sparkContext.broadcast(pieces)

    def numbers(langs: list[str], lang: np.ndarray, term: np.ndarray, names: pa.Array) -> np.ndarray:
        """Each term's number in the vocabulary of its language, or -1."""
        data, begins = np.frombuffer(names.buffers()[2] or b"", np.uint8), np.frombuffer(names.buffers()[1], np.int64)
        found = np.full(len(term), -1)
        heads = [f"{name}\0".encode() for name in langs]
        head_sizes = np.array([len(head) for head in heads])
        for first, piece in shared.value:
            states, places, _ = piece.places(np.frombuffer(b"".join(heads), np.uint8),
                                             np.cumsum(head_sizes) - head_sizes, head_sizes)
            _, place, known = piece.places(data, begins[term], begins[term + 1] - begins[term], states[lang])
            found[known] = (first + places[lang] + place)[known]
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], int] = {}
        held, size = [], 0

        def merged() -> pa.RecordBatch:
            group, number, count = (np.concatenate(column) for column in zip(*held, strict=True))
            order = np.lexsort((number, group))
            group, number, count = group[order], number[order], count[order]
            starts = np.flatnonzero(np.diff(group, prepend=-1) | np.diff(number, prepend=-1))
            names = pa.array([lang for lang, _ in groups]), pa.array([source for _, source in groups])
            which = pa.array(group[starts])
            return pa.RecordBatch.from_arrays(
                [names[0].take(which), names[1].take(which), pa.array(number[starts]),
                 pa.array(np.add.reduceat(count, starts))], names=["lang", "source", "number", "n"])

        for batch in slices(batches, "text"):
            text, term, names = terms_of(batch.column("text"))
            if not len(term):
                continue
            rows = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True)
            group = np.array([groups.setdefault(row, len(groups)) for row in rows])
            langs = list(dict.fromkeys(lang for lang, _ in groups))
            lang_of = np.array([langs.index(lang) for lang, _ in groups])
            group, term, count = counted(group[text], term)
            lang, used, _ = counted(lang_of[group], term)
            number = numbers(langs, lang, used, names)
            # Each pair of language and term was looked up once.
            width = len(names)
            number = number[np.searchsorted(lang * width + used, lang_of[group] * width + term)]
            known = number >= 0
            if known.any():
                held.append((group[known], number[known], count[known]))
                size += int(known.sum())
            if size > HELD_COUNTS:
                yield merged()
                groups, held, size = {}, [], 0
        if held:
            yield merged()

    return documents.select("lang", "source", "text").mapInArrow(run, "lang string, source string, number long, n long")


def counts_by_source(documents: DataFrame, vocabulary: DataFrame, term_bytes: int = TERM_BYTES,
                     pass_bytes: int = PASS_BYTES) -> DataFrame:
    """How often each term of the vocabulary occurs in each source of its language.

    Every pass over the texts takes as many transducers as a task can hold. A vocabulary
    of some ten million terms needs one pass.
    """
    pieces = saved(transducers(vocabulary, term_bytes), "transducers")
    size = sum(F.octet_length(name) for name in ("keys", "targets", "skipped", "final"))
    passes, room = [], 0
    for first, used in pieces.select("first", size).orderBy("first").collect():
        if not passes or used > room:
            passes.append([])
            room = pass_bytes
        passes[-1].append(first)
        room -= used
    found = None
    for firsts in passes or [[]]:
        held = [(row["first"], Transducer(
            *(np.frombuffer(row[name], np.int64) for name in ("keys", "targets", "skipped")),
            np.frombuffer(row["final"], bool))) for row in pieces.where(F.col("first").isin(firsts)).collect()]
        made = term_counts(documents, held)
        found = made if found is None else found.union(made)
    return found.groupBy("lang", "source", "number").agg(F.sum("n").alias("n"))


def rate(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a count among a total, in whole billionths and one more."""
    above, below = (count + SMOOTHING).cast("decimal(28,0)") * UNIT, total + terms * SMOOTHING
    return F.call_function("div", above, below.cast("decimal(38,0)")) + 1


def source_distances(rates: DataFrame) -> DataFrame:
    """The sum of all differences between the rates of each two sources of a language.

    ``rates`` has one row per term, with its language and its rates in all sources of that. Each
    task hands on one sum per pair of sources.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("lang").dictionary_encode()
            codes = names.indices.to_numpy()
            for code, lang in enumerate(names.dictionary.to_pylist()):
                rows = batch.column("rates").take(pa.array(np.flatnonzero(codes == code)))
                table = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
                for one in range(table.shape[1]):
                    sums = np.abs(table - table[:, one:one + 1]).sum(axis=0)
                    yield pa.RecordBatch.from_pydict({
                        "lang": [lang] * len(sums), "one": np.full(len(sums), one), "other": np.arange(len(sums)),
                        "value": sums})

    sums = rates.select("lang", "rates").mapInArrow(run, "lang string, one long, other long, value long")
    return sums.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))


def source_audit(documents: DataFrame, least: int = LEAST_DOCUMENTS, listed: int = LISTED_TERMS,
                 term_bytes: int = TERM_BYTES, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Where each source's use of words departs from other sources and from its language.

    Rows of part ``pair`` name another source of the language and the sum of all
    differences between their rates; rows of part ``term`` name the terms that the source uses more
    than its language does, and by how much. Null lang, source and text count as empty.
    Repeated rows count each, other columns are ignored, and no rows give no rows. A
    language without a vocabulary has pairs of distance 0 and no terms.
    """
    texts = documents.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    terms = document_counts(texts).where(F.col("documents") >= least)
    keys = terms.select("lang", "term", F.concat("lang", F.lit("\0"), "term").cast("binary").alias("key"))
    vocabulary = saved(number_rows(keys, ["key"], "number"), "vocabulary")
    counts = saved(counts_by_source(texts, vocabulary, term_bytes, pass_bytes), "term-counts")

    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
              .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct(
                  "source", F.coalesce("total", F.lit(0)).alias("total")))).alias("groups")))
    sizes = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"))
    langs = saved(groups.join(sizes, "lang", "left").withColumn("terms", F.coalesce("terms", F.lit(0))), "languages")

    by_term = counts.groupBy("lang", "number").agg(
        F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("found"))
    all_total = F.aggregate("groups", F.lit(0).cast("long"), lambda total, group: total + group["total"])
    rates = by_term.join(langs, "lang").select(
        "lang", "number", "groups", "found", rate(F.col("n"), all_total, F.col("terms")).alias("usual"),
        F.transform("groups", lambda group: rate(
            F.coalesce(F.col("found")[group["source"]], F.lit(0)), group["total"], F.col("terms"))).alias("rates"))

    each = langs.select("lang", "groups", F.posexplode("groups").alias("one", "_")).drop("_")
    pairs = each.select("lang", "one", F.posexplode("groups").alias("other", "_"), F.lit(0).alias("value")).drop("_")
    pairs = (pairs.union(source_distances(rates)).where("one <> other")
             .groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
             .join(langs, "lang").select("lang", F.col("groups")[F.col("one")]["source"].alias("source"),
                                         F.col("groups")[F.col("other")]["source"].alias("item"), "value"))
    by_source = Window.partitionBy("lang", "source")
    pairs = pairs.withColumn("rank", F.row_number().over(by_source.orderBy(F.desc("value"), "item")))

    used = rates.select("lang", "number", "usual", "found", F.explode(F.arrays_zip("groups", "rates")).alias("at"))
    more = used.where(F.col("found")[F.col("at.groups.source")].isNotNull() & (F.col("at.rates") > F.col("usual")))
    more = more.select("lang", F.col("at.groups.source").alias("source"), "number",
                       (F.col("at.rates") - F.col("usual")).alias("value"))
    # Numbers follow the order of the terms themselves.
    top = more.withColumn("rank", F.row_number().over(by_source.orderBy(F.desc("value"), "number")))
    top = top.where(F.col("rank") <= listed).join(vocabulary.select("number", F.col("term").alias("item")), "number")
    both = pairs.withColumn("part", F.lit("pair")).unionByName(top.drop("number").withColumn("part", F.lit("term")))
    return both.select("lang", "source", "part", "item", F.col("value").cast("long").alias("value"),
                       F.col("rank").cast("int").alias("rank"))
