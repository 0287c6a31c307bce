"""Mixing a corpus to target weights by source, language and topic at once.

The tokens of the corpus are counted by combination of categories, and each combination
gets a probability to be kept. Iterative proportional fitting rakes these, column after
column, until the tokens kept of each category meet its target. No probability may exceed 1, so
the rarest category, measured by its target, limits how much of the corpus a mix can keep. A
hash of each document's id decides.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.batches import saved, slices
from revlens.llm.encoder import column_encoder, tokenizer_folder

#: Share of all tokens that a mix keeps, unless its targets leave room for less only.
KEPT_SHARE = 0.6
#: How near a mix comes to the largest share that its targets allow.
ROOM_USED = 0.98
#: Relative error of each category's share at which raking ends.
WITHIN = 0.005


def content_topic(text: Column) -> Column:
    """What a text mostly is, told from marks that cost one pass each."""
    def count(marks: str) -> Column:
        return F.length(text) - F.length(F.translate(text, marks, ""))

    return (F.when(F.coalesce(F.length(text), F.lit(0)) == 0, "empty")
            .when(count("|") > F.length(text) / 50, "tables")
            .when(text.contains("@") | text.contains("password") | text.contains("token ="), "contacts")
            .when(F.lower(text).contains("licen"), "licensed")
            .otherwise("prose"))


def token_totals(documents: DataFrame, columns: list[str], tokenizers: str | None = None) -> DataFrame:
    """doc_id, the named columns and each text's number of tokens."""
    folder = tokenizer_folder(tokenizers)
    kept = documents.select("doc_id", *columns, "text")
    schema = kept.drop("text").schema.add("tokens", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            _, begins = column_encoder(folder).encode(batch.column("text"))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.diff(begins))],
                                             names=[field.name for field in schema.fields])

    return kept.mapInArrow(run, schema)


def category_targets(cells: DataFrame, column: str, goal: float | Mapping[str, float]) -> DataFrame:
    """The share of each category of a column in all tokens (``own``) and in the mix (``wanted``)."""
    own = cells.groupBy(column).agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    if isinstance(goal, Mapping):
        named = cells.sparkSession.createDataFrame(list(goal.items()), "name string, wanted double")
        own = own.join(named, own[column] == named["name"], "left").fillna(0.0, ["wanted"]).drop("name")
    else:
        own = own.withColumn("wanted", F.pow(F.col("tokens").cast("double"), F.lit(goal)))
    tokens, wanted = own.agg(F.sum("tokens"), F.sum("wanted")).first()
    if tokens and not wanted:
        raise ValueError(f"no category of {column} has a target")
    return saved(own.select(column, (F.col("tokens") / F.lit(tokens or 1)).alias("own"),
                            (F.col("wanted") / F.lit(wanted or 1)).alias("wanted")), "mix-targets")


def raked(cells: DataFrame, targets: Mapping[str, DataFrame], share: float, rounds: int = 100) -> DataFrame:
    """Cells with the ``probability`` by which every category keeps its part of ``share`` of all tokens."""
    total = cells.agg(F.sum("tokens")).first()[0]

    def fitted(cells: DataFrame, column: str) -> DataFrame:
        kept = cells.groupBy(column).agg((F.sum(F.col("tokens") * F.col("probability")) / total).alias("kept"))
        factors = kept.join(targets[column], column).select(
            column, F.when(F.col("wanted") == 0, 0.0).when(F.col("kept") == 0, 1.0)
            .otherwise(F.col("wanted") * share / F.col("kept")).alias("factor"))
        return cells.join(factors, column).select(
            *targets, "tokens", F.least(F.lit(1.0), F.col("probability") * F.col("factor")).alias("probability"),
            F.greatest("off", F.when(F.col("factor") > 0, F.abs(1 - F.col("factor"))).otherwise(0.0)).alias("off"))

    cells = cells.withColumn("probability", F.lit(share))
    for _ in range(rounds):
        cells = saved(reduce(fitted, targets, cells.withColumn("off", F.lit(0.0))), "raked-mix")
        if cells.agg(F.max("off")).first()[0] < WITHIN:
            break
    return cells.drop("off")


def mixing_rates(counted: DataFrame, targets: Mapping[str, float | Mapping[str, float]],
                 share: float = KEPT_SHARE) -> DataFrame:
    """The keep probability of each combination of categories, and its ``weight`` in the mix.

    ``targets`` maps each column to shares by category, or to an exponent that
    tempers the corpus's own shares. Categories that a mapping leaves out get
    nothing; targets of absent categories are spread over the others. At most ``share``
    of all tokens stays, and less where a category has too few for its target. Combinations stay
    in a table, however many there are.
    """
    columns = list(targets)
    keys = [F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column) for column in columns]
    cells = saved(counted.groupBy(*keys).agg(F.sum("tokens").alias("tokens")), "mix-cells")
    some, none = cells.where("tokens > 0"), cells.where("tokens = 0")
    goals = {column: category_targets(cells, column, goal) for column, goal in targets.items()}
    room = min(goal.where("wanted > 0").agg(F.min(F.col("own") / F.col("wanted"))).first()[0] or 1.0
               for goal in goals.values())
    # Combinations without tokens cost nothing and stay.
    rates = none.select(*columns, F.lit(0.0).alias("weight"), F.lit(1.0).alias("probability"))
    if not some.isEmpty():
        fitted = raked(some, goals, min(share, ROOM_USED * room))
        kept = fitted.agg(F.sum(F.col("tokens") * F.col("probability"))).first()[0]
        rates = rates.unionByName(fitted.select(
            *columns, (F.col("tokens") * F.col("probability") / kept).alias("weight"), "probability"))
    return saved(rates, "mix-rates")


def with_mixing(documents: DataFrame, rates: DataFrame, seed: int = 29) -> DataFrame:
    """Add weight, probability and kept (the sample's decision) to documents.

    Rows are matched on the columns of ``rates``; combinations that it does not hold
    stay, without a weight. Equal doc_id are kept or dropped together. All rows stay. Columns
    that documents have under these three names are replaced.
    """
    columns = [column for column in rates.columns if column not in ("weight", "probability")]
    match = [F.coalesce(documents[column].cast("string"), F.lit("")) == rates[column] for column in columns]
    draw = F.pmod(F.xxhash64(documents["doc_id"], F.lit(seed)), F.lit(2**53)) / float(2**53)
    others = [documents[column] for column in documents.columns if column not in ("weight", "probability", "kept")]
    return (documents.join(rates, match, "left")
            .select(*others, rates["weight"], rates["probability"],
                    (draw < F.coalesce(rates["probability"], F.lit(1.0))).alias("kept")))


def sampled(documents: DataFrame, rates: DataFrame, seed: int = 29) -> DataFrame:
    """The documents that the mix keeps, with all their columns."""
    names = {column: f"own_{i}" for i, column in enumerate(documents.columns)
             if column in ("weight", "probability", "kept")}
    mixed = with_mixing(documents.withColumnsRenamed(names), rates, seed).where("kept")
    return mixed.select(*(F.col(names.get(column, column)).alias(column) for column in documents.columns))


def mixed_documents(documents: DataFrame, targets: Mapping[str, float | Mapping[str, float]],
                    tokenizers: str | None = None) -> DataFrame:
    """Every document's categories, tokens, probability and whether the sample keeps it.

    A null category is one of its own (the empty name), a null text has no tokens.
    Repeated rows count each; other columns are ignored, and no rows give no rows.
    """
    counted = saved(token_totals(documents, list(targets), tokenizers), "token-totals")
    return with_mixing(counted, mixing_rates(counted, targets))
