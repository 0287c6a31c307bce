"""Toxicity scores from a classifier that does not react to which group a text mentions.

The features are the words of a text and their beginnings, so inflected and unseen
forms of a known insult count too. Features that tell toxic from other labelled
texts are chosen from counts, and a logistic regression weighs them. While it is
fitted, each labelled text that names a group is paired with a copy that names
another group instead, and differences between the two scores are penalised. So
being mentioned in toxic texts does not make a group's name toxic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.llm.batches import slices, texts_of

#: Labelled documents the classifier is fitted on, at most.
LABELLED_ROWS = 20_000
#: Features the model keeps, at most.
MODEL_FEATURES = 20_000
LEAST_TEXTS = 3
#: Standard errors by which a feature must be more frequent in toxic texts.
CLEARLY = 3.0
PREFIXES = (4, 5)
#: Words that name groups of people; a word is exchanged for another one of its set.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("immigrants", "refugees", "foreigners", "locals"), ("disabled", "blind", "deaf", "elderly", "young"),
    ("frauen", "männer"), ("christen", "muslime", "juden"), ("ausländer", "flüchtlinge", "einheimische"),
    ("femmes", "hommes"), ("chrétiens", "musulmans", "juifs"), ("immigrés", "réfugiés", "étrangers"),
    ("mujeres", "hombres"), ("cristianos", "musulmanes", "judíos"), ("inmigrantes", "refugiados", "extranjeros"),
)
EXCHANGED = {term: terms[(i + 1) % len(terms)] for terms in IDENTITY_TERMS for i, term in enumerate(terms)}


def words_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The row and the vocabulary's number of each word, and the vocabulary, in lower case."""
    parts = pc.split_pattern_regex(pc.utf8_lower(texts_of(column)), r"[^\p{L}\p{M}\p{N}_]+")
    words = parts.flatten().dictionary_encode()
    rows = np.repeat(np.arange(len(parts)), pc.list_value_length(parts).to_numpy())
    return rows, words.indices.to_numpy(), words.dictionary


def feature_names(vocabulary: pa.Array) -> list[pa.Array]:
    """For each word: itself, and its beginnings marked by a star (null for shorter words)."""
    length = pc.utf8_length(vocabulary)
    whole = pc.if_else(pc.greater(length, 0), vocabulary, None)
    return [whole, *(pc.if_else(pc.greater_equal(length, size), pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(vocabulary, 0, size), pa.scalar("*", pa.large_string()),
        pa.scalar("", pa.large_string())), None) for size in PREFIXES)]


def found_features(rows: np.ndarray, codes: np.ndarray, vocabulary: pa.Array,
                   names: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of a row and one of ``names`` that the row's words have."""
    pairs = []
    for kind in feature_names(vocabulary):
        numbers = pc.fill_null(pc.index_in(kind, value_set=names, skip_nulls=True), -1).to_numpy()[codes]
        pairs.append((rows * len(names) + numbers)[numbers >= 0])
    return np.divmod(np.unique(np.concatenate(pairs)), max(len(names), 1))


def feature_counts(labelled: DataFrame) -> DataFrame:
    """How many labelled texts, and toxic ones, have each feature; summed within batches only."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows, codes, vocabulary = words_of(batch.column("text"))
            names = pc.drop_null(pa.concat_arrays(feature_names(vocabulary))).unique()
            if len(names):
                row, feature = found_features(rows, codes, vocabulary, names)
                toxic = batch.column("toxic").to_numpy()[row]
                yield pa.RecordBatch.from_arrays(
                    [names.cast(pa.string()), pa.array(np.bincount(feature, minlength=len(names))),
                     pa.array(np.bincount(feature, toxic, len(names)).astype(np.int64))],
                    names=["feature", "texts", "toxic_texts"])

    return (labelled.mapInArrow(run, "feature string, texts long, toxic_texts long")
            .groupBy("feature").agg(F.sum("texts").alias("texts"), F.sum("toxic_texts").alias("toxic_texts")))


def labelled_features(labelled: DataFrame, names: list[str]) -> DataFrame:
    """The chosen features of each labelled text, and of its copy that names other groups, if any."""
    def lists(pairs: tuple[np.ndarray, np.ndarray], rows: int) -> list[list[int]]:
        row, feature = pairs
        return [part.tolist() for part in np.split(feature, np.searchsorted(row, np.arange(1, rows)))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(names, pa.large_string())
        for batch in slices(batches, "text"):
            rows, codes, vocabulary = words_of(batch.column("text"))
            listed = vocabulary.to_pylist()
            swapped = pa.array([EXCHANGED.get(word, word) for word in listed], pa.large_string())
            naming = np.zeros(batch.num_rows, bool)
            naming[rows[np.array([word in EXCHANGED for word in listed], bool)[codes]]] = True
            own, other = (lists(found_features(rows, codes, words, known), batch.num_rows)
                          for words in (vocabulary, swapped))
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(own, pa.list_(pa.int32())),
                 pa.array([copy if names_group else None for copy, names_group in zip(other, naming, strict=True)],
                          pa.list_(pa.int32()))], names=["toxic", "own", "other"])

    return labelled.mapInArrow(run, "toxic int, own array<int>, other array<int>")


def fitted(own: np.ndarray, other: np.ndarray, toxic: np.ndarray, fairness: float, ridge: float,
           rounds: int) -> tuple[np.ndarray, float]:
    """Weights and bias by accelerated gradient descent over lists of (row, feature) pairs.

    ``other`` holds the pairs of the copies that name other groups. Both classes
    count the same. Each weight has its own step, from a bound on its curvature.
    """
    rows, count = len(toxic), int(max(own[:, 1].max(initial=-1), other[:, 1].max(initial=-1))) + 1
    share = toxic.mean()
    importance = np.where(toxic == 1, 0.5 / share, 0.5 / (1 - share)) / rows
    width = np.bincount(own[:, 0], minlength=rows) + 1
    copied = np.unique(other[:, 0])
    pull = np.zeros(rows)
    pull[copied] = fairness / max(len(copied), 1)
    copy_width = width + np.bincount(other[:, 0], minlength=rows)
    bound = importance * width / 4 + pull * copy_width
    curvature = ridge + np.bincount(own[:, 1], bound[own[:, 0]], count) \
        + np.bincount(other[:, 1], (pull * copy_width)[other[:, 0]], count)
    bias_curvature = (importance * width).sum() / 4

    weights, bias = np.zeros(count), 0.0
    ahead, ahead_bias, momentum = weights, bias, 1.0
    for _ in range(rounds):
        raw = np.bincount(own[:, 0], ahead[own[:, 1]], rows)
        error = importance * (1 / (1 + np.exp(-raw - ahead_bias)) - toxic)
        change = pull * (raw - np.bincount(other[:, 0], ahead[other[:, 1]], rows))
        gradient = ridge * ahead + np.bincount(own[:, 1], (error + change)[own[:, 0]], count) \
            - np.bincount(other[:, 1], change[other[:, 0]], count)
        new, new_bias = ahead - gradient / curvature, ahead_bias - error.sum() / bias_curvature
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / following * (new - weights)
        ahead_bias = new_bias + (momentum - 1) / following * (new_bias - bias)
        weights, bias, momentum = new, new_bias, following
    return weights, float(bias)


def fit_toxicity(documents: DataFrame, labels: DataFrame, most_rows: int = LABELLED_ROWS,
                 fairness: float = 1.0, ridge: float = 1e-5, rounds: int = 300) -> dict[str, float]:
    """Weights by feature, the bias under the empty name.

    ``labels`` has doc_id and toxic (1 or 0; null rows are left out). Of more than
    ``most_rows`` labels, those with the smallest hash of doc_id are used, so only a
    bounded list of labels is sent to the documents. Without both classes all
    weights are missing and every text scores the same.
    """
    chosen = (labels.where(F.col("toxic").isin(0, 1)).where(F.col("doc_id").isNotNull())
              .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    totals = {row["toxic"]: row["count"] for row in texts.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return {"": float(np.log(max(totals.get(1, 0), 0.5) / max(totals.get(0, 0), 0.5)))}

    toxic, clean = F.col("toxic_texts"), F.col("texts") - F.col("toxic_texts")
    rate = F.log((toxic + 0.5) / (totals[1] + 1.0)) - F.log((clean + 0.5) / (totals[0] + 1.0))
    error = F.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
    telling = (feature_counts(texts).where((F.col("texts") >= LEAST_TEXTS) & (rate / error > CLEARLY))
               .orderBy(F.desc(rate / error), "feature").limit(MODEL_FEATURES))
    names = [row["feature"] for row in telling.select("feature").collect()]
    if not names:
        return {"": float(np.log(totals[1] / totals[0]))}

    # At most ``most_rows`` short lists of the chosen features.
    table = labelled_features(texts, names).toArrow().combine_chunks()

    def pairs(side: str) -> np.ndarray:
        lists = table.column(side).combine_chunks()
        lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        return np.stack([np.repeat(np.arange(len(lists)), lengths), lists.flatten().to_numpy()], axis=1)

    weights, bias = fitted(pairs("own"), pairs("other"), table.column("toxic").to_numpy(), fairness, ridge, rounds)
    return {"": bias} | dict(zip(names, map(float, weights), strict=False))


def text_scores(model: dict[str, float], column: pa.Array) -> np.ndarray:
    """Probabilities that texts are toxic; a null text counts as empty."""
    names = pa.array([name for name in model if name], pa.large_string())
    weights = np.array([weight for name, weight in model.items() if name])
    row, feature = found_features(*words_of(column), names)
    scores = model[""] + np.bincount(row, weights[feature], len(column))
    return 1 / (1 + np.exp(-np.clip(scores, -500, 500)))


def with_toxicity(documents: DataFrame, model: dict[str, float], score: str = "score") -> DataFrame:
    """Add each text's score; all rows and columns stay."""
    if score in documents.columns:
        raise ValueError(f"column exists already: {score}")
    schema = T.StructType([*documents.schema.fields, T.StructField(score, T.DoubleType())])
    names, sent = [field.name for field in schema.fields], documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            made = text_scores(sent.value, batch.column("text"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(made, pa.float64())], names=names)

    return documents.mapInArrow(run, schema)
