"""Document quality by weak supervision instead of rules that all must pass.

Each rule votes for good, for bad, or abstains. How far each rule can be trusted
is learned from how the rules agree over the whole corpus (expectation
maximisation over a two-class model in which rules err independently), and a
document is judged by the probability that it is good given all its votes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.batches import saved, slices

SYMBOLS = "#*$%&|<>"
GAPS = " \t\n\v\f\r"
WINDOW = 3
#: Frequent function words of these languages; texts in others cannot be judged by them.
LANGUAGES = ["en", "de", "fr", "es"]
FUNCTION_WORDS = frozenset(
    "a an and are as at be by for from he in is it of on or that the this to was with "
    "auf das dem den der des die ein eine für im in ist mit nicht sich und von zu "
    "au avec dans de des du elle en est et la le les par pas pour que qui sur un une "
    "con de del el en es la las lo los no para por que se su un una y".split())

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_upper", "n_function_words"]


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of three words that the text holds twice or more."""
    if len(words) <= WINDOW:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    if len(numbers) < 2**21:
        windows = (codes[:-2] << 42) | (codes[1:-1] << 21) | codes[2:]
    else:
        pairs = np.unique(np.stack([codes[:-1], codes[1:]]), axis=1, return_inverse=True)[1].ravel()
        windows = pairs[:-1] * (len(words) + 1) + codes[2:]
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order]) == 0
    again = np.zeros(len(windows), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for shift in range(WINDOW):
        covered[shift:shift + len(windows)] |= again
    return int(covered.sum())


def upper_case(text: str) -> int:
    """Characters that lower-casing changes."""
    lowered = text.lower()
    if len(lowered) != len(text):
        return sum(map(str.isupper, text))
    one, other = (np.frombuffer(value.encode("utf-32-le"), "<u4") for value in (text, lowered))
    return int((one != other).sum())


def text_counts(text: str) -> tuple[int, ...]:
    """The counts named in ``COUNTS``, over the whole text. Words lie between ASCII white space."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(GAPS)]
    return (len(words), len(text) - sum(map(text.count, GAPS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), upper_case(text),
            sum(word in FUNCTION_WORDS for word in text.lower().split()))


def with_counts(documents: DataFrame) -> DataFrame:
    """doc_id, lang and the counts of each document's whole text; a null text has none of anything.

    Without a column lang the languages are unknown.
    """
    kind = dict(documents.dtypes)["doc_id"]
    lang = F.col("lang").cast("string") if "lang" in documents.columns else F.lit(None).cast("string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            made = np.array([text_counts(text or "") for text in batch.column("text").to_pylist()],
                            np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), *(pa.array(column) for column in made.T)],
                names=["doc_id", "lang", *COUNTS])

    return documents.select("doc_id", lang.alias("lang"), "text").mapInArrow(
        run, f"doc_id {kind}, lang string, " + ", ".join(f"{name} long" for name in COUNTS))


def vote(good: Column, bad: Column) -> Column:
    """1 for good, -1 for bad, 0 to abstain; a null comparison abstains."""
    return F.when(bad, -1).when(good, 1).otherwise(0)


def default_rules() -> dict[str, Column]:
    """Votes on typical marks of prose and of junk."""
    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.nullif(F.col(whole), F.lit(0))

    symbols, repeats = share("n_symbols", "n_words"), share("n_repeat_words", "n_words")
    upper, length = share("n_upper", "word_chars"), share("word_chars", "n_words")
    known = F.coalesce("lang", F.lit(LANGUAGES[0])).isin(LANGUAGES)
    function = F.when(known, share("n_function_words", "n_words"))
    return {
        "symbols": vote(symbols < 0.02, symbols > 0.2),
        "repeats": vote(repeats < 0.2, repeats > 0.5),
        "shouting": vote(upper < 0.15, upper > 0.4),
        "function_words": vote(function > 0.15, function < 0.06),
        "word_length": vote(length.between(3.5, 8), (length < 2.5) | (length > 12)),
        "lines": vote(F.col("n_dup_lines") == 0, F.col("n_dup_lines") > 5),
    }


def learned_rules(patterns: np.ndarray, weights: np.ndarray, rounds: int = 100) -> tuple[float, np.ndarray]:
    """Share of good documents, and each vote's probability by class: [class, rule, vote + 1].

    Starts from rules that are right four times in five, so class 1 stays the good one.
    """
    rules = patterns.shape[1]
    chance = np.tile(np.array([[0.6, 0.25, 0.15], [0.15, 0.25, 0.6]])[:, None, :], (1, rules, 1))
    good, places = 0.8, (np.arange(rules)[None, :], patterns + 1)
    for _ in range(rounds):
        by_class = np.log([1 - good, good]) + np.stack(
            [np.log(chance[c][places]).sum(axis=1) for c in (0, 1)], axis=1)
        posterior = np.exp(by_class - by_class.max(axis=1, keepdims=True))
        posterior = posterior / posterior.sum(axis=1, keepdims=True) * weights[:, None]
        good = float(np.clip(posterior[:, 1].sum() / weights.sum(), 0.01, 0.99))
        for value in (-1, 0, 1):
            voted = (patterns == value).astype(float)
            chance[:, :, value + 1] = (posterior.T @ voted + 1) / (posterior.sum(axis=0)[:, None] + 3)
    return good, chance


def quality_posterior(counted: DataFrame, rules: dict[str, Column] | None = None) -> Column:
    """Probability that a document is good, as an expression over ``counted``'s columns.

    The rules' accuracies come from the votes of all rows. Only the distinct vote
    patterns reach the driver: at most three to the power of the number of rules.
    """
    rules = rules or default_rules()
    found = counted.select(*(rule.alias(f"vote_{name}") for name, rule in rules.items())) \
        .groupBy(*(f"vote_{name}" for name in rules)).count().collect()
    if not found:
        return F.lit(None).cast("double")
    table = np.array([tuple(row) for row in found], np.int64)
    good, chance = learned_rules(table[:, :-1], table[:, -1].astype(float))
    score = F.lit(float(np.log(good / (1 - good))))
    for (_, rule), weight in zip(rules.items(), np.log(chance[1] / chance[0]), strict=True):
        score += F.when(rule == -1, float(weight[0])).when(rule == 1, float(weight[2])).otherwise(float(weight[1]))
    return 1 / (1 + F.exp(-score))


def judged_documents(documents: DataFrame, least: float = 0.5) -> DataFrame:
    """Counts, base rules and the learned verdict for each document.

    ``base_failed`` marks texts under 50 words or with over half of the words in
    repeated windows; the rules learn from the others. ``kept`` needs a sound base
    and a probability of at least ``least``. Null texts are empty and fail. Repeated
    rows are judged each for itself, other columns are ignored, and no rows give no rows.
    """
    counted = saved(with_counts(documents), "text-counts")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (counted.withColumn("quality", quality_posterior(counted.where(~failed)))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least)))
