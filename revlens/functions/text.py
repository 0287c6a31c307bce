"""Word rules of the reports, as Spark SQL column expressions.

The split follows the Penn Treebank conventions without a sentence model:
separators become spaces, fused forms are cut in two, pieces lose their clitic
endings and one final full stop. Only all-letter tokens (any script) are
words. Every step is a built-in regular-expression function, so tokenizing
stays inside the JVM; the patterns avoid look-around so they also run
unchanged in RE2-based engines.

Two shapes are offered: array expressions (``word_tokens``,
``report_words``) for per-row results, and ``explode_report_words`` for the
counting hot path, which explodes first and then filters with plain
code-generated predicates instead of interpreted array lambdas.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Runs and characters that always separate words: ellipses, double dashes,
# brackets, straight and curly quotes, guillemets and symbols.
SEPARATOR = r'[.]{2,}|--|[;@#$%&?!*()\[\]{}<>"`“”‘’«»„]'
# A comma or colon run not followed by a digit ("1,000" and "12:30" stay whole).
COMMA = r"[,:]+([^0-9]|$)"
COMMA_REPLACEMENT = " $1"
# Fused forms written as one word: cannot, gonna, wanna, gotta, gimme, lemme.
FUSED = r"(?i)\b(?:(can)(not)|(gon|wan)(na)|(got)(ta)|(gim|lem)(me))\b"
FUSED_REPLACEMENT = " $1$3$5$7 $2$4$6$8 "
# White space, including NEL and every Unicode separator.
SPACE = r"[\t\n\x0B\f\r\x85\p{Z}]+"
# A piece without its clitic ending (n't 's 'm 'd 'll 're 've), a stray
# apostrophe and one final full stop.
STEM = r"(?i)^(.*?)(?:n't|'s|'m|'d|'ll|'re|'ve)?'?[.]?'?$"
# A word: letters only, in any script.
ALPHA = r"^\p{L}+$"
# STEM and ALPHA in one pass: the stem of a piece when that stem is all
# letters, else ''. A greedy letter run finds the same split as the lazy
# STEM, because the only ending that starts with a letter is n't and the
# remainder it leaves ('t) is never an ending itself.
WORD_STEM = r"(?i)^(\p{L}+)(?:n't|'s|'m|'d|'ll|'re|'ve)?'?[.]?'?$"


def separated(text: Column) -> Column:
    """The text with separators, commas and fused forms spaced out."""
    out = F.regexp_replace(text, SEPARATOR, " ")
    out = F.regexp_replace(out, COMMA, COMMA_REPLACEMENT)
    return F.regexp_replace(out, FUSED, FUSED_REPLACEMENT)


def pieces(text: Column) -> Column:
    """White-space pieces of the separated text (may hold empty strings)."""
    return F.split(separated(text), SPACE, -1)


def stem(piece: Column) -> Column:
    """A piece without its clitic ending and final full stop."""
    return F.regexp_extract(piece, STEM, 1)


def word_tokens(text: Column) -> Column:
    """Treebank-style tokens: order, case and repeats kept, empties dropped.

    NULL text gives NULL; empty or white-space text gives an empty array.
    """
    stems = F.transform(pieces(text), stem)
    return F.filter(stems, lambda t: t != F.lit(""))


def word_stem(piece: Column) -> Column:
    """The all-letter stem of a piece, or '' when the piece is no word."""
    return F.regexp_extract(piece, WORD_STEM, 1)


def report_words(text: Column, stop_words: Iterable[str]) -> Column:
    """All-letter tokens that are not stop words (compared case-sensitively)."""
    stops = sorted(set(stop_words))
    stems = F.transform(pieces(text), word_stem)
    if stops:
        return F.filter(stems, lambda t: (t != F.lit("")) & ~t.isin(stops))
    return F.filter(stems, lambda t: t != F.lit(""))


def explode_report_words(df: DataFrame, text_col: str, stop_words: Iterable[str],
                         word_col: str = "word") -> DataFrame:
    """One row per report word of ``text_col``; the text column is dropped.

    Each piece is stemmed exactly once inside the generator; the word test and
    the stop-word hash lookup then run as code-generated filters on the
    generated column, which Catalyst cannot push back below the generator.
    """
    stops = sorted(set(stop_words))
    keep = [c for c in df.columns if c != text_col]
    words = df.select(*keep, F.explode(F.transform(pieces(F.col(text_col)), word_stem)).alias(word_col))
    cond = F.col(word_col) != F.lit("")
    if stops:
        cond = cond & ~F.col(word_col).isin(stops)
    return words.where(cond)


def bracketed(tokens: Column) -> Column:
    """Tokens rendered as ``[a, b]``; NULL stays NULL."""
    return F.concat(F.lit("["), F.array_join(tokens, ", "), F.lit("]"))
