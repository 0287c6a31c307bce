"""Rating parsing and the sentiment buckets built on it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A rating as typed into an export: optional spaces, an optional sign, digits,
# an optional fraction that is ignored, optional spaces.
STARS_PATTERN = r"^ *([+-]?[0-9]+)([.][0-9]*)? *\z"

POSITIVE = "Positive"
NEGATIVE = "Negative"
POLARITIES = (POSITIVE, NEGATIVE)

# Rating labels of the prepared table.
LABEL_POSITIVE = "Positive review"
LABEL_NEUTRAL = "Somewhat Positive"
LABEL_NEGATIVE = "Negative review"


def parse_stars(raw: Column) -> Column:
    """The integer part of a typed rating; NULL when missing, malformed or out of int range.

    ``' 4'`` -> 4, ``'3.5'`` -> 3, ``'+5'`` -> 5, ``'2.'`` -> 2; ``'five'``, ``'n/a'``, ``''`` -> NULL.
    No range check: ``'0'``, ``'-1'`` and ``'6'`` parse.
    """
    digits = F.regexp_extract(raw, STARS_PATTERN, 1)
    return F.when(digits != F.lit(""), digits.try_cast("int"))


def rating_label(stars: Column) -> Column:
    """4 and up positive, 3 somewhat positive, anything else negative; NULL stays NULL."""
    return (F.when(stars >= 4, F.lit(LABEL_POSITIVE))
            .when(stars == 3, F.lit(LABEL_NEUTRAL))
            .when(stars.isNotNull(), F.lit(LABEL_NEGATIVE)))


def polarity(stars: Column) -> Column:
    """``Positive`` for 4 and up, ``Negative`` for 2 and below, else NULL (3 or unrated)."""
    return (F.when(stars >= 4, F.lit(POSITIVE))
            .when(stars <= 2, F.lit(NEGATIVE)))


def in_scale(stars: Column) -> Column:
    """Whether a parsed rating is a real 1..5 star rating."""
    return stars.between(1, 5)
