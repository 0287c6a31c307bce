"""Report profiles: the cuisines, keywords, list sizes and stop words of a report.

A profile is read from two small parameter tables (``cuisine_keywords`` and
``stop_words``). They are configuration, not data: the reader checks their
size before bringing them to the driver, and the values then enter the plans
as literals (an ``isin`` hash set and ``contains`` predicates), which keeps
the hot path free of joins against them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.sources import tables

FULL = "full"
SAMPLE = "sample"
CLASSIFIER = "classifier"
BASE = "base"

# Parameter tables larger than this are treated as a mistake, not configuration.
MAX_PARAMETER_ROWS = 100_000


@dataclass(frozen=True)
class Cuisine:
    position: int
    name: str
    keyword: str
    top_k: int | None
    label_id: int | None


@dataclass(frozen=True)
class Profile:
    name: str
    cuisines: tuple[Cuisine, ...]
    stop_words: frozenset[str]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.cuisines]

    @property
    def max_k(self) -> int:
        return max((c.top_k or 0) for c in self.cuisines) if self.cuisines else 0

    def top_k_of(self) -> dict[str, int]:
        return {c.name: c.top_k for c in self.cuisines if c.top_k is not None}

    def label_of(self) -> dict[str, int]:
        return {c.name: c.label_id for c in self.cuisines if c.label_id is not None}

    def cuisine_of_label(self) -> dict[int, str]:
        return {c.label_id: c.name for c in self.cuisines if c.label_id is not None}


def _bounded_rows(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_PARAMETER_ROWS + 1).collect()
    if len(rows) > MAX_PARAMETER_ROWS:
        raise ValueError(f"{what} has more than {MAX_PARAMETER_ROWS} rows; it is not a parameter list")
    return rows


def profile_from_frames(name: str, keywords: DataFrame, stops: DataFrame) -> Profile:
    """Build a profile from the two parameter tables (repeated rows collapse)."""
    kw = (keywords.where(F.col("profile") == name)
          .select("position", "cuisine", "keyword", "top_k", "label_id"))
    seen: dict[str, Cuisine] = {}
    for r in sorted(_bounded_rows(kw, "cuisine_keywords"), key=lambda r: (r["position"], r["cuisine"])):
        if r["cuisine"] not in seen:
            seen[r["cuisine"]] = Cuisine(int(r["position"]), r["cuisine"], r["keyword"],
                                         None if r["top_k"] is None else int(r["top_k"]),
                                         None if r["label_id"] is None else int(r["label_id"]))
    return Profile(name, tuple(seen.values()), _words(stops, name))


def _words(stops: DataFrame, name: str) -> frozenset[str]:
    sw = stops.where(F.col("profile").isin(BASE, name)).select("word")
    return frozenset(r["word"] for r in _bounded_rows(sw, "stop_words") if r["word"] is not None)


def load_profile(spark: SparkSession, tables_dir: str, name: str) -> Profile:
    """The named profile of the parameter tables in ``tables_dir``."""
    return profile_from_frames(name, tables.cuisine_keywords(spark, tables_dir),
                               tables.stop_words(spark, tables_dir))


def load_stop_words(spark: SparkSession, tables_dir: str, name: str) -> frozenset[str]:
    """Base stop words plus the extras of one profile."""
    return load_profile(spark, tables_dir, name).stop_words
