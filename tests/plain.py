"""The sample tables as plain Python rows, with ratings, dates and words read without Spark plans.

Tests work results out from these by loops and counters, as a second way to reach them. Words
come from the job that lists them for each review, which has tests of its own.
"""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict
from functools import cache

import pyarrow.parquet as pq

from revlens.functions import text


def table(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def rating(stars: str | None) -> int | None:
    found = re.fullmatch(r" *([+-]?[0-9]+)([.][0-9]*)? *", stars or "")
    return int(found[1]) if found else None


def polarity(stars: str | None) -> str | None:
    value = rating(stars)
    return None if value is None or value == 3 else "Positive" if value > 3 else "Negative"


def written_at(date: str | None) -> dt.datetime | None:
    for form, shape in (("%Y-%m-%d %H:%M:%S", 19), ("%Y-%m-%d", 10), ("%m/%d/%Y", 10)):
        try:
            if date and len(date) == shape:
                return dt.datetime.strptime(date, form)
        except ValueError:
            pass
    return None


def current(reviews: list[dict]) -> list[dict]:
    """The newest version of every review."""
    found: dict[str, dict] = {}
    for row in reviews:
        if row["review_id"] not in found or row["ingested_at"] > found[row["review_id"]]["ingested_at"]:
            found[row["review_id"]] = row
    return list(found.values())


def clean_businesses(tables_dir: str) -> dict[str, dict]:
    """Businesses whose directory rows agree."""
    rows = defaultdict(dict)
    for row in table(tables_dir, "businesses"):
        rows[row["business_id"]][str(row)] = row
    return {key: next(iter(found.values())) for key, found in rows.items() if len(found) == 1}


class Words:
    """Words of texts without the stop words of the full report, and cuisines of category strings."""

    def __init__(self, spark, tables_dir: str) -> None:
        self._spark = spark
        self._stops = {row["word"] for row in table(tables_dir, "stop_words") if row["profile"] in ("base", "full")}
        self.keywords = {row["cuisine"]: row["keyword"] for row in table(tables_dir, "cuisine_keywords")
                         if row["profile"] == "full"}
        self.top_k = {row["cuisine"]: row["top_k"] for row in table(tables_dir, "cuisine_keywords")
                      if row["profile"] == "full"}

    def of(self, texts: list[str | None], lower: bool = True) -> dict[str | None, list[str]]:
        rows = self._spark.createDataFrame([(value,) for value in set(texts)], "t string")
        column = rows["t"] if not lower else text.F.lower("t")
        found = rows.select("t", text.word_tokens(column).alias("w")).collect()
        return {row["t"]: [word for word in row["w"] or [] if word.isalpha() and word not in self._stops] for row in found}

    def cuisines(self, categories: list[str | None]) -> dict[str | None, list[str]]:
        return {value: [name for name, keyword in self.keywords.items() if any(keyword in word for word in found)]
                for value, found in self.of(categories, lower=False).items()}


def joined_cuisines(words: Words, tables_dir: str) -> dict[str, Counter]:
    """How many directory rows of each business belong to each cuisine."""
    rows = table(tables_dir, "businesses")
    cuisines, found = words.cuisines([row["categories"] for row in rows]), defaultdict(Counter)
    for row in rows:
        found[row["business_id"]].update(cuisines[row["categories"]])
    return found


def ranked(values: dict[str, object], k: int) -> list[tuple[int, str]]:
    """Ranks and names of the largest values, equal ones by name."""
    best = sorted(values, key=lambda name: name.encode())
    best.sort(key=lambda name: values[name], reverse=True)
    return list(enumerate(best[:k], 1))


@cache
def stamp(value: str) -> dt.datetime:
    return dt.datetime.fromisoformat(value).replace(tzinfo=dt.timezone.utc)
