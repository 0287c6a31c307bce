"""The report's past states and its refresh with pending reviews, by plain counting and in steps."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pytest

from revlens.plans import history, reports, spam
from revlens.sources import tables
from tests import plain
from tests.conftest import tables_dir

SIZES = ["sf0.01", "odd"]


class Report:
    """The flagship report over any rows of one folder's feed."""

    def __init__(self, spark, folder: str, rows: list[dict]) -> None:
        words = plain.Words(spark, folder)
        self._cuisines, self._top_k = plain.joined_cuisines(words, folder), words.top_k
        self._tokens = words.of([row["text"] for row in rows])

    def counts(self, rows: list[dict]) -> dict[tuple[str, str], Counter]:
        found = defaultdict(Counter)
        for row in rows:
            for cuisine, times in self._cuisines[row["business_id"]].items() if plain.polarity(row["stars"]) else ():
                for word in self._tokens[row["text"]]:
                    found[cuisine, plain.polarity(row["stars"])][word] += times
        return found

    def top(self, counts: dict[tuple[str, str], Counter]) -> dict[tuple, int]:
        """The rank of every listed cuisine, polarity and word."""
        return {(*key, word): rank for key, own in counts.items()
                for rank, word in plain.ranked(own, self._top_k[key[0]])}


@pytest.mark.parametrize("sf", SIZES)
def test_past_reports_equal_reports_of_a_cut_feed(spark, sf):
    folder = tables_dir(sf)
    reviews = plain.table(folder, "reviews")
    report, years = Report(spark, folder, reviews), [row["ingested_at"].year for row in reviews]
    expected = set()
    for year in range(min(years) + 1, max(years) + 2):
        turn = dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc)
        counts = report.counts(plain.current([row for row in reviews if row["ingested_at"] < turn]))
        expected |= {(turn.date(), *key[:2], rank, key[2], counts[key[:2]][key[2]]) for key, rank in report.top(counts).items()}
    found = history.report_as_of(spark, folder).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


@pytest.mark.parametrize("sf", SIZES)
def test_refresh_equals_two_full_reports(spark, sf, scratch):
    folder = tables_dir(sf)
    reviews, pending = plain.table(folder, "reviews"), plain.table(folder, "pending_reviews")
    bursts = {row["review_id"] for row in spam.author_review_bursts(spark, folder).collect()}
    published = {(row["review_id"], row["ingested_at"]) for row in reviews}

    def valid(row: dict) -> bool:
        return bool(re.fullmatch(r"[A-Za-z0-9_-]{22}", row["review_id"]) and row["business_id"] is not None
                    and 1 <= (plain.rating(row["stars"]) or 0) <= 5 and plain.written_at(row["date"])) \
            and row["text"] is not None

    distinct = {(row["review_id"], row["ingested_at"]): row for row in pending}
    accepted = [row for key, row in distinct.items() if valid(row) and key not in published and row["review_id"] not in bursts]
    report = Report(spark, folder, reviews + pending)
    old, new = report.counts(reviews), report.counts(reviews + accepted)
    before, after = report.top(old), report.top(new)
    expected = {(*key, before.get(key), after.get(key), old[key[:2]][key[2]], new[key[:2]][key[2]]) for key in before | after}

    found = history.run_report_refresh(spark, folder, f"{scratch}/first").collect()
    assert accepted and len(found) == len(expected) and set(map(tuple, found)) == expected
    written = spark.read.parquet(f"{scratch}/first/reviews")
    assert written.columns == list(tables.REVIEW_COLUMNS) and written.count() == len(accepted)
    reasons = Counter(row["reason"] for row in spark.read.parquet(f"{scratch}/first/quarantine").collect())
    assert sum(reasons.values()) == sum(not valid(row) or row["review_id"] in bursts for row in distinct.values())
    assert reasons[history.SPAM]

    # With the accepted rows among the published ones, a second run changes nothing.
    os.mkdir(f"{scratch}/next")
    tables.reviews(spark, folder).unionByName(written).write.parquet(f"{scratch}/next/reviews.parquet")
    for name in ("pending_reviews", "businesses", "cuisine_keywords", "stop_words"):
        os.symlink(f"{folder}/{name}.parquet", f"{scratch}/next/{name}.parquet")
    again = history.run_report_refresh(spark, f"{scratch}/next", f"{scratch}/second", f"{scratch}/first/word_counts")
    assert spark.read.parquet(f"{scratch}/second/reviews").count() == 0
    rows = again.collect()
    assert {(*tuple(row)[:3], row["new_rank"], row["new_n"]) for row in rows} == {
        (*key, after[key], new[key[:2]][key[2]]) for key in after}
    assert all(row["old_rank"] == row["new_rank"] and row["old_n"] == row["new_n"] for row in rows)
    lines = [row["value"] for row in spark.read.text(f"{scratch}/second/report").collect()]
    assert lines == [row["line"] for row in reports.full_report_lines(spark, f"{scratch}/next").orderBy("line_no").collect()]
