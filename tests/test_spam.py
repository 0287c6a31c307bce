"""Bursts of posts and rings of authors, against loops over all posts and on made-up cases."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from revlens.functions import text
from revlens.operators.components import connected_groups
from revlens.plans import spam
from tests import plain
from tests.conftest import tables_dir

DAY = dt.timedelta(days=1)


def every_post(folder: str) -> dict[tuple[str, str], dict[str, dt.datetime]]:
    found = defaultdict(dict)
    for row in plain.table(folder, "reviews") + plain.table(folder, "pending_reviews"):
        at = plain.written_at(row["date"])
        if at and row["user_id"] is not None and row["business_id"] is not None:
            own = found[row["user_id"], row["business_id"]]
            own[row["review_id"]] = min(at, own.get(row["review_id"], at))
    return found


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_bursts_equal_a_search_of_all_spans(spark, sf):
    expected = set()
    for (user, business), own in every_post(tables_dir(sf)).items():
        for review, at in own.items():
            size = max(sum(start <= other < start + DAY for other in own.values())
                       for start in own.values() if start <= at < start + DAY)
            if size >= 3:
                expected.add((user, business, review, at, size))
    found = spam.author_review_bursts(spark, tables_dir(sf)).collect()
    assert expected and len(found) == len(expected) and set(map(tuple, found)) == expected


def test_bursts_at_the_edges(spark):
    # Made up: b's third post comes exactly a day after the first, c's a second earlier, over midnight.
    times = {"a": ["2021-01-01 23:00:00", "2021-01-02 01:00:00"],
             "b": ["2021-01-01 10:00:00", "2021-01-01 20:00:00", "2021-01-02 10:00:00"],
             "c": ["2021-01-01 10:00:00", "2021-01-01 10:00:00", "2021-01-02 09:59:59", "2021-01-02 10:00:00"]}
    rows = [(user, "x", f"{user}{i}", at) for user, own in times.items() for i, at in enumerate(own)]
    rows += [("a", "x", "a1", "2021-01-02"), ("a", "y", "a9", "2021-01-02"), (None, "x", "n", "2021-01-02"),
             ("a", "x", "a8", "no date")]
    reviews = spark.createDataFrame(rows, "user_id string, business_id string, review_id string, date string")
    found = {(row["review_id"], row["burst_size"]) for row in spam.bursts(spam.posts(reviews)).collect()}
    assert found == {("c0", 3), ("c1", 3), ("c2", 3)}


def groups_of(links: list[tuple[str, str]]) -> dict[str, str]:
    """The smallest node that each linked node reaches."""
    near = defaultdict(set)
    for a, b in links:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    found = {}
    for start in sorted(near):
        stack = [start] if start not in found else []
        while stack:
            node = stack.pop()
            if node not in found:
                found[node] = start
                stack.extend(near[node])
    return found


def test_connected_groups(spark):
    rng = random.Random(6)
    chain = [(f"c{i:04}", f"c{i + 1:04}") for i in range(300)]
    rng.shuffle(chain)
    links = chain + [("hub", f"leaf{i}") for i in range(200)] + [("one", "one"), ("b", "a"), ("a", "b")]
    links += [(f"r{rng.randrange(200)}", f"r{rng.randrange(200)}") for _ in range(120)]
    found = connected_groups(spark.createDataFrame(links, "a string, b string")).collect()
    assert len(found) == len(groups_of(links))
    assert {row["node"]: row["group"] for row in found} == groups_of(links)
    assert connected_groups(spark.createDataFrame([], "a string, b string")).count() == 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_rings_equal_a_walk_over_all_links(spark, sf):
    rows = [row for name in ("reviews", "pending_reviews") for row in plain.table(tables_dir(sf), name)
            if row["user_id"] is not None and row["text"] is not None]
    texts = spark.createDataFrame([(value,) for value in {row["text"] for row in rows}], "t string")
    tokens = {row["t"]: tuple(word for word in row["w"] if word.isalpha())
              for row in texts.select("t", text.word_tokens(text.F.lower("t")).alias("w")).collect()}
    authors = defaultdict(set)
    for row in rows:
        if len(tokens[row["text"]]) >= 10:
            authors[tokens[row["text"]]].add(row["user_id"])
    shared = {wording: own for wording, own in authors.items() if len(own) > 1}
    group = groups_of([(min(own), user) for own in shared.values() for user in own])
    copied = defaultdict(set)
    for row in rows:
        if tokens[row["text"]] in shared:
            copied[row["user_id"]].add(row["review_id"])
    expected = {(ring, user, sum(other == ring for other in group.values()), len(copied[user]))
                for user, ring in group.items()}
    found = spam.reviewer_rings(spark, tables_dir(sf)).collect()
    assert expected and len(found) == len(expected) and set(map(tuple, found)) == expected
