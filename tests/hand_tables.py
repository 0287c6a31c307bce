"""Small hand-written review and business tables with known results.

The reviews and businesses below are made up for the tests. They carry
the awkward cases: a quoted multi-line text, doubled quotes, an orphan
review, a business with no reviews, empty and lower-case categories, a
near-miss category, a NULL text and an unparseable rating.
"""

from __future__ import annotations

import datetime as dt
import os

BUSINESSES = [
    ("b1", 1.5, "Thai;Restaurants"),
    ("b2", 4.0, "Thai;Chinese"),
    ("b3", 3.5, "Latin American;American (New)"),
    ("b4", 2.0, "thai;Pizza-Bar"),
    ("b5", 5.0, None),
    ("b6", 4.5, "Bakeries"),
]

REVIEWS = [
    ("r1", "b1", "5", "Great curry, great service!"),
    ("r2", "b1", "4", 'The curry was "hot".\nWould go again'),
    ("r3", "b2", "1", "I don't like cold noodles"),
    ("r4", "b2", "3", "Average noodles"),
    ("r5", "b3", "2", "Cold stir-fry, $12.50... cold jalapeño"),
    ("r6", "b4", "5", "Nice crust"),
    ("r7", "b5", "5", "No category"),
    ("r8", "b9", "5", "Orphan"),
    ("r9", "b1", "n/a", "Unrated curry"),
    ("r10", "b1", "5", None),
]


# More rows for the prepared tables: a bakery, a number as text, a repeated text, and nothing at all.
MORE_REVIEWS = [
    ("r11", "b6", "4", "Fresh COLD bread bread"),
    ("r12", "b6", "0", " 1.5e2 "),
    ("r13", "b5", None, None),
    ("r15", "b6", "4.0", "fresh cold bread bread"),
]


def write(spark, folder: str, parameters_from: str, more: list[tuple] = ()) -> str:
    """Write the hand tables as Parquet into ``folder``, with the real parameter tables and ``more`` reviews."""
    base = dt.datetime(2020, 1, 1, 12, 0, 0)
    reviews = [(rid, f"user{i % 3}", bid, stars, "2019-12-31 10:00:00", txt, 0, 0, 0,
                base + dt.timedelta(minutes=i))
               for i, (rid, bid, stars, txt) in enumerate([*REVIEWS, *more])]
    spark.createDataFrame(reviews, "review_id string, user_id string, business_id string, stars string, "
                                   "date string, text string, useful bigint, funny bigint, cool bigint, "
                                   "ingested_at timestamp") \
        .write.parquet(os.path.join(folder, "reviews.parquet"))
    businesses = [(bid, f"name {bid}", None, "", "Town", "ST", "00000", 1.0, 2.0, stars, 1, 1, cats)
                  for bid, stars, cats in BUSINESSES]
    spark.createDataFrame(businesses, "business_id string, name string, neighborhood string, address string, "
                                      "city string, state string, postal_code string, latitude double, "
                                      "longitude double, stars double, review_count bigint, is_open int, "
                                      "categories string") \
        .write.parquet(os.path.join(folder, "businesses.parquet"))
    for name in ("cuisine_keywords", "stop_words"):
        spark.read.parquet(os.path.join(parameters_from, f"{name}.parquet")) \
            .write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
