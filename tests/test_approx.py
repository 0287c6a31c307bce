"""Approximate jobs checked against their exact counterparts and stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from revlens.plans import analytics, feed, reports
from revlens.operators import prepare
from revlens.functions import text
from revlens.sources import profiles, tables
from tests.conftest import tables_dir

D = "sf0.01"


def _check_top_words(exact, approx, top_k, error_share):
    """Estimates within ``error_share`` of W; selection within twice that around the k-th count."""
    true = {(r["cuisine"], r["polarity"], r["word"]): r["n"] for r in exact}
    groups = {}
    for (c, p, w), n in true.items():
        groups.setdefault((c, p), []).append(n)
    for (c, p), counts in groups.items():
        eps = sum(counts) * error_share
        k = top_k[c]
        ordered = sorted(counts, reverse=True)
        nk = ordered[k - 1] if len(ordered) >= k else 0
        reported = [r for r in approx if r["cuisine"] == c and r["polarity"] == p]
        words = [r["word"] for r in reported]
        assert len(words) == len(set(words)) and len(words) <= k
        for r in reported:
            assert abs(r["n"] - true[(c, p, r["word"])]) <= eps
            assert true[(c, p, r["word"])] >= nk - 2 * eps
        for (c2, p2, w), n in true.items():
            if (c2, p2) == (c, p) and n > nk + 2 * eps:
                assert w in words


def test_approx_top_words_within_bounds(spark):
    d = tables_dir(D)
    exact = reports.full_word_counts(spark, d).collect()
    top_k = profiles.load_profile(spark, d, profiles.FULL).top_k_of()
    _check_top_words(exact, analytics.approx_top_words(spark, d).collect(), top_k, 1 / 1000)


def test_small_summaries_stay_within_their_bound(spark):
    d = tables_dir(D)
    exact = reports.full_word_counts(spark, d).collect()
    top_k = profiles.load_profile(spark, d, profiles.FULL).top_k_of()
    _check_top_words(exact, analytics.approx_top_words(spark, d, capacity=50).collect(), top_k, 1 / 50)


def test_approx_distinct_words_within_five_percent(spark):
    d = tables_dir(D)
    exact = reports.full_word_counts(spark, d).groupBy("cuisine", "polarity").count().collect()
    est = {(r["cuisine"], r["polarity"]): r["distinct_words"]
           for r in analytics.approx_distinct_words(spark, d).collect()}
    assert len(est) == len(exact)
    for r in exact:
        assert abs(est[(r["cuisine"], r["polarity"])] - r["count"]) <= 0.05 * r["count"]


def test_approx_quantiles_rank_condition(spark):
    d = tables_dir(D)
    profile = profiles.load_profile(spark, d, profiles.FULL)
    tagged = prepare.tagged_polar_reviews(tables.reviews(spark, d), tables.businesses(spark, d), profile)
    n_words = F.when(F.col("text").isNull(), 0).otherwise(F.size(text.report_words(F.col("text"), profile.stop_words)))
    rows = prepare.explode_tags(tagged.select("polarity", "tags", n_words.alias("len")))
    lengths = {}
    for r in rows.collect():
        lengths.setdefault((r["cuisine"], r["polarity"]), []).extend([r["len"]] * r["weight"])
    got = analytics.approx_review_length_quantiles(spark, d).collect()
    assert len(got) == len(lengths)
    for r in got:
        values = sorted(lengths[(r["cuisine"], r["polarity"])])
        big_r = len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and any(abs(p - q * big_r) <= 0.01 * big_r + 1 for p in positions)


def test_approx_reviewers(spark):
    d = tables_dir(D)
    exact = {r["business_id"]: r["reviewers"] for r in feed.reviewers_per_business(spark, d).collect()}
    est = {r["business_id"]: r["reviewers"] for r in feed.approx_reviewers_per_business(spark, d).collect()}
    assert exact.keys() == est.keys()
    for b, n in exact.items():
        if n < 100:
            assert est[b] == n
        else:
            assert abs(est[b] - n) <= 0.05 * n


def test_log_odds_identity():
    p, q, pt, qt, v = 3, 7, 100, 80, 40
    direct = math.log((p + 1) / (pt + v)) - math.log((q + 1) / (qt + v))
    assert abs(direct - math.log(((p + 1) / (q + 1)) * ((qt + v) / (pt + v)))) < 1e-12
