"""Prepared tables, data profiles, cuisine analytics and feed checks against reference SQL."""

from __future__ import annotations

import pytest

from revlens.plans import analytics, feed, prepared
from revlens.plans import reference_sql as ref
from tests.compare import assert_same, duck
from tests.conftest import tables_dir

CASES = [
    (prepared.review_business_join, ref.REVIEW_BUSINESS_JOIN),
    (prepared.rated_reviews, ref.RATED_REVIEWS),
    (prepared.parse_star_ratings, ref.PARSE_STAR_RATINGS),
    (prepared.normalize_business_categories, ref.NORMALIZE_BUSINESS_CATEGORIES),
    (prepared.review_word_tokens, ref.REVIEW_WORD_TOKENS),
    (prepared.review_words, ref.REVIEW_WORDS),
    (prepared.ml_review_tokens, ref.ML_REVIEW_TOKENS),
    (prepared.category_token_counts, ref.CATEGORY_TOKEN_COUNTS),
    (prepared.joined_null_counts, ref.JOINED_NULL_COUNTS),
    (prepared.review_stars_histogram, ref.REVIEW_STARS_HISTOGRAM),
    (prepared.raw_categories_histogram, ref.RAW_CATEGORIES_HISTOGRAM),
    (prepared.review_null_counts, ref.REVIEW_NULL_COUNTS),
    (prepared.business_null_counts, ref.BUSINESS_NULL_COUNTS),
    (prepared.describe_joined_columns, ref.DESCRIBE_JOINED_COLUMNS),
    (prepared.cast_all_float, ref.CAST_ALL_FLOAT),
    (prepared.drop_null_any, ref.DROP_NULL_ANY),
    (prepared.drop_null_all, ref.DROP_NULL_ALL),
    (prepared.distinct_text_categories, ref.DISTINCT_TEXT_CATEGORIES),
    (analytics.cuisine_sentiment_counts, ref.CUISINE_SENTIMENT_COUNTS),
    (analytics.cuisine_coverage, ref.CUISINE_COVERAGE),
    (analytics.cuisine_monthly_polarity, ref.CUISINE_MONTHLY_POLARITY),
    (analytics.yearly_cuisine_ratings, ref.YEARLY_CUISINE_RATINGS),
    (analytics.business_rating_drift, ref.BUSINESS_RATING_DRIFT),
    (analytics.cuisine_word_review_counts, ref.CUISINE_WORD_REVIEW_COUNTS),
    (analytics.review_length_stats, ref.REVIEW_LENGTH_STATS),
    (analytics.cuisine_distinctive_words, ref.CUISINE_DISTINCTIVE_WORDS),
    (analytics.cuisine_bigram_top, ref.CUISINE_BIGRAM_TOP),
    (analytics.city_cuisine_top_words, ref.CITY_CUISINE_TOP_WORDS),
    (analytics.business_top_words, ref.BUSINESS_TOP_WORDS),
    (analytics.top_words_per_star, ref.TOP_WORDS_PER_STAR),
    (analytics.per_cuisine_review_sample, ref.PER_CUISINE_REVIEW_SAMPLE),
    (analytics.keyword_near_misses, ref.KEYWORD_NEAR_MISSES),
    (feed.hot_key_report, ref.HOT_KEY_REPORT),
    (feed.orphan_reviews, ref.ORPHAN_REVIEWS),
    (feed.businesses_without_reviews, ref.BUSINESSES_WITHOUT_REVIEWS),
    (feed.duplicate_review_rows, ref.DUPLICATE_REVIEW_ROWS),
    (feed.latest_review_versions, ref.LATEST_REVIEW_VERSIONS),
    (feed.late_reviews, ref.LATE_REVIEWS),
    (feed.reviewers_per_business, ref.REVIEWERS_PER_BUSINESS),
    (feed.ingest_reviews, ref.INGEST_REVIEWS),
    (feed.review_quarantine, ref.REVIEW_QUARANTINE),
    (feed.ingest_businesses, ref.INGEST_BUSINESSES),
    (feed.business_quarantine, ref.BUSINESS_QUARANTINE),
    (analytics.reviewer_rating_bias, ref.REVIEWER_RATING_BIAS),
    (analytics.cuisine_keyword_suggestions, ref.CUISINE_KEYWORD_SUGGESTIONS),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf, job, sql):
    d = tables_dir(sf)
    assert_same(job(spark, d), duck(d), sql)
