"""Classifier data, sinks and streaming results against reference SQL."""

from __future__ import annotations

import pytest

from revlens.plans import classifier, reports, streams
from revlens.plans import reference_sql as ref
from tests.compare import assert_same, duck
from tests.conftest import tables_dir

CASES = [
    (classifier.classifier_training_set, ref.CLASSIFIER_TRAINING_SET),
    (classifier.cuisine_label_counts, ref.CUISINE_LABEL_COUNTS),
    (classifier.classifier_split, ref.CLASSIFIER_SPLIT),
    (classifier.shuffle_examples, ref.SHUFFLE_EXAMPLES),
    (classifier.vocabulary_document_frequency, ref.VOCABULARY_DOCUMENT_FREQUENCY),
    (classifier.tfidf_top_terms_per_cuisine, ref.TFIDF_TOP_TERMS_PER_CUISINE),
    (classifier.review_term_counts, ref.REVIEW_TERM_COUNTS),
    (reports.word_counts_text_sink, ref.WORD_COUNTS_TEXT_SINK),
    (streams.merge_review_batches, ref.MERGE_REVIEW_BATCHES),
    (streams.streaming_review_ingest, ref.STREAMING_REVIEW_INGEST),
    (streams.streaming_latest_reviews, ref.STREAMING_LATEST_REVIEWS),
    (streams.streaming_top_words, ref.STREAMING_TOP_WORDS),
    (streams.streaming_daily_polarity_counts, ref.STREAMING_DAILY_POLARITY_COUNTS),
    (streams.streaming_business_sentiment, ref.STREAMING_BUSINESS_SENTIMENT),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf, job, sql):
    d = tables_dir(sf)
    assert_same(job(spark, d), duck(d), sql)
