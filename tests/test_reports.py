"""The top-word reports against their reference SQL, on every sample table set."""

from __future__ import annotations

import pytest

from revlens.plans import reference_sql as ref
from revlens.plans import reports
from tests.compare import assert_same, duck
from tests.conftest import tables_dir

CASES = [
    (reports.full_top_words, ref.FULL_TOP_WORDS),
    (reports.full_word_counts, ref.CUISINE_WORD_COUNTS),
    (reports.full_report_lines, ref.FULL_REPORT_LINES),
    (reports.report_table, ref.REPORT_TABLE),
    (reports.sample_top_words, ref.SAMPLE_TOP_WORDS),
    (reports.sample_report_lines, ref.SAMPLE_REPORT_LINES),
]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf, job, sql):
    d = tables_dir(sf)
    assert_same(job(spark, d), duck(d), sql)
