"""Feedback jobs agree with their reference SQL on the sample and odd tables."""

import pytest

from tests.compare import assert_same
from wayfarer.plans import feedback as jobs
from wayfarer.plans import feedback_sql as sql

CASES = [
    ("feedback_events", sql.FEEDBACK_EVENTS_SQL),
    ("feedback_corrupt_lines", sql.FEEDBACK_CORRUPT_LINES_SQL),
    ("feedback_summary", sql.FEEDBACK_SUMMARY_SQL),
    ("feedback_per_destination", sql.FEEDBACK_PER_DESTINATION_SQL),
    ("feedback_history_by_user", sql.FEEDBACK_HISTORY_BY_USER_SQL),
    ("feedback_late_arrivals", sql.FEEDBACK_LATE_ARRIVALS_SQL),
    ("feedback_by_destination_type", sql.FEEDBACK_BY_DESTINATION_TYPE_SQL),
    ("destination_performance_report", sql.DESTINATION_PERFORMANCE_REPORT_SQL),
    ("feedback_history", sql.FEEDBACK_HISTORY_SQL),
    ("feedback_history_export", sql.FEEDBACK_HISTORY_EXPORT_SQL),
    ("feedback_adjusted_popularity", sql.FEEDBACK_ADJUSTED_POPULARITY_SQL),
    ("feedback_visit_conversion", sql.FEEDBACK_VISIT_CONVERSION_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, sf001, odd_dir, name, query, which):
    data_dir = sf001 if which == "sf0.01" else odd_dir
    assert_same(getattr(jobs, name)(spark, data_dir), data_dir, query)
