"""Sources and sinks round-trip: CSV exports of the raw tables, processed tables, and the
JSON Lines feedback log."""

import pytest

from wayfarer.operators import feedback
from wayfarer.plans import feedback as feedback_jobs
from wayfarer.session import scratch_path
from wayfarer.sources import store
from wayfarer.sources.tables import RAW_TABLES, read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("name", RAW_TABLES)
def test_csv_round_trip(spark, odd_dir, name):
    original = read_table(spark, odd_dir, name)
    base = scratch_path(spark, "csv")
    store.write_table(original, base, f"{name}.csv", fmt="csv")
    back = read_table(spark, store.release(spark, base).folder, name, fmt="csv")
    assert back.schema == original.schema
    # Empty strings and the missing-value tokens read back as NULL, as CSV exports intend.
    def norm(df):
        from pyspark.sql import functions as F
        cols = []
        for f in df.schema.fields:
            c = F.col(f.name)
            if f.dataType.simpleString() == "string":
                c = F.when(c.isin("", "NA", "N/A", "null", "NULL", "NaN", "nan"), None).otherwise(c)
            if f.dataType.simpleString() == "double":
                c = F.nanvl(c, F.lit(None).cast("double"))
            cols.append(c.alias(f.name))
        return df.select(cols)
    assert _rows(norm(back)) == _rows(norm(original))


def test_feedback_json_append_round_trip(spark, sf0001):
    events = feedback_jobs.feedback_events(spark, sf0001)
    path = scratch_path(spark, "feedback-json")
    feedback.append_feedback(events, path)
    feedback.append_feedback(events, path)
    back = feedback.read_feedback_json(spark, path)
    expected = _rows(events.drop("log_offset"))
    assert _rows(back) == sorted(expected + expected)
