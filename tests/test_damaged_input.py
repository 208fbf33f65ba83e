"""The feedback lines, with their damage, and the CSV file are made up for the test."""

import os

import numpy as np
import pytest

from wayfarer.functions.events import parse_lines
from wayfarer.operators.incremental import merge_batch
from wayfarer.session import scratch_path
from wayfarer.sources.tables import REVIEWS, VISIT_HISTORY, read_table

GOOD = '{"timestamp": "2026-05-01T10:00:00", "user_id": null, "destination_id": 4, "feedback": "interested"}'


def test_a_line_holds_one_object(spark):
    lines = {
        GOOD: True, f"  {GOOD} ": True, GOOD[:-1] + ', "tags": [1, 2]}': True,
        GOOD + GOOD: False, f"{GOOD},{GOOD}": False, f"{GOOD} }}": False, f"{GOOD}] {{}}": False, f'{GOOD}}} {{"a":{{}}': False, f"[{GOOD}]": False,
        GOOD.replace(":00\"", ":00\\n\""): False, "": False, "null": False, "{}": False, GOOD[:40]: False,
    }
    log = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "log_offset long, line string")
    assert {r.line: r._valid for r in parse_lines(log).collect()} == lines


def test_csv_nan_is_missing(spark):
    base = scratch_path(spark, "csv-nan")
    rows = ["DestinationID,Name,State,Type,Popularity,BestTimeToVisit", "1,A,NaN,Beach,NaN,Summer", "2,B,X,Lake,7.5,"]
    spark.createDataFrame([(row,) for row in rows], "value string").coalesce(1).write.text(os.path.join(base, "destinations.csv"))
    found = [tuple(r) for r in read_table(spark, base, "destinations", fmt="csv").orderBy("DestinationID").collect()]
    assert found == [(1, "A", None, "Beach", None, "Summer"), (2, "B", "X", "Lake", 7.5, None)]


def test_a_visit_delivered_twice_counts_once(spark):
    visits = spark.createDataFrame([(1, 7, 8, "2026-01-02", 4.0)], VISIT_HISTORY)
    base = scratch_path(spark, "merge")
    for batch in ("a", "b"):
        table = merge_batch(spark, f"{base}/table", f"{base}/rows", batch, visits, spark.createDataFrame([], REVIEWS))
    assert [r.InteractionCount for r in table.collect()] == [1]
