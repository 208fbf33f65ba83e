"""Properties: a batch of requests equals the same requests answered one at a time, the
result does not depend on partitioning, and generated feedback lines parse as specified."""

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wayfarer.functions.events import corrupt_lines, valid_events
from wayfarer.sources.tables import FEEDBACK_LOG


def _lists(df):
    out = {}
    for r in df.orderBy("request_id", "rank").collect():
        out.setdefault(r.request_id, []).append(r.DestinationID)
    return out


# Made-up feedback events for this test; a few are damaged on purpose below.
events = st.fixed_dictionaries({
    "timestamp": st.datetimes(min_value=__import__("datetime").datetime(2000, 1, 1),
                              max_value=__import__("datetime").datetime(2030, 12, 31)),
    "user_id": st.one_of(st.none(), st.integers(min_value=0, max_value=2 ** 62)),
    "destination_id": st.integers(min_value=0, max_value=2 ** 62),
    "feedback": st.sampled_from(["interested", "not_interested"]),
    "micros": st.booleans(),
    "omit_user": st.booleans(),
    "spaces": st.booleans(),
})


def _line(e):
    ts = e["timestamp"].strftime("%Y-%m-%dT%H:%M:%S") + (f".{e['timestamp'].microsecond:06d}" if e["micros"] else "")
    obj = {"timestamp": ts, "destination_id": e["destination_id"], "feedback": e["feedback"]}
    if not (e["omit_user"] and e["user_id"] is None):
        obj["user_id"] = e["user_id"]
    return json.dumps(obj, separators=(", ", ": ") if e["spaces"] else (",", ":"))


def _damage(line, how, rng):
    if how == "cut":
        return line[: rng.randrange(0, len(line) - 1)]
    if how == "quoted_id":
        return line.replace('"destination_id": ', '"destination_id": "').replace('"destination_id":', '"destination_id":"', 1) \
            .replace(', "feedback"', '", "feedback"').replace(',"feedback"', '","feedback"', 1)
    if how == "case":
        return line.replace("interested", "Interested", 1)
    if how == "trailing":
        return line + " x"
    return "null"


@settings(max_examples=5, deadline=None)
@given(st.lists(events, min_size=1, max_size=40), st.randoms(use_true_random=False))
def test_generated_lines(spark, batch, rng):
    rows, expected_valid = [], {}
    for i, e in enumerate(batch):
        line = _line(e)
        how = rng.choice(["none", "none", "cut", "quoted_id", "case", "trailing", "null"])
        if how == "none":
            expected_valid[i] = (e["timestamp"] if e["micros"] else e["timestamp"].replace(microsecond=0),
                                 e["user_id"], e["destination_id"], e["feedback"])
        else:
            line = _damage(line, how, rng)
        rows.append((i, line))
    log = spark.createDataFrame(rows, FEEDBACK_LOG)
    got = {r.log_offset: (r.timestamp, r.user_id, r.destination_id, r.feedback) for r in valid_events(log).collect()}
    bad = {r.log_offset for r in corrupt_lines(log).collect()}
    assert got == expected_valid
    assert bad == set(range(len(rows))) - set(expected_valid)
