"""Merges touch only the buckets of their keys, and late events replace nothing newer."""

from wayfarer.functions.events import EVENT_SCHEMA
from wayfarer.operators import incremental
from wayfarer.operators.interactions import user_destination_interactions
from wayfarer.session import scratch_path
from wayfarer.sources.buckets import BucketedTable
from wayfarer.sources.tables import Tables
from wayfarer.streaming import feedback_stream as fs


def test_a_merge_rewrites_only_touched_buckets(spark, sf0001):
    t, base = Tables(spark, sf0001), scratch_path(spark, "buckets")
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    first = incremental.merge_batch(spark, f"{base}/t", f"{base}/r", "first", t.visit_history, t.reviews)
    assert rows(first) == rows(user_destination_interactions(t.visit_history, t.reviews))
    one = t.visit_history.dropna().limit(1).withColumn("HistoryID", t.visit_history.HistoryID + 10**9)
    second = incremental.merge_batch(spark, f"{base}/t", f"{base}/r", "second", one, t.reviews.limit(0))
    assert rows(second) == rows(user_destination_interactions(t.visit_history.union(one), t.reviews))
    sizes = {r.merge_id: len(r.buckets) for r in incremental.interactions_table(spark, f"{base}/t").commits().collect()}
    assert sizes["first"] > 30 and sizes["second"] == 1


def test_a_merge_without_commit_is_not_seen(spark):
    base = scratch_path(spark, "buckets")
    table = BucketedTable(spark, base, spark.range(1).schema, ["id"], buckets=4)
    assert table.read().count() == table.version() == 0
    table.merge("a", table.touched(spark.range(10)), lambda: spark.range(10))
    spark.range(99).selectExpr("id", "0 as bucket").write.partitionBy("bucket").parquet(f"{base}/v=stopped")
    assert table.read().count() == 10


def test_late_events_change_nothing_newer(spark):
    base = scratch_path(spark, "late")
    line = lambda day, what: f'{{"timestamp": "2026-03-{day:02d}T10:00:00", "user_id": 7, "destination_id": 8, "feedback": "{what}"}}'
    lines = [(1, line(5, "interested")), (2, line(9, "not_interested")), (3, line(6, "interested"))]
    for offset, text in lines:
        spark.createDataFrame([(offset, text)], "log_offset long, line string").coalesce(1).write.mode("append").parquet(f"{base}/log")
        fs.run_latest_state_stream(spark, f"{base}/log", f"{base}/state", f"{base}/checkpoint")
        state = fs.read_latest_state(spark, f"{base}/state")
        assert state.schema.names == EVENT_SCHEMA.names
        assert [r.log_offset for r in state.collect()] == [min(offset, 2)]
