"""Streaming feedback jobs: equal to the batch results, for any batching, across restarts
and after a batch is replayed."""

import os
import tempfile

from pyspark.sql import functions as F

from tests.compare import assert_same
from wayfarer.plans import feedback_sql as sql
from wayfarer.plans import feedback as batch
from wayfarer.sources.tables import read_table
from wayfarer.streaming import feedback_stream as fs


def _split_log(spark, data_dir, folder, parts, first=0, last=None):
    """Write the log as `parts` files, ordered by offset, keeping files first..last-1."""
    log = read_table(spark, data_dir, "feedback_log")
    ranked = log.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("log_offset")))
    for part in range(first + 1, (last or parts) + 1):
        (ranked.where(F.col("_part") == part).drop("_part").coalesce(1)
         .write.parquet(os.path.join(folder, f"part={part:03d}")))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_restart_and_replay(spark, sf0001):
    base = tempfile.mkdtemp(prefix="wayfarer-ingest-")
    src = os.path.join(base, "log")
    _split_log(spark, sf0001, src, parts=4, last=2)
    ck = os.path.join(base, "ck")
    # The log folder holds part=NNN sub-folders; stream over all files beneath it.
    files = os.path.join(src, "*")
    fs.ingest_feedback(spark, files, f"{base}/events", f"{base}/quarantine", ck, max_files_per_trigger=1)
    # Forget the last commit: the restarted query must replay that batch without duplicating it.
    commits = sorted(os.listdir(os.path.join(ck, "commits")), key=lambda n: int(n) if n.isdigit() else -1)
    os.remove(os.path.join(ck, "commits", commits[-1]))
    crc = os.path.join(ck, "commits", f".{commits[-1]}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    _split_log(spark, sf0001, src, parts=4, first=2)
    fs.ingest_feedback(spark, files, f"{base}/events", f"{base}/quarantine", ck, max_files_per_trigger=1)
    events = fs.read_events(spark, f"{base}/events")
    assert _rows(events) == _rows(batch.feedback_events(spark, sf0001))
    assert _rows(fs.read_quarantine(spark, f"{base}/quarantine")) == _rows(
        batch.feedback_corrupt_lines(spark, sf0001))


def test_summary_daily_latest_streams_match_batch(spark, sf0001):
    base = tempfile.mkdtemp(prefix="wayfarer-streams-")
    src = os.path.join(base, "log")
    _split_log(spark, sf0001, src, parts=3)
    files = os.path.join(src, "*")
    fs.run_summary_stream(spark, files, f"{base}/summary", f"{base}/ck1", max_files_per_trigger=1)
    assert _rows(fs.read_summary(spark, f"{base}/summary")) == _rows(batch.feedback_summary(spark, sf0001))
    fs.run_daily_counts_stream(spark, files, f"{base}/daily", f"{base}/ck2", max_files_per_trigger=1)
    assert_same(fs.read_daily_counts(spark, f"{base}/daily"), sf0001, sql.FEEDBACK_DAILY_COUNTS_SQL)
    fs.run_latest_state_stream(spark, files, f"{base}/latest", f"{base}/ck3", max_files_per_trigger=1)
    assert_same(fs.read_latest_state(spark, f"{base}/latest"), sf0001, sql.FEEDBACK_LATEST_STATE_SQL)
