"""Streaming feedback jobs.

The feedback log is an append-only set of Parquet files of (log_offset, line). Each job
reads it with `readStream`, keeps its progress (and any aggregation state) in a
checkpoint folder, and writes every micro-batch into its own folder followed by a commit
record (`sources/store.write_batch`). Readers keep one committed copy per batch, so a
batch replayed after a failure is counted once, nothing is ever deleted, and a stop at any
point followed by a restart from the checkpoint loses no line and writes none twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.functions.events import EVENT_SCHEMA, parse_lines
from wayfarer.operators import feedback
from wayfarer.sources import store
from wayfarer.sources.buckets import BucketedTable
from wayfarer.sources.tables import FEEDBACK_LOG

EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]


def read_log_stream(spark: SparkSession, log_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feedback log as a streaming DataFrame (files are picked up as they appear)."""
    reader = spark.readStream.schema(FEEDBACK_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    folder, name = _as_folder(spark, log_path)
    if name is not None:
        # A single log file: watch its folder for that file name only.
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(folder)


def _as_folder(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """(folder, file name) for a single file, (path, None) for a folder of log files."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return hpath.getParent().toString(), hpath.getName()
    return path, None


def _run(writer, available_now: bool, timeout_seconds: float | None):
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination(timeout_seconds)
    return query


def _batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All committed per-batch outputs under `path` (with a batch_id column)."""
    return store.read_batches(spark, path, schema)


def ingest_feedback(spark: SparkSession, log_path: str, events_path: str, quarantine_path: str,
                    checkpoint_path: str, available_now: bool = True, max_files_per_trigger: int | None = None,
                    timeout_seconds: float | None = None):
    """Append typed events to the event table and invalid lines to the quarantine."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch).persist()
        store.write_batch(parsed.where(F.col("_valid")).select(*EVENT_COLUMNS), events_path, batch_id)
        store.write_batch(parsed.where(~F.col("_valid")).select("log_offset", "line"), quarantine_path, batch_id)
        parsed.unpersist()

    writer = (read_log_stream(spark, log_path, max_files_per_trigger).writeStream
              .foreachBatch(write_batch).option("checkpointLocation", checkpoint_path))
    return _run(writer, available_now, timeout_seconds)


def read_events(spark: SparkSession, events_path: str) -> DataFrame:
    return _batches(spark, events_path, EVENT_SCHEMA).drop("batch_id")


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return _batches(spark, quarantine_path, FEEDBACK_LOG).drop("batch_id")


SUMMARY_SCHEMA = T.StructType([T.StructField("total_feedback", T.LongType()),
                               T.StructField("interested", T.LongType()),
                               T.StructField("not_interested", T.LongType())])


def run_summary_stream(spark: SparkSession, log_path: str, out_path: str, checkpoint_path: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None,
                       timeout_seconds: float | None = None):
    """Running totals: a stateful global aggregate whose state lives in the checkpoint; each
    batch writes the complete current row."""
    events = parse_lines(read_log_stream(spark, log_path, max_files_per_trigger)).where(F.col("_valid"))
    counts = feedback.feedback_summary(events)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(batch, out_path, batch_id)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_path))
    return _run(writer, available_now, timeout_seconds)


def read_summary(spark: SparkSession, out_path: str) -> DataFrame:
    rows = _batches(spark, out_path, SUMMARY_SCHEMA)
    last = rows.agg(F.max("batch_id").alias("batch_id"))
    current = rows.join(F.broadcast(last), "batch_id").drop("batch_id")
    # Before the first batch the totals are zero.
    zero = spark.createDataFrame([(0, 0, 0)], SUMMARY_SCHEMA)
    return (current.unionByName(zero).agg(F.max("total_feedback").alias("total_feedback"),
                                          F.max("interested").alias("interested"),
                                          F.max("not_interested").alias("not_interested")))


DAILY_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()),
                             T.StructField("event_date", T.DateType()),
                             T.StructField("feedback", T.StringType()),
                             T.StructField("events", T.LongType())])


def run_daily_counts_stream(spark: SparkSession, log_path: str, out_path: str, checkpoint_path: str,
                            allowed_lateness: str = "4 days", available_now: bool = True,
                            max_files_per_trigger: int | None = None, timeout_seconds: float | None = None):
    """Counts per event day and reaction. The watermark trails the newest event time by more
    than the longest delay events arrive with, so late events still count in their own day
    while state for days beyond it is dropped. Each batch writes the rows it changed."""
    events = parse_lines(read_log_stream(spark, log_path, max_files_per_trigger)).where(F.col("_valid"))
    timed = (events.withColumn("event_time", F.col("timestamp").cast("timestamp"))
             .withWatermark("event_time", allowed_lateness))
    counts = (timed.groupBy(F.window("event_time", "1 day").alias("w"),
                            F.to_date("timestamp").alias("event_date"), "feedback")
              .agg(F.count(F.lit(1)).alias("events"))
              .select(F.col("w.start").alias("window_start"), "event_date", "feedback", "events"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(batch, out_path, batch_id)

    writer = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_path))
    return _run(writer, available_now, timeout_seconds)


def read_daily_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Current counts: the newest update of each (window, day, reaction), summed per day."""
    rows = _batches(spark, out_path, DAILY_SCHEMA)
    newest = rows.groupBy("window_start", "event_date", "feedback").agg(
        F.max(F.struct("batch_id", "events")).alias("b"))
    return (newest.groupBy("event_date", "feedback").agg(F.sum("b.events").cast("bigint").alias("events")))


def latest_state(spark: SparkSession, state_path: str) -> BucketedTable:
    """The newest event per (user_id, destination_id)."""
    return BucketedTable(spark, state_path, EVENT_SCHEMA, ["user_id", "destination_id"])


def run_latest_state_stream(spark: SparkSession, log_path: str, state_path: str, checkpoint_path: str,
                            available_now: bool = True, max_files_per_trigger: int | None = None,
                            timeout_seconds: float | None = None):
    """Upserts each batch's newest event per (user_id, destination_id) into the state table.

    The table holds one row per key after every batch, and a batch rewrites only the buckets of its keys.
    The newest (timestamp, log_offset) wins, so an older late event never replaces a newer one, and any
    batching or replay gives the same table."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        events = parse_lines(batch).where(F.col("_valid")).select(*EVENT_COLUMNS)
        newest = feedback.latest_per_pair(events).persist()
        table = latest_state(batch.sparkSession, state_path)
        touched = table.touched(newest)
        table.merge(str(batch_id), touched, lambda: feedback.latest_per_pair(table.read(touched).union(newest.select(*EVENT_COLUMNS))))
        newest.unpersist()

    writer = (read_log_stream(spark, log_path, max_files_per_trigger).writeStream
              .foreachBatch(write_batch).option("checkpointLocation", checkpoint_path))
    return _run(writer, available_now, timeout_seconds)


def read_latest_state(spark: SparkSession, state_path: str) -> DataFrame:
    return latest_state(spark, state_path).read()
