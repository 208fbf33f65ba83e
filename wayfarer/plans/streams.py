"""Streaming jobs run to completion over the current log (trigger availableNow).

Each call works in a fresh folder under the session's checkpoint folder, runs the stream
until it has consumed every log file present, and returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfarer.session import scratch_path
from wayfarer.sources.tables import table_path
from wayfarer.streaming import feedback_stream as fs


def feedback_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feedback log into an event table (and a quarantine); return the event table."""
    base = scratch_path(spark, "feedback-ingest")
    fs.ingest_feedback(spark, table_path(data_dir, "feedback_log"), f"{base}/events", f"{base}/quarantine",
                       f"{base}/_checkpoint")
    return fs.read_events(spark, f"{base}/events")


def feedback_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    base = scratch_path(spark, "feedback-summary")
    fs.run_summary_stream(spark, table_path(data_dir, "feedback_log"), f"{base}/out", f"{base}/_checkpoint")
    return fs.read_summary(spark, f"{base}/out")


def feedback_daily_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    base = scratch_path(spark, "feedback-daily")
    fs.run_daily_counts_stream(spark, table_path(data_dir, "feedback_log"), f"{base}/out", f"{base}/_checkpoint")
    return fs.read_daily_counts(spark, f"{base}/out")


def feedback_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reaction per (traveler, destination), kept by upserts as log lines arrive."""
    base = scratch_path(spark, "feedback-latest")
    fs.run_latest_state_stream(spark, table_path(data_dir, "feedback_log"), f"{base}/state",
                               f"{base}/_checkpoint")
    return fs.read_latest_state(spark, f"{base}/state")
