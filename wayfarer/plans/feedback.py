"""Feedback log jobs (batch): typed events, quarantine and reaction analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions import events as ev
from wayfarer.operators import catalog, feedback, profiles
from wayfarer.session import scratch_path
from wayfarer.sources import store
from wayfarer.sources.tables import Tables


def load_events(t: Tables) -> DataFrame:
    return ev.valid_events(t.feedback_log)


def feedback_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log parsed into typed events; damaged lines are left out (see corrupt lines)."""
    return load_events(Tables(spark, data_dir))


def feedback_corrupt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines that are not valid events, with their offsets."""
    return ev.corrupt_lines(Tables(spark, data_dir).feedback_log)


def feedback_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return feedback.feedback_summary(load_events(Tables(spark, data_dir)))


def feedback_per_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    return feedback.feedback_per_destination(load_events(Tables(spark, data_dir)))


def feedback_history_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return feedback.history_by_user(load_events(Tables(spark, data_dir)))


def feedback_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return feedback.late_arrivals(load_events(Tables(spark, data_dir)))


def feedback_by_destination_type(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return feedback.feedback_by_destination_type(load_events(t), catalog.destination_catalog(t.destinations,
                                                                                            t.reviews))


def destination_performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog destination: visits, distinct visitors, reviews, rating, feedback and score."""
    t = Tables(spark, data_dir)
    cat = catalog.destination_catalog(t.destinations, t.reviews).select("DestinationID", "AvgRating",
                                                                        "CompositeScore")
    visits = (catalog.distinct_visits(t.visit_history).where(F.col("DestinationID").isNotNull())
              .groupBy("DestinationID").agg(F.count(F.lit(1)).alias("visits"),
                                            F.countDistinct("UserID").alias("visitors")))
    reviews = (catalog.distinct_reviews(t.reviews, with_text_flag=False).where(F.col("DestinationID").isNotNull())
               .groupBy("DestinationID").agg(F.count(F.lit(1)).alias("reviews")))
    fb = (feedback.feedback_per_destination(load_events(t))
          .select(F.col("destination_id").alias("DestinationID"), "interested", "not_interested"))
    out = cat.join(visits, "DestinationID", "left").join(reviews, "DestinationID", "left") \
        .join(fb, "DestinationID", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("DestinationID", F.coalesce("visits", zero).alias("visits"),
                      F.coalesce("visitors", zero).alias("visitors"), F.coalesce("reviews", zero).alias("reviews"),
                      "AvgRating", "CompositeScore", F.coalesce("interested", zero).alias("interested"),
                      F.coalesce("not_interested", zero).alias("not_interested"))


def feedback_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All valid feedback events in arrival order with their position in the log."""
    return feedback.feedback_history(load_events(Tables(spark, data_dir)))


def feedback_history_export(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Writes the events of the last days before the latest one as CSV with a header, and returns what the files hold."""
    events = load_events(Tables(spark, data_dir))
    start = events.agg(F.max("timestamp") - F.make_dt_interval(F.lit(days))).scalar()
    chosen = feedback.events_between(events, start)
    export = store.begin(spark, scratch_path(spark, "feedback-export"))
    written = export.write(chosen, "feedback_history", fmt="csv")
    export.finish()
    return written


def feedback_adjusted_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Composite scores of the catalog, moved by recent feedback."""
    t = Tables(spark, data_dir)
    return feedback.adjusted_popularity(load_events(t), catalog.destination_catalog(t.destinations, t.reviews))


def feedback_visit_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a reaction to a destination is followed by a visit, to judge what feedback foretells."""
    t = Tables(spark, data_dir)
    return feedback.visit_conversion(load_events(t), profiles.dated_visits(t.visit_history))
