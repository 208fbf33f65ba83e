"""Feedback analytics over typed events (batch or streaming DataFrames alike)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.operators.ranking import global_position, rank_within_group

EVENT_COLUMNS = ["log_offset", "timestamp", "user_id", "destination_id", "feedback"]


def feedback_summary(events: DataFrame) -> DataFrame:
    """One row: all events, interested and not interested (repeats counted)."""
    return events.agg(F.count(F.lit(1)).alias("total_feedback"),
                      F.count_if(F.col("feedback") == "interested").alias("interested"),
                      F.count_if(F.col("feedback") == "not_interested").alias("not_interested"))


def feedback_per_destination(events: DataFrame) -> DataFrame:
    return events.groupBy("destination_id").agg(
        F.count_if(F.col("feedback") == "interested").alias("interested"),
        F.count_if(F.col("feedback") == "not_interested").alias("not_interested"),
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("user_id").isNull()).alias("anonymous"))


def latest_per_pair(events: DataFrame) -> DataFrame:
    """Per (user_id, destination_id): the event with the latest timestamp, ties by larger offset.

    A max over (timestamp, log_offset, feedback) structs is a partial aggregate, so the
    result does not depend on arrival order or batching and hot pairs stay cheap."""
    e = events.where(F.col("user_id").isNotNull())
    best = e.groupBy("user_id", "destination_id").agg(
        F.max(F.struct("timestamp", "log_offset", "feedback")).alias("b"))
    return best.select(F.col("b.log_offset").alias("log_offset"), F.col("b.timestamp").alias("timestamp"),
                       "user_id", "destination_id", F.col("b.feedback").alias("feedback"))


def history_by_user(events: DataFrame) -> DataFrame:
    """Each traveler's events numbered from 1 in arrival (log offset) order."""
    e = events.where(F.col("user_id").isNotNull()).select(*EVENT_COLUMNS)
    return rank_within_group(e, "user_id", [F.col("log_offset").asc()], "arrival_rank").select(
        *EVENT_COLUMNS, "arrival_rank")


def daily_counts(events: DataFrame) -> DataFrame:
    return (events.groupBy(F.to_date("timestamp").alias("event_date"), "feedback")
            .agg(F.count(F.lit(1)).alias("events")))


def late_arrivals(events: DataFrame, tolerance_seconds: float = 3600.0) -> DataFrame:
    """Events whose timestamp is more than the tolerance earlier than the previous event's.

    The previous event in offset order is found without a global window: events are
    numbered by a distributed sort, and each is joined to the one numbered just before."""
    numbered = global_position(events.select("log_offset", "timestamp"), [F.col("log_offset").asc()], "_pos")
    prev = numbered.select((F.col("_pos") + 1).alias("_pos"), F.col("timestamp").alias("_prev_ts"))
    lag_seconds = F.expr("timestampdiff(MICROSECOND, timestamp, _prev_ts)") / F.lit(1e6)
    j = numbered.join(prev, "_pos", "left").select(lag_seconds.alias("lag"))
    late = F.col("lag") > F.lit(float(tolerance_seconds))
    return j.agg(F.count(F.lit(1)).alias("events"), F.count_if(late).alias("late_events"),
                 F.coalesce(F.max(F.when(late, F.col("lag"))), F.lit(0.0)).cast("double")
                 .alias("max_lateness_seconds"))


def feedback_by_destination_type(events: DataFrame, catalog: DataFrame) -> DataFrame:
    types = catalog.select(F.col("DestinationID").alias("destination_id"), "Type")
    j = events.select("destination_id", "feedback").join(types, "destination_id", "inner")
    return (j.groupBy("Type").agg(F.count(F.lit(1)).alias("events"),
                                  F.count_if(F.col("feedback") == "interested").alias("interested"))
            .withColumn("interest_rate", F.col("interested") / F.col("events")))


def feedback_history(events: DataFrame) -> DataFrame:
    """All events in arrival (log offset) order, numbered from 1 without a global window."""
    return global_position(events.select(*EVENT_COLUMNS), [F.col("log_offset").asc()], "arrival_position")


def events_between(events: DataFrame, start: Column | None = None, end: Column | None = None, user_id: int | None = None) -> DataFrame:
    """Events from `start` on and before `end`, of one traveler or of all.

    The timestamp decides, not the arrival, so adjoining ranges give each event exactly once."""
    for wanted in (None if start is None else F.col("timestamp") >= start, None if end is None else F.col("timestamp") < end,
                   None if user_id is None else F.col("user_id") == user_id):
        if wanted is not None:
            events = events.where(wanted)
    return events.select(*EVENT_COLUMNS)


def adjusted_popularity(events: DataFrame, catalog: DataFrame, as_of: Column | None = None, days: int = 90, weight: float = 0.3) -> DataFrame:
    """Each destination's composite score, moved by how far its recent share of interest lies from that of all.

    Recent events are those of the last `days` days up to `as_of`, by default the latest event."""
    until = events.agg(F.max("timestamp")).scalar() if as_of is None else as_of
    recent = events.where((F.col("timestamp") > until - F.make_dt_interval(F.lit(days))) & (F.col("timestamp") <= until))
    counts = feedback_per_destination(recent).select(F.col("destination_id").alias("DestinationID"), "interested", "total")
    # One row a destination, used twice: for itself and for the share of all.
    scored = catalog.select("DestinationID", "CompositeScore").join(counts, "DestinationID", "left").checkpoint()
    overall = scored.agg(F.try_divide(F.sum("interested"), F.sum("total"))).scalar()
    rate = F.col("interested") / F.col("total")
    return scored.select("DestinationID", "CompositeScore", F.coalesce("total", F.lit(0).cast("bigint")).alias("recent_events"),
                         rate.alias("interest_rate"),
                         (F.col("CompositeScore") + F.coalesce(F.lit(weight) * (rate - overall), F.lit(0.0))).alias("AdjustedScore"))


def visit_conversion(events: DataFrame, visits: DataFrame, days: int = 180) -> DataFrame:
    """Per destination and reaction: the share of events that a visit of the same traveler follows within `days` days.

    `visits` has parsed dates. Events of a traveler on one day count together, and a pair's visits are its
    different days, so neither busy travelers nor busy destinations multiply rows."""
    pair = [F.col("user_id"), F.col("destination_id")]
    reactions = (events.where(F.col("user_id").isNotNull())
                 .groupBy(*pair, "feedback", F.to_date("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("n")))
    visited = (visits.where("UserID is not null and DestinationID is not null and VisitDate is not null")
               .groupBy(F.col("UserID").alias("user_id"), F.col("DestinationID").alias("destination_id"))
               .agg(F.collect_set(F.to_date("VisitDate")).alias("dates")))
    follows = lambda date: (date >= F.col("day")) & (date <= F.date_add("day", days))
    wait = F.date_diff(F.array_min(F.filter("dates", follows)), F.col("day"))
    waited = reactions.join(visited, ["user_id", "destination_id"], "left").withColumn("wait", wait)
    converted = F.coalesce(F.sum(F.when(F.col("wait").isNotNull(), F.col("n"))), F.lit(0).cast("bigint"))
    return (waited.groupBy("destination_id", "feedback")
            .agg(F.sum("n").alias("events"), converted.alias("converted"), F.sum(F.col("wait") * F.col("n")).alias("waited"))
            .select("destination_id", "feedback", "events", "converted", (F.col("converted") / F.col("events")).alias("conversion_rate"),
                    F.try_divide("waited", "converted").alias("mean_days")))


def append_feedback(events: DataFrame, path: str) -> None:
    """Append typed events to a JSON Lines log (timestamps keep their microseconds)."""
    (events.select(*EVENT_COLUMNS[1:]).write.mode("append")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path))


def read_feedback_json(spark, path: str) -> DataFrame:
    """Read a JSON Lines feedback log written by `append_feedback` with its declared schema."""
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("timestamp", T.TimestampNTZType()),
                           T.StructField("user_id", T.LongType()),
                           T.StructField("destination_id", T.LongType()),
                           T.StructField("feedback", T.StringType())])
    return (spark.read.schema(schema).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
            .json(path))
