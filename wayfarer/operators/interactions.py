"""Traveler-destination interactions.

Every visit of a (traveler, destination) pair is paired with every review of that pair;
the pair's score is the mean of the paired ratings (review rating, else the visit's
experience rating) and the number of paired rows. The fan-out is never materialized:
with v visits (rating sum se over ce rated visits) and r reviews (rating sum sr over cr
rated reviews), the paired rows number v*r, their rated count is v*cr + (r-cr)*ce and
their rating sum v*sr + (r-cr)*se (v, ce and se alone when there is no review). Both
sides are partial aggregates per pair, so a hot pair costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.columns import interaction_score
from wayfarer.operators.catalog import distinct_reviews, distinct_visits

INTERACTION_COLUMNS = ["UserID", "DestinationID", "AvgInteractionRating", "InteractionCount", "InteractionScore"]
PAIR = ["UserID", "DestinationID"]


def visit_pair_stats(visits: DataFrame) -> DataFrame:
    v = distinct_visits(visits).where(F.col("UserID").isNotNull() & F.col("DestinationID").isNotNull())
    return v.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("nv"),
                                F.count("ExperienceRating").alias("ce"),
                                F.sum("ExperienceRating").alias("se"))


def review_pair_stats(reviews: DataFrame) -> DataFrame:
    r = distinct_reviews(reviews, with_text_flag=False).where(F.col("UserID").isNotNull() & F.col("DestinationID").isNotNull())
    return r.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("nr"),
                                F.count("Rating").alias("cr"),
                                F.sum("Rating").alias("sr"))


def combine_pair_stats(vstats: DataFrame, rstats: DataFrame) -> DataFrame:
    """Interaction rows from per-pair visit and review statistics (see module docstring)."""
    j = vstats.join(rstats, PAIR, "left")
    has_r = F.coalesce(F.col("nr"), F.lit(0)) > 0
    unrated_r = F.col("nr") - F.col("cr")
    count = F.when(has_r, F.col("nv") * F.col("nr")).otherwise(F.col("nv"))
    rated = F.when(has_r, F.col("nv") * F.col("cr") + unrated_r * F.col("ce")).otherwise(F.col("ce"))
    total = F.when(has_r, F.col("nv") * F.coalesce(F.col("sr"), F.lit(0.0))
                   + unrated_r * F.coalesce(F.col("se"), F.lit(0.0))).otherwise(F.col("se"))
    out = j.select(*PAIR, count.cast("bigint").alias("InteractionCount"),
                   F.when(rated > 0, total / rated).alias("AvgInteractionRating"))
    out = out.withColumn("InteractionScore",
                         interaction_score(F.col("AvgInteractionRating"), F.col("InteractionCount")))
    return out.select(*INTERACTION_COLUMNS)


def user_destination_interactions(visits: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per visited (traveler, destination) pair with its mean rating, paired-row count
    and InteractionScore = mean*0.7 + ln(1+count)*0.3."""
    return combine_pair_stats(visit_pair_stats(visits), review_pair_stats(reviews))
