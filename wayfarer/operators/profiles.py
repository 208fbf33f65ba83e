"""Visit enrichment and traveler profiles: parsed visit dates, visit seasons, favorite
types, party size, visit totals and activity levels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.columns import activity_level, parse_by_formats, parse_visit_date, season_of_month
from wayfarer.operators.catalog import distinct_visits

ENRICHED_COLUMNS = ["HistoryID", "UserID", "DestinationID", "VisitDate", "ExperienceRating",
                    "VisitYear", "VisitMonth", "VisitSeason", "Type", "State"]

PROFILE_COLUMNS = ["UserID", "Name", "Email", "Preferences", "Gender", "NumberOfAdults", "NumberOfChildren",
                   "PartySize", "HasChildren", "FavoriteType", "TotalVisits", "ActivityLevel"]


def dated_visits(visits: DataFrame) -> DataFrame:
    """Distinct visits with VisitDate parsed to timestamp_ntz, calendar parts and visit season."""
    v = distinct_visits(visits).withColumn("VisitDate", parse_visit_date(F.col("VisitDate")))
    return (v.withColumn("VisitYear", F.year("VisitDate"))
            .withColumn("VisitMonth", F.month("VisitDate"))
            .withColumn("VisitSeason", season_of_month(F.col("VisitMonth"))))


DATE_FORMATS = ["yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy"]


def visit_date_formats(visits: DataFrame, formats: list[str] | None = None) -> DataFrame:
    """How many distinct visits have a date in each format, and the earliest and latest of these dates.

    Visits count for the first format that fits, else as 'unparsed', or as 'missing' where the date is null."""
    formats = formats or DATE_FORMATS
    found = distinct_visits(visits).select("VisitDate", parse_by_formats(F.col("VisitDate"), formats).alias("found"))
    counted = (found.groupBy(F.coalesce("found.format", F.when(F.col("VisitDate").isNull(), "missing").otherwise("unparsed")).alias("format"))
               .agg(F.count(F.lit(1)).alias("visits"), F.min("found.date").alias("first_date"), F.max("found.date").alias("last_date")))
    names = visits.sparkSession.createDataFrame([(name,) for name in [*formats, "unparsed", "missing"]], "format string")
    return names.join(counted, "format", "left").select("format", F.coalesce("visits", F.lit(0).cast("bigint")).alias("visits"),
                                                        "first_date", "last_date")


def destination_types(destinations: DataFrame) -> DataFrame:
    """DestinationID with its Type (NULL -> 'General') and State."""
    return destinations.select("DestinationID", F.coalesce("Type", F.lit("General")).alias("Type"), "State")


def enriched_visits(visits: DataFrame, destinations: DataFrame) -> DataFrame:
    """Dated visits with the visited destination's type and state (NULL when unknown)."""
    return dated_visits(visits).join(destination_types(destinations), "DestinationID", "left").select(
        *ENRICHED_COLUMNS)


def favorite_types(visits: DataFrame, destinations: DataFrame) -> DataFrame:
    """Each traveler's most visited type; ties go to the smallest type in binary order.

    Counts per (traveler, type) and the per-traveler minimum of (-count, Type) are both
    partial aggregates, so a very active traveler never lands whole in one task."""
    v = (distinct_visits(visits).select("UserID", "DestinationID")
         .where(F.col("UserID").isNotNull() & F.col("DestinationID").isNotNull())
         .join(destination_types(destinations).select("DestinationID", "Type"), "DestinationID", "inner"))
    counts = v.groupBy("UserID", "Type").agg(F.count(F.lit(1)).alias("VisitCount"))
    best = counts.groupBy("UserID").agg(
        F.min(F.struct((-F.col("VisitCount")).alias("neg"), F.col("Type").alias("Type"))).alias("b"))
    return best.select("UserID", F.col("b.Type").alias("FavoriteType"), (-F.col("b.neg")).alias("VisitCount"))


def user_visit_totals(visits: DataFrame) -> DataFrame:
    return (distinct_visits(visits).where(F.col("UserID").isNotNull())
            .groupBy("UserID").agg(F.count(F.lit(1)).alias("TotalVisits")))


def user_profiles(travelers: DataFrame, visits: DataFrame, destinations: DataFrame) -> DataFrame:
    """Traveler rows with defaults filled, party size, favorite type, visit total and activity."""
    t = (travelers
         .withColumn("Preferences", F.coalesce("Preferences", F.lit("General")))
         .withColumn("NumberOfAdults", F.coalesce("NumberOfAdults", F.lit(1).cast("bigint")))
         .withColumn("NumberOfChildren", F.coalesce("NumberOfChildren", F.lit(0).cast("bigint"))))
    t = (t.withColumn("PartySize", F.col("NumberOfAdults") + F.col("NumberOfChildren"))
         .withColumn("HasChildren", (F.col("NumberOfChildren") > 0).cast("int")))
    fav = favorite_types(visits, destinations).select("UserID", "FavoriteType")
    totals = user_visit_totals(visits)
    out = (t.join(fav, "UserID", "left").join(totals, "UserID", "left")
           .withColumn("TotalVisits", F.coalesce("TotalVisits", F.lit(0).cast("bigint"))))
    return out.withColumn("ActivityLevel", activity_level(F.col("TotalVisits"))).select(*PROFILE_COLUMNS)


def user_type_counts(visits: DataFrame, destinations: DataFrame) -> DataFrame:
    """Visits per (traveler, destination type), for visits with a traveler and a known destination."""
    v = (distinct_visits(visits).select("UserID", "DestinationID")
         .where(F.col("UserID").isNotNull() & F.col("DestinationID").isNotNull())
         .join(destination_types(destinations).select("DestinationID", "Type"), "DestinationID", "inner"))
    return v.groupBy("UserID", "Type").agg(F.count(F.lit(1)).alias("VisitCount"))
