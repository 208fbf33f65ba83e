"""Catalog and traveler jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.operators import analytics, catalog, interactions, preferences, profiles, sketches, travel_guide, visitors
from wayfarer.operators.ranking import top_k
from wayfarer.sources.tables import Tables


def build_catalog(t: Tables) -> DataFrame:
    return catalog.destination_catalog(t.destinations, t.reviews)


def review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating statistics per destination id found in the reviews."""
    return catalog.review_stats(Tables(spark, data_dir).reviews)


def popularity_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact imputation median and quartile cut points of popularity."""
    return catalog.popularity_quartiles(Tables(spark, data_dir).destinations)


def popularity_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate (1% rank error or better) median and quartiles for very large catalogs."""
    return catalog.popularity_quartiles(Tables(spark, data_dir).destinations, approx=True)


def popularity_quartiles_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of the whole catalog from one sketch per state, as regions that report apart would send them."""
    return sketches.merged_quartiles(sketches.popularity_sketches(Tables(spark, data_dir).destinations, "State"))


def destination_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed destination catalog."""
    return build_catalog(Tables(spark, data_dir))


def summer_moderate_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best destinations for a Summer trip on a Moderate budget, any type and state."""
    cat = build_catalog(Tables(spark, data_dir))
    lst = preferences.preference_list(cat, season="Summer", budget="Moderate", interests="Any",
                                      state="Any", top_n=5)
    return lst.select("rank", "DestinationID", "Name", "Season", "BudgetLevel", "CompositeScore", "MatchScore")


def recommend_popular(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n best catalog destinations by composite score (the cold-start list)."""
    cat = build_catalog(Tables(spark, data_dir))
    return top_k(cat, "CompositeScore", n)


def catalog_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.catalog_kpis(build_catalog(Tables(spark, data_dir)))


def top_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_types(build_catalog(Tables(spark, data_dir)))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rating_histogram(build_catalog(Tables(spark, data_dir)))


def filter_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return analytics.filter_facets(build_catalog(t), t.travelers)


def explore_listing(spark: SparkSession, data_dir: str, type_filter: str = "All", state_filter: str = "All",
                    min_rating: float = 3.0) -> DataFrame:
    return analytics.explore_listing(build_catalog(Tables(spark, data_dir)), type_filter, state_filter,
                                     min_rating)


def explore_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.explore_match_counts(build_catalog(Tables(spark, data_dir)))


def tier_budget_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.tier_budget_counts(build_catalog(Tables(spark, data_dir)))


def season_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.season_counts(Tables(spark, data_dir).destinations)


def enriched_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return profiles.enriched_visits(t.visit_history, t.destinations)


def favorite_types(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return profiles.favorite_types(t.visit_history, t.destinations)


def build_profiles(t: Tables) -> DataFrame:
    return profiles.user_profiles(t.travelers, t.visit_history, t.destinations)


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_profiles(Tables(spark, data_dir))


def activity_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.activity_level_counts(build_profiles(Tables(spark, data_dir)))


def user_destination_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return interactions.user_destination_interactions(t.visit_history, t.reviews)


def visit_season_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and distinct visitors per (visit season, destination type)."""
    t = Tables(spark, data_dir)
    v = profiles.enriched_visits(t.visit_history, t.destinations).where(F.col("Type").isNotNull())
    return v.groupBy("VisitSeason", "Type").agg(F.count(F.lit(1)).alias("visits"),
                                                F.countDistinct("UserID").alias("visitors"))


def visits_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly visits, distinct visitors and distinct destinations (dated visits only)."""
    t = Tables(spark, data_dir)
    v = profiles.dated_visits(t.visit_history).where(F.col("VisitDate").isNotNull())
    return v.groupBy("VisitYear", "VisitMonth").agg(F.count(F.lit(1)).alias("visits"),
                                                    F.countDistinct("UserID").alias("visitors"),
                                                    F.countDistinct("DestinationID").alias("destinations"))


def request_user_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, party size and activity level of the traveler behind each request."""
    t = Tables(spark, data_dir)
    prof = build_profiles(t).select(F.col("UserID").alias("user_id"), "Name", "PartySize", "ActivityLevel")
    return (t.trip_requests.select("request_id", "user_id").where(F.col("user_id").isNotNull())
            .join(prof, "user_id", "inner").select("request_id", "user_id", "Name", "PartySize", "ActivityLevel"))


def unreviewed_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog destinations without any rating, with visit counts and whether reviews name them."""
    t = Tables(spark, data_dir)
    cat = build_catalog(t).where(F.col("ReviewCount") == 0).select("DestinationID", "Name")
    visits = (catalog.distinct_visits(t.visit_history).where(F.col("DestinationID").isNotNull())
              .groupBy("DestinationID").agg(F.count(F.lit(1)).alias("visits")))
    named = t.reviews.select("DestinationID").where(F.col("DestinationID").isNotNull()).distinct() \
        .withColumn("has_review_rows", F.lit(True))
    return (cat.join(visits, "DestinationID", "left").join(named, "DestinationID", "left")
            .select("DestinationID", "Name", F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"),
                    F.coalesce("has_review_rows", F.lit(False)).alias("has_review_rows")))


def raw_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect counts per table and check; failing visit and review rows are quarantined to
    tables in a fresh folder under the checkpoint folder."""
    from wayfarer.operators import validation
    from wayfarer.session import scratch_path
    from wayfarer.sources import store
    t = Tables(spark, data_dir)
    visits = validation.visit_checks(t.visit_history, t.travelers, t.destinations).checkpoint(eager=True)
    reviews = validation.review_checks(t.reviews, t.travelers, t.destinations).checkpoint(eager=True)
    quarantine = store.begin(spark, scratch_path(spark, "quarantine"))
    quarantine.write(validation.quarantine(visits, t.visit_history.columns), "visit_history")
    quarantine.write(validation.quarantine(reviews, t.reviews.columns), "reviews")
    quarantine.finish()
    return validation.validation_report(t.destinations, t.travelers, visits, reviews)


def user_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per traveler and destination type (the counts behind favorite types)."""
    t = Tables(spark, data_dir)
    return profiles.user_type_counts(t.visit_history, t.destinations)


def destination_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog destination: dated visits per visit season, the peak season (most visits,
    ties in calendar order Spring, Summer, Fall, Winter; NULL without dated visits), and whether
    the catalog's best season is that peak (Year-round counts as matching any peak)."""
    t = Tables(spark, data_dir)
    cat = build_catalog(t).select("DestinationID", "Season")
    v = (profiles.dated_visits(t.visit_history).where(F.col("VisitDate").isNotNull()
                                                       & F.col("DestinationID").isNotNull())
         .groupBy("DestinationID").agg(*[F.count_if(F.col("VisitSeason") == s).alias(f"{s.lower()}_visits")
                                         for s in ("Spring", "Summer", "Fall", "Winter")]))
    order = {"Spring": 0, "Summer": 1, "Fall": 2, "Winter": 3}
    peak = F.array_min(F.array(*[F.struct((-F.col(f"{s.lower()}_visits")).alias("neg"), F.lit(i).alias("o"),
                                          F.lit(s).alias("season")) for s, i in order.items()]))
    out = cat.join(v, "DestinationID", "left")
    counts = [F.coalesce(F.col(f"{s.lower()}_visits"), F.lit(0)).cast("bigint").alias(f"{s.lower()}_visits")
              for s in order]
    out = out.select("DestinationID", "Season", *counts)
    total = sum(F.col(f"{s.lower()}_visits") for s in order)
    out = out.withColumn("peak_season", F.when(total > 0, peak.getField("season")))
    return out.withColumn("season_matches_peak",
                          F.when(F.col("peak_season").isNull(), F.lit(None).cast("boolean"))
                          .otherwise((F.col("Season") == "Year-round") | (F.col("Season") == F.col("peak_season"))))


def monthly_travel_guide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best destinations for each month of the year."""
    return travel_guide.monthly_guide(build_catalog(Tables(spark, data_dir)))


def visit_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits counted by the format of their date, to see which formats an import must know."""
    return profiles.visit_date_formats(Tables(spark, data_dir).visit_history)


def also_visited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travelers who went here also went there: the ten destinations that share most visitors with each."""
    t = Tables(spark, data_dir)
    return visitors.also_visited(t.visit_history, t.destinations)
