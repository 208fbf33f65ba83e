"""Catalog statistics and listings: KPIs, type counts, rating histogram, facets,
the explore listing and its match counts, and tier, budget and season counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.columns import ACTIVITY_LEVELS, SEASONS, normalize_season
from wayfarer.operators.ranking import dense_index, global_position


def catalog_kpis(catalog: DataFrame, top_threshold: float = 75.0) -> DataFrame:
    """One row: destinations, mean AvgRating (imputed values included), total reviews,
    and destinations whose popularity exceeds the threshold."""
    return catalog.agg(
        F.count(F.lit(1)).alias("total_destinations"),
        F.avg("AvgRating").alias("avg_rating"),
        F.coalesce(F.sum("ReviewCount"), F.lit(0)).cast("bigint").alias("total_reviews"),
        F.count_if(F.col("Popularity") > F.lit(float(top_threshold))).alias("top_attractions"))


def top_types(catalog: DataFrame, k: int = 10) -> DataFrame:
    """The k most common exact Type strings, ties by Type."""
    counts = catalog.groupBy("Type").agg(F.count(F.lit(1)).alias("destination_count"))
    order = [F.col("destination_count").desc(), F.col("Type").asc()]
    best = counts.orderBy(*order).limit(int(k))
    from pyspark.sql import Window
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def rating_histogram(catalog: DataFrame, bins: int = 20) -> DataFrame:
    """Counts of AvgRating in `bins` equal-width bins over [min, max]; the maximum lands in
    the last bin; a single bin when all values are equal."""
    spark = catalog.sparkSession
    stats = catalog.agg(F.struct(F.min("AvgRating").alias("lo"), F.max("AvgRating").alias("hi"))).scalar()
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    binned = (catalog.select("AvgRating", stats.alias("_s")).select("AvgRating", "_s.*")
              .select(F.when(F.col("hi") == F.col("lo"), F.lit(1))
                      .otherwise(F.least(F.floor((F.col("AvgRating") - F.col("lo")) / w) + 1,
                                         F.lit(bins))).cast("int").alias("bin")))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("destination_count"))
    grid = (spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"), stats.alias("_s"))
            .select("bin", "_s.*")
            .where((F.col("hi") != F.col("lo")) | (F.col("bin") == 1))
            .select("bin",
                    F.when(F.col("hi") == F.col("lo"), F.col("lo"))
                    .otherwise(F.col("lo") + (F.col("bin") - 1) * w).alias("bin_lo"),
                    F.when(F.col("hi") == F.col("lo"), F.col("lo"))
                    .otherwise(F.col("lo") + F.col("bin") * w).alias("bin_hi")))
    return (grid.join(counts, "bin", "left")
            .select("bin", "bin_lo", "bin_hi",
                    F.coalesce("destination_count", F.lit(0)).cast("bigint").alias("destination_count")))


def filter_facets(catalog: DataFrame, travelers: DataFrame) -> DataFrame:
    """Distinct states, types and traveler ids, each numbered from 1 in ascending order."""
    states = dense_index(catalog, "State", "position").select(
        F.lit("state").alias("facet"), F.col("State").alias("value"), (F.col("position") + 1).alias("position"))
    types = dense_index(catalog, "Type", "position").select(
        F.lit("type").alias("facet"), F.col("Type").alias("value"), (F.col("position") + 1).alias("position"))
    users = dense_index(travelers, "UserID", "position").select(
        F.lit("user").alias("facet"), F.col("UserID").cast("string").alias("value"),
        (F.col("position") + 1).alias("position"))
    return states.unionByName(types).unionByName(users)


def explore_filter(catalog: DataFrame, type_filter: str = "All", state_filter: str = "All",
                   min_rating: float = 3.0) -> DataFrame:
    """Catalog rows matching the explore filters ('All' is no filter); never relaxed."""
    out = catalog.where(F.col("AvgRating") >= F.lit(float(min_rating)))
    if type_filter != "All":
        out = out.where(F.col("Type") == F.lit(type_filter))
    if state_filter != "All":
        out = out.where(F.col("State") == F.lit(state_filter))
    return out


def explore_listing(catalog: DataFrame, type_filter: str = "All", state_filter: str = "All",
                    min_rating: float = 3.0) -> DataFrame:
    """The explore listing, most popular first, numbered from 1; no row limit."""
    rows = explore_filter(catalog, type_filter, state_filter, min_rating).select(
        "DestinationID", "Name", "State", "Type", "AvgRating", "Popularity", "BudgetLevel", "Season")
    return global_position(rows, [F.col("Popularity").desc(), F.col("DestinationID").asc()], "position")


def explore_match_counts(catalog: DataFrame, min_rating: float = 3.0) -> DataFrame:
    """Match counts for every (type, state) filter pair, 'All' included, in one grouping-sets pass."""
    rows = catalog.where(F.col("AvgRating") >= F.lit(float(min_rating))).select("Type", "State")
    cubed = (rows.cube("Type", "State")
             .agg(F.count(F.lit(1)).alias("matches"), F.grouping_id().alias("_g")))
    # grouping id bit 1 = Type rolled up, bit 0 = State rolled up; drop the grand total here.
    combos = (cubed.where(F.col("_g") != 3)
              .where((F.col("_g").bitwiseAND(1) == 1) | F.col("State").isNotNull())
              .select(F.when(F.col("_g").bitwiseAND(2) == 2, F.lit("All")).otherwise(F.col("Type"))
                      .alias("type_filter"),
                      F.when(F.col("_g").bitwiseAND(1) == 1, F.lit("All")).otherwise(F.col("State"))
                      .alias("state_filter"),
                      "matches"))
    total = rows.agg(F.count(F.lit(1)).alias("matches")).select(
        F.lit("All").alias("type_filter"), F.lit("All").alias("state_filter"), "matches")
    return combos.unionByName(total)


def tier_budget_counts(catalog: DataFrame) -> DataFrame:
    return catalog.groupBy("PopularityTier", "BudgetLevel").agg(F.count(F.lit(1)).alias("destination_count"))


def season_counts(destinations: DataFrame) -> DataFrame:
    """Destinations per normalized season (all five listed) and the raw spellings behind each."""
    spark = destinations.sparkSession
    per_raw = (destinations.groupBy("BestTimeToVisit").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("Season", normalize_season(F.col("BestTimeToVisit"))))
    agg = per_raw.groupBy("Season").agg(F.sum("n").alias("destination_count"),
                                        F.count(F.lit(1)).alias("raw_values"))
    seasons = spark.createDataFrame([(s,) for s in SEASONS], "Season string")
    return (seasons.join(agg, "Season", "left")
            .select("Season",
                    F.coalesce("destination_count", F.lit(0)).cast("bigint").alias("destination_count"),
                    F.coalesce("raw_values", F.lit(0)).cast("bigint").alias("raw_values")))


def activity_level_counts(profiles: DataFrame) -> DataFrame:
    """Travelers and their visits per activity level, all four levels listed."""
    spark = profiles.sparkSession
    agg = profiles.groupBy("ActivityLevel").agg(F.count(F.lit(1)).alias("travelers"),
                                                F.sum("TotalVisits").alias("visits"))
    levels = spark.createDataFrame([(s,) for s in ACTIVITY_LEVELS], "ActivityLevel string")
    return (levels.join(agg, "ActivityLevel", "left")
            .select("ActivityLevel",
                    F.coalesce("travelers", F.lit(0)).cast("bigint").alias("travelers"),
                    F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits")))
