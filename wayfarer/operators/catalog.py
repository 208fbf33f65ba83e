"""The destination catalog: popularity imputation and quartiles, review statistics,
season normalization, tiers, budget levels and the composite score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.columns import composite_score, nan_to_null, normalize_season

TIER_LABELS = ["Hidden Gem", "Emerging", "Popular", "Top Attraction"]

CATALOG_COLUMNS = ["DestinationID", "Name", "State", "Type", "Popularity", "BestTimeToVisit", "Season",
                   "PopularityTier", "AvgRating", "ReviewCount", "RatingStd", "TextReviewCount",
                   "BudgetLevel", "CompositeScore"]


def distinct_reviews(reviews: DataFrame, with_text_flag: bool = True) -> DataFrame:
    """Reviews with exact copies removed, projected to the columns the jobs use.

    Copies share their ReviewID, so the projection keeps the id (and, when asked, a
    has-text flag) instead of shuffling the review text; without the flag the text column
    is not even read."""
    cols = ["ReviewID", "DestinationID", "UserID", "Rating"]
    extra = [F.col("ReviewText").isNotNull().alias("HasText")] if with_text_flag else []
    return reviews.select(*cols, *extra).distinct().withColumn("Rating", nan_to_null(F.col("Rating")))


def distinct_visits(visits: DataFrame) -> DataFrame:
    """Visit history with rows equal in every column counted once."""
    return visits.distinct()


def review_stats(reviews: DataFrame) -> DataFrame:
    """Per destination: mean, count and sample deviation of ratings, and count of texts.

    The deviation is 0 with fewer than two ratings; NULL destination ids are ignored."""
    r = distinct_reviews(reviews).where(F.col("DestinationID").isNotNull())
    return (r.groupBy("DestinationID")
            .agg(F.avg("Rating").alias("AvgRating"),
                 F.count("Rating").alias("ReviewCount"),
                 F.coalesce(F.stddev_samp("Rating"), F.lit(0.0)).alias("RatingStd"),
                 F.count_if(F.col("HasText")).alias("TextReviewCount")))


# Above this many distinct values, exact quantiles switch from Spark's `percentile` (whose
# final buffer holds every distinct value in one task) to a distributed sort.
MAX_PERCENTILE_DISTINCT = 1_000_000


def _sorted_quantiles(values: DataFrame, col: str, qs: list[float]) -> list:
    """Exact linearly interpolated quantiles by a distributed sort: only the at most two rows
    around each position q*(n-1) reach the driver."""
    from wayfarer.operators.ranking import global_position
    present = values.select(col).where(F.col(col).isNotNull())
    n = present.count()
    if n == 0:
        return [None] * len(qs)
    wanted = {}
    for q in qs:
        pos = q * (n - 1)
        wanted[q] = (int(pos // 1), int(-(-pos // 1)), pos - pos // 1)
    positions = sorted({p for lo, hi, _ in wanted.values() for p in (lo, hi)})
    ranked = global_position(present, [F.col(col).asc()], "_pos", base=0)
    at = {r["_pos"]: r[col] for r in ranked.where(F.col("_pos").isin(positions)).collect()}
    return [at[lo] + (at[hi] - at[lo]) * frac for lo, hi, frac in wanted.values()]


def popularity_quartiles(destinations: DataFrame, approx: bool = False, accuracy: int = 10000,
                         max_distinct: int = MAX_PERCENTILE_DISTINCT) -> DataFrame:
    """Median of present popularity, then p25/p50/p75 after imputing missing values with it.

    Exact mode uses `percentile` while the number of distinct values is under
    `max_distinct` (checked with a HyperLogLog estimate), else a distributed sort;
    approximate mode uses `percentile_approx` with relative rank error about 1/accuracy."""
    pop = nan_to_null(F.col("Popularity"))
    base = destinations.select(pop.alias("p"))
    spark = destinations.sparkSession
    if not approx:
        distinct = base.agg(F.approx_count_distinct("p")).first()[0] or 0
        if distinct > max_distinct:
            counts = base.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("p").isNull()).alias("m")).first()
            (median,) = _sorted_quantiles(base, "p", [0.5])
            filled = base.select(F.coalesce(F.col("p"), F.lit(median)).alias("p"))
            p25, p50, p75 = _sorted_quantiles(filled, "p", [0.25, 0.5, 0.75]) if median is not None \
                else (None, None, None)
            return spark.createDataFrame([(median, p25, p50, p75, counts["n"], counts["m"])],
                                         "median double, p25 double, p50 double, p75 double, n bigint, "
                                         "n_imputed bigint")
    if approx:
        median = F.percentile_approx("p", 0.5, accuracy)
    else:
        median = F.percentile("p", F.lit(0.5))
    first = base.agg(median.cast("double").alias("median"),
                     F.count(F.lit(1)).alias("n"),
                     F.count_if(F.col("p").isNull()).alias("n_imputed"))
    # The median is a one-row result: a scalar subquery, not a join.
    filled = base.select(F.coalesce(F.col("p"), first.select("median").scalar()).alias("p"))
    if approx:
        q = F.percentile_approx("p", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
    else:
        q = F.percentile("p", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    cuts = filled.agg(q.alias("q")).scalar()
    return (first.withColumn("_q", cuts)
            .select(F.col("median").cast("double"),
                    F.col("_q")[0].cast("double").alias("p25"),
                    F.col("_q")[1].cast("double").alias("p50"),
                    F.col("_q")[2].cast("double").alias("p75"),
                    "n", "n_imputed"))


def destination_catalog(destinations: DataFrame, reviews: DataFrame, quartiles: DataFrame | None = None,
                        popularity_scale: float = 100.0, season_map: dict[str, str] | None = None) -> DataFrame:
    """The processed catalog: one row per destination with season, tier, review statistics,
    budget level and composite score. `season_map` replaces the usual season names."""
    if quartiles is None:
        quartiles = popularity_quartiles(destinations)
    # One row of cut points, attached as a scalar subquery.
    q = quartiles.select(F.struct("median", "p25", "p50", "p75")).scalar()
    stats = review_stats(reviews)
    pop = F.coalesce(nan_to_null(F.col("Popularity")), F.col("_q.median"))
    d = (destinations.withColumn("_q", q)
         .select("DestinationID", "Name", "State",
                 F.coalesce(F.col("Type"), F.lit("General")).alias("Type"),
                 pop.alias("Popularity"), "BestTimeToVisit", F.col("_q.p25").alias("p25"),
                 F.col("_q.p50").alias("p50"), F.col("_q.p75").alias("p75")))
    d = d.withColumn("Season", normalize_season(F.col("BestTimeToVisit"), season_map))
    d = d.withColumn("PopularityTier",
                     F.when(F.col("Popularity") <= F.col("p25"), TIER_LABELS[0])
                     .when(F.col("Popularity") <= F.col("p50"), TIER_LABELS[1])
                     .when(F.col("Popularity") <= F.col("p75"), TIER_LABELS[2])
                     .otherwise(TIER_LABELS[3]))
    d = d.withColumn("BudgetLevel",
                     F.when(F.col("Popularity") > F.col("p75"), "Premium")
                     .when(F.col("Popularity") > F.col("p50"), "Moderate")
                     .otherwise("Budget"))
    joined = d.join(stats, "DestinationID", "left")
    out = (joined
           .withColumn("AvgRating", F.coalesce(F.col("AvgRating"), F.lit(3.5)))
           .withColumn("ReviewCount", F.coalesce(F.col("ReviewCount"), F.lit(0).cast("bigint"))))
    out = out.withColumn("CompositeScore",
                         composite_score(F.col("AvgRating"), F.col("ReviewCount"), F.col("Popularity"),
                                         popularity_scale))
    return out.select(*CATALOG_COLUMNS)
