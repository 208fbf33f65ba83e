"""Popularity cut points from stored sketches, so that new destinations need no scan of the old ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.columns import nan_to_null

PRECISION = 400  # size of a sketch; its ranks are off by about 0.6%


def popularity_sketches(destinations: DataFrame, *keys: str) -> DataFrame:
    """For each value of the keys: `sketch` of the popularity that is present, the number of rows and how many lack it."""
    popularity = nan_to_null(F.col("Popularity"))
    return destinations.groupBy(*keys).agg(F.kll_sketch_agg_double(popularity, PRECISION).alias("sketch"), F.count("*").alias("n"),
                                           F.count_if(popularity.isNull()).alias("n_imputed"))


def merged_quartiles(sketches: DataFrame) -> DataFrame:
    """Cut points of all rows behind the sketches, with the columns of `popularity_quartiles`.

    Missing values count as the median. They lie in the middle of the order, so each quartile is found
    at a shifted rank among the values present. Without any value, all cut points are null."""
    n, missing = sketches.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("n_imputed"), F.lit(0))).first()
    present = n - missing

    def at(share: float) -> Column:
        # Ranks have to be known when Spark plans the query.
        if not present:
            return F.lit(None).cast("double")
        below, above = share * n / present, (share * n - missing) / present
        return F.kll_sketch_get_quantile_double("sketch", F.lit(below if below < 0.5 else above if above > 0.5 else 0.5))

    merged = sketches.agg(F.kll_merge_agg_double("sketch", PRECISION).alias("sketch"))
    return merged.select(at(0.5).alias("median"), at(0.25).alias("p25"), at(0.5).alias("p50"), at(0.75).alias("p75"),
                         F.lit(n).cast("long").alias("n"), F.lit(missing).cast("long").alias("n_imputed"))
