"""The best destinations to visit in each month, read from free best-time texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.columns import strip_space
from wayfarer.operators.ranking import top_k_per_group

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Months of the season names that destination lists use.
SEASON_MONTHS = {
    "Spring": [3, 4, 5],
    "Summer": [6, 7, 8],
    "Fall": [9, 10, 11],
    "Autumn": [9, 10, 11],
    "Winter": [12, 1, 2],
}


def suitable_months(best_time: Column, season_months: dict[str, list[int]] | None = None) -> Column:
    """The months that a best-time text names, as an array.

    A text is a season of the map, or two months such as Nov-Feb, which also cover those between them,
    across the new year if need be. Any other text, and null, means the whole year."""
    seasons = SEASON_MONTHS if season_months is None else season_months
    text = strip_space(best_time)
    names = "|".join(MONTHS)
    month = lambda group: F.array_position(F.array(*map(F.lit, MONTHS)), F.regexp_extract(text, f"^({names})[-–]({names})\\z", group)).cast("int")
    first, last = month(1), month(2)
    around = F.concat(F.sequence(first, F.lit(12)), F.sequence(F.lit(1), last))
    months = F.when(first > 0, F.when(first <= last, F.sequence(first, last)).otherwise(around))
    for season, numbers in seasons.items():
        months = F.when(text == season, F.array(*map(F.lit, numbers)).cast("array<int>")).otherwise(months)
    return F.coalesce(months, F.sequence(F.lit(1), F.lit(12)))


def monthly_guide(catalog: DataFrame, k: int = 10, season_months: dict[str, list[int]] | None = None) -> DataFrame:
    """Per month: the k suitable destinations with the highest composite score, and how many are suitable."""
    listed = catalog.select("DestinationID", "CompositeScore", F.explode(suitable_months(F.col("BestTimeToVisit"), season_months)).alias("month"))
    counts = listed.groupBy("month").agg(F.count(F.lit(1)).alias("suitable"))
    best = top_k_per_group(listed, ["month"], "CompositeScore", k)
    return best.join(counts, "month").select("month", "rank", "DestinationID", "CompositeScore", "suitable")
