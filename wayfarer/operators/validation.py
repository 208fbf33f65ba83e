"""Defect counts of the raw tables before preprocessing, and quarantine of the visit and
review rows that fail a check.

Rows are first reduced to distinct contents with their number of copies (a partial
aggregate), so repeated rows are checked once and counted by multiplicity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.columns import parse_visit_date

VISIT_CHECKS = ["exact_repeat", "id_reused", "date_unparsed", "date_null", "user_null", "destination_null",
                "user_unknown", "destination_unknown"]
REVIEW_CHECKS = ["exact_repeat", "rating_missing", "user_null", "destination_null", "user_unknown",
                 "destination_unknown"]


def _known(ids: DataFrame, col: str, flag: str) -> DataFrame:
    return ids.select(F.col(col)).where(F.col(col).isNotNull()).distinct().withColumn(flag, F.lit(True))


def _flag_keys(rows: DataFrame, travelers: DataFrame, destinations: DataFrame) -> DataFrame:
    rows = rows.join(_known(travelers, "UserID", "_user_known"), "UserID", "left")
    return rows.join(_known(destinations, "DestinationID", "_dest_known"), "DestinationID", "left")


def _failing(checks: dict[str, Column]) -> Column:
    """Array of the names of the checks a row fails."""
    return F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in checks.items()]), lambda x: x.isNotNull())


def visit_checks(visits: DataFrame, travelers: DataFrame, destinations: DataFrame) -> DataFrame:
    """Distinct visit rows with `copies`, per-check failing row counts and failed check names."""
    cols = visits.columns
    rows = visits.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    variants = rows.groupBy("HistoryID").agg(F.count(F.lit(1)).alias("_variants"))
    rows = _flag_keys(rows.join(variants, "HistoryID", "left"), travelers, destinations)
    parsed = parse_visit_date(F.col("VisitDate"))
    checks = {
        "exact_repeat": F.col("copies") > 1,
        "id_reused": F.col("_variants") > 1,
        "date_unparsed": F.col("VisitDate").isNotNull() & parsed.isNull(),
        "date_null": F.col("VisitDate").isNull(),
        "user_null": F.col("UserID").isNull(),
        "destination_null": F.col("DestinationID").isNull(),
        "user_unknown": F.col("UserID").isNotNull() & F.col("_user_known").isNull(),
        "destination_unknown": F.col("DestinationID").isNotNull() & F.col("_dest_known").isNull(),
    }
    counts = {name: F.when(c, F.col("copies") - 1 if name == "exact_repeat" else
                           (F.lit(1) if name == "id_reused" else F.col("copies"))).otherwise(0)
              for name, c in checks.items()}
    return rows.select(*cols, "copies", _failing(checks).alias("checks"),
                       *[v.cast("bigint").alias(f"n_{k}") for k, v in counts.items()])


def review_checks(reviews: DataFrame, travelers: DataFrame, destinations: DataFrame) -> DataFrame:
    cols = reviews.columns
    rows = _flag_keys(reviews.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")), travelers, destinations)
    checks = {
        "exact_repeat": F.col("copies") > 1,
        "rating_missing": F.col("Rating").isNull() | F.isnan("Rating"),
        "user_null": F.col("UserID").isNull(),
        "destination_null": F.col("DestinationID").isNull(),
        "user_unknown": F.col("UserID").isNotNull() & F.col("_user_known").isNull(),
        "destination_unknown": F.col("DestinationID").isNotNull() & F.col("_dest_known").isNull(),
    }
    counts = {name: F.when(c, F.col("copies") - 1 if name == "exact_repeat" else F.col("copies")).otherwise(0)
              for name, c in checks.items()}
    return rows.select(*cols, "copies", _failing(checks).alias("checks"),
                       *[v.cast("bigint").alias(f"n_{k}") for k, v in counts.items()])


def _report(table: str, checked: DataFrame, names: list[str]) -> DataFrame:
    sums = checked.agg(*[F.coalesce(F.sum(f"n_{n}"), F.lit(0)).cast("bigint").alias(n) for n in names])
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("failing_rows"))
                                  for n in names]))
    return sums.select(F.lit(table).alias("table_name"), stacked.alias("s")).select(
        "table_name", "s.check_name", "s.failing_rows")


def validation_report(destinations: DataFrame, travelers: DataFrame, visits_checked: DataFrame,
                      reviews_checked: DataFrame) -> DataFrame:
    pop = F.col("Popularity")
    d = destinations.agg(
        F.count_if(pop.isNull() | F.isnan(pop)).alias("popularity_missing"),
        F.count_if(pop.isNotNull() & ~F.isnan(pop) & ((pop < 0) | (pop > 100))).alias("popularity_out_of_range"))
    t = travelers.agg(F.count_if(F.col("NumberOfAdults").isNull()).alias("adults_missing"),
                      F.count_if(F.col("NumberOfChildren").isNull()).alias("children_missing"))

    def stack(df: DataFrame, table: str, names: list[str]) -> DataFrame:
        arr = F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint")
                                           .alias("failing_rows")) for n in names]))
        return df.select(F.lit(table).alias("table_name"), arr.alias("s")).select(
            "table_name", "s.check_name", "s.failing_rows")

    return (stack(d, "destinations", ["popularity_missing", "popularity_out_of_range"])
            .unionByName(stack(t, "travelers", ["adults_missing", "children_missing"]))
            .unionByName(_report("visit_history", visits_checked, VISIT_CHECKS))
            .unionByName(_report("reviews", reviews_checked, REVIEW_CHECKS)))


def quarantine(checked: DataFrame, columns: list[str]) -> DataFrame:
    """Failing rows (distinct contents with their copies) and the names of the checks they fail."""
    return checked.where(F.size("checks") > 0).select(*columns, "copies", "checks")
