"""Column expressions (all JVM-side built-ins, no Python UDFs)."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Best-time-to-visit values that map to a season; every other value, null included, is Year-round.
SEASON_MAP = {
    "Spring": "Spring",
    "Summer": "Summer",
    "Fall": "Fall",
    "Autumn": "Fall",
    "Winter": "Winter",
    "Year-round": "Year-round",
    "All": "Year-round",
}

# The normalized seasons, in calendar order.
SEASONS = ["Spring", "Summer", "Fall", "Winter", "Year-round"]

# Budget levels from cheapest to dearest.
BUDGET_LEVELS = ["Budget", "Moderate", "Premium"]

# Activity levels by total visits: 0 New, 1-3 Occasional, 4-7 Regular, 8 or more Frequent.
ACTIVITY_LEVELS = ["New", "Occasional", "Regular", "Frequent"]

# Leading or trailing white space of any kind: Unicode spaces, tabs, and the
# information separators 0x1C-0x1F that Python's str.strip() also removes.
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def nan_to_null(c: Column) -> Column:
    """NaN means missing: turn it into NULL."""
    return F.nanvl(c, F.lit(None).cast("double"))


def normalize_season(best_time: Column, mapping: dict | None = None) -> Column:
    """Map a raw best-time-to-visit string to Spring, Summer, Fall, Winter or Year-round."""
    mapping = mapping or SEASON_MAP
    stripped = strip_space(best_time)
    expr = None
    for raw, season in mapping.items():
        cond = stripped == F.lit(raw)
        expr = F.when(cond, F.lit(season)) if expr is None else expr.when(cond, F.lit(season))
    return expr.otherwise(F.lit("Year-round"))


_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def parse_visit_date(raw: Column) -> Column:
    """Parse 'yyyy-MM-dd' or 'yyyy-MM-dd HH:mm:ss' (surrounding white space ignored) into
    timestamp_ntz; anything else, impossible calendar dates included, gives NULL."""
    s = strip_space(raw)
    return F.when(s.rlike(_DATE_SHAPE), s.try_cast("timestamp_ntz"))


def parse_by_formats(raw: Column, formats: list[str]) -> Column:
    """The first format that a date text matches in full, and its date, as a struct; null if there is none.

    Formats are date patterns of digits, such as dd/MM/yyyy. Surrounding white space is ignored. Every
    letter stands for one digit, and the text must name a real date and time."""
    text = strip_space(raw)
    found = []
    for pattern in formats:
        shape = "".join("[0-9]" if c.isalpha() else re.escape(c) for c in pattern)
        date = F.when(text.rlike(f"^{shape}\\z"), F.try_to_timestamp(text, F.lit(pattern))).cast("date")
        found.append(F.when(date.isNotNull(), F.struct(F.lit(pattern).alias("format"), date.alias("date"))))
    return F.coalesce(*found)


def season_of_month(month: Column) -> Column:
    """Months 12, 1, 2 Winter; 3-5 Spring; 6-8 Summer; anything else, NULL included, Fall."""
    return (F.when(month.isin(12, 1, 2), "Winter")
            .when(month.isin(3, 4, 5), "Spring")
            .when(month.isin(6, 7, 8), "Summer")
            .otherwise("Fall"))


def activity_level(total_visits: Column) -> Column:
    return (F.when(total_visits <= 0, "New")
            .when(total_visits <= 3, "Occasional")
            .when(total_visits <= 7, "Regular")
            .otherwise("Frequent"))


def composite_score(avg_rating: Column, review_count: Column, popularity: Column,
                    popularity_scale: float = 100.0) -> Column:
    """AvgRating*0.4 + ln(1+ReviewCount)*0.3 + Popularity/scale*0.3."""
    return (avg_rating * F.lit(0.4) + F.log1p(review_count.cast("double")) * F.lit(0.3)
            + popularity / F.lit(float(popularity_scale)) * F.lit(0.3))


def interaction_score(avg_rating: Column, count: Column) -> Column:
    """AvgInteractionRating*0.7 + ln(1+InteractionCount)*0.3 (NULL when the rating is NULL)."""
    return avg_rating * F.lit(0.7) + F.log1p(count.cast("double")) * F.lit(0.3)


def rank_key(score: Column, places: int = 9) -> Column:
    """Ranking key: the score rounded, so float noise below the last place never reorders ties."""
    return F.round(score, places)
