"""Column expressions shared by the operators: cleaning, dates, scores and ranking keys."""

from wayfarer.functions.columns import (  # noqa: F401
    BUDGET_LEVELS,
    SEASON_MAP,
    SEASONS,
    activity_level,
    composite_score,
    interaction_score,
    nan_to_null,
    parse_visit_date,
    rank_key,
    season_of_month,
    strip_space,
)
