"""Catalog and traveler jobs agree with their reference SQL on the sample and odd tables."""

import pytest

from tests.compare import assert_same
from wayfarer.plans import catalog as jobs
from wayfarer.plans import catalog_sql as sql

CASES = [
    ("review_stats", sql.REVIEW_STATS_SQL),
    ("popularity_quartiles", sql.POPULARITY_QUARTILES_SQL),
    ("destination_catalog", sql.DESTINATION_CATALOG_SQL),
    ("summer_moderate_top5", sql.SUMMER_MODERATE_TOP5_SQL),
    ("recommend_popular", sql.RECOMMEND_POPULAR_SQL),
    ("catalog_kpis", sql.CATALOG_KPIS_SQL),
    ("top_types", sql.TOP_TYPES_SQL),
    ("rating_histogram", sql.RATING_HISTOGRAM_SQL),
    ("filter_facets", sql.FILTER_FACETS_SQL),
    ("explore_listing", sql.EXPLORE_LISTING_SQL),
    ("explore_match_counts", sql.EXPLORE_MATCH_COUNTS_SQL),
    ("tier_budget_counts", sql.TIER_BUDGET_COUNTS_SQL),
    ("season_counts", sql.SEASON_COUNTS_SQL),
    ("enriched_visits", sql.ENRICHED_VISITS_SQL),
    ("favorite_types", sql.FAVORITE_TYPES_SQL),
    ("user_profiles", sql.USER_PROFILES_SQL),
    ("activity_level_counts", sql.ACTIVITY_LEVEL_COUNTS_SQL),
    ("user_destination_interactions", sql.USER_DESTINATION_INTERACTIONS_SQL),
    ("visit_season_by_type", sql.VISIT_SEASON_BY_TYPE_SQL),
    ("visits_per_month", sql.VISITS_PER_MONTH_SQL),
    ("request_user_cards", sql.REQUEST_USER_CARDS_SQL),
    ("unreviewed_destinations", sql.UNREVIEWED_DESTINATIONS_SQL),
    ("raw_validation_report", sql.RAW_VALIDATION_REPORT_SQL),
    ("user_type_counts", sql.USER_TYPE_COUNTS_SQL),
    ("destination_seasonality", sql.DESTINATION_SEASONALITY_SQL),
    ("monthly_travel_guide", sql.MONTHLY_TRAVEL_GUIDE_SQL),
    ("visit_date_formats", sql.VISIT_DATE_FORMATS_SQL),
    ("also_visited", sql.ALSO_VISITED_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, sf001, odd_dir, name, query, which):
    data_dir = sf001 if which == "sf0.01" else odd_dir
    assert_same(getattr(jobs, name)(spark, data_dir), data_dir, query)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_sorted_quantiles_equal_percentile(spark, sf001, odd_dir, which):
    """The distributed-sort path for many distinct values gives the same cut points."""
    from wayfarer.operators import catalog as ops
    from wayfarer.sources.tables import read_table
    d = sf001 if which == "sf0.01" else odd_dir
    dest = read_table(spark, d, "destinations")
    small = ops.popularity_quartiles(dest).first()
    forced = ops.popularity_quartiles(dest, max_distinct=0).first()
    assert forced.n == small.n and forced.n_imputed == small.n_imputed
    for a, b in zip(forced[:4], small[:4]):
        assert a == pytest.approx(b, abs=1e-12)


def test_busy_travelers_are_dealt_into_shares(spark, sf0001):
    from wayfarer.operators.visitors import also_visited
    from wayfarer.sources.tables import read_table
    assert_same(also_visited(read_table(spark, sf0001, "visit_history"), read_table(spark, sf0001, "destinations"), share=3), sf0001, sql.ALSO_VISITED_SQL)


def test_groups_of_destinations_meet_without_their_pairs(spark, sf0001):
    """Many groups give the same lists, and only the best of each two groups are shuffled."""
    from wayfarer.operators.visitors import also_visited
    from wayfarer.sources.tables import read_table
    found = also_visited(read_table(spark, sf0001, "visit_history"), read_table(spark, sf0001, "destinations"), group=300)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and plan.count("Exchange hashpartitioning") == 1
    assert_same(found, sf0001, sql.ALSO_VISITED_SQL)
