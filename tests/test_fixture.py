"""A nine-destination fixture with the awkward cases, checked against values worked out by
hand: imputation before quartiles, untrimmed and unknown seasons, NULL types, a visit to a
destination that does not exist, a pair with no rating at all, a visit-review fan-out, a
seed with an identical twin, relaxed preference lists, cold starts and the hybrid sum."""

import tempfile

import pytest

from wayfarer.plans import catalog, models, pipeline
from wayfarer.sources.tables import SCHEMAS

# Made-up rows for this test only.
DESTINATIONS = [
    (1, "Alpha", "North", "Beach", 10.0, "Summer"),
    (2, "Bravo", "North", "City", 20.0, " Autumn "),
    (3, "Charlie", "South", "Beach", 40.0, "Winter"),
    (4, "Delta", "South", None, None, None),
    (5, "Echo", None, "Nature", 50.0, "Nov-Feb"),
    (6, "Foxtrot", "East", "City", 75.0, "summer"),
    (7, "Golf", "East", "Nature", 90.0, "Spring"),
    (8, "Hotel", "East", "Nature", 90.0, "Spring"),
    (9, "India", "West", "Beach", 100.0, "All"),
]
REVIEWS = [(1, 1, 1, 5.0, "good"), (2, 1, 1, 3.0, None), (3, 2, 2, 4.0, "ok"), (4, 3, 3, 2.0, "poor"),
           (5, 6, 2, None, "text only"), (6, 9, 4, 5.0, "great")]
VISITS = [(1, 1, 1, "2024-01-15", 2.0), (2, 1, 1, "2024-04-15", 2.0), (3, 1, 2, "2024-07-15", 3.0),
          (4, 2, 2, "2024-10-15", 1.0), (5, 2, 3, "not-a-date", 5.0), (6, 4, 9, "2024-12-01", 4.0),
          (7, 4, 5, None, None), (8, 4, 99, "2024-03-01", 4.0), (9, 4, 1, "2024-06-01", 3.0)]
TRAVELERS = [(1, "U1", "u1@example.com", "Beaches", "Female", 2, 1), (2, "U2", "u2@example.com", None, "Male", None, None),
             (3, "U3", "u3@example.com", "City", "Female", 1, 0), (4, "U4", "u4@example.com", "Nature", "Male", 2, None)]
SUMMER_MODERATE = ("Summer", "Moderate", "Any", "Any")
REQUESTS = [
    (1, None, 1, 3, None), (2, None, 8, 2, None), (3, None, None, 5, SUMMER_MODERATE),
    (4, None, None, 3, (None, None, None, "Nowhere")), (5, 1, None, 3, None), (6, 2, None, 2, None),
    (7, 3, None, 3, None), (8, 1, None, 3, SUMMER_MODERATE),
]
LOG = [(0, '{"timestamp": "2024-01-01T00:00:00.000001", "user_id": null, "destination_id": 1, "feedback": "interested"}')]


@pytest.fixture(scope="module")
def fixture_dir(spark):
    folder = tempfile.mkdtemp(prefix="wayfarer-fixture-")
    tables = {"destinations": DESTINATIONS, "reviews": REVIEWS, "visit_history": VISITS,
              "travelers": TRAVELERS, "trip_requests": REQUESTS, "feedback_log": LOG}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def by_key(df, key):
    return {getattr(r, key): r for r in df.collect()}


def test_catalog(spark, fixture_dir):
    q = catalog.popularity_quartiles(spark, fixture_dir).first()
    assert (q.median, q.p25, q.p50, q.p75, q.n, q.n_imputed) == (62.5, 40.0, 62.5, 90.0, 9, 1)
    cat = by_key(catalog.destination_catalog(spark, fixture_dir), "DestinationID")
    expected = {
        1: ("Summer", "Hidden Gem", 4.0, 2, 1.414214, 1, "Budget", 1.959584),
        2: ("Fall", "Hidden Gem", 4.0, 1, 0.0, 1, "Budget", 1.867944),
        3: ("Winter", "Hidden Gem", 2.0, 1, 0.0, 1, "Budget", 1.127944),
        4: ("Year-round", "Emerging", 3.5, 0, None, None, "Budget", 1.5875),
        5: ("Year-round", "Emerging", 3.5, 0, None, None, "Budget", 1.55),
        6: ("Year-round", "Popular", 3.5, 0, 0.0, 1, "Moderate", 1.625),
        7: ("Spring", "Popular", 3.5, 0, None, None, "Moderate", 1.67),
        8: ("Spring", "Popular", 3.5, 0, None, None, "Moderate", 1.67),
        9: ("Year-round", "Top Attraction", 5.0, 1, 0.0, 1, "Premium", 2.507944),
    }
    for did, exp in expected.items():
        r = cat[did]
        got = (r.Season, r.PopularityTier, r.AvgRating, r.ReviewCount,
               None if r.RatingStd is None else round(r.RatingStd, 6), r.TextReviewCount, r.BudgetLevel,
               round(r.CompositeScore, 6))
        assert got == exp, did
    assert cat[4].Type == "General" and cat[4].Popularity == 62.5


def test_profiles_and_interactions(spark, fixture_dir):
    users = by_key(catalog.user_profiles(spark, fixture_dir), "UserID")
    assert [(users[u].PartySize, users[u].FavoriteType, users[u].TotalVisits, users[u].ActivityLevel)
            for u in (1, 2, 3, 4)] == [(3, "Beach", 3, "Occasional"), (1, "Beach", 2, "Occasional"),
                                       (1, None, 0, "New"), (2, "Beach", 4, "Regular")]
    seasons = {r.HistoryID: r.VisitSeason for r in catalog.enriched_visits(spark, fixture_dir).collect()}
    assert [seasons[i] for i in range(1, 10)] == ["Winter", "Spring", "Summer", "Fall", "Fall", "Winter", "Fall",
                                                  "Spring", "Summer"]
    inter = {(r.UserID, r.DestinationID): (r.AvgInteractionRating, r.InteractionCount,
                                           None if r.InteractionScore is None else round(r.InteractionScore, 6))
             for r in catalog.user_destination_interactions(spark, fixture_dir).collect()}
    assert inter == {(1, 1): (4.0, 4, 3.282831), (1, 2): (3.0, 1, 2.307944), (2, 2): (4.0, 1, 3.007944),
                     (2, 3): (5.0, 1, 3.707944), (4, 1): (3.0, 1, 2.307944), (4, 5): (None, 1, None),
                     (4, 9): (5.0, 1, 3.707944), (4, 99): (4.0, 1, 3.007944)}


def _lists(df, score):
    out = {}
    for r in df.orderBy("request_id", "rank").collect():
        out.setdefault(r.request_id, []).append((r.DestinationID, round(getattr(r, score), 6)))
    return out


def test_content_and_preferences(spark, fixture_dir):
    codes = by_key(models.label_encoded_catalog(spark, fixture_dir), "DestinationID")
    assert [codes[1][c] for c in ("Type_encoded", "State_encoded", "Season_encoded", "PopularityTier_encoded",
                                  "BudgetLevel_encoded")] == [0, 1, 2, 1, 0]
    assert [codes[5][c] for c in ("Type_encoded", "State_encoded", "Season_encoded", "PopularityTier_encoded",
                                  "BudgetLevel_encoded")] == [3, 3, 4, 0, 0]
    sim = _lists(models.recommend_similar(spark, fixture_dir), "SimilarityScore")
    assert sim[1] == [(2, 0.781576), (3, 0.084023), (4, -0.069449)]
    assert sim[2] == [(7, 1.0), (6, 0.272244)]
    pref = models.recommend_by_preferences(spark, fixture_dir)
    lists = {k: [d for d, _ in v] for k, v in _lists(pref, "CompositeScore").items()}
    assert lists[3] == [1, 6, 4, 5]
    assert lists[4] == [9, 1, 2]
    sources = {r.request_id: r.source for r in pref.collect()}
    assert sources[3] == "matched" and sources[4] == "relaxed"


def test_factors_and_hybrid(spark, fixture_dir):
    sv = [round(r.singular_value, 6) for r in models.svd_singular_values(spark, fixture_dir).orderBy("i").collect()]
    assert sv == [5.735655, 4.969667]
    cf = _lists(models.recommend_collaborative(spark, fixture_dir), "CFScore")
    assert cf[5] == [(3, 1.342835), (9, 1.047989)]
    assert cf[6] == [(1, 0.850146)]
    assert 7 not in cf
    cold = {r.request_id for r in models.cold_start_requests(spark, fixture_dir).collect()}
    assert {1, 2, 7} <= cold and 5 not in cold
    answers = pipeline.serve_hybrid_requests(spark, fixture_dir).orderBy("request_id", "rank").collect()
    r7 = [(r.DestinationID, r.source) for r in answers if r.request_id == 7]
    assert r7 == [(9, "popular"), (1, "popular"), (2, "popular")]
    r8 = [(r.DestinationID, r.FinalScore) for r in answers if r.request_id == 8]
    assert [d for d, _ in r8] == [1, 3, 6]
    assert r8[0][1] == pytest.approx(1.0) and 0.99 < r8[1][1] < 1.0 and r8[2][1] == pytest.approx(0.833333, abs=1e-6)
