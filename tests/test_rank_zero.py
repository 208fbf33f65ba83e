"""A matrix with a single traveler has rank k = 0: no factors, no collaborative lists, and
every request without preferences gets the popular list."""

import tempfile

import pytest

from wayfarer.plans import models, pipeline
from wayfarer.sources.tables import SCHEMAS

# Made-up rows for this test only.
TABLES = {
    "destinations": [(1, "A", "S1", "Beach", 10.0, "Summer"), (2, "B", "S1", "City", 50.0, "Winter"),
                     (3, "C", "S2", "Beach", 90.0, "All")],
    "reviews": [(1, 1, 1, 4.0, "fine")],
    "visit_history": [(1, 1, 1, "2024-06-01", 4.0), (2, 1, 2, "2024-01-01", 3.0)],
    "travelers": [(1, "Solo", "solo@example.com", "Beach", "F", 1, 0)],
    "trip_requests": [(1, 1, None, 2, None), (2, None, 3, None, ("Summer", "Budget", "Any", "Any"))],
    "feedback_log": [(0, "{}")],
}


@pytest.fixture(scope="module")
def one_user_dir(spark):
    folder = tempfile.mkdtemp(prefix="wayfarer-rank0-")
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_rank_zero(spark, one_user_dir):
    assert models.svd_singular_values(spark, one_user_dir).count() == 0
    err = models.svd_reconstruction_error(spark, one_user_dir).first()
    assert err.k == 0 and err.residual_norm == pytest.approx(err.frobenius_norm)
    assert models.recommend_collaborative(spark, one_user_dir).count() == 0
    assert models.collaborative_topn_all_users(spark, one_user_dir).count() == 0
    counts = {r.component: r.row_count for r in pipeline.train_run(spark, one_user_dir).collect()}
    assert counts["user_factors"] == 0 and counts["item_factors"] == 0 and counts["singular_values"] == 0
    # Composite scores: 1 -> 4.0*0.4 + ln 2*0.3 + 0.03, 3 -> 3.5*0.4 + 0.27, 2 -> 3.5*0.4 + 0.15.
    answers = pipeline.serve_hybrid_requests(spark, one_user_dir).orderBy("request_id", "rank").collect()
    assert [(r.request_id, r.DestinationID, r.source) for r in answers if r.request_id == 1] == \
        [(1, 1, "popular"), (1, 3, "popular")]
    assert all(r.source == "hybrid" for r in answers if r.request_id == 2)
