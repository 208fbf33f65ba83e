"""SVD-based jobs against a dense NumPy computation on the same matrix."""

import numpy as np
import pytest

from wayfarer.plans import models as jobs


@pytest.fixture(scope="module")
def dense(spark, sf001):
    pdf = jobs.user_item_matrix(spark, sf001).toPandas()
    a = np.zeros((pdf.user_idx.max() + 1, pdf.item_idx.max() + 1))
    a[pdf.user_idx, pdf.item_idx] = pdf.InteractionScore
    users = pdf.drop_duplicates("user_idx").sort_values("user_idx").UserID.to_numpy()
    items = pdf.drop_duplicates("item_idx").sort_values("item_idx").DestinationID.to_numpy()
    return a, users, items


def test_singular_values_exact(spark, sf001, dense):
    a, _, _ = dense
    k = min(50, min(a.shape) - 1)
    expected = np.linalg.svd(a, compute_uv=False)[:k]
    got = jobs.svd_singular_values(spark, sf001).orderBy("i").toPandas()
    assert list(got.i) == list(range(1, k + 1))
    assert np.allclose(got.singular_value.to_numpy(), expected, rtol=1e-8)


def test_randomized_within_one_percent(spark, sf001, dense):
    a, _, _ = dense
    k = min(50, min(a.shape) - 1)
    expected = np.linalg.svd(a, compute_uv=False)[:k]
    got = jobs.svd_randomized_singular_values(spark, sf001).orderBy("i").toPandas().singular_value.to_numpy()
    assert np.all(np.abs(got - expected) <= 0.01 * expected)


def test_reconstruction_error(spark, sf001, dense):
    a, _, _ = dense
    k = min(50, min(a.shape) - 1)
    u, s, vt = np.linalg.svd(a, full_matrices=False)
    approx = (u[:, :k] * s[:k]) @ vt[:k]
    row = jobs.svd_reconstruction_error(spark, sf001).first()
    assert (row.users, row.items, row.k) == (a.shape[0], a.shape[1], k)
    assert row.frobenius_norm == pytest.approx(np.linalg.norm(a), rel=1e-9)
    assert row.residual_norm == pytest.approx(np.linalg.norm(a - approx), rel=1e-6)


def test_all_user_lists_match_dense_scores(spark, sf001, dense):
    a, users, items = dense
    k = min(50, min(a.shape) - 1)
    _, _, vt = np.linalg.svd(a, full_matrices=False)
    v = vt[:k].T
    scores = a @ v @ v.T
    inter = jobs.interactions_of(spark, sf001).select("UserID", "DestinationID").toPandas()
    visited = set(zip(inter.UserID, inter.DestinationID))
    catalog_ids = set(r.DestinationID for r in jobs.catalog_of(spark, sf001).select("DestinationID").collect())
    got = jobs.collaborative_topn_all_users(spark, sf001).toPandas()
    by_user = {u: g.sort_values("rank") for u, g in got.groupby("UserID")}
    checked = 0
    for row, uid in enumerate(users):
        cand = [(round(scores[row, c], 9), -items[c], items[c], scores[row, c]) for c in range(len(items))
                if (uid, items[c]) not in visited]
        cand.sort(reverse=True)
        cut = cand[:10]
        expected = [(d, s) for _, _, d, s in cut if d in catalog_ids]
        mine = by_user.get(uid)
        got_list = [] if mine is None else list(zip(mine.DestinationID, mine.CFScore))
        assert len(got_list) == len(expected)
        for (gd, gs), (ed, es) in zip(got_list, expected):
            assert gs == pytest.approx(es, abs=1e-6)
        checked += 1
    assert checked == len(users)


def _dense_scores(dense):
    a, users, items = dense
    k = min(50, min(a.shape) - 1)
    _, _, vt = np.linalg.svd(a, full_matrices=False)
    v = vt[:k].T
    return a @ v @ v.T, k


def test_factor_tables(spark, sf001, dense):
    a, users, items = dense
    k = min(50, min(a.shape) - 1)
    t = jobs.svd_factor_tables(spark, sf001).toPandas()
    item_rows = t[t.side == "item"].sort_values("idx")
    user_rows = t[t.side == "user"].sort_values("idx")
    v = np.stack(item_rows.factors.to_numpy())
    f = np.stack(user_rows.factors.to_numpy())
    assert v.shape == (a.shape[1], k) and f.shape == (a.shape[0], k)
    assert np.allclose(v.T @ v, np.eye(k), atol=1e-8)
    assert np.allclose(f, a @ v, atol=1e-8)
    assert list(item_rows.id) == list(items) and list(user_rows.id) == list(users)


def _expected_request_lists(spark, sf001, dense, factor):
    scores, _ = _dense_scores(dense)
    a, users, items = dense
    row_of = {u: i for i, u in enumerate(users)}
    inter = jobs.interactions_of(spark, sf001).select("UserID", "DestinationID").toPandas()
    visited = set(zip(inter.UserID, inter.DestinationID))
    catalog_ids = set(r.DestinationID for r in jobs.catalog_of(spark, sf001).select("DestinationID").collect())
    out = {}
    for r in jobs.requests_of(spark, sf001).collect():
        if r.user_id is None or r.user_id not in row_of:
            continue
        n = (10 if r.top_n is None else r.top_n) * factor
        row = row_of[r.user_id]
        cand = sorted(((round(scores[row, c], 9), -items[c], items[c], scores[row, c]) for c in range(len(items))
                       if (r.user_id, items[c]) not in visited), reverse=True)[:n]
        out[r.request_id] = [(d, s) for _, _, d, s in cand if d in catalog_ids]
    return out


def test_request_lists_and_leg(spark, sf001, dense):
    expected = _expected_request_lists(spark, sf001, dense, 1)
    got = jobs.recommend_collaborative(spark, sf001).toPandas()
    assert set(got.request_id) == {k for k, v in expected.items() if v}
    for rid, g in got.groupby("request_id"):
        g = g.sort_values("rank")
        assert list(g["rank"]) == list(range(1, len(g) + 1))
        assert [d for d, _ in expected[rid]] == list(g.DestinationID)
        assert np.allclose([s for _, s in expected[rid]], g.CFScore, atol=1e-6)
    leg_expected = _expected_request_lists(spark, sf001, dense, 2)
    leg = jobs.collaborative_leg_scores(spark, sf001).toPandas()
    for rid, g in leg.groupby("request_id"):
        exp = dict(leg_expected[rid])
        assert set(g.DestinationID) == set(exp)
        s = np.array([exp[d] for d in g.DestinationID])
        norm = (s - s.min()) / (s.max() - s.min() + 1e-10)
        assert np.allclose(norm, g.CFScore_normalized, atol=1e-5)


def test_approx_lists_within_bounds(spark, sf001):
    exact = jobs.collaborative_topn_all_users(spark, sf001).toPandas()
    approx = jobs.collaborative_topn_approx(spark, sf001).toPandas()
    inter = jobs.interactions_of(spark, sf001).select("UserID", "DestinationID").toPandas()
    visited = set(zip(inter.UserID, inter.DestinationID))
    matrix = jobs.user_item_matrix(spark, sf001).select("DestinationID").distinct().toPandas()
    catalog_ids = set(r.DestinationID for r in jobs.catalog_of(spark, sf001).select("DestinationID").collect())
    valid_items = set(matrix.DestinationID) & catalog_ids
    assert approx.groupby("UserID").size().max() <= 10
    assert all((u, d) not in visited and d in valid_items for u, d in zip(approx.UserID, approx.DestinationID))
    hits = len(set(zip(approx.UserID, approx.DestinationID)) & set(zip(exact.UserID, exact.DestinationID)))
    assert hits >= 0.8 * len(exact)


def test_request_outcome_counts(spark, sf001):
    reqs = jobs.requests_of(spark, sf001).toPandas()
    pref = jobs.recommend_by_preferences(spark, sf001).toPandas()
    cf = set(jobs.collaborative_leg_scores(spark, sf001).toPandas().request_id)
    source = pref.drop_duplicates("request_id").set_index("request_id").source.to_dict()
    expected = {}
    for r in reqs.itertuples():
        key = ("preferences", source[r.request_id])
        expected[key] = expected.get(key, 0) + 1
        has_p = r.preferences is not None
        has_c = r.request_id in cf
        hybrid = "both" if has_p and has_c else "preferences_only" if has_p else \
            "collaborative_only" if has_c else "popular"
        expected[("hybrid", hybrid)] = expected.get(("hybrid", hybrid), 0) + 1
    got = {(r.job, r.outcome): r.requests for r in jobs.request_outcome_counts(spark, sf001).collect()}
    assert got == expected


def test_fitted_travelers_fold_in_to_their_own_factors(spark, sf001):
    from wayfarer.operators import collaborative
    res = jobs.svd_of(spark, sf001)
    folded = collaborative.fold_in(jobs.matrix_of(spark, sf001), res)
    both = res.user_factors.join(folded.user_factors.withColumnRenamed("f", "g"), "UserID").toPandas()
    assert len(both) == res.n_users
    assert abs(np.stack(both.f) - np.stack(both.g)).max() < 1e-9
