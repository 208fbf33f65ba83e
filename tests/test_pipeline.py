"""Preprocess, train and serve jobs: outputs, reruns, stored models and hybrid answers."""

import math

import numpy as np
import pandas as pd
import pytest
from wayfarer.plans import catalog as catalog_jobs
from wayfarer.plans import models
from wayfarer.plans import pipeline
from wayfarer.session import scratch_path
from wayfarer.sources import store


def test_preprocess_rerun_replaces_outputs(spark, sf0001):
    out = scratch_path(spark, "processed-test")
    first = pipeline.preprocess(spark, sf0001, out).first()
    second = pipeline.preprocess(spark, sf0001, out).first()
    assert first == second
    cat = store.read_stored(spark, out, "destination_catalog")
    assert cat.count() == first.destinations == catalog_jobs.destination_catalog(spark, sf0001).count()
    assert store.read_stored(spark, out, "user_profiles").count() == first.users
    assert store.read_stored(spark, out, "interactions").count() == first.interactions
    meta = pipeline.read_metadata(spark, out).collect()
    assert len(meta) == 1 and meta[0].destinations_count == first.destinations
    assert meta[0].destination_types == sorted(meta[0].destination_types)


def test_boosted_predictions_query(spark, sf0001):
    pdf = models.boosted_regressor_predictions(spark, sf0001).toPandas()
    training = models.regressor_training_set(spark, sf0001).count()
    assert len(pdf) == training
    assert not pdf.duplicated(["UserID", "DestinationID"]).any()
    rmse = np.sqrt(np.mean((pdf.prediction - pdf.label) ** 2))
    assert rmse < np.sqrt(np.mean((pdf.label.mean() - pdf.label) ** 2))


def test_serve_equals_fused_legs(spark, sf001):
    got = pipeline.serve_hybrid_requests(spark, sf001).toPandas()
    pref = models.preference_leg_scores(spark, sf001).toPandas()
    cf = models.collaborative_leg_scores(spark, sf001).toPandas()
    reqs = models.requests_of(spark, sf001).toPandas()
    catalog = models.catalog_of(spark, sf001).toPandas()
    ids = set(catalog.DestinationID)
    popular = catalog.assign(k=catalog.CompositeScore.round(9)).sort_values(
        ["k", "DestinationID"], ascending=[False, True]).DestinationID.tolist()
    expected = []
    for r in reqs.itertuples():
        n = 10 if pd.isna(r.top_n) else int(r.top_n)
        p = pref[pref.request_id == r.request_id][["DestinationID", "PrefScore"]]
        c = cf[cf.request_id == r.request_id][["DestinationID", "CFScore_normalized"]]
        if p.empty and c.empty:
            expected += [(r.request_id, i + 1, d, None, "popular") for i, d in enumerate(popular[:n])]
            continue
        f = p.merge(c, on="DestinationID", how="outer").fillna(0.0)
        f["FinalScore"] = f.PrefScore + f.CFScore_normalized
        f["k"] = f.FinalScore.round(12)
        f = f.sort_values(["k", "DestinationID"], ascending=[False, True]).head(n)
        f = f[f.DestinationID.isin(ids)]
        expected += [(r.request_id, i + 1, d, s, "hybrid") for i, (d, s) in enumerate(zip(f.DestinationID,
                                                                                           f.FinalScore))]
    exp = pd.DataFrame(expected, columns=["request_id", "rank", "DestinationID", "FinalScore", "source"])
    got = got.sort_values(["request_id", "rank"]).reset_index(drop=True)
    exp = exp.sort_values(["request_id", "rank"]).reset_index(drop=True)
    assert len(got) == len(exp)
    assert (got.request_id.values == exp.request_id.values).all()
    assert (got.DestinationID.values == exp.DestinationID.values).all()
    assert (got.source.values == exp.source.values).all()
    both = got.FinalScore.notna()
    assert np.allclose(got.FinalScore[both].astype(float), exp.FinalScore[both].astype(float), atol=1e-9)
