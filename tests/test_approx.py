"""Approximate jobs against their exact counterparts."""

import numpy as np

from wayfarer.plans import catalog, models


def test_similarity_recall(spark, sf001):
    exact = models.similarity_topk_all(spark, sf001).toPandas()
    approx = models.similarity_topk_approx(spark, sf001).toPandas()
    assert not approx.duplicated(["SeedID", "DestinationID"]).any()
    assert (approx.SeedID != approx.DestinationID).all()
    assert approx.groupby("SeedID").size().max() <= 10
    tenth = exact.groupby("SeedID").SimilarityScore.min()
    approx = approx.assign(cut=approx.SeedID.map(tenth))
    hits = (approx.SimilarityScore >= approx.cut - 1e-12).sum()
    assert hits >= 0.9 * len(exact)
    # Scores are exact cosines of the pairs returned.
    merged = approx.merge(exact, on=["SeedID", "DestinationID"], suffixes=("", "_e"))
    assert np.allclose(merged.SimilarityScore, merged.SimilarityScore_e, atol=1e-12)


def test_approx_quartiles_rank_error(spark, sf001):
    from wayfarer.sources.tables import read_table
    exact = catalog.popularity_quartiles(spark, sf001).first()
    approx = catalog.popularity_quartiles_approx(spark, sf001).first()
    assert (approx.n, approx.n_imputed) == (exact.n, exact.n_imputed)
    pops = read_table(spark, sf001, "destinations").toPandas().Popularity.to_numpy()
    present = np.sort(pops[~np.isnan(pops)])
    filled = np.sort(np.where(np.isnan(pops), approx.median, pops))

    def ok(values, q, got):
        n = len(values)
        pos = np.nonzero(values == got)[0]
        return len(pos) > 0 and np.min(np.abs(pos - q * (n - 1))) <= 0.01 * n

    assert ok(present, 0.5, approx.median)
    for q, got in ((0.25, approx.p25), (0.5, approx.p50), (0.75, approx.p75)):
        assert ok(filled, q, got)
