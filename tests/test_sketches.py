import random

import numpy as np

from wayfarer.operators.sketches import merged_quartiles, popularity_sketches
from wayfarer.plans import catalog


def test_merged_sketches_stay_within_one_percent_of_a_full_scan(spark, tmp_path):
    rng = random.Random(2)
    values = [rng.choice([None, float("nan")]) if rng.random() < 0.1 else rng.gauss(50, 20) for _ in range(30_000)]
    table = lambda rows: spark.createDataFrame([(value,) for value in rows], "Popularity double")
    popularity_sketches(table(values[:25_000])).write.parquet(str(tmp_path / "yesterday"))
    both = spark.read.parquet(str(tmp_path / "yesterday")).union(popularity_sketches(table(values[25_000:])))
    found = merged_quartiles(both).first()
    present = np.sort([value for value in values if value is not None and value == value])
    filled = np.sort(np.concatenate([present, np.full(len(values) - len(present), np.median(present))]))
    assert (found.n, found.n_imputed) == (30_000, 30_000 - len(present)) and found.median == found.p50
    assert abs(np.searchsorted(present, found.median) / len(present) - 0.5) < 0.01
    for share, value in ((0.25, found.p25), (0.75, found.p75)):
        assert abs(np.searchsorted(filled, value) / len(filled) - share) < 0.01


def test_without_values_there_are_no_cut_points(spark):
    for rows in ([], [(None,)]):
        found = merged_quartiles(popularity_sketches(spark.createDataFrame(rows, "Popularity double"))).first()
        assert tuple(found) == (None, None, None, None, len(rows), len(rows))


def test_sketches_of_states_agree_with_the_exact_quartiles(spark, sf001):
    exact, merged = catalog.popularity_quartiles(spark, sf001).first(), catalog.popularity_quartiles_merged(spark, sf001).first()
    assert (exact.n, exact.n_imputed) == (merged.n, merged.n_imputed)
    assert all(abs(exact[name] - merged[name]) < 2 for name in ("median", "p25", "p50", "p75"))
