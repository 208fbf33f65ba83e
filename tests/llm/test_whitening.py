import numpy as np

from wayfarer.llm import queries, whitening
from wayfarer.llm.vectors import fixed_point

VECTORS = "vec_id long, embedding array<double>, x string, component int"


def table(spark, rows):
    return spark.createDataFrame([(i, None if row is None else [None if c is None else float(c) for c in row], "x", 1) for i, row in enumerate(rows)], VECTORS)


def test_covariance_and_rows_equal_plain_numpy(spark):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(700, 6)) * [5, 1, 1, 0.3, 9, 0] + 2**20
    odd = [None, [], [1.0], [float("nan")] * 6, [None] + [1.0] * 5, [float("inf")] * 6, [1e300] * 6]
    vectors = fixed_point(table(spark, [*rows, *odd, rows[0]]).repartition(5), 64, 1000)
    x = np.floor(64 * np.vstack([rows, rows[:1]])).astype(int) + 1000
    n, sums, centred = whitening.exact_products(vectors)
    assert n == len(x) and (sums == x.sum(0)).all()
    assert (centred == n * (x.T @ x).astype(object) - np.outer(x.sum(0).astype(object), x.sum(0).astype(object))).all()

    model = whitening.fit(vectors, 6)
    assert model.varied.tolist() == [True] * 5 + [False]
    found = {row.vec_id: row for row in whitening.whiten(vectors, model).collect()}
    assert set(found) == {*range(700), 707}
    assert all(int(found[i].deviation) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], x.sum(0))) for i in range(700))
    placed = np.array([found[i].whitened[:5] for i in (*range(700), 707)])
    assert found[0].whitened[5] is None
    assert abs(placed.T @ placed / n - np.eye(5)).max() < 1e-9
    centre = x - x.mean(0)
    expected = np.linalg.eigvalsh(centre.T @ centre / n)[::-1]
    assert np.allclose(model.variances[:5], expected[:5], rtol=1e-9)
    assert whitening.identity_error(whitening.whiten(vectors, model), model) < 1e-9


def test_few_rows_and_none(spark):
    for rows, expected in (([], []), ([[1, 2]], [(0, [None, None])]), ([[1, 1]] * 3, [(i, [None, None]) for i in range(3)])):
        vectors = fixed_point(table(spark, rows), 64)
        found = whitening.whiten(vectors, whitening.fit(vectors))
        assert sorted((row.vec_id, row.whitened) for row in found.collect()) == expected


def test_job_over_a_folder(spark, tmp_path):
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(300, 40))
    table(spark, [*rows, None]).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.whitened_vectors(spark, str(tmp_path)).toPandas()
    assert list(found) == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert len(found) == 300 * 32 and set(found["component"]) == set(range(1, 33)) and set(found["n"]) == {300}
    assert found["identity_error"].max() < 1e-9
    shares = found.drop_duplicates("component").sort_values("component")["explained"].to_numpy()
    variances = np.linalg.eigvalsh(np.cov(np.floor(64 * rows).T, bias=True))[::-1]
    assert np.allclose(shares, variances[:32] / variances.sum(), rtol=1e-6)
