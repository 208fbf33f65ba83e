import numpy as np
import pytest

from wayfarer.llm import metric_tree, queries
from wayfarer.llm.vectors import fixed_point

VECTORS = "vec_id long, embedding array<float>, rank int, score double"


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], 1, 0.5) for i, v in rows], VECTORS)


def expected(rows, ask, k, steps):
    x = {i: np.floor(steps * np.float32(v).astype(float)).astype(int) for i, v in rows}
    out = []
    for q in sorted(i for i in x if ask(i)):
        scores = sorted((-int(x[q] @ x[i]), i) for i in x if i != q)[:k]
        out += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    return out


@pytest.mark.parametrize("grouped", [True, False])
def test_lists_equal_all_products(spark, grouped):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    x = centres[rng.integers(0, 12, 900)] + rng.normal(size=(900, 8)) * (0.02 if grouped else 1) if grouped else rng.normal(size=(900, 8))
    x[100:200] = x[100]  # many copies of one vector
    x[200:210] = 0
    rows = list(enumerate(x))
    odd = [(900, None), (901, []), (902, [float("nan")] * 8), (903, [None] + [1.0] * 7), (904, [1.0, 2.0]), (None, x[0])]
    whole = fixed_point(table(spark, [*rows, *odd, rows[0], rows[100]]), 256)
    for k in (1, 5):
        tree = metric_tree.build(whole, k + 1, page=16, part=150)
        assert len(tree.routes) > 2 and tree.parts.max() >= 1
        found = metric_tree.top_products(tree, whole.where("vec_id % 10 = 0"), k)
        assert sorted(map(tuple, found.collect())) == expected(rows, lambda i: i % 10 == 0, k, 256)
    with pytest.raises(ValueError):
        metric_tree.top_products(tree, whole, 6)


def test_bounds_save_products():
    rng = np.random.default_rng(6)
    centres = rng.integers(-1000, 1000, (40, 16))
    x = np.vstack([centre + rng.integers(-9, 9, (100, 16)) for centre in centres])
    pages = {"centre": centres, "ids": [], "distances": [], "members": [], "radius": [], "above": np.linalg.norm(centres - centres[0], axis=1)}
    for i, centre in enumerate(centres):
        away = np.linalg.norm(x[100 * i : 100 * i + 100] - centre, axis=1)
        order = np.argsort(away)
        pages["ids"].append(100 * i + order)
        pages["distances"].append(away[order])
        pages["members"].append(x[100 * i + order])
        pages["radius"].append(away.max())
    pages["radius"] = np.array(pages["radius"])
    ids = np.arange(0, 4000, 50)
    best, products = metric_tree.search_pages(pages, centres[0], ids, x[ids], np.full(len(ids), -np.inf), 5)
    scores = (x[ids] @ x.T).astype(float)
    scores[np.arange(len(ids)), ids] = -np.inf
    assert (np.sort(best.scores.reshape(-1, 5)) == np.sort(scores, axis=1)[:, -5:]).all()
    assert products < scores.size / 8


def test_few_vectors_and_none(spark, tmp_path):
    for n, rows in enumerate(([], [(0, [1.0, 2.0])], [(0, [1.0, 2.0]), (7, [1.0, 2.0]), (50, [3.0, -1.0])])):
        table(spark, rows).write.parquet(f"{tmp_path}/{n}/embeddings.parquet")
        found = queries.vector_top_products(spark, f"{tmp_path}/{n}")
        assert found.columns == ["query_id", "rank", "vec_id", "score"]
        assert sorted(map(tuple, found.collect())) == expected(rows, lambda i: i % 50 == 0, 5, 256)
