import numpy as np

from wayfarer.llm import embedding_dedup


def test_links_and_groups_equal_full_products(spark):
    rng = np.random.default_rng(7)
    base = rng.normal(size=(60, 16))
    chain = [np.cos(t) * np.eye(16)[0] + np.sin(t) * np.eye(16)[1] for t in np.arange(0, 1.5, 0.2)]
    rows = [*base, *(base[:20] + rng.normal(size=(20, 16)) * 0.08), *base[:5], *(base[5:10] * 3), *chain]
    vectors = [[float(np.float32(x)) for x in row] for row in rows]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16]
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<float>, n_links int")
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    root = np.arange(len(x))
    for _ in x:
        root = np.where(near, root[None, :], len(x)).min(1)
    expected = {i: (int(near[i].sum()) - 1, int(root[i]), i == root[i]) for i in range(len(x))}
    expected |= {len(x) + i: (0, len(x) + i, True) for i in range(len(odd))}
    for tile in (embedding_dedup.TILE, 20):
        found = embedding_dedup.near_duplicate_vectors(table, tile=tile)
        assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()} == expected
    assert embedding_dedup.near_duplicate_vectors(table.limit(0)).count() == 0


def test_rounded_products_never_miss_a_pair():
    rng = np.random.default_rng(8)
    left = rng.normal(size=(300, 8))
    right = left + rng.normal(size=(300, 8)) * 0.25
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    i, j = embedding_dedup.close_pairs(left, right, 0.95)
    assert set(zip(i, j)) == set(zip(*np.nonzero(unit(left) @ unit(right).T >= 0.95)))
