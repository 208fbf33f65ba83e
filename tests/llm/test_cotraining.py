import random

import numpy as np

from wayfarer.llm import cotraining

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score int"


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(9)
    rows, quality = [], {}
    for i in range(600):
        good = i % 3 > 0
        words = rng.choices("river stone garden window market silver".split(), k=50)
        text = " ".join(words) if good else " ".join(w.upper() + "%%" for w in words)
        rows.append((i, text, "en", "press" if good == (rng.random() < 0.9) else "spam", len(text), 0))
        quality[i] = int(good)
    labels = spark.createDataFrame([(i, q) for i, q in quality.items() if i < 200] + [(None, 1), (900, None)], "doc_id long, quality int")
    docs = spark.createDataFrame([*rows, (None, None, None, None, None, None), rows[0]], DOCS)
    model = cotraining.fit(docs, labels)
    scores = docs.select("doc_id", cotraining.quality_score(docs, model).alias("s")).collect()
    assert len(scores) == 602 and all(0 <= r.s <= 1 for r in scores)
    assert sum((r.s > 0.5) == quality[r.doc_id] for r in scores if r.doc_id is not None and r.doc_id >= 200) >= 396


def test_without_labels_all_score_a_half(spark):
    docs = spark.createDataFrame([(1, "a", "en", "s", 1, 0)], DOCS)
    model = cotraining.fit(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert docs.select(cotraining.quality_score(docs, model)).first()[0] == 0.5
    assert docs.limit(0).select(cotraining.quality_score(docs, model)).count() == 0


def test_few_labels_among_many_documents_keep_both_classes(spark):
    rng = random.Random(4)
    rows = []
    for i in range(6000):
        text = " ".join(rng.choices("river stone garden window market silver".split(), k=12))
        good = i % 10 > 0
        rows.append((i, text if good else text.upper() + " %%", "en", f"press{i % 3}" if good == (rng.random() < 0.95) else "spam", len(text), 0))
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(80)], "doc_id long, quality int")
    model = cotraining.fit(docs, labels, max_labels=60)
    scores = docs.select("doc_id", cotraining.quality_score(docs, model).alias("s")).collect()
    assert sum((r.s > 0.5) == (r.doc_id % 10 > 0) for r in scores) >= 5940


def test_sums_over_partitions_equal_those_of_all_rows_at_once(spark):
    rng = np.random.default_rng(3)
    views = [rng.random((500, width)).astype(np.float16) for width in (256 + cotraining.WORDS, cotraining.SOURCES + cotraining.SIZES)]
    weights = [np.concatenate([[0.0], rng.normal(size=view.shape[1])]) for view in views]
    docs = spark.createDataFrame([(a.tobytes(), b.tobytes()) for a, b in zip(*views)], "text_view binary, metadata_view binary").repartition(5)
    sure = cotraining._sure_from(docs, weights, 0.2)
    logits = [np.clip(view.astype(float) @ w[1:], -30, 30) for view, w in zip(views, weights)]
    for k, view in enumerate(views):
        other = logits[1 - k]
        low, high = sure[1 - k]
        assert low <= -2.9 and high >= 2.9
        found, sides = cotraining._handed(docs, weights, sure)[k], (other <= low, other >= high)
        assert found.count.tolist() == [side.sum() for side in sides]
        chosen = view[sides[0] | sides[1]].astype(float)
        np.testing.assert_allclose(found.products, chosen.T @ chosen, rtol=1e-9)
