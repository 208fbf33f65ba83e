"""The texts and their insults are made up for the test."""

import random

from wayfarer.llm import toxicity

WORDS = "river stone garden window market silver candle bridge morning forest letter winter table summer music".split()
RUDE = "blockhead numbskull nitwit".split()


def corpus(n, seed):
    rng = random.Random(seed)
    for i in range(n):
        words = rng.choices(WORDS, k=60)
        if i % 4 == 0:
            words[5], words[40] = rng.choice(RUDE), rng.choice(RUDE)
        yield seed * 10_000 + i, " ".join(words), int(i % 4 == 0)


def test_held_out_texts_are_told_apart(spark, documents):
    train, test = list(corpus(400, 1)), list(corpus(100, 2))
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in train] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit(documents([row[:2] for row in train]), labels)
    docs = documents([row[:2] for row in test] + [(1, None), (2, ""), (3, "numbskulls!")])
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity(docs, model).alias("s")).collect()}
    assert all((scores[i] >= toxicity.THRESHOLD) == bool(toxic) for i, _, toxic in test)
    assert scores[1] == scores[2] < toxicity.THRESHOLD <= scores[3]


def test_without_labels_nothing_is_toxic(spark, documents):
    docs = documents([(1, "river stone"), (1, "river stone"), (None, "nitwit")])
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.s < 0.01 for r in docs.select(toxicity.toxicity(docs, model).alias("s")).collect()] == [True] * 3
    assert docs.limit(0).select(toxicity.toxicity(docs, model)).count() == 0
