import random

import numpy as np
import pytest

from wayfarer.llm.periodic_runs import find_runs, periodic_runs


def plain_runs(words):
    """Every run by trying all periods, shortest first."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(24, 3 * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def made_text(rng):
    """Random words with stretches that repeat, some within others."""
    words = []
    for _ in range(rng.randint(0, 5)):
        words += [rng.choice("abcdefgh"[: rng.choice([1, 2, 3, 8])]) + str(rng.randint(0, rng.choice([0, 1, 50]))) for _ in range(rng.randint(0, 150))]
        if words and rng.random() < 0.8:
            unit = words[-rng.randint(1, min(len(words), 200)) :]
            words += (unit * rng.randint(1, 6))[: rng.randint(1, 900)]
    return words


@pytest.mark.parametrize("seed", range(6))
def test_runs_equal_all_periods_tried(seed):
    rng = random.Random(seed)
    texts = [made_text(rng) for _ in range(40)]
    codes = {word: i for i, word in enumerate(sorted({word for text in texts for word in text}))}
    found = find_runs(np.array([codes[word] for text in texts for word in text], np.int64), np.array([len(text) for text in texts]))
    expected = [(i, *run) for i, text in enumerate(texts) for run in plain_runs(text)]
    assert [tuple(run) for run in found.tolist()] == expected


def test_texts_with_and_without_runs(spark, documents):
    song = "la " * 30
    verse = " ".join(f"word{i}" for i in range(40))
    texts = [None, "", " \n", "one two", song, f"first\t{song}\nlast", f"{verse} {verse} {verse} end", f"{verse} {verse}", song]
    docs = documents(enumerate(texts))
    found = {row.doc_id: row.found for row in docs.select("doc_id", periodic_runs(docs).alias("found")).collect()}
    assert [[tuple(run) for run in found[i].runs] for i in range(9)] == [[], [], [], [], [(0, 30, 1)], [(1, 30, 1)], [(0, 120, 40)], [], [(0, 30, 1)]]
    assert [found[i].collapsed for i in range(9)] == ["", "", "", "one two", "la", "first la last", f"{verse} end", f"{verse} {verse}", "la"]
    assert docs.limit(0).select(periodic_runs(docs)).count() == 0
