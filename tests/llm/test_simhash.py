import random
import re

import xxhash

from wayfarer.llm import simhash
from wayfarer.llm.components import components


def plain(text):
    """The fingerprint bit by bit."""
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(values, near):
    """The smallest index reachable from each index."""
    root = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if near(a, b):
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_fingerprints_and_groups_equal_brute_force(documents):
    rng = random.Random(1)
    base = [" ".join(rng.choices("river stone Garden WINDOW É market".split(), k=400)) for _ in range(8)]
    texts = [*base, *base[:3], *[b.replace("river", "lake", 1) for b in base], "", " ", "one", "One two"]
    prints = [plain(text) for text in texts]
    expected = groups(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    docs = documents(list(enumerate(texts)))
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (prints[i], expected[i]) for i in range(len(texts))}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(expected))


def test_all_distances_are_found(spark):
    rng = random.Random(2)
    a = rng.getrandbits(63)
    others = [a ^ sum(1 << bit for bit in rng.sample(range(63), n)) for n in (1, 2, 3, 4, 5) for _ in range(30)]
    rows = spark.createDataFrame([(x,) for x in [a, *others]], "fingerprint long")
    near = {frozenset(r) for r in simhash.close_pairs(rows, 3).collect()}
    assert near == {frozenset((x, y)) for x in [a, *others] for y in others if x != y and (x ^ y).bit_count() <= 3}


def test_odd_rows(documents):
    docs = documents([(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (3, None), (None, "x y z")])
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.near_duplicates(docs).collect()) == [(0, 0), (0, 4), (3, 3), (4, 4), (4, 4)]
    assert simhash.drop_near_duplicates(docs).count() == 3
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_chain_a_star_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}}
