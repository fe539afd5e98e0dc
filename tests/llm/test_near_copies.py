"""Near-copy groups against a comparison of all pairs."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import near_copies
from tillroll.llm.groups import connected_components, spread_from


def shingle_sets(texts):
    words = [(t or "").lower().split() for t in texts]
    return [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for w in words]


def all_pairs(texts):
    sets, links = shingle_sets(texts), [0] * len(texts)
    for i, j in itertools.combinations(range(len(texts)), 2):
        same = (texts[i] or "") == (texts[j] or "")
        if same or sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            links[i] += 1
            links[j] += 1
    return links


@pytest.fixture(scope="module")
def edited(spark):
    """Texts made up for the test: families of copies with more and more words replaced."""
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([6, 40, 150]))]
        for _ in range(12):
            texts.append(" ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = f"n{rng.randrange(10**6)}"
    rng.shuffle(texts)
    return texts


def test_links_equal_those_of_all_pairs(spark, edited):
    df = spark.createDataFrame(list(enumerate(edited)), "doc_id long, text string")
    found = {r.doc_id: r.n_links for r in near_copies.link_documents(df).collect()}
    assert [found[k] for k in range(len(edited))] == all_pairs(edited)


def test_large_groups_in_blocks_give_the_same(spark, edited, monkeypatch):
    monkeypatch.setattr(near_copies, "BUCKET_ROWS", 5)
    monkeypatch.setattr(near_copies, "VERIFIED_TEXTS", 4)
    df = spark.createDataFrame(list(enumerate(edited)), "doc_id long, text string")
    found = {r.doc_id: r.n_links for r in near_copies.link_documents(df).collect()}
    assert [found[k] for k in range(len(edited))] == all_pairs(edited)


def test_odd_rows(spark, odd_documents):
    found = Counter((r.doc_id, r.class_id, r.n_links) for r in near_copies.link_documents(odd_documents).collect())
    assert found == Counter(
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), (3, 1, 3), (4, 4, 1), (5, 4, 1), (None, None, 0), (6, 6, 0), (7, 7, 0), (8, 8, 0)]
    )
    kept = near_copies.keep_one_per_group(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 6, 7, 8]
    assert near_copies.link_documents(odd_documents.limit(0)).count() == 0


def test_pairs_at_the_threshold_survive():
    for compared in near_copies.STEPS:
        least = near_copies.fewest_agreements(compared, 0.8)
        missed = sum(math.comb(compared, m) * 0.8**m * 0.2 ** (compared - m) for m in range(least))
        assert missed < 1e-5


def test_connected_components_of_random_links(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(k, k + 1) for k in range(400, 440)]
    roots = list(range(500))

    def root(k):
        while roots[k] != k:
            k = roots[k]
        return k

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        roots[b] = a
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: root(k) for k in range(500) if root(k) != k}


def test_spreading_finds_groups():
    values = np.array([1, 9, 2, 30, 3, 31])
    assert spread_from(lambda row, others: abs(values[others] - values[row]) <= 1, 6).tolist() == [0, 1, 0, 3, 0, 3]
