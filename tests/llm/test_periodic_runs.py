"""Periodic runs against a search that tries every period."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillroll.llm import periodic_runs
from tillroll.llm.periodic_runs import WaveletTree, find_periodic_runs, runs_of_texts


def every_period(words):
    """Stretches where words q apart are the same, for every q; the smallest period names the run."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > start and end + q - start >= max(6, 4 * q):
                found.setdefault((start, end + q - start), q)
            start = end + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def collapsed(words, runs):
    gone = {k for start, length, q in runs for k in range(start + q, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


def made_up_texts(count):
    rng = random.Random(3)
    texts = []
    for _ in range(count):
        words = []
        for _ in range(rng.randrange(7)):
            piece = rng.choices("abcde"[: rng.randrange(1, 6)], k=rng.randrange(1, 30))
            words += (piece * rng.randrange(1, 9))[: rng.randrange(1, 150)]
        texts.append(rng.choice([" ", "\n", "  \t"]).join(words))
    return texts


def check(texts):
    runs, bounds, left = runs_of_texts(pa.array(texts, pa.string()))
    for k, text in enumerate(texts):
        words = (text or "").split()
        expected = every_period(words)
        assert [tuple(r) for r in runs[bounds[k] : bounds[k + 1]].tolist()] == expected
        assert left[k].as_py() == collapsed(words, expected)


def test_runs_equal_those_of_every_period():
    check([*made_up_texts(1500), "", None, " \n", "a", "a a a a a", "a a a a a a", "b " * 1000])


@pytest.mark.parametrize("text", ["a", "a b", "", "x x x x x x x"])
def test_single_texts(text):
    check([text])


def test_runs_in_fibonacci_and_thue_morse_words():
    a, b = "a", "ab"
    for _ in range(12):
        a, b = b, b + a
    check([" ".join(b), " ".join("ab"[k.bit_count() & 1] for k in range(1024)), " ".join(b) + " " + " ".join(b)])


def test_wavelet_tree():
    rng = np.random.default_rng(2)
    values = rng.permutation(300)
    tree = WaveletTree(values, 9)
    low, high = np.sort(rng.integers(0, 301, (2, 500)), axis=0)
    low, high = low[high > low], high[high > low]
    limit, rank = rng.integers(0, 300, len(low)), rng.integers(0, high - low)
    own = [np.sort(values[a:b]) for a, b in zip(low, high)]
    assert tree.count_below(low, high, limit).tolist() == [int((v < x).sum()) for v, x in zip(own, limit)]
    assert tree.smallest(low, high, rank).tolist() == [int(v[r]) for v, r in zip(own, rank)]


def test_rows_and_columns(spark, odd_documents, monkeypatch):
    rows = odd_documents.withColumns({"runs": F.lit(1), "start": F.lit("mine")})
    more = spark.createDataFrame([(9, "so so so so so so so it goes " + "on and on and on and on and " * 2, "x", 1)], odd_documents.schema)
    found = find_periodic_runs(rows.unionByName(more.withColumns({"runs": F.lit(1), "start": F.lit("mine")})))
    assert found.columns == [*odd_documents.columns, "runs", "start", "collapsed"]
    result = found.collect()
    assert len(result) == 11
    for r in result:
        words = (r.text or "").split() if r.doc_id != 8 else []
        if r.doc_id == 8:
            assert r.runs == [] and r.collapsed == r.text
        else:
            assert [tuple(x) for x in r.runs] == every_period(words)
            assert r.collapsed == collapsed(words, every_period(words))
        assert r.start == "mine"
    assert find_periodic_runs(rows.limit(0)).count() == 0
    assert periodic_runs.REPEATS == 4
