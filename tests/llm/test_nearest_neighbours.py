"""Nearest neighbours against a comparison with every vector."""

import os

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm import nearest_neighbours as graph
from tillroll.llm.nearest_neighbours import nearest_neighbours


def brute_force(ids, vectors, query, k=10):
    scores = np.sqrt(((vectors - vectors[ids.index(query)]) ** 2).sum(1))
    return sorted((s, i) for s, i in zip(scores.tolist(), ids) if i != query)[:k]


def by_query(df):
    found = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(found[r.query_id])
    return found


def test_recall(spark, data_root, monkeypatch):
    monkeypatch.setattr(graph, "HUB", 60)
    table = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    rows = table.select("vec_id", "embedding").collect()
    ids, vectors = [r.vec_id for r in rows], np.array([r.embedding for r in rows])
    found = by_query(nearest_neighbours(table, F.col("vec_id") % 100 == 0))
    assert sorted(found) == [i for i in sorted(ids) if i % 100 == 0]
    hits = 0
    for query, own in found.items():
        expected = brute_force(ids, vectors, query)
        scores = dict((i, s) for s, i in brute_force(ids, vectors, query, len(ids)))
        assert len(own) == 10 and own == sorted(own)
        assert all(abs(s - scores[i]) < 1e-9 for s, i in own)
        hits += len({i for _, i in own} & {i for _, i in expected})
    assert hits >= 0.9 * 10 * len(found)


def test_copies_and_odd_vectors(spark):
    """Made-up vectors: forty copies, ties, and rows that take no part."""
    good = [(k, [1.0, 2.0]) for k in range(40)] + [(40, [1.0, 2.5]), (41, [1.0, 1.5]), (41, [1.0, 1.5]), (42, [-0.0, 9.0]), (43, [0.0, 9.0])]
    odd = [(50, None), (51, [0.0, 0.0]), (52, [1.0, None]), (53, [float("nan"), 1.0]), (54, [float("inf"), 1.0]), (None, [1.0, 1.0]), (55, [1.0]), (56, [])]
    df = spark.createDataFrame([(i, v, "x") for i, v in good + odd], "vec_id long, embedding array<double>, packed string")
    found = by_query(nearest_neighbours(df, F.col("vec_id") % 1 == 0))
    unique = dict(good)
    ids, vectors = list(unique), np.array(list(unique.values()))
    assert found == {i: brute_force(ids, vectors, i) for i in ids}


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [1.0]), (2, [2.0]), (3, [4.0])], "vec_id long, embedding array<float>")
    assert by_query(nearest_neighbours(df, F.col("vec_id") == 2)) == {2: [(1.0, 1), (2.0, 3)]}
    assert nearest_neighbours(df.limit(1), F.lit(True)).count() == 0
    assert nearest_neighbours(df.limit(0), F.lit(True)).count() == 0
    assert nearest_neighbours(df, F.lit(None).cast("boolean")).count() == 0
