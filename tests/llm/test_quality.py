"""The quality classifier on held-out labels."""

import os

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm.queries import document_quality
from tillroll.llm.quality import FEATURES, fit_positive_unlabelled, fit_quality, quality_score


def test_held_out_documents_are_ranked_by_quality(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").dropDuplicates(["doc_id"])
    rows = document_quality(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    good, bad = rows[rows.quality == 1].score.values, rows[rows.quality == 0].score.values
    assert (good[:, None] > bad).mean() > 0.98
    assert (rows.predicted == rows.quality).mean() > 0.95


def test_positives_and_a_prior_suffice():
    rng = np.random.default_rng(1)
    good, bad = rng.normal(2, 1, (4000, len(FEATURES))), rng.normal(-2, 1, (1000, len(FEATURES)))
    model = fit_positive_unlabelled(good[:1000], np.concatenate([good[1000:], bad]), 0.75)
    assert (model.score(good) > 0.5).mean() > 0.97 and (model.score(bad) < 0.5).mean() > 0.97


def test_odd_rows(spark, odd_documents):
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 1), (7, 0), (None, 1), (8, None)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        model = fit_quality(odd_documents, known)
        scores = [r[0] for r in odd_documents.select(quality_score("text", model)).collect()]
        assert len(scores) == 10 and all(0 <= s <= 1 for s in scores)
    assert odd_documents.limit(0).select(quality_score("text", fit_quality(odd_documents.limit(0), labels))).count() == 0
