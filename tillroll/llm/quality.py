"""A classifier of text quality that learns from good examples and unlabelled text.

Reliable examples of good text are easy to name, bad text comes in endless kinds. The classifier is
therefore fitted to positives and unlabelled documents: with the share of good ones among these (the
class prior), the risk on bad text follows from the risk on both. That estimate can turn negative when
the model starts to fit single rows; such steps are undone (the non-negative risk).

A text is described by shares of character kinds, word lengths and repetition over its whole length. Each
feature is cut into bins with a weight of their own, so the model is a sum of curves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import shingles, slices, word_hashes

FIT_ROWS = 40_000  # documents that the model is fitted to at most, about
THRESHOLD = 0.7  # scores from here on are good
QUANTILES = tuple(k / 32 for k in range(1, 32))  # of each feature: where its bins meet
BINS = len(QUANTILES) + 1
STEPS = 400
_KINDS = ["lower", "upper", "digit", "space", "break", "stop", "comma", "symbol", "other", "inner"]
FEATURES = [*_KINDS[:-1], "length", "words", "word_length", "repeated"]


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _KINDS.index("symbol"), np.int64)
    for name, characters in {
        "lower": range(ord("a"), ord("z") + 1),
        "upper": range(ord("A"), ord("Z") + 1),
        "digit": range(ord("0"), ord("9") + 1),
        "space": b" \t",
        "break": b"\r\n",
        "stop": b".",
        "comma": b",",
        "other": range(192, 256),  # the first byte of a character outside ASCII
        "inner": range(128, 192),
    }.items():
        kinds[list(characters)] = _KINDS.index(name)
    return kinds


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES for each text; NULL counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    count = len(texts)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, count + 1, texts.offset * 8)
    raw = np.frombuffer(data, np.uint8, int(bounds[-1] - bounds[0]), int(bounds[0])) if bounds[-1] > bounds[0] else np.zeros(0, np.uint8)
    owner = np.repeat(np.arange(count) * len(_KINDS), np.diff(bounds))
    kinds = np.bincount(owner + _byte_kinds()[raw], minlength=count * len(_KINDS)).reshape(count, -1)[:, :-1]
    length = kinds.sum(axis=1)
    words, ends = word_hashes(texts)
    n_words = np.diff(ends)
    runs, ends = shingles(words, ends, 3)
    n_runs = np.diff(ends)
    runs = np.sort((np.repeat(np.arange(count, dtype=np.uint64), n_runs) << np.uint64(40)) | (runs >> np.uint64(24)))
    again = runs[1:][runs[1:] == runs[:-1]] >> np.uint64(40)
    repeated = np.bincount(again.astype(np.int64), minlength=count) / np.maximum(n_runs, 1)
    letters = kinds[:, [_KINDS.index(k) for k in ("lower", "upper", "digit", "other")]].sum(axis=1)
    others = [np.log1p(length), np.log1p(n_words), letters / np.maximum(n_words, 1), repeated]
    return np.column_stack([kinds / np.maximum(length, 1)[:, None], *others]).astype(np.float32)


@dataclass
class QualityModel:
    """Bin edges and weights per feature. Scores are probabilities from 0 to 1."""

    edges: np.ndarray  # features x (BINS - 1)
    weights: np.ndarray  # features x BINS
    bias: float

    def places(self, features: np.ndarray) -> np.ndarray:
        """The weight that each value stands at."""
        bins = [np.searchsorted(edges, column, "right") + k * BINS for k, (edges, column) in enumerate(zip(self.edges, features.T))]
        return np.stack(bins, axis=1)

    def score(self, features: np.ndarray) -> np.ndarray:
        if not len(features):
            return np.zeros(0)
        return 1 / (1 + np.exp(-(self.weights.ravel()[self.places(features)].sum(axis=1) + self.bias)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative unbiased risk with logistic loss; ``prior`` is the share of good texts.

    Without positives or unlabelled rows, every text scores the prior.
    """
    prior = min(max(prior, 0.01), 0.99)
    both = np.concatenate([positive, unlabelled])
    quantiles = np.quantile(both, QUANTILES, axis=0).T if len(both) else np.zeros((len(FEATURES), BINS - 1))
    model = QualityModel(quantiles, np.zeros((len(FEATURES), BINS)), float(np.log(prior / (1 - prior))))
    if not len(positive) or not len(unlabelled):
        return model
    size = model.weights.size
    good, mixed = model.places(positive), model.places(unlabelled)
    weights = np.append(np.zeros(size), model.bias)
    first, second = np.zeros(size + 1), np.zeros(size + 1)

    def slope(places: np.ndarray, by_row: np.ndarray) -> np.ndarray:
        own = np.bincount(places.ravel(), np.repeat(by_row, places.shape[1]), size)
        return np.append(own, by_row.sum()) / len(places)

    for step in range(1, STEPS + 1):
        on_good, on_mixed = (weights[p].sum(axis=1) + weights[-1] for p in (good, mixed))
        sure_good, sure_mixed = 1 / (1 + np.exp(-on_good)), 1 / (1 + np.exp(-on_mixed))
        risk_of_bad = np.logaddexp(0, on_mixed).mean() - prior * np.logaddexp(0, on_good).mean()
        bad = slope(mixed, sure_mixed) - prior * slope(good, sure_good)
        gradient = prior * slope(good, sure_good - 1) + bad if risk_of_bad >= 0 else -bad
        gradient[:-1] += 3e-3 * weights[:-1]
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        weights -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return QualityModel(model.edges, weights[:-1].reshape(-1, BINS), float(weights[-1]))


def fit_quality(documents: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> QualityModel:
    """Fit a model to ``documents`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    Only labels of 1 serve as examples; the share of ones estimates the prior. A document that has both
    labels is no example. About ``fit_rows`` documents, picked by a hash of their id, are used: that bounds
    what the fit holds in memory. All labels count for the prior.
    """
    total = documents.count()
    share = min(1.0, fit_rows / max(total, 1))
    picked = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            features = pa.array(list(text_features(part.column("text"))), pa.list_(pa.float32()))
            yield pa.record_batch([part.column("doc_id"), features], ["doc_id", "features"])

    features = picked.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, "doc_id long, features array<float>")
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("good"))
    prior = known.agg(F.avg("good")).first()[0]
    rows = features.join(known, "doc_id", "left").select("features", (F.coalesce("good", F.lit(0)) == 1).alias("good")).toArrow()
    table = np.array(rows.column("features").to_pylist(), np.float32).reshape(-1, len(FEATURES))
    good = rows.column("good").to_numpy().astype(bool)
    return fit_positive_unlabelled(table[good], table, 0.5 if prior is None else prior)


def quality_score(text: str, model: QualityModel) -> Column:
    """The probability that a text is good. NULL and empty texts get a score as well."""

    @F.arrow_udf("double")
    def score(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            parts = [model.score(text_features(p.column("text"))) for p in slices(iter([pa.record_batch([array], ["text"])]))]
            yield pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score(text)


def drop_low_quality(documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""
    return documents.where(quality_score("text", model) >= threshold)
