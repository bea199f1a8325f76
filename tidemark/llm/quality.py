"""Document quality from trusted good examples and unlabelled text.

The classifier is learnt from positives and unlabelled documents only.  With the share of good
documents in the corpus (the class prior) known, the risk on the unseen bad class can be written with
these two sets; where that estimate would fall below zero it is overfitting, so it is held at zero and
the step undoes it (the non-negative risk).  The prior itself is estimated from the two sets: the share
of unlabelled documents above a score, divided by the share of positives above it, is never less than
the prior, and meets it where only good documents are left.

Scores come from counts over the whole text: kinds of characters, length and repetition of words, and
lines.  The text's language, source and id play no part.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINING_ROWS = 20_000
"""Labelled documents that the classifier is fitted on at most; a larger set is cut by a hash of the id."""

STEPS = 1500
LEARNING_RATE = 0.02
L2 = 1e-4

_KIND = np.full(256, 7, np.int64)
for _i, _chars in enumerate((b" ", b"\n\r\t\x0b\x0c", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                             b"0123456789", b".,;:?'\"()-")):
    _KIND[list(_chars)] = _i
_KIND[128:] = 6
_ASCII_SYMBOL = 7


def features(text: str | None) -> list[float]:
    """Shares and ratios that describe a whole text; all zero for a text without words."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return [0.0] * 16
    kinds = np.bincount(_KIND[np.frombuffer(raw, np.uint8)], minlength=8)
    dense = max(1, len(raw) - kinds[0] - kinds[1])
    letters = max(1, kinds[2] + kinds[3] + kinds[6])
    n = len(words)
    repeats = sum(map(bytes.__eq__, words, words[1:])) / n
    lengths = np.fromiter(map(len, words), np.int64, n)
    lines = raw.split(b"\n")
    return [
        1.0, np.log1p(n) / 10, kinds[_ASCII_SYMBOL] / dense, min(1.0, 10 * kinds[_ASCII_SYMBOL] / dense),
        kinds[3] / letters, min(1.0, 5 * kinds[3] / letters), kinds[4] / dense, kinds[5] / dense, repeats,
        min(1.0, 10 * repeats), len(set(words)) / n, len(set(words)) / n ** 0.8, float((lengths == 1).mean()),
        float(lengths.mean()) / 10, float(lengths.std()) / 10, len(set(lines)) / len(lines),
    ]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def estimated_prior(positive: np.ndarray, unlabelled: np.ndarray, least_share: float = 0.2) -> float:
    """The share of positives among unlabelled scores: the least ratio of both tails.

    Thresholds that leave fewer than ``least_share`` of the positives are too noisy to count.
    """
    cuts = np.quantile(positive, np.linspace(0, 1 - least_share, 60))
    ratios = [(unlabelled >= c).mean() / (positive >= c).mean() for c in cuts]
    return float(np.clip(min(ratios), 0.05, 0.99))


def fit_weights(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> np.ndarray:
    """Weights of a logistic model that minimise the non-negative positive-unlabelled risk (Adam)."""
    w, m, v = (np.zeros(positive.shape[1]) for _ in range(3))
    for step in range(1, STEPS + 1):
        on_positive, on_unlabelled = sigmoid(positive @ w), sigmoid(unlabelled @ w)
        as_good = -((1 - on_positive) @ positive) / len(positive)
        positive_as_bad = (on_positive @ positive) / len(positive)
        unlabelled_as_bad = (on_unlabelled @ unlabelled) / len(unlabelled)
        bad_risk = (-np.log1p(-on_unlabelled + 1e-12).mean() + prior * np.log1p(-on_positive + 1e-12).mean())
        rest = unlabelled_as_bad - prior * positive_as_bad
        slope = prior * as_good + rest if bad_risk >= 0 else -rest
        slope = slope + L2 * w
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope ** 2
        w = w - LEARNING_RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return w


class QualityModel:
    """A fitted classifier: scaled features and their weights."""

    def __init__(self, positive: np.ndarray, unlabelled: np.ndarray, rounds: int = 3):
        self.mean, self.scale = unlabelled.mean(0), unlabelled.std(0) + 1e-6
        self.mean[0], self.scale[0] = 0.0, 1.0
        self.prior, self.weights = 0.5, np.zeros(unlabelled.shape[1])
        good, mixed = self.scaled(positive), self.scaled(unlabelled)
        for _ in range(rounds):
            self.weights = fit_weights(good, mixed, self.prior)
            self.prior = estimated_prior(good @ self.weights, mixed @ self.weights)
        self.weights = fit_weights(good, mixed, self.prior)

    def scaled(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8)

    def scores(self, texts: pd.Series) -> pd.Series:
        """Probability that each text is good; 0 for a text without words."""
        x = np.array([features(t) for t in texts], np.float64).reshape(len(texts), -1)
        return pd.Series(np.where(x[:, 0] == 0, 0.0, sigmoid(self.scaled(x) @ self.weights)) if len(x) else [], dtype=float)


def fit_quality(documents: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> QualityModel | None:
    """Fit on labelled documents: those marked 1 are the positives, all of them the unlabelled text.

    ``labels`` has ``doc_id`` and ``quality``; the caller leaves out rows that are held back for tests.
    At most ``max_rows`` labels, the first by a hash of their id, are used.  Without any document marked
    1 there is nothing to learn and the result is None.
    """
    sample = (labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    describe = F.pandas_udf(lambda texts: pd.Series([features(t) for t in texts], dtype=object), "array<double>")
    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(
        F.coalesce(F.col("quality") == 1, F.lit(False)).alias("good"), describe("text").alias("x")).toPandas()
    x = np.array(rows["x"].tolist(), np.float64)
    return QualityModel(x[rows["good"].to_numpy(bool)], x) if rows["good"].any() else None


def with_quality_score(documents: DataFrame, model: QualityModel | None, column: str = "score") -> DataFrame:
    """All rows and columns plus ``column``: the probability, 0 to 1, that the whole text is good.

    A null, empty or blank text scores 0.  Without a model every text scores 0.5.
    """
    if model is None:
        return documents.withColumn(column, F.lit(0.5))
    score = F.pandas_udf(lambda texts: model.scores(texts), "double")
    return documents.withColumn(column, score("text"))
