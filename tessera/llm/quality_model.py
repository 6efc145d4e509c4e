"""A quality classifier: regularised quadratic discriminant over document statistics.

Each class has its own mean and covariance of the transformed statistics, the
covariance shrunk towards the classes' common variances.  A text's score comes
from the difference of its two log-densities, each a Mahalanobis distance by
that class's Cholesky factor.  Sums for means and covariances are Spark
aggregates over all labelled rows; only a few dozen numbers reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.quality_rules import statistics
from tessera.llm.textbytes import map_batches

FEATURES = ("length", "word_length", "symbols", "capitals", "letters", "repeats", "stop_words", "lines")
SHRINKAGE = 0.1
THRESHOLD = 0.3


def features(stats: Column) -> list[Column]:
    """Statistics brought to comparable scales: counts by logarithm, small ratios by square root."""
    values = (
        F.log1p(stats["n_words"]),
        F.log1p(stats["mean_word_length"]),
        F.sqrt(stats["symbol_ratio"]),
        F.sqrt(stats["capital_ratio"]),
        stats["letter_word_ratio"],
        F.sqrt(stats["repeat_word_ratio"]),
        F.sqrt(stats["n_stop_words"] / F.greatest(stats["n_words"], F.lit(1))),
        F.sqrt(stats["dup_line_ratio"]),
    )
    return [v.cast("double").alias(name) for v, name in zip(values, FEATURES, strict=True)]


def with_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id`` and the features of each text; a null text counts as empty."""
    return docs.select("doc_id", statistics(F.col(text)).alias("s")).select("doc_id", *features(F.col("s")))


class Discriminant(NamedTuple):
    """Per class: log prior less half the log determinant, mean, and inverse Cholesky factor."""

    offsets: np.ndarray
    means: np.ndarray
    factors: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of ``x``."""
        logs = [
            c - 0.5 * np.square((x - m) @ f.T).sum(axis=1)
            for c, m, f in zip(self.offsets, self.means, self.factors, strict=True)
        ]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit(labelled: DataFrame, label: str = "label", shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit on rows of the features and a 0/1 ``label``; other labels are ignored.

    A class without rows takes the other's place with equal weight, so every
    score is then one half, as it is where no row has a label.
    """
    d = len(FEATURES)
    products = [F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])) for i in range(d) for j in range(i, d)]
    sums = labelled.where(F.col(label).isin(0, 1)).groupBy(label).agg(F.count("*"), *(F.sum(f) for f in FEATURES), *products)
    rows = {r[0]: np.array(r[1:], float) for r in sums.collect()}
    if not rows:
        return Discriminant(np.zeros(2), np.zeros((2, d)), np.stack([np.eye(d)] * 2))
    rows = {c: rows.get(c, rows.get(1 - c)) for c in (0, 1)}
    means, spreads = [], []
    for n, *rest in (rows[0], rows[1]):
        mean, square = np.array(rest[:d]) / n, np.zeros((d, d))
        square[np.triu_indices(d)] = np.array(rest[d:]) / n
        means.append(mean)
        spreads.append(square + np.triu(square, 1).T - np.outer(mean, mean))
    common = np.diag(np.mean([np.diag(s) for s in spreads], axis=0) + 1e-4)
    offsets, factors = [], []
    for n, spread in zip((rows[0][0], rows[1][0]), spreads, strict=True):
        root = np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * common)
        offsets.append(np.log(n / (rows[0][0] + rows[1][0])) - np.log(np.diag(root)).sum())
        factors.append(np.linalg.inv(root))
    return Discriminant(np.array(offsets), np.array(means), np.array(factors))


def score(rows: DataFrame, model: Discriminant) -> DataFrame:
    """``doc_id, score`` for rows of ``doc_id`` and the features."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([batch.column(f).to_numpy(zero_copy_only=False) for f in FEATURES])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(x))], names=["doc_id", "score"])

    return map_batches(rows.select("doc_id", *FEATURES), run, rows.select("doc_id", F.lit(0.0).alias("score")).schema)
