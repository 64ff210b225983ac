"""Labelled training rows and small logistic fits shared by the document classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.operators.numbering import freeze

#: Labelled documents that a classifier is fitted on, about; more change its weights little.
FIT_ROWS = 20_000


def held_out(doc_id: str = "doc_id", folds: int = 5, fold: int = 0) -> Column:
    """Whether the CRC-32 of the id, written as text, leaves ``fold``; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, column: str, limit: int = FIT_ROWS) -> DataFrame:
    """(doc_id, text, y) of labelled documents that are not held out, about ``limit`` of them at most.

    ``labels`` has doc_id and ``column`` with 0 or 1; other values, nulls and
    held-out ids are left out.  The sample is drawn by a hash of the id, so it
    is the same in each run.  Its size is bounded, so its ids are broadcast and
    no text is shuffled.
    """
    usable = labels.where(F.col(column).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out()).select(
        "doc_id", F.col(column).cast("double").alias("y")
    )
    share = limit / max(usable.count(), limit)
    drawn = freeze(usable.where(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_003)) < share * 1_000_003))
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; ``ridge`` penalises all weights alike."""
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ weights)
        slope = x.T @ (y - p) - ridge * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights)), slope)
        weights += step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_calibration(score: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """(slope, offset) that turn a score into the probability of label 1."""
    slope, offset = fit_logistic(np.column_stack([score, np.ones(len(score))]), y, ridge=1e-3)
    return float(slope), float(offset)
