"""Document quality by Bradley-Terry pairwise ranking.

Each text is described by about thirty numbers: how its bytes are made up
(letters, capitals, digits, kinds of symbols), how its words repeat, and how
long its words and lines are.  From labelled documents, pairs of a better and a
worse one are drawn, and weights are learnt so that the better one of each
pair gets the higher score: the loss is logistic in the difference of the two
descriptions.  Only the order matters to that fit; a cut is then set at a
quantile of the scores, and a one-dimensional calibration turns scores into
probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.joins import read_table
from meridian.llm.labelled import FIT_ROWS, fit_calibration, fit_logistic, held_out, sigmoid, training_rows

_SYMBOLS = ["!", "?", ".", ",", ";:", "|", "#", "$%&", "*+=~^", "()[]{}<>", "/\\", "-_", "\"'`", "@"]
_CLASSES = np.zeros((256, len(_SYMBOLS) + 5))
for _k, _group in enumerate(_SYMBOLS):
    _CLASSES[[ord(_c) for _c in _group], _k] = 1
_CLASSES[ord("A") : ord("Z") + 1, -5] = 1
_CLASSES[ord("0") : ord("9") + 1, -4] = 1
_CLASSES[128:, -3] = 1
_CLASSES[10, -2] = 1
_CLASSES[:32, -1] = 1


def describe(text: str | None) -> np.ndarray:
    """The numbers that describe a text; a null text counts as an empty one."""
    raw = (text or "").encode("utf-8", "replace")
    shares = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256) @ _CLASSES / max(len(raw), 1)
    words = raw.split()
    n = max(len(words), 1)
    counts = Counter(words)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    joined = sum(map(len, words))
    repeats = sum(map(bytes.__eq__, words[1:], words))
    rest = [
        len(counts) / n ** 0.8,
        max(counts.values(), default=0) / n,
        repeats / n,
        1 - len(set(zip(words, words[1:]))) / n if len(words) > 1 else 0.0,
        1 - len(set(lines)) / max(len(lines), 1),
        joined / n / 10,
        max(map(len, words), default=0) ** 0.25,
        np.log1p(n) / 10,
        np.log1p(n / max(len(lines), 1)) / 10,
    ]
    return np.concatenate([np.sqrt(shares), rest])


@dataclass
class Ranking:
    """Weights of a fitted ranking, its cut and its calibration."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float
    cut: float

    def score(self, described: np.ndarray) -> np.ndarray:
        return np.clip((described - self.centre) / self.scale, -8, 8) @ self.weights

    def probability(self, score: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * score + self.offset)

    def rejects(self, score: np.ndarray) -> np.ndarray:
        """Scores below the cut, except those of documents that are likelier good than bad."""
        return (score < self.cut) & (self.probability(score) < 0.5)


def fit_ranking(described: np.ndarray, y: np.ndarray, pairs: int = 60_000, quantile: float | None = None) -> Ranking:
    """Learn from descriptions and 0/1 labels; ``pairs`` bounds the preference pairs drawn.

    The cut lies at ``quantile`` of the scores; by default at the share of
    label 0, so that as many are rejected as were labelled bad.  With one label
    only, every document scores the share of label 1 (1 without any label), and
    none is rejected.
    """
    width = described.shape[1] if len(described) else len(describe(""))
    if len(set(y.tolist())) < 2:
        share = float(np.clip(y.mean() if len(y) else 1.0, 1e-6, 1 - 1e-6))
        return Ranking(np.zeros(width), np.ones(width), np.zeros(width), 0.0, float(np.log(share / (1 - share))), -np.inf)
    centre, scale = described.mean(0), described.std(0) + 1e-3
    x = np.clip((described - centre) / scale, -8, 8)
    draw = np.random.default_rng(3)
    better, worse = draw.choice(np.flatnonzero(y == 1), pairs), draw.choice(np.flatnonzero(y == 0), pairs)
    difference = x[better] - x[worse]
    # both orders of a pair, so that the fit needs no offset
    weights = fit_logistic(np.concatenate([difference, -difference]), np.repeat([1.0, 0.0], pairs), ridge=10.0)
    score = x @ weights
    slope, offset = fit_calibration(score, y)
    return Ranking(centre, scale, weights, slope, offset, float(np.quantile(score, (y == 0).mean() if quantile is None else quantile)))


def train_ranking(docs: DataFrame, labels: DataFrame, column: str = "quality", limit: int = FIT_ROWS) -> Ranking:
    """Fit on about ``limit`` labelled documents; only their descriptions reach the driver."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "y": batch["y"], "described": [describe(t) for t in batch["text"]]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = training_rows(docs, labels, column, limit).mapInPandas(summarise, f"doc_id {kind}, y double, described array<double>")
    local = rows.toPandas().sort_values("doc_id", kind="stable")
    return fit_ranking(np.array(local["described"].tolist()), local["y"].to_numpy(dtype=float))


def ranking_of_text(ranking: Ranking) -> Column:
    """Struct of score (0 to 1) and rejected for the whole text in the column ``text``.

    Null and empty texts are described like any other.
    """

    @F.pandas_udf("score double, rejected boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        score = ranking.score(np.array([describe(t) for t in texts]).reshape(len(texts), -1))
        return pd.DataFrame({"score": ranking.probability(score), "rejected": ranking.rejects(score)})

    return judge("text")


def rank_documents(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """``docs`` with a column ``ranking``, which replaces one of that name."""
    return docs.withColumn("ranking", ranking_of_text(ranking))


def run_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labelled four fifths that are not held out."""
    docs = read_table(spark, base_dir, "documents")
    ranking = train_ranking(docs, read_table(spark, base_dir, "labels"))
    scored = rank_documents(docs.select("doc_id", "text"), ranking).select("doc_id", held_out().alias("held_out"), "ranking.score")
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
