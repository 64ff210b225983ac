"""Linear models fitted from a distributed Gram aggregate.

Spark computes ``X^T X``, ``X^T y``, ``y^T y`` and ``n`` with one pass over the
rows (per-batch NumPy partial sums inside ``mapInPandas``, combined by a
grouped sum), optionally per group such as a cross-validation fold.  Only the
features-by-features result reaches the driver, where the small solve runs.
Scoring is a JVM-side dot product with the weights as a literal array.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Moments:
    """Sufficient statistics of a least-squares problem."""

    def __init__(self, xtx: np.ndarray, xty: np.ndarray, yty: float, n: int):
        self.xtx, self.xty, self.yty, self.n = xtx, xty, yty, n

    def with_bias_column(self, sum_x: np.ndarray, sum_y: float) -> "Moments":
        d = self.xtx.shape[0]
        xtx = np.empty((d + 1, d + 1))
        xtx[0, 0] = self.n
        xtx[0, 1:] = sum_x
        xtx[1:, 0] = sum_x
        xtx[1:, 1:] = self.xtx
        return Moments(xtx, np.concatenate([[sum_y], self.xty]), self.yty, self.n)


def without_bias(m: Moments) -> Moments:
    """The moments of the same rows without the leading constant column."""
    return Moments(m.xtx[1:, 1:], m.xty[1:], m.yty, m.n)


def gram_moments(
    df: DataFrame, features: str, label: str, dim: int, bias: bool = False, group: str | None = None
) -> dict:
    """Return ``{group value: Moments}`` (one entry keyed ``None`` without a group).

    With ``bias`` a constant 1 leads the feature vector.
    """
    d = dim + (1 if bias else 0)
    size = d * d + d + 2
    gcol = F.col(group).cast("long") if group else F.lit(None).cast("long")
    rows = df.select(gcol.alias("g"), F.col(features).alias("x"), F.col(label).cast("double").alias("y"))

    def partial(batches):
        import pandas as pd

        # Combine every Arrow batch of the task before emitting, so each task
        # sends one d*d partial per group to the shuffle.
        acc: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            for g, part in pdf.groupby(pdf["g"].fillna(-(2**62)), sort=False):
                x = np.array([np.asarray(v, dtype=float) for v in part["x"]]).reshape(len(part), dim)
                if bias:
                    x = np.hstack([np.ones((len(part), 1)), x])
                y = part["y"].to_numpy(dtype=float)
                vec = np.concatenate([(x.T @ x).ravel(), x.T @ y, [y @ y, float(len(part))]])
                acc[g] = acc[g] + vec if g in acc else vec
        for g, vec in acc.items():
            key = None if g == -(2**62) else int(g)
            yield pd.DataFrame({"g": [key] * size, "i": np.arange(size), "v": vec})

    sums = (
        rows.mapInPandas(partial, "g long, i long, v double")
        .groupBy("g", "i")
        .agg(F.sum("v").alias("v"))
        .collect()
    )
    acc: dict = {}
    for r in sums:
        acc.setdefault(r["g"], np.zeros(size))[r["i"]] = r["v"]
    out = {}
    for g, vec in acc.items():
        out[g] = Moments(vec[: d * d].reshape(d, d), vec[d * d : d * d + d], vec[-2], int(round(vec[-1])))
    return out


def solve_min_norm(m: Moments, rcond: float = 1e-10) -> np.ndarray:
    """Minimum-norm least squares ``pinv(X) y`` from the Gram matrix (rank deficiency allowed)."""
    vals, vecs = np.linalg.eigh(m.xtx)
    top = vals.max() if vals.size else 0.0
    keep = vals > top * rcond if top > 0 else np.zeros_like(vals, dtype=bool)
    inv = np.where(keep, 1.0 / np.where(keep, vals, 1.0), 0.0)
    return vecs @ (inv * (vecs.T @ m.xty))


def solve_ridge(m: Moments, penalty: float) -> np.ndarray:
    """``(X^T X + penalty I)^-1 X^T y``; every term, the bias included, is penalised."""
    d = m.xtx.shape[0]
    return np.linalg.solve(m.xtx + penalty * np.eye(d), m.xty)


def linear_score(features: str, weights: Sequence[float], bias: bool = False) -> Column:
    """Dot product of an array column with fixed weights (leading weight is the bias term)."""
    w = [float(v) for v in weights]
    if bias:
        intercept, w = w[0], w[1:]
    else:
        intercept = 0.0
    lit = F.array(*[F.lit(v) for v in w])
    prods = F.zip_with(F.col(features), lit, lambda a, b: a * b)
    return F.aggregate(prods, F.lit(intercept), lambda acc, x: acc + x)


def residual_sse(m: Moments, w: np.ndarray) -> float:
    """Sum of squared residuals of weights ``w`` from the moments of the scored rows."""
    return float(w @ m.xtx @ w - 2.0 * w @ m.xty + m.yty)


def restore_score(z: Column, mean: float, std: float) -> Column:
    """Undo the z-score, round half down, floor at 0 (no upper bound)."""
    v = z * F.lit(std) + F.lit(mean)
    fl = F.floor(v)
    rounded = F.when(v - fl > 0.5, F.ceil(v)).otherwise(fl)
    return F.when(rounded < 0, F.lit(0)).otherwise(rounded).cast("long")


def moment_statistics(m: Moments) -> tuple[np.ndarray, np.ndarray, float, float]:
    """(feature means, sample deviations, target mean, target deviation) from raw moments with a constant column.

    Deviations that vanish up to rounding are reported as 0 (the feature is
    then standardised to 0).
    """
    n = m.xtx[0, 0]
    mean = m.xtx[0, 1:] / n
    var = (np.diag(m.xtx)[1:] - n * mean**2) / (n - 1) if n > 1 else np.zeros_like(mean)
    var = np.where(var > 1e-12 * (mean**2 + 1.0), var, 0.0)
    my = m.xty[0] / n
    vy = (m.yty - n * my * my) / (n - 1) if n > 1 else 0.0
    return mean, np.sqrt(var), float(my), float(math.sqrt(max(vy, 0.0)))


def standardise(col: str, mean: float, std: float):
    if std == 0 or math.isnan(std):
        return F.lit(0.0)
    return (F.col(col).cast("double") - F.lit(float(mean))) / F.lit(float(std))


def standardised_moments_raw(tr_xtx, tr_xty, tr_yty, xtx, xty, yty) -> Moments:
    """Moments (with a bias column) of rows standardised by the training rows' statistics.

    Raw moments carry a leading constant column: ``xtx[0,0] = n``, ``xtx[0,1:] = sum z``,
    ``xty[0] = sum y``.
    """
    n_t = tr_xtx[0, 0]
    mean = tr_xtx[0, 1:] / n_t
    var = (np.diag(tr_xtx)[1:] - n_t * mean**2) / (n_t - 1)
    var = np.where(var > 1e-12 * (mean**2 + 1.0), var, 0.0)
    sd = np.sqrt(var)
    inv = np.where(sd > 0, 1.0 / np.where(sd > 0, sd, 1.0), 0.0)
    my = tr_xty[0] / n_t
    sy = math.sqrt((tr_yty - n_t * my * my) / (n_t - 1))
    n = xtx[0, 0]
    sz = xtx[0, 1:]
    zz = xtx[1:, 1:]
    sum_y = xty[0]
    zy = xty[1:]
    cx = zz - np.outer(mean, sz) - np.outer(sz, mean) + n * np.outer(mean, mean)
    xx = inv[:, None] * cx * inv[None, :]
    sum_x = inv * (sz - n * mean)
    xy = inv * (zy - my * sz - mean * sum_y + n * mean * my) / sy
    sum_ys = (sum_y - n * my) / sy
    yy = (yty - 2 * my * sum_y + n * my * my) / (sy * sy)
    d = xx.shape[0]
    g = np.empty((d + 1, d + 1))
    g[0, 0] = n
    g[0, 1:] = sum_x
    g[1:, 0] = sum_x
    g[1:, 1:] = xx
    return Moments(g, np.concatenate([[sum_ys], xy]), yy, int(round(n)))


def standardised_moments(train: Moments, rows: Moments) -> Moments:
    """Moments of ``rows`` standardised with the statistics of ``train`` (both raw, with a constant column)."""
    return standardised_moments_raw(train.xtx, train.xty, train.yty, rows.xtx, rows.xty, rows.yty)
