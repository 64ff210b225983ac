"""Whitening of embedding vectors: uncorrelated components of unit variance.

Entries are taken as fixed-point numbers, so that sums over all vectors are
exact and do not depend on the order of rows.  Spark adds up the sums and then
the covariance of the centred vectors; only these, of the size of one vector and
of its square, reach the driver.

The principal components come from spectral divide and conquer.  The polar
factor of a shifted covariance has the eigenvalue +1 or -1 for each eigenvalue
above or below the shift, which makes it a projector on two invariant subspaces.
The covariance is restricted to each of them and split again until only single
components, or components of one common eigenvalue, are left.  Polar factors are
found by the dynamically weighted Halley iteration, which uses nothing but QR
decompositions.  The components are then sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.batches import list_column
from meridian.llm.joins import read_table

#: Fixed-point steps per unit.
STEPS = 64
#: Tasks that add up the sums of all others.
MERGERS = 16
#: Components with less than this share of the largest variance are taken as constant.
CONSTANT = 1e-12


def polar_factor(a: np.ndarray, steps: int = 30) -> np.ndarray | None:
    """The orthogonal factor of a symmetric matrix, or None if it is singular to working precision."""
    size = len(a)
    x, low = a / np.linalg.norm(a), 1e-16  # all singular values now lie between low and 1, or are zero
    for _ in range(steps):
        if 1 - low < 1e-15 and np.linalg.norm(x.T @ x - np.eye(size)) < 1e-14 * size:
            return x
        root = np.cbrt(4 * (1 - low**2) / low**4)
        weight = np.sqrt(1 + root) + np.sqrt(8 - 4 * root + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + root))) / 2
        upper = (weight - 1) ** 2 / 4
        lower = weight + upper - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(lower) * x, np.eye(size)]))
        x = upper / lower * x + (weight - upper / lower) / np.sqrt(lower) * q[:size] @ q[size:].T
        x = (x + x.T) / 2
        low = min(1.0, low * (weight + upper * low**2) / (1 + lower * low**2))
    return None


def _split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the subspaces with the eigenvalues above and below a shift; None if all eigenvalues are equal."""
    size, mean = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - mean * np.eye(size)) / np.sqrt(size)
    noise = np.random.default_rng(5).normal(size=(size, size))
    # the mean always lies between two eigenvalues; if it meets one, a shift beside it is taken
    for shift in (0.0, 0.01, -0.01, 0.03, -0.03, 0.1, -0.1):
        factor = polar_factor(a - (mean + shift * spread) * np.eye(size))
        above = 0 if factor is None else round((np.trace(factor) + size) / 2)
        if 0 < above < size:
            upper, lower = (np.eye(size) + factor) / 2, (np.eye(size) - factor) / 2
            basis = np.hstack([upper @ noise[:, :above], lower @ noise[:, above:]])
            for _ in range(2):  # the second round removes what the random start left
                basis = np.hstack([np.linalg.qr(upper @ basis[:, :above])[0], np.linalg.qr(lower @ basis[:, above:])[0]])
            return basis[:, :above], basis[:, above:]
    return None


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues in falling order, unit eigenvectors as columns) of a symmetric matrix."""
    scale = np.linalg.norm(covariance)
    open_, values, vectors = [np.eye(len(covariance))], [], []
    while open_:
        basis = open_.pop()
        inside = basis.T @ covariance @ basis
        inside = (inside + inside.T) / 2
        mean = np.trace(inside) / len(inside)
        equal = np.linalg.norm(inside - mean * np.eye(len(inside))) <= 4e-16 * len(covariance) * scale
        parts = None if equal else _split(inside)
        if parts is None:
            values += np.diag(inside).tolist()
            vectors.append(basis)
        else:
            open_ += [basis @ part for part in parts]
    if not values:
        return np.empty(0), np.empty((0, 0))
    order = np.argsort(-np.array(values), kind="stable")
    return np.array(values)[order], np.hstack(vectors)[:, order]


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with per-entry ``sums``; ``projection`` turns a centred vector into its whitened components."""

    n: int
    sums: np.ndarray
    projection: np.ndarray
    explained: list[float]


def _usable(vectors: DataFrame) -> DataFrame:
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(finite & (F.size(value) > 0)).select("vec_id", value.cast("array<double>").alias("embedding"))


def _fixed(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of an Arrow column as rows of fixed-point numbers."""
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    return np.floor(STEPS * values).astype(np.int64)


def _added_up(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(rows)`` over all vectors, added up in each task, then in a few tasks, then here."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part(_fixed(batch.column(0), width)) for batch in batches if batch.num_rows)
        yield from _one_row(parts)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _one_row(np.frombuffer(raw.as_py(), dtype=kind) for batch in batches for raw in batch.column(0))

    def _one_row(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for one in parts:
            total = one.ravel() if total is None else total + one.ravel()
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    sample = part(np.zeros((1, width), dtype=np.int64))
    kind = sample.dtype
    rows = vectors.select("embedding").mapInArrow(add, "part binary").repartition(MERGERS).mapInArrow(merge, "part binary")
    parts = [np.frombuffer(row.part, dtype=kind) for row in rows.collect()]
    return np.sum(parts, axis=0).reshape(sample.shape) if parts else np.zeros_like(sample)


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Fit on all vectors of ``vectors`` (vec_id, embedding, ...) that ``whiten`` describes; None if there are none."""
    usable = _usable(vectors)
    widths = usable.groupBy(F.size("embedding").alias("width")).agg(F.count(F.lit(1)).alias("n"))
    most = widths.orderBy(F.desc("n"), F.desc("width")).first()
    if most is None:
        return None
    n, width = most.n, most.width
    usable = usable.where(F.size("embedding") == width)
    sums = _added_up(usable, width, lambda rows: rows.sum(axis=0))

    def products(rows: np.ndarray) -> np.ndarray:
        centred = (n * rows - sums) / n
        return centred.T @ centred

    covariance = _added_up(usable, width, products) / n
    values, vectors_ = principal_components(covariance)
    kept = np.flatnonzero(values > CONSTANT * max(values[0], 0))[:components]
    return Whitening(n, sums, vectors_[:, kept] / np.sqrt(values[kept]), (values[kept] / np.trace(covariance)).tolist())


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """(vec_id, deviation, whitened) for each vector: its components in order of falling variance.

    ``deviation`` is the squared distance from the mean times the square of the
    number of vectors, an exact whole number.  Vectors that are null, empty or hold
    null, NaN or infinite entries are left out, and so are those of another
    length than most.  Rows that repeat an id count each; further columns are
    ignored.  Entries that are equal in all vectors add no component.
    """
    width = len(fitted.sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = fitted.n * _fixed(batch.column("embedding"), width) - fitted.sums
            if (np.square(apart.astype(float)).sum(axis=1) >= 2.0**63).any():
                raise OverflowError("a squared deviation takes more than 64 bits")
            whitened = (apart / fitted.n) @ fitted.projection
            columns = [batch.column("vec_id"), pa.array(np.square(apart).sum(axis=1)), list_column(whitened)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "deviation", "whitened"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    usable = _usable(vectors).where(F.size("embedding") == width)
    return usable.mapInArrow(project, f"vec_id {kind}, deviation long, whitened array<double>")


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """The largest difference between the covariance of all whitened vectors and the identity."""
    width, size = len(fitted.sums), fitted.projection.shape[1]

    def products(rows: np.ndarray) -> np.ndarray:
        whitened = ((fitted.n * rows - fitted.sums) / fitted.n) @ fitted.projection
        return np.vstack([whitened.T @ whitened, whitened.sum(axis=0)])

    total = _added_up(_usable(vectors).where(F.size("embedding") == width), width, products) / fitted.n
    return float(np.abs(total[:size] - np.outer(total[size], total[size]) - np.eye(size)).max(initial=0.0))


def whitened_components(vectors: DataFrame, components: int = 32) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error): one row per vector and component.

    See ``whiten`` for the vectors that are left out; an empty table gives an empty result.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    fitted = fit_whitening(vectors, components)
    if fitted is None:
        schema = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return vectors.sparkSession.createDataFrame([], schema)
    error = identity_error(vectors, fitted)
    rows = whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained: Column = F.element_at(F.array(*map(F.lit, fitted.explained or [0.0])), F.col("place") + 1)
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        explained.alias("explained"), F.lit(error).alias("identity_error"),
    )


def run_whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 32 whitened components of all ``embeddings``."""
    return whitened_components(read_table(spark, base_dir, "embeddings"))
