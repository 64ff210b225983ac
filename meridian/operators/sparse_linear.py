"""Linear fits over attributes with any number of values: one weight per value.

A row has a list of terms, such as ``(label, Product)``, instead of a dense
vector.  Spark counts how often each pair of terms occurs together, which is the
sparse matrix of the normal equations.  These are solved by conjugate gradients.
The driver holds a few numbers per term and never the square of their number:
each step needs one product of the matrix with a vector, which runs on Spark, or
on the driver if the matrix is known to be small.  Where nearly all terms are values
of one attribute, of which a row has one at most, no such steps are needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.operators.numbering import freeze, ordered_index

#: Pairs of terms that are brought to the driver at most; each takes 16 bytes.
LOCAL_PAIRS = 5_000_000
#: Terms at most, beside those of one feature, whose square matrix each task and the driver hold.
DENSE_TERMS = 500


def conjugate_gradients(multiply: Callable[[np.ndarray], np.ndarray], target: np.ndarray, diagonal: np.ndarray, tolerance: float = 1e-14, restarts: int = 4) -> np.ndarray:
    """Solve a symmetric, positive semi-definite system, given its product with a vector and its diagonal.

    A singular system gets the solution closest to zero in units of the diagonal's
    root.  After each run the remaining error is worked out anew and solved for, which
    takes rounding errors away.
    """
    scale = 1 / np.sqrt(np.where(diagonal > 0, diagonal, 1.0))
    goal, solution = np.linalg.norm(scale * target), np.zeros(len(target))
    for _ in range(restarts):
        left = scale * (target - multiply(scale * solution)) if solution.any() else scale * target
        size = left @ left
        if size <= (tolerance * goal) ** 2:
            break
        start, step, run = size, left.copy(), np.zeros(len(target))
        for _ in range(10 * len(target) + 10):
            ahead = scale * multiply(scale * step)
            curve = step @ ahead
            if curve <= 0:
                break
            run += size / curve * step
            left -= size / curve * ahead
            size, before = left @ left, size
            if size <= 1e-20 * start:
                break
            step = left + size / before * step
        solution += run
    return scale * solution


def _multiplier(pairs: DataFrame, size: int) -> Callable[[np.ndarray], np.ndarray]:
    """The product of the matrix in (i, j, n) with a vector."""
    if pairs.limit(LOCAL_PAIRS + 1).count() <= LOCAL_PAIRS:
        local = pairs.toArrow()
        i, j, n = (local[name].to_numpy() for name in ("i", "j", "n"))
        return lambda x: np.bincount(i, weights=n * x[j], minlength=size)

    def multiply(x: np.ndarray) -> np.ndarray:
        sent = pairs.sparkSession.sparkContext.broadcast(x)

        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                i, j, n = (batch.column(name).to_numpy() for name in ("i", "j", "n"))
                rows, place = np.unique(i, return_inverse=True)
                yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(np.bincount(place, weights=n * sent.value[j]))], ["i", "y"])

        found = pairs.mapInArrow(part, "i long, y double").groupBy("i").agg(F.sum("y").alias("y")).toArrow()
        sent.destroy()
        out = np.zeros(size)
        out[found["i"].to_numpy()] = found["y"].to_numpy()
        return out

    return multiply


def sparse_ridge(rows: DataFrame, penalty: float = 0.5) -> DataFrame:
    """(feature, value, n, weight) for each term that some row of ``rows`` (terms, y) has.

    ``terms`` is an array of structs (feature, value) without repeats; a row's prediction is the
    sum of its terms' weights.  The weights minimise the squared errors plus
    ``penalty`` times the sum of all squared weights; with a penalty of 0 any of the
    best fits may come out.  Every term counts, however rare.  No rows give no terms.
    """
    each = rows.select(F.explode("terms").alias("term"), "terms", "y")
    sums = freeze(each.groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("y").cast("double")).alias("y")))
    sizes = {row.feature: row["count"] for row in sums.groupBy("term.feature").count().collect()}
    names = F.transform("terms", lambda t: t["feature"])
    repeated = F.filter(names, lambda name: F.size(F.filter(names, lambda other: other.eqNullSafe(name))) > 1)
    several = {row[0] for row in rows.select(F.explode(repeated)).distinct().collect()}
    single = [name for name in sizes if name is not None and name not in several]
    main = max(single, key=lambda name: (sizes[name], name), default=None)
    if main is not None and sum(sizes.values()) - sizes[main] <= DENSE_TERMS:
        return _fit_beside(main, rows, each, sums, penalty)
    return _fit_pairs(each, sums, penalty)


def _fit_beside(main: str, rows: DataFrame, each: DataFrame, sums: DataFrame, penalty: float) -> DataFrame:
    """The fit if a row has one term of the feature ``main`` at most, and few terms are of other features.

    Terms of ``main`` never meet, so each of their weights follows from the other ones.  Putting
    that into the equations leaves a small system for the others, to which every term of
    ``main`` adds on Spark.
    """
    spark = rows.sparkSession
    others = sums.where(~F.col("term.feature").eqNullSafe(main)).select("term.feature", "term.value", "n", "y").collect()
    size, place = len(others), {(row.feature, row.value): k for k, row in enumerate(others)}
    places = spark.createDataFrame([((row.feature, row.value), k) for k, row in enumerate(others)], "known struct<feature: string, value: string>, k int")

    rest = F.filter("terms", lambda t: ~t["feature"].eqNullSafe(main))
    both = rows.select(F.explode(rest).alias("term"), rest.alias("rest")).select("term", F.explode("rest").alias("other"))
    matrix = penalty * np.eye(size)
    for term, other, n in both.groupBy("term", "other").count().collect():
        matrix[place[tuple(term)], place[tuple(other)]] += n

    # for each term of the main feature: how many of its rows have each other term, and at -1 its own figures
    own = F.filter("terms", lambda t: t["feature"] == main)
    met = each.where(F.size(own) > 0).select(own[0].alias("main"), "term", "y").join(F.broadcast(places), F.col("term").eqNullSafe(F.col("known")), "left")
    counts = met.groupBy("main", F.coalesce("k", F.lit(-1)).alias("k")).agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum(F.col("y").cast("double")).alias("y"))
    beside = F.col("k") >= 0
    groups = freeze(
        counts.groupBy("main").agg(
            F.max(F.when(~beside, F.col("n"))).alias("n"), F.coalesce(F.max(F.when(~beside, F.col("y"))), F.lit(float("nan"))).alias("y"),
            F.collect_list(F.when(beside, F.struct("k", "n"))).alias("met"),
        )
    )

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in (whole.slice(start, 1000) for whole in batches for start in range(0, whole.num_rows, 1000)):
            met = batch.column("met")
            row, entries = pc.list_parent_indices(met).to_numpy(), met.flatten()
            weight = 1 / np.sqrt(batch.column("n").to_numpy() + penalty)
            table = np.zeros((batch.num_rows, size + 1))
            table[row, entries.field("k").to_numpy()] = entries.field("n").to_numpy()
            table[:, size] = batch.column("y").to_numpy()
            table *= weight[:, None]
            total += table[:, :size].T @ table
        i, j = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "x"])

    taken = groups.select("n", "y", "met").mapInArrow(part, "i long, j long, x double").groupBy("i", "j").agg(F.sum("x").alias("x")).toArrow()
    less = np.zeros((size, size + 1))
    less[taken["i"].to_numpy(), taken["j"].to_numpy()] = taken["x"].to_numpy()
    target = np.array([row.y for row in others], dtype=float) - less[:, size]
    weights = conjugate_gradients((matrix - less[:, :size]).dot, target, np.diag(matrix)).tolist()

    known = F.array(*map(F.lit, weights)).cast("array<double>")
    explained = F.aggregate("met", F.lit(0.0), lambda total, e: total + e["n"] * F.get(known, e["k"]))
    found = groups.select("main.feature", "main.value", F.col("n").cast("long").alias("n"), ((F.col("y") - explained) / (F.col("n") + penalty)).alias("weight"))
    solved = [(row.feature, row.value, row.n, weight) for row, weight in zip(others, weights)]
    return found.unionByName(spark.createDataFrame(solved, "feature string, value string, n long, weight double"))


def _fit_pairs(each: DataFrame, sums: DataFrame, penalty: float) -> DataFrame:
    """The fit for any terms, from the counts of all pairs of terms."""
    index = freeze(ordered_index(sums, ["term"], name="i", start=0))
    size = index.count()
    if not size:
        return index.select("term.feature", "term.value", "n", F.lit(0.0).alias("weight"))
    both = each.select("term", F.explode("terms").alias("other")).groupBy("term", "other").agg(F.count(F.lit(1)).cast("double").alias("n"))
    places = index.select("term", "i")
    pairs = freeze(both.join(places, "term").join(places.select(F.col("term").alias("other"), F.col("i").alias("j")), "other").select("i", "j", "n"))
    known = index.select("i", "n", "y").toArrow()
    order = np.argsort(known["i"].to_numpy())
    counts, target = known["n"].to_numpy()[order], known["y"].to_numpy()[order]
    product = _multiplier(pairs, size)
    weights = conjugate_gradients(lambda x: product(x) + penalty * x, target, counts + penalty)
    found = each.sparkSession.createDataFrame(pa.table({"i": np.arange(size), "weight": weights}))
    return index.join(found, "i").select("term.feature", "term.value", "n", "weight")
