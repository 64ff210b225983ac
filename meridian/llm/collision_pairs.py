"""Near-duplicate vectors by collision counting on one-dimensional projections.

Vectors are projected on random directions.  On each direction the values are
sorted, and a window around each vector's own value holds the vectors that
collide with it.  For two unit vectors at distance d, a projection differs by a
normal deviate times d, so the number of collisions over all directions tells
close from distant pairs.  The count that a pair must reach is calibrated: a pair
just at the limit reaches it with a probability of 0.9999.  Pairs that pass are
verified by their cosine in double precision.

Only vectors with equal labels are compared.  A label is dealt out as pairs of
blocks of bounded size, so that a label with a third of all rows is spread over
many tasks, and a task returns the number of links per vector and a spanning
forest of the links, never the pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.components import components
from meridian.llm.joins import read_table
from meridian.operators.numbering import freeze

#: Vectors that one block holds on average.
BLOCK_VECTORS = 1024
#: Directions, half-width of a window as a multiple of the distance at the limit, and the share of links to find.
DIRECTIONS, WINDOW, RECALL = 32, 1.5, 0.9999


def needed_collisions(directions: int = DIRECTIONS, window: float = WINDOW, recall: float = RECALL) -> int:
    """The largest count that a pair at the limit reaches with a probability of ``recall``."""
    chance = math.erf(window / math.sqrt(2))
    reach = 0.0
    for count in range(directions, 0, -1):
        reach += math.comb(directions, count) * chance**count * (1 - chance) ** (directions - count)
        if reach >= recall:
            return count
    return 0


def count_collisions(queries: np.ndarray, others: np.ndarray, half_width: float) -> np.ndarray:
    """Per query and other vector, the number of directions on which the other lies in the query's window."""
    counts = np.zeros((len(queries), len(others)), dtype=np.uint8)
    rows = np.arange(len(queries))
    for q, x in zip(queries.T, others.T):
        order = np.argsort(x)
        edges = np.zeros((len(queries), len(others) + 1), dtype=np.int8)
        edges[rows, np.searchsorted(x[order], q - half_width, "left")] += 1
        edges[rows, np.searchsorted(x[order], q + half_width, "right")] -= 1
        counts[:, order] += np.cumsum(edges[:, :-1], axis=1, dtype=np.int8).view(np.uint8)
    return counts


def _block_links(group: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """(vec_id, n_links, other): links per vector between two blocks or inside one, then a spanning forest."""
    group = group.sort_values(["block", "vec_id"], kind="stable")
    ids, block = group["vec_id"].to_numpy(), group["block"].to_numpy()
    unit = np.array(group["embedding"].tolist(), dtype=np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    inside = group["low"].iloc[0] == group["high"].iloc[0]
    split = 0 if inside else int(np.searchsorted(block, block[-1]))
    if not inside and split == 0:
        return pd.DataFrame({"vec_id": [], "n_links": [], "other": []})
    directions = np.random.default_rng(6).normal(size=(unit.shape[1], DIRECTIONS))
    projected = unit @ directions
    first = slice(None) if inside else slice(0, split)
    half_width = WINDOW * math.sqrt(2 - 2 * cosine)
    counts = count_collisions(projected[first], projected[split:], half_width)
    a, b = np.nonzero(counts >= needed_collisions())
    b += split
    keep = (ids[a] != ids[b]) & ((a < b) if inside else True)
    a, b = a[keep], b[keep]
    linked = np.concatenate([np.einsum("ij,ij->i", unit[a[k : k + 100_000]], unit[b[k : k + 100_000]]) >= cosine for k in range(0, len(a), 100_000)] or [np.empty(0, bool)])
    a, b = a[linked], b[linked]
    links = np.bincount(np.concatenate([a, b]), minlength=len(ids))
    root, forest = np.arange(len(ids)), []
    while len(a):
        i, j = a[0], b[0]
        forest.append((ids[i], ids[j]))
        root[root == root[j]] = root[i]
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
    some = np.flatnonzero(links)
    pairs = np.array(forest, dtype=np.int64).reshape(-1, 2)
    return pd.DataFrame({
        "vec_id": np.concatenate([ids[some], pairs[:, 0]]),
        "n_links": np.concatenate([links[some], np.zeros(len(pairs), dtype=np.int64)]),
        "other": pd.array([*[None] * len(some), *pairs[:, 1].tolist()], dtype="Int64"),
    })


def near_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding, label, ...).

    Vectors with equal labels and a cosine of at least ``cosine`` are linked.
    ``component_id`` is the smallest id reachable over links, ``kept`` marks the
    vector with that id.  Vectors that are null, zero, of another length than
    their block's partner or hold null or infinite components, and those without
    a label or id, link with nothing; a row without an id has a null component
    and is kept.  Rows that repeat an id share its links and are not linked with
    each other.  An empty table gives an empty result.
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = finite & F.exists(value, lambda x: x != 0)
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & good).select(
        "vec_id", F.col("embedding").cast("array<double>"), "label", F.size("embedding").alias("width")
    )
    sizes = freeze(usable.groupBy("label", "width").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("blocks")))
    placed = usable.join(sizes, ["label", "width"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    dealt = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "label", "width", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "vec_id", "embedding"
    )
    found = freeze(
        dealt.groupBy("label", "width", "low", "high").applyInPandas(lambda g: _block_links(g, cosine), "vec_id long, n_links long, other long")
    )
    links = found.where("n_links > 0").groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = components(found.where("other is not null").select("vec_id", "other")).withColumnRenamed("node", "vec_id")
    component = F.coalesce("component", "vec_id")
    return vectors.select("vec_id").join(links, "vec_id", "left").join(groups, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")
    )


def run_near_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate ``embeddings``: equal labels and a cosine of at least 0.93."""
    return near_vectors(read_table(spark, base_dir, "embeddings"))
