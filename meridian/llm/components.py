"""Connected components of a link table, computed by joins alone.

Alternates two steps until every node points at the smallest node of its
component: "large star" links each node's larger neighbours to the smallest
node near it, "small star" links its smaller neighbours to the smallest of
them.  Both shorten paths at least by half on chains and flatten stars at once,
so a handful of rounds suffices.  Minima are aggregated before they are
shuffled and then joined from a finished table, so a node with a third of all
links is split over many tasks.  Each round is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.operators.numbering import freeze


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` that can reach a smaller one; component is the smallest.

    ``links`` has two columns of node ids, in either order, with repeats and
    self-links allowed; links with a null end are ignored.  The
    smallest node of each component has no row of its own.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    # v > p throughout: v points at p
    state = freeze(links.where(a != b).select(F.greatest(a, b).alias("v"), F.least(a, b).alias("p")).distinct())
    if state.isEmpty():
        return state.select(F.col("v").alias("node"), F.col("p").alias("component"))
    while True:
        both = state.unionByName(state.select(F.col("p").alias("v"), F.col("v").alias("p")))
        near = freeze(both.groupBy("v").agg(F.min("p").alias("m")).select(F.col("v").alias("p"), F.least("v", "m").alias("m")))
        large = freeze(state.join(near, "p").select("v", F.col("m").alias("p")).distinct())
        near = freeze(large.groupBy("v").agg(F.min("p").alias("m"), F.count(F.lit(1)).alias("n")))
        if near.where("n > 1").isEmpty() and large.join(near.select(F.col("v").alias("p")), "p", "left_semi").isEmpty():
            return near.select(F.col("v").alias("node"), F.col("m").alias("component"))
        lower = large.join(near.where("n > 1"), "v").where("p != m").select(F.col("p").alias("v"), F.col("m").alias("p"))
        state = freeze(lower.unionByName(near.select("v", F.col("m").alias("p"))).distinct())
