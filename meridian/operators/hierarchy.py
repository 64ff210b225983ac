"""Reporting-chain analytics by pointer jumping.

Following superior links one step at a time needs as many joins as the
deepest chain.  Pointer jumping doubles the distance covered per round, so a
chain of length L resolves in about log2(L) join rounds; each round's state
is checkpointed to keep lineage short.  Subtree sizes use the same doubling:
with ``S_k(v)`` the nodes at distance ``0 .. 2^k - 1`` below ``v``,
``S_{k+1}(v) = S_k(v) + sum of S_k(w) over w whose 2^k-th ancestor is v``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.operators.numbering import freeze


def parent_links(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """(id, anc) where anc is the parent if it names an existing node, else NULL."""
    ids = nodes.select(F.col(id_col).alias("__pid"))
    base = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("__p"))
    linked = base.join(ids, base["__p"] == ids["__pid"], "left")
    return linked.select("id", F.col("__pid").alias("anc"))


def resolve_chains(links: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(id, depth, top_id, on_cycle) by pointer jumping.

    Nodes on or leading into a cycle get NULL depth and top; ``on_cycle`` is the
    node they arrive at after more steps than there are nodes, which is on the
    cycle.  Each node of a cycle is somebody's ``on_cycle``.
    """
    n = links.count()
    rounds = max_rounds or (int(math.ceil(math.log2(max(n, 2)))) + 2)
    done = F.col("anc").isNull()
    state = links.select(
        "id",
        "anc",
        F.when(done, F.lit(0)).otherwise(F.lit(1)).cast("long").alias("dist"),
        F.when(done, F.col("id")).alias("top"),
        done.alias("resolved"),
    )
    state = freeze(state)
    for _ in range(rounds):
        open_ = state.where(~F.col("resolved"))
        if open_.isEmpty():
            break
        other = state.select(
            F.col("id").alias("t_id"), F.col("anc").alias("t_anc"), F.col("dist").alias("t_dist"),
            F.col("top").alias("t_top"), F.col("resolved").alias("t_resolved"),
        )
        step = open_.join(other, open_["anc"] == other["t_id"], "inner").select(
            "id",
            F.when(F.col("t_resolved"), F.lit(None)).otherwise(F.col("t_anc")).cast(open_.schema["anc"].dataType).alias("anc"),
            (F.col("dist") + F.col("t_dist")).alias("dist"),
            F.when(F.col("t_resolved"), F.col("t_top")).alias("top"),
            F.col("t_resolved").alias("resolved"),
        )
        state = freeze(state.where(F.col("resolved")).unionByName(step))
    return state.select(
        "id",
        F.when(F.col("resolved"), F.col("dist")).cast("int").alias("depth"),
        F.when(F.col("resolved"), F.col("top")).alias("top_id"),
        F.when(~F.col("resolved"), F.col("anc")).alias("on_cycle"),
    )


def subtree_sizes(jump: DataFrame) -> DataFrame:
    """(id, size) with size = nodes below ``id`` (itself excluded); the (id, anc) links must have no cycle."""
    sizes = freeze(jump.select("id", F.lit(1).cast("long").alias("s")))
    while not jump.where(F.col("anc").isNotNull()).isEmpty():
        contrib = (
            jump.where(F.col("anc").isNotNull())
            .join(sizes, "id")
            .groupBy(F.col("anc").alias("id"))
            .agg(F.sum("s").alias("c"))
        )
        sizes = freeze(
            sizes.join(contrib, "id", "left").select("id", (F.col("s") + F.coalesce(F.col("c"), F.lit(0))).alias("s"))
        )
        # finished nodes have no key to join on, so they stay out of the join
        up = jump.select(F.col("id").alias("u_id"), F.col("anc").alias("u_anc"))
        moved = jump.join(up, jump["anc"] == up["u_id"]).select("id", F.col("u_anc").alias("anc"))
        jump = freeze(moved.unionByName(jump.where(F.col("anc").isNull())))
    return sizes.select("id", (F.col("s") - 1).alias("size"))


def cycle_totals(members: DataFrame) -> DataFrame:
    """(id, total): the sum of ``weight`` over the whole cycle of each of the (id, anc, weight) nodes, all on cycles.

    Each round takes the smallest id seen over twice as many steps, until it names the cycle.
    """
    state = freeze(members.withColumn("low", F.col("id")))
    for _ in range(math.ceil(math.log2(max(state.count(), 2))) + 1):
        ahead = state.select(F.col("id").alias("a_id"), F.col("anc").alias("a_anc"), F.col("low").alias("a_low"))
        state = freeze(
            state.join(ahead, state["anc"] == ahead["a_id"]).select(
                "id", F.col("a_anc").alias("anc"), "weight", F.least("low", "a_low").alias("low")
            )
        )
    totals = state.groupBy("low").agg(F.sum("weight").alias("total"))
    return state.join(totals, "low").select("id", "total")


def management_chain(employees: DataFrame) -> DataFrame:
    """Per employee: depth below the top, the top manager and how many employees report up through them.

    Each member of a reporting cycle has everybody on the cycle and below it reporting through them.
    """
    links = freeze(parent_links(employees, "employee_id", "superior_id"))
    chains = resolve_chains(links)
    rings = freeze(chains.where(F.col("on_cycle").isNotNull()).select(F.col("on_cycle").alias("id")).distinct())
    cut = links.join(rings, "id", "left_semi").select("id", F.lit(None).cast(links.schema["anc"].dataType).alias("anc"))
    sizes = subtree_sizes(freeze(links.join(rings, "id", "left_anti").select("id", "anc").unionByName(cut)))
    ring_sizes = cycle_totals(
        links.join(rings, "id").join(sizes, "id").select("id", "anc", (F.col("size") + 1).alias("weight"))
    )
    out = chains.join(sizes, "id", "left").join(ring_sizes, "id", "left")
    size = F.coalesce(F.col("total") - 1, F.col("size")).cast("long")
    return out.select(F.col("id").alias("employee_id"), "depth", "top_id", size.alias("chain_size"))
