"""Near-duplicate documents by tensored MinHash tables.

Locality-sensitive hashing needs many tables, each keyed by several MinHash
values.  Instead of drawing fresh values for each table, two small collections
of ``groups`` partial keys are drawn, and every pair of one key from each makes
a table: ``groups ** 2`` tables from ``2 * groups * rows`` MinHash values.

1. Every text becomes its set of word shingles, of which only the partial keys,
   the size and a digest are kept.  Equal sets meet by digest and are
   represented by their smallest id from then on.
2. Sets that share a table key are candidates; candidates of candidates form a
   cluster.
3. Inside a cluster every pair is verified on the full sets.  Clusters are
   dealt out as pairs of bounded blocks, so a large one is spread over many
   tasks, and each task returns a spanning forest of its links, never the pairs.
4. Connected components of the links give the groups.

A pair at the similarity limit of 0.85 is missed with a probability of about
0.3 % by the tables alone; a neighbour that leads both into one cluster makes
up for that, and no pair below the limit is ever linked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.batches import list_column, text_slices
from meridian.llm.components import components
from meridian.llm.joins import BROADCAST_ROWS, narrow_join, read_table
from meridian.llm.shingles import mix, shingle_hashes
from meridian.operators.numbering import freeze

#: Documents and shingles that one block of a cluster holds on average.
BLOCK_DOCS, BLOCK_SHINGLES = 128, 1 << 20


def set_signatures(docs: DataFrame, width: int = 5, rows: int = 3, groups: int = 7) -> DataFrame:
    """(doc_id, text_hash, n_shingles, digest, left_keys, right_keys) for each row of ``docs`` (doc_id, text)."""
    seeds = np.random.default_rng(8).integers(0, 2**62, 2 * groups * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sets = [shingle_hashes(text, width) for text in part.column("text").to_pylist()]
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            keys = np.zeros((len(sets), 2 * groups), dtype=np.uint64)
            full = np.flatnonzero(sizes)
            if len(full):
                every, starts = np.concatenate([sets[i] for i in full]), np.cumsum(sizes[full]) - sizes[full]
                for k, seed in enumerate(seeds):
                    keys[full, k // rows] = mix(keys[full, k // rows] + np.minimum.reduceat(every * seed, starts))
            keys = keys.view(np.int64)
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            columns = [part.column("doc_id"), part.column("text_hash"), pa.array(sizes), pa.array(digests, pa.binary())]
            columns += [list_column(keys[:, :groups]), list_column(keys[:, groups:])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "n_shingles", "digest", "left_keys", "right_keys"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text_hash long, n_shingles long, digest binary, left_keys array<long>, right_keys array<long>"
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(sign, schema)


def table_keys(signatures: DataFrame) -> DataFrame:
    """(doc_id, key): one row per document and table."""
    pairs = F.transform("left_keys", lambda x, i: F.transform("right_keys", lambda y, j: F.xxhash64(i, j, x, y)))
    return signatures.select("doc_id", F.explode(F.flatten(pairs)).alias("key"))


def _linked_sets(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """A spanning forest of the links between two blocks, or inside one."""
    group = group.sort_values("doc_id", kind="stable")
    sets = [np.frombuffer(s, dtype=np.uint64) for s in group["shingles"]]
    side, ids = group["block"].to_numpy(), group["doc_id"].to_numpy()
    sizes = np.array([len(s) for s in sets])
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    root, has, found = np.arange(len(sets)), np.zeros(len(values), dtype=np.int64), []
    for i in range(len(sets) - 1):
        own = place[starts[i] : starts[i] + sizes[i]]
        has[own] = 1
        shared = np.add.reduceat(has[place], starts)
        has[own] = 0
        linked = 100 * shared >= percent * (sizes + sizes[i] - shared)
        linked[: i + 1] = False
        if side[0] != side[-1] or (side != side[0]).any():
            linked &= side != side[i]
        for j in np.flatnonzero(linked & (root != root[i])):
            if root[j] != root[i]:
                found.append((ids[i], ids[j]))
                root[root == root[j]] = root[i]
    return pd.DataFrame(found, columns=["a", "b"])


def verified_links(docs: DataFrame, clusters: DataFrame, width: int = 5, percent: int = 85) -> DataFrame:
    """(a, b): links between documents of one cluster that connect all its similar pairs.

    ``clusters`` has (doc_id, n_shingles, cluster).  Two sets are linked when
    ``100 * intersection >= percent * union``, counted on the full sets.
    """
    sizes = freeze(
        clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("docs"), F.sum("n_shingles").alias("shingles"))
        .select("cluster", F.ceil(F.greatest(F.col("docs") / BLOCK_DOCS, F.col("shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    )
    placed = freeze(clusters.join(sizes, "cluster").select("doc_id", "cluster", "blocks", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int").alias("block")))

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_hashes(text, width).tobytes() for text in batch["text"]]
            yield batch.drop(columns="text").assign(shingles=sets)

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = narrow_join(docs.select("doc_id", "text"), placed, "doc_id")
    sets = found.select("doc_id", "cluster", "blocks", "block", "text").mapInPandas(
        expand, f"doc_id {kind}, cluster {kind}, blocks int, block int, shingles binary"
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = sets.where(F.length("shingles") > 0).withColumn("other", other).select(
        "cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "doc_id", "shingles"
    )
    return dealt.groupBy("cluster", "low", "high").applyInPandas(lambda g: _linked_sets(g, percent), f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 85, rows: int = 3, groups: int = 7) -> DataFrame:
    """(doc_id, text_hash, n_shingles, component_id, kept) for each row of ``docs`` (doc_id, text, ...).

    ``component_id`` is the smallest id reachable over links, ``kept`` marks
    the document with that id.  Texts that are null, empty or blank have no
    shingles and link with nothing, as do rows with a null id, which stay with
    a null component and are kept.  Rows that repeat an id are judged row by
    row.  An empty table gives an empty result; further columns are ignored.
    """
    signatures = freeze(set_signatures(docs, width, rows, groups))
    known = signatures.where("doc_id is not null and digest is not null")
    copies = freeze(known.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    marked = signatures.join(copies, "digest", "left").withColumn("first_id", F.coalesce("first_id", "doc_id"))

    firsts = marked.where("doc_id = first_id and digest is not null")
    keys = table_keys(firsts)
    tables = freeze(keys.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low != high").select("key", "low"))
    nearby = components(narrow_join(keys, tables, "key").select("doc_id", "low"))
    nearby = nearby.unionByName(nearby.select(F.col("component").alias("node"), "component").distinct())
    clusters = firsts.join(nearby.withColumnRenamed("node", "doc_id"), "doc_id").select("doc_id", "n_shingles", F.col("component").alias("cluster")).distinct()

    groups_of = components(verified_links(docs, clusters, width, percent))
    out = marked.join(groups_of.withColumnRenamed("node", "first_id"), "first_id", "left")
    component = F.coalesce("component", "first_id")
    return out.select("doc_id", "text_hash", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def one_of_each(docs: DataFrame, percent: int = 85, groups: int = 7) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, and its columns as they are.

    Documents are near-duplicates from a similarity of ``percent`` on; a lower limit
    needs more ``groups`` to find as many of the pairs near it.  Rows that repeat both
    id and text are reduced to one; rows without an id stay.
    """
    judged = freeze(near_duplicates(docs, percent=percent, groups=groups).where("doc_id is not null").groupBy("doc_id", "text_hash").agg(F.min("kept").alias("kept"), F.count(F.lit(1)).alias("n")))
    if not judged.where("kept and n > 1").isEmpty():
        docs = docs.where("doc_id is null").unionByName(docs.where("doc_id is not null").dropDuplicates(["doc_id", "text"]))
    gone = judged.where("not kept").select(F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("gone_hash"))
    few = gone.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    same = (docs["doc_id"] == gone["gone_id"]) & (F.xxhash64(docs["text"]) == gone["gone_hash"])
    return docs.join(F.broadcast(gone) if few else gone, same, "left_anti")


def run_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate ``documents``: five-word shingles, similarity of 0.85 or more."""
    return near_duplicates(read_table(spark, base_dir, "documents")).drop("text_hash")
