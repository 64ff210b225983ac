"""Distributed row numbering and running sums without single-partition windows.

``row_number().over(Window.orderBy(...))`` funnels every row through one task.
These operators instead (1) range-sort the data across all partitions, (2) cut
lineage with a reliable checkpoint so the partition layout is frozen even if an
executor is lost and a stage re-runs, (3) number rows inside each partition from
``monotonically_increasing_id`` and (4) add per-partition offsets computed from a
table with one row per partition (or per partition and key), which is small and
bounded by the partition count.

Segmented variants number or sum per key.  Because the global sort splits a hot
key over many partitions, a key holding a third of all rows is still spread
over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.context import checkpoint_dir

_PID = "__pid"
_LOCAL = "__local"


def _as_cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    The frame is persisted first so that the checkpoint write reuses the rows
    computed by the materialising action instead of computing them twice; the
    cached copy is released once the checkpoint files exist.
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    frozen = cached.checkpoint(eager=True)
    cached.unpersist()
    return frozen


def _tag_partitions(frozen: DataFrame) -> DataFrame:
    pid = F.spark_partition_id()
    return frozen.withColumn(_PID, pid).withColumn(
        _LOCAL, F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    )


def index_rows(df: DataFrame, name: str = "row_index", start: int = 0, scan_layout: bool = False) -> DataFrame:
    """Number rows ``start, start+1, ...`` without gaps, in the frame's current order.

    ``scan_layout=True`` declares that ``df`` is a shuffle-free derivation
    (filters, projections) of a file scan: its partitions and row order are
    then reproduced exactly on recomputation, so the checkpoint is skipped.
    """
    tagged = _tag_partitions(df if scan_layout else freeze(df))
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    out = tagged.join(F.broadcast(offsets), _PID, "inner")
    return out.withColumn(name, (F.lit(start) + F.col("__off") + F.col(_LOCAL)).cast("long")).drop(
        _PID, _LOCAL, "__off"
    )


def ordered_index(df: DataFrame, order: Sequence[str | Column], name: str = "row_index", start: int = 0) -> DataFrame:
    """Global row number in ``order`` (which should be a total order)."""
    return index_rows(df.orderBy(*_as_cols(order)), name=name, start=start)


def _segments(tagged: DataFrame, keys: Sequence[str], measures: Sequence[str]):
    aggs = [F.count(F.lit(1)).alias("__n"), F.min(_LOCAL).alias("__first")]
    aggs += [F.sum(m).alias(f"__sum_{m}") for m in measures]
    seg = tagged.groupBy(_PID, *keys).agg(*aggs)
    before = Window.partitionBy(*keys).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    seg = seg.withColumn("__off", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    for m in measures:
        seg = seg.withColumn(f"__off_{m}", F.sum(f"__sum_{m}").over(before))
    return seg


def _join_segments(tagged: DataFrame, seg: DataFrame, keys: Sequence[str]) -> DataFrame:
    renamed = seg.select(*[F.col(c).alias(f"__s_{c}") for c in seg.columns])
    cond = [tagged[_PID] == renamed[f"__s_{_PID}"]] + [tagged[k].eqNullSafe(renamed[f"__s_{k}"]) for k in keys]
    joined = tagged.join(renamed, cond, "inner")
    return joined.drop(*[f"__s_{k}" for k in keys], f"__s_{_PID}")


def _with_global_key(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if keys:
        return df, list(keys)
    return df.withColumn("__all", F.lit(0)), ["__all"]


def segmented_index(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    name: str = "row_index",
    start: int = 1,
) -> DataFrame:
    """``row_number()`` per key in ``order``, skew-safe (NULL keys form one group)."""
    df, keys = _with_global_key(df, keys)
    tagged = _tag_partitions(freeze(df.orderBy(*_as_cols(list(keys)), *_as_cols(order))))
    seg = _segments(tagged, keys, [])
    out = _join_segments(tagged, seg, keys)
    value = F.lit(start) + F.col("__s___off") + F.col(_LOCAL) - F.col("__s___first")
    dropped = [c for c in out.columns if c.startswith("__s_") or c in (_PID, _LOCAL, "__all")]
    return out.withColumn(name, value.cast("long")).drop(*dropped)


def segmented_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    values: Sequence[str],
    suffix: str = "_running",
) -> DataFrame:
    """Running ``sum`` of each of ``values`` per key in ``order`` (current row included), skew-safe.

    With no keys the sums run over the whole frame.  Adds ``<value><suffix>`` columns.
    """
    df, keys = _with_global_key(df, keys)
    tagged = _tag_partitions(freeze(df.orderBy(*_as_cols(list(keys)), *_as_cols(order))))
    local = Window.partitionBy(_PID, *keys).orderBy(_LOCAL).rowsBetween(Window.unboundedPreceding, 0)
    tagged = tagged.withColumns({f"__loc_{v}": F.sum(v).over(local) for v in values})
    seg = _segments(tagged, keys, values)
    out = _join_segments(tagged, seg, keys)
    for v in values:
        zero = F.lit(0).cast(out.schema[v].dataType)
        out = out.withColumn(v + suffix, F.coalesce(F.col(f"__s___off_{v}"), zero) + F.col(f"__loc_{v}"))
    dropped = [c for c in out.columns if c.startswith("__s_") or c.startswith("__loc_") or c in (_PID, _LOCAL, "__all")]
    return out.drop(*dropped)
