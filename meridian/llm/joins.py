"""Table access and size-checked joins shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.context import table_path

#: Tables of up to this many rows (of a few numbers each) are sent to every executor.
BROADCAST_ROWS = 500_000


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(table_path(base_dir, name))


def narrow_join(wide: DataFrame, narrow: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join wide rows (texts) with a materialised table of narrow rows.

    The narrow table is counted first.  Up to ``BROADCAST_ROWS`` rows it is
    broadcast, so that the texts stay where they are; beyond that both sides
    are shuffled, and adaptive execution splits hot keys.
    """
    few = narrow.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return wide.join(F.broadcast(narrow) if few else narrow.hint("merge"), on, how)
