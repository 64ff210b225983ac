"""Projection, filter, join, dedup and set operators used by the report pipelines.

Each is a thin, declarative composition of DataFrame operations so Catalyst
can push filters into scans, prune columns and choose join strategies (with
AQE re-planning skewed or small sides at run time).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.operators.numbering import ordered_index

# Account states that take part in performance management.
ELIGIBLE_STATES = ("active", "pending")


def eligible_users(users: DataFrame, role: str = "performance_role", state: str = "state") -> DataFrame:
    """Users in performance management: role set and state exactly active or pending."""
    return users.where(F.col(role).isNotNull() & F.col(state).isin(*ELIGIBLE_STATES))


def exclude_pattern(df: DataFrame, col: str, pattern: str, keep_null: bool = True) -> DataFrame:
    """Drop rows whose ``col`` matches the case-sensitive regex ``pattern``; NULL rows are kept by default."""
    hit = F.col(col).rlike(pattern)
    return df.where(F.col(col).isNull() | ~hit) if keep_null else df.where(~hit)


def split_by_null(df: DataFrame, col: str) -> tuple[DataFrame, DataFrame]:
    """(rows where ``col`` is NULL, rows where it is set)."""
    return df.where(F.col(col).isNull()), df.where(F.col(col).isNotNull())


def board_split(
    df: DataFrame,
    directorate: str = "directorate",
    dependency: str = "kpi_dependency",
    board: str = "Board of Management",
    predefined: str = "Predefined KPI",
) -> tuple[DataFrame, DataFrame]:
    """(rows outside the board, NULL directorate kept; board rows with a predefined KPI).

    Board rows with any other dependency go to neither output.
    """
    outside = df.where(~F.col(directorate).eqNullSafe(board))
    inside = df.where((F.col(directorate) == board) & (F.col(dependency) == predefined))
    return outside, inside


def recode_values(df: DataFrame, mapping: Mapping, cols: Sequence[str]) -> DataFrame:
    """Exact-value recode; unmapped values (NULL included) pass through unchanged."""
    out = df
    for c in cols:
        expr = None
        for src, dst in mapping.items():
            expr = (F.when(F.col(c) == src, F.lit(dst)) if expr is None else expr.when(F.col(c) == src, F.lit(dst)))
        out = out.withColumn(c, expr.otherwise(F.col(c)) if expr is not None else F.col(c))
    return out


def seeded_hash(seed: int | str, id_col: str) -> Column:
    """md5 hex of ``'<seed>:<id>'``: a portable, partition-independent shuffle key."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def row_slice(df: DataFrame, order: Sequence[str], start: int, stop: int) -> DataFrame:
    """Rows at 0-based positions ``start .. stop-1`` in ``order``, with ``position``.

    Rows are numbered where the sort leaves them, so a late page costs the same as an early one.
    """
    return ordered_index(df, order, name="position", start=0).where(F.col("position").between(start, stop - 1))


def align_columns(left: DataFrame, right: DataFrame, row_id: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Attach ``right``'s columns to ``left`` by an explicit row identity (never by position)."""
    cols = [c for c in (columns or right.columns) if c != row_id]
    return left.join(right.select(row_id, *cols), row_id, "left")


def value_counts(df: DataFrame, col: str, name: str = "rows") -> DataFrame:
    """Rows per non-null value of ``col``."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))


def rating_pivot(df: DataFrame, keys: Sequence[str], order: str, value: str, orders: Sequence[int]) -> DataFrame:
    """Mean ``value`` per ``keys`` with one column per listed ``order`` value (named ``q<order>``)."""
    wide = df.where(F.col(order).isin(*orders)).groupBy(*keys).pivot(order, list(orders)).agg(F.avg(value))
    return wide.select(*keys, *[F.col(str(o)).cast("double").alias(f"q{o}") for o in orders])


