"""Unwrap stored query-result JSON payloads into typed rows.

A payload looks like ``{"query_result": {"data": {"rows": [{...}, ...]}}}``.
Values may arrive as JSON numbers or as strings holding numbers.  Parsing is
done with ``from_json`` against declared schemas (no inference); every leaf is
read as text first and converted with strict numeric patterns, so a bad cell
becomes NULL instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared envelope: only the path to the rows array is needed; its elements are kept as raw JSON text.
ENVELOPE = "query_result struct<data: struct<rows: array<string>>>"
# The same path, whatever lies there.
ANY_ROWS = "query_result struct<data: struct<rows: string>>"
ROW_OBJECT = T.MapType(T.StringType(), T.StringType())

# A decimal number as text (a JSON number, or a string holding one): optional sign,
# digits with an optional fraction, optional exponent; surrounding blanks allowed.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def numeric_text_to_double(text: Column) -> Column:
    """Decimal text to double; NaN / Infinity words, booleans and other text give NULL."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def numeric_text_to_long(text: Column) -> Column:
    """Decimal text with an integral value (``12``, ``12.0``, ``1.2e1``) to long, else NULL."""
    t = F.trim(text)
    d = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("decimal(38,9)"))
    return F.when(d == F.floor(d), d.try_cast("long"))


def unwrap_rows(
    payloads: DataFrame,
    payload_col: str,
    keep: list[str],
    fields: Mapping[str, tuple[str, str]],
    ok: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Explode ``query_result.data.rows`` into one row per element.

    ``fields`` maps an output column to ``(json key, "long" | "double")``.
    Returns ``(rows, quarantine)``: usable payloads give their elements (with a
    0-based ``element_index``); the others are returned once each with a
    ``reason``.
    """
    at_path = lambda schema: F.from_json(F.col(payload_col), schema).getField("query_result").getField("data").getField("rows")
    staged = payloads.withColumn("__rows", at_path(ENVELOPE))
    healthy = F.col("__rows").isNotNull()
    if ok is not None:
        healthy = healthy & F.coalesce(ok, F.lit(False))
    failed = F.lit(None).cast("string") if ok is None else F.when(~F.coalesce(ok, F.lit(False)), F.lit("failed fetch"))
    reason = F.coalesce(
        failed,
        F.when(F.col(payload_col).isNull(), F.lit("missing payload")),
        F.when(at_path(ANY_ROWS).isNull(), F.lit("no rows array")),
        F.when(F.col("__rows").isNull(), F.lit("rows is not an array")),
    )
    quarantine = staged.where(~healthy).select(*keep, payload_col, reason.alias("reason"))
    exploded = staged.where(healthy).select(*keep, F.posexplode("__rows").alias("element_index", "__elem"))
    obj = F.from_json(F.col("__elem"), ROW_OBJECT)
    out_cols = []
    for name, (key, kind) in fields.items():
        text = obj.getItem(key)
        out_cols.append((numeric_text_to_long(text) if kind == "long" else numeric_text_to_double(text)).alias(name))
    rows = exploded.select(*keep, F.col("element_index").cast("long"), *out_cols)
    return rows, quarantine
