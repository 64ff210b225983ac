"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import decimal
import math

import numpy as np
import pandas as pd


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, f"{round(float(v), 6):.6f}"))
        elif hasattr(v, "isoformat"):
            out.append((2, str(pd.Timestamp(v))))
        else:
            out.append((2, str(v)))
    return tuple(out)


def assert_same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-7, ignore=()) -> None:
    cols = [c for c in spark_pdf.columns if c not in ignore]
    assert sorted(cols) == sorted(c for c in duck_pdf.columns if c not in ignore), (list(spark_pdf.columns), list(duck_pdf.columns))
    a = [tuple(_cell(v) for v in r) for r in spark_pdf[cols].itertuples(index=False)]
    b = [tuple(_cell(v) for v in r) for r in duck_pdf[cols].itertuples(index=False)]
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    a.sort(key=_key)
    b.sort(key=_key)
    for x, y in zip(a, b):
        for c, u, v in zip(cols, x, y):
            assert _close(u, v, rel), f"column {c}: {u!r} != {v!r} in {x} vs {y}"
