"""Goal scoring agrees with a NumPy statement of the same formulas on random goals."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from meridian.plans.daily import goal_review_report_tables
from meridian.plans.goals import objective_extract, score_goals

AS_OF = dt.datetime(2022, 6, 15)
DAY_US = 86_400_000_000


def _days(a: dt.datetime, b: dt.datetime) -> int:
    delta = b - a
    us = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return us // DAY_US


def _div(a, b):
    """IEEE division where x/0 takes the sign of x alone (a zero divisor's sign is ignored)."""
    if b == 0:
        return float("nan") if (math.isnan(a) or a == 0) else math.copysign(float("inf"), a)
    with np.errstate(divide="ignore", invalid="ignore"):
        return float(np.float64(a) / np.float64(b))


def _status(ratio, cap):
    if ratio is None or math.isnan(ratio):
        return "No Measurement Unit Found"
    r = cap if ratio > 1 else ratio
    if r <= 0.5:
        return "At Risk"
    if r <= 0.75:
        return "Left Behind"
    if r <= 1:
        return "On Track"
    return "Exceed Expectation"


def _expected(start, due):
    el, tot = _days(start, AS_OF), _days(start, due)
    step = _div(tot, 24.0)
    with np.errstate(invalid="ignore"):
        e = _div(float(np.ceil(np.floor(np.float64(_div(el, step))) * np.float64(step))), tot)
    if not math.isnan(e) and e > 1:
        e = 1.0
    r = e - 24.0 * math.floor(e / 24.0) if math.isfinite(e) else float("nan")
    if not math.isnan(e) and e < 1 and not math.isnan(r) and r < 0.01:
        e = e - r
    return e * 100.0


def _progress(kind, s, c, t):
    if kind == "less_is_better":
        return None if c is None or t is None else (1.0 + _div(t - c, abs(t))) * 100.0
    return None if s is None or c is None or t is None else _div(100.0 * (c - s), t - s)


values = st.one_of(st.none(), st.sampled_from([0.0, 5.0, -5.0, 100.0]), st.floats(-1e4, 1e4, allow_nan=False))
goal = st.tuples(
    st.sampled_from(["less_is_better", "more_is_better", "stay_in_range", None]),
    values, values, values,
    st.datetimes(dt.datetime(2020, 1, 1), dt.datetime(2023, 1, 1)),
    st.integers(-400, 800),
    st.integers(0, 86_399),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(goal, min_size=30, max_size=60))
def test_scoring_matches_numpy(spark, goals):
    rows = []
    for i, (kind, s, c, t, start, days, secs) in enumerate(goals):
        due = start + dt.timedelta(days=days, seconds=secs)
        rows.append((i, kind, s, c, t, start, due))
    df = spark.createDataFrame(
        rows,
        "goal_id long, calculation_type string, start_value double, current_value double, target double, "
        "start_date timestamp_ntz, due_date timestamp_ntz",
    )
    got = {r["goal_id"]: r for r in score_goals(df, AS_OF).collect()}
    for i, kind, s, c, t, start, due in rows:
        p = _progress(kind, s, c, t)
        x = _expected(start, due)
        ratio = None if p is None else _div(p, x)
        r = got[i]
        if p is None:
            assert r["_progress"] is None, rows[i]
        elif math.isnan(p):
            assert math.isnan(r["_progress"])
        else:
            assert r["_progress"] == p or abs(r["_progress"] - p) <= 1e-9 * max(1.0, abs(p))
        assert (math.isnan(x) and math.isnan(r["_expected"])) or abs(r["_expected"] - x) <= 1e-9 * max(1.0, abs(x))
        assert r["status_cap1"] == _status(ratio, 1.0), (rows[i], ratio)
        assert r["status_cap11"] == _status(ratio, 1.1), (rows[i], ratio)


def _sorts_whole_rows_only_after_the_shuffle(extract) -> bool:
    before, below = extract._jdf.queryExecution().executedPlan().toString().split("Exchange")
    return "Sort" in before and "Sort" not in below


def test_extract_sorts_whole_rows_only_after_the_shuffle(spark, data_root):
    assert _sorts_whole_rows_only_after_the_shuffle(objective_extract(spark.read.parquet(f"{data_root}/sf0.001/goals.parquet")))


def test_daily_extract_sorts_whole_rows_only_after_the_shuffle(spark, data_root):
    tables = goal_review_report_tables(spark, f"{data_root}/sf0.001")
    assert _sorts_whole_rows_only_after_the_shuffle(tables["objective_extract"])
