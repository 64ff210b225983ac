"""Hand-derived goal scoring cases at 2021-07-01 and calendar helpers."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from meridian.functions.calendar import reporting_month, week_of_month, whole_days
from meridian.functions.goals import submission_status
from meridian.plans.goals import score_goals

AS_OF = "2021-07-01 00:00:00"
NAN = float("nan")
INF = float("inf")

# case, type, start, current, target, start date, due date, progress, expected, cap1 status, cap1.1 status
GOALS = [
    ("g1", "other", 0, 20, 100, "2021-01-01", "2021-12-31", 20, 45.8791, "At Risk", "At Risk"),
    ("g2", "other", 0, 30, 100, "2021-01-01", "2021-12-31", 30, 45.8791, "Left Behind", "Left Behind"),
    ("g3", "other", 0, 40, 100, "2021-01-01", "2021-12-31", 40, 45.8791, "On Track", "On Track"),
    ("g4", "other", 0, 60, 100, "2021-01-01", "2021-12-31", 60, 45.8791, "On Track", "Exceed Expectation"),
    ("g5", "less_is_better", 0, 15, 10, "2021-01-01", "2021-12-31", 50, 45.8791, "On Track", "Exceed Expectation"),
    ("g6", "other", 5, 5, 5, "2021-01-01", "2021-12-31", NAN, 45.8791, "No Measurement Unit Found", "No Measurement Unit Found"),
    ("g7", "other", 5, 6, 5, "2021-01-01", "2021-12-31", INF, 45.8791, "On Track", "Exceed Expectation"),
    ("g8", "other", 5, 4, 5, "2021-01-01", "2021-12-31", -INF, 45.8791, "At Risk", "At Risk"),
    ("g9", "other", 0, 10, 100, "2021-06-25", "2021-12-31", 10, 0, "On Track", "Exceed Expectation"),
    ("g10", "other", 0, 0, 100, "2021-06-25", "2021-12-31", 0, 0, "No Measurement Unit Found", "No Measurement Unit Found"),
    ("g11", "other", 0, 10, 100, "2021-06-01", "2021-06-01", 10, NAN, "No Measurement Unit Found", "No Measurement Unit Found"),
    ("g12", "other", 0, 10, 100, "2021-08-01", "2021-12-31", 10, -20.3947, "At Risk", "At Risk"),
    ("g13", "other", 0, 75, 100, "2021-01-01", "2021-03-31", 75, 100, "Left Behind", "Left Behind"),
]


def _same(a, b, tol=1e-4):
    if isinstance(b, float) and math.isnan(b):
        return a is not None and math.isnan(a)
    if isinstance(b, float) and math.isinf(b):
        return a == b
    return a is not None and abs(a - b) <= tol


def test_goal_cases(spark):
    rows = [
        (i, c, t, float(s), float(cu), float(tg), dt.datetime.fromisoformat(sd), dt.datetime.fromisoformat(dd))
        for i, (c, t, s, cu, tg, sd, dd, *_rest) in enumerate(GOALS)
    ]
    df = spark.createDataFrame(
        rows,
        "goal_id long, case string, calculation_type string, start_value double, current_value double, target double, "
        "start_date timestamp_ntz, due_date timestamp_ntz",
    )
    got = {r["case"]: r for r in score_goals(df, AS_OF).collect()}
    for case, *_, progress, expected, cap1, cap11 in GOALS:
        r = got[case]
        assert _same(r["_progress"], float(progress)), case
        assert _same(r["_expected"], float(expected)), case
        assert r["status_cap1"] == cap1, case
        assert r["status_cap11"] == cap11, case


def test_null_inputs_score_as_unmeasured(spark):
    df = spark.createDataFrame(
        [(1, None, 0.0, None, 100.0, dt.datetime(2021, 1, 1), dt.datetime(2021, 12, 31))],
        "goal_id long, calculation_type string, start_value double, current_value double, target double, "
        "start_date timestamp_ntz, due_date timestamp_ntz",
    )
    r = score_goals(df, AS_OF).first()
    assert r["_progress"] is None
    assert r["status_cap1"] == "No Measurement Unit Found"


def test_whole_days_floor_toward_minus_infinity(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2021, 1, 1, 23), dt.datetime(2021, 1, 2, 1))], "a timestamp_ntz, b timestamp_ntz"
    )
    r = df.select(whole_days("a", "b").alias("f"), whole_days("b", "a").alias("r")).first()
    assert (r["f"], r["r"]) == (0, -1)


def test_week_of_month(spark):
    days = ["2021-08-01", "2021-08-02", "2021-08-30", "2021-02-28"]
    df = spark.createDataFrame([(dt.date.fromisoformat(d),) for d in days], "d date")
    assert [r[0] for r in df.select(week_of_month("d")).collect()] == [1, 2, 6, 4]


@pytest.mark.parametrize("run_on,first,last", [
    ("2021-09-01", dt.date(2021, 8, 1), dt.date(2021, 8, 31)),
    ("2021-09-02", dt.date(2021, 9, 1), dt.date(2021, 9, 2)),
])
def test_reporting_month(run_on, first, last):
    assert reporting_month(dt.datetime.fromisoformat(run_on)) == (first, last)


def test_submission_status(spark):
    pairs = [("in_progress", "done"), ("done", None), ("done", "done"), ("done", "incomplete")]
    df = spark.createDataFrame(pairs, "s string, m string")
    got = [r[0] for r in df.select(submission_status("s", "m")).collect()]
    assert got == ["Draft", "On Progress", "Complete", None]


def test_whole_days_ignore_the_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2021, 3, 13, 23, 30, 0, 250000), dt.datetime(2021, 3, 14, 23, 30))],
            "a timestamp_ntz, b timestamp_ntz",
        )
        assert df.select(whole_days("a", "b")).first()[0] == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_period_bounds():
    from meridian.functions.calendar import period_bounds

    run = dt.datetime(2021, 9, 1, 22)
    assert period_bounds(run, "month_to_date") == (dt.datetime(2021, 9, 1), dt.datetime(2021, 9, 2))
    assert period_bounds(run, "reporting_month") == (dt.datetime(2021, 8, 1), dt.datetime(2021, 9, 1))
    assert period_bounds(run, "calendar_year") == (dt.datetime(2021, 1, 1), dt.datetime(2022, 1, 1))
    assert period_bounds(run, "fixed", dt.datetime(2021, 3, 5)) == (dt.datetime(2021, 3, 5), dt.datetime(2021, 9, 2))


def test_update_flag_by_month_name_or_year(spark):
    from meridian.functions.goals import update_flag

    df = spark.createDataFrame([(dt.datetime(2021, 6, 3),), (dt.datetime(2020, 6, 3),), (None,)], "ts timestamp_ntz")
    assert [r[0] for r in df.select(update_flag("ts", "June")).collect()] == ["Updated", "Updated", "Active"]
    assert [r[0] for r in df.select(update_flag("ts", "June", match_year=2021)).collect()] == ["Updated", "Active", "Active"]


def test_value_counts_and_alignment(spark):
    from meridian.operators.relational import align_columns, value_counts

    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, None)], "id long, v string")
    assert {r["v"]: r["rows"] for r in value_counts(df, "v").collect()} == {"a": 2}
    other = spark.createDataFrame([(3, 30.0), (1, 10.0)], "id long, x double")
    got = {r["id"]: r["x"] for r in align_columns(df, other, "id").collect()}
    assert got == {1: 10.0, 2: None, 3: 30.0}
