"""Queries without a SQL statement: brute force, error bounds and exact round trips."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from meridian.plans import approx, daily, goals, grades, images, ledger, progress
from meridian.sources.tables import read_table
from conftest import duck_views
from compare import assert_same_rows


def test_objective_extract_keeps_one_row_per_identity(spark, odd_dir):
    got = goals.run_objective_extract(spark, odd_dir).toPandas()
    scored = goals.score_goals(read_table(spark, odd_dir, "goals")).withColumnRenamed("status_cap1", "status").toPandas()
    keys = list(goals.OBJECTIVE_KEYS)
    want = scored[keys].drop_duplicates()
    assert len(got) == len(want)
    assert_same_rows(got[keys], want)
    # every output row is one of its group's input rows
    cols = keys + list(goals.OBJECTIVE_DETAIL)
    src = {tuple(map(str, r)) for r in scored[cols].itertuples(index=False)}
    assert all(tuple(map(str, r)) in src for r in got[cols].itertuples(index=False))


def test_board_sheet_matches_statement(spark, odd_dir):
    got = progress.run_board_predefined_kpi_progress(spark, odd_dir).toPandas().drop(columns=["no"])
    sql = progress.KPI_ROWS_SQL + """SELECT * FROM k WHERE directorate = 'Board of Management'
        AND kpi_dependency = 'Predefined KPI'"""
    want = duck_views(odd_dir).execute(sql).df()[list(got.columns)]
    assert_same_rows(got, want)


def test_kpi_numbers_are_unique(spark, small_dir):
    rows = progress.load_progress_rows(spark, small_dir)
    assert rows.count() == rows.select("no").distinct().count()


def test_approximations_within_bounds(spark, small_dir):
    g = read_table(spark, small_dir, "goals")
    est = approx.approx_distinct_updaters(g).toPandas()
    exact = duck_views(small_dir).execute(
        "SELECT directorate, CAST(date_trunc('month', last_updated_at) AS DATE) AS month, count(DISTINCT owner_id) AS n "
        "FROM goals WHERE last_updated_at IS NOT NULL GROUP BY 1, 2"
    ).df()
    est["month"] = pd.to_datetime(est["month"])
    exact["month"] = pd.to_datetime(exact["month"])
    m = est.merge(exact, on=["directorate", "month"], how="outer")
    assert m.owners.notna().all() and m.n.notna().all()
    small = m[m.n < 100]
    assert (small.owners == small.n).all()
    big = m[m.n >= 100]
    assert ((big.owners - big.n).abs() <= 0.1 * big.n).all()
    q = approx.approx_rating_quantiles(read_table(spark, small_dir, "feedback_ratings")).toPandas()
    r = pd.read_parquet(f"{small_dir}/feedback_ratings.parquet").dropna(subset=["rating"])
    for row in q.itertuples():
        vals = np.sort(r[r.question_order == row.question_order].rating.to_numpy())
        n = len(vals)
        assert row.n == n
        for p, v in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(p * n)
            lo, hi = np.searchsorted(vals, v, "left") + 1, np.searchsorted(vals, v, "right")
            assert v in vals and lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_grade_prediction_export_round_trip(spark, small_dir, tmp_out):
    path = os.path.join(tmp_out, "pred")
    preds = grades.run_grade_prediction_export(spark, small_dir, export_path=path).toPandas()
    lines = sorted(r[0] for r in spark.read.text(path).collect())
    assert lines == sorted(f"{a}\t{b}" for a, b in zip(preds.student_id, preds.predicted_g3))
    s = pd.read_parquet(f"{small_dir}/student_records.parquet")
    assert sorted(preds.student_id) == sorted(s[s.g3.isna()].student_id)
    assert (preds.predicted_g3 >= 0).all()
    with pytest.raises(Exception):
        grades.run_grade_prediction_export(spark, small_dir, export_path=path)


def test_grade_test_predictions_export_round_trip(spark, small_dir, tmp_out):
    path = os.path.join(tmp_out, "test_preds")
    preds = grades.run_grade_test_predictions_export(spark, small_dir, sep="|", export_path=path).toPandas()
    back = spark.read.option("header", True).option("sep", "|").option("inferSchema", True).csv(path).toPandas()
    assert list(back.columns) == list(preds.columns) and len(back) == len(preds)
    split = grades.run_student_holdout_split(spark, small_dir).where("split = 'test'").count()
    assert len(preds) == split


def test_image_prep_and_argmax_against_numpy(spark, small_dir):
    e = pd.read_parquet(f"{small_dir}/embeddings.parquet")
    got = images.run_image_tensor_prep(spark, small_dir).toPandas().set_index("vec_id")
    for r in e.itertuples():
        v = np.asarray(r.embedding, dtype=np.float32).astype(float)
        lo, hi = v.min(), v.max()
        px = np.zeros(64) if hi == lo else np.floor(255.0 * (v - lo) / (hi - lo)) / 255.0
        assert np.allclose(got.loc[r.vec_id, "pixels"], px.astype(np.float32))
    lab = images.run_image_argmax_labels(spark, small_dir).toPandas().set_index("vec_id")
    for r in e.itertuples():
        x = np.asarray(r.embedding[:10], dtype=np.float32).astype(float)
        p = np.exp(x - x.max())
        p /= p.sum()
        assert lab.loc[r.vec_id, "predicted"] == int(np.argmax(p))
        assert lab.loc[r.vec_id, "max_probability"] == pytest.approx(p.max())


def test_daily_runs_write_the_report_queries(spark, small_dir, tmp_out):
    out = os.path.join(tmp_out, "org")
    summary = {r["table"]: r for r in daily.daily_org_report_run(spark, small_dir, out_dir=out).collect()}
    assert set(summary) == {"org_roster", "monthly_kpi_progress", "board_kpi_progress", "kpi_update_record",
                            "kpi_update_history", "user_sheet", "coaching_report"}
    direct = progress.run_kpi_update_history(spark, small_dir).toPandas()
    assert_same_rows(spark.read.parquet(summary["kpi_update_history"]["path"]).toPandas(), direct)
    out2 = os.path.join(tmp_out, "goal")
    s2 = {r["table"]: r for r in daily.daily_goal_review_report_run(spark, small_dir, out_dir=out2).collect()}
    assert "review_report" in s2 and s2["objective_report"]["rows"] == goals.run_objective_status_report(spark, small_dir).count()


def test_ledger_rebuild_writes_every_table(spark, small_dir, tmp_out):
    out = os.path.join(tmp_out, "ledger")
    summary = {r["table"]: r for r in ledger.run_ledger_state_rebuild(spark, small_dir, out_dir=out).collect()}
    want = ledger.run_token_supply(spark, small_dir).toPandas()
    assert_same_rows(spark.read.parquet(summary["token_supply"]["path"]).toPandas(), want)
    assert summary["authorized_calls"]["rows"] == read_table(spark, small_dir, "ledger_calls").distinct().count()
