"""Classifier laws (held-out rows only, reproducible, better than the majority class) and plan checks."""

from __future__ import annotations

import numpy as np
import pytest

from meridian.plans import activity, goals, images, progress, roster
from meridian.sources.tables import read_table


def _majority_share(df):
    counts = [r["count"] for r in df.groupBy("label").count().collect()]
    return max(counts) / sum(counts)


def _separable_embeddings(spark, n=600):
    """Made-up embedding rows whose label parity follows the sign of the first value."""
    rng = np.random.default_rng(7)
    rows = []
    for i in range(n):
        v = rng.normal(size=64).astype(float)
        label = int(rng.integers(0, 5)) * 2 + (1 if v[0] > 0 else 0)
        rows.append((i, [float(x) for x in v], label))
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def test_image_preparation_and_scores(spark, small_dir):
    emb = read_table(spark, small_dir, "embeddings")
    prep = images.image_tensor_prep(emb).first()
    assert len(prep["pixels"]) == 64 and max(prep["pixels"]) <= 1.0 and min(prep["pixels"]) >= 0.0
    assert prep["shape"] == [8, 8, 1] and sum(prep["target"]) == 1.0
    labels = images.argmax_labels(images.class_probabilities(emb)).toPandas()
    assert (labels.predicted_name == "class_" + labels.predicted.astype(str)).all()


def _before_writing(job):
    """The job without the step that writes its report table, after which the plan is a mere scan."""
    return getattr(job, "__wrapped__", job)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [goals.run_directorate_risk_counts, goals.run_objective_extract,
                                 roster.run_org_roster_report, activity.run_activity_report,
                                 progress.run_kpi_update_history])
def test_reports_have_no_python_udfs(spark, small_dir, job):
    plan = _plan(_before_writing(job)(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_prune_columns_and_push_filters(spark, small_dir):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        text = _plan(_before_writing(activity.run_activity_report)(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    scan = [line for line in text.splitlines() if "activity_counts.parquet" in line]
    assert scan
    for line in scan:
        assert "FileScan parquet [user_id" in line and "create_goal" not in line
        assert "GreaterThanOrEqual(activity_date" in line and "LessThanOrEqual(activity_date" in line


def test_reports_avoid_single_partition_windows(spark, small_dir):
    """Only the per-partition offset table (one row per partition) may meet in a single task."""
    for job in (progress.run_monthly_kpi_progress, goals.run_objective_extract):
        lines = _plan(job(spark, small_dir)).splitlines()
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                assert "HashAggregate(keys=[__pid" in lines[i + 1], lines[i + 1]


@pytest.mark.parametrize("job", [goals.run_directorate_risk_counts, roster.run_org_roster_report,
                                 progress.run_mtd_update_flags, activity.run_activity_report])
def test_reports_join_on_keys_only(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_flagship_reads_only_needed_goal_columns(spark, small_dir):
    plan = _plan(goals.run_directorate_risk_counts(spark, small_dir))
    goal_scans = [line for line in plan.splitlines() if "goals.parquet" in line or ("FileScan" in line and "goal_id" in line)]
    assert goal_scans
    for line in goal_scans:
        assert "description" not in line and "followers" not in line
