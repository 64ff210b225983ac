"""Report jobs write their tables: a second run replaces what the first one wrote."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from meridian.plans import activity, coaching, feedback, goals, ledger, posts, progress, reviews, roster, stats
from meridian.sources.sinks import read_version

REPORTS = [
    goals.run_objective_status_report, goals.run_objective_extract, roster.run_employee_roster_report, roster.run_employee_directory_extract,
    roster.run_org_roster_report, activity.run_activity_report, activity.run_activity_mtd_extract, reviews.run_review_progress_report,
    coaching.run_coaching_report, feedback.run_feedback_rating_summary, feedback.run_unrated_feedback_answers, progress.run_monthly_kpi_progress,
    progress.run_board_predefined_kpi_progress, progress.run_kpi_updaters_this_month, progress.run_kpi_update_history, progress.run_mtd_update_flags,
    progress.run_simple_progress_report,
]


@pytest.mark.parametrize("job", REPORTS, ids=[job.__name__ for job in REPORTS])
def test_a_second_run_replaces_the_table(spark, small_dir, odd_dir, tmp_out, job):
    path = f"{tmp_out}/report"
    job(spark, odd_dir, out_path=path)
    job(spark, small_dir, out_path=path)
    stored = spark.read.parquet(path)
    assert stored.count() == job.__wrapped__(spark, small_dir).count()


def test_tables_of_reports_have_a_common_folder_if_one_is_set(spark, small_dir, tmp_out):
    spark.conf.set("spark.meridian.reports.dir", tmp_out)
    try:
        rows = roster.run_employee_roster_report(spark, small_dir).toPandas()
        assert_same_rows(spark.read.parquet(f"{tmp_out}/employee-roster-report").toPandas(), rows)
    finally:
        spark.conf.unset("spark.meridian.reports.dir")


def test_post_jobs_keep_other_months(spark, small_dir, tmp_out):
    table, summary = f"{tmp_out}/posts", f"{tmp_out}/summary"
    for moment in ("2022-05-20 00:00:00", "2022-06-15 00:00:00", "2022-06-15 00:00:00"):
        report = posts.run_monthly_post_report(spark, small_dir, moment, out_path=table)
        counts = posts.run_post_label_summary(spark, small_dir, moment, out_path=summary)
    stored = spark.read.parquet(table)
    assert {r.report_month for r in stored.select("report_month").distinct().collect()} <= {"2022-05", "2022-06"}
    assert stored.where("report_month = '2022-06'").count() == report.count()
    number, rows = read_version(spark, summary)
    assert number == 3 and set(rows.columns) == {"content_label", "Actual No Post in May", "Actual No Post in June"}
    assert {r.content_label: r["Actual No Post in June"] for r in rows.collect()} == {r.content_label: r.posts for r in counts.collect()}


def test_statistics_are_merged_and_unusable_rows_kept_apart(spark, odd_dir, tmp_out):
    first = stats.run_latest_goal_stats(spark, odd_dir, out_path=f"{tmp_out}/stats").toPandas()
    assert_same_rows(stats.run_latest_goal_stats(spark, odd_dir, out_path=f"{tmp_out}/stats").toPandas(), first)
    assert read_version(spark, f"{tmp_out}/stats")[0] == 2
    stats.run_stat_payload_rows(spark, odd_dir, quarantine_path=f"{tmp_out}/payloads")
    assert spark.read.parquet(f"{tmp_out}/payloads").where("reason is not null").count() > 0
    ledger.run_authorize_calls(spark, odd_dir, quarantine_path=f"{tmp_out}/calls")
    assert spark.read.parquet(f"{tmp_out}/calls").where("reason is null").count() == 0


def test_text_that_looks_like_an_array_is_no_array(spark):
    """Made-up payloads: the rows as an array, and the same array as text."""
    payload = '{"query_result": {"data": {"rows": %s}}}'
    rows = [(1, 3, payload % '[{"User ID": 7}, 5]'), (2, 3, payload % '"[{\\"User ID\\": 7}]"'), (3, 3, payload % "[]"), (4, 3, payload % "null")]
    frame = spark.createDataFrame(rows, "payload_id long, job_status int, payload string").selectExpr("*", "2022 as period_year", "timestamp_ntz'2022-01-01' as fetched_at")
    good, bad = stats.stat_payload_rows_with_quarantine(frame)
    assert sorted((r.payload_id, r.user_id or 0) for r in good.collect()) == [(1, 0), (1, 7)]
    assert {r.payload_id: r.reason for r in bad.collect()} == {2: "rows is not an array", 4: "no rows array"}
