"""Each SQL-expressible report against its DuckDB statement, on the small and the odd tables."""

from __future__ import annotations

import pytest

from meridian.plans import activity, adhoc, coaching, feedback, goals, grades, images, income, ledger, posts, progress
from meridian.plans import identity, reviews, roster, scorecard, stats
from meridian.streaming import keyed as streams
from conftest import duck_views
from compare import assert_same_rows

CASES = [
    (goals.run_goal_status_scoring, goals.GOAL_STATUS_SCORING_SQL),
    (goals.run_objective_status_report, goals.OBJECTIVE_STATUS_REPORT_SQL),
    (goals.run_directorate_risk_counts, goals.DIRECTORATE_RISK_COUNTS_SQL),
    (goals.run_goal_owner_load, goals.GOAL_OWNER_LOAD_SQL),
    (roster.run_employee_roster_report, roster.EMPLOYEE_ROSTER_REPORT_SQL),
    (roster.run_employee_directory_extract, roster.EMPLOYEE_DIRECTORY_EXTRACT_SQL),
    (roster.run_skip_level_managers, roster.SKIP_LEVEL_MANAGERS_SQL),
    (roster.run_org_roster_report, roster.ORG_ROSTER_REPORT_SQL),
    (stats.run_stat_payload_rows, stats.STAT_PAYLOAD_ROWS_SQL),
    (stats.run_latest_goal_stats, stats.LATEST_GOAL_STATS_SQL),
    (activity.run_activity_report, activity.ACTIVITY_REPORT_SQL),
    (activity.run_activity_mtd_extract, activity.ACTIVITY_MTD_EXTRACT_SQL),
    (reviews.run_review_progress_report, reviews.REVIEW_PROGRESS_REPORT_SQL),
    (reviews.run_review_completion_by_directorate, reviews.REVIEW_COMPLETION_BY_DIRECTORATE_SQL),
    (coaching.run_coaching_report, coaching.COACHING_REPORT_SQL),
    (coaching.run_coaching_completion_by_directorate, coaching.COACHING_COMPLETION_BY_DIRECTORATE_SQL),
    (feedback.run_feedback_rating_summary, feedback.FEEDBACK_RATING_SUMMARY_SQL),
    (feedback.run_unrated_feedback_answers, feedback.UNRATED_FEEDBACK_ANSWERS_SQL),
    (progress.run_kpi_updaters_this_month, progress.KPI_UPDATERS_THIS_MONTH_SQL),
    (progress.run_kpi_update_history, progress.KPI_UPDATE_HISTORY_SQL),
    (progress.run_mtd_update_flags, progress.MTD_UPDATE_FLAGS_SQL),
    (posts.run_monthly_post_report, posts.MONTHLY_POST_REPORT_SQL),
    (posts.run_post_label_summary, posts.POST_LABEL_SUMMARY_SQL),
    (grades.run_student_holdout_split, grades.STUDENT_HOLDOUT_SPLIT_SQL),
    (grades.run_student_kfold_assignment, grades.STUDENT_KFOLD_ASSIGNMENT_SQL),
    (income.run_census_income_rows, income.CENSUS_INCOME_ROWS_SQL),
    (income.run_census_column_stats, income.CENSUS_COLUMN_STATS_SQL),
    (ledger.run_authorize_calls, ledger.AUTHORIZE_CALLS_SQL),
    (ledger.run_proposal_register, ledger.PROPOSAL_REGISTER_SQL),
    (ledger.run_proposal_tally, ledger.PROPOSAL_TALLY_SQL),
    (ledger.run_approved_issuance, ledger.APPROVED_ISSUANCE_SQL),
    (ledger.run_token_balances, ledger.TOKEN_BALANCES_SQL),
    (ledger.run_token_supply, ledger.TOKEN_SUPPLY_SQL),
    (ledger.run_ledger_overdrafts, ledger.LEDGER_OVERDRAFTS_SQL),
    (images.run_binary_feature_matrix, images.BINARY_FEATURE_MATRIX_SQL),
    (images.run_image_log_loss, images.IMAGE_LOG_LOSS_SQL),
    (images.run_image_row_slice, images.IMAGE_ROW_SLICE_SQL),
    (adhoc.run_parameterized_report_query, adhoc.PARAMETERIZED_REPORT_QUERY_SQL),
    (streams.run_post_engagement_stream, streams.POST_ENGAGEMENT_SQL),
    (streams.run_activity_daily_stream, streams.ACTIVITY_DAILY_SQL),
    (reviews.run_reviewer_backlog, reviews.REVIEWER_BACKLOG_SQL),
    (goals.run_directorate_progress_trend, goals.DIRECTORATE_PROGRESS_TREND_SQL),
    (goals.run_goal_risk_forecast, goals.GOAL_RISK_FORECAST_SQL),
    (stats.run_goal_stats_history, stats.GOAL_STATS_HISTORY_SQL),
    (ledger.run_shareholder_register, ledger.SHAREHOLDER_REGISTER_SQL),
    (posts.run_post_archive_rebuild, posts.POST_ARCHIVE_SQL),
    (identity.run_employee_identity_match, identity.EMPLOYEE_IDENTITY_MATCH_SQL),
    (scorecard.run_employee_scorecard, scorecard.EMPLOYEE_SCORECARD_SQL),
    (ledger.run_token_holder_concentration, ledger.TOKEN_HOLDER_CONCENTRATION_SQL),
]


@pytest.mark.parametrize("dataset", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, request, dataset, job, sql):
    base = request.getfixturevalue(dataset)
    got = job(spark, base).toPandas()
    want = duck_views(base).execute(sql).df()
    assert_same_rows(got, want)


@pytest.mark.parametrize("job,sql,ignore", [
    (progress.run_monthly_kpi_progress, progress.KPI_ROWS_SQL + "SELECT * FROM mk", ("no",)),
    (progress.run_simple_progress_report, progress.SIMPLE_PROGRESS_REPORT_SQL, ("no",)),
])
def test_open_columns_ignored(spark, odd_dir, job, sql, ignore):
    got = job(spark, odd_dir).toPandas()
    want = duck_views(odd_dir).execute(sql).df()
    cols = [c for c in got.columns if c not in ignore]
    assert_same_rows(got[cols], want[cols])
