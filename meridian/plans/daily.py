"""Scheduled daily report runs: every sheet of a report family written at one fixed moment.

Shared inputs are computed once per run (the organisation roster, the scored
and numbered KPI rows) and reused by every output; each output is written as
its own report table, replacing the previous run's table at that path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian.context import job_dir
from meridian.operators.numbering import freeze
from meridian.plans import DEFAULT_AS_OF
from meridian.plans.activity import activity_mtd_extract, activity_report
from meridian.plans.coaching import DEFAULT_COACHING_CYCLE, coaching_report
from meridian.plans.feedback import feedback_rating_summary, unrated_feedback_answers
from meridian.plans.goals import objective_extract, objective_status_report
from meridian.plans.progress import (
    board_predefined_kpi_progress,
    kpi_progress_rows,
    kpi_update_history,
    kpi_updaters_this_month,
    monthly_kpi_progress,
    mtd_update_flags,
)
from meridian.plans.reviews import review_progress_report
from meridian.plans.roster import employee_directory_extract, employee_roster_report, org_roster_report
from meridian.plans.stats import latest_goal_stats
from meridian.sources.sinks import report_overwrite
from meridian.sources.tables import read_table


def write_reports(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table to ``<out_dir>/<name>``; returns (table, rows, path) read back from storage."""
    written = []
    for name, df in tables.items():
        path = report_overwrite(df, f"{out_dir.rstrip('/')}/{name}")
        written.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(written, "table string, rows long, path string")


def org_report_tables(
    spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, cycle_id: int = DEFAULT_COACHING_CYCLE
) -> dict[str, DataFrame]:
    stats = latest_goal_stats(read_table(spark, base_dir, "goal_stat_payloads"))
    roster = org_roster_report(read_table(spark, base_dir, "employees"), stats, as_of).persist()
    rows = freeze(kpi_progress_rows(roster, read_table(spark, base_dir, "goals"), as_of))
    monthly = monthly_kpi_progress(rows)
    history = kpi_update_history(monthly)
    return {
        "org_roster": roster,
        "monthly_kpi_progress": monthly,
        "board_kpi_progress": board_predefined_kpi_progress(rows),
        "kpi_update_record": kpi_updaters_this_month(monthly, as_of),
        "kpi_update_history": history,
        "user_sheet": mtd_update_flags(roster, history, as_of),
        "coaching_report": coaching_report(roster, read_table(spark, base_dir, "coaching_answers"), cycle_id),
    }


def daily_org_report_run(
    spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, cycle_id: int = DEFAULT_COACHING_CYCLE,
    out_dir: str | None = None,
) -> DataFrame:
    tables = org_report_tables(spark, base_dir, as_of, cycle_id)
    written = write_reports(spark, tables, out_dir or job_dir(spark, "org-reports"))
    tables["org_roster"].unpersist()
    return written


def goal_review_report_tables(
    spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, review_cycle: int | None = None
) -> dict[str, DataFrame]:
    employees = read_table(spark, base_dir, "employees")
    activity = read_table(spark, base_dir, "activity_counts")
    goals = read_table(spark, base_dir, "goals")
    tables = {
        "roster_report": employee_roster_report(employees),
        "roster_extract": employee_directory_extract(employees),
        "activity_report": activity_report(employees, activity, as_of),
        "activity_extract": activity_mtd_extract(activity, as_of),
        "objective_report": objective_status_report(goals, as_of),
        "objective_extract": objective_extract(goals, as_of),
    }
    if review_cycle is not None:
        tables["review_report"] = review_progress_report(
            employees, read_table(spark, base_dir, "review_assignments"), review_cycle
        )
    return tables


def daily_goal_review_report_run(
    spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, review_cycle: int | None = 103,
    out_dir: str | None = None,
) -> DataFrame:
    tables = goal_review_report_tables(spark, base_dir, as_of, review_cycle)
    return write_reports(spark, tables, out_dir or job_dir(spark, "goal-review-reports"))


def daily_feedback_report_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the feedback rating summary and the unrated answers, each replacing its table."""
    ratings = read_table(spark, base_dir, "feedback_ratings")
    tables = {
        "feedback_summary": feedback_rating_summary(ratings),
        "unrated_answers": unrated_feedback_answers(ratings),
    }
    return write_reports(spark, tables, out_dir or job_dir(spark, "feedback-reports"))
