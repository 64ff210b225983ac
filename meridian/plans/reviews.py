"""Review cycle progress: self and manager review state per eligible employee."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators.relational import eligible_users, recode_values
from meridian.sources.sinks import reported
from meridian.sources.tables import read_table, read_tables

DEFAULT_REVIEW_CYCLE = 103
# Review task states as shown in the report.
STATE_LABELS = {"done": "Done", "in_progress": "Not Done", "incomplete": "Not Done"}


def review_progress_report(employees: DataFrame, assignments: DataFrame, cycle_id: int = DEFAULT_REVIEW_CYCLE) -> DataFrame:
    """Eligible employees with a self review in the cycle, beside each manager review.

    Emails match exactly; duplicate matches multiply rows, as each assignment
    is its own task.  The cycle filter is pushed into the assignments scan.
    """
    users = eligible_users(employees)
    cycle = assignments.where(F.col("cycle_id") == cycle_id)
    self_rows = recode_values(cycle.where(F.col("type") == "self_review"), STATE_LABELS, ["state"]).select(
        F.col("reviewee_email").alias("__self_email"), F.col("state").alias("self_progress")
    )
    mgr_rows = recode_values(
        cycle.where((F.col("type") == "manager_review") & F.col("state").isin("in_progress", "done")),
        STATE_LABELS,
        ["state"],
    ).select(
        F.col("reviewee_email").alias("__mgr_email"),
        F.col("state").alias("manager_progress"),
        "reviewer_name",
        F.col("reviewer_email").alias("__reviewer_email"),
    )
    reviewers = users.select(F.col("email").alias("__rv_email"), F.col("directorate").alias("reviewer_directorate"))
    out = users.join(self_rows, users["email"] == self_rows["__self_email"], "inner")
    out = out.join(mgr_rows, out["email"] == mgr_rows["__mgr_email"], "left")
    out = out.join(reviewers, out["__reviewer_email"] == reviewers["__rv_email"], "left")
    return out.select(
        "employee_id", "email", "name", F.col("directorate").alias("reviewee_directorate"),
        F.col("department").alias("reviewee_department"), "self_progress", "reviewer_name",
        "reviewer_directorate", "manager_progress",
    )


def review_completion_by_directorate(report: DataFrame) -> DataFrame:
    """Per reviewee directorate: employees, and those with a done self / manager review."""
    per_emp = report.groupBy("reviewee_directorate", "employee_id").agg(
        F.max((F.col("self_progress") == "Done").cast("int")).alias("s"),
        F.max((F.col("manager_progress") == "Done").cast("int")).alias("m"),
    )
    return per_emp.groupBy("reviewee_directorate").agg(
        F.count("employee_id").alias("employees"),
        F.count(F.when(F.col("s") == 1, True)).alias("self_done"),
        F.count(F.when(F.col("m") == 1, True)).alias("manager_done"),
    )


@reported("review-progress-report")
def run_review_progress_report(spark: SparkSession, base_dir: str, cycle_id: int = DEFAULT_REVIEW_CYCLE) -> DataFrame:
    return review_progress_report(*read_tables(spark, base_dir, "employees", "review_assignments"), cycle_id)


def run_review_completion_by_directorate(spark: SparkSession, base_dir: str, cycle_id: int = DEFAULT_REVIEW_CYCLE) -> DataFrame:
    tables = read_tables(spark, base_dir, "employees", "review_assignments")
    return review_completion_by_directorate(review_progress_report(*tables, cycle_id))


REVIEW_PROGRESS_REPORT_SQL = """
WITH u AS (SELECT * FROM employees WHERE performance_role IS NOT NULL AND state IN ('active', 'pending')),
a AS (SELECT *, CASE state WHEN 'done' THEN 'Done' WHEN 'in_progress' THEN 'Not Done'
                           WHEN 'incomplete' THEN 'Not Done' ELSE state END AS label
      FROM review_assignments WHERE cycle_id = 103),
s AS (SELECT reviewee_email, label FROM a WHERE type = 'self_review'),
m AS (SELECT reviewee_email, label, reviewer_name, reviewer_email FROM a
      WHERE type = 'manager_review' AND state IN ('in_progress', 'done'))
SELECT u.employee_id, u.email, u.name, u.directorate AS reviewee_directorate,
       u.department AS reviewee_department, s.label AS self_progress, m.reviewer_name,
       r.directorate AS reviewer_directorate, m.label AS manager_progress
FROM u JOIN s ON s.reviewee_email = u.email
LEFT JOIN m ON m.reviewee_email = u.email
LEFT JOIN u r ON r.email = m.reviewer_email
"""

REVIEW_COMPLETION_BY_DIRECTORATE_SQL = """
WITH r AS (""" + REVIEW_PROGRESS_REPORT_SQL + """)
SELECT reviewee_directorate, count(DISTINCT employee_id) AS employees,
       count(DISTINCT CASE WHEN self_progress = 'Done' THEN employee_id END) AS self_done,
       count(DISTINCT CASE WHEN manager_progress = 'Done' THEN employee_id END) AS manager_done
FROM r GROUP BY 1
"""


def reviewer_backlog(assignments: DataFrame, cycle_id: int = DEFAULT_REVIEW_CYCLE) -> DataFrame:
    """Manager reviews per reviewer in a cycle: assigned, done and still open (any other state)."""
    mgr = assignments.where((F.col("cycle_id") == cycle_id) & (F.col("type") == "manager_review"))
    return mgr.groupBy("reviewer_id", "reviewer_name").agg(
        F.count(F.lit(1)).alias("assigned"),
        F.count(F.when(F.col("state") == "done", True)).alias("done"),
        F.count(F.when(~F.col("state").eqNullSafe("done"), True)).alias("open"),
    )


def run_reviewer_backlog(spark: SparkSession, base_dir: str, cycle_id: int = DEFAULT_REVIEW_CYCLE) -> DataFrame:
    return reviewer_backlog(read_table(spark, base_dir, "review_assignments"), cycle_id)


REVIEWER_BACKLOG_SQL = """
SELECT reviewer_id, reviewer_name, count(*) AS assigned,
  count(*) FILTER (WHERE state = 'done') AS done,
  count(*) FILTER (WHERE state IS DISTINCT FROM 'done') AS open
FROM review_assignments WHERE cycle_id = 103 AND type = 'manager_review'
GROUP BY 1, 2
"""
