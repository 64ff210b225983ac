"""Coaching cycle sheet: self answer beside the manager's answer per question."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.goals import submission_status
from meridian.plans import DEFAULT_AS_OF
from meridian.plans.roster import ORG_ROSTER_SQL, load_org_roster
from meridian.sources.sinks import reported
from meridian.sources.tables import read_table

DEFAULT_COACHING_CYCLE = 8


def pair_answers(answers: DataFrame, cycle_id: int = DEFAULT_COACHING_CYCLE) -> DataFrame:
    """Each self answer left-joined to every manager answer of the same reviewee and question."""
    cycle = answers.where(F.col("cycle_id") == cycle_id)
    self_rows = cycle.where(F.col("phase_type") == "self_review").select(
        "reviewee_id", "question_order", "question",
        F.col("answer").alias("employee_answer"), F.col("state").alias("self_state"),
    )
    mgr_rows = cycle.where(F.col("phase_type") == "manager_review").select(
        F.col("reviewee_id").alias("__rid"), F.col("question_order").alias("__qo"),
        F.col("answer").alias("manager_answer"), F.col("state").alias("manager_state"),
    )
    cond = (self_rows["reviewee_id"] == mgr_rows["__rid"]) & (self_rows["question_order"] == mgr_rows["__qo"])
    return self_rows.join(mgr_rows, cond, "left").drop("__rid", "__qo")


def coaching_report(roster: DataFrame, answers: DataFrame, cycle_id: int = DEFAULT_COACHING_CYCLE) -> DataFrame:
    """Paired answers of rostered employees with their org columns and a submission status."""
    pairs = pair_answers(answers, cycle_id)
    out = pairs.join(roster, pairs["reviewee_id"] == roster["employee_id"], "inner")
    return out.select(
        "employee_id", "external_id", "name", "job_title", "salary_level", "division", "department", "directorate",
        "job_role", "question", "employee_answer", "manager_answer", "superior",
        submission_status("self_state", "manager_state").alias("submission_status"),
    )


def coaching_completion_by_directorate(report: DataFrame) -> DataFrame:
    return report.groupBy("directorate", "submission_status").agg(
        F.count(F.lit(1)).alias("answers"), F.countDistinct("employee_id").alias("employees")
    )


def coaching_answer_coverage(employees: DataFrame, answers: DataFrame) -> DataFrame:
    """Share of coaching questions answered by employee, manager and both, per cycle and directorate.

    A question is one (cycle, reviewee, question order) of a rostered employee;
    repeated answers count once, and blank answers are none.
    """
    roster = employees.where(
        F.col("performance_role").isNotNull() & F.col("state").isin("active", "pending") & ~F.col("name").contains("Test")
    ).select(F.col("employee_id").alias("reviewee_id"), "directorate")
    given = F.coalesce(F.col("answer").rlike(r"(?U)\S"), F.lit(False))
    questions = (
        answers.where(F.col("phase_type").isin("self_review", "manager_review"))
        .groupBy("cycle_id", "reviewee_id", "question_order")
        .agg(
            F.max(given & (F.col("phase_type") == "self_review")).cast("double").alias("employee"),
            F.max(given & (F.col("phase_type") == "manager_review")).cast("double").alias("manager"),
        )
    )
    return questions.join(roster, "reviewee_id").groupBy("cycle_id", "directorate").agg(
        F.count(F.lit(1)).alias("questions"), F.avg("employee").alias("employee_share"), F.avg("manager").alias("manager_share"),
        F.avg(F.col("employee") * F.col("manager")).alias("both_share"),
    )


def run_coaching_answer_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return coaching_answer_coverage(read_table(spark, base_dir, "employees"), read_table(spark, base_dir, "coaching_answers"))


@reported("coaching-report")
def run_coaching_report(
    spark: SparkSession, base_dir: str, cycle_id: int = DEFAULT_COACHING_CYCLE, as_of=DEFAULT_AS_OF
) -> DataFrame:
    roster = load_org_roster(spark, base_dir, as_of)
    return coaching_report(roster, read_table(spark, base_dir, "coaching_answers"), cycle_id)


def run_coaching_completion_by_directorate(
    spark: SparkSession, base_dir: str, cycle_id: int = DEFAULT_COACHING_CYCLE, as_of=DEFAULT_AS_OF
) -> DataFrame:
    report = coaching_report(load_org_roster(spark, base_dir, as_of), read_table(spark, base_dir, "coaching_answers"), cycle_id)
    return coaching_completion_by_directorate(report)


COACHING_SQL = ORG_ROSTER_SQL + """, c AS (SELECT * FROM coaching_answers WHERE cycle_id = 8),
cr AS (
SELECT o.employee_id, o.external_id, o.name, o.job_title, o.salary_level, o.division, o.department, o.directorate,
  o.job_role, s.question, s.answer AS employee_answer, mg.answer AS manager_answer, o.superior,
  CASE WHEN s.state = 'in_progress' THEN 'Draft'
       WHEN s.state = 'done' AND (mg.state IS NULL OR mg.state = 'in_progress') THEN 'On Progress'
       WHEN s.state = 'done' AND mg.state = 'done' THEN 'Complete' END AS submission_status
FROM c s
LEFT JOIN c mg ON mg.phase_type = 'manager_review' AND mg.reviewee_id = s.reviewee_id AND mg.question_order = s.question_order
JOIN o ON o.employee_id = s.reviewee_id
WHERE s.phase_type = 'self_review')
"""

COACHING_REPORT_SQL = COACHING_SQL + "SELECT * FROM cr"

COACHING_COMPLETION_BY_DIRECTORATE_SQL = COACHING_SQL + """
SELECT directorate, submission_status, count(*) AS answers, count(DISTINCT employee_id) AS employees
FROM cr GROUP BY 1, 2
"""
