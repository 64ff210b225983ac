"""Employee rosters: report and extract of eligible staff, organisation roster with managers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.calendar import parse_as_of
from meridian.operators.relational import eligible_users, exclude_pattern
from meridian.plans import DEFAULT_AS_OF
from meridian.plans.stats import LATEST_GOAL_STATS_SQL, latest_goal_stats
from meridian.sources.sinks import reported
from meridian.sources.tables import read_table

# Substring marking test accounts (case-sensitive).
TEST_ACCOUNT_PATTERN = "Test"


def employee_roster_report(employees: DataFrame) -> DataFrame:
    """Seven-column roster of eligible employees, values copied unchanged."""
    return eligible_users(employees).select(
        "email", "employee_id", "name", "state", F.col("superior_name").alias("manager_name"),
        "directorate", "department",
    )


def employee_directory_extract(employees: DataFrame) -> DataFrame:
    """Sixteen-column extract of eligible employees for HR reconciliation."""
    return eligible_users(employees).select(
        "employee_id", "email", "name", "state", "registered_at", "first_login_at", "performance_role",
        "job_title", "manager_position", F.col("superior_name").alias("manager_name"), "directorate",
        "department", "division", "salary_level", "region", "city",
    )


def org_members(employees: DataFrame) -> DataFrame:
    """Eligible employees whose name does not contain the test marker (NULL names kept)."""
    return exclude_pattern(eligible_users(employees), "name", TEST_ACCOUNT_PATTERN)


def with_skip_level(members: DataFrame) -> DataFrame:
    """Attach the manager's own superior, looked up only among ``members``.

    An ineligible or missing manager therefore yields NULL.  ``employee_id`` is
    the key, so the self-join never multiplies rows.
    """
    managers = members.select(
        F.col("employee_id").alias("__mid"),
        F.col("superior_id").alias("skip_level_id"),
        F.col("superior_name").alias("skip_level_name"),
    )
    return members.join(managers, members["superior_id"] == managers["__mid"], "left").drop("__mid")


def skip_level_managers(employees: DataFrame) -> DataFrame:
    return with_skip_level(org_members(employees)).select(
        "employee_id", "superior_id", "superior_name", "skip_level_id", "skip_level_name"
    )


def org_roster_report(employees: DataFrame, stats: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Organisation roster with superior, skip-level superior and this year's goal statistics.

    ``stats`` is the keyed (period_year, user_id) table of the newest statistics.
    """
    year = parse_as_of(as_of).year
    current = stats.where(F.col("period_year") == year).select(
        F.col("user_id").alias("__uid"),
        F.col("weight").alias("total_weight"),
        F.col("percentage").alias("progress_achievement"),
    )
    roster = with_skip_level(org_members(employees))
    roster = roster.join(current, roster["employee_id"] == current["__uid"], "left")
    return roster.select(
        "employee_id", "external_id", "name", "job_title", "salary_level", "division", "department", "directorate",
        "job_role", F.col("superior_name").alias("superior"), F.col("skip_level_name").alias("supersuperior"),
        "total_weight", "progress_achievement",
    )


@reported("employee-roster-report")
def run_employee_roster_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return employee_roster_report(read_table(spark, base_dir, "employees"))


@reported("employee-directory-extract")
def run_employee_directory_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return employee_directory_extract(read_table(spark, base_dir, "employees"))


def run_skip_level_managers(spark: SparkSession, base_dir: str) -> DataFrame:
    return skip_level_managers(read_table(spark, base_dir, "employees"))


def load_org_roster(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    stats = latest_goal_stats(read_table(spark, base_dir, "goal_stat_payloads"))
    return org_roster_report(read_table(spark, base_dir, "employees"), stats, as_of)


@reported("org-roster-report")
def run_org_roster_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return load_org_roster(spark, base_dir, as_of)


ELIGIBLE_SQL = "performance_role IS NOT NULL AND state IN ('active', 'pending')"

EMPLOYEE_ROSTER_REPORT_SQL = f"""
SELECT email, employee_id, name, state, superior_name AS manager_name, directorate, department
FROM employees WHERE {ELIGIBLE_SQL}
"""

EMPLOYEE_DIRECTORY_EXTRACT_SQL = f"""
SELECT employee_id, email, name, state, registered_at, first_login_at, performance_role, job_title,
       manager_position, superior_name AS manager_name, directorate, department, division, salary_level,
       region, city
FROM employees WHERE {ELIGIBLE_SQL}
"""

ORG_MEMBERS_SQL = f"""
WITH m AS (SELECT * FROM employees WHERE {ELIGIBLE_SQL} AND (name IS NULL OR name NOT LIKE '%Test%'))
"""

SKIP_LEVEL_MANAGERS_SQL = ORG_MEMBERS_SQL + """
SELECT a.employee_id, a.superior_id, a.superior_name, b.superior_id AS skip_level_id,
       b.superior_name AS skip_level_name
FROM m a LEFT JOIN m b ON b.employee_id = a.superior_id
"""

ORG_ROSTER_SQL = ORG_MEMBERS_SQL + """, st AS (""" + LATEST_GOAL_STATS_SQL + """)
, o AS (
SELECT a.employee_id, a.external_id, a.name, a.job_title, a.salary_level, a.division, a.department, a.directorate,
       a.job_role, a.superior_name AS superior, b.superior_name AS supersuperior, st.weight AS total_weight,
       st.percentage AS progress_achievement
FROM m a LEFT JOIN m b ON b.employee_id = a.superior_id
LEFT JOIN st ON st.user_id = a.employee_id AND st.period_year = 2022)
"""

ORG_ROSTER_REPORT_SQL = ORG_ROSTER_SQL + "SELECT * FROM o"
