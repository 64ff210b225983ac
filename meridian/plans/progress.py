"""Monthly KPI progress sheets, the board's predefined KPIs and update records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.calendar import month_name, month_name_of, parse_as_of, ts_literal, whole_days
from meridian.functions.goals import capped_ratio, goal_progress_simple, goal_status, update_flag, with_expected_completion
from meridian.functions.numeric import finite_or_null, ieee_div
from meridian.operators.numbering import index_rows
from meridian.operators.relational import board_split
from meridian.plans import DEFAULT_AS_OF
from meridian.plans.goals import GOAL_SCORING_SQL, score_goals
from meridian.plans.roster import ORG_ROSTER_SQL, load_org_roster
from meridian.sources.sinks import reported
from meridian.sources.tables import read_table

PROGRESS_COLUMNS = (
    "no", "external_id", "name", "job_title", "salary_level", "department", "division", "directorate", "job_role",
    "kpi_category", "progress_month", "kpi_name", "kpi_dependency", "weight", "percentage", "kpi_status",
    "superior", "supersuperior", "update_flag", "last_updated_at",
)


def kpi_progress_rows(roster: DataFrame, goals: DataFrame, as_of=DEFAULT_AS_OF, numbered: bool = True) -> DataFrame:
    """Every roster row paired with each of its goals rows, scored, numbered, goal-less names dropped.

    Goal rows are numbered from 0 on their narrow scored projection, before
    the join and before goals without a name are dropped, so numbers may have
    gaps; the numbering uses per-partition offsets, not a single-task window.
    """
    moment = parse_as_of(as_of)
    scored = score_goals(goals, moment).where(F.col("owner_id").isNotNull()).select(
        F.col("owner_id").alias("__owner"),
        F.col("goal_type").alias("kpi_category"),
        F.col("goal_name").alias("kpi_name"),
        "kpi_dependency", "weight", "last_updated_at",
        F.col("_progress").alias("percentage"),
        F.col("status_cap11").alias("kpi_status"),
    )
    if numbered:
        scored = index_rows(scored, name="no", start=0, scan_layout=True)
    paired = roster.join(scored, roster["employee_id"] == scored["__owner"], "inner").drop("__owner")
    kept = paired.where(F.col("kpi_name").isNotNull())
    return kept.withColumns(
        {
            "percentage": finite_or_null("percentage"),
            "progress_month": month_name("last_updated_at"),
            "update_flag": update_flag("last_updated_at", month_name_of(moment)),
        }
    )


def monthly_kpi_progress(rows: DataFrame) -> DataFrame:
    outside, _ = board_split(rows)
    return outside.select(*PROGRESS_COLUMNS)


def board_predefined_kpi_progress(rows: DataFrame) -> DataFrame:
    _, board = board_split(rows)
    return board.select(*PROGRESS_COLUMNS)


def kpi_updaters_this_month(progress: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct (directorate, name) who updated a KPI in ``as_of``'s month name (year ignored)."""
    this_month = month_name_of(parse_as_of(as_of))
    return (
        progress.where(F.col("last_updated_at").isNotNull() & (F.col("progress_month") == this_month))
        .select("directorate", "name")
        .distinct()
    )


def kpi_update_history(progress: DataFrame) -> DataFrame:
    """Distinct (directorate, name, month name) of every KPI update."""
    return progress.where(F.col("last_updated_at").isNotNull()).select("directorate", "name", "progress_month").distinct()


def mtd_update_flags(roster: DataFrame, history: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """1 when a roster row's display name updated a KPI this month, else 0.

    Matching is on the name, so namesakes share (and can multiply) rows.
    """
    this_month = month_name_of(parse_as_of(as_of))
    updates = history.where(F.col("progress_month") == this_month).select(
        F.col("name").alias("__uname"), "progress_month"
    )
    out = roster.join(updates, roster["name"] == updates["__uname"], "left")
    flag = F.when(F.col("progress_month") == this_month, F.lit(1)).otherwise(F.lit(0))
    return out.select(
        "employee_id", "external_id", "name", "job_title", "salary_level", "division", "department", "directorate",
        "job_role", "superior", "supersuperior", "total_weight", "progress_achievement", "progress_month",
        flag.alias("mtd_update"),
    )


def simple_progress_report(roster: DataFrame, goals: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every roster row's named goals, scored by the plain fraction ``(current - start) / target``.

    The fraction is never below 0 and null where it is not finite.  The status compares it with the share of
    the goal's time that has passed, as in the monthly sheet; the board is included.
    """
    moment = parse_as_of(as_of)
    days = {"elapsed": whole_days("start_date", ts_literal(moment)), "total": whole_days("start_date", "due_date")}
    scored = with_expected_completion(index_rows(goals, name="no", start=0, scan_layout=True).withColumns(days), "elapsed", "total", "expected", scale=1.0)
    fraction = goal_progress_simple("start_value", "current_value", "target")
    named = scored.where("goal_name is not null").select(
        "no", "owner_id", F.col("goal_name").alias("kpi_name"), month_name("last_updated_at").alias("progress_month"), "weight",
        finite_or_null(fraction).alias("percentage"), goal_status(capped_ratio(ieee_div(fraction, "expected"), 1.1)).alias("goal_status"),
        update_flag("last_updated_at", month_name_of(moment)).alias("status_progress"), "last_updated_at",
    )
    people = roster.select("employee_id", F.col("name").alias("employee_name"), "job_title", F.col("superior").alias("manager_name"))
    return people.join(named, people["employee_id"] == named["owner_id"]).select(
        "no", "employee_name", "job_title", "kpi_name", "progress_month", "weight", "percentage", "goal_status", "manager_name", "status_progress", "last_updated_at"
    )


def load_progress_rows(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, numbered: bool = True) -> DataFrame:
    roster = load_org_roster(spark, base_dir, as_of)
    return kpi_progress_rows(roster, read_table(spark, base_dir, "goals"), as_of, numbered)


def _unnumbered_monthly(spark: SparkSession, base_dir: str, as_of) -> DataFrame:
    outside, _ = board_split(load_progress_rows(spark, base_dir, as_of, numbered=False))
    return outside


@reported("monthly-kpi-progress")
def run_monthly_kpi_progress(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return monthly_kpi_progress(load_progress_rows(spark, base_dir, as_of))


@reported("board-predefined-kpi-progress")
def run_board_predefined_kpi_progress(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return board_predefined_kpi_progress(load_progress_rows(spark, base_dir, as_of))


@reported("kpi-updaters-this-month")
def run_kpi_updaters_this_month(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return kpi_updaters_this_month(_unnumbered_monthly(spark, base_dir, as_of), as_of)


@reported("kpi-update-history")
def run_kpi_update_history(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return kpi_update_history(_unnumbered_monthly(spark, base_dir, as_of))


@reported("mtd-update-flags")
def run_mtd_update_flags(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    roster = load_org_roster(spark, base_dir, as_of)
    rows = kpi_progress_rows(roster, read_table(spark, base_dir, "goals"), as_of, numbered=False)
    outside, _ = board_split(rows)
    return mtd_update_flags(roster, kpi_update_history(outside), as_of)


@reported("simple-progress-report")
def run_simple_progress_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return simple_progress_report(load_org_roster(spark, base_dir, as_of), read_table(spark, base_dir, "goals"), as_of)


# DuckDB statement of the KPI rows at the default moment, without the open row number.
KPI_ROWS_SQL = ORG_ROSTER_SQL + ", " + GOAL_SCORING_SQL.strip().removeprefix("WITH ") + """, k AS (
SELECT o.*, sc.goal_type AS kpi_category, sc.goal_name AS kpi_name, sc.kpi_dependency, sc.weight, sc.last_updated_at,
  CASE WHEN isfinite(sc.p) THEN sc.p END AS percentage, sc.status_cap11 AS kpi_status,
  strftime(sc.last_updated_at, '%B') AS progress_month,
  CASE WHEN strftime(sc.last_updated_at, '%B') = 'June' THEN 'Updated' ELSE 'Active' END AS update_flag
FROM o JOIN s sc ON sc.owner_id = o.employee_id WHERE sc.goal_name IS NOT NULL),
mk AS (SELECT * FROM k WHERE directorate IS DISTINCT FROM 'Board of Management'),
hist AS (SELECT DISTINCT directorate, name, progress_month FROM mk WHERE last_updated_at IS NOT NULL)
"""

KPI_UPDATERS_THIS_MONTH_SQL = KPI_ROWS_SQL + """
SELECT DISTINCT directorate, name FROM mk WHERE last_updated_at IS NOT NULL AND progress_month = 'June'
"""

KPI_UPDATE_HISTORY_SQL = KPI_ROWS_SQL + "SELECT * FROM hist"

MTD_UPDATE_FLAGS_SQL = KPI_ROWS_SQL + """
SELECT o.employee_id, o.external_id, o.name, o.job_title, o.salary_level, o.division, o.department, o.directorate,
  o.job_role, o.superior, o.supersuperior, o.total_weight, o.progress_achievement, h.progress_month,
  CASE WHEN h.progress_month = 'June' THEN 1 ELSE 0 END AS mtd_update
FROM o LEFT JOIN (SELECT name, progress_month FROM hist WHERE progress_month = 'June') h ON h.name = o.name
"""

SIMPLE_PROGRESS_REPORT_SQL = KPI_ROWS_SQL + """, q AS (
SELECT o.name AS employee_name, o.job_title, o.superior AS manager_name, s.goal_name AS kpi_name, s.weight, s.last_updated_at,
  s.x / 100 AS expected, (s.current_value - s.start_value) / s.target AS fraction
FROM o JOIN s ON s.owner_id = o.employee_id WHERE s.goal_name IS NOT NULL),
f AS (SELECT * REPLACE (CASE WHEN NOT isnan(fraction) AND fraction < 0 THEN 0.0 ELSE fraction END AS fraction) FROM q)
SELECT employee_name, job_title, kpi_name, strftime(last_updated_at, '%B') AS progress_month, weight,
  CASE WHEN isfinite(fraction) THEN fraction END AS percentage,
  CASE WHEN fraction / expected IS NULL OR isnan(fraction / expected) THEN 'No Measurement Unit Found'
       WHEN fraction / expected > 1 THEN 'Exceed Expectation' WHEN fraction / expected <= 0.5 THEN 'At Risk'
       WHEN fraction / expected <= 0.75 THEN 'Left Behind' ELSE 'On Track' END AS goal_status,
  manager_name, CASE WHEN strftime(last_updated_at, '%B') = 'June' THEN 'Updated' ELSE 'Active' END AS status_progress, last_updated_at
FROM f
"""
