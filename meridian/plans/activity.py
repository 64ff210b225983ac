"""Month-to-date activity: active flag per eligible employee and summed counters per user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.calendar import date_literal, month_bounds, parse_as_of
from meridian.operators.relational import eligible_users
from meridian.plans import DEFAULT_AS_OF
from meridian.sources.sinks import reported
from meridian.sources.tables import read_table

# Daily counters of the activity feed, in report order.
ACTIVITY_COUNTERS = (
    "create_goal", "complete_goal", "update_goal", "edit_goal", "comment_goal", "review_goal",
    "create_task", "complete_task", "update_task", "edit_task", "comment_task", "review_task",
    "goal_alignment", "total_recognition_given", "total_feedback_given",
)
ACTIVE = "Aktif"
INACTIVE = "Tidak Aktif"


def month_to_date(activity: DataFrame, as_of) -> DataFrame:
    """Rows from the first of ``as_of``'s month through its date (a pushed-down range filter)."""
    lo, hi = month_bounds(parse_as_of(as_of))
    return activity.where(F.col("activity_date").between(date_literal(lo), date_literal(hi)))


def activity_report(employees: DataFrame, activity: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per eligible employee: ``Aktif`` when any activity row falls in the month to date.

    Activity is reduced to distinct user ids before the join, so repeated daily
    rows never multiply report rows and the join side stays small.
    """
    active = month_to_date(activity, as_of).select(F.col("user_id").alias("__uid")).distinct()
    users = eligible_users(employees).select("employee_id")
    joined = users.join(active, users["employee_id"] == active["__uid"], "left")
    status = F.when(F.col("__uid").isNotNull(), F.lit(ACTIVE)).otherwise(F.lit(INACTIVE))
    return joined.select("employee_id", status.alias("activity_status"))


def activity_mtd_extract(activity: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Counters summed per user over distinct month-to-date rows (NULL counts 0)."""
    rows = month_to_date(activity, as_of).distinct()
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ACTIVITY_COUNTERS]
    return rows.groupBy("user_id").agg(*sums)


@reported("activity-report")
def run_activity_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return activity_report(read_table(spark, base_dir, "employees"), read_table(spark, base_dir, "activity_counts"), as_of)


@reported("activity-mtd-extract")
def run_activity_mtd_extract(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return activity_mtd_extract(read_table(spark, base_dir, "activity_counts"), as_of)


ACTIVITY_REPORT_SQL = """
SELECT e.employee_id,
  CASE WHEN EXISTS (SELECT 1 FROM activity_counts a WHERE a.user_id = e.employee_id
                    AND a.activity_date BETWEEN DATE '2022-06-01' AND DATE '2022-06-15')
       THEN 'Aktif' ELSE 'Tidak Aktif' END AS activity_status
FROM employees e WHERE e.performance_role IS NOT NULL AND e.state IN ('active', 'pending')
"""

ACTIVITY_MTD_EXTRACT_SQL = "WITH d AS (SELECT DISTINCT * FROM activity_counts WHERE activity_date BETWEEN DATE '2022-06-01' AND DATE '2022-06-15')\nSELECT user_id, " + ", ".join(
    f"coalesce(sum({c}), 0)::BIGINT AS {c}" for c in ACTIVITY_COUNTERS
) + " FROM d GROUP BY user_id"
