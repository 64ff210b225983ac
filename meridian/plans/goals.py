"""Goal scoring and the goal reports.

Every goal row is scored with column expressions only (no UDFs): progress,
expected completion at ``as_of`` and a status under two caps.  Reports then
project, de-duplicate or count the scored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.calendar import parse_as_of, ts_literal, whole_days
from meridian.functions.goals import AT_RISK, capped_ratio, goal_progress, goal_status, with_expected_completion
from meridian.functions.numeric import finite_or_null, ieee_div
from meridian.operators.relational import eligible_users
from meridian.plans import DEFAULT_AS_OF
from meridian.sources.sinks import reported
from meridian.sources.tables import read_table


def score_goals(goals: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Add raw ``_progress``/``_expected`` doubles and ``status_cap1``/``status_cap11``."""
    now = ts_literal(parse_as_of(as_of))
    progress = goal_progress("calculation_type", "start_value", "current_value", "target")
    scored = goals.withColumns(
        {
            "_progress": progress,
            "__elapsed": whole_days("start_date", now),
            "__total": whole_days("start_date", "due_date"),
        }
    )
    scored = with_expected_completion(scored, "__elapsed", "__total", "_expected")
    scored = scored.withColumn("__ratio", ieee_div("_progress", "_expected"))
    scored = scored.withColumns(
        {
            "status_cap1": goal_status(capped_ratio("__ratio", 1.0)),
            "status_cap11": goal_status(capped_ratio("__ratio", 1.1)),
        }
    )
    return scored.drop("__elapsed", "__total", "__ratio")


def goal_status_scoring(goals: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per goals row with progress, expected (non-finite as NULL) and both statuses."""
    return score_goals(goals, as_of).select(
        "goal_id",
        "owner_id",
        finite_or_null("_progress").alias("progress"),
        finite_or_null("_expected").alias("expected"),
        "status_cap1",
        "status_cap11",
    )


def objective_status_report(goals: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct (goal, type, owner, directorate, due date, capped status, state) rows."""
    return (
        score_goals(goals, as_of)
        .select(
            "goal_id", "goal_type", "owner_name", "owner_id", "directorate", "due_date",
            F.col("status_cap1").alias("status"), "goal_state",
        )
        .distinct()
    )


OBJECTIVE_KEYS = (
    "goal_id", "goal_type", "owner_name", "owner_email", "owner_id", "directorate", "due_date", "goal_state", "status",
)
OBJECTIVE_DETAIL = (
    "goal_name", "objective_type", "weight", "complexity", "description", "target", "current_value", "metrics",
    "label", "creator_name", "reviewer_name", "followers", "created_at", "start_date", "completion_date",
    "review_date", "overdue_status", "recurrence", "last_activity", "last_updated_at", "review_comment",
    "average_score", "review_score",
)


def objective_extract(goals: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per goal identity and capped status with the descriptive columns of one of its rows.

    Few rows share a group, so rows are dealt out by group first and sorted only
    once, in small parts: an aggregate of whole rows would otherwise sort, and
    spill, all of them before the shuffle as well.
    """
    scored = score_goals(goals, as_of).withColumnRenamed("status_cap1", "status").repartition(*OBJECTIVE_KEYS)
    row = F.first(F.struct(*[F.col(c) for c in OBJECTIVE_DETAIL])).alias("__row")
    picked = scored.groupBy(*OBJECTIVE_KEYS).agg(row)
    return picked.select(*OBJECTIVE_KEYS, *[F.col(f"__row.{c}").alias(c) for c in OBJECTIVE_DETAIL])


def directorate_risk_counts(employees: DataFrame, goals: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct goals per (employee directorate, status_cap11) over eligible owners.

    Goals are first reduced to distinct (owner, goal, status) triples, which
    removes the follower fan-out before the join shuffle.
    """
    triples = score_goals(goals, as_of).select("owner_id", "goal_id", F.col("status_cap11").alias("status")).distinct()
    owners = eligible_users(employees).select(F.col("employee_id").alias("owner_id"), "directorate")
    return (
        triples.join(owners, "owner_id", "inner")
        .groupBy("directorate", "status")
        .agg(F.countDistinct("goal_id").alias("goals"))
    )


def goal_owner_load(goals: DataFrame) -> DataFrame:
    """Per owner: distinct goals, summed weight (largest per goal), running and completed goals."""
    per_goal = goals.groupBy("owner_id", "goal_id").agg(
        F.max("weight").alias("weight"),
        F.max((F.col("goal_state") == "running").cast("int")).alias("is_running"),
        F.max((F.col("goal_state") == "completed").cast("int")).alias("is_completed"),
    )
    return per_goal.groupBy("owner_id").agg(
        F.count("goal_id").alias("goals"),
        F.sum("weight").alias("weight"),
        F.coalesce(F.sum("is_running"), F.lit(0)).cast("long").alias("running"),
        F.coalesce(F.sum("is_completed"), F.lit(0)).cast("long").alias("completed"),
    )


def goal_risk_forecast(goals: DataFrame, as_of=DEFAULT_AS_OF, horizon: int = 90) -> DataFrame:
    """(owner_id, goal_id, days, at_risk_on): when running goals fall to 'At Risk' if nobody updates them.

    Only goals that are at risk today or within ``horizon`` days have a row.  Equal rows, such as those of
    several followers, are reduced to one before they are scored for each day.
    """
    moment = parse_as_of(as_of)
    running = goals.where("goal_state = 'running'").select(
        "owner_id", "goal_id", goal_progress("calculation_type", "start_value", "current_value", "target").alias("progress"),
        whole_days("start_date", ts_literal(moment)).alias("today"), whole_days("start_date", "due_date").alias("total"),
    )
    daily = running.distinct().select("*", F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("days"))
    scored = with_expected_completion(daily.withColumn("elapsed", F.col("today") + F.col("days")), "elapsed", "total", "expected")
    scored = scored.withColumn("ratio", ieee_div("progress", "expected")).withColumn("status", goal_status(capped_ratio("ratio", 1.1)))
    # a filter on the status would repeat the whole formula at each of its uses, so other days are left out of the minimum
    first = scored.groupBy("owner_id", "goal_id").agg(F.min(F.when(F.col("status") == AT_RISK, F.col("days"))).alias("days"))
    return first.where("days is not null").withColumn("at_risk_on", F.date_add(F.lit(moment.date()), F.col("days")))


def run_goal_risk_forecast(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, horizon: int = 90) -> DataFrame:
    return goal_risk_forecast(read_table(spark, base_dir, "goals"), as_of, horizon)


def run_goal_status_scoring(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return goal_status_scoring(read_table(spark, base_dir, "goals"), as_of)


@reported("objective-status-report")
def run_objective_status_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return objective_status_report(read_table(spark, base_dir, "goals"), as_of)


@reported("objective-extract")
def run_objective_extract(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return objective_extract(read_table(spark, base_dir, "goals"), as_of)


def run_directorate_risk_counts(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return directorate_risk_counts(read_table(spark, base_dir, "employees"), read_table(spark, base_dir, "goals"), as_of)


def run_goal_owner_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return goal_owner_load(read_table(spark, base_dir, "goals"))


# DuckDB statement of the goal scoring at the default moment (views named as the tables).
GOAL_SCORING_SQL = """
WITH d AS (
  SELECT *,
    CASE WHEN calculation_type = 'less_is_better'
         THEN (1 + (target - current_value) / abs(target)) * 100
         ELSE 100 * (current_value - start_value) / (target - start_value) END AS p,
    floor(date_diff('microsecond', start_date, TIMESTAMP '2022-06-15 00:00:00') / 86400000000.0) AS el,
    floor(date_diff('microsecond', start_date, due_date) / 86400000000.0) AS tot
  FROM goals
), e1 AS (
  SELECT *, ceil(floor(el / (tot / 24.0)) * (tot / 24.0)) / tot AS e0 FROM d
), e2 AS (
  SELECT *, CASE WHEN NOT isnan(e0) AND e0 > 1 THEN 1.0 ELSE e0 END AS e FROM e1
), e3 AS (
  SELECT *, CASE WHEN NOT isnan(e) AND e < 1 AND e - 24 * floor(e / 24) < 0.01
                 THEN e - (e - 24 * floor(e / 24)) ELSE e END * 100 AS x FROM e2
), r AS (
  SELECT *, p / CASE WHEN x = 0 THEN 0.0 ELSE x END AS ratio FROM e3 -- the sign of a zero does not count
), s AS (
  SELECT *,
    CASE WHEN ratio IS NULL OR isnan(ratio) THEN 'No Measurement Unit Found'
         WHEN ratio > 1 THEN 'On Track'
         WHEN ratio <= 0.5 THEN 'At Risk' WHEN ratio <= 0.75 THEN 'Left Behind'
         ELSE 'On Track' END AS status_cap1,
    CASE WHEN ratio IS NULL OR isnan(ratio) THEN 'No Measurement Unit Found'
         WHEN ratio > 1 THEN 'Exceed Expectation'
         WHEN ratio <= 0.5 THEN 'At Risk' WHEN ratio <= 0.75 THEN 'Left Behind'
         ELSE 'On Track' END AS status_cap11
  FROM r
)
"""

GOAL_STATUS_SCORING_SQL = GOAL_SCORING_SQL + """
SELECT goal_id, owner_id,
  CASE WHEN isfinite(p) THEN p END AS progress,
  CASE WHEN isfinite(x) THEN x END AS expected,
  status_cap1, status_cap11
FROM s
"""

# The scoring statement over each running goal and each of the next 90 days.
GOAL_RISK_FORECAST_SQL = GOAL_SCORING_SQL.replace(
    "/ 86400000000.0) AS el,", "/ 86400000000.0) + days AS el,"
).replace("  FROM goals\n", "  FROM goals, (SELECT unnest(range(91)) AS days) WHERE goal_state = 'running'\n") + """
SELECT owner_id, goal_id, CAST(min(days) AS INTEGER) AS days, CAST(DATE '2022-06-15' + CAST(min(days) AS INTEGER) AS DATE) AS at_risk_on
FROM s WHERE status_cap11 = 'At Risk' GROUP BY 1, 2
"""

OBJECTIVE_STATUS_REPORT_SQL = GOAL_SCORING_SQL + """
SELECT DISTINCT goal_id, goal_type, owner_name, owner_id, directorate, due_date, status_cap1 AS status, goal_state
FROM s
"""

DIRECTORATE_RISK_COUNTS_SQL = GOAL_SCORING_SQL + """
SELECT e.directorate, s.status_cap11 AS status, count(DISTINCT s.goal_id) AS goals
FROM s JOIN employees e ON e.employee_id = s.owner_id
WHERE e.performance_role IS NOT NULL AND e.state IN ('active', 'pending')
GROUP BY 1, 2
"""

GOAL_OWNER_LOAD_SQL = """
WITH g AS (
  SELECT owner_id, goal_id, max(weight) AS w,
         max(CASE WHEN goal_state = 'running' THEN 1 ELSE 0 END) AS r,
         max(CASE WHEN goal_state = 'completed' THEN 1 ELSE 0 END) AS c
  FROM goals GROUP BY 1, 2)
SELECT owner_id, count(goal_id) AS goals, sum(w) AS weight, sum(r) AS running, sum(c) AS completed
FROM g GROUP BY 1
"""


def directorate_progress_trend(goals: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per (directorate, month of last update): distinct goals updated and their mean finite progress.

    Progress is averaged per goal first (a goal's follower rows repeat it),
    then over goals, so fan-out does not weight a goal more.
    """
    scored = score_goals(goals, as_of).where(F.col("last_updated_at").isNotNull())
    per_goal = scored.groupBy(
        "directorate", F.trunc(F.col("last_updated_at").cast("date"), "month").alias("month"), "goal_id"
    ).agg(F.avg(finite_or_null("_progress")).alias("p"))
    return per_goal.groupBy("directorate", "month").agg(
        F.count("goal_id").alias("goals"), F.avg("p").alias("mean_progress")
    )


def run_directorate_progress_trend(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return directorate_progress_trend(read_table(spark, base_dir, "goals"), as_of)


DIRECTORATE_PROGRESS_TREND_SQL = GOAL_SCORING_SQL + """
, pg AS (
  SELECT directorate, CAST(date_trunc('month', last_updated_at) AS DATE) AS month, goal_id,
         avg(CASE WHEN isfinite(p) THEN p END) AS p
  FROM s WHERE last_updated_at IS NOT NULL GROUP BY 1, 2, 3)
SELECT directorate, month, count(goal_id) AS goals, avg(p) AS mean_progress FROM pg GROUP BY 1, 2
"""
