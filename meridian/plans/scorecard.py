"""One wide row per rostered employee: goals, activity, reviews, coaching and feedback at one moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.context import job_dir
from meridian.functions.goals import submission_status
from meridian.plans import DEFAULT_AS_OF
from meridian.plans.activity import ACTIVITY_REPORT_SQL, activity_report
from meridian.plans.coaching import COACHING_REPORT_SQL, DEFAULT_COACHING_CYCLE, pair_answers
from meridian.plans.goals import GOAL_STATUS_SCORING_SQL, score_goals
from meridian.plans.reviews import DEFAULT_REVIEW_CYCLE, REVIEW_PROGRESS_REPORT_SQL, review_progress_report
from meridian.plans.roster import ORG_ROSTER_REPORT_SQL, load_org_roster
from meridian.sources.sinks import publish_table
from meridian.sources.tables import read_table


def goal_counts(goals: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """(employee_id, goals, at_risk_goals); rows are first reduced to one per owner and goal, which spreads large owners."""
    at_risk = F.coalesce(F.col("status_cap11") == "At Risk", F.lit(False))
    per_goal = score_goals(goals, as_of).groupBy("owner_id", "goal_id").agg(F.max(at_risk).alias("at_risk"))
    return per_goal.groupBy(F.col("owner_id").alias("employee_id")).agg(
        F.count("goal_id").alias("goals"), F.count_if(F.col("at_risk") & F.col("goal_id").isNotNull()).alias("at_risk_goals")
    )


def reviews_done(report: DataFrame) -> DataFrame:
    """(employee_id, self_review_done, manager_review_done) from the review progress report."""
    return report.groupBy("employee_id").agg(
        F.max(F.col("self_progress") == "Done").alias("self_review_done"),
        F.max(F.col("manager_progress") == "Done").alias("manager_review_done"),
    )


def coaching_completion(answers: DataFrame, cycle_id: int = DEFAULT_COACHING_CYCLE) -> DataFrame:
    """(employee_id, coaching_complete): whether each answer of the cycle has the status Complete."""
    complete = F.coalesce(submission_status("self_state", "manager_state") == "Complete", F.lit(False))
    return pair_answers(answers, cycle_id).groupBy(F.col("reviewee_id").alias("employee_id")).agg(
        F.min(complete).alias("coaching_complete")
    )


def mean_ratings(ratings: DataFrame) -> DataFrame:
    rating = F.col("rating").cast("double")
    return ratings.where(rating.isNotNull() & ~F.isnan(rating)).groupBy(F.col("reviewee_id").alias("employee_id")).agg(
        F.avg(rating).alias("mean_rating")
    )


def employee_scorecard(
    roster: DataFrame, goals: DataFrame, activity: DataFrame, reviews: DataFrame, coaching: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Join figures with one row per ``employee_id`` to the roster; employees without goals or reviews get 0 and false."""
    rows = roster.select("employee_id", "name", "directorate", "total_weight", "progress_achievement")
    for figures in (goals, activity, reviews, coaching, ratings):
        rows = rows.join(figures, "employee_id", "left")
    absent = {"goals": 0, "at_risk_goals": 0, "self_review_done": False, "manager_review_done": False}
    return rows.select(
        "employee_id", "name", "directorate", "total_weight", "progress_achievement", "goals", "at_risk_goals",
        "activity_status", "self_review_done", "manager_review_done", "coaching_complete", "mean_rating",
    ).fillna(absent)


def run_employee_scorecard(
    spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, review_cycle: int = DEFAULT_REVIEW_CYCLE,
    coaching_cycle: int = DEFAULT_COACHING_CYCLE, out_path: str | None = None,
) -> DataFrame:
    """Replace the scorecard table at ``out_path`` and return it."""
    employees = read_table(spark, base_dir, "employees")
    reviews = review_progress_report(employees, read_table(spark, base_dir, "review_assignments"), review_cycle)
    card = employee_scorecard(
        load_org_roster(spark, base_dir, as_of),
        goal_counts(read_table(spark, base_dir, "goals"), as_of),
        activity_report(employees, read_table(spark, base_dir, "activity_counts"), as_of).distinct(),
        reviews_done(reviews),
        coaching_completion(read_table(spark, base_dir, "coaching_answers"), coaching_cycle),
        mean_ratings(read_table(spark, base_dir, "feedback_ratings")),
    )
    return publish_table(card, out_path or job_dir(spark, "scorecard"))


EMPLOYEE_SCORECARD_SQL = f"""
WITH roster AS ({ORG_ROSTER_REPORT_SQL}), scored AS ({GOAL_STATUS_SCORING_SQL}), active AS ({ACTIVITY_REPORT_SQL}),
reviews AS ({REVIEW_PROGRESS_REPORT_SQL}), coaching AS ({COACHING_REPORT_SQL})
SELECT r.employee_id, r.name, r.directorate, r.total_weight, r.progress_achievement,
  (SELECT count(DISTINCT goal_id) FROM scored s WHERE s.owner_id = r.employee_id) AS goals,
  (SELECT count(DISTINCT goal_id) FROM scored s WHERE s.owner_id = r.employee_id AND status_cap11 = 'At Risk') AS at_risk_goals,
  (SELECT min(activity_status) FROM active a WHERE a.employee_id = r.employee_id) AS activity_status,
  (SELECT count(*) > 0 FROM reviews v WHERE v.employee_id = r.employee_id AND self_progress = 'Done') AS self_review_done,
  (SELECT count(*) > 0 FROM reviews v WHERE v.employee_id = r.employee_id AND manager_progress = 'Done') AS manager_review_done,
  (SELECT bool_and(submission_status IS NOT DISTINCT FROM 'Complete') FROM coaching c WHERE c.employee_id = r.employee_id) AS coaching_complete,
  (SELECT avg(rating) FROM feedback_ratings f WHERE f.reviewee_id = r.employee_id AND NOT isnan(rating)) AS mean_rating
FROM roster r
"""
