"""Approximate report statistics: distinct updaters, rating quantiles, progress quartiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.numeric import is_finite
from meridian.operators.sketches import approx_distinct, approx_quantiles
from meridian.plans import DEFAULT_AS_OF
from meridian.plans.goals import score_goals
from meridian.sources.tables import read_table


def approx_distinct_updaters(goals: DataFrame) -> DataFrame:
    """Estimated distinct goal owners per (directorate, month of last update)."""
    rows = goals.where(F.col("last_updated_at").isNotNull()).select(
        "directorate", F.trunc(F.col("last_updated_at").cast("date"), "month").alias("month"), "owner_id"
    )
    return approx_distinct(rows, ["directorate", "month"], "owner_id", "owners").select(
        "directorate", "month", F.col("owners").cast("long").alias("owners")
    )


def approx_rating_quantiles(ratings: DataFrame) -> DataFrame:
    return approx_quantiles(ratings, ["question_order"], "rating", {"p50": 0.5, "p90": 0.9})


def approx_goal_progress_percentiles(goals: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    scored = score_goals(goals, as_of).where(is_finite("_progress")).select("directorate", "_progress")
    return approx_quantiles(scored, ["directorate"], "_progress", {"p25": 0.25, "p50": 0.5, "p75": 0.75})


def run_approx_distinct_updaters(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_updaters(read_table(spark, base_dir, "goals"))


def run_approx_rating_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_rating_quantiles(read_table(spark, base_dir, "feedback_ratings"))


def run_approx_goal_progress_percentiles(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return approx_goal_progress_percentiles(read_table(spark, base_dir, "goals"), as_of)
