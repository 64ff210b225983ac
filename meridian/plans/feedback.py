"""Feedback ratings: mean rating per question for each reviewee, and the unrated answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian.operators.relational import rating_pivot, split_by_null
from meridian.sources.sinks import reported
from meridian.sources.tables import read_table

# Rated questions summarised in the sheet.
RATED_QUESTIONS = tuple(range(1, 12))


def feedback_rating_summary(ratings: DataFrame, questions=RATED_QUESTIONS) -> DataFrame:
    """One row per (reviewee id, name, email, reviewer) among rated rows with q1..qN means.

    The means are a single pivot keyed by reviewee, with the pivot values listed
    so Spark needs no extra pass to discover them, and one join attaches them.
    """
    _, rated = split_by_null(ratings, "rating")
    means = rating_pivot(rated, ["reviewee_id"], "question_order", "rating", questions).withColumnRenamed(
        "reviewee_id", "__rid"
    )
    keys = rated.select("reviewee_id", "reviewee_name", "reviewee_email", "reviewer").distinct()
    return keys.join(means, keys["reviewee_id"] == means["__rid"], "left").drop("__rid")


def unrated_feedback_answers(ratings: DataFrame) -> DataFrame:
    unrated, _ = split_by_null(ratings, "rating")
    return unrated.select("rating_id", "reviewee_id", "reviewee_name", "reviewer", "question_order", "answer")


@reported("feedback-rating-summary")
def run_feedback_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return feedback_rating_summary(read_table(spark, base_dir, "feedback_ratings"))


@reported("unrated-feedback-answers")
def run_unrated_feedback_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    return unrated_feedback_answers(read_table(spark, base_dir, "feedback_ratings"))


FEEDBACK_RATING_SUMMARY_SQL = """
WITH r AS (SELECT * FROM feedback_ratings WHERE rating IS NOT NULL),
k AS (SELECT DISTINCT reviewee_id, reviewee_name, reviewee_email, reviewer FROM r),
m AS (SELECT reviewee_id, """ + ", ".join(
    f"avg(CASE WHEN question_order = {q} THEN rating END) AS q{q}" for q in RATED_QUESTIONS
) + """ FROM r GROUP BY reviewee_id)
SELECT k.*, """ + ", ".join(f"m.q{q}" for q in RATED_QUESTIONS) + """
FROM k LEFT JOIN m USING (reviewee_id)
"""

UNRATED_FEEDBACK_ANSWERS_SQL = """
SELECT rating_id, reviewee_id, reviewee_name, reviewer, question_order, answer
FROM feedback_ratings WHERE rating IS NULL
"""
