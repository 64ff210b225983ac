"""Stored report queries run with bound parameters over the report tables.

Queries are Spark SQL texts with named parameter markers (``:name``); the
tables are bound as DataFrame arguments, so nothing is registered in the
session catalog and every run re-reads its inputs (no result cache).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian.sources.tables import read_table

# Tables a stored query may reference as {name}.
REPORT_TABLES = (
    "employees", "goals", "goal_stat_payloads", "activity_counts", "review_assignments", "coaching_answers",
    "feedback_ratings", "posts",
)

# Named stored queries with their parameter markers.
STORED_QUERIES = {
    "directorate_goal_states": """
        SELECT e.directorate, g.goal_state, count(DISTINCT g.goal_id) AS goals,
               count(DISTINCT g.owner_id) AS owners
        FROM {goals} g JOIN {employees} e ON e.employee_id = g.owner_id
        WHERE e.state = :state AND g.last_updated_at >= :since
        GROUP BY e.directorate, g.goal_state
    """,
    "review_states_for_cycle": """
        SELECT type, state, count(*) AS assignments
        FROM {review_assignments} WHERE cycle_id = :cycle_id GROUP BY type, state
    """,
    "author_posts_by_label": """
        SELECT label, count(*) AS posts, sum(total_views) AS views
        FROM {posts} WHERE creator_email = :author AND created_date >= :since GROUP BY label
    """,
}
DEFAULT_QUERY = "directorate_goal_states"
DEFAULT_PARAMS = {"state": "active", "since": "2022-01-01 00:00:00"}


def param_query(spark: SparkSession, base_dir: str, sql: str, params: dict) -> DataFrame:
    """Run ``sql`` with named parameters; ``{table}`` placeholders bind the report tables."""
    used = {t: read_table(spark, base_dir, t) for t in REPORT_TABLES if "{" + t + "}" in sql}
    return spark.sql(sql, args=params, **used)


def run_parameterized_report_query(
    spark: SparkSession, base_dir: str, name: str = DEFAULT_QUERY, params: dict | None = None
) -> DataFrame:
    bound = dict(DEFAULT_PARAMS if params is None else params)
    if name == "directorate_goal_states" and isinstance(bound.get("since"), str):
        import datetime as dt

        bound["since"] = dt.datetime.fromisoformat(bound["since"])
    return param_query(spark, base_dir, STORED_QUERIES[name], bound)


PARAMETERIZED_REPORT_QUERY_SQL = """
SELECT e.directorate, g.goal_state, count(DISTINCT g.goal_id) AS goals, count(DISTINCT g.owner_id) AS owners
FROM goals g JOIN employees e ON e.employee_id = g.owner_id
WHERE e.state = 'active' AND g.last_updated_at >= TIMESTAMP '2022-01-01 00:00:00'
GROUP BY 1, 2
"""
