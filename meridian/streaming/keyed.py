"""Streaming jobs over the workforce feeds: goals, activity, posts and statistics payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian.context import job_dir
from meridian.plans.stats import stat_payload_rows_with_quarantine
from meridian.streaming.common import append_batch, newest_rows, run_to_completion, start_update_stream, table_stream

GOAL_STATE_SCHEMA = T.StructType(
    [
        T.StructField("goal_id", T.LongType()),
        T.StructField("owner_id", T.LongType()),
        T.StructField("last_updated_at", T.TimestampNTZType()),
        T.StructField("followers", T.ArrayType(T.StringType())),
        T.StructField("rows", T.LongType()),
    ]
)


def _state_dir(spark: SparkSession, state_dir: str | None, label: str) -> str:
    return (state_dir or job_dir(spark, label)).rstrip("/")


def goal_latest_update_stream(stream: DataFrame, state_dir: str) -> DataFrame:
    """Per goal: smallest owner, newest update time, sorted distinct followers, rows received.

    No watermark: late rows must still change their goal, so the per-goal state
    is kept for as long as the goal exists.  Returns the keyed goal table.
    """
    spark = stream.sparkSession
    agg = stream.groupBy("goal_id").agg(
        F.min("owner_id").alias("owner_id"),
        F.max("last_updated_at").alias("last_updated_at"),
        F.collect_set("followers").alias("followers"),
        F.count(F.lit(1)).alias("rows"),
    )
    table = f"{state_dir}/goals"

    def sink(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch.withColumn("followers", F.array_sort("followers")), table, batch_id)

    run_to_completion(start_update_stream(agg, f"{state_dir}/checkpoint", sink))
    return newest_rows(spark, table, ["goal_id"], GOAL_STATE_SCHEMA)


ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("activity_date", T.DateType()),
        T.StructField("directorate", T.StringType()),
        T.StructField("active_users", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("updates", T.LongType()),
    ]
)


def activity_daily_stream(stream: DataFrame, state_dir: str) -> DataFrame:
    """Daily active users, distinct rows and goal+task updates per (date, directorate).

    Exact repeats are dropped by a stateful de-duplication; distinct users are
    an exact set per (date, directorate) held in the aggregation state.
    """
    spark = stream.sparkSession
    updates = F.coalesce(F.col("update_goal"), F.lit(0)) + F.coalesce(F.col("update_task"), F.lit(0))
    agg = stream.dropDuplicates().groupBy("activity_date", "directorate").agg(
        F.size(F.collect_set("user_id")).cast("long").alias("active_users"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(updates).cast("long").alias("updates"),
    )
    table = f"{state_dir}/activity"
    run_to_completion(start_update_stream(agg, f"{state_dir}/checkpoint", lambda batch, batch_id: append_batch(batch, table, batch_id)))
    return newest_rows(spark, table, ["activity_date", "directorate"], ACTIVITY_SCHEMA)


POST_SCHEMA = T.StructType(
    [
        T.StructField("month", T.DateType()),
        T.StructField("label", T.StringType()),
        T.StructField("posts", T.LongType()),
        T.StructField("views", T.LongType()),
        T.StructField("comments", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("published", T.LongType()),
    ]
)


def post_engagement_stream(stream: DataFrame, state_dir: str) -> DataFrame:
    """Running monthly engagement per label (NULL label its own group)."""
    spark = stream.sparkSession
    agg = stream.groupBy(F.trunc("created_date", "month").alias("month"), "label").agg(
        F.count(F.lit(1)).alias("posts"),
        F.coalesce(F.sum("total_views"), F.lit(0)).cast("long").alias("views"),
        F.coalesce(F.sum("total_comments"), F.lit(0)).cast("long").alias("comments"),
        F.coalesce(F.sum("total_likes"), F.lit(0)).cast("long").alias("likes"),
        F.count(F.when(F.col("post_state") == "published", True)).alias("published"),
    )
    table = f"{state_dir}/posts"
    run_to_completion(start_update_stream(agg, f"{state_dir}/checkpoint", lambda batch, batch_id: append_batch(batch, table, batch_id)))
    return newest_rows(spark, table, ["month", "label"], POST_SCHEMA)


STATS_SCHEMA = T.StructType(
    [
        T.StructField("period_year", T.IntegerType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("percentage", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)


def stat_payload_stream_ingest(stream: DataFrame, state_dir: str) -> DataFrame:
    """Newest statistics per (year, user) as payloads arrive in any order; failures quarantined.

    Two queries share the source: a stateless one appends unusable payloads to
    a quarantine table through the exactly-once file sink, and a stateful one
    keeps the newest value per key, so an older payload arriving late never
    overwrites a newer one.
    """
    spark = stream.sparkSession
    rows, quarantine = stat_payload_rows_with_quarantine(stream)
    q1 = (
        quarantine.writeStream.format("parquet")
        .option("path", f"{state_dir}/quarantine")
        .option("checkpointLocation", f"{state_dir}/checkpoint_quarantine")
        .trigger(availableNow=True)
        .start()
    )
    best = rows.where(F.col("user_id").isNotNull()).groupBy("period_year", "user_id").agg(
        F.max(F.struct("fetched_at", "payload_id", "element_index", "weight", "percentage")).alias("v")
    ).select("period_year", "user_id", "v.weight", "v.percentage", "v.fetched_at")
    table = f"{state_dir}/stats"
    q2 = start_update_stream(best, f"{state_dir}/checkpoint", lambda batch, batch_id: append_batch(batch, table, batch_id))
    run_to_completion(q1)
    run_to_completion(q2)
    return newest_rows(spark, table, ["period_year", "user_id"], STATS_SCHEMA)


def run_goal_latest_update_stream(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    return goal_latest_update_stream(table_stream(spark, base_dir, "goals"), _state_dir(spark, state_dir, "goal-stream"))


def run_activity_daily_stream(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    return activity_daily_stream(
        table_stream(spark, base_dir, "activity_counts"), _state_dir(spark, state_dir, "activity-stream")
    )


def run_post_engagement_stream(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    return post_engagement_stream(table_stream(spark, base_dir, "posts"), _state_dir(spark, state_dir, "post-stream"))


def run_stat_payload_stream_ingest(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    return stat_payload_stream_ingest(
        table_stream(spark, base_dir, "goal_stat_payloads"), _state_dir(spark, state_dir, "stat-stream")
    )


GOAL_LATEST_UPDATE_SQL = """
SELECT goal_id, min(owner_id) AS owner_id, max(last_updated_at) AS last_updated_at,
  coalesce(list_sort(list_distinct(list(followers) FILTER (WHERE followers IS NOT NULL))), []) AS followers, count(*) AS rows
FROM goals GROUP BY goal_id
"""

ACTIVITY_DAILY_SQL = """
WITH d AS (SELECT DISTINCT * FROM activity_counts)
SELECT activity_date, directorate, count(DISTINCT user_id) AS active_users, count(*) AS rows,
  sum(coalesce(update_goal, 0) + coalesce(update_task, 0)) AS updates
FROM d GROUP BY 1, 2
"""

POST_ENGAGEMENT_SQL = """
SELECT CAST(date_trunc('month', created_date) AS DATE) AS month, label, count(*) AS posts,
  coalesce(sum(total_views), 0) AS views, coalesce(sum(total_comments), 0) AS comments,
  coalesce(sum(total_likes), 0) AS likes, count(*) FILTER (WHERE post_state = 'published') AS published
FROM posts GROUP BY 1, 2
"""
