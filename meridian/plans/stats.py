"""Goal-statistics payloads: typed rows, quarantine, newest value per user and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.context import job_dir, report_path
from meridian.sources.payloads import unwrap_rows
from meridian.sources.sinks import publish_table, read_version, write_version
from meridian.sources.tables import read_table

# Keys of one element of the statistics query's rows array.
STAT_FIELDS = {
    "user_id": ("User ID", "long"),
    "weight": ("Total Parent Weight", "double"),
    "percentage": ("Total Parent Percentage", "double"),
}
# Job status code of a successful remote query.
JOB_SUCCESS = 3


def stat_payload_rows_with_quarantine(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows with ``element_index``, unusable payloads with a reason)."""
    return unwrap_rows(
        payloads,
        "payload",
        ["payload_id", "period_year", "fetched_at"],
        STAT_FIELDS,
        ok=F.col("job_status") == JOB_SUCCESS,
    )


def stat_payload_rows(payloads: DataFrame) -> DataFrame:
    rows, _ = stat_payload_rows_with_quarantine(payloads)
    return rows.select("payload_id", "period_year", "fetched_at", "user_id", "weight", "percentage")


def newest_per_user_year(rows: DataFrame) -> DataFrame:
    """One row per (period_year, user_id): the newest fetch wins.

    Ties go to the larger payload id, then to the later array element.  A
    grouped ``max_by`` combines map-side, so a user present in every payload is
    still reduced in parallel.
    """
    rank = F.struct("fetched_at", "payload_id", "element_index")
    value = F.struct("weight", "percentage", "fetched_at", "payload_id", "element_index")
    best = rows.where(F.col("user_id").isNotNull()).groupBy("period_year", "user_id").agg(
        F.max_by(value, rank).alias("v")
    )
    return best.select(
        "period_year", "user_id", "v.weight", "v.percentage", "v.fetched_at", "v.payload_id", "v.element_index"
    )


def latest_goal_stats(payloads: DataFrame) -> DataFrame:
    rows, _ = stat_payload_rows_with_quarantine(payloads)
    return newest_per_user_year(rows).select("period_year", "user_id", "weight", "percentage", "fetched_at")


def merge_goal_stats(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge newer statistics into a keyed table: per (period_year, user_id) the newer fetch wins.

    Both sides carry ``payload_id`` and ``element_index`` tie-breakers; merging the
    same input twice yields the same table.
    """
    cols = ["period_year", "user_id", "weight", "percentage", "fetched_at", "payload_id", "element_index"]
    return newest_per_user_year(current.select(*cols).unionByName(incoming.select(*cols)))


def goal_stats_history(payloads: DataFrame) -> DataFrame:
    """Which weight and percentage held from when until when, per user and year.

    A fetch time counts once per user (ties as in :func:`newest_per_user_year`),
    so a window holds at most one row per fetch.  The windows and the last
    grouping share one shuffle by year and user.
    """
    rows, _ = stat_payload_rows_with_quarantine(payloads)
    user = ["period_year", "user_id"]
    readings = (
        rows.where(F.col("user_id").isNotNull())
        .groupBy(*user, "fetched_at")
        .agg(F.max_by(F.struct("weight", "percentage"), F.struct("payload_id", "element_index")).alias("held"))
    )
    in_time = Window.partitionBy(*user).orderBy("fetched_at")
    before = F.lag("held").over(in_time)
    periods = (
        readings.withColumn("starts", (~F.col("held").eqNullSafe(before)).cast("int"))
        .withColumn("period", F.sum("starts").over(in_time))
        .groupBy(*user, "period")
        .agg(F.first("held").alias("held"), F.min("fetched_at").alias("valid_from"), F.count(F.lit(1)).alias("readings"))
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy(*user).orderBy("valid_from"))
    return periods.select(*user, "held.weight", "held.percentage", "valid_from", valid_to.alias("valid_to"), "readings")


def run_goal_stats_history(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the history table to ``out_path`` and return it."""
    history = goal_stats_history(read_table(spark, base_dir, "goal_stat_payloads"))
    return publish_table(history, out_path or job_dir(spark, "goal-stats-history"))


def run_stat_payload_rows(spark: SparkSession, base_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed rows of all payloads; unusable payloads replace the quarantine table, with their reason."""
    rows, unusable = stat_payload_rows_with_quarantine(read_table(spark, base_dir, "goal_stat_payloads"))
    publish_table(unusable, quarantine_path or report_path(spark, "payload-quarantine"))
    return rows.select("payload_id", "period_year", "fetched_at", "user_id", "weight", "percentage")


def run_latest_goal_stats(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Merge all payloads into the statistics table at ``out_path``, by default a new one, and return it."""
    merged = publish_goal_stats(spark, read_table(spark, base_dir, "goal_stat_payloads"), out_path or job_dir(spark, "goal-stats"))
    return merged.select("period_year", "user_id", "weight", "percentage", "fetched_at")


# DuckDB statement of the payload unwrap (numbers or numeric strings convert).
STAT_PAYLOAD_ELEMENTS_SQL = r"""
WITH ok AS (
  SELECT payload_id, period_year, fetched_at,
         CAST(json_extract(payload, '$.query_result.data.rows') AS JSON[]) AS arr
  FROM goal_stat_payloads
  WHERE job_status = 3 AND json_type(json_extract(payload, '$.query_result.data.rows')) = 'ARRAY'
), e AS (
  SELECT payload_id, period_year, fetched_at, unnest(arr) AS el, generate_subscripts(arr, 1) AS idx FROM ok
), t AS (
  SELECT payload_id, period_year, fetched_at, idx,
    json_extract_string(el, '$."User ID"') AS u,
    json_extract_string(el, '$."Total Parent Weight"') AS w,
    json_extract_string(el, '$."Total Parent Percentage"') AS p
  FROM e
)
SELECT payload_id, period_year, fetched_at, idx,
  CASE WHEN regexp_full_match(trim(u), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND CAST(trim(u) AS DOUBLE) = floor(CAST(trim(u) AS DOUBLE)) THEN CAST(CAST(trim(u) AS DOUBLE) AS BIGINT) END AS user_id,
  CASE WHEN regexp_full_match(trim(w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(w) AS DOUBLE) END AS weight,
  CASE WHEN regexp_full_match(trim(p), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(p) AS DOUBLE) END AS percentage
FROM t
"""

STAT_PAYLOAD_ROWS_SQL = "WITH x AS (" + STAT_PAYLOAD_ELEMENTS_SQL + ") SELECT payload_id, period_year, fetched_at, user_id, weight, percentage FROM x"

LATEST_GOAL_STATS_SQL = "WITH x AS (" + STAT_PAYLOAD_ELEMENTS_SQL + """)
SELECT period_year, user_id, weight, percentage, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY period_year, user_id ORDER BY fetched_at DESC, payload_id DESC, idx DESC) AS rn
  FROM x WHERE user_id IS NOT NULL) WHERE rn = 1
"""

GOAL_STATS_HISTORY_SQL = "WITH x AS (" + STAT_PAYLOAD_ELEMENTS_SQL + """),
r AS (SELECT * FROM x WHERE user_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY period_year, user_id, fetched_at ORDER BY payload_id DESC, idx DESC) = 1),
c AS (SELECT *, CASE WHEN lag(fetched_at) OVER w IS NOT NULL AND weight IS NOT DISTINCT FROM lag(weight) OVER w
                      AND percentage IS NOT DISTINCT FROM lag(percentage) OVER w THEN 0 ELSE 1 END AS starts
      FROM r WINDOW w AS (PARTITION BY period_year, user_id ORDER BY fetched_at)),
p AS (SELECT *, sum(starts) OVER (PARTITION BY period_year, user_id ORDER BY fetched_at) AS period FROM c),
g AS (SELECT period_year, user_id, any_value(weight) AS weight, any_value(percentage) AS percentage,
        min(fetched_at) AS valid_from, count(*) AS readings FROM p GROUP BY period_year, user_id, period)
SELECT period_year, user_id, weight, percentage, valid_from,
  lead(valid_from) OVER (PARTITION BY period_year, user_id ORDER BY valid_from) AS valid_to, readings
FROM g
"""


def publish_goal_stats(
    spark: SparkSession, payloads: DataFrame, path: str
) -> DataFrame:
    """Merge newly fetched payloads into the keyed statistics table at ``path`` and return its new version.

    The table holds the newest fetch per (period_year, user_id) with its
    tie-breakers.  A run that stops halfway leaves the version before in force, and
    merging the same payloads again yields the same table.
    """
    rows, _ = stat_payload_rows_with_quarantine(payloads)
    incoming = newest_per_user_year(rows)
    number, current = read_version(spark, path)
    return write_version(incoming if current is None else merge_goal_stats(current, incoming), path, number + 1)
