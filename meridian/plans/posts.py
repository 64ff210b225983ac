"""Timeline post reports: one author's monthly post sheet and its label summary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.context import job_dir, report_path
from meridian.functions.calendar import date_literal, month_name, month_name_of, parse_as_of, reporting_month, week_of_month
from meridian.operators.numbering import freeze, ordered_index, segmented_index
from meridian.plans import DEFAULT_AS_OF
from meridian.sources.sinks import publish_table, slice_overwrite, summary_update
from meridian.sources.tables import read_table

DEFAULT_AUTHOR = "admin.korporat@corp.example"
DEFAULT_URL_PREFIX = "https://timeline.example/post/"
# Labels counted on their own in the summary; every other label goes to the remainder.
DEFAULT_NAMED_LABELS = ("Product", "Network News")
REMAINDER_LABEL = "Internal communication (others)"
SUMMARY_COLUMN_PREFIX = "Actual No Post in "

POST_REPORT_COLUMNS = (
    "no", "post_id", "url", "brand", "group_name", "label", "creator", "creator_email", "week", "created_date",
    "month", "created_time", "post_type", "content", "hashtags", "post_state", "total_views", "total_comments",
    "total_likes",
)


def author_month_posts(posts: DataFrame, as_of=DEFAULT_AS_OF, author: str = DEFAULT_AUTHOR) -> DataFrame:
    """The author's posts (exact e-mail) dated in the reporting month and not after ``as_of``."""
    lo, hi = reporting_month(parse_as_of(as_of))
    return posts.where(
        (F.col("creator_email") == author) & F.col("created_date").between(date_literal(lo), date_literal(hi))
    )


def with_report_columns(posts: DataFrame, prefix: str) -> DataFrame:
    """Add the report's link, blank brand, week of month and month name."""
    return posts.withColumns(
        {
            "url": F.concat(F.lit(prefix), F.col("post_id").cast("string")),
            "brand": F.lit(""),
            "week": week_of_month("created_date"),
            "month": month_name("created_date"),
        }
    )


def monthly_post_report(
    posts: DataFrame, as_of=DEFAULT_AS_OF, author: str = DEFAULT_AUTHOR, prefix: str = DEFAULT_URL_PREFIX
) -> DataFrame:
    """Report rows with link, blank brand, week of month, month name and a gap-free number from 1 (post id order)."""
    rows = with_report_columns(author_month_posts(posts, as_of, author), prefix)
    return ordered_index(rows, ["post_id"], name="no", start=1).select(*POST_REPORT_COLUMNS)


def post_label_summary(
    report: DataFrame, as_of=DEFAULT_AS_OF, named: Sequence[str] = DEFAULT_NAMED_LABELS
) -> DataFrame:
    """Counts of report rows per named label plus a remainder (NULL labels included).

    One conditional aggregate pass, then an unpivot into three rows; absent
    labels count 0 and the counts add up to the report's row count.
    """
    lo, _ = reporting_month(parse_as_of(as_of))
    column = SUMMARY_COLUMN_PREFIX + month_name_of(lo)
    counts = report.agg(label_counts(named).alias("counts")).select(F.inline("counts"))
    return counts.select("content_label", F.lit(column).alias("column"), "posts")


def label_counts(named: Sequence[str]) -> Column:
    """Aggregate: an array of (content_label, posts), one element per named label and one for the remainder."""
    counts = [(n, F.count_if(F.col("label").eqNullSafe(n))) for n in named]
    counts.append((REMAINDER_LABEL, F.count_if(~F.coalesce(F.col("label").isin(*named), F.lit(False)))))
    return F.array(*[F.struct(F.lit(label).alias("content_label"), n.alias("posts")) for label, n in counts])


def post_archive_rebuild(
    posts: DataFrame, out_dir: str, author: str = DEFAULT_AUTHOR, prefix: str = DEFAULT_URL_PREFIX,
    named: Sequence[str] = DEFAULT_NAMED_LABELS,
) -> DataFrame:
    """Rewrite all monthly slices of the author's post report and the summary per month and label; returns the summary.

    ``<out_dir>/post_report`` has one ``report_month`` folder per month, numbered
    from 1 in each; both tables are replaced as a whole, so months that no longer have
    posts leave nothing behind.
    """
    own = posts.where(F.col("creator_email") == author)
    rows = with_report_columns(own, prefix).withColumn("report_month", F.date_format("created_date", "yyyy-MM"))
    numbered = segmented_index(rows, ["report_month"], ["post_id"], name="no", start=1)
    publish_table(numbered.select(*POST_REPORT_COLUMNS, "report_month"), f"{out_dir}/post_report", by=["report_month"])
    month = F.trunc("created_date", "month").alias("month")
    summary = own.groupBy(month).agg(label_counts(named).alias("counts")).select("month", F.inline("counts"))
    return publish_table(summary, f"{out_dir}/label_summary")


def publish_monthly_post_report(report: DataFrame, table_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Replace only the reporting month's slice of the post report table at ``table_path`` and return it; a month without posts becomes empty."""
    lo, _ = reporting_month(parse_as_of(as_of))
    return slice_overwrite(report, table_path, "report_month", lo.strftime("%Y-%m"))


def publish_post_label_summary(spark: SparkSession, counts: DataFrame, path: str) -> DataFrame:
    """Upsert this month's counts into the running summary at ``path`` and return its new version.

    The summary has one row per content label and one column per month
    (``Actual No Post in <Month>``); other months are kept, and a new month's
    column is added.
    """
    return summary_update(spark, path, counts, "content_label", counts.select("column").first()[0], "posts")


def run_monthly_post_report(
    spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, author: str = DEFAULT_AUTHOR, prefix: str = DEFAULT_URL_PREFIX,
    out_path: str | None = None,
) -> DataFrame:
    """Replace the reporting month in the post report table and return that month."""
    report = monthly_post_report(read_table(spark, base_dir, "posts"), as_of, author, prefix)
    return publish_monthly_post_report(report, out_path or report_path(spark, "post-report"), as_of)


def run_post_label_summary(
    spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, author: str = DEFAULT_AUTHOR, out_path: str | None = None
) -> DataFrame:
    """Set the reporting month's column of the running summary and return that month's counts."""
    counts = freeze(post_label_summary(author_month_posts(read_table(spark, base_dir, "posts"), as_of, author), as_of))
    publish_post_label_summary(spark, counts, out_path or report_path(spark, "post-label-summary"))
    return counts


def run_post_archive_rebuild(
    spark: SparkSession, base_dir: str, author: str = DEFAULT_AUTHOR, out_dir: str | None = None
) -> DataFrame:
    return post_archive_rebuild(read_table(spark, base_dir, "posts"), out_dir or job_dir(spark, "post-archive"), author)


POST_ARCHIVE_SQL = """
WITH r AS (SELECT CAST(date_trunc('month', created_date) AS DATE) AS month,
             CASE WHEN label IN ('Product', 'Network News') THEN label ELSE 'Internal communication (others)' END AS content_label
           FROM posts WHERE creator_email = 'admin.korporat@corp.example'),
l AS (SELECT unnest(['Product', 'Network News', 'Internal communication (others)']) AS content_label)
SELECT m.month, l.content_label, count(r.month) AS posts
FROM (SELECT DISTINCT month FROM r) m CROSS JOIN l LEFT JOIN r ON r.month = m.month AND r.content_label = l.content_label
GROUP BY 1, 2
"""

MONTHLY_POST_REPORT_SQL = """
SELECT row_number() OVER (ORDER BY post_id) AS no, post_id, 'https://timeline.example/post/' || CAST(post_id AS VARCHAR) AS url, '' AS brand, group_name, label,
  creator, creator_email,
  CAST(ceil((day(created_date) + isodow(date_trunc('month', created_date)) - 1) / 7.0) AS INTEGER) AS week,
  created_date, strftime(created_date, '%B') AS month, created_time, post_type, content, hashtags, post_state,
  total_views, total_comments, total_likes
FROM posts
WHERE creator_email = 'admin.korporat@corp.example' AND created_date BETWEEN DATE '2022-06-01' AND DATE '2022-06-15'
"""

POST_LABEL_SUMMARY_SQL = """
WITH r AS (SELECT label FROM posts WHERE creator_email = 'admin.korporat@corp.example'
           AND created_date BETWEEN DATE '2022-06-01' AND DATE '2022-06-15')
SELECT 'Product' AS content_label, 'Actual No Post in June' AS "column", count(*) FILTER (WHERE label = 'Product') AS posts FROM r
UNION ALL SELECT 'Network News', 'Actual No Post in June', count(*) FILTER (WHERE label = 'Network News') FROM r
UNION ALL SELECT 'Internal communication (others)', 'Actual No Post in June',
  count(*) FILTER (WHERE label IS NULL OR label NOT IN ('Product', 'Network News')) FROM r
"""
