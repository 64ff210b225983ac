"""Sinks: report tables, period slices, running summaries and text exports.

Writers never delete anything they were not asked to replace: a report
overwrite replaces exactly the target table, a period overwrite replaces only
the partitions present in the new data, and exports refuse to touch an
existing path.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.context import report_path


def report_overwrite(df: DataFrame, path: str) -> str:
    """Replace the report table at ``path`` with ``df`` (Parquet)."""
    df.write.mode("overwrite").parquet(path)
    return path


def publish_table(df: DataFrame, path: str, by: Sequence[str] = ()) -> DataFrame:
    """Replace the table at ``path`` with ``df``, in one folder per value of ``by``, and return it as stored."""
    df.write.mode("overwrite").partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def reported(name: str) -> Callable:
    """Make a job replace the table of its report and return it as stored.

    The job takes ``out_path`` as a further argument; by default the table is ``name`` in the
    folder for reports (``meridian.context.report_path``).
    """

    def wrap(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(job)
        def run(spark: SparkSession, *args, out_path: str | None = None, **options) -> DataFrame:
            return publish_table(job(spark, *args, **options), out_path or report_path(spark, name))

        return run

    return wrap


def read_version(spark: SparkSession, path: str) -> tuple[int, DataFrame | None]:
    """(number, rows) of the last complete version of the table at ``path``; (0, None) before the first."""
    try:
        number = spark.read.parquet(f"{path}/complete").agg(F.max("id")).first()[0]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, None
    return number, spark.read.parquet(f"{path}/version={number}")


def write_version(df: DataFrame, path: str, number: int) -> DataFrame:
    """Write version ``number`` of the table at ``path``, which may be derived from the one before, and return it.

    It counts as complete from a note written after it, so a run that stops halfway leaves the version
    before in force, and the next run writes the same number again.
    """
    written = publish_table(df, f"{path}/version={number}")
    df.sparkSession.range(number, number + 1, numPartitions=1).write.mode("append").parquet(f"{path}/complete")
    return written


def slice_overwrite(df: DataFrame, path: str, column: str, value: str) -> DataFrame:
    """Replace the slice ``column = value`` of the table at ``path`` by ``df``, also when ``df`` has no rows, and return it."""
    return publish_table(df, f"{path.rstrip('/')}/{column}={value}")


def period_overwrite(df: DataFrame, path: str, period_cols: Sequence[str]) -> str:
    """Replace only the period partitions present in ``df``; other periods stay untouched."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*period_cols)
        .parquet(path)
    )
    return path


def summary_update(
    spark: SparkSession, path: str, values: DataFrame, key: str, column: str, value: str
) -> DataFrame:
    """Set one period column of the running summary at ``path`` by key; returns the new version of the summary.

    Adds the column when new (0 for keys without a value), keeps every other
    column, and adds rows for new keys.
    """
    number, summary = read_version(spark, path)
    vals = values.select(F.col(key), F.col(value).cast("long").alias("__v"))
    if summary is None:
        merged = vals.select(key, F.col("__v").alias(column))
    else:
        cols = [c for c in summary.columns if c not in (key, column)]
        joined = summary.join(vals, key, "full_outer")
        filled = [F.coalesce(F.col(c), F.lit(0)).alias(c) for c in cols]
        merged = joined.select(key, *filled, F.coalesce(F.col("__v"), F.lit(0)).cast("long").alias(column))
    return write_version(merged, path, number + 1)


def export_text_lines(df: DataFrame, cols: Sequence[str], path: str, sep: str = "\t") -> str:
    """Write ``col1<sep>col2...`` lines as text; fails if ``path`` exists."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
    df.select(line.alias("value")).write.mode("errorifexists").text(path)
    return path


def export_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True) -> str:
    """Delimited text with a header row; fails if ``path`` exists."""
    df.write.mode("errorifexists").option("header", header).option("sep", sep).csv(path)
    return path
