"""Delimited text sources read with declared schemas (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _reader(spark: SparkSession, sep: str, header: bool, line_breaks: bool) -> DataFrameReader:
    """Quotes inside quoted cells are doubled; blanks at either end of a cell belong to it."""
    return spark.read.options(sep=sep, header=header, multiLine=line_breaks, quote='"', escape='"')


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",", line_breaks: bool = False) -> DataFrame:
    """CSV with a header line, typed by ``schema``; a cell that does not parse is NULL.

    With ``line_breaks`` quoted cells may span lines; each file is then read by one task.
    """
    return _reader(spark, sep, True, line_breaks).schema(schema).csv(path)


def csv_headerless(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    skip_first_line: bool = False,
    sep: str = ",",
    line_breaks: bool = False,
) -> DataFrame:
    """Headerless CSV named by position.

    ``skip_first_line`` drops a banner line at the top of the file (read as a
    header line and discarded).
    """
    return _reader(spark, sep, skip_first_line, line_breaks).schema(schema).csv(path)


def numeric_matrix_scan(spark: SparkSession, path: str, width: int, label: str = "label", skip_first_line: bool = True) -> DataFrame:
    """All-numeric CSV with a header line: the first ``width`` cells become a feature array, the next one the label.

    Cells that do not parse become NULL elements instead of failing the read.
    """
    names = [f"c{i}" for i in range(width + 1)]
    raw = spark.read.schema(T.StructType([T.StructField(n, T.StringType()) for n in names])).option("header", skip_first_line).csv(path)
    feats = F.array(*[F.col(n).try_cast("double") for n in names[:width]])
    return raw.select(feats.alias("features"), F.col(names[width]).try_cast("double").alias(label))
