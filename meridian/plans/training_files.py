"""Load delimited training files into typed tables, with control totals to compare with the sender's."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.plans.images import N_BINARY_FEATURES
from meridian.sources.delimited import csv_headerless, csv_scan, numeric_matrix_scan
from meridian.sources.sinks import publish_table

# Columns of the census files, which have no header, by position.
CENSUS_FIELDS = (
    "age int, workclass string, fnlwgt int, education string, education_num int, marital_status string, "
    "occupation string, relationship string, race string, sex string, capital_gain int, capital_loss int, "
    "hours_per_week int, native_country string, income string"
)
STUDENT_FIELDS = (
    "student_id long, school string, sex string, famsize string, activities string, higher string, internet string, "
    "romantic string, age int, studytime int, failures int, famrel int, freetime int, goout int, dalc int, walc int, "
    "health int, absences int, g1 int, g2 int, g3 int"
)


def file_totals(loaded: DataFrame, name: Column, missing: Column, control: str) -> DataFrame:
    """(file, rows, missing, control_total) of the records of each file."""
    return loaded.groupBy(name.alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(missing).cast("long").alias("missing"), F.sum(control).cast("long").alias("control_total")
    )


def load_training_files(spark: SparkSession, in_dir: str, out_dir: str) -> DataFrame:
    """Load ``census_train``, ``census_test``, ``students`` and ``matrix`` from ``in_dir``; return one row of totals per file.

    The census files become one table with the file's name in ``source_file``;
    ``census_test`` starts with a banner line.  An empty or unreadable number is
    NULL and its record stays.  The tables ``census``, ``students`` and ``matrix``
    under ``out_dir`` are replaced.  A file without records has no row.
    """
    train = csv_headerless(spark, f"{in_dir}/census_train", CENSUS_FIELDS, line_breaks=True)
    test = csv_headerless(spark, f"{in_dir}/census_test", CENSUS_FIELDS, skip_first_line=True, line_breaks=True)
    both = train.withColumn("source_file", F.lit("train")).unionByName(test.withColumn("source_file", F.lit("test")))
    census = publish_table(both, f"{out_dir}/census")
    students = publish_table(csv_scan(spark, f"{in_dir}/students", STUDENT_FIELDS, line_breaks=True), f"{out_dir}/students")
    matrix = publish_table(numeric_matrix_scan(spark, f"{in_dir}/matrix", N_BINARY_FEATURES), f"{out_dir}/matrix")

    def nulls(table: DataFrame) -> Column:
        return reduce(Column.__add__, [F.col(c).isNull().cast("long") for c in table.columns])

    empty_features = F.size(F.filter("features", lambda v: v.isNull()))
    return reduce(
        DataFrame.unionByName,
        [
            file_totals(census, F.concat(F.lit("census_"), "source_file"), nulls(census), "age"),
            file_totals(students, F.lit("students"), nulls(students), "absences"),
            file_totals(matrix, F.lit("matrix"), nulls(matrix) + empty_features, "label"),
        ],
    )
