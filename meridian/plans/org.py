"""Organisation structure reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian.operators.hierarchy import management_chain
from meridian.sources.tables import read_table


def run_management_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    return management_chain(read_table(spark, base_dir, "employees"))
