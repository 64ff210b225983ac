"""Report and model pipelines, one module per domain.

Functions named ``*_report``/``*_counts``/... take DataFrames and return one;
functions taking ``(spark, base_dir)`` read the named tables from a folder of
Parquet tables and run the pipeline end to end.
"""

# Default moment at which reports are computed (replaces a wall-clock read).
DEFAULT_AS_OF = "2022-06-15 00:00:00"
