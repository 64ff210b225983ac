"""Stream sources, tables of micro-batches and run helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH_COL = "_batch_id"


def folder_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files in ``folder`` matching ``glob`` as a stream, with a declared schema."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``<base_dir>/<name>.parquet``, one file or a folder of part files, as a stream."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    table = spark.read.parquet(path)
    if all(file.endswith(f"/{name}.parquet") for file in table.inputFiles()):
        return folder_stream(spark, base_dir, table.schema, f"{name}.parquet", max_files_per_trigger)
    return folder_stream(spark, path, table.schema, "*.parquet", max_files_per_trigger)


def _read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append the rows of a micro-batch to the table at ``path``."""
    df.withColumn(BATCH_COL, F.lit(batch_id).cast("long")).write.mode("append").parquet(path)


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All appended rows with the number of their micro-batch; none before the first append."""
    table = _read_if_written(spark, path)
    return spark.createDataFrame([], schema).withColumn(BATCH_COL, F.lit(0).cast("long")) if table is None else table


def newest_rows(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """The row of the newest micro-batch for each key; those of a batch that ran twice are equal and count once."""
    table = read_batches(spark, path, schema)
    values = [c for c in schema.fieldNames() if c not in keys]
    best = table.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_COL).alias("newest"))
    return best.select(*[F.col(c) if c in keys else F.col(f"newest.{c}") for c in schema.fieldNames()])


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def start_update_stream(
    agg: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None], available_now: bool = True
) -> StreamingQuery:
    writer = agg.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
