"""Token balances kept current as ledger calls stream in, in any order and batching.

A mint's validity depends on votes and proposals that may arrive later, so
balances are not folded incrementally.  Instead every micro-batch lands its new
calls (a call id counts once, via stateful de-duplication) and recomputes the
complete ledger state of just the companies it touched from all landed calls
of those companies; those companies' balances are then appended to a table.
A company's balances are the rows of its newest batch.  Landed calls lie in
folders by a hash of the company, so a batch reads only those that it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian.context import job_dir
from meridian.operators.numbering import freeze
from meridian.plans.ledger import LedgerState, token_balances
from meridian.sources.tables import read_table
from meridian.streaming.common import BATCH_COL, append_batch, read_batches, run_to_completion, table_stream

#: Folders that landed calls are dealt into.
COMPANY_PARTS = 256

BALANCE_SCHEMA = T.StructType(
    [
        T.StructField("company", T.StringType()),
        T.StructField("token_id", T.LongType()),
        T.StructField("holder", T.StringType()),
        T.StructField("balance", T.DecimalType(38, 0)),
    ]
)


def ledger_balance_stream(stream: DataFrame, companies: DataFrame, state_dir: str) -> DataFrame:
    """(company, token_id, holder, balance) after all calls of the stream; a restart with the same folder goes on where it stopped."""
    spark = stream.sparkSession
    landed, balances = f"{state_dir}/landed_calls", f"{state_dir}/balances"
    part = F.pmod(F.xxhash64("company"), F.lit(COMPANY_PARTS)).cast("int")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumns({BATCH_COL: F.lit(batch_id).cast("long"), "part": part}).write.mode("append").partitionBy("part").parquet(landed)
        touched = freeze(batch.select("company", part.alias("part")).distinct())
        parts = [row.part for row in touched.select("part").distinct().collect()]
        history = spark.read.parquet(landed).where(F.col("part").isin(parts)).join(touched.select("company"), "company", "left_semi")
        history = freeze(history.select(*stream.columns).dropDuplicates(["call_id"]))
        # a row without a balance records each company touched: one that has lost its last holding keeps no old rows
        own = token_balances(LedgerState(companies, history).legs)
        append_batch(own.unionByName(touched.select("company"), allowMissingColumns=True), balances, batch_id)

    query = (
        stream.dropDuplicates(["call_id"])
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    rows = read_batches(spark, balances, BALANCE_SCHEMA)
    newest = rows.groupBy("company").agg(F.max(BATCH_COL).alias(BATCH_COL))
    return rows.join(newest, ["company", BATCH_COL]).where("balance is not null").select(*BALANCE_SCHEMA.names).distinct()


def run_ledger_balance_stream(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    return ledger_balance_stream(
        table_stream(spark, base_dir, "ledger_calls"),
        read_table(spark, base_dir, "companies"),
        (state_dir or job_dir(spark, "ledger-stream")).rstrip("/"),
    )
