"""Edge clauses of streams, the ledger, images and sinks, on small made-up rows with results worked out by hand."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from meridian.plans.coaching import coaching_answer_coverage, run_coaching_answer_coverage
from meridian.plans.images import argmax_labels, class_probabilities
from meridian.plans.ledger import ledger_overdrafts, proposal_tally
from meridian.sources.sinks import slice_overwrite
from meridian.sources.tables import read_table
from meridian.streaming.common import append_batch, newest_rows
from meridian.streaming.keyed import run_post_engagement_stream
from meridian.streaming.ledger import ledger_balance_stream, run_ledger_balance_stream

CALLS = "company string, seq long, sender string, action string, proposal_id long, authorized boolean"


def test_streams_read_a_table_of_several_files(spark, small_dir, tmp_out):
    for name in ("posts", "ledger_calls", "companies"):
        read_table(spark, small_dir, name).repartition(3).write.parquet(os.path.join(tmp_out, f"{name}.parquet"))
    for run in (run_post_engagement_stream, run_ledger_balance_stream):
        one, several = (sorted(map(str, run(spark, folder).collect())) for folder in (small_dir, tmp_out))
        assert one and one == several


def test_a_late_vote_that_cancels_a_mint_removes_the_balance(spark, small_dir, tmp_out):
    schema = read_table(spark, small_dir, "ledger_calls").schema
    fields = ["call_id", "company", "seq", "sender", "action", "proposal_id", "token_id", "to_address", "amount"]

    def land(rows):
        frame = spark.createDataFrame(rows, "call_id long, company string, seq long, sender string, action string, proposal_id long, token_id long, to_address string, amount int")
        full = frame.select(*[(F.col(f.name) if f.name in fields else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])
        full.coalesce(1).write.mode("append").parquet(f"{tmp_out}/calls")

    one = read_table(spark, small_dir, "companies").limit(1)
    companies = one.withColumns({"company": F.lit("c"), "founder": F.lit("m"), "board": F.array(F.lit("m"))})
    stream = lambda: spark.readStream.schema(schema).parquet(f"{tmp_out}/calls")
    land([(1, "c", 5, "m", "propose", None, None, None, None), (2, "c", 6, "m", "confirm", 1, None, None, None), (3, "c", 7, "m", "reissue", 1, 9, "h", 100)])
    assert [int(r.balance) for r in ledger_balance_stream(stream(), companies, f"{tmp_out}/state").collect()] == [100]
    land([(4, "c", 1, "m", "confirm", 1, None, None, None)])  # an early vote, which marks the member as having voted
    assert ledger_balance_stream(stream(), companies, f"{tmp_out}/state").collect() == []


def test_early_votes_count_calls(spark):
    rows = [("c", 1, "m", "confirm", 1, True), ("c", 2, "m", "confirm", 1, True), ("c", 3, "n", "propose", None, True), ("c", 4, "n", "confirm", 1, True)]
    register = spark.createDataFrame([("c", 1, 3)], "company string, proposal_id long, seq long")
    companies = spark.createDataFrame([("c", ["m", "n"])], "company string, board array<string>")
    row = proposal_tally(spark.createDataFrame(rows, CALLS), register, companies).first()
    assert (row.votes, row.early_votes, row.approved) == (1, 2, False)


def test_an_empty_debit_from_a_negative_balance_is_an_overdraft(spark):
    legs = spark.createDataFrame(
        [("c", 1, 0, 1, "h", -5), ("c", 2, 0, 1, "h", 0), ("c", 3, 1, 1, "h", 2)], "company string, seq long, leg int, token_id long, holder string, amount int"
    ).withColumn("amount", F.col("amount").cast("decimal(38,0)"))
    assert sorted((r.seq, int(r.amount), int(r.balance_after)) for r in ledger_overdrafts(legs).collect()) == [(1, 5, -5), (2, 0, -5)]


def test_an_empty_slice_replaces_the_old_one(spark, tmp_out):
    rows = spark.createDataFrame([(1,), (2,)], "v long")
    for month in ("2022-05", "2022-06"):
        slice_overwrite(rows, f"{tmp_out}/t", "month", month)
    slice_overwrite(rows.limit(0), f"{tmp_out}/t", "month", "2022-06")
    assert [r.month for r in spark.read.parquet(f"{tmp_out}/t").select("month").distinct().collect()] == ["2022-05"]


def test_a_batch_that_ran_twice_counts_once(spark, tmp_out):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    assert newest_rows(spark, f"{tmp_out}/t", ["k"], rows.schema).collect() == []
    for batch, part in ((0, rows), (1, rows.where("k = 2").selectExpr("k", "'c' as v")), (1, rows.where("k = 2").selectExpr("k", "'c' as v"))):
        append_batch(part, f"{tmp_out}/t", batch)
    assert sorted(map(tuple, newest_rows(spark, f"{tmp_out}/t", ["k"], rows.schema).collect())) == [(1, "a"), (2, "c")]


def test_answer_coverage_counts_each_question_once(spark, small_dir):
    people = [(1, "Ann", "active", "r", "d"), (2, "Test B", "active", "r", "d"), (3, "Cy", "deleted", "r", "d"), (4, "Di", "pending", "r", None)]
    employees = spark.createDataFrame(people, "employee_id long, name string, state string, performance_role string, directorate string")
    rows = [(8, 1, 1, "self_review", "yes"), (8, 1, 1, "self_review", None), (8, 1, 1, "manager_review", "  "), (8, 1, 2, "manager_review", "ok")]
    rows += [(8, 1, 3, "peer_review", "x"), (8, 2, 1, "self_review", "x"), (8, 4, 1, "self_review", "a"), (8, 4, 1, "manager_review", "b")]
    answers = spark.createDataFrame(rows, "cycle_id long, reviewee_id long, question_order int, phase_type string, answer string")
    got = {r.directorate: tuple(r)[2:] for r in coaching_answer_coverage(employees, answers).collect()}
    assert got == {"d": (2, 0.5, 0.5, 0.0), None: (1, 1.0, 1.0, 1.0)}
    assert run_coaching_answer_coverage(spark, small_dir).where("both_share > least(employee_share, manager_share)").isEmpty()
