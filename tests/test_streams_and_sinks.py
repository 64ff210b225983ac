"""Streaming restarts, late and repeated rows, and sink round trips in fresh folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from meridian.plans.posts import post_label_summary
from meridian.plans.stats import merge_goal_stats, newest_per_user_year, stat_payload_rows_with_quarantine
from meridian.sources.delimited import csv_headerless
from meridian.sources.sinks import export_delimited, export_text_lines, period_overwrite, read_version, report_overwrite, summary_update
from meridian.sources.tables import read_table
from meridian.streaming.common import folder_stream
from meridian.streaming.keyed import activity_daily_stream, goal_latest_update_stream, stat_payload_stream_ingest
from meridian.streaming.ledger import ledger_balance_stream
from meridian.plans.ledger import LedgerState, token_balances
from compare import assert_same_rows


def _split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` separate arrivals (file sets) into ``folder``; returns the subfolders."""
    chunks = df.withColumn("__part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    dirs = []
    for p in range(parts):
        d = os.path.join(folder, f"arrival_{p}")
        chunks.where(F.col("__part") == p).drop("__part").write.parquet(d)
        dirs.append(d)
    return dirs


def _stage(dirs, upto, landing):
    """Hard-link the files of the first ``upto`` arrivals into the stream's landing folder."""
    for d in dirs[:upto]:
        for f in os.listdir(d):
            if f.endswith(".parquet"):
                dst = os.path.join(landing, f"{os.path.basename(d)}-{f}")
                if not os.path.exists(dst):
                    os.link(os.path.join(d, f), dst)


def _restart_run(spark, table, job, parts=3, repeat=True):
    root = tempfile.mkdtemp(prefix="meridian-stream-")
    if repeat:
        table = table.unionByName(table.limit(50))  # repeated rows arriving in a later file
    dirs = _split_into_files(table, os.path.join(root, "arrivals"), parts)
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    state = os.path.join(root, "state")
    results = []
    for upto in range(1, parts + 1):
        _stage(dirs, upto, landing)
        results.append(job(folder_stream(spark, landing, table.schema), state))
    return results[-1]


def test_goal_stream_restarts_without_double_counting(spark, small_dir):
    goals = read_table(spark, small_dir, "goals")
    got = _restart_run(spark, goals, goal_latest_update_stream, repeat=False).toPandas()
    want = goals.groupBy("goal_id").agg(
        F.min("owner_id").alias("owner_id"), F.max("last_updated_at").alias("last_updated_at"),
        F.array_sort(F.collect_set("followers")).alias("followers"), F.count(F.lit(1)).alias("rows"),
    ).toPandas()
    assert_same_rows(got, want)


def test_activity_stream_drops_late_repeats(spark, odd_dir):
    act = read_table(spark, odd_dir, "activity_counts")
    got = _restart_run(spark, act, activity_daily_stream).toPandas()
    d = act.distinct()
    want = d.groupBy("activity_date", "directorate").agg(
        F.countDistinct("user_id").alias("active_users"), F.count(F.lit(1)).alias("rows"),
        F.sum(F.coalesce("update_goal", F.lit(0)) + F.coalesce("update_task", F.lit(0))).alias("updates"),
    ).toPandas()
    assert_same_rows(got, want)


def test_stat_stream_keeps_newest_whatever_the_order(spark, odd_dir):
    payloads = read_table(spark, odd_dir, "goal_stat_payloads")
    got = _restart_run(spark, payloads, stat_payload_stream_ingest, repeat=False).toPandas()
    rows, _ = stat_payload_rows_with_quarantine(payloads)
    want = newest_per_user_year(rows).select("period_year", "user_id", "weight", "percentage", "fetched_at").toPandas()
    assert_same_rows(got, want)


def test_ledger_stream_equals_batch_balances(spark, small_dir):
    calls = read_table(spark, small_dir, "ledger_calls")
    companies = read_table(spark, small_dir, "companies")
    got = _restart_run(spark, calls, lambda s, st: ledger_balance_stream(s, companies, st)).toPandas()
    want = token_balances(LedgerState(companies, calls).legs).toPandas()
    assert_same_rows(got, want)


def test_stat_merge_is_idempotent(spark, odd_dir):
    rows, quarantine = stat_payload_rows_with_quarantine(read_table(spark, odd_dir, "goal_stat_payloads"))
    assert quarantine.count() > 0
    once = newest_per_user_year(rows)
    twice = merge_goal_stats(once, newest_per_user_year(rows))
    assert_same_rows(once.toPandas(), twice.toPandas())


def test_report_and_period_overwrite(spark, tmp_out):
    path = os.path.join(tmp_out, "report")
    report_overwrite(spark.range(5), path)
    report_overwrite(spark.range(3), path)
    assert spark.read.parquet(path).count() == 3
    months = spark.createDataFrame([("2022-05", 1), ("2022-06", 2)], "month string, v long")
    ppath = os.path.join(tmp_out, "posts")
    period_overwrite(months, ppath, ["month"])
    period_overwrite(spark.createDataFrame([("2022-06", 9), ("2022-06", 8)], "month string, v long"), ppath, ["month"])
    got = sorted((r["month"], r["v"]) for r in spark.read.parquet(ppath).collect())
    assert got == [("2022-05", 1), ("2022-06", 8), ("2022-06", 9)]


def test_summary_update_adds_and_sets_a_month(spark, tmp_out, small_dir):
    counts = post_label_summary(read_table(spark, small_dir, "posts").limit(0).select("label"))
    path = os.path.join(tmp_out, "summary")
    summary_update(spark, path, counts, "content_label", "Actual No Post in May", "posts")
    june = spark.createDataFrame([("Product", 4), ("New label", 2)], "content_label string, posts long")
    second = summary_update(spark, path, june, "content_label", "Actual No Post in June", "posts")
    rows = {r["content_label"]: r.asDict() for r in second.collect()}
    assert rows["Product"]["Actual No Post in June"] == 4
    assert rows["Network News"]["Actual No Post in June"] == 0
    assert rows["New label"]["Actual No Post in May"] == 0
    spark.range(3).write.parquet(os.path.join(path, "version=3"))  # left by a run that stopped before it was complete
    again = summary_update(spark, path, june, "content_label", "Actual No Post in June", "posts")
    assert {r["content_label"]: r.asDict() for r in again.collect()} == rows
    assert read_version(spark, path)[0] == 3


def test_exports_refuse_existing_paths(spark, tmp_out):
    df = spark.createDataFrame([(1, 10), (2, 11)], "student_id long, predicted_g3 long")
    p = os.path.join(tmp_out, "pred")
    export_text_lines(df, ["student_id", "predicted_g3"], p)
    assert sorted(r[0] for r in spark.read.text(p).collect()) == ["1\t10", "2\t11"]
    with pytest.raises(Exception):
        export_text_lines(df, ["student_id", "predicted_g3"], p)
    q = os.path.join(tmp_out, "csv")
    export_delimited(df, q, sep=";")
    back = spark.read.option("header", True).option("sep", ";").csv(q)
    assert back.columns == ["student_id", "predicted_g3"] and back.count() == 2


def test_headerless_census_file_with_banner(spark, tmp_out, small_dir):
    from pyspark.sql import types as T

    census = read_table(spark, small_dir, "census_records").where("source_file = 'test'")
    cols = ["age", "workclass", "fnlwgt", "education", "education_num", "marital_status", "occupation",
            "relationship", "race", "sex", "capital_gain", "capital_loss", "hours_per_week", "native_country", "income"]
    path = os.path.join(tmp_out, "adult.test")
    lines = census.select(F.concat_ws(",", *[F.col(c).cast("string") for c in cols]).alias("value"))
    banner = spark.createDataFrame([("|1x3 Cross validator",)], "value string")
    banner.unionByName(lines).coalesce(1).write.text(path)
    schema = T.StructType([T.StructField(c, census.schema[c].dataType) for c in cols])
    back = csv_headerless(spark, path, schema, skip_first_line=True)
    assert back.count() == census.count()
    assert back.where(F.col("income").startswith(" ")).count() == census.count()


def test_post_report_slice_replaced_and_summary_upserted(spark, small_dir, tmp_out):
    from meridian.plans.posts import (author_month_posts, monthly_post_report, publish_monthly_post_report,
                                      publish_post_label_summary)

    posts = read_table(spark, small_dir, "posts")
    table = os.path.join(tmp_out, "post_report")
    may = monthly_post_report(posts, "2022-05-20 00:00:00")
    june = monthly_post_report(posts, "2022-06-15 00:00:00")
    publish_monthly_post_report(may, table, "2022-05-20 00:00:00")
    publish_monthly_post_report(june, table, "2022-06-15 00:00:00")
    publish_monthly_post_report(june.limit(1), table, "2022-06-15 00:00:00")
    stored = spark.read.parquet(table)
    assert stored.where("report_month = '2022-05'").count() == may.count()
    assert stored.where("report_month = '2022-06'").count() == min(1, june.count())
    c1 = post_label_summary(author_month_posts(posts, "2022-05-20 00:00:00"), "2022-05-20 00:00:00")
    s1 = publish_post_label_summary(spark, c1, os.path.join(tmp_out, "sum"))
    c2 = post_label_summary(author_month_posts(posts, "2022-06-15 00:00:00"), "2022-06-15 00:00:00")
    s2 = publish_post_label_summary(spark, c2, os.path.join(tmp_out, "sum"))
    assert set(s2.columns) == {"content_label", "Actual No Post in May", "Actual No Post in June"}
    assert s1.count() == 3 and s2.count() == 3


def test_payload_numbers_and_quarantine(spark):
    # payloads below are made up for the test, including the malformed ones
    rows = [
        (1, 2021, 3, '{"query_result": {"data": {"rows": [{"User ID": 7, "Total Parent Weight": "12.5", '
                     '"Total Parent Percentage": null}, {"User ID": "8.0", "Total Parent Weight": " 3 ", '
                     '"Total Parent Percentage": "NaN"}, {"User ID": "x", "Total Parent Weight": true, '
                     '"Total Parent Percentage": 1e2}, {"User ID": 9.5}]}}}'),
        (2, 2021, 4, '{"job": {"status": 4, "error": "query timed out"}}'),
        (3, 2021, 3, None),
        (4, 2021, 3, '{"query_result": {"data": {"rows": {"User ID": 1}}}}'),
        (5, 2021, 3, 'not json'),
    ]
    df = spark.createDataFrame(
        [(pid, 1, y, None, st, p) for pid, y, st, p in rows],
        "payload_id long, query_id long, period_year int, fetched_at timestamp_ntz, job_status int, payload string",
    )
    good, bad = stat_payload_rows_with_quarantine(df)
    got = [(r["user_id"], r["weight"], r["percentage"]) for r in good.orderBy("element_index").collect()]
    assert got == [(7, 12.5, None), (8, 3.0, None), (None, None, 100.0), (None, None, None)]
    assert {r["payload_id"]: r["reason"] for r in bad.collect()} == {
        2: "failed fetch", 3: "missing payload", 4: "rows is not an array", 5: "no rows array",
    }


def test_csv_sources_round_trip(spark, small_dir, tmp_out):
    from pyspark.sql import types as T

    from meridian.plans.images import binary_feature_matrix
    from meridian.sources.delimited import csv_scan, numeric_matrix_scan

    rows = binary_feature_matrix(read_table(spark, small_dir, "embeddings")).where("label IS NOT NULL")
    flat = rows.select(*[F.col("features")[i].alias(f"f{i}") for i in range(30)], F.col("label").cast("double"))
    path = os.path.join(tmp_out, "matrix")
    flat.write.option("header", True).csv(path)
    back = numeric_matrix_scan(spark, path, 30)
    assert back.count() == rows.count()
    assert back.agg(F.sum("label")).first()[0] == rows.agg(F.sum("label")).first()[0]
    hpath = os.path.join(tmp_out, "with_header")
    flat.write.option("header", True).csv(hpath)
    schema = T.StructType([T.StructField(c, T.DoubleType()) for c in flat.columns])
    assert csv_scan(spark, hpath, schema).count() == rows.count()


def test_feedback_run_writes_both_tables(spark, small_dir, tmp_out):
    from meridian.plans.daily import daily_feedback_report_run

    out = {r["table"]: r["rows"] for r in daily_feedback_report_run(spark, small_dir, os.path.join(tmp_out, "fb")).collect()}
    ratings = read_table(spark, small_dir, "feedback_ratings")
    assert out["unrated_answers"] == ratings.where("rating IS NULL").count()
    assert out["feedback_summary"] == ratings.where("rating IS NOT NULL").select(
        "reviewee_id", "reviewee_name", "reviewee_email", "reviewer").distinct().count()


def test_goal_stats_publish_merges_and_is_repeatable(spark, odd_dir, tmp_out):
    from meridian.plans.stats import publish_goal_stats

    payloads = read_table(spark, odd_dir, "goal_stat_payloads")
    ids = sorted(r[0] for r in payloads.select("payload_id").collect())
    cut = ids[len(ids) // 2]
    # the later fetch wave is merged into the table built from the earlier one
    old, new = payloads.where(F.col("payload_id") < cut), payloads.where(F.col("payload_id") >= cut)
    v1 = publish_goal_stats(spark, old, os.path.join(tmp_out, "stats"))
    v2 = publish_goal_stats(spark, new, os.path.join(tmp_out, "stats"))
    again = publish_goal_stats(spark, new, os.path.join(tmp_out, "stats"))
    whole, _ = stat_payload_rows_with_quarantine(payloads)
    assert_same_rows(v2.toPandas(), newest_per_user_year(whole).toPandas())
    assert_same_rows(again.toPandas(), v2.toPandas())
    assert v1.count() > 0
