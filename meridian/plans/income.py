"""Census income: labelled rows, least-squares threshold classifier and its evaluation."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators.features import assemble, collect_levels, holdout_split, one_hot_columns, rescaled
from meridian.operators.linear import moment_statistics, standardise, standardised_moments
from meridian.operators.linear import gram_moments, linear_score, residual_sse, solve_min_norm, solve_ridge, without_bias
from meridian.operators.metrics import (
    classification_report,
    column_stats,
    confusion_counts,
    pr_curve,
    roc_auc,
    roc_curve,
)
from meridian.sources.tables import read_table

NUMERIC = ("age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week")
CATEGORICAL = ("workclass", "marital_status", "occupation", "relationship", "race", "sex", "native_country")
# Income labels as stored (leading blank; the test file adds a trailing dot) and their class.
INCOME_LABELS = {" <=50K": 0.0, " <=50K.": 0.0, " >50K": 1.0, " >50K.": 1.0}
THRESHOLD = 0.75
SEED = 42

ROW_COLUMNS = (
    "record_id", "source_file", "age", "workclass", "fnlwgt", "education_num", "marital_status", "occupation",
    "relationship", "race", "sex", "capital_gain", "capital_loss", "hours_per_week", "native_country",
)


def income_label(col: str = "income"):
    expr = None
    for text, cls in INCOME_LABELS.items():
        expr = F.when(F.col(col) == text, F.lit(cls)) if expr is None else expr.when(F.col(col) == text, F.lit(cls))
    return expr.otherwise(F.lit(None).cast("double"))


def census_income_rows(census: DataFrame) -> DataFrame:
    """Both source files as one table, text kept as stored, income recoded to 0/1 (else NULL)."""
    return census.select(*ROW_COLUMNS, income_label().alias("label"))


def census_column_stats(census: DataFrame) -> DataFrame:
    return column_stats(census, NUMERIC)


def income_design(census: DataFrame, seed: int = SEED):
    """Labelled rows split 80/20, encoded with levels of all labelled rows, standardised on train rows.

    One grouped moment pass over the raw encoded rows gives the training
    statistics and the train / test moments every fit needs.  Returns
    (frame with record_id, split, features, label, zlabel; dimension;
    standardised moments {0: train, 1: test}; label mean; label deviation).
    """
    labeled = census_income_rows(census).where(F.col("label").isNotNull())
    rows = holdout_split(labeled, "record_id", seed)
    levels = collect_levels(rows, CATEGORICAL)
    raw = [(c, F.col(c).cast("double")) for c in NUMERIC] + one_hot_columns(levels)
    staged = rescaled(assemble(rows, [(f"__f{i}", e) for i, (_, e) in enumerate(raw)]), [f"__f{i}" for i in range(len(NUMERIC))])
    cols = [f"__f{i}" for i in range(len(raw))]
    coded = staged.select(
        F.when(F.col("split") == "train", F.lit(0)).otherwise(F.lit(1)).alias("__g"), F.array(*cols).alias("__z"), "label"
    )
    rawm = gram_moments(coded, "__z", "label", len(cols), bias=True, group="__g")
    tr = rawm[0]
    std = {g: standardised_moments(tr, m) for g, m in rawm.items()}
    mean, sd, my, sy = moment_statistics(tr)
    frame = staged.select(
        "record_id", "split", F.array(*[standardise(c, mean[i], sd[i]) for i, c in enumerate(cols)]).alias("features"),
        "label", standardise("label", my, sy).alias("zlabel"),
    )
    return frame, len(cols), std, my, sy


def scored_rows(census: DataFrame, seed: int = SEED) -> DataFrame:
    """Train and test rows with the least-squares score (no bias, raw 0/1 label) and the thresholded class.

    On the training rows the standardised features sum to zero, so the fit to
    the raw label is the fit to the standardised label scaled by its deviation.
    """
    frame, dim, std, _, sy = income_design(census, seed)
    w = solve_min_norm(without_bias(std[0])) * sy
    score = linear_score("features", w)
    return frame.select(
        "record_id", "split", score.alias("score"),
        F.when(score > THRESHOLD, F.lit(1)).otherwise(F.lit(0)).alias("predicted"), "label",
    )


def income_threshold_classifier(census: DataFrame) -> DataFrame:
    return scored_rows(census).where(F.col("split") == "test").select("record_id", "score", "predicted", "label")


def income_classifier_accuracy(census: DataFrame) -> DataFrame:
    test = income_threshold_classifier(census)
    return test.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("predicted").cast("double") == F.col("label")).cast("double")).alias("accuracy"),
    )


def income_confusion_matrix(census: DataFrame) -> DataFrame:
    rows = scored_rows(census)
    grid = confusion_counts(rows, "label", "predicted", [0, 1], by=["split"])
    return grid.select("split", "label", "predicted", "rows")


def income_classification_report(census: DataFrame) -> DataFrame:
    test = income_threshold_classifier(census)
    return classification_report(confusion_counts(test, "label", "predicted", [0, 1]), [0, 1])


def income_roc_curve(census: DataFrame) -> DataFrame:
    return roc_curve(income_threshold_classifier(census), "label", "score")


def income_roc_auc(census: DataFrame) -> DataFrame:
    return roc_auc(income_threshold_classifier(census), "label", "score")


def income_pr_curve(census: DataFrame) -> DataFrame:
    return pr_curve(income_threshold_classifier(census), "label", "score")


# Linear variants on the standardised label: (name, bias, penalty on X^T X or None for minimum norm).
VARIANTS = (("linear", False, None), ("ridge", False, 0.5), ("ridge_bias", True, 0.5), ("bayes_bias", True, 1.0))


def income_model_comparison(census: DataFrame) -> DataFrame:
    """Test RMSE of four linear variants on the standardised label, from moment passes only."""
    _, dim, moments, _, _ = income_design(census)
    biased = moments[0]
    plain = without_bias(biased)
    test = moments.get(1)
    out = []
    for name, bias, pen in VARIANTS:
        m = biased if bias else plain
        w = solve_min_norm(m) if pen is None else solve_ridge(m, pen)
        full = w if bias else np.concatenate([[0.0], w])
        out.append((name, math.sqrt(max(residual_sse(test, full), 0.0) / test.n) if test and test.n else None))
    return census.sparkSession.createDataFrame(out, "model string, rmse double")


def _runner(fn):
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        return fn(read_table(spark, base_dir, "census_records"))

    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = f"Read ``census_records`` from ``base_dir`` and compute {fn.__name__}."
    return run


run_census_income_rows = _runner(census_income_rows)
run_census_column_stats = _runner(census_column_stats)
run_income_threshold_classifier = _runner(income_threshold_classifier)
run_income_classifier_accuracy = _runner(income_classifier_accuracy)
run_income_confusion_matrix = _runner(income_confusion_matrix)
run_income_classification_report = _runner(income_classification_report)
run_income_roc_curve = _runner(income_roc_curve)
run_income_roc_auc = _runner(income_roc_auc)
run_income_pr_curve = _runner(income_pr_curve)
run_income_model_comparison = _runner(income_model_comparison)


CENSUS_INCOME_ROWS_SQL = """
SELECT record_id, source_file, age, workclass, fnlwgt, education_num, marital_status, occupation, relationship,
  race, sex, capital_gain, capital_loss, hours_per_week, native_country,
  CASE WHEN income IN (' <=50K', ' <=50K.') THEN 0.0 WHEN income IN (' >50K', ' >50K.') THEN 1.0 END AS label
FROM census_records
"""

CENSUS_COLUMN_STATS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS n, avg({c}) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS stddev FROM census_records"
    for c in NUMERIC
)
