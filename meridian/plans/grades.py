"""Student grade regression: split, encoding, closed-form fits, comparison, CV and exports.

Fits are re-aimed at scale: Spark aggregates the Gram matrix over all
training rows and the driver solves a features-by-features system.
Cross-validation needs one grouped moment pass for all folds and alphas.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian.context import job_dir
from meridian.operators.features import (
    assemble,
    collect_levels,
    holdout_split,
    kfold_split,
    one_hot_columns,
    rescaled,
)
from meridian.operators.linear import (
    gram_moments,
    linear_score,
    moment_statistics,
    residual_sse,
    restore_score,
    solve_min_norm,
    solve_ridge,
    standardise,
    standardised_moments,
    standardised_moments_raw,
    without_bias,
)
from meridian.sources.sinks import export_delimited, export_text_lines
from meridian.sources.tables import read_table

# Numeric inputs, then categorical inputs, in encoding order.
NUMERIC = ("age", "studytime", "failures", "famrel", "freetime", "goout", "dalc", "walc", "health", "absences", "g1", "g2")
CATEGORICAL = ("school", "sex", "famsize", "activities", "higher", "internet", "romantic")
TARGET = "g3"
SEED = 42
# Penalties tried by cross-validation, in report order.
CV_ALPHAS = (2.0, 1.0, 0.8, 0.1, 0.5)


@dataclass
class GradeDesign:
    """Encoded, standardised students with the statistics used to build them."""

    frame: DataFrame  # student_id, split, features, target, g3
    names: list[str]
    target_mean: float
    target_std: float
    raw: dict  # raw moments with a constant column: {0: train rows, 1: test rows}

    @property
    def dim(self) -> int:
        return len(self.names)


def split_students(students: DataFrame, seed: int = SEED) -> DataFrame:
    """(student_id, split) for labeled students (g3 not null)."""
    labeled = students.where(F.col(TARGET).isNotNull()).select("student_id")
    return holdout_split(labeled, "student_id", seed)


def raw_features(df: DataFrame, levels: dict[str, list[str]]) -> tuple[DataFrame, list[str]]:
    raw = [(c, F.col(c).cast("double")) for c in NUMERIC] + one_hot_columns(levels)
    names = [n for n, _ in raw]
    renamed = [(f"__f{i}", e) for i, (_, e) in enumerate(raw)]
    return rescaled(assemble(df, renamed), [name for name, _ in renamed[: len(NUMERIC)]]), names


def design(students: DataFrame, seed: int = SEED) -> GradeDesign:
    """Encode every student with levels and moments of the training rows only.

    Three passes: the md5-ordered split, the training levels, and one grouped
    moment pass over train and test rows that yields the standardisation
    statistics and every fit's Gram matrix at once.
    """
    split = split_students(students, seed)
    rows = students.join(split, "student_id", "left").withColumn("split", F.coalesce("split", F.lit("score")))
    train = rows.where(F.col("split") == "train")
    levels = collect_levels(train, CATEGORICAL)
    raw, names = raw_features(rows, levels)
    cols = [f"__f{i}" for i in range(len(names))]
    coded = raw.where(F.col("split").isin("train", "test")).select(
        F.when(F.col("split") == "train", F.lit(0)).otherwise(F.lit(1)).alias("__g"),
        F.array(*cols).alias("__z"), TARGET,
    )
    moments = gram_moments(coded, "__z", TARGET, len(names), bias=True, group="__g")
    mean, std, my, sy = moment_statistics(moments[0])
    feats = F.array(*[standardise(c, mean[i], std[i]) for i, c in enumerate(cols)])
    frame = raw.select(
        "student_id", "split", feats.alias("features"),
        F.when(F.col(TARGET).isNotNull(), standardise(TARGET, my, sy)).cast("double").alias("target"),
        F.col(TARGET).alias("g3"),
    )
    return GradeDesign(frame, names, my, sy, moments)


def student_grade_features(students: DataFrame, seed: int = SEED) -> DataFrame:
    d = design(students, seed)
    return d.frame.select(
        "student_id", "split", "features", "target",
        F.array(*[F.lit(n) for n in d.names]).alias("feature_names"),
    )


def _fit(d: GradeDesign, kind: str, bias: bool, penalty: float = 0.0, moments: dict | None = None) -> np.ndarray:
    if moments is None:
        std = _split_moments(d)[0]
        mm = std if bias else without_bias(std)
    else:
        mm = moments[None] if None in moments else next(iter(moments.values()))
    return solve_min_norm(mm) if kind == "ols" else solve_ridge(mm, penalty)


def _weights_frame(spark: SparkSession, d: GradeDesign, w: np.ndarray, bias: bool) -> DataFrame:
    terms = (["bias"] if bias else []) + d.names
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("weight", T.DoubleType())])
    return spark.createDataFrame([(t, float(v)) for t, v in zip(terms, w)], schema)


def grade_ols_fit(students: DataFrame, bias: bool = False) -> DataFrame:
    d = design(students)
    return _weights_frame(students.sparkSession, d, _fit(d, "ols", bias), bias)


def grade_ridge_fit(students: DataFrame, lam: float = 1.0, bias: bool = True) -> DataFrame:
    d = design(students)
    return _weights_frame(students.sparkSession, d, _fit(d, "ridge", bias, lam / 2.0), bias)


def grade_bayes_fit(students: DataFrame, alpha: float = 1.0, bias: bool = True) -> DataFrame:
    d = design(students)
    return _weights_frame(students.sparkSession, d, _fit(d, "ridge", bias, alpha), bias)


# The four linear variants compared on the test rows: (name, solver, bias, penalty on X^T X).
VARIANTS = (("linear", "ols", False, 0.0), ("ridge", "ridge", False, 0.5), ("ridge_bias", "ridge", True, 0.5), ("bayes_bias", "ridge", True, 1.0))


def _split_moments(d: GradeDesign) -> dict:
    """Standardised moments (with a bias column) of the train and test rows, from the design's raw moments."""
    return {g: standardised_moments(d.raw[0], m) for g, m in d.raw.items()}


def _variant_weights(d: GradeDesign, moments: dict | None = None) -> dict[str, tuple[np.ndarray, bool]]:
    moments = moments if moments is not None else _split_moments(d)
    with_bias = {None: moments[0]}
    plain = {None: without_bias(moments[0])}
    out = {}
    for name, kind, bias, pen in VARIANTS:
        out[name] = (_fit(d, kind, bias, pen, with_bias if bias else plain), bias)
    return out


def grade_model_comparison(students: DataFrame) -> DataFrame:
    """Test RMSE (standardised units) of each variant, from one moment pass over the test rows."""
    d = design(students)
    moments = _split_moments(d)
    weights = _variant_weights(d, moments)
    m = moments.get(1)
    rows = []
    for name, (w, bias) in weights.items():
        if m is None or m.n == 0:
            rows.append((name, None, 0))
            continue
        full = w if bias else np.concatenate([[0.0], w])
        rows.append((name, math.sqrt(max(residual_sse(m, full), 0.0) / m.n), m.n))
    return students.sparkSession.createDataFrame(rows, "model string, rmse double, n_test long")


def grade_test_predictions(students: DataFrame) -> DataFrame:
    """Test rows with the truth and each variant's prediction restored to grade units."""
    d = design(students)
    weights = _variant_weights(d)
    test = d.frame.where(F.col("split") == "test")
    preds = {
        f"pred_{name}": linear_score("features", w, bias) * F.lit(d.target_std) + F.lit(d.target_mean)
        for name, (w, bias) in weights.items()
    }
    return test.select("student_id", F.col("g3").cast("int").alias("g3"), *[e.alias(k) for k, e in preds.items()])


def grade_predictions(students: DataFrame, alpha: float = 2.0) -> DataFrame:
    """Bayesian fit (bias) on train rows, scoring the unlabeled students in grade units."""
    d = design(students)
    w = _fit(d, "ridge", True, alpha)
    score = d.frame.where(F.col("split") == "score")
    z = linear_score("features", w, True)
    return score.select("student_id", restore_score(z, d.target_mean, d.target_std).alias("predicted_g3"))


def ridge_alpha_cv(students: DataFrame, k: int = 5, alphas=CV_ALPHAS, seed: int = SEED) -> DataFrame:
    """Mean k-fold RMSE per alpha, re-standardising on each fold's training rows.

    One grouped pass collects raw moments (with a constant column) per fold;
    each fold's training moments are the total minus the fold's, from which
    the standardised Gram matrix, the fit for every alpha and the held-out
    error are derived without touching the rows again.
    """
    labeled = students.where(F.col(TARGET).isNotNull())
    rows = kfold_split(labeled, "student_id", k, seed)
    levels = collect_levels(rows, CATEGORICAL)
    raw, names = raw_features(rows, levels)
    dim = len(names)
    raw = raw.withColumn("__z", F.array(*[F.col(f"__f{i}") for i in range(dim)]))
    per_fold = gram_moments(raw, "__z", TARGET, dim, bias=True, group="fold")
    total = sum((m.xtx for m in per_fold.values()), np.zeros((dim + 1, dim + 1)))
    total_xty = sum((m.xty for m in per_fold.values()), np.zeros(dim + 1))
    total_yty = sum(m.yty for m in per_fold.values())
    results = {a: [] for a in alphas}
    for f in range(k):
        vm = per_fold.get(f)
        if vm is None:
            continue
        tr_xtx, tr_xty, tr_yty = total - vm.xtx, total_xty - vm.xty, total_yty - vm.yty
        train_std = standardised_moments_raw(tr_xtx, tr_xty, tr_yty, tr_xtx, tr_xty, tr_yty)
        valid_std = standardised_moments_raw(tr_xtx, tr_xty, tr_yty, vm.xtx, vm.xty, vm.yty)
        for a in alphas:
            w = solve_ridge(train_std, a)
            results[a].append(math.sqrt(max(residual_sse(valid_std, w), 0.0) / valid_std.n))
    out = [(float(a), float(np.mean(v)) if v else None) for a, v in results.items()]
    return students.sparkSession.createDataFrame(out, "alpha double, mean_rmse double")


def student_kfold_assignment(students: DataFrame, k: int = 5, seed: int = SEED) -> DataFrame:
    return kfold_split(students.where(F.col(TARGET).isNotNull()).select("student_id"), "student_id", k, seed)


def run_student_holdout_split(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    return split_students(read_table(spark, base_dir, "student_records"), seed).select("student_id", "split")


def run_student_kfold_assignment(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    return student_kfold_assignment(read_table(spark, base_dir, "student_records"), k)


def run_student_grade_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return student_grade_features(read_table(spark, base_dir, "student_records"))


def run_grade_ols_fit(spark: SparkSession, base_dir: str, bias: bool = False) -> DataFrame:
    return grade_ols_fit(read_table(spark, base_dir, "student_records"), bias)


def run_grade_ridge_fit(spark: SparkSession, base_dir: str, lam: float = 1.0, bias: bool = True) -> DataFrame:
    return grade_ridge_fit(read_table(spark, base_dir, "student_records"), lam, bias)


def run_grade_bayes_fit(spark: SparkSession, base_dir: str, alpha: float = 1.0, bias: bool = True) -> DataFrame:
    return grade_bayes_fit(read_table(spark, base_dir, "student_records"), alpha, bias)


def run_grade_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return grade_model_comparison(read_table(spark, base_dir, "student_records"))


def run_ridge_alpha_cv(spark: SparkSession, base_dir: str) -> DataFrame:
    return ridge_alpha_cv(read_table(spark, base_dir, "student_records"))


def run_grade_prediction_export(spark: SparkSession, base_dir: str, export_path: str | None = None) -> DataFrame:
    """Score unlabeled students and export ``student_id<TAB>predicted_g3`` lines (fails if the path exists)."""
    preds = grade_predictions(read_table(spark, base_dir, "student_records"))
    export_text_lines(preds, ["student_id", "predicted_g3"], export_path or job_dir(spark, "grade-predictions"))
    return preds


def run_grade_test_predictions_export(
    spark: SparkSession, base_dir: str, sep: str = ",", export_path: str | None = None
) -> DataFrame:
    """Export test truth beside each variant's prediction as delimited text with a header."""
    preds = grade_test_predictions(read_table(spark, base_dir, "student_records"))
    export_delimited(preds, export_path or job_dir(spark, "grade-test-predictions"), sep=sep)
    return preds


STUDENT_HOLDOUT_SPLIT_SQL = """
WITH l AS (SELECT student_id, md5('42:' || CAST(student_id AS VARCHAR)) AS h FROM student_records WHERE g3 IS NOT NULL),
r AS (SELECT student_id, row_number() OVER (ORDER BY h, student_id) - 1 AS p, count(*) OVER () AS n FROM l)
SELECT student_id, CASE WHEN p < ceil(n * 4 / 5.0) THEN 'train' ELSE 'test' END AS split FROM r
"""

STUDENT_KFOLD_ASSIGNMENT_SQL = """
WITH l AS (SELECT student_id, md5('42:' || CAST(student_id AS VARCHAR)) AS h FROM student_records WHERE g3 IS NOT NULL),
r AS (SELECT student_id, row_number() OVER (ORDER BY h, student_id) - 1 AS p, count(*) OVER () AS n FROM l)
SELECT student_id, CAST(CASE WHEN p < 5 * (n // 5) THEN p // (n // 5) END AS INTEGER) AS fold FROM r
"""
