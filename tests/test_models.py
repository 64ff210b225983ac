"""Feature preparation, closed-form fits and metrics on small hand-built rows and brute force."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meridian.operators import features
from meridian.operators.features import Standardizer, holdout_split, kfold_split, train_count
from meridian.operators.linear import gram_moments, restore_score, solve_min_norm, solve_ridge
from meridian.plans import grades, income


def _xy(spark, xs, ys):
    return spark.createDataFrame([([float(v) for v in x], float(y)) for x, y in zip(xs, ys)], "x array<double>, y double")


def test_least_squares_with_bias(spark):
    m = gram_moments(_xy(spark, [[-1], [0], [1]], [1, 2, 3]), "x", "y", 1, bias=True)[None]
    assert np.allclose(solve_min_norm(m), [2.0, 1.0])


def test_least_squares_minimum_norm_on_duplicated_column(spark):
    m = gram_moments(_xy(spark, [[-1, -1], [0, 0], [1, 1]], [1, 2, 3]), "x", "y", 2)[None]
    assert np.allclose(solve_min_norm(m), [0.5, 0.5])


def test_ridge_and_bayes_penalise_the_bias(spark):
    m = gram_moments(_xy(spark, [[-1], [0], [1]], [1, 2, 3]), "x", "y", 1, bias=True)[None]
    assert np.allclose(solve_ridge(m, 2.0 / 2.0), [1.5, 2.0 / 3.0])
    assert np.allclose(solve_ridge(m, 2.0), [1.2, 0.5])


def test_restore_rounds_half_down_and_floors_at_zero(spark):
    df = spark.createDataFrame([(10.5,), (10.51,), (-2.7,)], "z double")
    got = [r[0] for r in df.select(restore_score(F.col("z"), 0.0, 1.0)).collect()]
    assert got == [10, 11, 0]


def test_standardize_uses_training_statistics(spark):
    train = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "v double")
    std = Standardizer.fit(train, ["v"])
    test = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "v double")
    assert [r[0] for r in test.select(std.column(0)).collect()] == [-1.0, 0.0, 1.0, 2.0]


def test_a_small_spread_beside_large_values_is_kept(spark, small_dir):
    students = spark.read.parquet(f"{small_dir}/student_records.parquet")
    narrow = students.withColumn("absences", 5 + F.col("absences") * 1e-8).withColumn("age", F.lit(17))
    place = grades.NUMERIC.index("absences")
    features = {}
    for name, frame in (("wide", students), ("narrow", narrow)):
        features[name] = {r["student_id"]: r["features"] for r in grades.student_grade_features(frame).collect()}
    wide, kept = ([found[k][place] for k in sorted(found)] for found in (features["wide"], features["narrow"]))
    assert np.allclose(wide, kept, atol=1e-5) and np.std(kept) > 0.5
    assert {row[grades.NUMERIC.index("age")] for row in features["narrow"].values()} == {0.0}


def test_split_sizes_and_folds(spark):
    df = spark.range(11).withColumnRenamed("id", "k")
    assert holdout_split(df, "k").where("split = 'train'").count() == 9
    assert train_count(11, 0.8, "floor") == 8
    folds = {r["k"]: r["fold"] for r in kfold_split(spark.range(12).withColumnRenamed("id", "k"), "k", 5).collect()}
    assert [folds[k] for k in sorted(range(12), key=_place)] == [0, 0, 1, 1, 2, 2, 3, 3, 4, 4, None, None]


def _place(k: int, seed: int = 42) -> str:
    return hashlib.md5(f"{seed}:{k}".encode()).hexdigest()


@pytest.mark.parametrize("n, counted", [(0, 9), (1, 9), (4, 9), (5000, 9), (5000, 50_000)])
def test_split_is_the_beginning_of_the_sorted_hashes(spark, monkeypatch, n, counted):
    monkeypatch.setattr(features, "COUNTED_HASHES", counted)
    rows = holdout_split(spark.range(n).withColumnRenamed("id", "k"), "k", rounding="floor").collect()
    assert {r["k"] for r in rows if r["split"] == "train"} == set(sorted(range(n), key=_place)[: train_count(n, 0.8, "floor")])


def test_split_keeps_repeated_and_missing_ids_together(spark):
    rows = holdout_split(spark.createDataFrame([(7,)] * 50 + [(k,) for k in range(50)] + [(None,)] * 5, "k long"), "k").collect()
    assert len({r["split"] for r in rows if r["k"] == 7}) == 1 and {r["split"] for r in rows if r["k"] is None} == {"train"}


def test_split_membership_survives_repartitioning(spark):
    df = spark.range(200).withColumnRenamed("id", "k")
    a = {r["k"]: r["split"] for r in holdout_split(df, "k").collect()}
    b = {r["k"]: r["split"] for r in holdout_split(df.repartition(7), "k").collect()}
    assert a == b


def _brute_students(base):
    s = pd.read_parquet(f"{base}/student_records.parquet")
    lab = s[s.g3.notna()].copy()
    lab["h"] = lab.student_id.map(lambda i: hashlib.md5(f"42:{i}".encode()).hexdigest())
    lab = lab.sort_values(["h", "student_id"]).reset_index(drop=True)
    return lab


def _encode(df, levels):
    cols = [df[c].astype(float).to_numpy() for c in grades.NUMERIC]
    for c in grades.CATEGORICAL:
        for v in levels[c]:
            cols.append((df[c] == v).astype(float).to_numpy())
    return np.column_stack(cols)


def _standardise(train, other):
    m, sd = train.mean(0), train.std(0, ddof=1)
    f = lambda x: np.where(sd > 0, (x - m) / np.where(sd > 0, sd, 1.0), 0.0)
    return f(train), f(other)


def test_grade_fits_and_cv_against_numpy(spark, small_dir):
    lab = _brute_students(small_dir)
    cut = math.ceil(0.8 * len(lab))
    train, test = lab.iloc[:cut], lab.iloc[cut:]
    levels = {c: sorted(train[c].dropna().unique()) for c in grades.CATEGORICAL}
    xtr, xte = _standardise(_encode(train, levels), _encode(test, levels))
    ym, ys = train.g3.mean(), train.g3.std(ddof=1)
    ytr, yte = (train.g3.to_numpy() - ym) / ys, (test.g3.to_numpy() - ym) / ys
    ols = grades.run_grade_ols_fit(spark, small_dir).toPandas()
    assert np.allclose(ols.weight.to_numpy(), np.linalg.pinv(xtr) @ ytr, atol=1e-8)
    xb = np.hstack([np.ones((len(xtr), 1)), xtr])
    bayes = grades.run_grade_bayes_fit(spark, small_dir).toPandas()
    wb = np.linalg.solve(xb.T @ xb + np.eye(xb.shape[1]), xb.T @ ytr)
    assert np.allclose(bayes.weight.to_numpy(), wb, atol=1e-8)
    assert bayes.term.iloc[0] == "bias"
    cmp_ = grades.run_grade_model_comparison(spark, small_dir).toPandas().set_index("model")
    xbt = np.hstack([np.ones((len(xte), 1)), xte])
    assert cmp_.loc["bayes_bias", "rmse"] == pytest.approx(np.sqrt(np.mean((xbt @ wb - yte) ** 2)))
    # cross-validation: contiguous folds in split order, re-encoded and re-standardised per fold
    n, k = len(lab), 5
    q = n // k
    cv = grades.run_ridge_alpha_cv(spark, small_dir).toPandas().set_index("alpha")
    for alpha in grades.CV_ALPHAS:
        errs = []
        for f in range(k):
            val = lab.iloc[f * q:(f + 1) * q]
            tr = pd.concat([lab.iloc[: f * q], lab.iloc[(f + 1) * q:]])
            lv = {c: sorted(tr[c].dropna().unique()) for c in grades.CATEGORICAL}
            a, b = _standardise(_encode(tr, lv), _encode(val, lv))
            m_, s_ = tr.g3.mean(), tr.g3.std(ddof=1)
            ya, yb = (tr.g3.to_numpy() - m_) / s_, (val.g3.to_numpy() - m_) / s_
            A = np.hstack([np.ones((len(a), 1)), a])
            B = np.hstack([np.ones((len(b), 1)), b])
            w = np.linalg.solve(A.T @ A + alpha * np.eye(A.shape[1]), A.T @ ya)
            errs.append(np.sqrt(np.mean((B @ w - yb) ** 2)))
        assert cv.loc[alpha, "mean_rmse"] == pytest.approx(np.mean(errs), rel=1e-6)


def test_income_threshold_classifier_against_numpy(spark, small_dir):
    c = pd.read_parquet(f"{small_dir}/census_records.parquet")
    c["label"] = c.income.map(income.INCOME_LABELS)
    lab = c[c.label.notna()].copy()
    lab["h"] = lab.record_id.map(lambda i: hashlib.md5(f"42:{i}".encode()).hexdigest())
    lab = lab.sort_values(["h", "record_id"]).reset_index(drop=True)
    cut = math.ceil(0.8 * len(lab))
    levels = {col: sorted(lab[col].unique()) for col in income.CATEGORICAL}

    def enc(df):
        cols = [df[x].astype(float).to_numpy() for x in income.NUMERIC]
        for col in income.CATEGORICAL:
            for v in levels[col]:
                cols.append((df[col] == v).astype(float).to_numpy())
        return np.column_stack(cols)

    xtr, xte = _standardise(enc(lab.iloc[:cut]), enc(lab.iloc[cut:]))
    w = np.linalg.pinv(xtr) @ lab.label.iloc[:cut].to_numpy()
    want = pd.Series(xte @ w, index=lab.record_id.iloc[cut:].to_numpy())
    got = income.run_income_threshold_classifier(spark, small_dir).toPandas().set_index("record_id")
    assert len(got) == len(want)
    assert np.allclose(got.loc[want.index, "score"].to_numpy(), want.to_numpy(), atol=1e-8)
    assert ((got.score > 0.75).astype(int) == got.predicted).all()
    # four linear variants on the standardised label, test RMSE in standardised units
    ytr = lab.label.iloc[:cut].to_numpy()
    m_, s_ = ytr.mean(), ytr.std(ddof=1)
    ztr, zte = (ytr - m_) / s_, (lab.label.iloc[cut:].to_numpy() - m_) / s_
    btr = np.hstack([np.ones((len(xtr), 1)), xtr])
    bte = np.hstack([np.ones((len(xte), 1)), xte])
    fits = {
        "linear": (xte, np.linalg.pinv(xtr) @ ztr),
        "ridge": (xte, np.linalg.solve(xtr.T @ xtr + 0.5 * np.eye(xtr.shape[1]), xtr.T @ ztr)),
        "ridge_bias": (bte, np.linalg.solve(btr.T @ btr + 0.5 * np.eye(btr.shape[1]), btr.T @ ztr)),
        "bayes_bias": (bte, np.linalg.solve(btr.T @ btr + np.eye(btr.shape[1]), btr.T @ ztr)),
    }
    cmp_ = income.run_income_model_comparison(spark, small_dir).toPandas().set_index("model")
    for name, (x, w) in fits.items():
        assert cmp_.loc[name, "rmse"] == pytest.approx(np.sqrt(np.mean((x @ w - zte) ** 2)), rel=1e-6), name


def test_stratified_folds_balance_each_class(spark):
    from meridian.operators.features import stratified_folds

    rows = [(i, 1 if i % 4 == 0 else 0) for i in range(103)]
    df = spark.createDataFrame(rows, "id long, label int")
    got = stratified_folds(df, "label", "id", k=5).toPandas()
    counts = got.groupby(["label", "fold"]).size().unstack()
    assert (counts.max(axis=1) - counts.min(axis=1) <= 1).all()
    assert len(got) == 103


def test_income_report_and_confusion_agree_with_scores(spark, small_dir):
    rows = income.scored_rows(read_census(spark, small_dir)).toPandas()
    conf = income.run_income_confusion_matrix(spark, small_dir).toPandas()
    for (split, label, pred), n in conf.set_index(["split", "label", "predicted"])["rows"].items():
        part = rows[rows.split == split]
        assert n == ((part.label == label) & (part.predicted == pred)).sum()
    test = rows[rows.split == "test"]
    rep = income.run_income_classification_report(spark, small_dir).toPandas().set_index("row_label")
    tp = ((test.label == 1) & (test.predicted == 1)).sum()
    pp, ap = (test.predicted == 1).sum(), (test.label == 1).sum()
    assert rep.loc["1", "precision"] == pytest.approx(tp / pp if pp else 0.0)
    assert rep.loc["1", "recall"] == pytest.approx(tp / ap if ap else 0.0)
    assert rep.loc["accuracy", "support"] == len(test)
    acc = income.run_income_classifier_accuracy(spark, small_dir).first()
    assert acc["accuracy"] == pytest.approx((test.label == test.predicted).mean())


def read_census(spark, base):
    from meridian.sources.tables import read_table

    return read_table(spark, base, "census_records")
