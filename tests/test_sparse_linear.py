"""Fits with one weight per value against dense solutions, and attributes with very many values."""

from __future__ import annotations

import numpy as np
import pytest

from meridian.operators import sparse_linear
from meridian.operators.sparse_linear import conjugate_gradients, sparse_ridge
from meridian.plans.reach import SINGLE, run_post_reach_drivers

SCHEMA = "terms array<struct<feature string, value string>>, y double"


def test_solver_equals_a_dense_one_also_for_singular_systems():
    draw = np.random.default_rng(2)
    x = draw.normal(size=(60, 12)) * np.logspace(0, 4, 12)
    gram, y = x.T @ x, draw.normal(size=60)
    assert np.allclose(conjugate_gradients(gram.dot, x.T @ y, np.diag(gram)), np.linalg.lstsq(x, y)[0], rtol=1e-8)
    twice = np.hstack([x, x])
    gram = twice.T @ twice
    w = conjugate_gradients(gram.dot, twice.T @ y, np.diag(gram))
    assert np.allclose(twice @ w, x @ np.linalg.lstsq(x, y)[0], atol=1e-8) and np.allclose(w[:12], w[12:])


def _terms(post) -> set[tuple]:
    tags = {tag for tag in (post.hashtags or "").split(" ") if tag}
    return {("bias", None), *((c, post[c]) for c in SINGLE if post[c] is not None), *(("hashtag", t) for t in tags)}


@pytest.mark.parametrize("dense_terms", [0, sparse_linear.DENSE_TERMS])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reach_equals_a_dense_fit(spark, data_root, folder, dense_terms, monkeypatch):
    monkeypatch.setattr(sparse_linear, "DENSE_TERMS", dense_terms)
    posts = spark.read.parquet(f"{data_root}/{folder}/posts.parquet").collect()
    terms = sorted(set().union(*map(_terms, posts)), key=str)
    place = {term: k for k, term in enumerate(terms)}
    x, y = np.zeros((len(posts), len(terms))), np.array([p.total_views for p in posts], dtype=float)
    for row, post in zip(x, posts):
        row[[place[t] for t in _terms(post)]] = 1
    expected = np.linalg.solve(x.T @ x + 0.5 * np.eye(len(terms)), x.T @ y)
    got = {(r.feature, r.value): (r.posts, r.weight) for r in run_post_reach_drivers(spark, f"{data_root}/{folder}").collect()}
    assert got.keys() == place.keys()
    assert [got[t][0] for t in terms] == x.sum(axis=0).tolist()
    assert np.allclose([got[t][1] for t in terms], expected, rtol=1e-9, atol=1e-7)


def test_products_on_spark_equal_local_ones(spark, monkeypatch):
    draw = np.random.default_rng(7)
    pairs = spark.createDataFrame([(i, j, float(draw.integers(1, 9))) for i in range(30) for j in range(30) if (i * j) % 7 == 1], "i long, j long, n double")
    x = draw.normal(size=32)
    local = sparse_linear._multiplier(pairs, 32)(x)
    monkeypatch.setattr(sparse_linear, "LOCAL_PAIRS", 0)
    assert np.allclose(sparse_linear._multiplier(pairs.repartition(5), 32)(x), local) and not local[30:].any()


def test_more_values_than_a_dense_fit_could_hold(spark):
    """Each of 10,001 values occurs twice, with a mean of its own number."""
    values = spark.range(20_002).selectExpr("id div 2 as v", "id % 2 as k")
    rows = values.selectExpr("array(named_struct('feature', 'v', 'value', cast(v as string))) as terms", "cast(v + 2 * k - 1 as double) as y")
    got = {int(r.value): r.weight for r in sparse_ridge(rows, 1.0).collect()}
    assert len(got) == 10_001 and all(abs(w - 2 * v / 3) < 1e-8 for v, w in got.items())


def test_many_authors_need_no_steps_on_spark(spark, monkeypatch):
    """Authors with and without a label; a row may also lack the author."""
    monkeypatch.setattr(sparse_linear, "_multiplier", None)
    found = [[("author", f"a{i % 40}")] * (i % 9 > 0) + [("label", f"l{i % 3}")] * (i % 2) + [("bias", None)] for i in range(200)]
    y = np.random.default_rng(5).normal(size=200)
    terms = sorted({t for own in found for t in own}, key=str)
    x = np.array([[t in own for t in terms] for own in found], dtype=float)
    expected = np.linalg.solve(x.T @ x + np.eye(len(terms)), x.T @ y)
    got = {(r.feature, r.value): (r.n, r.weight) for r in sparse_ridge(spark.createDataFrame(list(zip(found, y.tolist())), SCHEMA), 1.0).collect()}
    assert [got[t][0] for t in terms] == x.sum(axis=0).tolist() and np.allclose([got[t][1] for t in terms], expected)


def test_no_rows(spark):
    assert sparse_ridge(spark.createDataFrame([], SCHEMA)).collect() == []
