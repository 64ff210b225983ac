"""Whitened components against a dense solver, exact sums, and odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from meridian.llm.whitening import STEPS, principal_components, run_whitened_embeddings, whitened_components

SCHEMA = "vec_id long, embedding array<float>, n string, component string"


@pytest.mark.parametrize("values", [[5.0, 3.0, 1.0], [2.0, 2.0, 2.0], [7.0, 7.0, 1.0, 1.0, 0.0], [0.0, 0.0], list(np.logspace(0, -10, 40)), [4.0]])
def test_components_solve_the_eigenproblem_also_for_repeated_and_zero_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))[0]
    matrix = (turn * values) @ turn.T
    found, vectors = principal_components((matrix + matrix.T) / 2)
    assert np.allclose(found, sorted(values, reverse=True), rtol=0, atol=1e-13 * max(*values, 1))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), rtol=0, atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, rtol=0, atol=1e-12 * max(*values, 1))


def expected(vectors: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deviations, absolute whitened values and explained shares by plain arrays."""
    fixed = np.floor(STEPS * vectors).astype(np.int64)
    apart = len(fixed) * fixed - fixed.sum(axis=0)
    centred = apart / len(fixed)
    values, turned = np.linalg.eigh(centred.T @ centred / len(fixed))
    values, turned = values[::-1][:components], turned[:, ::-1][:, :components]
    return (apart**2).sum(axis=1), np.abs(centred @ turned / np.sqrt(values)), values / np.trace(centred.T @ centred / len(fixed))


def test_components_of_a_table_equal_a_dense_solver(spark, small_dir):
    rows = run_whitened_embeddings(spark, small_dir).toPandas()
    table = spark.read.parquet(f"{small_dir}/embeddings.parquet").orderBy("vec_id").toPandas()
    deviation, whitened, explained = expected(np.array(table["embedding"].tolist(), dtype=float), 32)
    rows = rows.sort_values(["vec_id", "component"])
    assert rows["component"].tolist() == list(range(1, 33)) * len(table)
    assert rows["deviation"].tolist() == np.repeat(deviation, 32).tolist()
    assert np.allclose(rows["whitened"].abs(), whitened.ravel(), rtol=1e-9, atol=1e-9)
    assert np.allclose(rows["explained"], np.tile(explained, len(table)), rtol=1e-9)
    assert rows["identity_error"].max() < 1e-9 and rows["n"].unique().tolist() == [len(table)]


def test_unusable_vectors_are_left_out_and_ids_stay_exact(spark):
    big, nan, inf = 2**60 + 1, float("nan"), float("inf")
    good = [(big, [1.0, 5.0, 2.0]), (None, [0.5, 5.0, -1.0]), (-7, [3.0, 5.0, 0.25]), (-7, [3.0, 5.0, 0.25])]
    bad = [(1, None), (2, []), (3, [1.0, None, 2.0]), (4, [nan, 1.0, 2.0]), (5, [inf, 1.0, 2.0]), (6, [1.0, 2.0])]
    frame = spark.createDataFrame([(*row, "x", "y") for row in good + bad], SCHEMA)
    rows = whitened_components(frame).collect()
    # the second entry is constant, which leaves two components
    assert sorted((r.vec_id is None, r.vec_id, r.component) for r in rows if r.vec_id is not None) == sorted((False, i, c) for i in (big, -7, -7) for c in (1, 2))
    assert sum(r.vec_id is None for r in rows) == 2
    deviation, whitened, _ = expected(np.array([v for _, v in good]), 2)
    assert {r.deviation for r in rows if r.vec_id == big} == {deviation[0]}
    assert np.allclose(sorted((r.component, abs(r.whitened)) for r in rows if r.vec_id == big), [(1, whitened[0, 0]), (2, whitened[0, 1])])


@pytest.mark.parametrize("rows", [[], [(1, None, "", "")], [(1, [2.0, 3.0], "", ""), (2, [2.0, 3.0], "", "")]])
def test_tables_without_any_variance_give_no_rows(spark, rows):
    assert whitened_components(spark.createDataFrame(rows, SCHEMA)).collect() == []
