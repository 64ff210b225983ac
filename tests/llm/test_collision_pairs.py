"""Near-duplicate vectors against brute force, with odd vectors and several blocks."""

from __future__ import annotations

import numpy as np

from meridian.llm import collision_pairs
from meridian.llm.collision_pairs import count_collisions, near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, n_links int"


def _expected(rows, cosine=0.93):
    good = {i: (np.array(v, dtype=np.float32).astype(float), l) for i, v, l in rows if i is not None and v and l is not None and None not in v and np.isfinite(v).all() and any(v)}
    links = {i: set() for i, _, _ in rows if i is not None}
    for a, (x, k) in good.items():
        for b, (y, m) in good.items():
            if a != b and k == m and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= cosine:
                links[a].add(b)
    low = {i: i for i in links}
    for _ in links:
        low = {i: min([low[i], *(low[j] for j in links[i])]) for i in links}
    return {i: (len(links[i]), low[i], low[i] == i) for i in links}


def test_links_equal_brute_force(spark, monkeypatch):
    draw = np.random.default_rng(0)
    centres = draw.normal(size=(12, 32))
    rows = [(i, (centres[i % 12] + draw.normal(size=32) * 0.05 * (i % 7)).tolist(), i % 2 + i % 3) for i in range(400)]
    rows += [(500, None, 1), (501, [0.0] * 32, 1), (502, [float("nan")] * 32, 1), (503, [1.0, None], 1), (504, rows[0][1], None), (505, [], 1)]
    rows += [(506, [float("inf")] * 32, 1), (507, [1.0, 2.0], 1), (508, [2.0, 4.0], 1)]
    frame = spark.createDataFrame([(*r, 9) for r in rows], SCHEMA)
    for block in (1024, 30):
        monkeypatch.setattr(collision_pairs, "BLOCK_VECTORS", block)
        got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(frame).collect()}
        assert got == _expected(rows)


def test_null_ids_and_empty_table(spark):
    frame = spark.createDataFrame([(None, [1.0], 1, 0), (1, [1.0], 1, 0), (2, [2.0], 1, 0)], SCHEMA)
    assert sorted((r.vec_id or 0, r.n_links, r.kept) for r in near_vectors(frame).collect()) == [(0, 0, True), (1, 1, True), (2, 1, False)]
    assert near_vectors(frame.limit(0)).collect() == []


def test_collisions_count_window_hits():
    draw = np.random.default_rng(1)
    q, x = draw.normal(size=(9, 5)), draw.normal(size=(11, 5))
    assert (count_collisions(q, x, 0.4) == (np.abs(q[:, None] - x[None]) <= 0.4).sum(2)).all()
