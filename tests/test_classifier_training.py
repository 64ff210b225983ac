"""Training, search, learning curves and evaluation of the classifiers on a table whose labels can be learned."""

from __future__ import annotations

import threading

import numpy as np
import pytest

from meridian.operators.networks import activations, layers_of, train_network, train_networks


@pytest.fixture(scope="module")
def separable(spark):
    """Made-up vectors whose label is 1 where the first value is positive; two rows lack a label or values."""
    values = np.random.default_rng(3).normal(size=(200, 30))
    rows = [(i, [float(x) for x in v], int(v[0] > 0)) for i, v in enumerate(values)]
    rows += [(900, [0.5] * 30, None), (901, [None] * 30, 1)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def test_network_learns_what_no_line_separates():
    x = np.array([[0.0, 0.0], [0.0, 1.0], [1.0, 0.0], [1.0, 1.0]])
    y = np.array([0.0, 1.0, 1.0, 0.0])
    for theta in train_network(x, y, [16], 4, 800, 0.02, seed=1):
        pass
    p = activations(layers_of(theta, [2, 16, 1]), x)[-1][:, 0]
    assert ((p > 0.5) == (y == 1.0)).all()


def test_training_equals_plain_steps():
    """One epoch of Adam, written out with slopes from small differences of the loss."""
    draw = np.random.default_rng(7)
    x, sizes = draw.normal(size=(5, 3)), [3, 4, 4, 1]
    y = (x[:, 0] > 0).astype(float)
    runs = [list(map(np.copy, train_network(x, y, sizes[1:-1], size, 1, 0.01, seed=2)))[-1].astype(float) for size in (5, 2)]
    draw = np.random.default_rng(2)
    theta = np.zeros(len(runs[0]))
    for w in layers_of(theta, sizes):
        limit = np.sqrt(6.0 / (w.shape[0] - 1 + w.shape[1]))
        w[:-1] = draw.uniform(-limit, limit, (w.shape[0] - 1, w.shape[1]))
    order = draw.permutation(5)

    def loss(theta, rows):
        p = activations(layers_of(theta, sizes), x[rows])[-1][:, 0]
        return -np.log(np.where(y[rows] == 1.0, p, 1.0 - p)).mean()

    for size, got in zip((5, 2), runs):
        own, mean, square = theta.copy(), 0.0, 0.0
        for step, start in enumerate(range(0, 5, size), start=1):
            rows = order[start : start + size]
            slope = np.array([(loss(own + d, rows) - loss(own - d, rows)) / 2e-6 for d in np.eye(len(own)) * 1e-6])
            mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
            own -= 0.01 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step) * mean / (np.sqrt(square) + 1e-7)
        assert np.allclose(got, own, atol=2e-4)


def test_networks_trained_together_equal_those_trained_alone():
    """Rows, last batches and step sizes differ; the made-up third network has no rows at all."""
    x = np.random.default_rng(5).normal(size=(50, 3))
    y = (x[:, 0] > 0).astype(float)
    members, step_sizes = [np.arange(0, 50, 3), np.arange(41), np.arange(0), np.arange(9, 50)], [0.01, 0.001, 0.01, 0.1]
    together = list(train_networks(x, y, members, [6, 4], 8, 3, step_sizes, seed=4))[-1]
    for rows, step_size, got in zip(members, step_sizes, together):
        alone = list(map(np.copy, train_network(x[rows], y[rows], [6, 4], 8, 3, step_size, seed=4)))[-1]
        assert np.allclose(got, alone, atol=1e-6)
