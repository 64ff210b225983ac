"""Feed-forward networks for 0/1 labels, each trained by mini-batches inside one Spark task.

MLlib's network runs one Spark job per iteration, which suits one model on many
rows.  A search trains many models on a bounded number of rows; here they are
dealt out to tasks, and those of a task that have the same shape train together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np


def layers_of(theta: np.ndarray, sizes: Sequence[int]) -> list[np.ndarray]:
    """Views of the flat weights as one (inputs + 1) x outputs matrix per layer; the last row is the bias.

    Weights of several networks, one in each row, give one such matrix per network and layer.
    """
    shapes = [(a + 1, b) for a, b in pairwise(sizes)]
    ends = np.cumsum([a * b for a, b in shapes])
    return [part.reshape(*theta.shape[:-1], *shape) for part, shape in zip(np.split(theta, ends[:-1], axis=-1), shapes)]


def activations(layers: list[np.ndarray], x: np.ndarray) -> list[np.ndarray]:
    """Inputs, each hidden layer after max(0, .), and the probability of label 1."""
    out = [x]
    for w in layers[:-1]:
        out.append(np.maximum(out[-1] @ w[:-1] + w[-1], 0.0))
    z = out[-1] @ layers[-1][:-1] + layers[-1][-1]
    out.append(0.5 * (1.0 + np.tanh(0.5 * z)))
    return out


def train_networks(
    x: np.ndarray, y: np.ndarray, members: Sequence[np.ndarray], widths: Sequence[int], batch_size: int,
    epochs: int, step_sizes: Sequence[float], seed: int,
) -> Iterator[np.ndarray]:
    """Minimise the log loss with Adam for one network per entry of ``members``, the numbers of its rows, and ``step_sizes``.

    Yields the flat weights, one network in each row, after each epoch.  They do not
    depend on which other networks are trained along.

    A step on a few rows is mostly the overhead of its array operations.  So each of them
    covers all networks, in single precision and on arrays that are made once, and a column
    of ones takes the biases through the same products as the other weights.
    """
    sizes = [x.shape[1], *widths, 1]
    # networks with more rows come first, so that those with a batch left are always the first ones
    counts = np.array([len(rows) for rows in members])
    order = np.argsort(-counts, kind="stable")
    back, counts, rates = np.argsort(order), counts[order], np.asarray(step_sizes, dtype=float)[order]
    n, steps = len(counts), -(-counts // batch_size)
    theta = np.zeros((n, sum((a + 1) * b for a, b in pairwise(sizes))), "float32")
    draws = [np.random.default_rng(seed) for _ in range(n)]
    for own, draw in zip(theta, draws):
        for w in layers_of(own, sizes):
            limit = np.sqrt(6.0 / (w.shape[0] - 1 + w.shape[1]))
            w[:-1] = draw.uniform(-limit, limit, (w.shape[0] - 1, w.shape[1]))

    x = np.column_stack([x, np.ones(len(x))]).astype("float32")
    y = (2.0 * np.asarray(y)[:, None] - 1.0).astype("float32")
    length = steps.max(initial=0) * batch_size
    mixed, wanted, share = (np.zeros((n, length, k), "float32") for k in (x.shape[1], 1, 1))
    for own, count in zip(share, counts):
        # half of each row's part of its batch; the rest of a last batch is padding that counts nothing
        last = count % batch_size
        own[: count - last], own[count - last : count] = 0.5 / batch_size, 0.5 / max(last, 1)

    # slopes and their squares, and the fading sums of both
    slopes, sums = np.zeros((2, *theta.shape), "float32"), np.zeros((2, *theta.shape), "float32")
    change, scales = np.zeros_like(theta), np.zeros((length // batch_size, n, 1), "float32")
    hidden, errors, zeros = ([np.full((n, batch_size, b + 1), v, "float32") for b in widths] for v in (1, 1, 0))
    masks = [np.zeros(h.shape, "int32") for h in hidden]
    turned = [np.zeros((n, b, a + 1), "float32") for a, b in pairwise(sizes)]
    out = np.zeros((n, batch_size, 1), "float32")
    half, tiny = np.array([0.5, 1e-7 / math.sqrt(0.001)], "float32")
    fading, sign_bit = np.array([0.9, 0.999], "float32")[:, None, None], np.int32(31)

    def rooms(m: int) -> tuple:
        """Views of the arrays above for the first ``m`` networks."""
        layers, layer_slopes = layers_of(theta[:m], sizes), layers_of(slopes[0, :m], sizes)
        forward = [(w, h[:m], h[:m, :, :-1], z[:m]) for w, h, z in zip(layers, hidden, zeros)]
        backward = [
            (h[:m].swapaxes(1, 2), h[:m].view("int32"), slope, w.swapaxes(1, 2), t[:m], e[:m], e[:m].view("int32"), e[:m, :, :-1], mask[:m])
            for h, slope, w, t, e, mask in zip(hidden, layer_slopes[1:], layers[1:], turned[1:], errors, masks)
        ]
        moments = (slopes[:, :m], *slopes[:, :m], sums[:, :m], *sums[:, :m], change[:m], theta[:m])
        return forward, layers[-1], out[:m], backward[::-1], layer_slopes[0], moments

    views = {m: rooms(m) for m in range(1, n + 1)}
    plan = []
    for k, start in enumerate(range(0, length, batch_size)):
        m, batch = int((steps > k).sum()), slice(start, start + batch_size)
        plan.append((mixed[:m, batch], mixed[:m, batch].swapaxes(1, 2), wanted[:m, batch], share[:m, batch], scales[k, :m], *views[m]))

    for epoch in range(epochs):
        for k, (i, draw) in enumerate(zip(order, draws)):
            chosen = np.asarray(members[i])[draw.permutation(counts[k])]
            for source, into in ((x, mixed), (y, wanted)):
                np.take(source, chosen, axis=0, out=into[k, : counts[k]], mode="clip")
        # numbers below the normal range would slow all further steps down
        sums[np.abs(sums) < 1e-30] = 0.0
        step = epoch * steps + np.arange(1, len(scales) + 1)[:, None]
        scales[:, :, 0] = rates * np.sqrt(1.0 - 0.999**step) / (1.0 - 0.9**step) * 0.1 / math.sqrt(0.001)
        for below, below_turned, want, part, scale, forward, last, p, backward, first_slope, moments in plan:
            for w, h, room, zero in forward:
                np.matmul(below, w, out=room)
                below = np.maximum(h, zero, out=h)
            np.matmul(below, last, out=p)
            np.multiply(p, half, out=p)
            np.tanh(p, out=p)
            np.subtract(p, want, out=p)
            delta = np.multiply(p, part, out=p)
            for h_turned, h_bits, slope, w_turned, w, error, error_bits, inner, mask in backward:
                np.matmul(h_turned, delta, out=slope)
                np.copyto(w, w_turned)
                # with one output the product has one term
                (np.matmul if w.shape[1] > 1 else np.multiply)(delta, w, out=error)
                # outputs are 0 or more: their negated bits start with 1 unless they are 0, which clears the error
                np.right_shift(np.negative(h_bits, out=mask), sign_bit, out=mask)
                np.bitwise_and(error_bits, mask, out=error_bits)
                delta = inner
            np.matmul(below_turned, delta, out=first_slope)
            both, slope, square, fading_sums, mean, spread, move, weights = moments
            np.multiply(slope, slope, out=square)
            np.multiply(fading_sums, fading, out=fading_sums)
            np.add(fading_sums, both, out=fading_sums)
            np.sqrt(spread, out=move)
            np.add(move, tiny, out=move)
            np.divide(mean, move, out=move)
            np.multiply(move, scale, out=move)
            np.subtract(weights, move, out=weights)
        yield theta[back]


def train_network(
    x: np.ndarray, y: np.ndarray, widths: Sequence[int], batch_size: int, epochs: int, step_size: float, seed: int
) -> Iterator[np.ndarray]:
    """One network on all rows; yields its flat weights after each epoch."""
    for theta in train_networks(x, y, [np.arange(len(x))], widths, batch_size, epochs, [step_size], seed):
        yield theta[0]
