"""Convolutional image networks with supplied weights, evaluated batch-wise inside Spark tasks.

A network is a list of layers applied in turn to a batch of images.  Its saved
form is a Parquet table with one row per network and layer, which any tool that
trains networks can write:

``network, layer``    name of the network and place of the layer, from 0
``kind``              conv, relu, pool, batchnorm, flatten, dense or softmax
``stride, padding``   of conv and pool; padding is same or valid
``size``              shape of ``weights``; for pool the height and width of its window
``weights``           conv: height x width x channels x filters; dense: inputs x outputs; batchnorm: scale, offset, mean, variance x channels
``bias``              one number per filter or output; empty for none
``image``             height, width and channels of the images that the network takes
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAYER_SCHEMA = (
    "network string, layer int, kind string, stride int, padding string, "
    "size array<int>, weights array<float>, bias array<float>, image array<int>"
)
#: Added to variances before their root is taken.
EPSILON = 1e-3


def _windows(x: np.ndarray, size: Sequence[int], stride: int, padding: str, fill: float) -> np.ndarray:
    """All windows (n, rows, columns, channels, height, width) of a batch; ``same`` padding puts an odd cell after the image."""
    if padding == "same":
        margins = [max((-(-length // stride) - 1) * stride + wanted - length, 0) for length, wanted in zip(x.shape[1:3], size)]
        x = np.pad(x, ((0, 0), *((m // 2, m - m // 2) for m in margins), (0, 0)), constant_values=fill)
    elif padding != "valid":
        raise ValueError(f"unknown padding: {padding}")
    return np.lib.stride_tricks.sliding_window_view(x, tuple(size), axis=(1, 2))[:, ::stride, ::stride]


@dataclass(frozen=True)
class Layer:
    """One step of a network; ``window`` is that of a pool layer."""

    kind: str
    weights: np.ndarray = field(default_factory=lambda: np.empty(0))
    bias: np.ndarray = field(default_factory=lambda: np.empty(0))
    stride: int = 1
    padding: str = "valid"
    window: tuple[int, int] = (2, 2)

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Activations of a batch, whose first axis is the image."""
        bias = self.bias if len(self.bias) else 0.0
        match self.kind:
            case "conv":
                seen = _windows(x, self.weights.shape[:2], self.stride, self.padding, 0.0)
                return np.tensordot(seen, self.weights, axes=([4, 5, 3], [0, 1, 2])) + bias
            case "relu":
                return np.maximum(x, 0.0)
            case "pool":
                return _windows(x, self.window, self.stride, self.padding, -np.inf).max(axis=(4, 5))
            case "batchnorm":
                scale, offset, mean, variance = self.weights
                return (x - mean) / np.sqrt(variance + EPSILON) * scale + offset
            case "flatten":
                return x.reshape(len(x), -1)
            case "dense":
                return x @ self.weights + bias
            case "softmax":
                power = np.exp(x - x.max(axis=-1, keepdims=True))
                return power / power.sum(axis=-1, keepdims=True)
        raise ValueError(f"unknown layer: {self.kind}")


@dataclass(frozen=True)
class Network:
    """Layers in order, and the height, width and channels of the images that they take."""

    image: tuple[int, int, int]
    layers: tuple[Layer, ...]

    def forward(self, images: np.ndarray, upto: int | None = None) -> np.ndarray:
        """Activations after the layer at place ``upto``, by default the last one."""
        x = images.reshape(-1, *self.image)
        for layer in self.layers[: None if upto is None else upto + 1]:
            x = layer.apply(x)
        return x

    def shape_after(self, upto: int | None = None) -> tuple[int, ...]:
        """Shape of one image's activations after a layer."""
        return self.forward(np.zeros((1, *self.image)), upto).shape[1:]


def random_features(image: tuple[int, int, int], filters: int = 8, kernel: int = 3, stride: int = 1, padding: str = "same", seed: int = 42) -> Network:
    """An untrained first half of a network: seeded filters, ReLU and 2 x 2 pooling."""
    scale = np.sqrt(2.0 / (kernel * kernel * image[2]))
    weights = np.random.default_rng(seed).normal(0.0, scale, size=(kernel, kernel, image[2], filters))
    layers = (Layer("conv", weights, stride=stride, padding=padding), Layer("relu"), Layer("pool", stride=2, padding="same"), Layer("flatten"))
    return Network(tuple(image), layers)


def save_networks(spark: SparkSession, networks: dict[str, Network], path: str) -> str:
    """Write networks to a new table at ``path``."""
    rows = []
    for name, network in networks.items():
        for place, layer in enumerate(network.layers):
            size = layer.window if layer.kind == "pool" else layer.weights.shape
            weights, bias = (np.asarray(values, dtype=float).ravel().tolist() for values in (layer.weights, layer.bias))
            rows.append((name, place, layer.kind, layer.stride, layer.padding, list(size), weights, bias, list(network.image)))
    spark.createDataFrame(rows, LAYER_SCHEMA).write.mode("errorifexists").parquet(path)
    return path


def load_networks(spark: SparkSession, path: str, names: Sequence[str] | None = None) -> dict[str, Network]:
    """The saved networks at ``path`` by name, or only those in ``names``; each must have all its layers."""
    table: DataFrame = spark.read.schema(LAYER_SCHEMA).parquet(path)
    if names is not None:
        table = table.where(F.col("network").isin(*names))
    found: dict[str, list] = {}
    for row in table.orderBy("network", "layer").toLocalIterator():
        found.setdefault(row.network, []).append(row)
    missing = set(names or ()) - found.keys()
    broken = [name for name, rows in found.items() if [row.layer for row in rows] != list(range(len(rows)))]
    if missing or broken:
        raise ValueError(f"networks without a complete set of layers at {path}: {sorted({*missing, *broken})}")
    return {name: Network(tuple(rows[0].image), tuple(map(_layer, rows))) for name, rows in found.items()}


def _layer(row) -> Layer:
    pool = row.kind == "pool"
    weights = np.empty(0) if pool else np.array(row.weights, dtype=float).reshape(row.size)
    return Layer(row.kind, weights, np.array(row.bias or [], dtype=float), row.stride or 1, row.padding or "valid", tuple(row.size) if pool else (2, 2))
