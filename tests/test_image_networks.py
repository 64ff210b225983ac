"""Supplied networks: activations worked out by hand, saved weights, and comparisons in one pass."""

from __future__ import annotations

import math

import numpy as np
import pytest

from meridian.operators.convnet import EPSILON, Layer, Network, load_networks, random_features, save_networks
from meridian.plans import convnet_scoring as scoring
from meridian.plans.images import IMAGE_SHAPE, image_tensor_prep

#: A made-up 3 x 3 image with one channel.
IMAGE = np.arange(9.0).reshape(1, 3, 3, 1)


def test_convolution_by_hand():
    kernel = np.array([[1.0, 0.0], [0.0, -1.0]]).reshape(2, 2, 1, 1)
    valid = Layer("conv", kernel, np.array([5.0])).apply(IMAGE)
    assert valid[0, :, :, 0].tolist() == [[1.0, 1.0], [1.0, 1.0]]  # each cell less the one below right of it, plus 5
    same = Layer("conv", kernel, padding="same").apply(IMAGE)
    assert same[0, :, :, 0].tolist() == [[-4.0, -4.0, 2.0], [-4.0, -4.0, 5.0], [6.0, 7.0, 8.0]]
    wide = Layer("conv", kernel, padding="same", stride=2).apply(IMAGE)
    assert wide[0, :, :, 0].tolist() == [[-4.0, 2.0], [6.0, 8.0]]


def test_other_layers_by_hand():
    assert Layer("pool", padding="same", stride=2).apply(IMAGE)[0, :, :, 0].tolist() == [[4.0, 5.0], [7.0, 8.0]]
    assert Layer("pool", window=(3, 2)).apply(-IMAGE)[0, :, :, 0].tolist() == [[0.0, -1.0]]
    assert Layer("relu").apply(np.array([[-1.0, 2.0]])).tolist() == [[0.0, 2.0]]
    norm = Layer("batchnorm", np.array([[2.0], [1.0], [3.0], [4.0 - EPSILON]])).apply(np.array([[5.0]]))
    assert norm.tolist() == [[3.0]]
    assert Layer("dense", np.array([[1.0], [10.0]]), np.array([0.5])).apply(np.array([[2.0, 3.0]])).tolist() == [[32.5]]
    assert np.allclose(Layer("softmax").apply(np.array([[0.0, math.log(3)]])), [[0.25, 0.75]])
    with pytest.raises(ValueError):
        Layer("other").apply(IMAGE)


def _fixed(scale: float) -> Network:
    """A made-up network whose classes are sums of pixels in ten stripes."""
    weights = np.zeros((64, 10))
    weights[np.arange(60), np.arange(60) // 6] = scale
    return Network(IMAGE_SHAPE, (Layer("flatten"), Layer("dense", weights), Layer("softmax")))


def test_saved_networks_score_as_before(spark, small_dir, tmp_out):
    networks = {"a": _fixed(1.0), "b": _fixed(-1.0), "c": random_features(IMAGE_SHAPE, kernel=5, stride=2)}
    path = save_networks(spark, networks, f"{tmp_out}/networks")
    loaded = load_networks(spark, path)
    images = np.random.default_rng(0).random((3, *IMAGE_SHAPE))
    assert loaded.keys() == networks.keys()
    assert all(np.allclose(loaded[k].forward(images), networks[k].forward(images), atol=1e-5) for k in networks)
    rows = scoring.run_image_batch_scoring(spark, small_dir, path, "a").toPandas()
    prep = image_tensor_prep(spark.read.parquet(f"{small_dir}/embeddings.parquet")).toPandas().set_index("vec_id")
    expected = _fixed(1.0).forward(np.array(prep.loc[rows["vec_id"], "pixels"].tolist()))
    assert np.allclose(rows["probs"].tolist(), expected) and rows["predicted"].tolist() == expected.argmax(axis=1).tolist()
    maps = scoring.run_image_feature_maps(spark, small_dir, path, "c", layer=0).toPandas()
    assert list(maps["shape"].iloc[0]) == [4, 4, 8] and set(maps["kind"]) == {"conv"}
    expected = loaded["c"].forward(np.array(prep.loc[maps["vec_id"], "pixels"].tolist()), 0)
    assert np.allclose(maps["activations"].tolist(), expected.reshape(len(maps), -1))
    with pytest.raises(ValueError):
        load_networks(spark, path, ["a", "unknown"])


def test_comparison_equals_separate_runs(spark, small_dir, tmp_out):
    networks = {"plain": _fixed(1.0), "turned": _fixed(-1.0)}
    rows = scoring.run_image_network_comparison(spark, small_dir, save_networks(spark, networks, f"{tmp_out}/networks")).collect()
    _, held_out = scoring.held_out_images(spark.read.parquet(f"{small_dir}/embeddings.parquet"))
    held_out = held_out.toPandas()
    assert {r.network for r in rows} == set(networks) and [r.accuracy for r in rows] == sorted((r.accuracy for r in rows), reverse=True)
    for row in rows:
        probs = networks[row.network].forward(np.array(held_out["pixels"].tolist()))
        own = probs[np.arange(len(probs)), held_out["label"].astype(int)]
        assert row.n == len(held_out)
        assert math.isclose(row.log_loss, -np.log(own).mean(), rel_tol=1e-6) and math.isclose(row.accuracy, (probs.argmax(axis=1) == held_out["label"]).mean())


def test_training_completes_a_network_that_tells_shapes_apart(spark):
    """Made-up images: a bright upper or lower half, with noise."""
    draw = np.random.default_rng(3)
    pixels = draw.random((200, 8, 8)) * 0.5
    label = draw.integers(0, 2, 200)
    pixels[label == 0, :4] += 0.5
    pixels[label == 1, 4:] += 0.5
    images = spark.createDataFrame([(p.ravel().tolist(), int(y)) for p, y in zip(pixels, label)], "pixels array<float>, label int")
    network = scoring.train_network(images, random_features(IMAGE_SHAPE, filters=4), max_iter=20)
    assert (network.forward(pixels).argmax(axis=1) == label).mean() > 0.95
