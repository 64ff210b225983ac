"""Scoring images with supplied convolutional networks: probabilities, feature maps and comparisons.

The weights come from a saved table (``meridian.operators.convnet``) and are broadcast.
Spark hands batches of images to each task's networks; several networks score an
image in the same pass, so comparing them reads the images once.  Loss and
accuracy are then ordinary aggregates.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from meridian.operators.convnet import EPSILON, Layer, Network, load_networks
from meridian.operators.features import holdout_split
from meridian.operators.metrics import LOG_EPS
from meridian.plans.images import N_CLASSES, image_tensor_prep
from meridian.sources.tables import read_table

#: Images that one call of a network gets at most.
BATCH_ROWS = 256


def activations(spark: SparkSession, networks: dict[str, Network], pixels: str = "pixels", upto: int | None = None) -> Column:
    """A struct with one array per network: its activations after a layer, flattened row by row."""
    sent = spark.sparkContext.broadcast(list(networks.values()))

    def make() -> Callable[[np.ndarray], dict[str, np.ndarray]]:
        own = sent.value

        def predict(images: np.ndarray) -> dict[str, np.ndarray]:
            return {f"n{k}": network.forward(images, upto).reshape(len(images), -1) for k, network in enumerate(own)}

        return predict

    schema = StructType([StructField(f"n{k}", ArrayType(DoubleType())) for k in range(len(networks))])
    image = next(iter(networks.values())).image
    return predict_batch_udf(make, return_type=schema, batch_size=BATCH_ROWS, input_tensor_shapes=[list(image)])(pixels)


def image_batch_scoring(embeddings: DataFrame, network: Network) -> DataFrame:
    """(vec_id, label, probs, predicted): class probabilities of every stand-in image; the first class wins ties."""
    images = image_tensor_prep(embeddings)
    probs = images.select("vec_id", "label", activations(embeddings.sparkSession, {"": network})["n0"].alias("probs"))
    return probs.select("vec_id", "label", "probs", (F.array_position("probs", F.array_max("probs")) - 1).cast("int").alias("predicted"))


def image_feature_maps(embeddings: DataFrame, network: Network, layer: int = 1) -> DataFrame:
    """(vec_id, label, layer, kind, shape, activations) of every stand-in image after the layer at place ``layer``."""
    images = image_tensor_prep(embeddings)
    shape = F.array(*map(F.lit, network.shape_after(layer)))
    return images.select(
        "vec_id", "label", F.lit(layer).alias("layer"), F.lit(network.layers[layer].kind).alias("kind"), shape.alias("shape"),
        activations(embeddings.sparkSession, {"": network}, upto=layer)["n0"].alias("activations"),
    )


def image_network_comparison(images: DataFrame, networks: dict[str, Network]) -> DataFrame:
    """(network, n, log_loss, accuracy) over the same labelled images (pixels, label), best accuracy first.

    All networks score an image in one pass.  Images whose label is null or no class count for none.
    """
    scored = images.where(F.col("label").between(0, N_CLASSES - 1)).select("label", activations(images.sparkSession, networks).alias("found"))
    each = F.array(*[F.struct(F.lit(name).alias("network"), F.col(f"found.n{k}").alias("probs")) for k, name in enumerate(networks)])
    rows = scored.select("label", F.inline(each))
    chance = F.greatest(F.element_at("probs", F.col("label") + 1), F.lit(LOG_EPS))
    right = F.array_position("probs", F.array_max("probs")) - 1 == F.col("label")
    metrics = rows.groupBy("network").agg(
        F.count(F.lit(1)).alias("n"), F.avg(-F.log(F.least(chance, F.lit(1 - LOG_EPS)))).alias("log_loss"), F.avg(right.cast("double")).alias("accuracy")
    )
    return metrics.orderBy(F.desc("accuracy"), "log_loss", "network")


def train_network(images: DataFrame, features: Network, max_iter: int = 100) -> Network:
    """Complete a network that ends in flat features: normalisation and a softmax layer fitted on labelled images by Spark."""
    size = features.shape_after()[0]
    flat = activations(images.sparkSession, {"": features})["n0"]
    rows = images.where(F.col("label").between(0, N_CLASSES - 1)).select(F.col("label").cast("double").alias("y"), flat.alias("z")).persist()
    moments = rows.select(F.posexplode("z").alias("i", "v")).groupBy("i").agg(F.avg("v").alias("mean"), F.var_pop("v").alias("variance"))
    mean, variance = np.zeros(size), np.ones(size)
    for row in moments.collect():
        mean[row.i], variance[row.i] = row["mean"], row["variance"]
    fit = LogisticRegression(featuresCol="x", labelCol="y", family="multinomial", maxIter=max_iter, regParam=1e-3)
    model = fit.fit(rows.select("y", array_to_vector("z").alias("x")))
    rows.unpersist()
    # the softmax layer reads normalised features, so its weights take the normalisation back
    spread, weights = np.sqrt(variance + EPSILON), np.zeros((size, N_CLASSES))
    bias = np.full(N_CLASSES, -1e9)
    seen = model.coefficientMatrix.toArray()
    weights[:, : len(seen)] = seen.T * spread[:, None]
    bias[: len(seen)] = model.interceptVector.toArray() + seen @ mean
    norm = Layer("batchnorm", np.stack([np.ones(size), np.zeros(size), mean, variance]))
    return Network(features.image, (*features.layers, norm, Layer("dense", weights, bias), Layer("softmax")))


def held_out_images(embeddings: DataFrame, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """(training images, held-out images): four fifths, rounded down, and the rest, by a hash of the id."""
    images = holdout_split(image_tensor_prep(embeddings), "vec_id", seed, rounding="floor")
    return images.where("split = 'train'").drop("split"), images.where("split = 'test'").drop("split")


def run_image_batch_scoring(spark: SparkSession, base_dir: str, networks_path: str, network: str) -> DataFrame:
    """Class probabilities of all images by a saved network."""
    return image_batch_scoring(read_table(spark, base_dir, "embeddings"), load_networks(spark, networks_path, [network])[network])


def run_image_feature_maps(spark: SparkSession, base_dir: str, networks_path: str, network: str, layer: int = 1) -> DataFrame:
    """Activations of all images after one layer of a saved network."""
    return image_feature_maps(read_table(spark, base_dir, "embeddings"), load_networks(spark, networks_path, [network])[network], layer)


def run_image_network_comparison(spark: SparkSession, base_dir: str, networks_path: str) -> DataFrame:
    """Loss and accuracy of all saved networks on the held-out images."""
    _, held_out = held_out_images(read_table(spark, base_dir, "embeddings"))
    return image_network_comparison(held_out, load_networks(spark, networks_path))
