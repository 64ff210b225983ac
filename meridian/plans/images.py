"""Stand-in image set and the binary feature set, both derived from embedding vectors.

Pixel scaling, one-hot targets, softmax probabilities, arg-max labels and
log loss are all higher-order array expressions (``transform``,
``aggregate``, ``array_max``) evaluated in the JVM, one row at a time, with
no Python in the loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators.metrics import LOG_EPS
from meridian.operators.relational import row_slice
from meridian.sources.tables import read_table

IMAGE_SIDE = 8
IMAGE_SHAPE = (IMAGE_SIDE, IMAGE_SIDE, 1)
N_PIXELS = IMAGE_SIDE * IMAGE_SIDE
N_CLASSES = 10
N_BINARY_FEATURES = 30
DEFAULT_CLASS_NAMES = tuple(f"class_{i}" for i in range(N_CLASSES))


def binary_feature_matrix(embeddings: DataFrame) -> DataFrame:
    """First 30 embedding values as doubles (NaN, inf or missing -> NULL element), label mod 2."""
    vals = F.slice(F.col("embedding"), 1, N_BINARY_FEATURES)
    clean = F.transform(
        vals, lambda v: F.when(v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")), v.cast("double"))
    )
    return embeddings.where(F.size("embedding") >= N_BINARY_FEATURES).select(
        "vec_id", clean.alias("features"), F.pmod(F.col("label"), F.lit(2)).cast("int").alias("label")
    )


def one_hot_target(label: Column, classes: int = N_CLASSES) -> Column:
    idx = F.sequence(F.lit(0), F.lit(classes - 1))
    return F.transform(idx, lambda i: F.when(label.isNotNull() & (i == label), F.lit(1.0)).otherwise(F.lit(0.0)))


def image_tensor_prep(embeddings: DataFrame) -> DataFrame:
    """8x8x1 images: per-row min-max scaling to 0..255 (floored), then / 255 as floats; one-hot target."""
    e = F.col("embedding")
    rows = embeddings.where(F.size(e) == N_PIXELS).withColumns(
        {"__lo": F.array_min(e).cast("double"), "__hi": F.array_max(e).cast("double")}
    )
    span = F.col("__hi") - F.col("__lo")
    pixels = F.transform(
        e,
        lambda v: F.when(span == 0, F.lit(0.0)).otherwise(
            F.floor(F.lit(255.0) * (v.cast("double") - F.col("__lo")) / span).cast("double")
        ) / F.lit(255.0),
    )
    return rows.select(
        "vec_id",
        F.transform(pixels, lambda p: p.cast("float")).alias("pixels"),
        F.array(*[F.lit(x) for x in IMAGE_SHAPE]).alias("shape"),
        one_hot_target(F.col("label")).alias("target"),
        "label",
    )


def softmax(values: Column) -> Column:
    """Numerically stable softmax of a double array column."""
    mx = F.array_max(values)
    ex = F.transform(values, lambda v: F.exp(v - mx))
    total = F.aggregate(ex, F.lit(0.0), lambda acc, v: acc + v)
    return F.transform(ex, lambda v: v / total)


def class_probabilities(embeddings: DataFrame) -> DataFrame:
    """(vec_id, label, probs): softmax of each row's first 10 embedding values, NULL for rows with fewer."""
    first = F.transform(F.slice(F.col("embedding"), 1, N_CLASSES), lambda v: v.cast("double"))
    return embeddings.select("vec_id", "label", F.when(F.size("embedding") >= N_CLASSES, softmax(first)).alias("probs"))


def argmax_labels(probs: DataFrame, names: Sequence[str] = DEFAULT_CLASS_NAMES) -> DataFrame:
    """Top class (first on ties), its name, the true name and correctness."""
    name_arr = F.array(*[F.lit(n) for n in names])
    top = F.array_max("probs")
    pred = (F.array_position(F.col("probs"), top) - 1).cast("int")
    in_range = F.col("label").between(0, len(names) - 1)
    return probs.select(
        "vec_id", "label", pred.alias("predicted"),
        F.element_at(name_arr, pred + 1).alias("predicted_name"),
        F.when(in_range, F.element_at(name_arr, F.col("label") + 1)).alias("true_name"),
        F.when(F.col("label").isNotNull(), pred == F.col("label")).alias("correct"),
        top.alias("max_probability"),
    )


def image_log_loss(probs: DataFrame) -> DataFrame:
    """Mean categorical cross-entropy (p clipped) and accuracy over rows labelled 0..9 that have probabilities."""
    rows = probs.where(F.col("label").between(0, N_CLASSES - 1) & F.col("probs").isNotNull())
    p = F.element_at("probs", F.col("label") + 1)
    clipped = F.least(F.greatest(p, F.lit(LOG_EPS)), F.lit(1.0 - LOG_EPS))
    pred = F.array_position(F.col("probs"), F.array_max("probs")) - 1
    return rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(-F.log(clipped)).alias("log_loss"),
        F.avg((pred == F.col("label")).cast("double")).alias("accuracy"),
    )


def image_row_slice(embeddings: DataFrame, start: int = 0, stop: int = 20) -> DataFrame:
    return row_slice(embeddings.select("vec_id", "label"), ["vec_id"], start, stop).select("position", "vec_id", "label")


def run_binary_feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return binary_feature_matrix(read_table(spark, base_dir, "embeddings"))


def run_image_tensor_prep(spark: SparkSession, base_dir: str) -> DataFrame:
    return image_tensor_prep(read_table(spark, base_dir, "embeddings"))


def run_image_argmax_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return argmax_labels(class_probabilities(read_table(spark, base_dir, "embeddings")))


def run_image_log_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    return image_log_loss(class_probabilities(read_table(spark, base_dir, "embeddings")))


def run_image_row_slice(spark: SparkSession, base_dir: str, start: int = 0, stop: int = 20) -> DataFrame:
    return image_row_slice(read_table(spark, base_dir, "embeddings"), start, stop)


IMAGE_ROW_SLICE_SQL = """
SELECT position, vec_id, label FROM (
  SELECT row_number() OVER (ORDER BY vec_id) - 1 AS position, vec_id, label FROM embeddings)
WHERE position >= 0 AND position < 20
"""

BINARY_FEATURE_MATRIX_SQL = """
SELECT vec_id,
  list_transform(embedding[1:30], lambda v: CASE WHEN isfinite(v) THEN CAST(v AS DOUBLE) END) AS features,
  CAST(CASE WHEN label IS NOT NULL THEN ((label % 2) + 2) % 2 END AS INTEGER) AS label
FROM embeddings WHERE len(embedding) >= 30
"""

IMAGE_LOG_LOSS_SQL = """
WITH p AS (
  SELECT vec_id, label, list_transform(embedding[1:10], lambda v: CAST(v AS DOUBLE)) AS x FROM embeddings
  WHERE len(embedding) >= 10 AND label BETWEEN 0 AND 9),
q AS (SELECT *, list_transform(x, lambda v: exp(v - list_max(x))) AS ex FROM p),
r AS (SELECT *, list_transform(ex, lambda v: v / list_sum(ex)) AS probs FROM q)
SELECT count(*) AS n,
  avg(-ln(least(greatest(probs[label + 1], 1e-7), 1 - 1e-7))) AS log_loss,
  avg(CASE WHEN list_position(probs, list_max(probs)) - 1 = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM r
"""
