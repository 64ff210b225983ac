"""What brings views: one weight per author, group, label, post type and hashtag, each with the others held equal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators.sparse_linear import sparse_ridge
from meridian.sources.tables import read_table

#: Columns of which a post has one value at most.
SINGLE = ("group_name", "label", "post_type", "creator_email")


def post_reach_drivers(posts: DataFrame, lam: float = 1.0) -> DataFrame:
    """(feature, value, posts, weight): a ridge fit of the views of all ``posts``.

    Each post has the term ``bias``, one for each of its non-null attributes, and one for each different
    hashtag.  ``lam / 2`` penalises every squared weight, the bias included.
    """
    term = lambda feature, value: F.struct(F.lit(feature).alias("feature"), value.cast("string").alias("value"))
    single = F.filter(F.array(*[term(c, F.col(c)) for c in SINGLE]), lambda t: t["value"].isNotNull())
    tags = F.array_distinct(F.filter(F.split(F.coalesce("hashtags", F.lit("")), " "), lambda tag: tag != ""))
    terms = F.concat(F.array(term("bias", F.lit(None))), single, F.transform(tags, lambda tag: term("hashtag", tag)))
    fitted = sparse_ridge(posts.select(terms.alias("terms"), F.col("total_views").alias("y")), lam / 2)
    return fitted.select("feature", "value", F.col("n").alias("posts"), "weight")


def run_post_reach_drivers(spark: SparkSession, base_dir: str, lam: float = 1.0) -> DataFrame:
    return post_reach_drivers(read_table(spark, base_dir, "posts"), lam)
