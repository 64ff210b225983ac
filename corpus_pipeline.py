"""From raw documents to token ids: the stages that clean and encode a training corpus.

Each stage takes (spark, docs, base_dir) and returns a DataFrame.  It works on
everything that the stage before it kept, and all but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.context import job_dir
from meridian.llm.benchmark_leaks import without_leaks
from meridian.llm.joins import read_table
from meridian.llm.piece_bpe import encode_documents, read_rank_file
from meridian.llm.quality_ranking import ranking_of_text, train_ranking
from meridian.llm.tensored_minhash import one_of_each
from meridian.llm.toxic_spans import toxicity_of_text, train_toxic_spans


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality ranking rejects."""
    ranking = train_ranking(docs, read_table(spark, base_dir, "labels"))
    return docs.where(~ranking_of_text(ranking)["rejected"])


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not."""
    model = train_toxic_spans(docs, read_table(spark, base_dir, "labels"))
    return docs.where(toxicity_of_text(model)["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, which share 80 % of their shingles or more."""
    return one_of_each(docs, percent=80, groups=10)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``."""
    return without_leaks(docs, read_table(spark, base_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Add the byte-level BPE ids of each text; they decode to the exact text."""
    schema = "n_tokens long, token_ids array<int>"
    return encode_documents(docs, read_rank_file(spark), lambda _, ids: (len(ids), ids.astype("int32")), schema)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage is written as Parquet and read again by the next."""
    folder = job_dir(spark, "corpus")
    docs = read_table(spark, base_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
