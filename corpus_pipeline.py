"""Prepare a document corpus for training: five stages, each over all that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.llm.common import stored
from rollcall.llm.decontamination import without_contaminated
from rollcall.llm.language import in_known_languages
from rollcall.llm.mixing import mix_sources
from rollcall.llm.sharding import shard_documents
from rollcall.llm.simhash import without_near_duplicates
from rollcall.session import intermediate_tables


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts without letters or unlike every labelled language."""
    return in_known_languages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group whose fingerprints of 3-word shingles link at 2 bits."""
    return without_near_duplicates(docs, shingle=3, bits=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold 10 words in a row of a benchmark item."""
    return without_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"), window=10)


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or thin the sources to weights 5, 2, 1 in turn, three repeats at most."""
    return mix_sources(docs, weights=(5, 2, 1), max_repeats=3.0)


def deal_to_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Shuffle into 24 shards of equal row counts; adds ``shard`` and ``slot``."""
    return shard_documents(docs, shards=24)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_to_weights),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``root``/documents.parquet; every stage's result is written before the next reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        with intermediate_tables(spark):
            docs = stored(stage(spark, docs, root), name.replace(" ", "-"), lasting=True)
    return docs
