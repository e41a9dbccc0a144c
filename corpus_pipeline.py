"""From raw documents to training shards.

Each stage takes what the stage before it kept, written as Parquet and read
again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import contamination, mixing, quality, sharding, simhash
from shopfloor.plans.session import checkpoint_dir

SHARDS = 16


def keep_prose(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that fail a quality rule."""
    return quality.keep(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return simhash.keep_first(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that contain a passage of a benchmark item."""
    return contamination.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in an order that holds each source at its target weight, adding mix_place."""
    return mixing.in_mixed_order(docs)


def deal_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deal the documents to shards of equal size, adding shard and slot. Each shard keeps the order of the mix."""
    return sharding.assign_in_order(docs, F.col("doc_id"), SHARDS, "mix_place")


STAGES = [
    ("quality rules", keep_prose),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the documents in `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
