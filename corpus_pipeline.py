"""From raw documents to training shards, one operator a stage.

Each stage gets what the one before it kept, and its decisions take effect: rejected
documents, near duplicates and documents with benchmark passages go; the mix then
repeats or leaves out documents by source, and the last stage deals them into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright.llm import decontamination, mixing, near_duplicates, quality, sharding
from featurewright.operators.order import materialize
from featurewright.session import read_table

SHARDS = 16


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.score_quality(docs).where(F.col("quality") >= quality.KEPT).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates; repeated rows stay once.

    Documents are told apart by id and text, so those without an id take part as well.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    classes = near_duplicates.near_duplicate_classes(keyed, key="_key")
    others = classes.where("class_id != _key").select("_key").distinct()
    return keyed.join(others, "_key", "left_anti").dropDuplicates(["_key"]).select(docs.columns)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    found = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where("leak.n_hit = 0").select(docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixing.take_copies(mixing.mix_sources(docs), docs.columns)


def sharded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their shard and place in it."""
    return sharding.shard_by_size(docs, SHARDS)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", clean_documents),
    ("mixing", mixed_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each writes its result to the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), f"corpus/{name}")
    return docs
