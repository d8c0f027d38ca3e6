"""The corpus operators applied to whole tables, one row per document, page, vector or conversation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright.llm import (
    decontamination,
    exact_copies,
    line_templates,
    mixing,
    near_duplicates,
    near_vectors,
    quality,
    sharding,
    token_counts,
    warc,
    whitening,
)
from featurewright.session import read_table


def size_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    )
    placed = sharding.shard_by_size(docs, shards=16, carry=["doc_id", "text_crc32"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix weighted 1, 2, 3 by source takes from each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats ten-word windows of benchmark items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"), carry=["doc_id"])
    ids = F.array_join(F.array_sort("leak.item_ids"), ",")
    return found.select(
        "doc_id",
        "leak.n_words",
        "leak.n_hit",
        F.size("leak.item_ids").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        (F.col("leak.n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document; the class's first document is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    classes = near_duplicates.near_duplicate_classes(docs)
    return classes.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def near_vectors_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every vector among those of its label."""
    links = near_vectors.near_vector_links(read_table(spark, data_dir, "embeddings"))
    return links.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 1,024."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text"
    )
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = token_counts.count_tokens(docs, tokenizer, carry=["doc_id", "n_bytes"])
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is good, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.score_quality(docs, carry=["doc_id"]).withColumn("kept", F.col("quality") >= quality.KEPT)


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(docs)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record, read back from normalised archives."""
    found = warc.archive_round_trip(read_table(spark, data_dir, "pages"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable vector along the first 16 principal components, at unit variance."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"), components=16)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document; the group's first document is kept."""
    return exact_copies.equal_texts(read_table(spark, data_dir, "documents"))
