"""The jobs of this package over the tables in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm import (
    bpe, divergence, licenses, lm_scores, mixing, near_duplicates, quality_rules,
    resampling, sharding, substrings, token_counts, topk, toxicity,
)

SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)
CONTEXT_TOKENS = 4096
VECTOR_SCALE, NEIGHBOURS = 1024, 10
SAMPLE_PERCENT = 5


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def vocabulary(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """For every hundredth vector the 10 others with the highest inner product."""
    rows = table(spark, tables, "embeddings")
    vectors = rows.select(F.col("vec_id").alias("id"), topk.integer_vector(F.col("embedding"), VECTOR_SCALE).alias("vector"))
    found = topk.search(vectors, vectors.where("id % 100 = 0"), NEIGHBOURS)
    return found.withColumn("rank", F.col("rank").cast("int"))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """All documents encoded as byte-level BPE ids and decoded again, with a digest of either."""
    path = vocabulary("byte_bpe_50k.tiktoken")
    encoded = bpe.encode_documents(table(spark, tables, "documents"), path)
    return bpe.decode_documents(encoded, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Known licenses and license notices in all documents."""
    return licenses.scan_licenses(table(spark, tables, "documents"), licenses.known_licenses(spark, licenses.full_texts(spark)))


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of all documents, and whether they exceed a context of 4,096."""
    return token_counts.count_tokens(table(spark, tables, "documents"), vocabulary("piece_bpe_32k.model"), CONTEXT_TOKENS)


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes."""
    shards = sharding.shard_documents(table(spark, tables, "documents"), SHARDS)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("position").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "v_slot",
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics and the quality rules' verdict for all documents."""
    return quality_rules.judge(table(spark, tables, "documents"), table(spark, tables, "labels"))


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """The words that a mix with source weights 5, 2, 1 in turn takes of each document."""
    return mixing.mix_documents(table(spark, tables, "documents"), SOURCE_WEIGHTS)


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of all documents."""
    return near_duplicates.near_duplicates(table(spark, tables, "documents"))


def document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of over 50 words that several documents hold."""
    return substrings.repeated_passages(table(spark, tables, "documents"))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How much each document reads like those labelled good, against the whole corpus."""
    good = table(spark, tables, "labels").where("quality = 1 and toxic = 0")
    return lm_scores.score_documents(table(spark, tables, "documents"), good)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """How toxic each document is, by a classifier learned from the labels."""
    return toxicity.score_toxicity(table(spark, tables, "documents"), table(spark, tables, "labels"))


def document_sample(spark: SparkSession, tables: str) -> DataFrame:
    """The 5% of documents drawn by how much they read like the benchmark."""
    return resampling.resample(table(spark, tables, "documents"), table(spark, tables, "benchmark"), SAMPLE_PERCENT)


def source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that stand out in them."""
    return divergence.audit_sources(table(spark, tables, "documents"))
