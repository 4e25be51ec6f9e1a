"""Importance resampling toward the distribution of target texts.

Runs of one to three words hash into a fixed number of buckets. Comparing the
buckets' shares in the target texts with those in the corpus weighs every
document; random noise on the weights turns the highest ones into a sample without
replacement, drawn in proportion to importance.

Texts are handled as UTF-8 bytes: a table of 256 bytes lowers A to Z and blanks
separators, so that a split gives the words, and the checksum of a run seeds that
of the run one word longer.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.session import materialize

BUCKETS = 10_000
SEED = 42
# Fewer words make no document worth drawing.
MIN_WORDS = 20

# Digits, lower-case letters and all bytes of other characters stay, A to Z are lowered.
KEPT = {*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)}
WORD_BYTES = bytes(b if b in KEPT else b + 32 if 65 <= b <= 90 else 32 for b in range(256))

# A row's place within its partition, in an increasing id.
PLACE_BITS = 33


def run_checksums(text: bytes) -> tuple[int, np.ndarray]:
    """The number of words, and the checksum of each run of one, two and three words."""
    words = text.translate(WORD_BYTES).split()
    spaced = [b" " + word for word in words]
    singles = list(map(crc32, words))
    pairs = list(map(crc32, spaced[1:], singles))
    triples = list(map(crc32, spaced[2:], pairs))
    return len(words), np.array(singles + pairs + triples, np.int64)


def utf8(docs: DataFrame, *columns: str) -> DataFrame:
    return docs.select(*columns, F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update((run_checksums(text.as_py())[1] % buckets).tolist())
        yield pa.record_batch({"bucket": pa.array(list(counts), pa.int64()), "n": pa.array(list(counts.values()), pa.int64())})

    summed = np.zeros(buckets, np.int64)
    for row in utf8(docs).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        summed[row.bucket] = row.n
    return summed


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which the target's share of a bucket exceeds the corpus's."""
    s, t, n = corpus.astype(float), target.astype(float), len(corpus)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight, the sum of gains over a text's runs."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [run_checksums(text.as_py()) for text in batch["text"]]
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "n_words": pa.array([n for n, _ in found], pa.int64()),
                "n_features": pa.array([len(runs) for _, runs in found], pa.int64()),
                "weight": pa.array([int(gains[runs % len(gains)].sum()) for _, runs in found], pa.int64()),
            })

    texts = utf8(docs, F.col("doc_id").cast("long").alias("doc_id"))
    return texts.mapInArrow(sums, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def resample(docs: DataFrame, targets: DataFrame, percent: int, seed: int = SEED) -> DataFrame:
    """Draw `percent` of the documents with at least 20 words, likelier the more they read like `targets`.

    Returns every document: doc_id, n_features, weight, score, and rank among the
    drawn ones (null: not drawn). The noise in a score depends on seed and doc_id
    alone, so reruns agree. A null or empty text has no features and weighs 0.
    Repeated rows are documents of their own and share a score; ties go to the
    smaller doc_id. Without targets all gains come from the corpus. Only `text`
    of `targets` is read, and other columns of either table have no effect.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(targets))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296.0)))
    scored = materialize(
        weigh(docs, gains)
        .withColumn("score", F.col("weight") + noise)
        .withColumn("drawable", F.col("n_words") >= MIN_WORDS)
    )
    # Ranks without a single task that holds all rows: the sort deals the rows to ordered
    # partitions, and each partition starts where those before it end.
    ordered = materialize(
        scored.orderBy(F.desc("drawable"), F.desc("score"), F.asc_nulls_last("doc_id"), "n_features", "weight")
        .withColumn("place", F.monotonically_increasing_id())
    ).withColumn("part", F.shiftright("place", PLACE_BITS))
    starts, n_before, n_drawable = {}, 0, 0
    for row in ordered.groupBy("part").agg(F.count("*").alias("n"), F.count_if("drawable").alias("n_drawable")).orderBy("part").collect():
        starts[row.part] = n_before
        n_before += row.n
        n_drawable += row.n_drawable
    start = ordered.sparkSession.createDataFrame(list(starts.items()), "part long, start long")
    rank = F.col("start") + F.col("place").bitwiseAND((1 << PLACE_BITS) - 1) + 1
    return ordered.join(start, "part").select(
        "doc_id", "n_features", "weight", "score",
        F.when(rank <= percent * n_drawable // 100, rank).alias("rank"),
    )
