"""Toxicity scores from the characters of a text.

Runs of three to six characters hash into a fixed number of buckets. The labelled
texts say how much more often each bucket occurs in toxic ones; the logarithm of
that ratio scales the bucket's feature. A logistic regression on the scaled
features learns which of them hold. Features are means over a text, so a score is
the mean of one weight per run and long texts are read whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.session import materialize

LENGTHS = range(3, 7)
BUCKET_BITS = 18
# Occurrences, at the rate of all texts, that are added to each count before ratios are taken.
SMOOTHING = 20.0
# Buckets with a smaller ratio, or in fewer texts, are no features.
MIN_RATIO, MIN_TEXTS = 0.5, 3
# Runs added to a text's length, so that a few characters decide little.
LENGTH_OFFSET = 20
# The classifier is fitted on about this many labelled documents at most, drawn by hash.
SAMPLE_DOCS = 10_000
STEPS, STEP_SIZE, PENALTY = 150, 0.1, 1e-6
THRESHOLD = 0.3


def buckets_of(text: str) -> list[np.ndarray]:
    """The bucket of each run of characters in the lower-case text, by length of run."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    found, runs = [], np.zeros(len(points), np.uint64)
    for n in range(1, LENGTHS.stop):
        runs = runs[: max(0, len(points) - n + 1)] * np.uint64(0x9E3779B97F4A7C15) + points[n - 1 :]
        if n in LENGTHS:
            found.append(((runs * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
    return found


def bucket_counts(labelled: DataFrame) -> DataFrame:
    """Per bucket its occurrences in toxic and in other texts, and the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((3, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                found, n = np.unique(np.concatenate(buckets_of(text.as_py())), return_counts=True)
                counts[0 if toxic else 1, found] += n
                counts[2, found] += 1
        seen = np.flatnonzero(counts[2])
        yield pa.record_batch({"bucket": seen, "toxic": counts[0, seen], "other": counts[1, seen], "texts": counts[2, seen]})

    counts = labelled.select("text", "toxic").mapInArrow(count, "bucket bigint, toxic bigint, other bigint, texts bigint")
    return counts.groupBy("bucket").agg(*(F.sum(name).alias(name) for name in ("toxic", "other", "texts")))


def log_ratios(counts: pa.Table) -> np.ndarray:
    """The scale of each bucket's feature; 0 where it is none."""
    toxic, other, texts = (counts[name].to_numpy().astype(float) for name in ("toxic", "other", "texts"))
    share = toxic.sum() / max(1.0, toxic.sum() + other.sum())
    ratios = np.zeros(1 << BUCKET_BITS)
    if 0 < share < 1:
        in_toxic, in_other = ((n + SMOOTHING * part) / part for n, part in ((toxic, share), (other, 1 - share)))
        found = np.log(in_toxic / in_other)
        found[(np.abs(found) < MIN_RATIO) | (texts < MIN_TEXTS)] = 0
        ratios[counts["bucket"].to_numpy()] = found
    return ratios


def fit(rows: np.ndarray, features: np.ndarray, values: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic regression, by gradient steps of adapted size.

    Text `rows[k]` has the value `values[k]` of feature `features[k]`."""
    n = len(toxic)
    offset = np.log((toxic.sum() + 1) / (n - toxic.sum() + 9))
    weights = np.append(np.zeros(1 << BUCKET_BITS), offset)
    mean, spread = np.zeros(len(weights)), np.zeros(len(weights))
    for step in range(1, STEPS + 1 if len(rows) else 1):
        scores = np.bincount(rows, weights[features] * values, n) + weights[-1]
        miss = (1 / (1 + np.exp(-scores)) - toxic) / n
        slope = np.append(np.bincount(features, miss[rows] * values, len(weights) - 1) + PENALTY * weights[:-1], miss.sum())
        mean += 0.1 * (slope - mean)
        spread += 0.01 * (slope * slope - spread)
        weights -= STEP_SIZE * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def train(labelled: DataFrame) -> tuple[np.ndarray, float]:
    """One weight per bucket, and the offset, from rows of text and toxic (0 or 1).

    The regression is fitted in one task, on texts already reduced to their features."""
    labelled = materialize(labelled)
    ratios = log_ratios(bucket_counts(labelled).toArrow())

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, values = [], []
            for text in batch["text"]:
                found = np.concatenate(buckets_of(text.as_py()))
                kept, n = np.unique(found[ratios[found] != 0], return_counts=True)
                features.append(kept.astype(np.int32))
                values.append(ratios[kept] * n / (len(text.as_py()) + LENGTH_OFFSET))
            yield pa.record_batch({"name": batch["name"], "toxic": batch["toxic"], "features": pa.array(features, pa.list_(pa.int32())), "values": pa.array(values, pa.list_(pa.float64()))})

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not parts:
            return
        sample = pa.Table.from_batches(parts).sort_by("name")
        sizes = np.array([len(x) for x in sample["features"]], np.int64)
        rows = np.repeat(np.arange(len(sample)), sizes)
        features, values = (pa.chunked_array([chunk.flatten() for chunk in sample[name].chunks], kind).to_numpy() for name, kind in (("features", pa.int32()), ("values", pa.float64())))
        # Values are brought to a length of 1 on average, so that one step size suits all corpora.
        length = np.sqrt(np.square(values).sum() / len(sample)) or 1.0
        weights, offset = fit(rows, features, values / length, sample["toxic"].to_numpy())
        used = np.flatnonzero(weights)
        yield pa.record_batch({"bucket": np.append(used, -1), "weight": np.append(weights[used] / length, offset)})

    sample = labelled.select("text", "toxic", F.xxhash64("text").alias("name"))
    found = sample.mapInArrow(scaled, "name bigint, toxic int, features array<int>, values array<double>").coalesce(1).mapInArrow(fitted, "bucket bigint, weight double").toArrow()
    if not len(found):
        return np.zeros(1 << BUCKET_BITS), float(np.log(1 / 9))
    bucket, weight = found["bucket"].to_numpy(), found["weight"].to_numpy()
    weights = np.zeros(1 << BUCKET_BITS)
    weights[bucket[:-1]] = weight[:-1]
    return weights * ratios, float(weight[-1])


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How likely each document is to be labelled toxic: doc_id, held_out, score (0 to 1) and predicted.

    A quarter of the ids, by checksum, is held out: their labels are never learned
    from and serve to measure the model. Of the other labels at most about
    `SAMPLE_DOCS` are used, so no text is shuffled to meet its label. Labels without an id or a toxic value are
    left out; of several for one id the toxic one counts. Null texts score like
    empty ones, which have the model's offset alone. Without labels every text
    scores 0.1. Repeated rows score alike, and other columns have no effect.
    """
    doc_id = F.col("doc_id").cast("long")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    texts = docs.select(doc_id.alias("doc_id"), held_out.alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
    known = labels.where(~held_out & F.col("toxic").isNotNull()).groupBy(doc_id.alias("doc_id")).agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    share = min(1.0, SAMPLE_DOCS / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    weights, offset = train(texts.where("not held_out").join(F.broadcast(drawn), "doc_id").select("text", "toxic"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            sums = np.array([sum(weights[found].sum() for found in buckets_of(text)) for text in texts])
            scores = 1 / (1 + np.exp(-offset - sums / (np.array([len(text) for text in texts]) + LENGTH_OFFSET)))
            yield pa.record_batch({"doc_id": batch["doc_id"], "held_out": batch["held_out"], "score": scores, "predicted": (scores >= THRESHOLD).astype(np.int32)})

    return texts.mapInArrow(score, "doc_id bigint, held_out boolean, score double, predicted int")
