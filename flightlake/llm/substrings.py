"""Repeated passages, found by content-defined chunking.

A gear rolling hash runs over each text's bytes, and a chunk ends where the hash
is the least within REACH bytes to either side. So a chunk's borders depend on
the text around them only: an insertion moves them along, and a passage is cut
alike wherever it stands. Chunks are compared by digest. Runs of repeated chunks
that are long enough are repeated passages; one document keeps each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.llm.bpe import groups
from flightlake.llm.store import Store

# A chunk has over REACH bytes, twice as many on average.
REACH = 16
# The hash sees this many bytes back (a power of two, up to 32).
SEEN = 8
# Where the text gives no cut for so long, as within a phrase that repeats, cuts
# follow at about this distance, each at the least hash of the next REACH bytes.
LONGEST = 128
# A cut moves on to the next white space, if that is near.
NEAR = 16
# One number per byte value, the same everywhere.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([b]), seed=7) for b in range(256)], np.uint32)
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Words that the repeated chunks of a passage must hold. A repeated passage loses
# about a chunk at either end, where its surroundings still matter; so this finds
# passages of over 50 words.
LEAST_WORDS = 25


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash at every byte: sum of GEAR[byte] << distance, over SEEN bytes."""
    hashes, width = GEAR[data], 1
    while width < SEEN:
        hashes[width:] = hashes[width:] + (hashes[:-width] << np.uint32(width))
        width *= 2
    return hashes


def chunk_ends(data: np.ndarray, space: np.ndarray) -> np.ndarray:
    """Where the chunks of a text end; the last is the text's end."""
    n = len(data)
    if n <= 2 * REACH + 1:
        return np.array([n])
    hashes = gear_hashes(data)
    least, width = hashes, 1  # the least of `width` hashes from each place on
    while width < REACH:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    inner = hashes[REACH : n - REACH]
    cuts = np.flatnonzero((inner < least[: len(inner)]) & (inner <= least[REACH + 1 :])) + REACH + 1
    starts = np.append(0, cuts)
    n_more = (np.diff(np.append(starts, n)) - 1) // LONGEST
    nth = np.arange(n_more.sum()) - np.repeat(np.cumsum(n_more) - n_more, n_more) + 1
    more = np.repeat(starts, n_more) + LONGEST * nth
    more += hashes[np.minimum(more[:, None] + np.arange(REACH), n - 1)].argmin(axis=1) + 1
    cuts = np.unique(np.append(cuts, more))
    # No cut within a word, unless it is long, nor within a character.
    spaces = np.append(np.flatnonzero(space), n)
    next_space = spaces[np.searchsorted(spaces, cuts)]
    for _ in range(3):
        cuts = cuts + ((data[np.minimum(cuts, n - 1)] & 0xC0) == 0x80)
    return np.unique(np.append(np.where(next_space - cuts <= NEAR, next_space, np.minimum(cuts, n)), n))


def chunk_documents(docs: DataFrame) -> DataFrame:
    """Every chunk of the documents, in an array per document: doc_id, text_id
    (the text's hash) and chunks, with digest, start and stop (in bytes) and n_words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in groups(batch, "text"):
                digests, columns, rows = [], [np.empty((3, 0), np.int32)], [0]
                for text in pc.fill_null(part["text"], "").to_pylist():
                    raw = text.encode()
                    if raw:
                        data = np.frombuffer(raw, np.uint8)
                        space = SPACE[data]
                        stops = chunk_ends(data, space)
                        starts = np.append(0, stops[:-1])
                        digests += [xxhash.xxh3_64_intdigest(raw[i:j]) for i, j in zip(starts.tolist(), stops.tolist())]
                        words = np.add.reduceat(~space & np.append(True, space[:-1]), starts, dtype=np.int32)
                        columns.append(np.stack([starts, stops, words]).astype(np.int32))
                    rows.append(len(digests))
                values = [np.array(digests, np.uint64).view(np.int64), *np.concatenate(columns, axis=1)]
                chunks = pa.StructArray.from_arrays(list(map(pa.array, values)), ["digest", "start", "stop", "n_words"])
                lists = pa.ListArray.from_arrays(pa.array(rows, pa.int32()), chunks)
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["text_id"], lists], ["doc_id", "text_id", "chunks"])

    texts = docs.where("doc_id is not null").selectExpr("cast(doc_id as bigint) as doc_id", "xxhash64(text) as text_id", "text")
    return texts.mapInArrow(run, "doc_id bigint, text_id bigint, chunks array<struct<digest: bigint, start: int, stop: int, n_words: int>>")


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Every passage that several documents hold: doc_id, text_id (the text's
    hash), start and stop (UTF-8 bytes in the text), n_words, first_doc_id and removed.

    A chunk stays in the document with the smallest id that holds it; elsewhere
    `removed` is true. A passage that is partly kept and partly removed gives a
    row for each part. Null and empty texts have no passages, and rows without
    doc_id take no part. Rows that repeat a doc_id are compared with other ids only,
    and each has its own passages. Digests have 64 bits.

    Chunks are counted per digest with partial sums, and joined back in a join
    that Spark can split, so a passage held by most documents is no hot key."""
    results, store = Store(docs), Store(docs)
    rows = store.keep(chunk_documents(docs).withColumn("row", F.monotonically_increasing_id()))
    chunks = rows.select("row", "doc_id", F.inline("chunks"))
    holders = chunks.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"))
    repeated = store.keep(holders.where("first_doc_id < last").drop("last"))
    found = chunks.join(repeated, "digest").withColumn("removed", F.col("doc_id") != F.col("first_doc_id"))
    # Repeated chunks in a row are a passage; a part of it is kept or removed.
    order = Window.partitionBy("row").orderBy("start", "stop")
    apart = F.coalesce(F.col("start") != F.lag("stop").over(order), F.lit(True))
    turns = apart | (F.col("removed") != F.lag("removed").over(order))
    parts = (
        found.withColumns({"apart": apart.cast("int"), "turns": turns.cast("int")})
        .withColumns({"passage": F.sum("apart").over(order), "part": F.sum("turns").over(order)})
        .withColumn("passage_words", F.sum("n_words").over(Window.partitionBy("row", "passage")))
        .where(F.col("passage_words") >= least_words)
    )
    passages = parts.groupBy("row", "part").agg(
        F.first("doc_id").alias("doc_id"),
        F.min("start").alias("start"),
        F.max("stop").alias("stop"),
        F.sum("n_words").alias("n_words"),
        F.min("first_doc_id").alias("first_doc_id"),
        F.first("removed").alias("removed"),
    )
    named = passages.join(rows.select("row", "text_id"), "row")
    found = results.keep(named.select("doc_id", "text_id", "start", "stop", "n_words", "first_doc_id", "removed"))
    store.clear()
    return found


def cut_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """`docs` without the removed passages; documents that have no word left go.

    Cuts hold for a doc_id and its text, so another text of the same id stays whole."""
    own = F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("cuts")
    cuts = passages.where("removed").groupBy("doc_id", "text_id").agg(own)
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_id"))
    joined = rows.join(cuts, ["doc_id", "text_id"], "left")
    raw = F.when(F.col("cuts").isNotNull(), F.encode("doc.text", "UTF-8"))
    bounds = F.expr("concat(array(named_struct('start', 0, 'stop', 0)), cuts, array(named_struct('start', octet_length(doc.text), 'stop', 0)))")
    kept = F.expr("""
        array_join(transform(slice(bounds, 2, size(bounds) - 1),
            (b, i) -> decode(substring(raw, bounds[i].stop + 1, b.start - bounds[i].stop), 'UTF-8')), '')
    """)
    cut = joined.withColumns({"raw": raw, "bounds": bounds})
    texts = cut.withColumn("text", F.when(F.col("cuts").isNull(), F.col("doc.text")).otherwise(kept))
    left = texts.where(F.col("cuts").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.select(*(F.col("text") if name == "text" else F.col("doc")[name].alias(name) for name in docs.columns))
