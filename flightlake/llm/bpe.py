"""Byte-level BPE encoding and decoding with a given vocabulary.

A pre-token is merged through a rank queue: adjacent token pairs that form a
vocabulary entry wait in a bucket per rank, and a bitmap over the buckets, with
bitmaps over its words above it, yields the lowest rank by find-first-set. So a
pre-token of n bytes takes about n steps, however long it is.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Ids of short pre-tokens are remembered, this many at a time.
REMEMBERED, SHORT = 1_000_000, 64
# Texts are encoded in groups of about so many characters, which bounds memory.
GROUP = 2_000_000


class RankQueue:
    """Positions by merge rank, lowest rank first; ranks are below 64 ** 3."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[int]] = {}
        self.top = 0
        self.middle = [0] * 64
        self.low = [0] * 64**2

    def open(self, rank: int, positions: list[int]) -> None:
        """Start the bucket of a rank that has none."""
        self.buckets[rank] = positions
        self.low[rank >> 6] |= 1 << (rank & 63)
        self.middle[rank >> 12] |= 1 << (rank >> 6 & 63)
        self.top |= 1 << (rank >> 12)

    def push(self, rank: int, position: int) -> None:
        if rank in self.buckets:
            self.buckets[rank].append(position)
        else:
            self.open(rank, [position])

    def pop(self) -> tuple[int, list[int]] | None:
        """The lowest rank and its positions, which leave the queue."""
        if not self.top:
            return None
        first = lambda word: (word & -word).bit_length() - 1
        a = first(self.top)
        b = a << 6 | first(self.middle[a])
        rank = b << 6 | first(self.low[b])
        self.low[b] &= self.low[b] - 1
        if not self.low[b]:
            self.middle[a] &= self.middle[a] - 1
            if not self.middle[a]:
                self.top &= self.top - 1
        return rank, self.buckets.pop(rank)


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token, from a file with a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merger:
    """Merges the bytes of pre-tokens into the tokens of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if max(ranks.values()) >= 64**3:
            raise ValueError(f"ranks must be below {64**3}")
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)])
        # The rank of every pair of tokens that makes a token.
        self.pairs = {
            ranks[token[:i]] << 18 | ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.keys = np.array(sorted(self.pairs))
        self.key_ranks = np.array([self.pairs[key] for key in self.keys.tolist()])
        self.queue = RankQueue()

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each pre-token, as the bytes of 32-bit numbers. All share one
        rank queue: a bucket holds the pairs of its rank in every one of them."""
        pairs, queue = self.pairs, self.queue
        # Tokens as a linked list over the bytes, with a gap after each pre-token.
        data = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)
        gaps = np.cumsum([len(piece) + 1 for piece in pieces]) - 1
        ids = self.of_byte[data]
        ids[gaps] = -1
        keys = ids[:-1] << 18 | ids[1:]
        keys[(ids[:-1] < 0) | (ids[1:] < 0)] = -1
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        pair_ranks = np.where(self.keys[at] == keys, self.key_ranks[at], -1)
        first = np.flatnonzero(pair_ranks >= 0)
        first = first[np.argsort(pair_ranks[first], kind="stable")]
        found, starts = np.unique(pair_ranks[first], return_index=True)
        starts, positions = [*starts.tolist(), len(first)], first.tolist()
        for n, rank in enumerate(found.tolist()):
            queue.open(rank, positions[starts[n] : starts[n + 1]])
        waiting = [*pair_ranks.tolist(), -1]  # the rank that the pair at a position waits for
        tokens, after, before = ids.tolist(), list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))

        while (found := queue.pop()) is not None:
            rank, positions = found
            for i in sorted(positions):
                if waiting[i] != rank:  # stale: one of its tokens has changed
                    continue
                gone = after[i]
                right, left = after[gone], before[i]
                tokens[i], tokens[gone], waiting[gone] = rank, -1, -1
                after[i], before[right] = right, i
                waiting[i] = -1
                if tokens[right] >= 0:
                    new = pairs.get(rank << 18 | tokens[right])
                    if new is not None:
                        waiting[i] = new
                        queue.push(new, i)
                if left >= 0 and tokens[left] >= 0:
                    new = pairs.get(tokens[left] << 18 | rank)
                    waiting[left] = -1 if new is None else new
                    if new is not None:
                        queue.push(new, left)

        merged = np.array(tokens, np.int32)
        some = merged >= 0
        ends = (4 * np.cumsum(some)[gaps]).tolist()
        data = merged[some].tobytes()
        return [data[i:j] for i, j in zip([0, *ends], ends)]


class Encoder:
    """Ids of texts, with the ids of short pre-tokens remembered."""

    def __init__(self, path: str) -> None:
        self.merger = Merger(read_ranks(path))
        self.split = regex.compile(SPLIT)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The ids of each text; every match of the split pattern is a pre-token."""
        split = [self.split.findall(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*split).difference(self.known))
        if new:
            self.known.update(zip(new, self.merger.merge([piece.encode() for piece in new])))
        ids = [b"".join(map(self.known.__getitem__, own)) for own in split]
        for piece in new:
            if len(piece) > SHORT:
                del self.known[piece]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)


@lru_cache(maxsize=2)
def token_bytes(path: str) -> pa.Array:
    """The bytes of every token, by id; null where an id is free."""
    tokens = {rank: token for token, rank in read_ranks(path).items()}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())


def decode(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The bytes that each list of ids stands for."""
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens.take(ids.values)), b"")


def groups(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about GROUP bytes of text, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(batch):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + GROUP, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def ship(spark: SparkSession, path: str) -> str:
    """Send the vocabulary file to the executors; return its name there."""
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def encode_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """doc_id and ids (array of int) of every whole text. A null or empty text has no ids."""
    name = ship(docs.sparkSession, vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(SparkFiles.get(name))
        for batch in batches:
            for part in groups(batch, "text"):
                ids = own.encode(pc.fill_null(part["text"], "").to_pylist())
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids], ["doc_id", "ids"])

    return docs.selectExpr("cast(doc_id as bigint) as doc_id", "text").mapInArrow(run, "doc_id bigint, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """The columns doc_id and ids, and `decoded`, the bytes that the ids stand for."""
    name = ship(encoded.sparkSession, vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(SparkFiles.get(name))
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                ids = pa.concat_arrays([part["ids"]])
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids, decode(ids, tokens)], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, decoded binary")
