"""Token counts per document without token ids.

Texts are cut into pre-tokens that no vocabulary piece crosses. Each distinct
pre-token is counted once, and a document's count is the sum, over its
pre-tokens, of frequency times pieces. The join of pieces to frequencies takes
place where the texts are read: only counts leave the task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from flightlake.llm.bpe import groups, ship

# The library writes a space as this mark, which a text may hold itself.
MARK = "▁"
# A pre-token: spaces, then what follows up to the next space.
PRE_TOKEN = re.compile(f"[ {MARK}]+[^ {MARK}]*")
# Piece counts of short pre-tokens are remembered, this many at a time.
REMEMBERED, SHORT = 1_000_000, 64


class PieceCounts(dict):
    """Pieces per pre-token, counted when first asked for."""

    def __init__(self, path: str) -> None:
        super().__init__()
        self.model = SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(MARK in piece.lstrip(MARK) for piece in pieces):
            raise ValueError(f"{path}: pieces with an inner space can cross pre-tokens")

    def __missing__(self, piece: str) -> int:
        # The library puts a space before a text, so the first one is left out here.
        # A single space can't be asked for that way; it is one piece.
        n = len(self.model.encode(piece[1:])) if len(piece) > 1 else 1
        if len(piece) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = n
        return n


@lru_cache(maxsize=2)
def piece_counts(path: str) -> PieceCounts:
    return PieceCounts(path)


def count_texts(texts: list[str], known: PieceCounts) -> np.ndarray:
    """Tokens of each text; an empty one has none."""
    frequencies = (Counter(PRE_TOKEN.findall(" " + text)) if text else {} for text in texts)
    return np.fromiter((sum(n * known[piece] for piece, n in own.items()) for own in frequencies), np.int64, len(texts))


def count_tokens(docs: DataFrame, model: str, limit: int) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit of every whole text, as
    the sentencepiece model at `model` splits it, without begin and end tokens.
    A null text counts as empty."""
    name = ship(docs.sparkSession, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = piece_counts(SparkFiles.get(name))
        for batch in batches:
            for part in groups(batch, "text"):
                texts = pc.fill_null(part["text"], "")
                n_bytes = pc.cast(pc.binary_length(texts), pa.int64())
                n_tokens = pa.array(count_texts(texts.to_pylist(), known))
                yield pa.RecordBatch.from_arrays([part["doc_id"], n_bytes, n_tokens], ["doc_id", "n_bytes", "n_tokens"])

    counted = docs.selectExpr("cast(doc_id as bigint) as doc_id", "text").mapInArrow(run, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
