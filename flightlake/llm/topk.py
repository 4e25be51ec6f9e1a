"""Exact top-k search by inner product over integer vectors.

Vectors are sparse rows of (term, weight), a term being a component's place.
Candidates are held as postings per term. A query adds its weight times each
posting's weight into a dense array of scores, one term after the other; then
the k best of the array are selected, and the winners of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vectors per block. A task holds one block of candidates and one of queries.
CANDIDATE_BLOCK, QUERY_BLOCK = 16_384, 2048


def integer_vector(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component, as long; null if the vector is null or
    holds a component that is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def arrays(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A list column as rows, terms and weights of its non-zero components."""
    lists = column.combine_chunks()
    weights = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    sizes = np.diff(lists.offsets.to_numpy())
    rows = np.repeat(np.arange(len(sizes)), sizes)
    terms = np.arange(len(weights)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    some = weights != 0
    return rows[some], terms[some], weights[some]


def postings(column: pa.ChunkedArray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each term the candidates that have it, and its weights there."""
    rows, terms, weights = arrays(column)
    order = np.argsort(terms, kind="stable")
    names, starts = np.unique(terms[order], return_index=True)
    return dict(zip(names.tolist(), zip(np.split(rows[order], starts[1:]), np.split(weights[order], starts[1:]))))


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to smaller ids."""
    places = np.arange(len(scores))
    if len(scores) > k:
        least = np.partition(scores, -k)[-k]
        places = np.flatnonzero(scores >= least)
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The k best of one block of candidates for each query of one block."""
    ids = candidates["id"].to_numpy()
    index = postings(candidates["vector"])
    query_ids = queries["id"].to_numpy()
    rows, terms, weights = arrays(queries["vector"])
    starts = np.searchsorted(rows, np.arange(len(query_ids) + 1))
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for n, query in enumerate(query_ids):
        scores = np.zeros(len(ids), np.int64)
        for i in range(starts[n], starts[n + 1]):
            if (posting := index.get(int(terms[i]))) is not None:
                scores[posting[0]] += weights[i] * posting[1]
        others = np.flatnonzero(ids != query)
        top = others[best(scores[others], ids[others], k)]
        found.append((np.full(len(top), query), ids[top], scores[top]))
    columns = [np.concatenate(x).astype(np.int64) for x in zip(*found)] or [np.empty(0, np.int64)] * 3
    return pa.table(columns, names=["query_id", "vec_id", "score"])


def search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k highest inner products of each query with all `vectors` but its own:
    query_id, rank (from 1), vec_id, score; ties go to the smaller vec_id.

    Both inputs have columns id (long) and vector (array of long); a null id or
    vector takes no part. Vectors of different lengths are compared over the
    components that both have. Of queries with one id the least vector counts;
    candidates with one id are all listed.

    Queries and candidates are dealt into blocks, and each pair of blocks is one
    unit of work, so a task's memory depends on neither number."""
    vectors = vectors.where("id is not null and vector is not null").select("id", "vector")
    queries = queries.where("id is not null and vector is not null").groupBy("id").agg(F.min("vector").alias("vector"))
    blocks = max(1, -(-vectors.count() // CANDIDATE_BLOCK))
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def dealt(rows: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return rows.select(
            "*",
            F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other),
        )

    asked = dealt(queries, "query_block", query_blocks, "block", blocks)
    held = dealt(vectors, "block", blocks, "query_block", query_blocks)

    def run(asked: pa.Table, held: pa.Table) -> pa.Table:
        return search_block(asked, held, k)

    keys = ["query_block", "block"]
    winners = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(run, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return winners.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
