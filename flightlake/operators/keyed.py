"""The keyed time-series table: one row per (partition key, sort key).

Rows replace each other whole. Among rows with the same key, the one with the
greatest order tuple wins, so the result does not depend on the order in which
files or batches arrive, and loading the same rows again changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlake.layouts import KEY, LINEAGE, PARTITION_KEY, SORT_KEY


def _desc(order: Sequence[str | Column]) -> list[Column]:
    return [(F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in order]


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str] = KEY,
    order: Sequence[str | Column] = LINEAGE,
) -> DataFrame:
    """Keep, per key, the row with the greatest `order` tuple (nulls lose).

    Planned as one hash exchange on the keys. Spark puts a partial
    group limit before the exchange, so each map task sends at most one row
    per key: a key that holds a third of all rows still moves one row per
    task, not a third of the data.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*_desc(order))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str] = KEY,
    order: Sequence[str | Column] = LINEAGE,
) -> DataFrame:
    """Insert or replace whole rows by key. A pure function: write the result
    to a new path, never over a path the plan reads."""
    return latest_by_key(target.unionByName(updates), keys, order)


def get_items(table: DataFrame, keys_df: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Rows of `table` whose full key appears in `keys_df` (exact match). A key
    requested twice still returns one row; absent keys return nothing.

    A left-semi join; the planner broadcasts the key list only when its
    measured size is under the broadcast threshold, else it shuffles both.
    """
    wanted = keys_df.select(*keys)
    return table.join(wanted, on=list(keys), how="left_semi")


def get_item(table: DataFrame, key_values: dict) -> DataFrame:
    """The one row with the given full key, or none: an equality filter that
    reaches the scan as a pushed filter."""
    cond = F.lit(True)
    for k, v in key_values.items():
        cond = cond & (F.col(k) == F.lit(v))
    return table.filter(cond)


def query_key(
    table: DataFrame,
    value,
    partition_key: str = PARTITION_KEY,
    sort_key: str = SORT_KEY,
    bucket: int = 86400,
) -> DataFrame:
    """All rows of one partition key in sort-key order, with `seq` counting
    from 1 in that order.

    One key may hold a large share of the table, so its rows are not sent to
    one task: they are numbered within buckets of the sort key (a day of
    seconds by default) and each bucket is offset by the row count of the
    buckets before it, from a summary with one row per bucket.
    """
    rows = table.filter(F.col(partition_key) == F.lit(value))
    b = F.floor(F.col(sort_key) / F.lit(bucket)).alias("_b")
    rows = rows.withColumn("_b", b)
    counts = rows.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    w = Window.partitionBy("_b").orderBy(F.col(sort_key).asc_nulls_first())
    numbered = rows.withColumn("_within", F.row_number().over(w)).join(offsets, "_b")
    seq = (F.col("_offset") + F.col("_within")).cast("int")
    return numbered.withColumn("seq", seq).drop("_b", "_offset", "_within").orderBy(sort_key)


def diff_tables(
    a: DataFrame,
    b: DataFrame,
    keys: Sequence[str] = KEY,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Keys whose rows differ between two versions of a keyed table:
    `only_a`, `only_b` or `changed` (null equals null). One full outer join on
    the key."""
    cols = [c for c in (columns if columns is not None else a.columns) if c not in keys]
    left = a.select(*keys, F.struct(*cols).alias("_a"), F.lit(True).alias("_in_a"))
    right = b.select(*keys, F.struct(*cols).alias("_b"), F.lit(True).alias("_in_b"))
    j = left.join(right, on=list(keys), how="full_outer")
    change = (
        F.when(F.col("_in_b").isNull(), "only_a")
        .when(F.col("_in_a").isNull(), "only_b")
        .when(~F.col("_a").eqNullSafe(F.col("_b")), "changed")
    )
    return j.select(*keys, change.alias("change")).filter(F.col("change").isNotNull())
