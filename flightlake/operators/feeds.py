"""One table from several feeds of the same positions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.layouts import KEY


def merge_feeds(
    feeds: Sequence[tuple[str, DataFrame, Sequence[str]]],
    columns: Sequence[str],
    version: str = "snapshot_time",
    keys: Sequence[str] = KEY,
) -> DataFrame:
    """One row per key over all feeds: keys, `feed` (whose row it is), `n_feeds`
    (how many hold the key), `version` and `columns`.

    `feeds` lists each feed's name, its rows, and up to two whole-number columns
    that order rows of the feed with one version. The row with the greatest
    version wins whole; a null version loses to any other, and ties go to the
    feed named first. Feeds without a version column have null versions.

    One aggregation with partial results, so a task sends one row per key and
    feed copies of a hot key never meet in one place.
    """
    parts = []
    for place, (name, rows, order) in enumerate(feeds):
        within = [F.col(c).cast("bigint") for c in order] + [F.lit(-1).cast("bigint")] * (2 - len(order))
        known = F.col(version) if version in rows.columns else F.lit(None)
        winner = F.struct(
            known.cast("bigint").alias(version),
            F.lit(-place).alias("precedence"),
            within[0].alias("first"),
            within[1].alias("second"),
            F.lit(name).alias("feed"),
            *[F.col(c) for c in columns],
        )
        parts.append(rows.select(*keys, F.lit(1 << place).alias("held"), winner.alias("winner")))
    merged = reduce(DataFrame.unionByName, parts).groupBy(*keys).agg(F.max("winner").alias("winner"), F.bit_or("held").alias("held"))
    return merged.select(
        *keys,
        "winner.feed",
        F.bit_count("held").cast("bigint").alias("n_feeds"),
        f"winner.{version}",
        *[f"winner.{c}" for c in columns],
    )
