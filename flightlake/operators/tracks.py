"""Per-aircraft track operators: previous position, legs and events.

An aircraft's rows are ordered by time. A plain window partitioned by the
aircraft would send one aircraft's whole history to one task, so these
operators split each aircraft's rows into day buckets. Because the keyed
table holds at most one row per aircraft and second, a bucket is bounded
(86,400 rows) however hot the aircraft. Each bucket is ordered on its own and
its first row is stitched to the last row of the aircraft's previous non-empty
bucket through a per-bucket summary, which has one row per aircraft and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.session import materialize

DAY_SECONDS = 86400
BUCKET = "_bucket"


def with_previous(
    df: DataFrame,
    columns: Sequence[str],
    key: str = "icao24",
    order: str = "time_position",
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Add `prev_<c>` for each column: its value on the previous row of the
    same `key` in `order` (null on the key's first row). Keeps `_bucket`."""
    cols = list(dict.fromkeys([order, *columns]))
    # Read twice below (rows and per-bucket summary): computed once.
    d = materialize(df.withColumn(BUCKET, F.floor(F.col(order) / F.lit(bucket_seconds))))
    w = Window.partitionBy(key, BUCKET).orderBy(F.col(order).asc())
    d = d.select(
        "*",
        *[F.lag(c).over(w).alias(f"_in_prev_{c}") for c in cols],
        (F.row_number().over(w) == 1).alias("_bucket_first"),
    )
    last = d.groupBy(key, BUCKET).agg(
        F.max_by(F.struct(*[F.col(c).alias(c) for c in cols]), F.col(order)).alias("_last")
    )
    wb = Window.partitionBy(key).orderBy(BUCKET)
    carry = last.select(key, BUCKET, F.lag("_last").over(wb).alias("_carry"))
    j = d.join(carry, on=[key, BUCKET], how="left")
    prev = [
        F.when(F.col("_bucket_first"), F.col("_carry").getField(c))
        .otherwise(F.col(f"_in_prev_{c}"))
        .alias(f"prev_{c}")
        for c in cols
    ]
    keep = [c for c in d.columns if not c.startswith("_in_prev_") and c != "_bucket_first"]
    return j.select(*keep, *prev)


def number_runs(
    df: DataFrame,
    start: str,
    key: str = "icao24",
    order: str = "time_position",
    name: str = "run_no",
) -> DataFrame:
    """Number runs per key: `name` counts the rows with `start` true up to
    and including this row, in order. Needs `_bucket` from `with_previous`.
    Within a bucket this is a running sum; the offset from earlier buckets
    comes from a running sum over the per-bucket summary."""
    s = F.col(start).cast("int")
    per_bucket = df.groupBy(key, BUCKET).agg(F.sum(s).alias("_starts"))
    wb = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        key, BUCKET, F.coalesce(F.sum("_starts").over(wb), F.lit(0)).alias("_offset")
    )
    w = Window.partitionBy(key, BUCKET).orderBy(F.col(order)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    d = df.withColumn("_within", F.sum(s).over(w))
    return (
        d.join(offsets, on=[key, BUCKET], how="left")
        .withColumn(name, (F.col("_offset") + F.col("_within")).cast("int"))
        .drop("_offset", "_within")
    )
