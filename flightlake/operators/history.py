"""Versions of records that are loaded again and again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.operators import keyed


def versions(
    rows: DataFrame,
    values: Sequence[str],
    key: str = "customer_id",
    load: str = "dataload",
    order: Sequence[str] = ("line_no", "file_name"),
) -> DataFrame:
    """One row per version of each record: key, `valid_from`, `valid_to` and values.

    Of several rows in one load the greatest by `order` counts. A version starts at
    the record's first load and wherever a value differs from the load before that
    holds the record (null equals null), so values that return to an earlier state
    start a new one. `valid_to` is the start of the next version, null for the
    current one. A record has one row per load at most, so each group is small."""
    by_load = Window.partitionBy(key).orderBy(load)
    state = F.struct(*values)
    loads = keyed.latest_by_key(rows, (key, load), order).withColumn("_before", F.lag(state).over(by_load))
    starts = loads.filter(F.col("_before").isNull() | ~state.eqNullSafe(F.col("_before")))
    return starts.select(key, F.col(load).alias("valid_from"), F.lead(load).over(by_load).alias("valid_to"), *values)
