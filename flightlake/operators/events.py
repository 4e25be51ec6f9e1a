"""Storage audit events and small function events.

Storage events are nested records `detail.eventName`,
`detail.requestParameters.bucketName` and so on. The loader's trigger is an
event pattern: every listed field must equal one of its values (or start with
a prefix), and a null field matches nothing. Redelivered events share an
event_id and are counted once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.functions import casts
from flightlake.operators import states

# The loader's trigger: a new object written to the snapshot bucket.
NEW_SNAPSHOT_PATTERN = {
    "detail_type": ["Storage API Call via Audit Trail"],
    "source": ["objectstore"],
    "detail.eventSource": ["objectstore.internal"],
    "detail.eventName": ["PutObject"],
    "detail.requestParameters.bucketName": ["flight-snapshots"],
}

# The audit trail keeps write events on objects under this resource prefix.
SNAPSHOT_RESOURCE_PREFIX = "objectstore:::flight-snapshots/"


def event_pattern(equals: Mapping[str, Sequence[str]], prefixes: Mapping[str, str] | None = None) -> Column:
    """AND over fields of 'value is one of' and 'value starts with'; a null
    field gives false."""
    cond = F.lit(True)
    for field, values in equals.items():
        cond = cond & F.coalesce(F.col(field).isin(list(values)), F.lit(False))
    for field, prefix in (prefixes or {}).items():
        cond = cond & F.coalesce(F.col(field).startswith(prefix), F.lit(False))
    return cond


def match_events(events: DataFrame, equals=NEW_SNAPSHOT_PATTERN, prefixes=None) -> DataFrame:
    return events.filter(event_pattern(equals, prefixes))


def object_events(matched: DataFrame, distinct: bool = True) -> DataFrame:
    """(bucket, object_key, event_id, event_time) of matched events with a
    key; one row per event_id when `distinct`."""
    params = F.col("detail.requestParameters")
    out = matched.select(
        params.getField("bucketName").alias("bucket"),
        params.getField("key").alias("object_key"),
        "event_id",
        "event_time",
    ).filter(F.col("object_key").isNotNull())
    return out.dropDuplicates(["event_id"]) if distinct else out


def files_to_load(obj_events: DataFrame) -> DataFrame:
    """Per object: distinct matching events and the earliest event time."""
    return obj_events.groupBy("bucket", "object_key").agg(
        F.countDistinct("event_id").alias("n_events"),
        F.min("event_time").alias("first_event_time"),
    )


def new_file_events(events: DataFrame) -> DataFrame:
    return files_to_load(object_events(match_events(events)))


def select_writes(events: DataFrame, prefixes: Sequence[str] = (SNAPSHOT_RESOURCE_PREFIX,), include_management: bool = True) -> DataFrame:
    """Write events that are management events or touch a resource under one
    of the prefixes; one row per event_id."""
    touches = F.lit(False)
    for p in prefixes:
        touches = touches | F.coalesce(F.col("resource").startswith(p), F.lit(False))
    keep = touches
    if include_management:
        keep = keep | F.col("management")
    kept = events.filter(~F.col("read_only") & F.coalesce(keep, F.lit(False)))
    return kept.dropDuplicates(["event_id"]).select(
        "event_id",
        "event_time",
        F.col("detail.eventName").alias("event_name"),
        "management",
        "resource",
    )


def _number(text: Column) -> Column:
    """The number that a text holds; anything else is null."""
    return F.when(casts.is_number(text), text.try_cast("double"))


def _finite(x: Column) -> Column:
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def with_area(requests: DataFrame, payload: str = "payload") -> DataFrame:
    """area = length * width from the JSON payload, null when either is
    missing or not a number or the product is not finite; result is the JSON
    object {"area": area}.

    The payload is parsed once with both fields read as text, so a quoted
    number counts as its number."""
    j = states.parse_whole(F.col(payload), "STRUCT<length: STRING, width: STRING>")
    length = _finite(_number(j.getField("length")))
    width = _finite(_number(j.getField("width")))
    area = _finite(length * width)
    return requests.select("request_id", area.alias("area")).select(
        "request_id",
        "area",
        F.to_json(F.struct("area"), {"ignoreNullFields": "false"}).alias("result"),
    )
