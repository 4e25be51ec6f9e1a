"""Typed-attribute items: `{"attr": {"S": "text"}, "n": {"N": "8"}, ...}`.

This is the export format of key-value tables: every attribute is tagged
with its type, S (string), N (number as text), BOOL or NULL. `from_items`
turns such lines into typed columns; `to_items` writes typed rows back out.
Both are single projections; only `latest_item_per_key` shuffles (on the
key).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake.functions import casts
from flightlake.layouts import DECIMAL, FLAG, INT, LONG, TEXT
from flightlake.operators import keyed, states

ITEM_SCHEMA = "MAP<STRING, STRUCT<S: STRING, N: STRING, BOOL: BOOLEAN, NULL: BOOLEAN>>"

# Attributes of an exported flight item and how each is typed on import.
FLIGHT_ITEM_ATTRIBUTES: tuple[tuple[str, str], ...] = (
    ("icao24", TEXT),
    ("time_position", LONG),
    ("callsign", TEXT),
    ("origin_country", TEXT),
    ("last_contact", LONG),
    ("longitude", DECIMAL),
    ("latitude", DECIMAL),
    ("baro_altitude", DECIMAL),
    ("on_ground", FLAG),
    ("velocity", DECIMAL),
    ("squawk", TEXT),
    ("geo_altitude", DECIMAL),
    ("category", INT),
)

ITEM_KEY = ("icao24", "time_position")
MALFORMED_NUMBER = "malformed_number"


def _typed(text: Column, kind: str) -> Column:
    if kind == TEXT:
        return text
    if kind == LONG:
        return casts.to_long(text)
    if kind == INT:
        return casts.to_int(text)
    if kind == DECIMAL:
        return casts.to_decimal(text)
    if kind == FLAG:
        return casts.to_flag(text)
    raise ValueError(kind)


def from_items(
    lines: DataFrame,
    item: str = "item",
    attributes: Sequence[tuple[str, str]] = FLIGHT_ITEM_ATTRIBUTES,
    key: Sequence[str] = ITEM_KEY,
    lineage: Sequence[str] = ("export_file", "line_no"),
) -> tuple[DataFrame, DataFrame]:
    """(typed rows, rejects). A line is rejected when it does not parse
    (`corrupt_json`), lacks a key attribute (`null_key`), or holds an N
    value that is not a number (`malformed_number`)."""
    m = states.parse_whole(F.col(item), ITEM_SCHEMA)
    d = lines.select(*lineage, m.alias("_m"))
    cols = {}
    for name, kind in attributes:
        v = F.col("_m").getItem(name)
        if kind == FLAG:
            cols[name] = F.coalesce(v.getField("BOOL"), casts.to_flag(v.getField("S")))
        else:
            cols[name] = _typed(casts.resolve_choice(v, order=("S", "N", "BOOL")), kind)
    bad_number = F.exists(
        F.map_values(F.col("_m")),
        lambda x: x.getField("N").isNotNull() & ~casts.is_number(x.getField("N")),
    )
    missing_key = F.lit(False)
    for k in key:
        missing_key = missing_key | cols[k].isNull()
    reason = (
        F.when(F.col("_m").isNull(), F.lit("corrupt_json"))
        .when(bad_number, F.lit(MALFORMED_NUMBER))
        .when(missing_key, F.lit("null_key"))
    )
    typed = d.select(*lineage, *[c.alias(n) for n, c in cols.items()], reason.alias("reason"))
    good = typed.filter(F.col("reason").isNull()).drop("reason")
    bad = typed.filter(F.col("reason").isNotNull()).select(*lineage, "reason")
    return good, bad


def latest_item_per_key(rows: DataFrame, key: Sequence[str] = ITEM_KEY, order=("export_file", "line_no")) -> DataFrame:
    return keyed.latest_by_key(rows, key, order)


def _attribute(c: Column, dtype: T.DataType) -> Column:
    """One tagged attribute value; the struct's null fields are left out of
    the JSON text."""
    null_tag = F.struct(
        F.lit(None).cast("string").alias("S"),
        F.lit(None).cast("string").alias("N"),
        F.lit(None).cast("boolean").alias("BOOL"),
        F.lit(True).alias("NULL"),
    )
    if isinstance(dtype, T.BooleanType):
        value = F.struct(
            F.lit(None).cast("string").alias("S"),
            F.lit(None).cast("string").alias("N"),
            c.alias("BOOL"),
            F.lit(None).cast("boolean").alias("NULL"),
        )
    elif isinstance(dtype, (T.DecimalType, T.DoubleType, T.FloatType)):
        value = F.struct(
            F.lit(None).cast("string").alias("S"),
            casts.plain_number_text(c.cast("string")).alias("N"),
            F.lit(None).cast("boolean").alias("BOOL"),
            F.lit(None).cast("boolean").alias("NULL"),
        )
    elif isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        value = F.struct(
            F.lit(None).cast("string").alias("S"),
            c.cast("string").alias("N"),
            F.lit(None).cast("boolean").alias("BOOL"),
            F.lit(None).cast("boolean").alias("NULL"),
        )
    else:
        value = F.struct(
            c.cast("string").alias("S"),
            F.lit(None).cast("string").alias("N"),
            F.lit(None).cast("boolean").alias("BOOL"),
            F.lit(None).cast("boolean").alias("NULL"),
        )
    return F.when(c.isNull(), null_tag).otherwise(value)


def to_items(rows: DataFrame, columns: Sequence[str], key: Sequence[str] = ITEM_KEY) -> DataFrame:
    """One `item` JSON text per row, tagging each column by its type:
    strings S, numbers N (text without trailing zeros), booleans BOOL, nulls
    NULL. The key columns are kept beside the item."""
    types = {f.name: f.dataType for f in rows.schema.fields}
    item = F.struct(*[_attribute(F.col(c), types[c]).alias(c) for c in columns])
    return rows.select(*key, F.to_json(item).alias("item"))
