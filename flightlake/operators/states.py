"""Snapshot documents to typed state rows.

The steps are separate functions so batch loads, streams and the message ETL
share them:

    parse_snapshots -> explode_states -> type_states -> split_valid -> within_bbox

All of them are narrow transformations (no shuffle): they run where the
documents are read and keep every column expression in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.functions import casts
from flightlake.layouts import (
    BAD_CAST,
    CORRUPT_JSON,
    DECIMAL,
    DEFAULT_BOX,
    EMPTY_KEY,
    FLAG,
    INT,
    LONG,
    NULL_KEY,
    SNAPSHOT_SCHEMA,
    STATE_LAYOUT,
    TEXT,
    Slot,
)


def json_list(doc: Column) -> Column:
    """The text as the first element of a two-element JSON array.

    Spark's JSON functions stop reading at the end of a value, so they accept
    `{...} anything`. Inside an array, text after the document either breaks
    the array or adds to its elements."""
    return F.concat(F.lit("["), doc, F.lit(",null]"))


def parse_whole(text: Column, schema: str) -> Column:
    """The text as one JSON value of a type; null if it is none or more text follows."""
    found = F.from_json(json_list(text), f"ARRAY<{schema}>")
    return F.when(F.size(found) == 2, F.get(found, F.lit(0)))


def evaluate_once(df: DataFrame, keep, **exprs: Column) -> DataFrame:
    """Select `keep` plus the named expressions, computed once per row.

    The expressions are evaluated inside a one-row generator. The optimizer
    cannot push a later filter on their results below a generator, so an
    expensive expression (parsing a document) is never copied into a pushed
    filter and evaluated twice.
    """
    one = F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))
    return df.select(*keep, F.inline(one))


def parse_snapshots(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Parse a text column holding `{"time": ..., "states": [[...], ...]}`.

    Adds `parsed` (false for text that is not one JSON object, such as a
    truncated file or one with more text after the object), `snapshot_time` (integer part of `time`) and `states`
    (each slot a variant, so its JSON type is kept). The schema is fixed; no
    document influences how another is read. An object whose `states` has
    another shape is parsed, with null `states`. The document text is dropped.
    """
    j = F.from_json(json_list(F.col(doc_col)), f"ARRAY<STRUCT<{SNAPSHOT_SCHEMA}>>")
    cols = [c for c in docs.columns if c != doc_col]
    parsed = evaluate_once(docs, cols, _j=j)
    found = F.get("_j", F.lit(0))
    ok = F.coalesce(F.size("_j") == 2, F.lit(False)) & found.isNotNull()
    return parsed.select(
        *cols,
        ok.alias("parsed"),
        F.when(ok, casts.to_long(found.getField("time"))).alias("snapshot_time"),
        F.when(ok, found.getField("states")).alias("states"),
    )


def explode_states(parsed: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per state vector, with `pos` its 0-based index in `states`.

    With `keep_empty`, documents whose `states` is null, empty or unparsable
    keep one row with null `pos` and `state`, so per-file reports see them.
    """
    cols = [c for c in parsed.columns if c != "states"]
    # Always the outer form: the inner form makes the optimizer infer a
    # `size(states) > 0` filter and push it below the parse, which would
    # parse every document again. A filter on the generator's output cannot
    # move below it.
    out = parsed.select(*cols, F.posexplode_outer("states").alias("pos", "state"))
    if not keep_empty:
        out = out.filter(F.col("pos").isNotNull())
    return out


def _slot_value(state: Column, slot: Slot) -> Column:
    return F.get(state, slot.index)


def typed_slot(text: Column, kind: str) -> Column:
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
    raise ValueError(f"unknown slot kind {kind!r}")


def type_states(
    exploded: DataFrame,
    layout: Sequence[Slot] = STATE_LAYOUT,
    compat: bool = False,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Name and type the slots of `state` by `layout`; add `reject_reason`.

    Missing slots are null and slots past the layout are ignored. The reason
    is the first fault in this order: `null_key` (icao24 or time_position
    null), `empty_key` (icao24 is ''), then `bad_cast:<column>` for the first
    numeric slot, in slot order, whose value is present but not a number.

    `compat=True` reproduces the deployed loader: booleans null, an array
    `sensors` null, and geo_altitude and category as the slot's text (a number
    with a fraction as a float's text, `5259.0`). Rejects are the same as without it.
    """
    keep = [c for c in (keep if keep is not None else exploded.columns) if c != "state"]
    state = F.col("state")
    # Slot texts, then typed values, are each computed once per vector in a
    # one-row generator: the reject and box filters that follow refer to
    # plain columns, so pushing them down copies no cast or pattern match.
    text_cols = {s.name: f"_text_{s.index}" for s in layout}
    value_cols = {s.name: f"_value_{s.index}" for s in layout}
    text_exprs = {text_cols[s.name]: casts.slot_text(_slot_value(state, s)) for s in layout}
    if compat and "sensors" in text_cols:
        sensors = next(s for s in layout if s.name == "sensors")
        text_exprs["_sensors_is_array"] = F.schema_of_variant(_slot_value(state, sensors)).startswith("ARRAY")
    if compat:
        for s in layout:
            if s.name in ("geo_altitude", "category"):
                fraction = F.schema_of_variant(_slot_value(state, s)).rlike("^(DECIMAL|DOUBLE|FLOAT)")
                text_exprs[f"_as_text_{s.index}"] = F.when(fraction, casts.float_text(text_exprs[text_cols[s.name]])).otherwise(text_exprs[text_cols[s.name]])
    with_texts = evaluate_once(exploded, keep, **text_exprs)
    texts = {s.name: F.col(text_cols[s.name]) for s in layout}
    with_values = evaluate_once(
        with_texts,
        with_texts.columns,
        **{value_cols[s.name]: typed_slot(texts[s.name], s.kind) for s in layout},
    )
    typed = {s.name: F.col(value_cols[s.name]) for s in layout}

    names = {s.name for s in layout}
    faults: list[tuple[Column, str]] = []
    key_null = F.lit(False)
    for k in ("icao24", "time_position"):
        if k in names:
            key_null = key_null | texts[k].isNull()
    faults.append((key_null, NULL_KEY))
    if "icao24" in names:
        faults.append((texts["icao24"] == "", EMPTY_KEY))
    for s in layout:
        if s.numeric:
            faults.append((texts[s.name].isNotNull() & typed[s.name].isNull(), BAD_CAST + s.name))
    reason = F.when(F.lit(False), F.lit(None).cast("string"))
    for cond, why in faults:
        reason = reason.when(cond, F.lit(why))

    out = dict(typed)
    if compat:
        for flag in ("on_ground", "spi"):
            if flag in out:
                out[flag] = F.lit(None).cast("boolean")
        if "sensors" in out:
            out["sensors"] = F.when(~F.col("_sensors_is_array"), texts["sensors"])
        for s in layout:
            if s.name in ("geo_altitude", "category"):
                out[s.name] = F.col(f"_as_text_{s.index}")

    return with_values.select(
        *keep,
        *[out[s.name].alias(s.name) for s in layout],
        reason.alias("reject_reason"),
    )


def require(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where every given column is not null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def rejected_rows(typed: DataFrame) -> DataFrame:
    """The rejected rows of typed vectors that were exploded with
    `keep_empty`, with their `reason`: each bad vector's first fault, and
    `corrupt_json` for the one row that an unparsable document keeps."""
    vector_fault = F.when(F.col("pos").isNotNull(), F.col("reject_reason"))
    reason = F.when(F.col("parsed"), vector_fault).otherwise(F.lit(CORRUPT_JSON))
    return typed.withColumn("reason", reason).filter(F.col("reason").isNotNull()).drop("reject_reason")


def split_valid(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows without `reject_reason`, rejected rows with `reason`)."""
    good = typed.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    bad = typed.filter(F.col("reject_reason").isNotNull()).withColumnRenamed(
        "reject_reason", "reason"
    )
    return good, bad


def in_bbox(
    lat_min=DEFAULT_BOX["lat_min"],
    lat_max=DEFAULT_BOX["lat_max"],
    lon_min=DEFAULT_BOX["lon_min"],
    lon_max=DEFAULT_BOX["lon_max"],
    lat: str = "latitude",
    lon: str = "longitude",
) -> Column:
    """Inclusive box test; a null coordinate is outside. Bounds compare as
    exact decimals."""

    def b(x):
        return F.lit(x).cast("decimal(18,6)")

    # between() on non-null decimals; null coordinates make the test null,
    # which coalesce turns into false.
    test = F.col(lat).between(b(lat_min), b(lat_max)) & F.col(lon).between(b(lon_min), b(lon_max))
    return F.coalesce(test, F.lit(False))


def within_bbox(df: DataFrame, *, lat_min=None, lat_max=None, lon_min=None, lon_max=None) -> DataFrame:
    """Keep rows inside the box; unspecified bounds take the poll box."""
    box = dict(DEFAULT_BOX)
    for k, v in (("lat_min", lat_min), ("lat_max", lat_max), ("lon_min", lon_min), ("lon_max", lon_max)):
        if v is not None:
            box[k] = v
    return df.filter(in_bbox(**box))
