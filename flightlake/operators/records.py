"""Flat JSON records and small JSON drop files.

A flat-record file holds either one object or a top-level array of
objects. Each document is parsed once into a variant; an array yields one
record per element (pos its index) and an object one record (pos 0).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.functions import casts
from flightlake.layouts import BAD_CAST, CORRUPT_JSON, EMPTY_KEY, NULL_KEY
from flightlake.operators.states import json_list


def explode_records(docs: DataFrame, doc: str = "doc") -> DataFrame:
    """One row per record: the document's other columns, `parsed`, `pos` and
    `record` (a variant). Unparsable documents keep one row with null pos;
    empty arrays give none."""
    whole = F.try_parse_json(json_list(F.col(doc)))
    alone = F.size(F.try_variant_get(whole, "$", "array<variant>")) == 2
    v = F.when(alone, F.try_variant_get(whole, "$[0]", "variant"))
    is_array = F.schema_of_variant(v).startswith("ARRAY")
    records = F.when(is_array, F.try_variant_get(v, "$", "array<variant>")).otherwise(F.array(v))
    cols = [c for c in docs.columns if c != doc]
    d = docs.select(*cols, v.isNotNull().alias("parsed"), records.alias("_records"))
    return d.select(
        *cols,
        "parsed",
        F.posexplode_outer(F.when(F.col("parsed"), F.col("_records"))).alias("pos", "record"),
    ).filter(~F.col("parsed") | F.col("pos").isNotNull())


def field_text(record, name: str):
    """A record field as text (numbers as their JSON text); null if absent
    or JSON null."""
    return F.try_variant_get(F.col(record) if isinstance(record, str) else record, f"$.{name}", "string")


def typed_flat_records(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flat records to (icao24, time_position) rows with lineage, and the
    rejects with a reason: corrupt_json, null_key, empty_key or
    bad_cast:time_position."""
    rec = explode_records(docs)
    icao = field_text("record", "icao24")
    time_text = field_text("record", "time_position")
    time_position = casts.to_long(time_text)
    reason = (
        F.when(~F.col("parsed"), F.lit(CORRUPT_JSON))
        .when(icao.isNull() | time_text.isNull(), F.lit(NULL_KEY))
        .when(icao == "", F.lit(EMPTY_KEY))
        .when(time_position.isNull(), F.lit(BAD_CAST + "time_position"))
    )
    lineage = [c for c in rec.columns if c not in ("parsed", "pos", "record")]
    typed = rec.select(
        *lineage,
        F.col("pos").cast("int").alias("pos"),
        icao.alias("icao24"),
        time_position.alias("time_position"),
        reason.alias("reason"),
    )
    good = typed.filter(F.col("reason").isNull()).drop("reason")
    bad = typed.filter(F.col("reason").isNotNull())
    return good, bad


def convert_products(drops: DataFrame) -> DataFrame:
    """Product drop files to typed columns: the id stays text (leading zeros
    kept); created_at is the date of its YYYY-MM-DD text, or null when that
    is not a real date, in which case created_at_text keeps the text."""
    j = F.from_json(F.col("doc"), "product_id STRING, product_name STRING, created_at STRING")
    text = j.getField("created_at")
    day = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    return drops.select(
        j.getField("product_id").alias("product_id"),
        j.getField("product_name").alias("product_name"),
        day.alias("created_at"),
        F.when(day.isNull(), text).alias("created_at_text"),
        F.col("file_name").alias("source_file"),
    )
