"""Loaders: landed documents to the keyed state table, with rejects set aside.

Each loader is a pure function of DataFrames that returns (table, rejects).
One plan scans the documents, parses them with a fixed schema, explodes and
types the vectors, filters by box and keeps the latest row per key: the only
shuffle is the exchange on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.layouts import DEFAULT_BOX, KEY, KEY_LAYOUT, LINEAGE, STATE_COLUMNS, STATE_LAYOUT
from flightlake.operators import keyed, quality, states
from flightlake.session import materialize
from flightlake.sinks import files

# Output column order of the state table.
STATE_TABLE_COLUMNS = (
    "icao24",
    "time_position",
    "callsign",
    "origin_country",
    "last_contact",
    "longitude",
    "latitude",
    "baro_altitude",
    "on_ground",
    "velocity",
    "true_track",
    "vertical_rate",
    "sensors",
    "geo_altitude",
    "squawk",
    "spi",
    "position_source",
    "category",
    "snapshot_time",
    "source_file",
    "pos",
)

REJECT_COLUMNS = ("source_file", "pos", "snapshot_time", "icao24", "reason")


def typed_vectors(
    docs: DataFrame,
    lineage: Sequence[str] = ("source_file",),
    compat: bool = False,
    keep_empty: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Every vector of the documents, typed, with `reject_reason`; plus the
    parsed documents (for corrupt-document rejects and per-file reports)."""
    parsed = states.parse_snapshots(docs)
    exploded = states.explode_states(parsed, keep_empty=keep_empty)
    keep = [*lineage, "snapshot_time", "pos"]
    if keep_empty:
        keep = [*keep, "parsed"]
    typed = states.type_states(exploded, STATE_LAYOUT, compat=compat, keep=keep)
    return typed, parsed


def valid_states(
    docs: DataFrame,
    bbox: dict | None = DEFAULT_BOX,
    compat: bool = False,
    lineage: Sequence[str] = ("source_file",),
) -> tuple[DataFrame, DataFrame]:
    """Valid typed rows before key dedup (box applied when given), and the
    rejects (corrupt documents and bad vectors)."""
    return split_vectors(typed_vectors(docs, lineage=lineage, compat=compat, keep_empty=True)[0], bbox, lineage)


def split_vectors(typed: DataFrame, bbox: dict | None = DEFAULT_BOX, lineage: Sequence[str] = ("source_file",)) -> tuple[DataFrame, DataFrame]:
    """What `valid_states` returns, from the typed vectors of the documents, empty ones kept."""
    good, _ = states.split_valid(typed.filter(F.col("pos").isNotNull()).drop("parsed"))
    if bbox is not None:
        good = states.within_bbox(good, **bbox)
    rejects = states.rejected_rows(typed).select(*lineage, "pos", "snapshot_time", "icao24", "reason")
    return good, rejects


def load_states(
    docs: DataFrame,
    bbox: dict | None = DEFAULT_BOX,
    compat: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Landed snapshot documents (`source_file, doc`) to the keyed 18-slot
    state table and its rejects.

    Per (icao24, time_position) the row with the greatest
    (snapshot_time, source_file, pos) wins whole, nulls included, so the
    table equals a full reload whatever the file order.
    """
    return keyed_states(typed_vectors(docs, compat=compat, keep_empty=True)[0], bbox)


def keyed_states(typed: DataFrame, bbox: dict | None = DEFAULT_BOX) -> tuple[DataFrame, DataFrame]:
    """What `load_states` returns, from the typed vectors of the documents, empty ones kept."""
    good, rejects = split_vectors(typed, bbox)
    return keyed.latest_by_key(good, KEY, LINEAGE).select(*STATE_TABLE_COLUMNS), rejects


def store_states(docs: DataFrame, out: str, bbox: dict | None = DEFAULT_BOX, compat: bool = False) -> DataFrame:
    """`load_states`, with its results written as Parquet under `out`: the keyed
    `table`, the `rejects`, and a `report` of the vectors read, rejected, outside
    the box and kept per file. The documents are parsed once for all three.
    Returns the table as stored. A rerun over the same files stores the same rows."""
    typed = materialize(typed_vectors(docs, compat=compat, keep_empty=True)[0])
    good, _ = states.split_valid(typed.filter(F.col("pos").isNotNull()).drop("parsed"))
    if bbox is not None:
        good = states.within_bbox(good, **bbox)
    rejects = states.rejected_rows(typed).withColumn("pos", F.col("pos").cast("int"))
    return files.store(
        out,
        table=keyed.latest_by_key(good, KEY, LINEAGE).select(*STATE_TABLE_COLUMNS),
        rejects=rejects.select(*REJECT_COLUMNS),
        report=quality.vector_report(typed),
    )


def load_key_pairs(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two-slot key-pair documents to the keyed table, and a per-file report
    of vectors that carried a time (counted before dedup; files with null,
    empty or unparsable states report 0).

    Rows with a null time or a null or empty id are dropped; no box.
    """
    parsed = states.parse_snapshots(docs)
    exploded = states.explode_states(parsed, keep_empty=True)
    typed = states.type_states(
        exploded, KEY_LAYOUT, keep=["source_file", "snapshot_time", "pos", "parsed"]
    )
    report = typed.groupBy("source_file").agg(
        F.count("time_position").alias("n_with_time"),
    )
    rows = typed.filter(
        F.col("pos").isNotNull()
        & F.col("time_position").isNotNull()
        & F.col("icao24").isNotNull()
        & (F.col("icao24") != "")
    )
    table = keyed.latest_by_key(rows, KEY, LINEAGE).select(
        "icao24", "time_position", "snapshot_time", "source_file"
    )
    return table, report


__all__ = [
    "STATE_COLUMNS",
    "STATE_TABLE_COLUMNS",
    "REJECT_COLUMNS",
    "typed_vectors",
    "valid_states",
    "load_states",
    "store_states",
    "load_key_pairs",
]
