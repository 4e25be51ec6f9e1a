"""Slot layouts, read schemas and default bounds of the flight-position feed.

A state vector is a positional JSON array. A layout names each position and
says how its value is typed, so the same projection code serves the 18-slot
state vector and the two-slot key pair.
"""

from __future__ import annotations

from dataclasses import dataclass

# How a slot is typed.
TEXT = "text"  # text as is; arrays and objects become compact JSON text
LONG = "long"  # integer part of a number or numeric text
INT = "int"  # integer part, as INT
DECIMAL = "decimal"  # DECIMAL(18,6), rounded half up
FLAG = "flag"  # boolean

DECIMAL_TYPE = "decimal(18,6)"


@dataclass(frozen=True)
class Slot:
    index: int
    name: str
    kind: str

    @property
    def numeric(self) -> bool:
        return self.kind in (LONG, INT, DECIMAL)


# The 18 slots of a state vector, in position order.
STATE_LAYOUT: tuple[Slot, ...] = (
    Slot(0, "icao24", TEXT),
    Slot(1, "callsign", TEXT),
    Slot(2, "origin_country", TEXT),
    Slot(3, "time_position", LONG),
    Slot(4, "last_contact", LONG),
    Slot(5, "longitude", DECIMAL),
    Slot(6, "latitude", DECIMAL),
    Slot(7, "baro_altitude", DECIMAL),
    Slot(8, "on_ground", FLAG),
    Slot(9, "velocity", DECIMAL),
    Slot(10, "true_track", DECIMAL),
    Slot(11, "vertical_rate", DECIMAL),
    Slot(12, "sensors", TEXT),
    Slot(13, "geo_altitude", DECIMAL),
    Slot(14, "squawk", TEXT),
    Slot(15, "spi", FLAG),
    Slot(16, "position_source", INT),
    Slot(17, "category", INT),
)

# The two slots of a key-pair vector.
KEY_LAYOUT: tuple[Slot, ...] = (
    Slot(0, "icao24", TEXT),
    Slot(1, "time_position", LONG),
)

STATE_COLUMNS: tuple[str, ...] = tuple(s.name for s in STATE_LAYOUT)

# The keyed table's partition key and sort key.
PARTITION_KEY = "icao24"
SORT_KEY = "time_position"
KEY = (PARTITION_KEY, SORT_KEY)

# Lineage columns carried by every typed state row.
LINEAGE = ("snapshot_time", "source_file", "pos")

# The poll box: latitude 49.00 to 54.83, longitude 14.12 to 24.15.
DEFAULT_BOX = {"lat_min": "49.00", "lat_max": "54.83", "lon_min": "14.12", "lon_max": "24.15"}

# The eight fields of the flight summary record, in record order.
SUMMARY_FIELDS = (
    "icao24",
    "callsign",
    "origin_country",
    "time_position",
    "longitude",
    "latitude",
    "altitude",
    "velocity",
)

# Snapshot document read schema: every slot is read as a variant so that its
# JSON type survives; `time` is read as text because it is sometimes quoted.
SNAPSHOT_SCHEMA = "time STRING, states ARRAY<ARRAY<VARIANT>>"

# Reject reasons.
CORRUPT_JSON = "corrupt_json"
NULL_KEY = "null_key"
EMPTY_KEY = "empty_key"
BAD_CAST = "bad_cast:"
