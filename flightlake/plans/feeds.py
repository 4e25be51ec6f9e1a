"""The table merged from all feeds, as a function of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlake.operators import feeds, polls, states
from flightlake.plans import flights, messages, tables
from flightlake.plans.polls import RESPONSE_VECTORS_SQL
from flightlake.session import work_dir
from flightlake.sinks import files
from flightlake.sources.snapshots import read_table

FEED_COLUMNS = (
    "callsign",
    "origin_country",
    "last_contact",
    "longitude",
    "latitude",
    "baro_altitude",
    "on_ground",
    "velocity",
    "squawk",
    "geo_altitude",
    "category",
)


def merge_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions inside the poll box from landed files, the message stream,
    recorded polls and item exports, each key once. The merged table is written to
    a new shared folder and read back."""
    found = [
        ("files", flights.state_table(spark, tables_dir), ()),
        ("messages", messages.message_states(spark, tables_dir), ("sequence_number", "pos")),
        ("polls", polls.response_vectors(read_table(spark, tables_dir, "poll_responses")), ("request_id", "pos")),
        ("items", tables.import_table_items(spark, tables_dir), ()),
    ]
    merged = feeds.merge_feeds([(name, states.within_bbox(rows), order) for name, rows, order in found], FEED_COLUMNS)
    return files.store(work_dir(spark, "merged-feeds"), table=merged)


_COLUMNS = ", ".join(FEED_COLUMNS)
MERGE_FEEDS_SQL = f"""
WITH feeds AS (
  SELECT 'files' AS feed, 1 AS place, 0 AS major, 0 AS minor, snapshot_time, icao24, time_position, {_COLUMNS}
  FROM ({flights.LOAD_STATES_SQL})
  UNION ALL
  SELECT 'messages', 2, sequence_number, pos, snapshot_time, icao24, time_position, {_COLUMNS}
  FROM ({messages.MESSAGE_STATES_SQL})
  UNION ALL
  SELECT 'polls', 3, source_file, pos, snapshot_time, icao24, time_position, {_COLUMNS}
  FROM ({RESPONSE_VECTORS_SQL} SELECT * FROM judged_vectors WHERE reason IS NULL)
  UNION ALL
  SELECT 'items', 4, 0, 0, NULL, icao24, time_position, {_COLUMNS} FROM ({tables.IMPORT_TABLE_ITEMS_SQL})
), inside AS (
  SELECT *, row_number() OVER (PARTITION BY icao24, time_position
    ORDER BY snapshot_time DESC NULLS LAST, place, major DESC, minor DESC) AS rn
  FROM feeds WHERE latitude BETWEEN 49.00 AND 54.83 AND longitude BETWEEN 14.12 AND 24.15
), held AS (SELECT icao24, time_position, count(DISTINCT feed) AS n_feeds FROM inside GROUP BY ALL)
SELECT i.icao24, i.time_position, feed, n_feeds, snapshot_time, {_COLUMNS}
FROM inside i JOIN held h ON i.icao24 = h.icao24 AND i.time_position = h.time_position WHERE rn = 1"""
