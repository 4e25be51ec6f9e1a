"""Jobs over the position message stream, read as a table, each a function
of (spark, tables_dir).

The streaming forms of the same transforms are in `flightlake.streaming`.
The `*_SQL` constants state the same results in DuckDB's dialect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlake.operators import messages
from flightlake.plans.flights import STATE_TABLE_SQL
from flightlake.sources.snapshots import read_table


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.first_deliveries(read_table(spark, tables_dir, "flight_messages"))


def message_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid typed rows of every distinct message record."""
    good, _ = messages.typed_message_states(_records(spark, tables_dir))
    return good


def message_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's first delivery and its number of deliveries (without
    the payload, which is therefore never shuffled)."""
    deliveries = read_table(spark, tables_dir, "flight_messages")
    return messages.first_deliveries(deliveries, ("shard_id", "partition_key", "arrival_time"))


MESSAGE_DEDUP_SQL = """
SELECT sequence_number, arg_min(shard_id, arrival_time) AS shard_id,
       arg_min(partition_key, arrival_time) AS partition_key, min(arrival_time) AS arrival_time,
       count(*) AS n_deliveries
FROM flight_messages GROUP BY sequence_number"""


def message_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery latency per shard and hour of the payload time."""
    return messages.message_lag(read_table(spark, tables_dir, "flight_messages"))


_FIRST_SQL = """
WITH firsts AS (
  SELECT sequence_number, arg_min(shard_id, arrival_time) AS shard_id,
         min(arrival_time) AS arrival_time, arg_min(data, arrival_time) AS data
  FROM flight_messages GROUP BY sequence_number)
"""

MESSAGE_LAG_SQL = _FIRST_SQL + """
, t AS (
  SELECT shard_id, arrival_time,
         TRY_CAST(json_extract_string(data, '$.time') AS DECIMAL(38,6)) AS pt
  FROM firsts WHERE json_valid(data))
SELECT shard_id, CAST(floor(pt / 3600) * 3600 AS BIGINT) AS hour_start, count(*) AS n,
       max(epoch_us(arrival_time) / 1e6 - CAST(pt AS DOUBLE)) AS max_lag_s,
       count(*) FILTER (WHERE epoch_us(arrival_time) / 1e6 - CAST(pt AS DOUBLE) > 600) AS n_late
FROM t WHERE pt IS NOT NULL GROUP BY 1, 2"""

# The snapshot statement's steps over distinct message records instead of
# landed files: sequence_number stands where source_file stood.
MESSAGE_STATES_SQL = (
    _FIRST_SQL.replace("WITH firsts AS", "WITH firsts AS", 1)
    + STATE_TABLE_SQL.replace(
        "WITH state_docs AS (\n  SELECT file_name AS source_file, landed_at, doc, json_valid(doc) AS parsed\n"
        "  FROM snapshot_docs WHERE starts_with(file_name, 'states/')\n)",
        ", state_docs AS (\n  SELECT sequence_number AS source_file, arrival_time AS landed_at, data AS doc,"
        " json_valid(data) AS parsed\n  FROM firsts\n)",
    )
    + """
SELECT source_file AS sequence_number, pos, icao24, time_position, callsign, origin_country, last_contact,
       longitude, latitude, baro_altitude, on_ground, velocity, true_track, vertical_rate, sensors,
       geo_altitude, squawk, spi, position_source, category, snapshot_time
FROM judged_vectors WHERE reason IS NULL"""
)


def approx_aircraft_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct aircraft per UTC hour and origin country."""
    return messages.approx_aircraft_per_hour(message_states(spark, tables_dir))


def approx_altitude_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate altitude quantiles of airborne positions per country."""
    return messages.approx_altitude_quantiles(message_states(spark, tables_dir))


def on_ground_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-ground flag learned from velocity, altitude and vertical rate,
    scored for every typed message row with a held-out test split."""
    from flightlake.operators.models import on_ground_classifier as classify

    return classify(message_states(spark, tables_dir))
