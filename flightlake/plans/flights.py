"""Jobs over the keyed state table, each a function of (spark, tables_dir).

`tables_dir` is the folder holding the landing tables as Parquet
(`snapshot_docs.parquet` and so on). Each job loads the state table from the
landed snapshot documents and runs one analysis on it.

The `*_SQL` constants state the same results in DuckDB's dialect over the
landing tables, written independently of the Spark plans; the test suite
compares the two.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.layouts import DEFAULT_BOX
from flightlake.operators import encounters, traffic
from flightlake.plans import load
from flightlake.session import work_dir
from flightlake.sources.snapshots import snapshot_documents

STATE_TABLE_SQL = (Path(__file__).with_name("state_table.sql")).read_text()


def state_table(spark: SparkSession, tables_dir: str, bbox: dict | None = DEFAULT_BOX, compat: bool = False) -> DataFrame:
    """The keyed state table built from the landed 'states/' documents."""
    table, _ = load.load_states(snapshot_documents(spark, tables_dir), bbox=bbox, compat=compat)
    return table


def load_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship load: typed, deduplicated 18-slot state table with lineage. Table,
    rejects and report are written to a new shared folder; returns the table."""
    return load.store_states(snapshot_documents(spark, tables_dir), work_dir(spark, "states"))


LOAD_STATES_SQL = STATE_TABLE_SQL + "SELECT * FROM state_table"


def load_states_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deployed loader's exact output: booleans and array sensors null,
    geo_altitude and category as text; written like `load_states`."""
    return load.store_states(snapshot_documents(spark, tables_dir), work_dir(spark, "states-compat"), compat=True)


# As the state table, with the deployed loader's four differences: no
# booleans, no array sensors, geo_altitude and category as the slot's text
# (a number with a fraction as a float's text: 5259.00 gives 5259.0).
LOAD_STATES_COMPAT_SQL = STATE_TABLE_SQL + """
, compat AS (
  SELECT icao24, time_position, callsign, origin_country, last_contact, longitude, latitude, baro_altitude,
         CAST(NULL AS BOOLEAN) AS on_ground, velocity, true_track, vertical_rate,
         CASE WHEN j12 = 'ARRAY' THEN NULL ELSE sensors END AS sensors,
         CASE WHEN j13 = 'DOUBLE' THEN CAST(CAST(t13 AS DOUBLE) AS VARCHAR) ELSE t13 END
           AS geo_altitude,
         squawk, CAST(NULL AS BOOLEAN) AS spi, position_source,
         CASE WHEN j17 = 'DOUBLE' THEN CAST(CAST(t17 AS DOUBLE) AS VARCHAR) ELSE t17 END
           AS category,
         snapshot_time, source_file, pos
  FROM judged_vectors
  WHERE reason IS NULL AND latitude BETWEEN 49.00 AND 54.83 AND longitude BETWEEN 14.12 AND 24.15)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY icao24, time_position
    ORDER BY snapshot_time DESC NULLS LAST, source_file DESC, pos DESC) AS rn
  FROM compat)
WHERE rn = 1"""


def country_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin country: positions and aircraft inside the poll box,
    positions on the ground, highest barometric altitude."""
    return traffic.country_summary(state_table(spark, tables_dir))


COUNTRY_SUMMARY_SQL = STATE_TABLE_SQL + """
SELECT origin_country, count(*) AS n_positions, count(DISTINCT icao24) AS n_aircraft,
       count(*) FILTER (WHERE on_ground) AS n_on_ground, max(baro_altitude) AS max_baro_altitude
FROM state_table GROUP BY origin_country"""


def daily_country_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.daily_country_summary(state_table(spark, tables_dir))


DAILY_COUNTRY_SUMMARY_SQL = STATE_TABLE_SQL + """
SELECT CAST(to_timestamp(time_position) AT TIME ZONE 'UTC' AS DATE) AS day, origin_country,
       count(*) AS n_positions, count(DISTINCT icao24) AS n_aircraft,
       count(*) FILTER (WHERE on_ground) AS n_on_ground, max(baro_altitude) AS max_baro_altitude
FROM state_table GROUP BY 1, 2"""


def latest_position_per_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.latest_position_per_aircraft(state_table(spark, tables_dir))


LATEST_POSITION_PER_AIRCRAFT_SQL = STATE_TABLE_SQL + """
SELECT icao24, time_position, callsign, latitude, longitude, baro_altitude, on_ground, velocity, true_track
FROM (SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY time_position DESC,
        snapshot_time DESC NULLS LAST, source_file DESC, pos DESC) AS rn FROM state_table)
WHERE rn = 1"""


def hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.hourly_traffic(state_table(spark, tables_dir))


HOURLY_TRAFFIC_SQL = STATE_TABLE_SQL + """
SELECT time_position - (time_position % 3600) AS hour_start, count(*) AS n_positions,
       count(DISTINCT icao24) AS n_aircraft, count(*) FILTER (WHERE NOT on_ground) AS n_airborne
FROM state_table GROUP BY 1"""


def flight_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.flight_legs(state_table(spark, tables_dir))


FLIGHT_LEGS_SQL = STATE_TABLE_SQL + """
, marked AS (
  SELECT icao24, time_position, baro_altitude,
    CASE WHEN lag(time_position) OVER w IS NULL OR time_position - lag(time_position) OVER w > 1800
         THEN 1 ELSE 0 END AS s
  FROM state_table WINDOW w AS (PARTITION BY icao24 ORDER BY time_position)
), numbered AS (
  SELECT *, CAST(sum(s) OVER (PARTITION BY icao24 ORDER BY time_position
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS leg_no FROM marked
)
SELECT icao24, leg_no, min(time_position) AS start_time, max(time_position) AS end_time,
       count(*) AS n_positions, max(baro_altitude) AS max_baro_altitude
FROM numbered GROUP BY icao24, leg_no"""


def takeoffs_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.takeoffs_landings(state_table(spark, tables_dir))


TAKEOFFS_LANDINGS_SQL = STATE_TABLE_SQL + """
SELECT icao24, time_position, event, latitude, longitude FROM (
  SELECT *, CASE WHEN prev AND NOT on_ground THEN 'takeoff'
                 WHEN NOT prev AND on_ground THEN 'landing' END AS event
  FROM (SELECT *, lag(on_ground) OVER (PARTITION BY icao24 ORDER BY time_position) AS prev
        FROM state_table WHERE on_ground IS NOT NULL))
WHERE event IS NOT NULL"""


def position_jumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.position_jumps(state_table(spark, tables_dir))


POSITION_JUMPS_SQL = STATE_TABLE_SQL + """
, steps AS (
  SELECT icao24, time_position, lag(time_position) OVER w AS prev_time_position,
    2 * 6371000.0 * asin(sqrt(least(1.0,
      pow(sin(radians(CAST(latitude AS DOUBLE) - CAST(lag(latitude) OVER w AS DOUBLE)) / 2), 2)
      + cos(radians(CAST(lag(latitude) OVER w AS DOUBLE))) * cos(radians(CAST(latitude AS DOUBLE)))
      * pow(sin(radians(CAST(longitude AS DOUBLE) - CAST(lag(longitude) OVER w AS DOUBLE)) / 2), 2)))) AS distance_m
  FROM state_table WINDOW w AS (PARTITION BY icao24 ORDER BY time_position)
)
SELECT icao24, time_position, prev_time_position, distance_m,
       CASE WHEN time_position > prev_time_position
            THEN distance_m / (time_position - prev_time_position) END AS implied_speed
FROM steps
WHERE prev_time_position IS NOT NULL AND (
  (time_position > prev_time_position AND distance_m / (time_position - prev_time_position) > 400)
  OR (time_position = prev_time_position AND distance_m > 0))"""


def emergency_squawks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.emergency_squawks(state_table(spark, tables_dir))


EMERGENCY_SQUAWKS_SQL = STATE_TABLE_SQL + """
SELECT icao24, time_position, squawk,
       CASE squawk WHEN '7500' THEN 'hijack' WHEN '7600' THEN 'radio failure' ELSE 'emergency' END AS meaning,
       callsign, latitude, longitude
FROM state_table WHERE squawk IN ('7500', '7600', '7700')"""


def callsign_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.callsign_changes(state_table(spark, tables_dir))


CALLSIGN_CHANGES_SQL = STATE_TABLE_SQL + """
SELECT icao24, count(*) AS n_callsigns, list_sort(list(cs)) AS callsigns FROM (
  SELECT DISTINCT icao24, rtrim(callsign, ' ') AS cs FROM state_table
  WHERE callsign IS NOT NULL AND rtrim(callsign, ' ') <> '')
GROUP BY icao24 HAVING count(*) >= 2"""


def busiest_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.busiest_aircraft(state_table(spark, tables_dir))


BUSIEST_AIRCRAFT_SQL = STATE_TABLE_SQL + """
SELECT CAST(row_number() OVER (ORDER BY n_positions DESC, icao24) AS INTEGER) AS rank, icao24, n_positions
FROM (SELECT icao24, count(*) AS n_positions FROM state_table GROUP BY icao24)
ORDER BY n_positions DESC, icao24 LIMIT 20"""


def altitude_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.altitude_bands(state_table(spark, tables_dir))


ALTITUDE_BANDS_SQL = STATE_TABLE_SQL + """
SELECT origin_country, CAST(floor(baro_altitude / 1000) AS INTEGER) AS band, count(*) AS n
FROM state_table WHERE baro_altitude IS NOT NULL AND on_ground = false GROUP BY 1, 2"""


def grid_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.grid_density(state_table(spark, tables_dir))


GRID_DENSITY_SQL = STATE_TABLE_SQL + """
SELECT CAST(floor(latitude * 2) / 2 AS DECIMAL(18,6)) AS cell_lat,
       CAST(floor(longitude * 2) / 2 AS DECIMAL(18,6)) AS cell_lon,
       count(*) AS n_positions, count(DISTINCT icao24) AS n_aircraft
FROM state_table GROUP BY 1, 2"""


def velocity_stats_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.velocity_stats_by_country(state_table(spark, tables_dir))


VELOCITY_STATS_BY_COUNTRY_SQL = STATE_TABLE_SQL + """
SELECT origin_country, count(*) AS n, CAST(avg(velocity) AS DOUBLE) AS avg_velocity,
       stddev_pop(CAST(velocity AS DOUBLE)) AS stddev_velocity,
       CAST(min(velocity) AS DOUBLE) AS min_velocity, CAST(max(velocity) AS DOUBLE) AS max_velocity
FROM state_table WHERE on_ground = false AND velocity IS NOT NULL GROUP BY origin_country"""


def aircraft_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.aircraft_activity(state_table(spark, tables_dir))


AIRCRAFT_ACTIVITY_SQL = STATE_TABLE_SQL + """
SELECT icao24, min(time_position) AS first_seen, max(time_position) AS last_seen, count(*) AS n_positions,
       count(DISTINCT CAST(to_timestamp(time_position) AT TIME ZONE 'UTC' AS DATE)) AS n_days,
       arg_max(origin_country, (time_position, coalesce(snapshot_time, -9223372036854775808), source_file, pos))
         AS origin_country
FROM state_table GROUP BY icao24"""


def track_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.track_distance(state_table(spark, tables_dir))


TRACK_DISTANCE_SQL = STATE_TABLE_SQL + """
, days AS (SELECT *, CAST(to_timestamp(time_position) AT TIME ZONE 'UTC' AS DATE) AS day FROM state_table),
steps AS (
  SELECT icao24, day,
    2 * 6371000.0 * asin(sqrt(least(1.0,
      pow(sin(radians(CAST(latitude AS DOUBLE) - CAST(lag(latitude) OVER w AS DOUBLE)) / 2), 2)
      + cos(radians(CAST(lag(latitude) OVER w AS DOUBLE))) * cos(radians(CAST(latitude AS DOUBLE)))
      * pow(sin(radians(CAST(longitude AS DOUBLE) - CAST(lag(longitude) OVER w AS DOUBLE)) / 2), 2)))) AS d
  FROM days WINDOW w AS (PARTITION BY icao24, day ORDER BY time_position))
SELECT icao24, day, count(*) AS n_positions, coalesce(sum(d), 0.0) AS distance_m FROM steps GROUP BY 1, 2"""


def stale_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.stale_positions(state_table(spark, tables_dir))


STALE_POSITIONS_SQL = STATE_TABLE_SQL + """
SELECT icao24, time_position, last_contact, last_contact - time_position AS age_s
FROM state_table WHERE last_contact IS NOT NULL AND last_contact - time_position > 60"""


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.preview_rows(state_table(spark, tables_dir))


PREVIEW_ROWS_SQL = STATE_TABLE_SQL + """
SELECT icao24, time_position, callsign, origin_country, latitude, longitude
FROM state_table ORDER BY icao24, time_position LIMIT 5"""


def flight_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.flight_summary(state_table(spark, tables_dir))


FLIGHT_SUMMARY_SQL = STATE_TABLE_SQL + """
SELECT icao24, callsign, origin_country, time_position, longitude, latitude,
       baro_altitude AS altitude, velocity FROM state_table"""


def sample_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.sample_positions(state_table(spark, tables_dir))


def duplicate_keys_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys delivered more than once among the valid, box-kept rows, and
    whether the copies disagree."""
    valid, _ = load.valid_states(snapshot_documents(spark, tables_dir))
    return traffic.duplicate_keys_report(valid)


DUPLICATE_KEYS_REPORT_SQL = STATE_TABLE_SQL + """
SELECT icao24, time_position, count(*) AS n_copies, count(DISTINCT source_file) AS n_files,
       count(DISTINCT (callsign, origin_country, last_contact, longitude, latitude, baro_altitude, on_ground,
             velocity, true_track, vertical_rate, sensors, geo_altitude, squawk, spi, position_source,
             category)) AS n_versions
FROM valid_states GROUP BY icao24, time_position HAVING count(*) >= 2"""


def states_in_box(
    spark: SparkSession,
    tables_dir: str,
    *,
    lat_min,
    lat_max,
    lon_min,
    lon_max,
) -> DataFrame:
    """State rows, loaded without the poll box, inside the given box (edges
    included, null coordinates dropped)."""
    from flightlake.operators.states import within_bbox

    table = state_table(spark, tables_dir, bbox=None)
    return within_bbox(table, lat_min=lat_min, lat_max=lat_max, lon_min=lon_min, lon_max=lon_max).select(
        "icao24", "time_position", "latitude", "longitude", "baro_altitude"
    )


def states_in_box_sql(lat_min, lat_max, lon_min, lon_max) -> str:
    return STATE_TABLE_SQL + f"""
SELECT icao24, time_position, latitude, longitude, baro_altitude FROM state_table_unboxed
WHERE latitude BETWEEN {lat_min} AND {lat_max} AND longitude BETWEEN {lon_min} AND {lon_max}"""




def callsign_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft linked, transitively, by shared callsigns."""
    from flightlake.operators.identity import identity_groups

    return identity_groups(state_table(spark, tables_dir))


# Reachability over the aircraft-callsign graph, by a recursive statement.
CALLSIGN_IDENTITY_GROUPS_SQL = STATE_TABLE_SQL + """
, edges AS (
  SELECT DISTINCT icao24, rtrim(callsign, ' ') AS cs FROM state_table
  WHERE callsign IS NOT NULL AND rtrim(callsign, ' ') <> ''
), reach AS (
  WITH RECURSIVE r(icao24, other) AS (
    SELECT icao24, icao24 FROM edges
    UNION
    SELECT r.icao24, e2.icao24 FROM r JOIN edges e1 ON e1.icao24 = r.other JOIN edges e2 ON e2.cs = e1.cs
  )
  SELECT * FROM r
)
SELECT icao24, min(other) AS group_id, count(DISTINCT other) AS group_size FROM reach GROUP BY icao24"""


def airspace_hotspots(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Traffic hotspots: k-means clusters of airborne positions."""
    from flightlake.operators.models import hotspots

    clusters, _ = hotspots(state_table(spark, tables_dir), k=k)
    return clusters


def load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows the flagship load sets aside: file, vector position, snapshot
    time, id and the first fault found (corrupt_json, null_key, empty_key,
    bad_cast:<column>)."""
    _, rejects = load.load_states(snapshot_documents(spark, tables_dir))
    return rejects.select(*load.REJECT_COLUMNS).withColumn("pos", F.col("pos").cast("int"))


LOAD_REJECTS_SQL = STATE_TABLE_SQL + """
SELECT source_file, pos, snapshot_time, icao24, reason FROM judged_vectors WHERE reason IS NOT NULL
UNION ALL
SELECT file_name, NULL, NULL, NULL, 'corrupt_json' FROM snapshot_docs
WHERE starts_with(file_name, 'states/') AND NOT json_valid(doc)"""


def close_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airborne aircraft within five nautical miles and ten seconds of each other,
    for a separation review."""
    return encounters.close_encounters(state_table(spark, tables_dir))


CLOSE_ENCOUNTERS_SQL = STATE_TABLE_SQL + """
, air AS (SELECT * FROM state_table WHERE on_ground = false),
pairs AS (
  SELECT a.icao24 AS icao24_a, a.time_position AS time_a, b.icao24 AS icao24_b, b.time_position AS time_b,
    2 * 6371000.0 * asin(sqrt(least(1.0,
      pow(sin(radians(CAST(b.latitude AS DOUBLE) - CAST(a.latitude AS DOUBLE)) / 2), 2)
      + cos(radians(CAST(a.latitude AS DOUBLE))) * cos(radians(CAST(b.latitude AS DOUBLE)))
        * pow(sin(radians(CAST(b.longitude AS DOUBLE) - CAST(a.longitude AS DOUBLE)) / 2), 2)))) AS distance_m,
    CAST(abs(a.baro_altitude - b.baro_altitude) AS DECIMAL(18,6)) AS altitude_diff
  FROM air a JOIN air b ON b.time_position BETWEEN a.time_position - 10 AND a.time_position + 10
    AND a.icao24 < b.icao24 AND lower(a.icao24) <> lower(b.icao24))
SELECT * FROM pairs WHERE distance_m < 9260"""


def completed_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight log: each flight from takeoff to landing."""
    return traffic.completed_flights(state_table(spark, tables_dir))


_STEP_SQL = """2 * 6371000.0 * asin(sqrt(least(1.0,
      pow(sin(radians(CAST(latitude AS DOUBLE) - CAST(lag(latitude) OVER w AS DOUBLE)) / 2), 2)
      + cos(radians(CAST(latitude AS DOUBLE))) * cos(radians(CAST(lag(latitude) OVER w AS DOUBLE)))
        * pow(sin(radians(CAST(longitude AS DOUBLE) - CAST(lag(longitude) OVER w AS DOUBLE)) / 2), 2))))"""

COMPLETED_FLIGHTS_SQL = STATE_TABLE_SQL + f"""
, known AS (
  SELECT icao24, time_position, on_ground, lag(on_ground) OVER (PARTITION BY icao24 ORDER BY time_position) AS before
  FROM state_table WHERE on_ground IS NOT NULL),
events AS (SELECT * FROM known WHERE on_ground <> before),
flights AS (
  SELECT icao24, on_ground, time_position AS takeoff_time,
         lead(time_position) OVER (PARTITION BY icao24 ORDER BY time_position) AS landing_time
  FROM events),
steps AS (
  SELECT *, {_STEP_SQL} AS step, time_position - lag(time_position) OVER w AS gap
  FROM state_table WINDOW w AS (PARTITION BY icao24 ORDER BY time_position))
SELECT f.icao24, takeoff_time, landing_time, arg_min(struct_pack(v := callsign), time_position).v AS callsign,
       min_by(latitude, time_position), min_by(longitude, time_position),
       max_by(latitude, time_position), max_by(longitude, time_position), count(*) AS n_positions,
       sum(step) FILTER (WHERE time_position > takeoff_time) AS distance_m, max(baro_altitude),
       max(gap) FILTER (WHERE time_position > takeoff_time) AS longest_gap_s
FROM flights f JOIN steps s ON s.icao24 = f.icao24 AND time_position BETWEEN takeoff_time AND landing_time
WHERE NOT f.on_ground AND landing_time IS NOT NULL GROUP BY 1, 2, 3"""


def resampled_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every aircraft track at whole minutes, for map replay."""
    return traffic.resampled_tracks(state_table(spark, tables_dir))


RESAMPLED_TRACKS_SQL = STATE_TABLE_SQL + """
, pairs AS (
  SELECT icao24, time_position AS t2, lag(time_position) OVER w AS t1, latitude AS la2, lag(latitude) OVER w AS la1,
         longitude AS lo2, lag(longitude) OVER w AS lo1, baro_altitude AS al2, lag(baro_altitude) OVER w AS al1
  FROM state_table WINDOW w AS (PARTITION BY icao24 ORDER BY time_position)),
minutes AS (
  SELECT *, unnest(range((t1 // 60 + 1) * 60, t2, 60)) AS m FROM pairs WHERE t2 - t1 <= 1800)
SELECT icao24, time_position AS minute_time, CAST(latitude AS DOUBLE), CAST(longitude AS DOUBLE),
       CAST(baro_altitude AS DOUBLE), false AS interpolated FROM state_table WHERE time_position % 60 = 0
UNION ALL
SELECT icao24, m, la1 + (la2 - la1) * ((m - t1) / (t2 - t1)), lo1 + (lo2 - lo1) * ((m - t1) / (t2 - t1)),
       al1 + (al2 - al1) * ((m - t1) / (t2 - t1)), true FROM minutes"""
