"""Traffic analytics over the keyed state table.

Each function takes the state table (one row per icao24 and time_position)
and returns a DataFrame. Aggregations are hash aggregations with a partial
(map-side) step, so a hot aircraft or country is pre-aggregated before any
row crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions.geo import grid_cell, haversine_m
from flightlake.layouts import SUMMARY_FIELDS
from flightlake.operators import keyed, tracks
from flightlake.session import materialize

# Emergency transponder codes and their meaning.
EMERGENCY_SQUAWKS = {"7500": "hijack", "7600": "radio failure", "7700": "emergency"}


def _utc_day(seconds) -> F.Column:
    seconds = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def floor_to(seconds: str, step: int) -> F.Column:
    """Epoch seconds floored to a multiple of `step`."""
    c = F.col(seconds)
    return c - F.pmod(c, F.lit(step))


def country_summary(table: DataFrame, by: tuple = ()) -> DataFrame:
    """Positions, distinct aircraft, positions on the ground and the highest
    barometric altitude per origin country (a null country is its own
    group), optionally also per extra grouping columns."""
    return table.groupBy(*by, "origin_country").agg(
        F.count(F.lit(1)).alias("n_positions"),
        F.countDistinct("icao24").alias("n_aircraft"),
        F.count_if(F.col("on_ground")).alias("n_on_ground"),
        F.max("baro_altitude").alias("max_baro_altitude"),
    )


def daily_country_summary(table: DataFrame) -> DataFrame:
    t = table.withColumn("day", _utc_day("time_position"))
    return country_summary(t, by=("day",))


def latest_position_per_aircraft(table: DataFrame) -> DataFrame:
    latest = keyed.latest_by_key(
        table, keys=("icao24",), order=("time_position", "snapshot_time", "source_file", "pos")
    )
    return latest.select(
        "icao24",
        "time_position",
        "callsign",
        "latitude",
        "longitude",
        "baro_altitude",
        "on_ground",
        "velocity",
        "true_track",
    )


def hourly_traffic(table: DataFrame) -> DataFrame:
    return (
        table.withColumn("hour_start", floor_to("time_position", 3600))
        .groupBy("hour_start")
        .agg(
            F.count(F.lit(1)).alias("n_positions"),
            F.countDistinct("icao24").alias("n_aircraft"),
            F.count_if(~F.col("on_ground")).alias("n_airborne"),
        )
    )


def flight_legs(table: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Split each aircraft's track at reporting gaps longer than
    `gap_seconds`; one row per leg."""
    d = tracks.with_previous(table.select("icao24", "time_position", "baro_altitude"), [])
    d = d.withColumn(
        "_start",
        F.col("prev_time_position").isNull()
        | ((F.col("time_position") - F.col("prev_time_position")) > gap_seconds),
    )
    d = tracks.number_runs(materialize(d), "_start", name="leg_no")
    return d.groupBy("icao24", "leg_no").agg(
        F.min("time_position").alias("start_time"),
        F.max("time_position").alias("end_time"),
        F.count(F.lit(1)).alias("n_positions"),
        F.max("baro_altitude").alias("max_baro_altitude"),
    )


def takeoffs_landings(table: DataFrame) -> DataFrame:
    """Rows where on_ground differs from the aircraft's previous row with a
    known on_ground: true to false is a takeoff, false to true a landing."""
    rows = table.filter(F.col("on_ground").isNotNull()).select(
        "icao24", "time_position", "on_ground", "latitude", "longitude"
    )
    d = tracks.with_previous(rows, ["on_ground"])
    ev = (
        F.when(F.col("prev_on_ground") & ~F.col("on_ground"), "takeoff")
        .when(~F.col("prev_on_ground") & F.col("on_ground"), "landing")
    )
    return d.select("icao24", "time_position", ev.alias("event"), "latitude", "longitude").filter(
        F.col("event").isNotNull()
    )


def completed_flights(table: DataFrame) -> DataFrame:
    """One row per flight, from a takeoff to the aircraft's next event, a landing:
    where, how long, how far and how high. Rows with an unknown on_ground count.

    Each track is cut before a takeoff and after a landing; the pieces that begin
    with the one and end with the other are the flights."""
    rows = materialize(table.select("icao24", "time_position", "callsign", "on_ground", "latitude", "longitude", "baro_altitude"))
    events = takeoffs_landings(rows).select("icao24", "time_position", "event")
    d = tracks.with_previous(rows.join(events, ["icao24", "time_position"], "left"), ["latitude", "longitude", "event"])
    d = d.withColumn("_start", F.col("event").eqNullSafe("takeoff") | F.col("prev_event").eqNullSafe("landing"))
    # The step into a piece's first row is not part of it.
    within = ~F.col("_start")
    step = haversine_m("prev_latitude", "prev_longitude", "latitude", "longitude")
    pieces = tracks.number_runs(materialize(d), "_start", name="_piece").groupBy("icao24", "_piece").agg(
        F.min_by(F.struct("time_position", "callsign", "latitude", "longitude", "event"), "time_position").alias("first"),
        F.max_by(F.struct("time_position", "latitude", "longitude", "event"), "time_position").alias("last"),
        F.count(F.lit(1)).alias("n_positions"),
        F.sum(F.when(within, step)).alias("distance_m"),
        F.max("baro_altitude").alias("max_baro_altitude"),
        F.max(F.when(within, F.col("time_position") - F.col("prev_time_position"))).alias("longest_gap_s"),
    )
    return pieces.filter((F.col("first.event") == "takeoff") & (F.col("last.event") == "landing")).select(
        "icao24",
        F.col("first.time_position").alias("takeoff_time"),
        F.col("last.time_position").alias("landing_time"),
        "first.callsign",
        F.col("first.latitude").alias("takeoff_latitude"),
        F.col("first.longitude").alias("takeoff_longitude"),
        F.col("last.latitude").alias("landing_latitude"),
        F.col("last.longitude").alias("landing_longitude"),
        "n_positions",
        "distance_m",
        "max_baro_altitude",
        "longest_gap_s",
    )


def resampled_tracks(table: DataFrame, step: int = 60, max_gap: int = 1800) -> DataFrame:
    """Every track at whole multiples of `step` seconds. A row at such a time gives
    its own values; between neighbours up to `max_gap` seconds apart they lie on the
    straight line in time. So each row makes at most max_gap / step others."""
    values = ("latitude", "longitude", "baro_altitude")
    d = tracks.with_previous(table.select("icao24", "time_position", *values), values)
    time, before = F.col("time_position"), F.col("prev_time_position")
    last = floor_to("time_position", step)
    after_before = before - F.pmod(before, F.lit(step)) + step
    # Without a near neighbour only the row's own time is left, if it is a whole step.
    first = F.when(time - before <= max_gap, after_before).otherwise(F.when(last == time, time))
    minutes = F.when(first <= last, F.sequence(first, last, F.lit(step).cast("bigint")))
    d = d.withColumn("minute_time", F.explode(minutes))
    exact = F.col("minute_time") == time
    share = (F.col("minute_time") - before) / (time - before)

    def value(name: str) -> F.Column:
        now, then = F.col(name).cast("double"), F.col(f"prev_{name}").cast("double")
        return F.when(exact, now).otherwise(then + (now - then) * share).alias(name)

    return d.select("icao24", "minute_time", *[value(name) for name in values], (~exact).alias("interpolated"))


def position_jumps(table: DataFrame, max_speed: float = 400.0) -> DataFrame:
    """Consecutive positions of one aircraft implying a ground speed over
    `max_speed` m/s (or any movement in zero time)."""
    d = tracks.with_previous(
        table.select("icao24", "time_position", "latitude", "longitude"), ["latitude", "longitude"]
    )
    dist = haversine_m("prev_latitude", "prev_longitude", "latitude", "longitude")
    dt = F.col("time_position") - F.col("prev_time_position")
    d = d.filter(F.col("prev_time_position").isNotNull()).select(
        "icao24", "time_position", "prev_time_position", dist.alias("distance_m"), dt.alias("_dt")
    )
    speed = F.when(F.col("_dt") > 0, F.col("distance_m") / F.col("_dt"))
    return (
        d.withColumn("implied_speed", speed)
        .filter(
            ((F.col("_dt") > 0) & (F.col("implied_speed") > max_speed))
            | ((F.col("_dt") == 0) & (F.col("distance_m") > 0))
        )
        .drop("_dt")
    )


def emergency_squawks(table: DataFrame) -> DataFrame:
    meaning = F.create_map(*[x for kv in EMERGENCY_SQUAWKS.items() for x in map(F.lit, kv)])
    return table.filter(F.col("squawk").isin(list(EMERGENCY_SQUAWKS))).select(
        "icao24",
        "time_position",
        "squawk",
        meaning[F.col("squawk")].alias("meaning"),
        "callsign",
        "latitude",
        "longitude",
    )


def trimmed_callsign() -> F.Column:
    """Callsign without trailing spaces; null when empty."""
    c = F.rtrim(F.col("callsign"))
    return F.when(c != "", c)


def callsign_changes(table: DataFrame) -> DataFrame:
    """Aircraft seen under two or more distinct callsigns. Distinct pairs are
    formed first (a partial aggregation), so only the distinct callsigns of an
    aircraft are ever gathered together."""
    pairs = table.select("icao24", trimmed_callsign().alias("cs")).filter(F.col("cs").isNotNull()).distinct()
    return (
        pairs.groupBy("icao24")
        .agg(F.count(F.lit(1)).alias("n_callsigns"), F.array_sort(F.collect_list("cs")).alias("callsigns"))
        .filter(F.col("n_callsigns") >= 2)
    )


def busiest_aircraft(table: DataFrame, n: int = 20) -> DataFrame:
    """The `n` aircraft with the most rows, ties by icao24 ascending. The
    top-n is taken per partition and merged, never by a global sort."""
    counts = table.groupBy("icao24").agg(F.count(F.lit(1)).alias("n_positions"))
    top = counts.orderBy(F.col("n_positions").desc(), F.col("icao24").asc()).limit(n)
    w = Window.orderBy(F.col("n_positions").desc(), F.col("icao24").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "icao24", "n_positions")


def airborne(table: DataFrame) -> DataFrame:
    return table.filter(F.col("on_ground") == F.lit(False))


def altitude_bands(table: DataFrame, band_m: int = 1000) -> DataFrame:
    rows = airborne(table).filter(F.col("baro_altitude").isNotNull())
    band = F.floor(F.col("baro_altitude") / F.lit(band_m)).cast("int")
    return rows.groupBy("origin_country", band.alias("band")).agg(F.count(F.lit(1)).alias("n"))


def grid_density(table: DataFrame, size: str = "0.5") -> DataFrame:
    return table.groupBy(
        grid_cell("latitude", size).alias("cell_lat"), grid_cell("longitude", size).alias("cell_lon")
    ).agg(F.count(F.lit(1)).alias("n_positions"), F.countDistinct("icao24").alias("n_aircraft"))


def velocity_stats_by_country(table: DataFrame) -> DataFrame:
    rows = airborne(table).filter(F.col("velocity").isNotNull())
    v = F.col("velocity").cast("double")
    return rows.groupBy("origin_country").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("velocity")).cast("double").alias("avg_velocity"),
        F.stddev_pop(v).alias("stddev_velocity"),
        F.min(v).alias("min_velocity"),
        F.max(v).alias("max_velocity"),
    )


def aircraft_activity(table: DataFrame) -> DataFrame:
    order = F.struct("time_position", "snapshot_time", "source_file", "pos")
    return table.groupBy("icao24").agg(
        F.min("time_position").alias("first_seen"),
        F.max("time_position").alias("last_seen"),
        F.count(F.lit(1)).alias("n_positions"),
        F.countDistinct(_utc_day("time_position")).alias("n_days"),
        F.max_by("origin_country", order).alias("origin_country"),
    )


def track_distance(table: DataFrame) -> DataFrame:
    """Distance flown per aircraft and UTC day. One (aircraft, day) holds at
    most 86,400 keyed rows, so the per-day window is bounded."""
    d = table.select("icao24", "time_position", "latitude", "longitude").withColumn(
        "day", _utc_day("time_position")
    )
    w = Window.partitionBy("icao24", "day").orderBy("time_position")
    step = haversine_m(F.lag("latitude").over(w), F.lag("longitude").over(w), F.col("latitude"), F.col("longitude"))
    return (
        d.withColumn("_step", step)
        .groupBy("icao24", "day")
        .agg(
            F.count(F.lit(1)).alias("n_positions"),
            F.coalesce(F.sum("_step"), F.lit(0.0)).alias("distance_m"),
        )
    )


def stale_positions(table: DataFrame, max_age_s: int = 60) -> DataFrame:
    age = F.col("last_contact") - F.col("time_position")
    return table.filter(F.col("last_contact").isNotNull() & (age > max_age_s)).select(
        "icao24", "time_position", "last_contact", age.alias("age_s")
    )


def preview_rows(table: DataFrame, n: int = 5) -> DataFrame:
    return (
        table.orderBy("icao24", "time_position")
        .limit(n)
        .select("icao24", "time_position", "callsign", "origin_country", "latitude", "longitude")
    )


def flight_summary(table: DataFrame, with_snapshot: bool = False) -> DataFrame:
    """The eight-field flight summary record; baro_altitude becomes altitude."""
    cols = [F.col("baro_altitude").alias("altitude") if f == "altitude" else F.col(f) for f in SUMMARY_FIELDS]
    if with_snapshot:
        cols.append(F.col("snapshot_time"))
    return table.select(*cols)


def record_arrays(table: DataFrame) -> DataFrame:
    """Per snapshot time: the number of flight summaries and one JSON array
    of them, sorted by (icao24, time_position), nulls written as null. One
    snapshot holds one poll's aircraft, so each group is bounded by what a
    single poll returns."""
    rec = F.struct(*[F.col(f) for f in SUMMARY_FIELDS]).alias("rec")
    entry = F.struct(F.col("icao24").alias("k1"), F.col("time_position").alias("k2"), rec)
    grouped = flight_summary(table, with_snapshot=True).groupBy("snapshot_time").agg(
        F.count(F.lit(1)).alias("n_records"), F.sort_array(F.collect_list(entry)).alias("_e")
    )
    doc = F.to_json(F.transform("_e", lambda e: e.getField("rec")), {"ignoreNullFields": "false"})
    return grouped.select("snapshot_time", "n_records", doc.alias("doc"))


def sample_positions(table: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Keep each row independently with probability `fraction`. The draw is a
    hash of the row's key and the seed, so the same seed gives the same
    sample however the table is partitioned."""
    scale = 1 << 30
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("icao24"), F.col("time_position")), F.lit(scale))
    return table.filter(u < F.lit(int(fraction * scale))).select(
        "icao24", "time_position", "latitude", "longitude"
    )


def duplicate_keys_report(valid_rows: DataFrame) -> DataFrame:
    """Keys delivered at least twice, before dedup: copies, files, and the
    number of distinct versions of the 16 non-key columns (null equals
    null)."""
    version_cols = [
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
    ]
    return (
        valid_rows.groupBy("icao24", "time_position")
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.countDistinct("source_file").alias("n_files"),
            F.countDistinct(F.struct(*version_cols)).alias("n_versions"),
        )
        .filter(F.col("n_copies") >= 2)
    )
