"""The position message stream: redeliveries, typed rows and delivery lag.

A record is `(sequence_number, shard_id, partition_key, arrival_time,
data)`, with `data` a snapshot document holding one or two vectors. A
record may be delivered more than once under the same sequence number; the
first delivery counts. These functions work on a static table or on one
micro-batch of a stream alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.layouts import STATE_LAYOUT
from flightlake.operators import states

MESSAGE_STATE_COLUMNS = (
    "sequence_number",
    "pos",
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
)


DELIVERY_COLUMNS = ("shard_id", "partition_key", "arrival_time", "data")


def first_deliveries(messages: DataFrame, columns: Sequence[str] = DELIVERY_COLUMNS) -> DataFrame:
    """One row per sequence_number: the earliest delivery's `columns`, and
    how many deliveries there were. A record has at most a few deliveries,
    so the groups are small whatever the key skew of the stream. Only the
    named columns cross the shuffle; leave out the payload when it is not
    needed."""
    first = F.min_by(F.struct(*columns), F.col("arrival_time"))
    return messages.groupBy("sequence_number").agg(
        first.alias("_f"), F.count(F.lit(1)).alias("n_deliveries")
    ).select("sequence_number", *[F.col("_f." + c).alias(c) for c in columns], "n_deliveries")


def typed_message_states(records: DataFrame, data: str = "data", extra=()) -> tuple[DataFrame, DataFrame]:
    """Every vector of the records' documents, typed as the snapshot loader
    types them: (valid rows, rejects with sequence_number, pos and reason),
    both also carrying the `extra` record columns. No box and no key
    dedup."""
    return split_messages(typed_messages(records, data, extra), extra)


def typed_messages(records: DataFrame, data: str = "data", extra=()) -> DataFrame:
    """Every vector of the records' documents, typed, good or bad."""
    docs = records.select("sequence_number", *extra, F.col(data).alias("doc"))
    parsed = states.parse_snapshots(docs)
    vectors = states.explode_states(parsed, keep_empty=True)
    return states.type_states(vectors, STATE_LAYOUT, keep=["sequence_number", *extra, "snapshot_time", "parsed", "pos"])


def _emptied_rejects(typed: DataFrame) -> DataFrame:
    """The valid vectors, and an empty row (null `pos`) for each document that can't be
    read or whose first vector is rejected. So each delivery with a vector or a fault
    has a row, and one pass is enough for that."""
    valid = F.col("pos").isNotNull() & F.col("reject_reason").isNull()
    kept = typed.filter(valid | ~F.col("parsed") | (F.col("pos") == 0))
    values = [c for c in (*MESSAGE_STATE_COLUMNS, "reject_reason") if c != "sequence_number"]
    return kept.withColumns({c: F.when(valid, F.col(c)) for c in values})


def split_messages(typed: DataFrame, extra=(), mark_rejects: bool = False) -> tuple[DataFrame, DataFrame]:
    """What `typed_message_states` returns, from `typed_messages`. With
    `mark_rejects`, a delivery without a valid first vector leaves an empty row among
    the valid ones, made in the same pass."""
    good, _ = states.split_valid(_emptied_rejects(typed) if mark_rejects else typed.filter(F.col("pos").isNotNull()))
    good = good.withColumn("pos", F.col("pos").cast("int")).select(*MESSAGE_STATE_COLUMNS, *extra)
    rejects = states.rejected_rows(typed).select("sequence_number", F.col("pos").cast("int").alias("pos"), "reason", *extra)
    return good, rejects


def message_lag(deliveries: DataFrame, late_s: int = 600) -> DataFrame:
    """Delivery latency per shard and hour of the payload time, over first
    deliveries whose payload parses and carries a time.

    The payload time is read from every delivery before the records are
    deduplicated, so only the shard, arrival time and payload time cross
    the shuffle, not the payload."""
    t = states.parse_whole(F.col("data"), "STRUCT<time: STRING>").getField("time").try_cast("decimal(38,6)")
    timed = states.evaluate_once(deliveries, ["sequence_number", "shard_id", "arrival_time"], _t=t)
    d = first_deliveries(timed, ("shard_id", "arrival_time", "_t")).filter(F.col("_t").isNotNull())
    lag = F.unix_micros("arrival_time").cast("double") / F.lit(1e6) - F.col("_t").cast("double")
    hour = (F.floor(F.col("_t") / 3600) * 3600).cast("bigint")
    return (
        d.select("shard_id", hour.alias("hour_start"), lag.alias("_lag"))
        .groupBy("shard_id", "hour_start")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.max("_lag").alias("max_lag_s"),
            F.count_if(F.col("_lag") > late_s).alias("n_late"),
        )
    )


def approx_aircraft_per_hour(rows: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct aircraft per UTC hour and origin country.

    Each group keeps an HLL sketch of 2^lg_config_k buckets, merged across
    tasks, so a hot hour or country costs no more memory than a quiet one.
    The relative standard error is about 1.04 / sqrt(2^lg_config_k), 0.8%
    at the default; a group with few aircraft is held as a short list of
    hashes and counted almost exactly, so small groups stay cheap."""
    hour = F.col("time_position") - F.pmod(F.col("time_position"), F.lit(3600))
    return (
        rows.filter(F.col("time_position").isNotNull())
        .groupBy(hour.alias("hour_start"), "origin_country")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("icao24", lg_config_k)).alias("approx_aircraft"))
    )


def approx_altitude_quantiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 95th percentile of the barometric altitude of
    airborne rows per origin country, with an exact count. The rank error is
    at most n / accuracy."""
    airborne = rows.filter((F.col("on_ground") == F.lit(False)) & F.col("baro_altitude").isNotNull())
    q = F.percentile_approx(F.col("baro_altitude").cast("double"), [0.25, 0.5, 0.75, 0.95], accuracy)
    return (
        airborne.groupBy("origin_country")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "origin_country",
            "n",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
            F.col("_q")[3].alias("p95"),
        )
    )


def observed(rows: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Rows with an observation time (last_contact), with `window_start`
    the observation time floored to the window."""
    lc = F.col("last_contact")
    return rows.filter(lc.isNotNull()).withColumn("window_start", lc - F.pmod(lc, F.lit(window_seconds)))


def five_minute_states(rows: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Each aircraft's last state in each window of observation time: the
    row with the greatest (last_contact, time_position, sequence_number,
    pos). The batch form of the streaming view."""
    from flightlake.operators import keyed

    latest = keyed.latest_by_key(
        observed(rows, window_seconds), ("window_start", "icao24"), ("last_contact", "time_position", "sequence_number", "pos")
    )
    return latest.select(
        "window_start", "icao24", "last_contact", "time_position", "latitude", "longitude", "baro_altitude", "on_ground"
    )


def window_country_counts(rows: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Positions and distinct aircraft per window of observation time and
    origin country. The batch form of the streaming counter."""
    return observed(rows, window_seconds).groupBy("window_start", "origin_country").agg(
        F.count(F.lit(1)).alias("n_positions"), F.countDistinct("icao24").alias("n_aircraft")
    )
