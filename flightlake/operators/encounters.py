"""Aircraft that came close to each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.functions.geo import EARTH_RADIUS_M, haversine_m
from flightlake.session import materialize

# Cells are a few times as wide as the reach of a pair, so most rows touch one.
CELL_REACHES = 4


def close_encounters(table: DataFrame, distance_m: float = 9260.0, seconds: int = 10) -> DataFrame:
    """Pairs of positions of two airborne aircraft less than `distance_m` apart and
    at most `seconds` from each other in time. Ids that differ only in case are one
    aircraft. altitude_diff is null if either altitude is.

    Positions fall into cells of space and time. Space is three-dimensional (points
    on the globe), so neither the poles nor the date line need care, and a straight
    line is never longer than the way over ground. The row with the smaller id stays
    in its own cell; the other goes to every cell within reach, so each pair meets
    exactly once. Only rows of one small region and minute meet; adaptive execution
    splits cells that are crowded nonetheless.
    """
    rows = materialize(
        table.filter(~F.col("on_ground") & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select("icao24", "time_position", "latitude", "longitude", "baro_altitude")
    )
    lat, lon = F.radians(F.col("latitude").cast("double")), F.radians(F.col("longitude").cast("double"))
    places = {
        "x": (F.cos(lat) * F.cos(lon) * EARTH_RADIUS_M, distance_m),
        "y": (F.cos(lat) * F.sin(lon) * EARTH_RADIUS_M, distance_m),
        "z": (F.sin(lat) * EARTH_RADIUS_M, distance_m),
        "t": (F.col("time_position"), seconds),
    }

    def cell(place: Column, reach: float) -> Column:
        return F.floor(place / F.lit(float(CELL_REACHES * reach)))

    a = rows.select(*[F.col(c).alias(f"{c}_a") for c in rows.columns], *[cell(p, reach).alias(k) for k, (p, reach) in places.items()])
    b = rows
    for k, (place, reach) in places.items():
        b = b.withColumn(k, F.explode(F.sequence(cell(place - reach, reach), cell(place + reach, reach))))
    b = b.select(*[F.col(c).alias(f"{c}_b") for c in rows.columns], *places)
    near = a.join(b, list(places)).filter(
        (F.col("icao24_a") < F.col("icao24_b"))
        & (F.lower("icao24_a") != F.lower("icao24_b"))
        & (F.abs(F.col("time_position_a") - F.col("time_position_b")) <= seconds)
    )
    return near.select(
        "icao24_a",
        F.col("time_position_a").alias("time_a"),
        "icao24_b",
        F.col("time_position_b").alias("time_b"),
        haversine_m("latitude_a", "longitude_a", "latitude_b", "longitude_b").alias("distance_m"),
        F.abs(F.col("baro_altitude_a") - F.col("baro_altitude_b")).cast("decimal(18,6)").alias("altitude_diff"),
    ).filter(F.col("distance_m") < distance_m)
