"""Learned views of traffic: hotspot clusters and an on-ground classifier.

Both use Spark ML, whose estimators train with distributed passes over the
data (k-means|| initialisation and Lloyd iterations; L-BFGS for logistic
regression). The training rows are checkpointed first, so the repeated
passes read them from the shared folder instead of re-parsing documents,
and a lost executor recomputes from there.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.session import ensure_checkpoint_dir


def airborne_points(table: DataFrame) -> DataFrame:
    """Airborne positions with coordinates, as doubles."""
    return table.filter(
        (F.col("on_ground") == F.lit(False)) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select(
        "icao24",
        "time_position",
        F.col("latitude").cast("double").alias("lat"),
        F.col("longitude").cast("double").alias("lon"),
    )


def hotspots(table: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 30) -> tuple[DataFrame, DataFrame]:
    """Cluster airborne positions on (latitude, longitude) with k-means.

    Returns (clusters, assignments): one row per cluster with its centre,
    positions and distinct aircraft; and each position with its cluster."""
    ensure_checkpoint_dir(table.sparkSession)
    points = airborne_points(table).checkpoint()
    feats = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(feats)
    assigned = model.transform(feats).select("icao24", "time_position", "lat", "lon", F.col("cluster").cast("int"))
    centres = model.clusterCenters()
    centre_rows = F.array(
        *[F.struct(F.lit(i).alias("cluster"), F.lit(float(c[0])).alias("lat"), F.lit(float(c[1])).alias("lon")) for i, c in enumerate(centres)]
    )
    counts = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_positions"), F.countDistinct("icao24").alias("n_aircraft")
    )
    centre_df = table.sparkSession.range(1).select(F.explode(centre_rows).alias("c")).select(
        F.col("c.cluster").alias("cluster"), F.col("c.lat").alias("center_lat"), F.col("c.lon").alias("center_lon")
    )
    clusters = centre_df.join(counts, "cluster", "left").select(
        F.col("cluster").alias("cluster_id"),
        "center_lat",
        "center_lon",
        F.coalesce("n_positions", F.lit(0)).alias("n_positions"),
        F.coalesce("n_aircraft", F.lit(0)).alias("n_aircraft"),
    )
    return clusters, assigned


GROUND_FEATURES = ("velocity", "baro_altitude", "vertical_rate")


def ground_features(rows: DataFrame) -> DataFrame:
    """Feature columns: each measurement as a double (0 when missing) and a
    0/1 flag for its absence; an on-ground vehicle often reports no
    altitude."""
    cols = []
    for c in GROUND_FEATURES:
        x = F.col(c).cast("double")
        cols += [F.coalesce(x, F.lit(0.0)).alias(f"f_{c}"), x.isNull().cast("double").alias(f"f_{c}_missing")]
    return rows.select("*", *cols)


def holdout_split(key: Column, test_fraction: float = 0.2, seed: int = 11) -> Column:
    """'test' for about `test_fraction` of the rows, chosen by a hash of the
    key (the same on every run and partitioning), else 'train'."""
    u = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 20)) / F.lit(float(1 << 20))
    return F.when(u < F.lit(test_fraction), "test").otherwise("train")


def on_ground_classifier(rows: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Train a logistic regression for on_ground on the 'train' rows with a
    known flag and score every row. Returns each row's key, the broadcast
    flag, the predicted flag, its probability and its split ('train',
    'test' or 'unlabeled')."""
    ensure_checkpoint_dir(rows.sparkSession)
    data = ground_features(rows).withColumn(
        "split",
        F.when(F.col("on_ground").isNull(), "unlabeled").otherwise(
            holdout_split(F.struct("sequence_number", "pos"), test_fraction)
        ),
    )
    data = data.withColumn("label", F.col("on_ground").cast("double")).checkpoint()
    inputs = [f"f_{c}" for c in GROUND_FEATURES] + [f"f_{c}_missing" for c in GROUND_FEATURES]
    assembled = VectorAssembler(inputCols=inputs, outputCol="features").transform(data)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.0, standardization=True)
    model = lr.fit(assembled.filter(F.col("split") == "train"))
    scored = model.transform(assembled)
    p = vector_to_array("probability")[1]
    return scored.select(
        "sequence_number",
        "pos",
        "icao24",
        "on_ground",
        (F.col("prediction") == 1.0).alias("predicted_on_ground"),
        p.alias("p_on_ground"),
        "split",
    )
