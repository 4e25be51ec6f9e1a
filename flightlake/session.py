"""Session settings and shared-folder helpers.

Jobs that cut lineage or keep streaming state need a folder every executor can
reach. They take it from the session's `spark.checkpoint.dir`, which the
cluster sets to shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: UTC times; adaptive execution that
# coalesces small shuffle partitions toward the advisory size and splits
# skewed join partitions; a generous shuffle partition count for AQE to
# coalesce from; input splits of 256 MB; checkpoint files removed once their
# DataFrame is gone; bucket pruning kept for key lookups on the keyed table;
# joins on the full key that leave a table bucketed by its partition key in place;
# streaming state in RocksDB (on local disk, not the executor heap) with
# changelog checkpoints, so a day of windowed state stays cheap to commit.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "2000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app: str = "flightlake", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings (and any extra `conf`)."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder that every executor can reach"
        )
    return d.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the context's checkpoint directory at the shared folder if it
    has none yet; return it."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark))
    return sc.getCheckpointDir()


def materialize(df):
    """Write `df` to the shared checkpoint folder and return a DataFrame
    that reads it back. Use it before a plan reads the same expensive input
    more than once (self-joins), so the input is computed once, and to cut
    long lineage; a lost executor then recomputes from the written copy."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
