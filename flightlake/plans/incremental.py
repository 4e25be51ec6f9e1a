"""Scheduled batch loads that read only the files not loaded before.

The stored table is a set of batch folders under `root/table` (the keyed
sink's layout, read as the latest row per key). Each run first lists the files
that no finished run has listed, under `root/files`, loads exactly those as the
next batch folder, and only then notes its batch in `root/runs`. A run that
fails before that is redone under the same batch id, which overwrites only its
own folders. So after any sequence of runs the table equals a full load of every
listed file, whatever landing times the files carry and however late they show.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.layouts import DEFAULT_BOX
from flightlake.plans import load
from flightlake.sinks import keyed as keyed_sink
from flightlake.sources.snapshots import list_snapshot_files, read_snapshot_files

RUNS_SCHEMA = "batch_id int, n_files long"


def last_batch(spark: SparkSession, root: str) -> int:
    """The batch id of the last finished run under `root`; -1 before the first."""
    try:
        row = spark.read.schema(RUNS_SCHEMA).parquet(f"{root}/runs").agg(F.max("batch_id")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return -1
    return -1 if row[0] is None else row[0]


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored keyed state table: the latest row per key over all runs."""
    return keyed_sink.read_batches(spark, f"{root}/table").select(*load.STATE_TABLE_COLUMNS)


def list_new(spark: SparkSession, names: DataFrame, root: str) -> tuple[int, DataFrame, int]:
    """The next batch id, and which of `names` (`source_file`) no finished run has
    listed, with their number. The list is stored before anything is loaded."""
    batch_id = last_batch(spark, root) + 1
    if batch_id:
        loaded = spark.read.schema("source_file string, batch_id int").parquet(f"{root}/files")
        names = names.join(loaded.filter(F.col("batch_id") < batch_id), "source_file", "left_anti")
    listed = f"{root}/files/batch_id={batch_id}"
    names.write.mode("overwrite").parquet(listed)
    names = spark.read.schema("source_file string").parquet(listed)
    return batch_id, names, names.count()


def load_batch(docs: DataFrame, n_files: int, root: str, batch_id: int, bbox: dict | None) -> None:
    """Load a run's documents as batch folders, then note the run as finished."""
    spark = docs.sparkSession
    table, rejects = load.load_states(docs, bbox=bbox)
    keyed_sink.write_batch(table, f"{root}/table", batch_id)
    keyed_sink.write_batch(rejects, f"{root}/rejects", batch_id)
    spark.createDataFrame([(batch_id, n_files)], RUNS_SCHEMA).write.mode("append").parquet(f"{root}/runs")


def load_new_files(spark: SparkSession, docs: DataFrame, root: str, bbox: dict | None = DEFAULT_BOX) -> DataFrame:
    """One scheduled run over a table of landed documents (`source_file, landed_at,
    doc`): load the files that earlier runs have not loaded into the stored
    table at `root` and return the table.

    File names carry their fetch time, so the range of the new names lets the scan
    skip the texts of older documents. Files that show up while the run works are
    not on its list and wait for the next one."""
    batch_id, names, n_files = list_new(spark, docs.select("source_file").distinct(), root)
    if n_files:
        first, last = names.agg(F.min("source_file"), F.max("source_file")).first()
        new = docs.filter(F.col("source_file").between(first, last)).join(names, "source_file", "left_semi")
        load_batch(new.select(*docs.columns), n_files, root, batch_id, bbox)
    return current_table(spark, root)


def load_landed_files(spark: SparkSession, path: str, root: str, bbox: dict | None = DEFAULT_BOX) -> DataFrame:
    """One scheduled run over a folder of snapshot files, as `load_new_files`. The
    folder is listed, and only the new files are opened."""
    listed = list_snapshot_files(spark, path).select(F.col("path").alias("source_file"))
    batch_id, names, n_files = list_new(spark, listed, root)
    if n_files:
        docs = read_snapshot_files(spark, [row.source_file for row in names.collect()])
        load_batch(docs, n_files, root, batch_id, bbox)
    return current_table(spark, root)


def stored_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every run's rejects, with the batch id of the run that set them aside."""
    return spark.read.parquet(f"{root}/rejects")
