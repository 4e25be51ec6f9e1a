"""Readers for landed snapshot documents.

The landing area is either a table with one row per landed file (its name,
landing time and JSON text) or a folder of the files themselves. Both readers
return the same shape, `source_file, landed_at, doc`, so every loader works on
either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    """Path of one Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# Session setting: the number of partitions that landing tables are dealt to
# after the scan. Unset, they are processed as they are split.
SCAN_PARTITIONS = "flightlake.scan.partitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal a scan's rows to as many partitions as the session asks for.

    A Parquet file is split only at row-group boundaries, so a table written
    as one row group is parsed by a single task. Set `flightlake.scan.partitions`
    for such tables; it costs a shuffle of the documents. Off by default.
    """
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landing table, dealt to `flightlake.scan.partitions` if that is set."""
    return spread(spark.read.parquet(table_path(tables_dir, name)))


def snapshot_documents(
    spark: SparkSession, tables_dir: str, prefix: str | None = "states/"
) -> DataFrame:
    """Landed snapshot documents from the landing table, optionally only those
    whose file name starts with `prefix`. The prefix filter reaches the
    Parquet scan as a pushed filter."""
    df = spark.read.parquet(table_path(tables_dir, "snapshot_docs"))
    if prefix is not None:
        df = df.filter(F.col("file_name").startswith(prefix))
    return spread(df).select(
        F.col("file_name").alias("source_file"),
        "landed_at",
        "doc",
    )


# Options of a file reader that open files on local disks by their plain name. The
# default reader looks for a checksum file first and fails on names with colons.
# Other storage is read as usual.
PLAIN_NAMES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def file_name(path: str | Column = "source_file") -> Column:
    """The last part of a path: the file's name without folders."""
    return F.substring_index(path, "/", -1)


def list_snapshot_files(spark: SparkSession, path: str) -> DataFrame:
    """The `path` of every file under a folder. No file is opened."""
    reader = spark.read.format("binaryFile").options(**PLAIN_NAMES).option("recursiveFileLookup", "true")
    return reader.load(path).select("path")


def read_snapshot_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read snapshot files, compact or pretty-printed, one document per file.

    Each file is read whole as text (so multi-line and one-line files need no
    option) and parsed later with a fixed schema. Subfolders are read too.
    `source_file` is the file's path and `landed_at` its modification time.
    """
    reader = spark.read.options(**PLAIN_NAMES).option("recursiveFileLookup", "true")
    df = reader.text(list(paths) if not isinstance(paths, str) else paths, wholetext=True)
    return df.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("doc"),
    )
