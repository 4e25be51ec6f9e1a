"""File sinks: landed snapshots, JSON and text exports, format conversion.

Every writer takes its target path as an argument and writes from the
executors, through Spark's distributed writers or, where files need names of
their own, one file per row; nothing passes through the driver. Writers never delete anything; `mode` decides what happens to
existing output, and callers that need replays to be harmless write each
batch to its own folder.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.operators import polls


def land_responses(responses: DataFrame, root: str, mode: str = "append") -> None:
    """Store the bodies of status-200 responses, unchanged, one document per
    line, in folders `fetch_date=YYYY-MM-DD`; write every other response as
    a failure result `{request_id, statusCode, body}` under `failures/`."""
    out = polls.landing_outcomes(responses, keep=("body",))
    stored = out.filter(F.col("stored") & F.col("body").isNotNull())
    stored.select("fetch_date", "body").write.mode(mode).partitionBy("fetch_date").text(f"{root}/landed")
    write_failures(responses, f"{root}/failures", mode)


def write_failures(responses: DataFrame, path: str, mode: str = "append") -> None:
    """What the poller returns for a response other than 200, as JSON lines."""
    failed = responses.filter(~polls.is_ok()).select(
        "request_id", F.col("status_code").alias("statusCode"), F.lit(polls.FAILED_MESSAGE).alias("body")
    )
    failed.write.mode(mode).json(path)


def write_named_files(files: DataFrame, root: str) -> int:
    """Write each row's text `content` to the file `name` under `root`; return
    how many were written. A name may hold folders and any characters, colons
    included, which Spark's own writers would replace.

    A file appears under its name only when it is complete, and a later one
    with the same name replaces it; so retried tasks and reruns do no harm.
    Names must be unique within `files`. Read them with
    `sources.snapshots.read_snapshot_files`."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = FileSystem.from_uri(root)
        folders = set()
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"].to_pylist()):
                path = posixpath.join(base, name)
                folder = posixpath.dirname(path)
                if folder not in folders:
                    store.create_dir(folder, recursive=True)
                    folders.add(folder)
                # Readers skip names that begin with a dot.
                partial = posixpath.join(folder, f".{uuid.uuid4().hex}")
                with store.open_output_stream(partial) as out:
                    out.write(content)
                store.move(partial, path)
            yield pa.record_batch({"n": pa.array([len(batch)], pa.int64())})

    rows = files.select("name", F.col("content").cast("binary").alias("content"))
    return rows.mapInArrow(write, "n bigint").agg(F.sum("n")).first()[0] or 0


def store(out: str, **results: DataFrame) -> DataFrame:
    """Write a job's results as Parquet to folders of their names under `out`;
    return the first one as stored."""
    for name, rows in results.items():
        rows.write.mode("overwrite").parquet(f"{out}/{name}")
    first = next(iter(results))
    return results[first].sparkSession.read.parquet(f"{out}/{first}")


def write_text(df: DataFrame, column: str, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Write one text column, one value per line, optionally partitioned."""
    w = df.select(*partition_by, column).write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.text(path)


def write_one_file_per(df: DataFrame, column: str, by: str, path: str, mode: str = "overwrite") -> None:
    """One text file per distinct value of `by`, in folder `<by>=<value>`:
    the rows of each value are sent to one task first. Use it only where a
    value holds a bounded number of rows (one snapshot, one export)."""
    df.repartition(F.col(by)).select(by, column).write.mode(mode).partitionBy(by).text(path)


def export(df: DataFrame, path: str, format: str = "parquet", partition_by: Sequence[str] = (), mode: str = "overwrite", **options) -> None:
    """Save a DataFrame as parquet, csv (with header) or json, optionally
    partitioned by columns."""
    w = df.write.mode(mode).format(format)
    if format == "csv":
        w = w.option("header", "true")
    for k, v in options.items():
        w = w.option(k, v)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
