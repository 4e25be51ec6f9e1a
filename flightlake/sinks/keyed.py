"""The keyed table on files: bucketed by the partition key and sorted by
the sort key, so a lookup by partition key reads one bucket.

Upserts never overwrite a path the same plan reads: each batch is written to
its own folder (`batch_id=N`), a replay overwrites only its own folder, and
readers (or a compaction) keep the latest row per key over all folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlake.layouts import KEY, LINEAGE, PARTITION_KEY, SORT_KEY
from flightlake.operators import keyed


MERGES_SCHEMA = "upto int, path string"


def write_keyed(
    df: DataFrame,
    name: str,
    path: str,
    partition_key: str = PARTITION_KEY,
    sort_key: str = SORT_KEY,
    buckets: int = 64,
    split_seconds: int = 86400,
) -> DataFrame:
    """Create (or replace) table `name` at `path`, clustered into `buckets`
    by the partition key and sorted by (partition key, sort key) within each
    file. Returns the table.

    Rows are first grouped by (bucket, day of the sort key), so each writing
    task holds few buckets, and a bucket holding a very active key is written
    by one task per day rather than by a single task; a bucket is then a few
    files, one per such task."""
    spark = df.sparkSession
    bucket = F.pmod(F.hash(F.col(partition_key)), F.lit(buckets))
    day = F.floor(F.col(sort_key) / F.lit(split_seconds))
    (
        df.repartition(bucket, day)
        .write.mode("overwrite")
        .format("parquet")
        .bucketBy(buckets, partition_key)
        .sortBy(partition_key, sort_key)
        .option("path", path)
        .saveAsTable(name)
    )
    return spark.table(name)


def drop_keyed(spark: SparkSession, name: str) -> None:
    """Remove the table from the catalog. Its files stay where the caller put
    them."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's rows to `root/batch_id=N`, replacing only that
    folder."""
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def last_merge(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """The last batch that `merge_batches` merged, and the folder of its result."""
    try:
        row = spark.read.schema(MERGES_SCHEMA).parquet(f"{root}-merged/log").agg(F.max(F.struct("upto", "path")).alias("last")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return row.last and tuple(row.last)


def read_batches(spark: SparkSession, root: str, keys: Sequence[str] = KEY, order: Sequence = LINEAGE, upto: int | None = None) -> DataFrame:
    """The current table: the latest row per key over the last merged table and
    the batch folders after it, or over all folders if none were merged."""
    rows, merged = spark.read.parquet(root), last_merge(spark, root)
    if upto is not None:
        rows = rows.filter(F.col("batch_id") <= upto)
    if merged:
        rows = rows.filter(F.col("batch_id") > merged[0]).drop("batch_id").unionByName(spark.read.parquet(merged[1]))
    return keyed.latest_by_key(rows.drop("batch_id"), keys, order)


def merge_batches(spark: SparkSession, root: str, keys: Sequence[str] = KEY, order: Sequence = LINEAGE) -> DataFrame:
    """Bring the merged table beside `root` up to date, so that readers go over it
    and the newest batches instead of the whole history. Run it now and then.

    Batches that arrive meanwhile wait for the next merge. Rows that come late are
    ranked with the merged ones, and a batch written again adds nothing new. The
    log names a merged table only once it is complete; older ones stay for readers
    that still use them. Returns the current table."""
    upto = spark.read.parquet(root).agg(F.max("batch_id")).first()[0]
    merged = last_merge(spark, root)
    if upto is not None and (merged is None or upto > merged[0]):
        path = f"{root}-merged/{uuid.uuid4().hex}"
        read_batches(spark, root, keys, order, upto).write.parquet(path)
        spark.createDataFrame([(upto, path)], MERGES_SCHEMA).write.mode("append").parquet(f"{root}-merged/log")
    return read_batches(spark, root, keys, order)


def batch_changes(spark: SparkSession, root: str, keys: Sequence[str] = KEY, order: Sequence = LINEAGE) -> DataFrame:
    """Per batch folder under `root`, the rows that became the current row
    of their key: `change` is `insert` when no earlier batch held the key
    and `replace` when the row wins over the best row of the earlier
    batches (by `order`, as the readers decide) and differs from it. A
    replayed or repeated row that changes nothing is not reported.

    One window per key over its batches; a key appears in few batches, so
    each group is small whatever the size of the table."""
    rows = spark.read.parquet(root)
    values = [c for c in rows.columns if c not in ("batch_id", *keys, *order)]
    ranked = F.struct(*[F.col(c) for c in order], F.struct(*[F.col(c) for c in values]))
    earlier = Window.partitionBy(*keys).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    best_before = F.max(ranked).over(earlier)
    change = F.when(best_before.isNull(), F.lit("insert")).when(ranked > best_before, F.lit("replace"))
    return rows.withColumn("change", change).filter(F.col("change").isNotNull())


def compact(spark: SparkSession, root: str, out: str, keys: Sequence[str] = KEY, order: Sequence = LINEAGE) -> DataFrame:
    """Merge all batch folders under `root` into one table at the new path
    `out`. The batch folders are left as they are, so readers can use them
    until the new table is complete."""
    read_batches(spark, root, keys, order).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
