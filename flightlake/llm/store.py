"""Tables that a job writes for itself, to read them more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flightlake.session import work_dir

# Has Spark delete a query's shuffle files when the query ends.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# In a join with a table that has been filtered since it was read (if only by a condition that
# always holds), Spark drops the other side's rows without a partner before they are shuffled,
# by a Bloom filter of the keys; by default only where that side has over 10 GB. The filter has
# 4 MB, which rules out most rows for up to some million keys.
BLOOM = "spark.sql.optimizer.runtime.bloomFilter"
SETTINGS = {
    DROP_SHUFFLES: "true",
    f"{BLOOM}.enabled": "true",
    f"{BLOOM}.applicationSideScanSizeThreshold": "0",
    f"{BLOOM}.creationSideThreshold": "256m",
    f"{BLOOM}.expectedNumItems": "4000000",
    f"{BLOOM}.numBits": str(2**25),
}


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as Parquet and return them as read from there.

    The write's shuffle files go at once. Otherwise they stay until the driver
    collects garbage, so a job of many steps would hold the shuffles of them all."""
    spark = rows.sparkSession
    before = {name: spark.conf.get(name, None) for name in SETTINGS}
    try:
        for name, value in SETTINGS.items():
            spark.conf.set(name, value)
        rows.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    return spark.read.schema(rows.schema).parquet(path)


class Store:
    """A new folder in the shared folder, for tables that are read more than once."""

    def __init__(self, rows: DataFrame) -> None:
        self.spark = rows.sparkSession
        self.folder, self.n = work_dir(self.spark, "tables"), 0

    def keep(self, rows: DataFrame) -> DataFrame:
        self.n += 1
        return write_table(rows, f"{self.folder}/{self.n}")

    def clear(self) -> None:
        """Leave an empty table in place of the folder's tables, which nothing reads any more."""
        self.spark.range(0).write.mode("overwrite").parquet(self.folder)
