"""Partitioned CSV folders as catalog tables.

A load writes CSV files under `<root>/dataload=YYYYMMDD/`. The folder value
becomes a column, a filter on it reads only the matching folders, and the
registered table sees every folder present when it is registered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CUSTOMER_COLUMNS = ("customer_id", "full_name", "email", "country", "signup_date", "tier")


def text_schema(columns: Sequence[str]) -> str:
    """Every column as text, so leading zeros, spaces and case survive."""
    return ", ".join(f"{c} STRING" for c in columns)


def read_partitioned_csv(spark: SparkSession, root: str, columns: Sequence[str] = CUSTOMER_COLUMNS, partition: str = "dataload") -> DataFrame:
    """Read headed CSV files under `root/<partition>=<value>/`; all columns
    as text, an empty field as null, the folder value as a text column."""
    schema = text_schema([*columns, partition])
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", "false")
        .option("basePath", root)
        .csv(root)
    )


def register_table(
    spark: SparkSession,
    name: str,
    root: str,
    columns: Sequence[str] | None = CUSTOMER_COLUMNS,
    partition: str = "dataload",
) -> DataFrame:
    """Register `name` over the CSV folders under `root`, partitioned by
    `partition`, and make every existing folder visible. With `columns`
    every column is text; with `columns=None` the column types are inferred
    from the files (a pass over the data). Re-registering replaces the
    definition, never the files."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    if columns is None:
        inferred = spark.read.option("header", "true").option("escape", '"').option("inferSchema", "true").csv(root).schema
        data = [f"`{f.name}` {f.dataType.simpleString()}" for f in inferred.fields if f.name != partition]
        cols = ", ".join([*data, f"`{partition}` STRING"])
    else:
        cols = text_schema([*columns, partition])
    spark.sql(
        f"CREATE TABLE {name} ({cols}) USING csv PARTITIONED BY ({partition}) "
        f"LOCATION '{root}' OPTIONS (header 'true', escape '\"')"
    )
    spark.catalog.recoverPartitions(name)
    return spark.table(name)


def parse_csv_lines(lines: DataFrame, columns: Sequence[str] = CUSTOMER_COLUMNS, line: str = "line") -> DataFrame:
    """Parse a table of raw CSV lines (one row per line) into text columns,
    the same way the file reader does: header lines and blank lines are
    dropped, quoted fields may hold commas, an empty field is null."""
    header = ",".join(columns)
    is_header = F.col(line) == header
    if "line_no" in lines.columns:
        is_header = is_header & (F.col("line_no") == 1)
    kept = lines.filter((F.trim(F.col(line)) != "") & ~is_header)
    parsed = F.from_csv(F.col(line), text_schema(columns), {"escape": '"'})
    others = [c for c in lines.columns if c != line]
    return kept.select(*others, parsed.alias("_r")).select(*others, *[F.col(f"_r.{c}").alias(c) for c in columns])
