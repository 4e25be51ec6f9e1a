"""Customer loads: partitioned CSV folders, their catalog table and the
current customer list, each a function of (spark, ...).

The `*_SQL` constants state the same results in DuckDB's dialect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.operators import history, keyed
from flightlake.sources import catalog
from flightlake.sources.snapshots import read_table

CUSTOMER_TABLE = "customers"
CUSTOMER_VALUES = tuple(c for c in catalog.CUSTOMER_COLUMNS if c != "customer_id")


def customer_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line of the loaded CSV files as text columns, with its
    file, line number and dataload."""
    return catalog.parse_csv_lines(read_table(spark, tables_dir, "customer_loads"))


def customer_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current customer list: per customer_id the row of the latest
    dataload, the greatest line number among different rows of that load."""
    rows = customer_rows(spark, tables_dir)
    latest = keyed.latest_by_key(rows, ("customer_id",), ("dataload", "line_no", "file_name"))
    return latest.select(*catalog.CUSTOMER_COLUMNS, "dataload")


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each customer, with the loads between which it was valid."""
    return history.versions(customer_rows(spark, tables_dir).filter(F.col("customer_id").isNotNull()), CUSTOMER_VALUES)


# Data lines split into fields: a field is a quoted run (commas allowed,
# "" for a quote) or text up to the next comma; an empty field is null.
CUSTOMER_ROWS_SQL = """
WITH lines AS (
  SELECT dataload, file_name, line_no,
         regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS raw
  FROM customer_loads
  WHERE trim(line) <> '' AND line <> 'customer_id,full_name,email,country,signup_date,tier'
), fields AS (
  SELECT dataload, file_name, line_no,
         list_transform(raw, lambda f: CASE WHEN f = '' THEN NULL
                                       WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"')
                                       ELSE f END) AS v
  FROM lines
), customer_rows AS (
  SELECT v[1] AS customer_id, v[2] AS full_name, v[3] AS email, v[4] AS country, v[5] AS signup_date,
         v[6] AS tier, dataload, file_name, line_no
  FROM fields
)
"""

CUSTOMER_LATEST_SQL = CUSTOMER_ROWS_SQL + """
SELECT customer_id, full_name, email, country, signup_date, tier, dataload FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY dataload DESC, line_no DESC, file_name DESC) AS rn
  FROM customer_rows)
WHERE rn = 1"""

CUSTOMER_HISTORY_SQL = CUSTOMER_ROWS_SQL + """
, loads AS (
  SELECT *, (full_name, email, country, signup_date, tier)::VARCHAR AS state FROM customer_rows
  WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, dataload ORDER BY line_no DESC, file_name DESC) = 1),
starts AS (
  SELECT * FROM loads
  QUALIFY lag(state) OVER (PARTITION BY customer_id ORDER BY dataload) IS DISTINCT FROM state)
SELECT customer_id, dataload AS valid_from,
       lead(dataload) OVER (PARTITION BY customer_id ORDER BY dataload) AS valid_to,
       full_name, email, country, signup_date, tier
FROM starts"""

CUSTOMER_TABLE_SQL = CUSTOMER_ROWS_SQL + """
SELECT customer_id, full_name, email, country, signup_date, tier, dataload FROM customer_rows"""

CUSTOMER_LOAD_COUNTS_SQL = CUSTOMER_ROWS_SQL + """
SELECT dataload, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers FROM customer_rows GROUP BY 1"""


def register_customers(spark: SparkSession, root: str, name: str = CUSTOMER_TABLE) -> DataFrame:
    """Register the CSV folders under `root` as catalog table `name`."""
    return catalog.register_table(spark, name, root)


def load_counts(spark: SparkSession, name: str = CUSTOMER_TABLE) -> DataFrame:
    """Rows and distinct customers per dataload, in SQL over the catalog
    table."""
    return spark.sql(
        "SELECT dataload, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers "
        "FROM IDENTIFIER(:t) GROUP BY dataload",
        args={"t": name},
    )


def dataload_rows(spark: SparkSession, name: str, dataload: str) -> DataFrame:
    """One load's rows; the filter on the folder column reads only that
    folder."""
    return spark.table(name).filter(F.col("dataload") == F.lit(dataload))
