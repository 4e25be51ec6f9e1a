"""Reports on the landing area, each a function of (spark, tables_dir).

They read the landed snapshot documents and describe what arrived: files,
per-file load outcomes, reject reasons, JSON types and vector lengths, missed
polls and late files. The `*_SQL` constants state the same results in
DuckDB's dialect for the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlake.operators import quality, states
from flightlake.plans import load
from flightlake.plans.flights import STATE_TABLE_SQL
from flightlake.session import work_dir
from flightlake.sinks import files
from flightlake.sources.snapshots import snapshot_documents

# Parsed 'states/' documents and their vectors, for the statements below.
STATE_DOCS_SQL = """
WITH state_docs AS (
  SELECT file_name AS source_file, landed_at, doc, json_valid(doc) AS parsed,
         CASE WHEN json_valid(doc) THEN
           CAST(trunc(TRY_CAST(json_extract_string(doc, '$.time') AS DECIMAL(38,10))) AS BIGINT) END AS snapshot_time,
         CASE WHEN json_valid(doc) AND json_type(doc, '$.states') = 'ARRAY'
              THEN CAST(json_array_length(doc, '$.states') AS BIGINT) ELSE 0 END AS n_vectors
  FROM snapshot_docs WHERE starts_with(file_name, 'states/')
)
"""


def distinct_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct 'states/' input files with their vector counts."""
    parsed = states.parse_snapshots(snapshot_documents(spark, tables_dir))
    return quality.source_files(parsed)


DISTINCT_FILES_SQL = STATE_DOCS_SQL + "SELECT source_file, n_vectors, parsed FROM state_docs"


def load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed 'states/' file: vectors read, rejected, outside the box, kept."""
    return quality.load_report(snapshot_documents(spark, tables_dir))


LOAD_REPORT_SQL = STATE_TABLE_SQL + """
, files AS (SELECT file_name AS source_file, json_valid(doc) AS parsed FROM snapshot_docs
            WHERE starts_with(file_name, 'states/')),
per_file AS (
  SELECT source_file, count(*) AS n_vectors,
         count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected,
         count(*) FILTER (WHERE reason IS NULL AND NOT coalesce(latitude BETWEEN 49.00 AND 54.83
                          AND longitude BETWEEN 14.12 AND 24.15, false)) AS n_outside,
         count(*) FILTER (WHERE reason IS NULL AND coalesce(latitude BETWEEN 49.00 AND 54.83
                          AND longitude BETWEEN 14.12 AND 24.15, false)) AS n_valid
  FROM judged_vectors GROUP BY source_file)
SELECT f.source_file, coalesce(p.n_vectors, 0) AS n_vectors,
       coalesce(p.n_rejected, 0) + CASE WHEN f.parsed THEN 0 ELSE 1 END AS n_rejected,
       coalesce(p.n_outside, 0) AS n_outside, coalesce(p.n_valid, 0) AS n_valid
FROM files f LEFT JOIN per_file p USING (source_file)"""


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected snapshot rows by reason over all landed 'states/' files."""
    return quality.reject_summary(snapshot_documents(spark, tables_dir))


REJECT_SUMMARY_SQL = STATE_TABLE_SQL + """
, reasons AS (
  SELECT reason, source_file FROM judged_vectors WHERE reason IS NOT NULL
  UNION ALL
  SELECT 'corrupt_json', file_name FROM snapshot_docs WHERE starts_with(file_name, 'states/') AND NOT json_valid(doc))
SELECT reason, count(*) AS n, count(DISTINCT source_file) AS n_files FROM reasons GROUP BY reason"""


def reject_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected snapshot rows per UTC day of landing and reason, to watch
    the feed's quality over time."""
    return quality.reject_trend(snapshot_documents(spark, tables_dir))


REJECT_TREND_SQL = STATE_TABLE_SQL + """
, landed AS (SELECT DISTINCT file_name AS source_file, landed_at FROM snapshot_docs),
reasons AS (
  SELECT reason, source_file FROM judged_vectors WHERE reason IS NOT NULL
  UNION ALL
  SELECT 'corrupt_json', file_name FROM snapshot_docs WHERE starts_with(file_name, 'states/') AND NOT json_valid(doc))
SELECT CAST(l.landed_at AS DATE) AS landing_day, reason, count(*) AS n, count(DISTINCT r.source_file) AS n_files
FROM reasons r JOIN landed l USING (source_file) GROUP BY 1, 2"""


def profile_slot_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which JSON types occur at each slot of the state vectors."""
    return quality.profile_slots(snapshot_documents(spark, tables_dir))


PROFILE_SLOT_TYPES_SQL = STATE_TABLE_SQL + """
, slots AS (
  SELECT unnest(range(CAST(json_array_length(v) AS BIGINT))) AS slot, v FROM state_vectors
  WHERE json_type(v) = 'ARRAY')
SELECT CAST(slot AS INTEGER) AS slot,
  CASE json_type(v, '$[' || slot || ']')
    WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
    WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
  count(*) AS n
FROM slots GROUP BY 1, 2"""


def vector_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many vectors of each length arrive, per layout."""
    return quality.vector_lengths(snapshot_documents(spark, tables_dir, prefix=None))


VECTOR_LENGTH_PROFILE_SQL = """
WITH docs AS (
  SELECT file_name, from_json(json_extract(doc, '$.states'), '["json"]') AS vl FROM snapshot_docs
  WHERE json_valid(doc) AND json_type(doc, '$.states') = 'ARRAY'),
vecs AS (SELECT file_name, unnest(vl) AS v FROM docs)
SELECT split_part(file_name, '/', 1) AS layout, CAST(json_array_length(v) AS INTEGER) AS n_slots,
       count(*) AS n, count(DISTINCT file_name) AS n_files
FROM vecs WHERE json_type(v) = 'ARRAY' GROUP BY 1, 2"""


def snapshot_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of 5-minute poll slots with no landed snapshot."""
    parsed = states.parse_snapshots(snapshot_documents(spark, tables_dir))
    return quality.snapshot_gaps(parsed)


SNAPSHOT_GAPS_SQL = STATE_DOCS_SQL + """
, slots AS (SELECT DISTINCT snapshot_time - (snapshot_time % 300) AS slot FROM state_docs
            WHERE parsed AND snapshot_time IS NOT NULL),
pairs AS (SELECT lag(slot) OVER (ORDER BY slot) AS t1, slot AS t2 FROM slots)
SELECT t1 + 300 AS gap_start, t2 - 300 AS gap_end, CAST((t2 - t1) / 300 - 1 AS BIGINT) AS n_missing
FROM pairs WHERE t2 - t1 > 300"""


def poll_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each UTC day's 5-minute poll slots with a landed snapshot."""
    parsed = states.parse_snapshots(snapshot_documents(spark, tables_dir))
    return quality.poll_coverage(parsed)


POLL_COVERAGE_SQL = STATE_DOCS_SQL + """
, slots AS (SELECT snapshot_time - (snapshot_time % 300) AS slot FROM state_docs
            WHERE parsed AND snapshot_time BETWEEN -62135596800 AND 253402300799),
per_day AS (SELECT CAST(floor(slot / 86400) AS BIGINT) AS d, count(DISTINCT slot) AS n_slots, count(*) AS n_files
            FROM slots GROUP BY 1),
missed AS (SELECT d + 1 AS d, (SELECT min(d) FROM per_day later WHERE later.d > per_day.d) - d - 1 AS n_days FROM per_day),
days AS (SELECT d, 1 AS n_days, n_slots, n_files FROM per_day
         UNION ALL SELECT d, n_days, 0, 0 FROM missed WHERE n_days > 0)
SELECT CAST(DATE '1970-01-01' + CAST(d AS INTEGER) AS DATE) AS day, CAST(n_days AS BIGINT) AS n_days,
       CAST(n_slots AS BIGINT) AS n_slots, CAST(n_files AS BIGINT) AS n_files,
       CAST(n_slots AS DOUBLE) / 288 AS coverage
FROM days"""


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that landed after a file with a later snapshot time."""
    parsed = states.parse_snapshots(snapshot_documents(spark, tables_dir))
    return quality.late_files(parsed)


LATE_FILES_SQL = STATE_DOCS_SQL + """
SELECT a.source_file, a.snapshot_time, a.landed_at,
       CAST(floor((epoch_us(a.landed_at) - a.snapshot_time * 1000000) / 1000000.0) AS BIGINT) AS lag_s
FROM state_docs a
WHERE a.parsed AND a.snapshot_time IS NOT NULL AND EXISTS (
  SELECT 1 FROM state_docs b WHERE b.parsed AND b.snapshot_time > a.snapshot_time AND b.landed_at < a.landed_at)"""


def load_key_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-slot key-pair files loaded into the keyed table. Table and report are
    written to a new shared folder; returns the table."""
    table, report = load.load_key_pairs(snapshot_documents(spark, tables_dir, prefix="pairs/"))
    return files.store(work_dir(spark, "key-pairs"), table=table, report=report)


def key_pair_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key-pair file: vectors that carried a time, before dedup. The report is
    written to a new shared folder and read back."""
    _, report = load.load_key_pairs(snapshot_documents(spark, tables_dir, prefix="pairs/"))
    return files.store(work_dir(spark, "key-pair-report"), report=report)


KEY_PAIR_REPORT_SQL = """
WITH docs AS (
  SELECT file_name, from_json(json_extract(doc, '$.states'), '["json"]') AS vl FROM snapshot_docs
  WHERE starts_with(file_name, 'pairs/') AND json_valid(doc) AND json_type(doc, '$.states') = 'ARRAY'),
timed AS (
  SELECT file_name, count(*) AS n FROM (SELECT file_name, unnest(vl) AS v FROM docs)
  WHERE TRY_CAST(json_extract_string(v, '$[1]') AS DECIMAL(38,10)) IS NOT NULL GROUP BY 1)
SELECT DISTINCT file_name AS source_file, coalesce(n, 0) AS n_with_time
FROM snapshot_docs LEFT JOIN timed USING (file_name) WHERE starts_with(file_name, 'pairs/')"""


LOAD_KEY_PAIRS_SQL = """
WITH docs AS (
  SELECT file_name AS source_file,
         CAST(trunc(TRY_CAST(json_extract_string(doc, '$.time') AS DECIMAL(38,10))) AS BIGINT) AS snapshot_time,
         from_json(json_extract(doc, '$.states'), '["json"]') AS vl
  FROM snapshot_docs WHERE starts_with(file_name, 'pairs/') AND json_valid(doc)
    AND json_type(doc, '$.states') = 'ARRAY'),
vecs AS (SELECT source_file, snapshot_time, generate_subscripts(vl, 1) - 1 AS pos, unnest(vl) AS v FROM docs),
typed AS (
  SELECT source_file, snapshot_time, pos, json_extract_string(v, '$[0]') AS icao24,
         CAST(trunc(TRY_CAST(json_extract_string(v, '$[1]') AS DECIMAL(38,10))) AS BIGINT) AS time_position
  FROM vecs)
SELECT icao24, time_position, snapshot_time, source_file FROM (
  SELECT *, row_number() OVER (PARTITION BY icao24, time_position
    ORDER BY snapshot_time DESC NULLS LAST, source_file DESC, pos DESC) AS rn
  FROM typed WHERE icao24 IS NOT NULL AND icao24 <> '' AND time_position IS NOT NULL)
WHERE rn = 1"""
