"""Structured Streaming forms of the loaders and traffic views.

Every stream writes each micro-batch to its own folder `<out>/batch_id=N`
through `foreachBatch`, replacing only that folder. A replayed batch (after a
failure between writing and committing) therefore rewrites the same rows in
the same place, and a restart from the checkpoint resumes with the next
unprocessed input. Readers merge the batch folders with the same
latest-row-per-key rule the batch jobs use, so the final table does not
depend on how the input was split into batches or in which order it
arrived.

Views over the message stream (five-minute windows, live counts, latest
positions) keep the rows they need per batch and are put together when read.
No watermark drops a row, so late rows count like any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightlake.layouts import DEFAULT_BOX, KEY
from flightlake.operators import events, keyed, messages, polls, states
from flightlake.plans import load
from flightlake.sinks import files
from flightlake.sinks import keyed as keyed_sink
from flightlake.sources.snapshots import PLAIN_NAMES

WINDOW_SECONDS = 300


# ------------------------------------------------------------------ running


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start `stream`, handing each micro-batch to `write_batch(df, id)`.
    With `available_now` the query processes what has arrived and stops;
    otherwise it runs on a `processing_time` trigger."""
    w = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def run(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; raise its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


@contextmanager
def parsed_once(typed: DataFrame) -> Iterator[DataFrame]:
    """Keep a batch's typed vectors while its results are written, as parsing them
    is most of the work. Each result should read them once: two reads in one plan
    start together, before anything is kept, and both parse."""
    typed.persist()
    try:
        yield typed
    finally:
        typed.unpersist()


def read_table_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = 1, fmt: str = "parquet") -> DataFrame:
    """A stream of the rows of files arriving under `path` (a folder or a
    glob), oldest files first, each file read once."""
    r = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.load(path)


def read_snapshot_file_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int = 2**30
) -> DataFrame:
    """A stream of raw landed snapshot files under `path` and its
    subfolders, one row per file (compact or pretty-printed), with its path
    as `source_file`.

    A batch is limited by its bytes, as snapshots are small files and each batch
    has a cost of its own, or by a number of files, if one is given."""
    r = spark.readStream.format("text").options(**PLAIN_NAMES).option("wholetext", "true").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        r = r.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return r.load(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("doc"),
    )


# -------------------------------------------------------- snapshot loading


def stream_load_states(docs: DataFrame, out: str, checkpoint: str, bbox: dict | None = DEFAULT_BOX, **trigger) -> StreamingQuery:
    """Load each arriving batch of snapshot documents (`source_file,
    landed_at, doc`) into `out/table/batch_id=N`, rejects into
    `out/rejects/batch_id=N`."""

    def write(batch: DataFrame, batch_id: int) -> None:
        with parsed_once(load.typed_vectors(batch, keep_empty=True)[0]) as typed:
            table, rejects = load.keyed_states(typed, bbox)
            keyed_sink.write_batch(table, f"{out}/table", batch_id)
            keyed_sink.write_batch(rejects, f"{out}/rejects", batch_id)

    return start(docs, write, checkpoint, **trigger)


def current_states(spark: SparkSession, out: str) -> DataFrame:
    """The keyed state table over every batch written so far."""
    return keyed_sink.read_batches(spark, f"{out}/table").select(*load.STATE_TABLE_COLUMNS)


def state_changes(spark: SparkSession, out: str) -> DataFrame:
    """Per batch of `stream_load_states`, the state-table rows it inserted
    or replaced, with `batch_id` and `change`, for consumers that follow
    the table incrementally."""
    changes = keyed_sink.batch_changes(spark, f"{out}/table")
    return changes.select("batch_id", "change", *load.STATE_TABLE_COLUMNS)


# ---------------------------------------------------------- message stream


def typed_messages(records: DataFrame) -> DataFrame:
    """Valid typed rows of message records, stream or table."""
    good, _ = messages.typed_message_states(records)
    return good


def stream_message_etl(records: DataFrame, out: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Type every vector of every delivery: valid rows to `out/rows/batch_id=N`,
    rejects (with sequence_number and reason) to `out/rejects/batch_id=N`, both
    with the delivery's arrival_time.

    No delivery is held back or dropped for being late; the readers pick each
    record's first one. A delivery whose first vector is rejected leaves an empty row
    (null `pos`) among the valid ones, so that a later delivery doesn't take its place."""

    def write(batch: DataFrame, batch_id: int) -> None:
        with parsed_once(messages.typed_messages(batch, extra=("arrival_time",))) as typed:
            good, bad = messages.split_messages(typed, extra=("arrival_time",), mark_rejects=True)
            keyed_sink.write_batch(good, f"{out}/rows", batch_id)
            keyed_sink.write_batch(bad, f"{out}/rejects", batch_id)

    return start(records, write, checkpoint, **trigger)


def _earliest_arrival(rows: DataFrame, by: Sequence[str] = ("pos",)) -> DataFrame:
    """Rows of each record's earliest delivery, one for each value of `by`. Both are
    told from the neighbours in one sort (a record's deliveries are a handful of
    rows, so the per-record window is small)."""
    w = Window.partitionBy("sequence_number").orderBy(F.col("arrival_time").asc_nulls_last(), *by)
    repeated = F.row_number().over(w) > 1
    for c in by:
        repeated &= F.col(c).eqNullSafe(F.lag(c).over(w))
    earliest = F.col("arrival_time").eqNullSafe(F.first("arrival_time").over(w))
    return rows.withColumn("_kept", earliest & ~repeated).filter("_kept").drop("_kept")


def _first_rows(rows: DataFrame) -> DataFrame:
    """Typed rows of each record's first delivery, one per (sequence_number, pos)."""
    if "arrival_time" in rows.columns:
        rows = _earliest_arrival(rows)
    else:
        rows = rows.dropDuplicates(["sequence_number", "pos"])
    return rows.filter(F.col("pos").isNotNull())


def message_rows(spark: SparkSession, out: str) -> DataFrame:
    """Typed message rows over every batch: the first delivery of each
    record, one row per (sequence_number, pos)."""
    rows = spark.read.parquet(f"{out}/rows").drop("batch_id")
    return _first_rows(rows).select(*messages.MESSAGE_STATE_COLUMNS)


def message_rejects(spark: SparkSession, out: str) -> DataFrame:
    rows = spark.read.parquet(f"{out}/rejects").drop("batch_id")
    return _earliest_arrival(rows, ("pos", "reason"))


def message_row_stream(spark: SparkSession, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The typed rows written by `stream_message_etl` under `out`, read as a
    stream as their batches complete: every delivery of a record."""
    schema = spark.read.parquet(f"{out}/rows").drop("batch_id").schema
    return read_table_stream(spark, f"{out}/rows/*", schema, max_files_per_trigger)


# ------------------------------------------------------ windowed and latest


def _keep_rows(rows: DataFrame, columns: Sequence[str], out: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Write the columns of a view's rows per batch. The view is made when it is
    read, so a row counts however late it comes, and one with a time far ahead
    shuts out no other."""
    wanted = dict.fromkeys([*columns, "sequence_number", "pos", "arrival_time"])
    kept = rows.select(*[c for c in wanted if c in rows.columns])
    return start(kept, lambda b, i: keyed_sink.write_batch(b, out, i), checkpoint, **trigger)


def _view_rows(spark: SparkSession, out: str) -> DataFrame:
    return _first_rows(spark.read.parquet(out).drop("batch_id"))


def _windowed(rows: DataFrame) -> DataFrame:
    """Rows with an observation time, and the start of its 5-minute window."""
    observed = F.col("last_contact")
    return rows.filter(observed.isNotNull()).withColumn("window_start", observed - F.pmod(observed, F.lit(WINDOW_SECONDS)))


FIVE_MINUTE_COLUMNS = ("last_contact", "time_position", "latitude", "longitude", "baro_altitude", "on_ground")
FIVE_MINUTE_ORDER = ("last_contact", "time_position", "sequence_number", "pos")


def stream_five_minute_states(rows: DataFrame, out: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Keep what `five_minute_states` needs of each batch."""
    return _keep_rows(rows, ("icao24", *FIVE_MINUTE_COLUMNS), out, checkpoint, **trigger)


def five_minute_states(spark: SparkSession, out: str) -> DataFrame:
    """Each aircraft's last state in each 5-minute window of observation time."""
    latest = keyed.latest_by_key(_windowed(_view_rows(spark, out)), ("window_start", "icao24"), FIVE_MINUTE_ORDER)
    return latest.select("window_start", "icao24", *FIVE_MINUTE_COLUMNS)


def stream_country_counts(rows: DataFrame, out: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Keep what `country_counts` needs of each batch."""
    return _keep_rows(rows, ("icao24", "origin_country", "last_contact"), out, checkpoint, **trigger)


def country_counts(spark: SparkSession, out: str) -> DataFrame:
    """Positions and distinct aircraft per 5-minute window and country."""
    rows = _windowed(_view_rows(spark, out))
    per_aircraft = rows.groupBy("window_start", "origin_country", "icao24").agg(F.count(F.lit(1)).alias("n"))
    return per_aircraft.groupBy("window_start", "origin_country").agg(
        F.sum("n").cast("bigint").alias("n_positions"), F.count(F.lit(1)).alias("n_aircraft")
    )


LATEST_COLUMNS = ("time_position", "last_contact", "latitude", "longitude", "baro_altitude", "on_ground", "sequence_number")
LATEST_ORDER = ("time_position", "last_contact", "sequence_number", "pos")


def stream_latest_positions(rows: DataFrame, out: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Keep what `latest_positions` needs of each batch."""
    return _keep_rows(rows, ("icao24", *LATEST_COLUMNS), out, checkpoint, **trigger)


def latest_positions(spark: SparkSession, out: str) -> DataFrame:
    """Each aircraft's latest state."""
    return keyed.latest_by_key(_view_rows(spark, out), ("icao24",), LATEST_ORDER).select("icao24", *LATEST_COLUMNS)


UPSERT_COLUMNS = ("icao24", "time_position", "snapshot_time", "sequence_number", "latitude", "longitude", "baro_altitude", "pos")
UPSERT_ORDER = ("snapshot_time", "sequence_number", "pos")


def stream_keyed_upsert(rows: DataFrame, out: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Keep what `keyed_positions` needs of each batch."""
    return _keep_rows(rows, UPSERT_COLUMNS, out, checkpoint, **trigger)


def keyed_positions(spark: SparkSession, out: str, bbox: dict | None = DEFAULT_BOX) -> DataFrame:
    """The latest row per (icao24, time_position) of the positions in the box."""
    rows = _view_rows(spark, out)
    if bbox is not None:
        rows = states.within_bbox(rows, **bbox)
    return keyed.latest_by_key(rows, KEY, UPSERT_ORDER).select(*UPSERT_COLUMNS[:-1])


# -------------------------------------------------------- polls and events


def stream_poll_landing(responses: DataFrame, out: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Land each batch of poll responses under `out/landed/batch_id=N` and
    its outcomes under `out/results/batch_id=N`."""

    def write(batch: DataFrame, batch_id: int) -> None:
        files.land_responses(batch, f"{out}/landed/batch_id={batch_id}", mode="overwrite")
        keyed_sink.write_batch(polls.landing_outcomes(batch), f"{out}/results", batch_id)

    return start(responses, write, checkpoint, **trigger)


def poll_landing_results(spark: SparkSession, out: str) -> DataFrame:
    rows = spark.read.parquet(f"{out}/results").drop("batch_id")
    return rows.dropDuplicates(["request_id"])


def stream_file_events(storage_events: DataFrame, out: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Matching storage events, written per batch. An event counts however late
    it comes; redeliveries are dropped when the events are read."""
    matched = events.object_events(events.match_events(storage_events), distinct=False)
    return start(matched, lambda b, i: keyed_sink.write_batch(b, out, i), checkpoint, **trigger)


def file_events(spark: SparkSession, out: str) -> DataFrame:
    rows = spark.read.parquet(out).drop("batch_id")
    return events.files_to_load(rows)
