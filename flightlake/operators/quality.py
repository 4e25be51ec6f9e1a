"""Load-quality reports over landed snapshot documents.

These answer "what arrived and what happened to it": per-file counts,
reject reasons, JSON types per slot, vector lengths, missed polls and late
files. All are aggregations with a partial step before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions.casts import slot_json_type
from flightlake.layouts import STATE_LAYOUT
from flightlake.operators import states, tracks
from flightlake.session import materialize


def source_files(parsed: DataFrame) -> DataFrame:
    """Distinct input files with their vector count (0 for null, empty or
    unparsable states) and whether they parsed."""
    n = F.coalesce(F.size("states"), F.lit(0))
    return parsed.groupBy("source_file").agg(
        F.sum(n).cast("bigint").alias("n_vectors"),
        F.bool_and("parsed").alias("parsed"),
    )


def load_report(docs: DataFrame) -> DataFrame:
    """Per file: vectors read, rejected (plus one for an unparsable file),
    dropped by the box or a null coordinate, and kept; files with no vectors
    included."""
    parsed = states.parse_snapshots(docs)
    exploded = states.explode_states(parsed, keep_empty=True)
    return vector_report(states.type_states(exploded, STATE_LAYOUT, keep=["source_file", "parsed", "pos"]))


def vector_report(typed: DataFrame) -> DataFrame:
    """`load_report` of vectors that are typed already, exploded with `keep_empty`."""
    # A file without vectors keeps one placeholder row (null pos), which
    # counts in no column but n_rejected's unparsable-file term.
    vector = F.col("pos").isNotNull()
    valid = vector & F.col("reject_reason").isNull()
    rejected = vector & F.col("reject_reason").isNotNull()
    inside = states.in_bbox()
    return typed.groupBy("source_file").agg(
        F.count("pos").alias("n_vectors"),
        (F.count_if(rejected) + F.count_if(~F.col("parsed"))).alias("n_rejected"),
        F.count_if(valid & ~inside).alias("n_outside"),
        F.count_if(valid & inside).alias("n_valid"),
    )


def reject_rows(docs: DataFrame, lineage: Sequence[str] = ("source_file",)) -> DataFrame:
    """One row per rejected vector (its first fault) and one `corrupt_json`
    row per unparsable file, with the document's `lineage` columns."""
    lineage = list(lineage)
    parsed = states.parse_snapshots(docs)
    exploded = states.explode_states(parsed, keep_empty=True)
    typed = states.type_states(exploded, STATE_LAYOUT, keep=[*lineage, "parsed", "pos"])
    return states.rejected_rows(typed).select(*lineage, "reason")


def reject_summary(docs: DataFrame) -> DataFrame:
    """Rejected rows by reason (first fault per vector); an unparsable file
    counts once as corrupt_json."""
    return reject_rows(docs).groupBy("reason").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("source_file").alias("n_files")
    )


def reject_trend(docs: DataFrame) -> DataFrame:
    """Rejects per UTC day of landing and reason, with the number of files
    they came from: feed quality over time. Counted as in `reject_summary`;
    the day is taken from the epoch seconds, whatever the session time
    zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("landed_at")) / F.lit(86400)).cast("int"))
    return (
        reject_rows(docs, ("source_file", "landed_at"))
        .groupBy(day.alias("landing_day"), "reason")
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("source_file").alias("n_files"))
    )


def profile_slots(docs: DataFrame) -> DataFrame:
    """Count the JSON types (string, number, boolean, null, array, object)
    found at each slot position, over every vector of the parsable files."""
    parsed = states.parse_snapshots(docs).filter(F.col("parsed"))
    vectors = states.explode_states(parsed).filter(F.col("state").isNotNull())
    slots = vectors.select(F.posexplode("state").alias("slot", "value"))
    return slots.groupBy(F.col("slot").cast("int").alias("slot"), slot_json_type("value").alias("json_type")).agg(
        F.count(F.lit(1)).alias("n")
    )


def vector_lengths(docs: DataFrame) -> DataFrame:
    """Vectors per (layout, length): layout is the first folder of the file
    name ('states' or 'pairs')."""
    parsed = states.parse_snapshots(docs).filter(F.col("parsed"))
    vectors = states.explode_states(parsed).filter(F.col("state").isNotNull())
    layout = F.split(F.col("source_file"), "/").getItem(0)
    return vectors.groupBy(layout.alias("layout"), F.size("state").cast("int").alias("n_slots")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("source_file").alias("n_files")
    )


def snapshot_gaps(parsed: DataFrame, slot_seconds: int = 300) -> DataFrame:
    """Runs of poll slots with no parsable snapshot between present slots.

    Works on the distinct slots (one row per poll slot). Each slot's
    previous present slot is found within its UTC day and, for a day's first
    slot, from a one-row-per-day summary, so no task holds more than a day's
    slots.
    """
    slot = F.col("snapshot_time") - F.pmod(F.col("snapshot_time"), F.lit(slot_seconds))
    present = (
        parsed.filter(F.col("parsed") & F.col("snapshot_time").isNotNull())
        .select(slot.alias("slot"))
        .distinct()
        .withColumn("_all", F.lit(0))
    )
    steps = tracks.with_previous(present, [], key="_all", order="slot")
    gaps = steps.select(F.col("prev_slot").alias("t1"), F.col("slot").alias("t2"))
    return gaps.filter(F.col("t2") - F.col("t1") > slot_seconds).select(
        (F.col("t1") + slot_seconds).alias("gap_start"),
        (F.col("t2") - slot_seconds).alias("gap_end"),
        ((F.col("t2") - F.col("t1")) / slot_seconds - 1).cast("bigint").alias("n_missing"),
    )


# Seconds since 1970 at which the years 1 to 9999 start and end.
DATED_SECONDS = (-62135596800, 253402300799)


def poll_coverage(parsed: DataFrame, slot_seconds: int = 300) -> DataFrame:
    """Per UTC day of snapshot time: how many of the day's poll slots have a
    parsable snapshot (n_slots), how many such files landed (n_files, repeats
    included) and the share of the day's slots covered.

    Days that the poller missed entirely show as zero, a run of them as one row:
    `day` is its first day and `n_days` its length (1 for all other rows). So a
    single wrong time adds two rows, not one for each day up to it. Times outside
    the years 1 to 9999 belong to no day.

    Counting per (day, slot) first keeps the shuffle to at most one row per slot
    per map task, however many files a single day holds; the window sees one row
    per day.
    """
    slots_per_day = 86400 // slot_seconds
    t = F.col("snapshot_time")
    slot = t - F.pmod(t, F.lit(slot_seconds))
    per_slot = (
        parsed.filter(F.col("parsed") & t.between(*DATED_SECONDS))
        .select(slot.alias("slot"))
        .groupBy(F.floor(F.col("slot") / 86400).alias("day_n"), "slot")
        .agg(F.count(F.lit(1)).alias("n_files"))
    )
    per_day = per_slot.groupBy("day_n").agg(
        F.count(F.lit(1)).alias("n_slots"), F.sum("n_files").alias("n_files")
    )
    n_missed = F.lead("day_n").over(Window.orderBy("day_n")) - F.col("day_n") - 1
    polled = F.struct("day_n", F.lit(1).cast("bigint").alias("n_days"), "n_slots", "n_files")
    none = F.lit(0).cast("bigint")
    missed = F.struct((F.col("day_n") + 1).alias("day_n"), F.col("n_missed").alias("n_days"), none.alias("n_slots"), none.alias("n_files"))
    rows = per_day.withColumn("n_missed", n_missed).select(
        F.inline(F.when(F.col("n_missed") > 0, F.array(polled, missed)).otherwise(F.array(polled)))
    )
    return rows.select(
        F.date_from_unix_date(F.col("day_n").cast("int")).alias("day"),
        "n_days",
        "n_slots",
        "n_files",
        (F.col("n_slots") / F.lit(float(slots_per_day))).alias("coverage"),
    )


def late_files(parsed: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Files that landed after some file with a later snapshot time had
    already landed; lag_s is landed_at minus snapshot time, floored.

    For each snapshot time we need the earliest landing among all later
    snapshot times (a suffix minimum). It is taken within each UTC day of
    snapshot time, over the earliest landing per snapshot time, and across
    days from a one-row-per-day summary.
    """
    # One row per file, read twice below: computed once.
    files = materialize(
        parsed.filter(F.col("parsed") & F.col("snapshot_time").isNotNull()).select(
            "source_file", "snapshot_time", "landed_at"
        )
    )
    day = F.floor(F.col("snapshot_time") / F.lit(bucket_seconds))
    per_time = files.groupBy("snapshot_time").agg(F.min("landed_at").alias("_first")).withColumn("_day", day)
    later_in_day = Window.partitionBy("_day").orderBy(F.col("snapshot_time").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_time = per_time.withColumn("_later_same_day", F.min("_first").over(later_in_day))
    per_day = per_time.groupBy("_day").agg(F.min("_first").alias("_day_first"))
    later_days = Window.orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.select("_day", F.min("_day_first").over(later_days).alias("_later_days"))
    later = per_time.join(per_day, "_day").select(
        "snapshot_time", F.least("_later_same_day", "_later_days").alias("_later_landed")
    )
    lag_us = F.unix_micros("landed_at") - F.col("snapshot_time") * F.lit(1000000)
    return (
        files.join(later, on="snapshot_time")
        .filter(F.col("_later_landed") < F.col("landed_at"))
        .select(
            "source_file",
            "snapshot_time",
            "landed_at",
            F.floor(lag_us / F.lit(1000000)).cast("bigint").alias("lag_s"),
        )
    )
