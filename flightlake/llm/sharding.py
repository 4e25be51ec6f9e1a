"""Shards of near-equal bytes through fixed virtual slots.

Every record hashes into one of a few thousand slots, for good. Bytes are
summed per slot, and a stored map says which shard owns each slot. Only this
map (one row per slot) is edited when sizes drift or shards are added, so most
records stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlake.session import materialize, work_dir

SLOTS = 4096


def slot_of(*keys: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record, from columns that identify it."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def slot_bytes(records: DataFrame) -> DataFrame:
    """Bytes per virtual slot of records with columns v_slot and size."""
    return records.groupBy("v_slot").agg(F.sum("size").alias("bytes"))


def deal_slots(sizes: DataFrame, shards: int, owned: DataFrame | None = None) -> DataFrame:
    """A slot map (v_slot, shard): `sizes` (v_slot, bytes) go one by one, largest
    first, to the shard that holds least. `owned` (shard, bytes) is what the
    shards hold already. Both are at most one row per slot, so the dealing is
    one expression over one row."""
    held = sizes.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
    if owned is None:
        held = held.withColumn("bytes", F.lit(0).cast("long"))
    else:
        held = held.join(owned, "shard", "left").select("shard", F.coalesce("bytes", F.lit(0).cast("long")).alias("bytes"))
    loads = held.agg(F.sort_array(F.collect_list(F.struct("bytes", "shard"))).alias("loads"))
    queue = sizes.agg(F.sort_array(F.collect_list(F.struct("bytes", "v_slot")), asc=False).alias("queue"))
    dealt = F.expr("""
        aggregate(
            queue,
            named_struct('loads', loads, 'dealt', cast(array() as array<struct<v_slot: int, shard: int>>)),
            (held, next) -> named_struct(
                'loads', sort_array(concat(
                    array(named_struct('bytes', held.loads[0].bytes + next.bytes, 'shard', held.loads[0].shard)),
                    slice(held.loads, 2, size(held.loads)))),
                'dealt', concat(held.dealt, array(named_struct('v_slot', next.v_slot, 'shard', held.loads[0].shard)))),
            held -> held.dealt)
    """)
    return queue.join(loads).select(F.inline(dealt))


def rebalance(slot_map: DataFrame, sizes: DataFrame, shards: int) -> DataFrame:
    """An edited slot map for `shards` shards. A shard gives away only the slots
    beyond an even share of the bytes; those are dealt to the shards that hold
    least. Slots of shards that no longer exist move as well, and so do slots
    new to the map."""
    total = sizes.agg(F.sum("bytes").alias("total"))
    order = Window.partitionBy("shard").orderBy("v_slot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        sizes.join(slot_map, "v_slot", "left")
        .join(total)
        .withColumn("stays", (F.col("shard") < shards) & (F.sum("bytes").over(order) * shards <= F.col("total")))
        .withColumn("stays", F.coalesce("stays", F.lit(False)))
    )
    stay = placed.where("stays")
    owned = stay.groupBy("shard").agg(F.sum("bytes").alias("bytes"))
    moved = deal_slots(placed.where("not stays").select("v_slot", "bytes"), shards, owned)
    return stay.select("v_slot", "shard").unionByName(moved)


def store_slot_map(slot_map: DataFrame, path: str, version: int) -> DataFrame:
    """Write the map as one version of the map table at `path`; return it as stored."""
    slot_map.coalesce(1).write.parquet(f"{path}/version={version}")
    return read_slot_map(slot_map.sparkSession, path, version)


def read_slot_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.schema("v_slot int, shard int").parquet(f"{path}/version={version}")


def shard_documents(docs: DataFrame, shards: int, slots: int = SLOTS, map_path: str | None = None) -> DataFrame:
    """Put every document into a shard; the shards' bytes come out near equal.

    Returns doc_id, size (UTF-8 bytes of the text plus 16 for its record
    header; a null text has none), text_crc32, shard, position (gapless from 0
    in each shard) and v_slot. Version 1 of the slot map is stored under
    `map_path` (by default in a new folder of the shared folder). Rows that
    repeat, or that lack an id or a text, are documents like any other; a single
    document larger than an even share makes its shard larger than the others.
    """
    text = F.coalesce("text", F.lit(""))
    records = materialize(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 16).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
        ).withColumn("v_slot", slot_of(F.col("doc_id"), F.col("text_crc32"), slots=slots))
    )
    path = map_path or work_dir(docs.sparkSession, "slot-map")
    slot_map = store_slot_map(deal_slots(slot_bytes(records), shards), path, 1)
    # Positions: a slot's first position is the number of rows in the shard's earlier slots.
    earlier = Window.partitionBy("shard").orderBy("v_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        records.groupBy("v_slot").agg(F.count("*").alias("rows"))
        .join(slot_map, "v_slot")
        .select("v_slot", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy("v_slot").orderBy("doc_id", "text_crc32", "size")
    return (
        records.withColumn("nth", F.row_number().over(within) - 1)
        .join(starts, "v_slot")
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("nth")).alias("position"), "v_slot")
    )
