"""Writers, catalog tables and streams: what is written reads back the same,
lookups prune, and streams equal the batch result after stops, restarts and
replays. Inputs are the small odd tables or rows made up here."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from flightlake.operators import items, messages
from flightlake.plans import load
from flightlake.sinks import files
from flightlake.sinks import keyed as keyed_sink
from flightlake.sources import catalog
from flightlake.sources.snapshots import read_table, snapshot_documents
from flightlake.streaming import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_catalog_sees_all_partitions_and_prunes(spark, odd_tables_dir, tmp_path):
    root = str(tmp_path / "customers_csv")
    header = ",".join(catalog.CUSTOMER_COLUMNS)
    for load_day, lines in (("20250301", ["1,Ann,,DE,2024-01-01,gold", "02,\"Lee, Bo\",b@x.test, pl,n/a,Gold "]),
                            ("20250302", ["1,Ann,a@x.test,DE,2024-01-01,silver", ""])):
        os.makedirs(f"{root}/dataload={load_day}")
        with open(f"{root}/dataload={load_day}/part-0.csv", "w") as fh:
            fh.write("\n".join([header, *lines]) + "\n")
    t = catalog.register_table(spark, "customers_test", root)
    rows = sorted((tuple(r) for r in t.collect()), key=str)
    assert rows == sorted([
        ("1", "Ann", None, "DE", "2024-01-01", "gold", "20250301"),
        ("02", "Lee, Bo", "b@x.test", " pl", "n/a", "Gold ", "20250301"),
        ("1", "Ann", "a@x.test", "DE", "2024-01-01", "silver", "20250302"),
    ], key=str)
    one = t.filter(F.col("dataload") == "20250302")
    assert "PartitionFilters" in plan_text(one) and "dataload=20250301" not in one.inputFiles()[0]
    assert len(one.inputFiles()) == 1
    inferred = catalog.register_table(spark, "customers_inferred", root, columns=None)
    assert inferred.count() == 3 and inferred.columns[-1] == "dataload"


def test_keyed_layout_lookup_reads_one_bucket(spark, odd_tables_dir, tmp_path):
    table = load.load_states(snapshot_documents(spark, odd_tables_dir))[0]
    written = keyed_sink.write_keyed(table, "states_layout_test", str(tmp_path / "layout"), buckets=8)
    assert sorted(written.collect()) == sorted(table.collect())
    key = table.first().icao24
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    plan = plan_text(written.filter(F.col("icao24") == key))
    assert "SelectedBucketsCount: 1 out of 8" in plan
    keyed_sink.drop_keyed(spark, "states_layout_test")
    assert not spark.catalog.tableExists("states_layout_test")


def test_compaction_equals_full_load(spark, odd_tables_dir, tmp_path):
    docs = snapshot_documents(spark, odd_tables_dir)
    names = sorted(r.source_file for r in docs.select("source_file").collect())
    root = str(tmp_path / "batches")
    for i in range(3):
        part = docs.filter(F.col("source_file").isin(names[i::3]))
        keyed_sink.write_batch(load.load_states(part)[0], root, i)
    keyed_sink.write_batch(load.load_states(docs.filter(F.col("source_file").isin(names[::3])))[0], root, 0)
    out = keyed_sink.compact(spark, root, str(tmp_path / "compact"))
    full = load.load_states(docs)[0]
    assert sorted(out.select(*full.columns).collect()) == sorted(full.collect())
    assert len(glob.glob(root + "/batch_id=*")) == 3


def _write_chunk(df, path):
    df.coalesce(1).write.parquet(path)


def test_stream_load_restart_and_replay(spark, odd_tables_dir, tmp_path):
    docs = read_table(spark, odd_tables_dir, "snapshot_docs").filter(F.col("file_name").startswith("states/"))
    docs = docs.select(F.col("file_name").alias("source_file"), "landed_at", "doc")
    names = sorted(r.source_file for r in docs.select("source_file").collect())
    inp, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    thirds = [names[i::3] for i in range(3)]
    _write_chunk(docs.filter(F.col("source_file").isin(thirds[2])), f"{inp}/c0")
    _write_chunk(docs.filter(F.col("source_file").isin(thirds[0])), f"{inp}/c1")
    jobs.run(jobs.stream_load_states(jobs.read_table_stream(spark, f"{inp}/c*", docs.schema), out, ckpt))
    _write_chunk(docs.filter(F.col("source_file").isin(thirds[1])), f"{inp}/c2")
    jobs.run(jobs.stream_load_states(jobs.read_table_stream(spark, f"{inp}/c*", docs.schema), out, ckpt))
    # Forget that the last batch was committed: the restart replays it.
    commits = sorted(glob.glob(f"{ckpt}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    os.remove(commits[-1])
    crc = os.path.join(os.path.dirname(commits[-1]), "." + os.path.basename(commits[-1]) + ".crc")
    if os.path.exists(crc):
        os.remove(crc)
    jobs.run(jobs.stream_load_states(jobs.read_table_stream(spark, f"{inp}/c*", docs.schema), out, ckpt))
    full = load.load_states(docs)[0]
    assert sorted(jobs.current_states(spark, out).collect()) == sorted(full.collect())
    assert len(glob.glob(f"{out}/table/batch_id=*")) == 3


def test_stream_messages_count_redeliveries_once(spark, tmp_path):
    t = dt.datetime(2025, 3, 3)
    data = json.dumps({"time": 1741000000, "states": [["a1", "X", "Y", 1741000000, 1741000001, 20.0, 51.0, 100.0, False,
                                                          1.0, 1.0, 0.0, None, 100.0, "7700", False, 0]]})
    schema = "sequence_number long, shard_id string, partition_key string, arrival_time timestamp, data string"
    first = spark.createDataFrame([(1, "s0", "a1", t, data), (2, "s0", "a1", t, '{"time": 1')], schema)
    again = spark.createDataFrame([(1, "s0", "a1", t + dt.timedelta(hours=3), data)], schema)
    inp, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _write_chunk(first, f"{inp}/c0")
    jobs.run(jobs.stream_message_etl(jobs.read_table_stream(spark, f"{inp}/c*", first.schema), out, ckpt))
    _write_chunk(again, f"{inp}/c1")
    jobs.run(jobs.stream_message_etl(jobs.read_table_stream(spark, f"{inp}/c*", first.schema), out, ckpt))
    rows = jobs.message_rows(spark, out).collect()
    assert [(r.sequence_number, r.pos, r.squawk) for r in rows] == [(1, 0, "7700")]
    rejects = spark.read.parquet(f"{out}/rejects").collect()
    assert [(r.sequence_number, r.reason) for r in rejects] == [(2, "corrupt_json")]
    assert messages.MESSAGE_STATE_COLUMNS == tuple(jobs.message_rows(spark, out).columns)
    plan = plan_text(jobs.message_rows(spark, out))
    assert plan.count("Sort [") == 1 and "SortAggregate" not in plan


def test_stream_readers_keep_the_first_delivery_across_midnight(spark, tmp_path):
    # Made-up records: the redelivery of record 1 carries different data and
    # arrives an hour later, on the next day.
    def doc(squawk):
        return json.dumps({"time": 1741000000, "states": [["a1", "X", "Y", 1741000000, 1741000001, 20.0, 51.0, 100.0,
                                                           False, 1.0, 1.0, 0.0, None, 100.0, squawk, False, 0]]})

    midnight = dt.datetime(2025, 3, 4)
    schema = "sequence_number long, shard_id string, partition_key string, arrival_time timestamp, data string"
    first = spark.createDataFrame([(1, "s0", "a1", midnight - dt.timedelta(minutes=30), doc("1000"))], schema)
    again = spark.createDataFrame(
        [(1, "s0", "a1", midnight + dt.timedelta(minutes=30), doc("2000")),
         (3, "s0", "a1", midnight + dt.timedelta(minutes=40), doc("3000"))], schema)
    inp, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i, chunk in enumerate((first, again)):
        _write_chunk(chunk, f"{inp}/c{i}")
        jobs.run(jobs.stream_message_etl(jobs.read_table_stream(spark, f"{inp}/c*", first.schema), out, ckpt))
    rows = jobs.message_rows(spark, out).collect()
    assert sorted((r.sequence_number, r.squawk) for r in rows) == [(1, "1000"), (3, "3000")]


def test_stream_country_counts_count_each_position_once(spark, tmp_path):
    # Made-up typed rows; the second batch repeats position (1, 0) and adds
    # one new position of the same aircraft in the same window.
    schema = "sequence_number long, pos int, icao24 string, origin_country string, last_contact long"
    first = spark.createDataFrame([(1, 0, "a1", "Poland", 1741000000), (1, 1, "a2", None, 1741000010)], schema)
    second = spark.createDataFrame([(1, 0, "a1", "Poland", 1741000000), (2, 0, "a1", "Poland", 1741000100)], schema)
    inp, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i, chunk in enumerate((first, second)):
        _write_chunk(chunk, f"{inp}/c{i}")
        jobs.run(jobs.stream_country_counts(jobs.read_table_stream(spark, f"{inp}/c*", first.schema), out, ckpt))
    got = {tuple(r) for r in jobs.country_counts(spark, out).select(
        "window_start", "origin_country", "n_positions", "n_aircraft").collect()}
    window = 1741000000 - 1741000000 % 300
    assert got == {(window, "Poland", 2, 1), (window, None, 1, 1)}


def test_batch_changes_report_inserts_and_replacements_once(spark, tmp_path):
    # Made-up keyed rows in three batch folders.
    schema = "icao24 string, time_position long, snapshot_time long, source_file string, pos int, latitude double"
    batches = [
        [("a", 1, 10, "f1", 0, 50.0), ("b", 1, 10, "f1", 1, 51.0)],
        [("a", 1, 20, "f2", 0, 50.5), ("b", 1, 10, "f1", 1, 51.0), ("c", 2, 20, "f2", 1, 52.0)],
        [("a", 1, 5, "f0", 0, 49.0), ("c", 2, 30, "f3", 0, None)],
    ]
    root = str(tmp_path / "table")
    for i, rows in enumerate(batches):
        keyed_sink.write_batch(spark.createDataFrame(rows, schema), root, i)
    got = sorted((r.batch_id, r.icao24, r.change) for r in keyed_sink.batch_changes(spark, root).collect())
    assert got == [(0, "a", "insert"), (0, "b", "insert"), (1, "a", "replace"), (1, "c", "insert"), (2, "c", "replace")]


def test_incremental_runs_load_only_new_files(spark, odd_tables_dir, tmp_path):
    from flightlake.plans import incremental

    docs = read_table(spark, odd_tables_dir, "snapshot_docs").filter(F.col("file_name").startswith("states/"))
    docs = docs.select(F.col("file_name").alias("source_file"), "landed_at", "doc")
    times = sorted(r.landed_at for r in docs.select("landed_at").collect())
    cut = times[len(times) // 2]
    root = str(tmp_path / "stored")
    incremental.load_new_files(spark, docs.filter(F.col("landed_at") <= F.lit(cut)), root)
    incremental.load_new_files(spark, docs, root)
    table = incremental.load_new_files(spark, docs, root)
    full = load.load_states(docs)[0]
    assert sorted(table.collect()) == sorted(full.collect())
    runs = sorted(tuple(r) for r in spark.read.parquet(root + "/runs").collect())
    assert [r[0] for r in runs] == [0, 1]
    second = spark.read.parquet(root + "/table/batch_id=1").select("source_file").distinct()
    late = docs.filter(F.col("landed_at") > F.lit(cut)).select("source_file")
    assert second.subtract(late).count() == 0
    assert len(glob.glob(root + "/table/batch_id=*")) == 2


def test_incremental_load_finds_files_that_show_late(spark, odd_tables_dir, tmp_path):
    from flightlake.plans import incremental

    docs = read_table(spark, odd_tables_dir, "snapshot_docs").filter(F.col("file_name").startswith("states/"))
    docs = docs.select(F.col("file_name").alias("source_file"), "landed_at", "doc")
    late = F.pmod(F.xxhash64("source_file"), F.lit(3)) == 0  # of any landing time
    incremental.load_new_files(spark, docs.filter(~late), str(tmp_path))
    table = incremental.load_new_files(spark, docs, str(tmp_path))
    assert sorted(table.collect()) == sorted(load.load_states(docs)[0].collect())


def test_stream_views_keep_late_rows_beside_far_future_ones(spark, tmp_path):
    # Made-up typed rows: one observed in 2100, then one from days before the first.
    schema = "sequence_number long, pos int, arrival_time timestamp, icao24 string, origin_country string, last_contact long"
    t = dt.datetime(2025, 3, 3)
    chunks = [[(1, 0, t, "a1", "Poland", 1741000200)], [(2, 0, t, "a2", "Poland", 4102444800)], [(3, 0, t, "a3", "Poland", 1740000000)]]
    inp, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i, rows in enumerate(chunks):
        chunk = spark.createDataFrame(rows, schema)
        _write_chunk(chunk, f"{inp}/c{i}")
        jobs.run(jobs.stream_country_counts(jobs.read_table_stream(spark, f"{inp}/c*", chunk.schema), out, ckpt))
    assert sorted(r.window_start for r in jobs.country_counts(spark, out).collect()) == [1740000000, 1741000200, 4102444800]


def test_message_stream_keeps_records_read_late(spark, tmp_path):
    # Made-up records: the second batch arrived hours before the first.
    data = json.dumps({"time": 1741000000, "states": [["a1", "X", "Y", 1741000000, 1741000001, 20.0, 51.0, 100.0, False,
                                                          1.0, 1.0, 0.0, None, 100.0, "7700", False, 0]]})
    schema = "sequence_number long, shard_id string, partition_key string, arrival_time timestamp, data string"
    inp, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i, hour in enumerate((23, 1)):
        chunk = spark.createDataFrame([(i, "s0", "a1", dt.datetime(2025, 3, 3, hour), data)], schema)
        _write_chunk(chunk, f"{inp}/c{i}")
        jobs.run(jobs.stream_message_etl(jobs.read_table_stream(spark, f"{inp}/c*", chunk.schema), out, ckpt))
    assert sorted(r.sequence_number for r in jobs.message_rows(spark, out).collect()) == [0, 1]


def test_message_stream_reads_a_batch_once_for_each_result(spark, tmp_path, monkeypatch):
    # Made-up records, each delivered twice: the first time with a bad vector first,
    # cut short, with a bad vector last, with no vector, with a bad vector only, without data.
    def doc(*icao24s):
        return json.dumps({"time": 1741000000, "states": [[a, "X", "Y", 1741000000, 1741000001, 20.0, 51.0] for a in icao24s]})

    t = dt.datetime(2025, 3, 3)
    schema = "sequence_number long, arrival_time timestamp, data string"
    firsts = [doc(None, "b1"), doc("a2")[:-3], doc("a3", ""), doc(), doc(None), None]
    deliveries = [(k, t, data) for k, data in enumerate(firsts, 1)], [(k, t + dt.timedelta(hours=1), doc("c", "d")) for k in range(1, 7)]
    scans, write = [], keyed_sink.write_batch

    def write_and_count(df, root, batch_id):
        scans.append((os.path.basename(root), plan_text(df).count("InMemoryTableScan")))
        write(df, root, batch_id)

    monkeypatch.setattr(keyed_sink, "write_batch", write_and_count)
    inp, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i, rows in enumerate(deliveries):
        _write_chunk(spark.createDataFrame(rows, schema), f"{inp}/c{i}")
        jobs.run(jobs.stream_message_etl(jobs.read_table_stream(spark, f"{inp}/c*", spark.createDataFrame([], schema).schema), out, ckpt))
    assert sorted(scans) == [("rejects", 1)] * 2 + [("rows", 1)] * 2
    rows = sorted((r.sequence_number, r.pos, r.icao24) for r in jobs.message_rows(spark, out).collect())
    assert rows == [(1, 1, "b1"), (3, 0, "a3"), (4, 0, "c"), (4, 1, "d")]
    rejects = sorted((r.sequence_number, r.reason) for r in jobs.message_rejects(spark, out).collect())
    assert rejects == [(1, "null_key"), (2, "corrupt_json"), (3, "empty_key"), (5, "null_key"), (6, "corrupt_json")]


def test_stream_views_find_first_deliveries_in_one_sort(spark, tmp_path):
    # Made-up typed rows: a later delivery of record 1 first, then its first one,
    # twice; record 2 was rejected at first; record 3 has no arrival time at all, record 4 only once.
    schema = ("sequence_number long, pos int, arrival_time timestamp, icao24 string, time_position long, last_contact long, "
              "latitude double, baro_altitude double, longitude double, on_ground boolean")
    t, later = dt.datetime(2025, 3, 3), dt.datetime(2025, 3, 3, 1)
    rows = [(1, 0, later, "late", 9), (1, 2, later, "late", 9), (1, 0, t, "a", 1), (1, 1, t, None, 2), (1, 0, t, "a", 1), (1, 1, t, None, 2),
            (2, None, t, None, None), (2, None, t, None, None), (2, 0, later, "late", 9),
            (3, 0, None, "c", None), (3, 0, None, "c", None), (4, 0, None, "late", 9), (4, 0, later, "d", 3)]
    out = str(tmp_path / "out")
    for i, part in enumerate((rows[:4], rows[4:])):
        keyed_sink.write_batch(spark.createDataFrame([(*r, *[None] * 5) for r in part], schema), out, i)
    first = jobs._view_rows(spark, out)
    plan = plan_text(first)
    assert plan.count("Sort [") == 1 and "SortAggregate" not in plan
    assert sorted((r.sequence_number, r.pos, r.icao24) for r in first.collect()) == [(1, 0, "a"), (1, 1, None), (3, 0, "c"), (4, 0, "d")]
    latest = jobs.latest_positions(spark, out).collect()
    assert sorted(((r.icao24, r.time_position) for r in latest), key=str) == [("a", 1), ("c", None), ("d", 3), (None, 2)]
