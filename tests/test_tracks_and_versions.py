"""Flights, resampled tracks, record versions, merged batches and runs that open
new files only, on rows made up for these tests."""

from __future__ import annotations

import json
import math
import random
from decimal import Decimal

from flightlake.operators import history, traffic
from flightlake.plans import incremental
from flightlake.sinks import files
from flightlake.sinks import keyed as keyed_sink

TRACK = "icao24 string, time_position bigint, callsign string, on_ground boolean, latitude decimal(18,6), longitude decimal(18,6), baro_altitude decimal(18,6)"
DAY = 86400


def metres(a, b):
    la1, lo1, la2, lo2 = (math.radians(float(x)) for x in (a[4], a[5], b[4], b[5]))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * 6371000 * math.asin(math.sqrt(h))


def made_tracks():
    """Tracks over several midnights, with unknown ground states and altitudes."""
    draw, rows = random.Random(8), []
    for icao24 in ("a", "A", "b", "c"):
        time = draw.randint(0, 1000)
        for i in range(120):
            time += draw.choice([1, 37, 60, 600, 1799, 1800, 1801, 5000])
            ground = draw.choice([True, True, False, False, False, None])
            altitude = None if i % 7 == 0 else Decimal(draw.randint(0, 9000))
            rows.append((icao24, time, draw.choice(["X", None, "Y "]), ground, Decimal(f"{50 + draw.random():.6f}"), Decimal(f"{20 + draw.random():.6f}"), altitude))
    assert max(r[1] for r in rows) > DAY
    return rows


def test_flights_equal_a_walk_along_each_track(spark):
    rows = made_tracks() + [("d", 5, None, False, Decimal(50), Decimal(20), None), ("e", DAY - 60, None, True, Decimal(50), Decimal(20), None)]
    rows += [("e", DAY - 10, "N", False, Decimal(51), Decimal(20), None), ("e", DAY + 50, "M", True, Decimal(52), Decimal(20), None)]
    want = []
    for icao24 in sorted({r[0] for r in rows}):
        track = sorted((r for r in rows if r[0] == icao24), key=lambda r: r[1])
        known = [r for r in track if r[3] is not None]
        events = [b for a, b in zip(known, known[1:]) if a[3] != b[3]]
        for up, down in zip(events, events[1:]):
            if up[3] is False:
                part = [r for r in track if up[1] <= r[1] <= down[1]]
                steps = list(zip(part, part[1:]))
                altitudes = [r[6] for r in part if r[6] is not None]
                want.append((icao24, up[1], down[1], up[2], up[4], up[5], down[4], down[5], len(part),
                             round(sum(metres(*s) for s in steps), 3), max(altitudes, default=None), max(b[1] - a[1] for a, b in steps)))
    found = [tuple(round(v, 3) if isinstance(v, float) else v for v in r) for r in traffic.completed_flights(spark.createDataFrame(rows, TRACK)).collect()]
    assert ("e", DAY - 10, DAY + 50) in [f[:3] for f in found]
    assert sorted(found) == sorted(want)


def test_resampled_tracks_fill_only_short_gaps(spark):
    rows = [("a", 0, 50, 20, 0), ("a", 120, 52, 20, None), ("a", 130, 53, 20, 100), ("a", 190, 53, 26, 700), ("a", 1990, 53, 26, 0), ("a", 3791, 53, 26, 0), ("b", 61, 1, 1, 1)]
    table = spark.createDataFrame([(i, t, None, None, Decimal(la), Decimal(lo), None if al is None else Decimal(al)) for i, t, la, lo, al in rows], TRACK)
    found = sorted(tuple(r) for r in traffic.resampled_tracks(table).collect())
    assert found[:4] == [("a", 0, 50.0, 20.0, 0.0, False), ("a", 60, 51.0, 20.0, None, True), ("a", 120, 52.0, 20.0, None, False), ("a", 180, 53.0, 25.0, 600.0, True)]
    # 1,800 seconds from 190 to 1990 are filled, 1,801 from there on are not.
    assert [r[1] for r in found[4:]] == list(range(240, 1990, 60))


def test_versions_start_anew_when_values_return(spark):
    rows = [
        ("1", "20250101", 2, "f", "A", None), ("1", "20250101", 1, "f", "old", None), ("1", "20250102", 1, "f", "A", None),
        ("1", "20250104", 1, "f", "B", None), ("1", "20250105", 1, "f", "A", None), ("1", "20250106", 1, "f", "A", "x"),
        ("01", "20250102", 5, "f", None, None), ("01", "20250103", 5, "f", None, None), ("01", "20250103", 5, "e", "other file", None),
    ]
    table = spark.createDataFrame(rows, "customer_id string, dataload string, line_no int, file_name string, name string, tier string")
    assert sorted((tuple(r) for r in history.versions(table, ("name", "tier")).collect()), key=str) == sorted([
        ("1", "20250101", "20250104", "A", None), ("1", "20250104", "20250105", "B", None),
        ("1", "20250105", "20250106", "A", None), ("1", "20250106", None, "A", "x"), ("01", "20250102", None, None, None),
    ], key=str)


def test_merged_batches_spare_readers_the_history(spark, tmp_path):
    root, schema = str(tmp_path / "table"), "icao24 string, time_position bigint, snapshot_time bigint, source_file string, pos int"

    def write(batch_id, *rows):
        keyed_sink.write_batch(spark.createDataFrame(list(rows), schema), root, batch_id)

    write(0, ("a", 1, 10, "f", 0), ("b", 1, 10, "f", 0))
    write(1, ("a", 1, 12, "f", 0))
    want = [("a", 1, 12, "f", 0), ("b", 1, 10, "f", 0)]
    assert sorted(map(tuple, keyed_sink.merge_batches(spark, root).collect())) == want
    # A late row loses to the merged one, another replaces it, a third is new.
    write(2, ("a", 1, 11, "g", 0), ("b", 1, 20, "g", 0), ("c", 1, None, "g", 0))
    want = [("a", 1, 12, "f", 0), ("b", 1, 20, "g", 0), ("c", 1, None, "g", 0)]
    table = keyed_sink.read_batches(spark, root)
    assert sorted(map(tuple, table.collect())) == want
    plan = table._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(batch_id" in plan and "> 0" not in plan and "> 1" in plan
    assert sorted(map(tuple, keyed_sink.merge_batches(spark, root).collect())) == want
    assert keyed_sink.last_merge(spark, root)[0] == 2
    again = keyed_sink.last_merge(spark, root)
    keyed_sink.merge_batches(spark, root)
    assert keyed_sink.last_merge(spark, root) == again


def test_runs_open_only_files_that_are_new(spark, tmp_path):
    landed, root = str(tmp_path / "landed"), str(tmp_path / "stored")

    def land(*named):
        contents = [(name, json.dumps({"time": 1, "states": [[icao24, None, None, 5, 5, 20, 50]]})) for name, icao24 in named]
        files.write_named_files(spark.createDataFrame(contents, "name string, content string"), landed)

    land(("2025-03-03/flights-2025-03-03T10:00:00.json", "a"), ("2025-03-03/with space.json", "b"))
    assert sorted(r.icao24 for r in incremental.load_landed_files(spark, landed, root).collect()) == ["a", "b"]
    # A loaded file that changes is not read again.
    land(("2025-03-03/flights-2025-03-03T10:00:00.json", "changed"), ("2025-03-03/flights-2025-03-03T10:05:00.json", "c"))
    for _ in range(2):
        assert sorted(r.icao24 for r in incremental.load_landed_files(spark, landed, root).collect()) == ["a", "b", "c"]
    assert sorted(tuple(r) for r in spark.read.parquet(f"{root}/runs").collect()) == [(0, 2), (1, 1)]
