"""Operators on small rows built here, odd ones included. The documents,
events and items below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from flightlake.functions import casts
from flightlake.operators import events, identity, items, keyed, quality, records, states, tracks, traffic
from flightlake.plans import load


def docs_df(spark, docs):
    """(source_file, landed_at, doc) rows from (name, text) pairs."""
    t = dt.datetime(2025, 3, 3)
    return spark.createDataFrame(
        [(n, t + dt.timedelta(minutes=i), d) for i, (n, d) in enumerate(docs)],
        "source_file string, landed_at timestamp, doc string",
    )


def vec(icao="abc123", cs="DLH1    ", country="Germany", tp=1741000000, lc=1741000005, lon=20.5, lat=51.5, alt=1000.0,
        ground=False, vel=200.0, track=90.0, vr=0.0, sensors=None, geo=1010.0, squawk="0123", spi=False, src=0, cat=None):
    return [icao, cs, country, tp, lc, lon, lat, alt, ground, vel, track, vr, sensors, geo, squawk, spi, src, cat]


def snap(t, vectors):
    return json.dumps({"time": t, "states": vectors})


# ------------------------------------------------------------------ casts


def test_casts(spark):
    df = spark.createDataFrame(
        [("17.9",), ("-0.5",), ("abc",), ("1e3",), (None,), (" 42 ",), ("12.3456785",)], "t string"
    )
    got = df.select(
        casts.to_long("t").alias("l"), casts.to_decimal("t").alias("d"), casts.to_flag(F.lit("false")).alias("f")
    ).collect()
    assert [r.l for r in got] == [17, 0, None, 1000, None, 42, 12]
    assert got[6].d == Decimal("12.345679")
    assert got[0].f is False
    txt = spark.createDataFrame([("50.250000",), ("7.000000",), ("-0.500000",)], "t string")
    assert [r[0] for r in txt.select(casts.plain_number_text("t")).collect()] == ["50.25", "7", "-0.5"]


# --------------------------------------------------------------- the loader


ODD_DOCS = [
    ("states/a.json", snap(1741000000, [
        vec(),
        vec(icao=None),
        vec(icao=""),
        vec(icao="ABC123", tp="1741000001.9"),
        vec(icao="q1", tp="abc"),
        vec(icao="q2", lon="N/A"),
        vec(icao="q3", sensors=[1, 2], geo=50.25, cat=7, ground=True, alt=None),
        ["short1", "X", "Y", 1741000002],
        vec(icao="far", lat=10.0),
        vec(icao="edge", lat=49.0, lon=24.15),
        vec(icao="nolat", lat=None),
        vec() + ["extra"],
    ])),
    ("states/b.json", '{"time": 1741000300, "states": [["abc123", "DLH1    "'),
    ("states/c.json", snap(1741000300, None)),
    ("states/d.json", snap(1741000600, [])),
    ("states/e.json", json.dumps({"time": "1741000900", "states": [vec(lat=52.0)]}, indent=2)),
]


def test_load_states_rules(spark):
    table, rejects = load.load_states(docs_df(spark, ODD_DOCS))
    rows = {r.icao24: r for r in table.collect()}
    # the later file wins the repeated key, whole
    assert rows["abc123"].source_file == "states/e.json" and rows["abc123"].latitude == Decimal("52.000000")
    assert rows["abc123"].snapshot_time == 1741000900
    assert rows["ABC123"].time_position == 1741000001
    assert rows["abc123"].callsign == "DLH1    " and rows["abc123"].squawk == "0123"
    assert rows["q3"].sensors == "[1,2]" and rows["q3"].geo_altitude == Decimal("50.25") and rows["q3"].category == 7
    assert rows["q3"].on_ground is True and rows["q3"].baro_altitude is None
    assert "edge" in rows and "far" not in rows and "nolat" not in rows
    assert "short1" not in rows  # four slots: outside the box (no coordinates)
    reasons = sorted((r.source_file, r.reason) for r in rejects.collect())
    assert reasons == sorted([
        ("states/a.json", "null_key"),
        ("states/a.json", "empty_key"),
        ("states/a.json", "bad_cast:time_position"),
        ("states/a.json", "bad_cast:longitude"),
        ("states/b.json", "corrupt_json"),
    ])


def test_compat_output(spark):
    table, _ = load.load_states(docs_df(spark, ODD_DOCS), compat=True)
    r = {x.icao24: x for x in table.collect()}["q3"]
    assert r.on_ground is None and r.spi is None and r.sensors is None
    assert r.geo_altitude == "50.25" and r.category == "7"


def test_reload_and_order_do_not_matter(spark):
    docs = docs_df(spark, ODD_DOCS)
    once, _ = load.load_states(docs)
    twice, _ = load.load_states(docs.unionByName(docs))
    shuffled = list(ODD_DOCS)
    random.Random(3).shuffle(shuffled)
    other, _ = load.load_states(docs_df(spark, shuffled).drop("landed_at"))
    a = sorted(map(tuple, once.collect()))
    assert a == sorted(map(tuple, twice.collect())) == sorted(map(tuple, other.collect()))


def test_upsert_of_batches_equals_full_load(spark):
    first, _ = load.load_states(docs_df(spark, ODD_DOCS[:2]))
    second, _ = load.load_states(docs_df(spark, ODD_DOCS[2:]))
    full, _ = load.load_states(docs_df(spark, ODD_DOCS))
    merged = keyed.upsert(second, first)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, full.collect()))


def test_load_report_counts_empty_and_broken_files(spark):
    rep = {r.source_file: r for r in quality.load_report(docs_df(spark, ODD_DOCS)).collect()}
    assert (rep["states/b.json"].n_vectors, rep["states/b.json"].n_rejected) == (0, 1)
    assert (rep["states/c.json"].n_vectors, rep["states/c.json"].n_rejected) == (0, 0)
    assert (rep["states/d.json"].n_vectors, rep["states/d.json"].n_valid) == (0, 0)
    a = rep["states/a.json"]
    assert (a.n_vectors, a.n_rejected, a.n_outside, a.n_valid) == (12, 4, 3, 5)


def test_latest_by_key_ties_and_nulls(spark):
    df = spark.createDataFrame(
        [("k", 1, None, "b", 0, "x"), ("k", 1, 5, "a", 0, "y"), ("k", 1, 5, "a", 1, "z"), ("j", 2, None, "a", 0, "w")],
        "icao24 string, time_position long, snapshot_time long, source_file string, pos int, v string",
    )
    got = {r.icao24: r.v for r in keyed.latest_by_key(df).collect()}
    assert got == {"k": "z", "j": "w"}


# ----------------------------------------------------------- track operators


def test_previous_row_across_day_buckets(spark):
    rng = random.Random(5)
    times = sorted(rng.sample(range(1741000000, 1741000000 + 4 * 86400), 300))
    rows = [("a", t, float(i)) for i, t in enumerate(times)] + [("b", 1741000000 + 86399, 1.0), ("b", 1741000000 + 86400, 2.0)]
    df = spark.createDataFrame(rows, "icao24 string, time_position long, x double")
    got = {(r.icao24, r.time_position): r.prev_time_position for r in tracks.with_previous(df, ["x"]).collect()}
    want = {}
    for k in ("a", "b"):
        ts = sorted(t for i, t, _ in rows if i == k)
        for p, t in zip([None, *ts], ts):
            want[(k, t)] = p
    assert got == want


def test_track_numbering_is_consecutive(spark):
    times = [1741000000 + d * 86400 + s for d in range(3) for s in (5, 100, 86000)]
    df = spark.createDataFrame([("a", t) for t in reversed(times)] + [("b", 1)], "icao24 string, time_position long")
    got = [(r.seq, r.time_position) for r in keyed.query_key(df, "a").collect()]
    assert got == list(zip(range(1, len(times) + 1), sorted(times)))
    assert keyed.query_key(df, "zz").count() == 0


def test_sample_is_repeatable(spark):
    df = spark.range(20000).select(F.lit("a").alias("icao24"), F.col("id").alias("time_position"),
                                   F.lit(None).cast("decimal(18,6)").alias("latitude"),
                                   F.lit(None).cast("decimal(18,6)").alias("longitude"))
    a = traffic.sample_positions(df).collect()
    b = traffic.sample_positions(df.repartition(7)).collect()
    assert sorted(a) == sorted(b)
    n = 0.01 * 20000
    assert abs(len(a) - n) <= 4 * n ** 0.5 + 2


# ------------------------------------------------------------ identity groups


def test_identity_groups_match_union_find(spark):
    edges = [("a", "X"), ("b", "X"), ("b", "Y"), ("c", "Y  "), ("d", "Z"), ("e", None), ("f", ""), ("g", "W"),
             ("h", "V"), ("g", "V"), ("i", "U"), ("h", "U"), ("A", "X")]
    df = spark.createDataFrame(edges, "icao24 string, callsign string")
    got = {r.icao24: (r.group_id, r.group_size) for r in identity.identity_groups(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_cs = {}
    for i, c in edges:
        if c and c.rstrip():
            by_cs.setdefault(c.rstrip(), []).append(i)
            find(i)
    for members in by_cs.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in parent:
        comps.setdefault(find(n), set()).add(n)
    want = {n: (min(c), len(c)) for c in comps.values() for n in c}
    assert got == want


# ------------------------------------------------------------ polls, events


def test_event_area(spark):
    payloads = [None, "not json", '{"length": 2, "width": 3}', '{"length": "5.5", "width": 2}', '{"length": 2}',
                '{"length": "wide", "width": 2}', '{"length": -2, "width": 3}', '{"length": 1e308, "width": 10}', "[1, 2]"]
    df = spark.createDataFrame(list(enumerate(payloads)), "request_id long, payload string")
    got = {r.request_id: (r.area, json.loads(r.result)) for r in events.with_area(df).collect()}
    areas = {k: v[0] for k, v in got.items()}
    assert areas == {0: None, 1: None, 2: 6.0, 3: 11.0, 4: None, 5: None, 6: -6.0, 7: None, 8: None}
    assert all(v[1] == {"area": v[0]} for v in got.values())


def test_event_pattern_needs_every_field(spark):
    schema = ("event_id string, event_time timestamp, detail_type string, source string, "
              "detail struct<eventSource: string, eventName: string, requestParameters: struct<bucketName: string, key: string>>")
    t = dt.datetime(2025, 3, 3)
    ok = ("objectstore.internal", "PutObject", ("flight-snapshots", "states/x.json"))
    rows = [
        ("1", t, "Storage API Call via Audit Trail", "objectstore", ok),
        ("1", t, "Storage API Call via Audit Trail", "objectstore", ok),
        ("2", t + dt.timedelta(seconds=1), "Storage API Call via Audit Trail", "objectstore", ok),
        ("3", t, "Storage API Call via Audit Trail", None, ok),
        ("4", t, "Storage API Call via Audit Trail", "objectstore", ("objectstore.internal", "putobject", ("flight-snapshots", "y"))),
        ("5", t, "Storage API Call via Audit Trail", "objectstore", ("objectstore.internal", "PutObject", None)),
    ]
    got = events.new_file_events(spark.createDataFrame(rows, schema)).collect()
    assert [(r.object_key, r.n_events, r.first_event_time) for r in got] == [("states/x.json", 2, t)]


# ------------------------------------------------------------ items, records


def test_items_round_trip_and_rejects(spark):
    df = spark.createDataFrame(
        [("a1", 17, "CS  ", None, 5, Decimal("1.500000"), Decimal("2.000000"), None, True, Decimal("0.000000"), "0001", Decimal("7.250000"), 3)],
        "icao24 string, time_position long, callsign string, origin_country string, last_contact long, longitude decimal(18,6), "
        "latitude decimal(18,6), baro_altitude decimal(18,6), on_ground boolean, velocity decimal(18,6), squawk string, "
        "geo_altitude decimal(18,6), category int",
    )
    exported = items.to_items(df, df.columns)
    item = json.loads(exported.first().item)
    assert item["longitude"] == {"N": "1.5"} and item["velocity"] == {"N": "0"} and item["origin_country"] == {"NULL": True}
    lines = exported.select(F.lit("f").alias("export_file"), F.lit(1).alias("line_no"), "item").unionByName(
        spark.createDataFrame(
            [("f", 2, '{"icao24": {"S": "b"}, "time_position": {"N": "1.7e9x"}}'), ("f", 3, '{"icao24": {"S": "b"}'),
             ("f", 4, '{"callsign": {"S": "x"}, "time_position": {"N": "5"}}')],
            "export_file string, line_no int, item string",
        )
    )
    good, bad = items.from_items(lines)
    assert sorted(r.reason for r in bad.collect()) == ["corrupt_json", "malformed_number", "null_key"]
    assert good.drop("export_file", "line_no").collect() == df.collect()


def test_flat_records(spark):
    docs = spark.createDataFrame(
        [("r1", '{\n "icao24": "a", "time_position": "17"\n}'), ("r2", '[{"icao24": "b", "time_position": 5}, {"icao24": "c", "time_position": "abc"}]'),
         ("r3", "[]"), ("r4", '[{"icao24": "d"'), ("r5", '{"icao24": null, "time_position": 1}'), ("r6", '{"icao24": "", "time_position": 1}')],
        "source_file string, doc string",
    )
    good, bad = records.typed_flat_records(docs)
    assert sorted((r.source_file, r.pos, r.icao24, r.time_position) for r in good.collect()) == [("r1", 0, "a", 17), ("r2", 0, "b", 5)]
    assert sorted((r.source_file, r.reason) for r in bad.collect()) == [
        ("r2", "bad_cast:time_position"), ("r4", "corrupt_json"), ("r5", "null_key"), ("r6", "empty_key")]


def test_product_dates(spark):
    docs = spark.createDataFrame(
        [("p1", '{"product_id": "0001", "product_name": null, "created_at": "2025-02-30"}'),
         ("p2", '{"product_id": "0002", "product_name": "W", "created_at": "2024-02-29"}')],
        "file_name string, doc string",
    )
    got = {r.product_id: r for r in records.convert_products(docs).collect()}
    assert got["0001"].created_at is None and got["0001"].created_at_text == "2025-02-30" and got["0001"].product_name is None
    assert got["0002"].created_at == dt.date(2024, 2, 29) and got["0002"].created_at_text is None


@pytest.mark.parametrize("n", [1, 3])
def test_record_arrays_sorted(spark, n):
    rows = [(f"a{i % n}", None, "X", 10 - i, Decimal("1.5"), None, None, None, 7) for i in range(4)]
    schema = ("icao24 string, callsign string, origin_country string, time_position long, longitude decimal(18,6), "
              "latitude decimal(18,6), baro_altitude decimal(18,6), velocity decimal(18,6), snapshot_time long")
    out = traffic.record_arrays(spark.createDataFrame(rows, schema)).first()
    doc = json.loads(out.doc)
    assert out.n_records == 4
    assert [(d["icao24"], d["time_position"]) for d in doc] == sorted((d["icao24"], d["time_position"]) for d in doc)
    assert list(doc[0]) == ["icao24", "callsign", "origin_country", "time_position", "longitude", "latitude", "altitude", "velocity"]


# ------------------------------------------------------------ landing reports


def test_gaps_and_late_files_across_days(spark):
    day = 86400
    base = 1741046400  # a UTC midnight
    times = [base - 600, base - 300, base + 600, base + day + 300, base + 3 * day]
    landed = [base - 590, base + 5000, base + 610, base + day + 310, base + 3 * day + 10]
    rows = [(f"f{i}", True, t, dt.datetime.fromtimestamp(ld, dt.timezone.utc).replace(tzinfo=None))
            for i, (t, ld) in enumerate(zip(times, landed))]
    parsed = spark.createDataFrame(rows, "source_file string, parsed boolean, snapshot_time long, landed_at timestamp")
    gaps = sorted(tuple(r) for r in quality.snapshot_gaps(parsed).collect())
    want = []
    for t1, t2 in zip(times, times[1:]):
        if t2 - t1 > 300:
            want.append((t1 + 300, t2 - 300, (t2 - t1) // 300 - 1))
    assert gaps == want
    late = sorted(r.source_file for r in quality.late_files(parsed).collect())
    want_late = sorted(
        f"f{i}" for i in range(len(times))
        if any(times[j] > times[i] and landed[j] < landed[i] for j in range(len(times)))
    )
    assert late == want_late == ["f1"]


def test_poll_coverage_counts_slots_per_day(spark):
    day = 86400
    base = 1741046400  # midnight of 2025-03-04, UTC
    # two files in one slot, two days with nothing, an unparsable file, a file without a
    # time, a time far ahead, and one in milliseconds, which no calendar day has
    rows = [
        ("a", True, base + 10), ("b", True, base + 200), ("c", True, base + 600),
        ("d", True, base + day - 1), ("e", True, base + 3 * day + 300),
        ("f", False, base + 900), ("g", True, None),
        ("h", True, base + 1_000_003 * day), ("i", True, base * 1000),
    ]
    parsed = spark.createDataFrame(rows, "source_file string, parsed boolean, snapshot_time long")
    got = sorted(tuple(r) for r in quality.poll_coverage(parsed).collect())
    first = dt.date(2025, 3, 4)
    assert got == [
        (first, 1, 3, 4, 3 / 288),
        (first + dt.timedelta(days=1), 2, 0, 0, 0.0),
        (first + dt.timedelta(days=3), 1, 1, 1, 1 / 288),
        (first + dt.timedelta(days=4), 999_999, 0, 0, 0.0),
        (first + dt.timedelta(days=1_000_003), 1, 1, 1, 1 / 288),
    ]


def test_poll_coverage_of_no_files_has_no_days(spark):
    parsed = spark.createDataFrame([], "source_file string, parsed boolean, snapshot_time long")
    assert quality.poll_coverage(parsed).collect() == []


def test_hotspot_assignments_are_nearest_centres(spark):
    from flightlake.operators.models import hotspots

    rng = random.Random(2)
    rows = []
    for i in range(300):
        cx, cy = [(50.0, 15.0), (53.0, 22.0), (51.0, 19.0)][i % 3]
        rows.append((f"a{i % 17}", i, Decimal(str(round(cx + rng.gauss(0, 0.2), 4))),
                     Decimal(str(round(cy + rng.gauss(0, 0.2), 4))), False))
    rows.append(("g", 999, Decimal("50.0"), Decimal("15.0"), True))  # on the ground: left out
    df = spark.createDataFrame(rows, "icao24 string, time_position long, latitude decimal(18,6), longitude decimal(18,6), on_ground boolean")
    clusters, assigned = hotspots(df, k=3)
    centres = {c.cluster_id: (c.center_lat, c.center_lon) for c in clusters.collect()}
    got = assigned.collect()
    assert len(got) == 300
    for r in got:
        d = {k: (r.lat - la) ** 2 + (r.lon - lo) ** 2 for k, (la, lo) in centres.items()}
        assert d[r.cluster] <= min(d.values()) + 1e-9
    assert sum(c.n_positions for c in clusters.collect()) == 300


def test_resolve_choice_branch_order(spark):
    df = spark.createDataFrame(
        [(("abc", None, None),), ((None, 17.9, None),), ((None, None, 5),), (("12", 3.0, 4),), ((None, None, None),)],
        "v struct<string: string, double: double, int: int>",
    )
    got = df.select(
        casts.resolve_choice("v").alias("s"), casts.resolve_choice("v", order=("int", "string"), to="long").alias("l")
    ).collect()
    assert [r.s for r in got] == ["abc", "17.9", "5", "12", None]
    assert [r.l for r in got] == [None, None, 5, 4, None]


def test_batch_window_views(spark):
    from flightlake.operators import messages

    rows = spark.createDataFrame(
        [(1, 0, "a", 100, 1741000001, "X"), (2, 0, "a", 101, 1741000290, "X"), (3, 0, "b", 50, 1741000299, "Y"),
         (4, 0, "a", 99, 1741000301, "X"), (5, 0, "c", 5, None, "X")],
        "sequence_number long, pos int, icao24 string, time_position long, last_contact long, origin_country string",
    ).selectExpr("*", "CAST(NULL AS DECIMAL(18,6)) AS latitude", "CAST(NULL AS DECIMAL(18,6)) AS longitude",
                 "CAST(NULL AS DECIMAL(18,6)) AS baro_altitude", "CAST(NULL AS BOOLEAN) AS on_ground")
    five = {(r.window_start, r.icao24): r.time_position for r in messages.five_minute_states(rows).collect()}
    assert five == {(1740999900, "a"): 100, (1741000200, "a"): 99, (1741000200, "b"): 50}
    counts = {(r.window_start, r.origin_country): (r.n_positions, r.n_aircraft) for r in messages.window_country_counts(rows).collect()}
    assert counts == {(1740999900, "X"): (1, 1), (1741000200, "X"): (2, 1), (1741000200, "Y"): (1, 1)}


# ------------------------------------------------------ approximate aggregates


def test_distinct_aircraft_sketch_within_bounds(spark):
    from flightlake.operators import messages

    hour = 1741046400
    big = spark.range(20000).select(
        (F.lit(hour) + F.col("id") % 3600).alias("time_position"),
        F.lit("Poland").alias("origin_country"),
        F.format_string("a%05d", F.col("id") % 7000).alias("icao24"),
    )
    small = spark.createDataFrame(
        [(hour + 5, None, "b1"), (hour + 6, None, "b2"), (hour + 7, None, "b1"), (None, None, "b3")],
        "time_position long, origin_country string, icao24 string",
    )
    got = {(r.hour_start, r.origin_country): r.approx_aircraft for r in messages.approx_aircraft_per_hour(big.unionByName(small)).collect()}
    assert set(got) == {(hour, "Poland"), (hour, None)}
    assert abs(got[(hour, "Poland")] - 7000) <= 0.05 * 7000
    assert got[(hour, None)] == 2


# ----------------------------------------------------- documents and rejects


def test_only_whole_json_objects_are_documents(spark):
    good = snap(1741000000, [vec()])
    docs = docs_df(spark, [
        ("good", good), ("text after", good + " junk"), ("two", good + "," + good), ("bracket", good + "]"),
        ("cut", good[:-5]), ("empty", ""), ("null", None), ("other shape", '{"time": 1, "states": "none"}'),
    ])
    found = {r.source_file: (r.parsed, r.n_vectors) for r in quality.source_files(states.parse_snapshots(docs)).collect()}
    assert found.pop("good") == (True, 1)
    assert found.pop("other shape") == (True, 0)
    assert len(found) == 6 and set(found.values()) == {(False, 0)}
    table, rejects = load.load_states(docs)
    assert [r.source_file for r in table.collect()] == ["good"]
    assert {(r.source_file, r.pos, r.reason) for r in rejects.collect()} == {(name, None, "corrupt_json") for name in found}


def test_text_after_a_flat_record_makes_it_corrupt(spark):
    record = '{"icao24": "abc123", "time_position": 1741000000}'
    docs = docs_df(spark, [("one", record), ("many", f"[{record}, {record}]"), ("text after", record + " junk")])
    found = {(r.source_file, r.pos, r.parsed) for r in records.explode_records(docs).collect()}
    assert found == {("one", 0, True), ("many", 0, True), ("many", 1, True), ("text after", None, False)}


def test_rejects_come_from_one_parse(spark):
    docs = docs_df(spark, [("bad", snap(1741000000, [vec(icao="")])), ("cut", "{")])
    for rows in (quality.reject_rows(docs), load.load_states(docs)[1]):
        assert sorted(r.reason for r in rows.collect()) == ["corrupt_json", "empty_key"]
        assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
