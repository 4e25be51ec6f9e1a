"""Files under chosen names, lookups in the stored table, merged feeds, close
encounters and strict parsing, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import random
import uuid
from decimal import Decimal

import pytest

from flightlake.operators import encounters, events, feeds, items, messages
from flightlake.plans import  load
from flightlake.sinks import files


def vector(icao24, time, lat=50.0, lon=20.0):
    return [icao24, "CALL1   ", "Poland", time, time, lon, lat, 900, False, 100.5, 10, 0, None, 910, "0077", False, 0]


RESPONSES = [
    # request_id, fetched_at, status_code, body
    (1, dt.datetime(2025, 3, 3, 10, 0, 0), 200, json.dumps({"time": 1000, "states": [vector("aa", 990)]})),
    (2, dt.datetime(2025, 3, 3, 10, 0, 0), 200, json.dumps({"time": 1000, "states": [vector("bb", 991), vector("", 5), vector("cc", 992)]}, indent=1)),
    (3, dt.datetime(2025, 3, 3, 10, 0, 0, 250), 200, json.dumps({"time": 1001, "states": None})),
    (4, dt.datetime(2025, 3, 3, 10, 5, 0), 200, '{"time": 1300, "states": [["dd", nul'),
    (5, dt.datetime(2025, 3, 3, 10, 10, 0), 503, "busy"),
    (6, dt.datetime(2025, 3, 3, 10, 15, 0), None, None),
    (7, dt.datetime(2025, 3, 3, 10, 20, 0), 200, None),
]


@pytest.fixture(scope="module")
def responses(spark):
    return spark.createDataFrame(RESPONSES, "request_id bigint, fetched_at timestamp, status_code int, body string")


def test_merged_feeds_follow_version_then_precedence(spark):
    schema = "icao24 string, time_position bigint, snapshot_time bigint, record bigint, pos int, callsign string"
    one = [("a", 1, 10, 0, 0, "one"), ("b", 1, 10, 0, 0, "one"), ("c", 1, None, 0, 0, "one")]
    two = [("a", 1, 11, 1, 0, None), ("b", 1, 10, 9, 0, "two"), ("d", 1, 5, 3, 0, "x"), ("d", 1, 5, 3, 1, "y"), ("d", 1, 5, 2, 9, "z")]
    three = [("a", 1, "three"), ("c", 1, "three"), ("e", 1, "three"), ("A", 1, "three")]
    parts = [
        ("one", spark.createDataFrame(one, schema), ()),
        ("two", spark.createDataFrame(two + two[:1], schema), ("record", "pos")),
        ("three", spark.createDataFrame(three, "icao24 string, time_position bigint, callsign string"), ()),
    ]
    merged = {r.icao24: (r.feed, r.n_feeds, r.snapshot_time, r.callsign) for r in feeds.merge_feeds(parts, ["callsign"]).collect()}
    assert merged == {
        "a": ("two", 3, 11, None), "b": ("one", 2, 10, "one"), "c": ("one", 2, None, "one"),
        "d": ("two", 1, 5, "y"), "e": ("three", 1, None, "three"), "A": ("three", 1, None, "three"),
    }


def test_encounters_equal_all_pairs(spark):
    draw = random.Random(4)
    centres = [(50.0, 20.0), (0.0, 179.99), (89.95, 10.0), (-33.3, -70.0)]
    rows = []
    for i in range(400):
        lat, lon = draw.choice(centres)
        lat, lon = min(90.0, lat + draw.uniform(-0.2, 0.2)), (lon + draw.uniform(-0.2, 0.2) + 180) % 360 - 180
        altitude = None if i % 9 == 0 else Decimal(i)
        rows.append((draw.choice(["a", "A", "b", "c", "d"]), 1000 + draw.randint(-40, 40), Decimal(f"{lat:.6f}"), Decimal(f"{lon:.6f}"), altitude, i % 10 == 0))
    rows += [("e", 1000, None, None, None, False), ("f", 1000, Decimal(50), Decimal(20), None, None)]
    table = spark.createDataFrame(rows, "icao24 string, time_position bigint, latitude decimal(18,6), longitude decimal(18,6), baro_altitude decimal(18,6), on_ground boolean")

    def metres(a, b):
        la1, lo1, la2, lo2 = (math.radians(float(x)) for x in (a[2], a[3], b[2], b[3]))
        h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
        return 2 * 6371000 * math.asin(min(1, math.sqrt(h)))

    air = [r for r in rows if r[5] is False and r[2] is not None]
    want = sorted(
        (a[0], a[1], b[0], b[1], round(metres(a, b), 3))
        for a in air for b in air
        if a[0] < b[0] and a[0].lower() != b[0].lower() and abs(a[1] - b[1]) <= 10 and metres(a, b) < 9260
    )
    found = encounters.close_encounters(table).collect()
    assert len(want) > 50
    assert sorted((*tuple(r)[:4], round(r.distance_m, 3)) for r in found) == want


def test_text_after_a_document_makes_it_invalid(spark):
    payloads = ['{"length": 2, "width": 3}', '{"length": 2, "width": 3} junk', "{}", None, "[1]"]
    requests = spark.createDataFrame(list(enumerate(payloads)), "request_id int, payload string")
    assert [r.area for r in events.with_area(requests).orderBy("request_id").collect()] == [6.0, None, None, None, None]

    lines = [
        '{"icao24": {"S": "a"}, "time_position": {"N": "7"}}',
        '{"icao24": {"S": "b"}, "time_position": {"N": "7"}} junk',
        '{"icao24": {"S": "c"}, "time_position": {"N": "7"}, "other": {"N": "12345678901234567890123456789012"}}',
        '{"icao24": {"S": "d"}, "time_position": {"N": "7"}, "other": {"N": "12x"}}',
    ]
    exported = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "export_file string, line_no int, item string")
    good, bad = items.from_items(exported)
    assert sorted(r.icao24 for r in good.collect()) == ["a", "c"]
    assert sorted((r.line_no, r.reason) for r in bad.collect()) == [(1, "corrupt_json"), (3, "malformed_number")]

    at = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    data = ['{"time": 3600, "states": []}', '{"time": 3600} junk', '{"time": 36']
    deliveries = spark.createDataFrame([(i, "s", "k", at, d) for i, d in enumerate(data)], "sequence_number bigint, shard_id string, partition_key string, arrival_time timestamp, data string")
    assert [(r.hour_start, r.n) for r in messages.message_lag(deliveries).collect()] == [(3600, 1)]


def test_deployed_loader_writes_numbers_as_floats(spark):
    found = {}
    for i, number in enumerate(["5259.00", "50.250", "7", '"7.0"', "12345678.5", "1.5e3", "0.0", "null"]):
        doc = '{"time": 1, "states": [["a%d", null, null, 5, 5, 20, 50, null, null, null, null, null, null, %s]]}' % (i, number)
        found[f"a{i}"] = (f"f{i}", doc)
    docs = spark.createDataFrame(list(found.values()), "source_file string, doc string")
    table, _ = load.load_states(docs, compat=True)
    assert [r.geo_altitude for r in table.orderBy("icao24").collect()] == ["5259.0", "50.25", "7", "7.0", "12345678.5", "1500.0", "0.0", None]
