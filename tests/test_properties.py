"""Properties of the loader over generated snapshot documents (made up
here, with dirty values in every slot): every vector is either kept,
rejected or outside the box; loading twice, or in another file order, gives
the same table; the table has one row per key."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flightlake.operators import states
from flightlake.plans import load

ids = st.sampled_from(["a1", "A1", "b2", "", None, " c3", "0c3"])
times = st.one_of(st.integers(1741000000, 1741000010), st.sampled_from(["1741000001", "1741000002.7", "abc", None]))
coords = st.one_of(st.floats(48.5, 55.5, allow_nan=False), st.sampled_from(["N/A", None, 51, "52.5"]))
lons = st.one_of(st.floats(13.5, 25.0, allow_nan=False), st.sampled_from(["N/A", None, 20]))
extras = st.lists(st.one_of(st.none(), st.booleans(), st.integers(-5, 5), st.text(max_size=3)), max_size=14)


@st.composite
def vectors(draw):
    v = [draw(ids), "CS  ", "Poland", draw(times), draw(times), draw(lons), draw(coords)]
    return v + draw(extras)


docs = st.lists(
    st.tuples(st.integers(1741000000, 1741000900), st.lists(vectors(), max_size=6), st.booleans()),
    min_size=1,
    max_size=4,
)


def to_df(spark, generated):
    rows = []
    for i, (t, vs, truncate) in enumerate(generated):
        text = json.dumps({"time": t, "states": vs})
        rows.append((f"states/f{i}.json", dt.datetime(2025, 3, 3, 0, i), text[: len(text) // 2] if truncate else text))
    return spark.createDataFrame(rows, "source_file string, landed_at timestamp, doc string")


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(generated=docs)
def test_loader_properties(spark, generated):
    df = to_df(spark, generated)
    typed, parsed = load.typed_vectors(df)
    n_vectors = sum(len(vs) for _, vs, trunc in generated if not trunc)
    assert typed.count() == n_vectors
    good, bad = states.split_valid(typed)
    inside = states.within_bbox(good)
    assert good.count() + bad.count() == n_vectors
    table, rejects = load.load_states(df)
    n_corrupt = sum(1 for *_, trunc in generated if trunc)
    assert rejects.count() == bad.count() + n_corrupt
    keys = table.groupBy("icao24", "time_position").count()
    assert keys.filter(F.col("count") > 1).count() == 0
    assert table.count() == inside.select("icao24", "time_position").distinct().count()
    again, _ = load.load_states(df.unionByName(df))
    backwards, _ = load.load_states(df.orderBy(F.col("source_file").desc()).coalesce(1))
    want = sorted(map(tuple, table.collect()))
    assert sorted(map(tuple, again.collect())) == want == sorted(map(tuple, backwards.collect()))
