"""Plan shape of the flagship load, and the raw snapshot-file readers. The
documents written here are made up for the tests."""

from __future__ import annotations

import json
import os

from flightlake.plans import load
from flightlake.sources.snapshots import read_snapshot_files, snapshot_documents
from flightlake.streaming import jobs


def test_load_has_one_key_exchange_and_no_python(spark, tables_dir):
    table, _ = load.load_states(snapshot_documents(spark, tables_dir))
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(icao24") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("from_json") == 1


def _write_docs(root):
    docs = {
        "a/one.json": json.dumps({"time": 1741000000, "states": [["aa1", "X", "Poland", 1741000000, 1741000001, 20.0, 51.0]]}),
        "a/b/two.json": json.dumps({"time": 1741000300, "states": [["aa2", "Y", "Poland", 1741000300, None, 21.0, 52.0]]}, indent=2),
        "three.json": '{"time": 1741000600, "states": [["aa3"',
    }
    for name, text in docs.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write(text)
    return docs


def test_raw_files_batch_and_stream_agree(spark, tmp_path):
    root = str(tmp_path / "landing")
    _write_docs(root)
    batch = read_snapshot_files(spark, root)
    assert batch.count() == 3
    table, rejects = load.load_states(batch)
    assert sorted(r.icao24 for r in table.collect()) == ["aa1", "aa2"]
    assert [r.reason for r in rejects.collect()] == ["corrupt_json"]
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stream = jobs.read_snapshot_file_stream(spark, root)
    jobs.run(jobs.stream_load_states(stream, out, ckpt))
    jobs.run(jobs.stream_load_states(jobs.read_snapshot_file_stream(spark, root), out, ckpt))
    streamed = jobs.current_states(spark, out)
    assert sorted(map(tuple, streamed.drop("source_file").collect())) == sorted(
        map(tuple, table.drop("source_file").collect())
    )


def test_small_raw_files_come_in_one_batch(spark, tmp_path):
    root, seen = str(tmp_path / "landing"), []
    os.makedirs(root)
    for n in range(30):
        with open(f"{root}/{n}.json", "w") as fh:
            fh.write('{"time": 1741000000, "states": []}')
    jobs.run(jobs.start(jobs.read_snapshot_file_stream(spark, root), lambda batch, _: seen.append(batch.count()), str(tmp_path / "ckpt")))
    assert seen == [30]
