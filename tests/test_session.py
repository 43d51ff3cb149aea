"""Versioned tables: complete versions only, idempotent replays, nothing removed."""

from __future__ import annotations

import os

from reelspark.session import TableStore


def test_replay_and_half_written_attempts(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    # A lost job left an attempt without its commit marker (a corrupt file made up for the test).
    partial = tmp_path / "tables" / "t" / "v=000000000001" / "a=0-partial"
    partial.mkdir(parents=True)
    (partial / "part-0.parquet").write_bytes(b"not a finished file")

    first = store.write("t", spark.createDataFrame([(1,), (2,)], "x int"), version="000000000001")
    assert sorted(r.x for r in first.collect()) == [1, 2]
    assert partial.exists()

    replay = store.write("t", spark.createDataFrame([(9,)], "x int"), version="000000000001")
    assert sorted(r.x for r in replay.collect()) == [1, 2]

    store.write("t", spark.createDataFrame([(3,)], "x int"), version="000000000002")
    assert [r.x for r in store.read("t").collect()] == [3]
    assert store.versions("t") == ["v=000000000001", "v=000000000002"]
    assert sorted(r.x for r in store.read_all_versions("t").collect()) == [1, 2, 3]
    assert sorted(r.x for r in store.read_all_versions_before("t", "000000000002").collect()) == [1, 2]
    assert len(os.listdir(tmp_path / "tables" / "t" / "v=000000000001")) == 2


def test_tables_are_written_with_strong_compression(spark, tmp_path):
    TableStore(spark, str(tmp_path)).write("numbers", spark.range(10))
    files = [f.name for f in tmp_path.rglob("*.parquet")]
    assert files and all(name.endswith(".zstd.parquet") for name in files)
