"""Versioned tables, the archive built on them, and partial updates."""

from __future__ import annotations

import pytest

from cadence.operators import keyed
from cadence.plans import runs
from cadence.plans.common import table
from cadence.sources import versions
from cadence.sources.versions import VersionConflict, current_version, publish, read_version
from tests.compare import rows, same


def test_readers_see_whole_versions_and_writers_each_other(spark, tmp_path):
    path, schema = str(tmp_path / "t"), "k int"
    frame = lambda *ks: spark.createDataFrame([(k,) for k in ks], schema)
    keys = lambda version=None: sorted(r.k for r in read_version(spark, path, schema, version).collect())
    empty = current_version(spark, path)
    assert keys() == [] and empty.number == 0
    first = publish(frame(1), path, empty, label="a")
    second = publish(frame(2), path, first, append=True, label="b")
    assert keys() == [1, 2] and keys(first) == [1] and second.labels == ("a", "b")
    assert publish(frame(3), path, second, append=True, label="a") == second and keys() == [1, 2]
    with pytest.raises(VersionConflict):
        publish(frame(9), path, first)
    third = publish(frame(4), path, second)
    assert keys() == [4] and keys(second) == [1, 2] and current_version(spark, path) == third


def test_two_writers_that_finish_together(spark, tmp_path, monkeypatch):
    path, frame = str(tmp_path / "t"), spark.createDataFrame([(1,)], "k int")
    base = publish(frame, path, current_version(spark, path))
    write = versions.write_text

    def overtaken(*args):
        monkeypatch.setattr(versions, "write_text", write)
        publish(spark.createDataFrame([(2,)], "k int"), path, base)
        write(*args)

    monkeypatch.setattr(versions, "write_text", overtaken)
    with pytest.raises(VersionConflict):
        publish(frame, path, base)
    assert [r.k for r in read_version(spark, path, "k int").collect()] == [2]


def test_archive_moves_each_run_once_also_after_a_failure(spark, odd, tmp_path, monkeypatch):
    folder = str(tmp_path / "tables")
    publish_ = runs.publish

    def fails_at_last(df, path, base, **kw):
        if path.endswith("/runs") and base.number:
            raise OSError("lost connection")
        return publish_(df, path, base, **kw)

    monkeypatch.setattr(runs, "publish", fails_at_last)
    with pytest.raises(OSError):
        runs.archive_runs(spark, odd, tables=folder)
    monkeypatch.setattr(runs, "publish", publish_)
    archived = rows(runs.archive_runs(spark, odd, tables=folder).collect())
    assert archived and same(rows(runs.archive_runs(spark, odd, tables=folder).collect()), archived)
    kept = rows(read_version(spark, f"{folder}/runs", table(spark, odd, "runs").schema).collect())
    ids = [r[0] for r in archived + kept]
    assert len(ids) == len(set(ids)) and set(ids) == {r.run_id for r in table(spark, odd, "runs").collect()}
    assert set(kept) <= set(rows(table(spark, odd, "runs").collect()))


def test_patches_merge_per_column_in_order(spark):
    target = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("b", 3, "z"), (None, 4, "n")], "k string, v int, w string")
    patches = spark.createDataFrame(
        [("a", 9, None, ["v"], 1), ("a", None, "new", ["w"], 2), ("b", None, None, ["v"], 2), ("b", 7, "q", [], 3), ("c", 1, "c", ["v", "w"], 1)],
        "k string, v int, w string, named array<string>, n int")
    got = keyed.patch_by_key(target, patches, "k", ["v", "w"], ["n"]).collect()
    assert sorted(map(tuple, got), key=str) == sorted([("a", 9, "new"), ("a", 9, "new"), ("b", None, "z"), (None, 4, "n")], key=str)


def test_repeated_changes_have_one_result(spark):
    target = spark.createDataFrame([("a", 0, "x")], "k string, v int, w string")
    changes = [("a", 1, "p"), ("a", 3, None), ("a", 3, "b")]
    for order in (changes, changes[::-1]):
        got = keyed.update_by_key(target, spark.createDataFrame(order, "k string, v int, w string").repartition(3), "k", ["v", "w"]).collect()
        assert [tuple(r) for r in got] == [("a", 3, "b")]
