"""Sinks: CSV and JSON exports read back exactly; reruns replace instead of doubling."""

from __future__ import annotations

import datetime as dt
import csv
import json
import os

import pytest

from cadence import schemas
from cadence.operators import runs as ops
from cadence.operators import search
from cadence.plans import runs as jobs
from cadence.sources.sinks import export_csv, write_json_lines

T = dt.datetime


def sample_runs(spark):
    return spark.createDataFrame([
        (1, 10, "a, \"quoted\"", T(2024, 1, 1, 9, 0, 0, 123456), "R", None, None),
        (2, None, "작업", T(2024, 1, 2, 9), "S", T(2023, 12, 1), T(2024, 1, 2, 9, 5)),
    ], schemas.RUNS)


def test_csv_round_trip(spark, tmp_path):
    path = str(tmp_path / "20240101000000")
    export_csv(sample_runs(spark), path)
    lines = []
    for name in sorted(os.listdir(path)):
        if name.endswith(".csv"):
            with open(os.path.join(path, name), encoding="utf-8") as fh:
                lines += fh.read().splitlines()
    header = [x for x in lines if x.startswith("run_id")]
    assert header[0] == "run_id,schedule_id,task_name,scheduled_at,status,created_at,updated_at"
    body = sorted(x for x in lines if not x.startswith("run_id"))
    assert body == [
        '1,10,"a, ""quoted""",2024-01-01 09:00:00,R,,',
        "2,,작업,2024-01-02 09:00:00,S,2023-12-01 00:00:00,2024-01-02 09:05:00",
    ]
    with pytest.raises(Exception):
        export_csv(sample_runs(spark), path)


def test_json_objects_keep_nulls_and_key_order(spark, tmp_path):
    rendered = search.run_json(sample_runs(spark).select("run_id", "schedule_id", "task_name", "scheduled_at", "status"))
    path = str(tmp_path / "json")
    write_json_lines(rendered.select("json"), path)
    objs = []
    for name in os.listdir(path):
        if name.startswith("part-"):
            with open(os.path.join(path, name), encoding="utf-8") as fh:
                objs += [json.loads(line) for line in fh if line.strip()]
    objs.sort(key=lambda o: o["run_id"])
    assert list(objs[1]) == ["run_id", "schedule_id", "task_name", "scheduled_at", "status"]
    assert objs[1] == {"run_id": 2, "schedule_id": None, "task_name": "작업",
                       "scheduled_at": "2024-01-02 09:00:00", "status": "S"}


def test_day_partitioned_rewrite_replaces(spark, sf0001, tmp_path):
    target = str(tmp_path / "by_day")
    first = jobs.write_runs_by_day(spark, sf0001, target=target).count()
    second = jobs.write_runs_by_day(spark, sf0001, target=target)
    assert second.count() == first
    assert second.select("run_id").distinct().count() == first
    assert any(name.startswith("run_day=") for name in os.listdir(f"{target}/runs"))


def test_dispatch_twice_hands_out_nothing_twice(spark, sf0001, tmp_path):
    state = str(tmp_path / "dispatch")
    kw = dict(as_of="2025-05-03 00:00:00", horizon_seconds=86400 * 3, state_dir=state)
    first = jobs.dispatch_due_runs(spark, sf0001, **kw).count()
    assert first > 0
    assert jobs.dispatch_due_runs(spark, sf0001, **kw).count() == 0
    newest = max(os.scandir(f"{state}/runs"), key=lambda d: d.stat().st_mtime_ns).path
    marked = spark.read.parquet(newest).filter("status = 'I' AND updated_at = TIMESTAMP '2025-05-03 00:00:00'")
    assert marked.count() >= first


def test_csv_readers_get_blanks_quotes_and_commas_back(spark, tmp_path):
    values = ["  a  ", 'say "x"', "a,b", '"', "\\"]
    export_csv(spark.createDataFrame([(v, i) for i, v in enumerate(values)], "name string, n int").coalesce(1), str(tmp_path / "out"))
    (part,) = [e.path for e in os.scandir(tmp_path / "out") if e.name.endswith(".csv")]
    with open(part, encoding="utf-8", newline="") as file:
        assert [r["name"] for r in csv.DictReader(file)] == values


def test_export_runs_csv_marks_exported_runs_done(spark, sf0001, tmp_path):
    target = str(tmp_path / "exports")
    chosen = jobs.export_runs_csv(spark, sf0001, target=target)
    n = chosen.count()
    runs_dir = [d for d in os.listdir(f"{target}/runs")][0]
    marked = spark.read.parquet(f"{target}/runs/{runs_dir}")
    done = marked.join(chosen.select("run_id"), "run_id", "left_semi")
    assert done.filter("status = 'S' AND updated_at = TIMESTAMP '2025-05-03 00:00:00'").count() == n
    assert os.path.isdir(f"{target}/20250503000000")
    with pytest.raises(Exception):
        jobs.export_runs_csv(spark, sf0001, target=target)


def test_set_status_keeps_other_runs(spark):
    runs = sample_runs(spark)
    out = {r.run_id: r.status for r in ops.set_status(runs, runs.filter("run_id = 1"), "I", "2024-02-01 00:00:00").collect()}
    assert out == {1: "I", 2: "S"}


def test_search_results_come_in_key_order(spark, sf0001):
    for limit in ("all", "7", 0, -1):
        got = [r.run_id for r in jobs.search_runs(spark, sf0001, start_day=None, end_day=None, limit=limit).collect()]
        assert got == sorted(got)
        assert len(got) == (7 if limit == "7" else 0 if limit in (0, -1) else len(set(got)))
    with pytest.raises(ValueError):
        jobs.search_runs(spark, sf0001, limit="some")
    with pytest.raises(ValueError):
        jobs.search_runs(spark, sf0001, start_day="2025-5-1")
