"""Streaming views equal their batch twins across micro-batches and restarts.

Each test splits one of the odd-row tables (NULLs, repeated rows and keys)
into several shuffled files, streams them one file per trigger, stops
half-way, adds the rest and resumes from the same checkpoint.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from cadence.operators import maintenance as mt
from cadence.operators import monitoring, resources
from cadence.operators import runs as ops
from cadence.plans import streaming
from cadence.plans.common import DEFAULT_AS_OF, table
from cadence import schemas
from cadence.sources.versions import current_version
from cadence.streaming import sinks, views
from tests.compare import assert_same_rows, duck, rows, same


def _split(src_root: str, name: str, parts: int, shuffle: bool, seed: int = 1,
           sort_by: list[str] | None = None) -> tuple[str, list[str]]:
    """Write ``name`` as ``parts`` files in a fresh folder; return the folder and the file pieces."""
    data = pq.read_table(f"{src_root}/{name}.parquet")
    if sort_by:
        data = data.sort_by([(c, "ascending") for c in sort_by])
    order = list(range(data.num_rows))
    if shuffle:
        random.Random(seed).shuffle(order)
    data = data.take(order)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    step = -(-data.num_rows // parts)
    pieces = [data.slice(i * step, step) for i in range(parts)]
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = []
    stamp = time.time() - 3600
    for i, piece in enumerate(pieces):
        path = f"{staging}/{name}-{i:03d}.parquet"
        pq.write_table(piece, path)
        # Files are picked up in modification-time order: give each piece its own second.
        os.utime(path, (stamp + i, stamp + i))
        paths.append(path)
    return folder, paths


def _land(folder: str, paths: list[str]) -> None:
    for p in paths:
        os.link(p, f"{folder}/{os.path.basename(p)}")


def _stream_in_two_runs(job, spark, src_root, name, parts=4, shuffle=True, **kw):
    folder, paths = _split(src_root, name, parts, shuffle)
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(folder, paths[: parts // 2])
    job(spark, folder, state=state, files_per_trigger=1, **kw)
    _land(folder, paths[parts // 2:])
    return job(spark, folder, state=state, files_per_trigger=1, **kw)


def test_hourly_status_across_batches_and_restart(spark, odd):
    got = _stream_in_two_runs(streaming.stream_hourly_status, spark, odd, "runs")
    runs = table(spark, odd, "runs")
    want = monitoring.hourly_status_counts(runs, dt.datetime(1970, 1, 1), dt.datetime(9999, 1, 1))
    assert same(rows(got.collect()), rows(want.collect()))


def test_current_status_whatever_the_arrival_order(spark, odd):
    got = _stream_in_two_runs(streaming.stream_current_status, spark, odd, "status_events")
    want = ops.latest_events(table(spark, odd, "status_events")).select("run_id", "status", "changed_at", "seq")
    assert same(rows(got.collect()), rows(want.collect()))


def test_ready_runs_emitted_once(spark, odd):
    folder, paths = _split(odd, "runs", 4, True)
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(folder, paths[:2])
    streaming.stream_ready_runs(spark, folder, state=state, files_per_trigger=1)
    _land(folder, paths[2:])
    # The same rows land again under new names: an overlapping extract.
    again = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for p in paths:
        copy = f"{again}/{os.path.basename(p).replace('runs-', 'runs-again-')}"
        os.link(p, copy)
        os.link(copy, f"{folder}/{os.path.basename(copy)}")
    got = streaming.stream_ready_runs(spark, folder, state=state, files_per_trigger=1)
    want = ops.distinct_runs(table(spark, odd, "runs").filter("status = 'R'")).select(
        "run_id", "schedule_id", "task_name", "scheduled_at")
    got_rows = rows(got.collect())
    assert len({r[0] for r in got_rows}) == len(got_rows)
    assert same(got_rows, rows(want.collect()))


def test_due_runs_dispatched_once(spark, odd):
    folder, paths = _split(odd, "runs", 4, True)
    shutil.copyfile(f"{odd}/status_events.parquet", f"{folder}/status_events.parquet")
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(folder, paths[:2])
    streaming.stream_dispatch_due_runs(spark, folder, include_overdue=True, state=state, files_per_trigger=1)
    _land(folder, paths[2:])
    for p in paths:  # every row is delivered a second time
        shutil.copyfile(p, f"{folder}/{os.path.basename(p).replace('runs-', 'runs-again-')}")
    got = streaming.stream_dispatch_due_runs(spark, folder, include_overdue=True, state=state, files_per_trigger=1)
    runs = table(spark, odd, "runs")
    want = rows(ops.dispatch_due_runs(runs, table(spark, odd, "status_events"), DEFAULT_AS_OF, include_overdue=True).collect())
    assert want and same(rows(got.collect()), want)
    marked = [spark.read.parquet(f"{state}/runs/{d}") for d in sorted(
        os.listdir(f"{state}/runs"), key=lambda d: os.stat(f"{state}/runs/{d}").st_mtime)][-1]
    assert marked.join(got.select("run_id"), "run_id").filter("status = 'I'").count() == len(want)


def test_host_metrics_late_samples_never_win(spark, odd):
    got = _stream_in_two_runs(streaming.stream_host_metrics, spark, odd, "host_samples")
    want = resources.host_metrics_report(table(spark, odd, "host_samples"))
    assert same(rows(got.collect()), rows(want.collect()))


def test_status_board_equals_board_over_merged_runs(spark, odd):
    folder, paths = _split(odd, "status_events", 4, True)
    # The run table stays a plain table next to the streamed changes.
    shutil.copyfile(f"{odd}/runs.parquet", f"{folder}/runs.parquet")
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(folder, paths[:2])
    streaming.stream_status_board(spark, folder, state=state, files_per_trigger=1)
    _land(folder, paths[2:])
    got = streaming.stream_status_board(spark, folder, state=state, files_per_trigger=1)
    merged = ops.apply_status_events(table(spark, odd, "runs"), table(spark, odd, "status_events"))
    want = monitoring.hourly_status_board(merged, DEFAULT_AS_OF)
    assert same(rows(got.collect()), rows(want.collect()), ordered=True)
    updated = views.read_updated_runs(spark, table(spark, odd, "runs"), f"{state}/state")
    assert same(rows(updated.collect()), rows(merged.collect()))


def test_alerts_given_once_across_batches_and_restart(spark, odd):
    folder, paths = _split(odd, "status_events", 4, True)
    shutil.copyfile(f"{odd}/runs.parquet", f"{folder}/runs.parquet")
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(folder, paths[:2])
    streaming.stream_stage_alerts(spark, folder, state=state, files_per_trigger=1)
    _land(folder, paths[2:])
    for p in paths:  # every change is delivered a second time
        shutil.copyfile(p, f"{folder}/{os.path.basename(p).replace('events-', 'events-again-')}")
    got = streaming.stream_stage_alerts(spark, folder, state=state, files_per_trigger=1)
    assert_same_rows(got, duck(odd), streaming.STREAM_STAGE_ALERTS_SQL)


def test_keyed_sink_folds_old_batches(spark, tmp_path):
    sink = str(tmp_path / "sink")
    schema = "k int, v int"
    for batch in range(8):
        for _ in range(2 if batch % 3 else 1):  # some batches are replayed
            sinks.write_keyed(spark.createDataFrame([(batch % 3, batch), (9, batch)], schema), sink, batch, ["k"], every=3)
        left = sinks.batches(spark, sink, schema)
        newest = {k: max(b for b in range(batch + 1) if k in (b % 3, 9)) for k in {b % 3 for b in range(batch + 1)} | {9}}
        assert {tuple(r) for r in sinks.latest_by_key(left, ["k"]).collect()} == set(newest.items())
        assert left.count() <= 4 + 2 * 3
    folded = current_version(spark, f"{sink}/_compacted")
    assert folded.number == 2 and folded.labels == ("6",)


def test_board_moves_counts_and_new_window_starts_from_known_changes(spark, tmp_path):
    runs = spark.createDataFrame(
        [(i, 1, "t", dt.datetime(2025, 5, 1, i), "R", None, None) for i in range(6)] * 2, schemas.RUNS)
    source, state, checkpoint = (str(tmp_path / d) for d in ("in", "state", "checkpoint"))
    at = dt.datetime(2025, 5, 1, 2)

    def arrive(*events):
        spark.createDataFrame(events, schemas.STATUS_EVENTS).coalesce(1).write.mode("append").parquet(source)

    def board(as_of, radius):
        changes = views.read_stream(spark, source, schemas.STATUS_EVENTS)
        views.start_status_board(runs, changes, state, checkpoint, as_of, radius).awaitTermination()
        return [(r.hour[-2:], r.status, r.cnt, r.total_cnt) for r in views.read_status_board(spark, state, as_of, radius).collect()]

    hour = dt.timedelta(hours=1)
    arrive((1, 1, "I", at), (5, 1, "I", at), (77, 1, "I", at))
    assert board(at, hour) == [("01", "I", 1, 1), ("02", "R", 1, 1), ("03", "R", 1, 1)]
    arrive((1, 2, "F", at + hour), (2, 1, "X", at), (1, 1, "I", at))
    assert board(at, hour) == [("01", "E", 1, 1), ("02", "I", 1, 1), ("03", "R", 1, 1)]
    assert board(at + 3 * hour, hour) == [("04", "R", 1, 1), ("05", "I", 1, 1)]  # no new change: a first look
    arrive((3, 1, "I", at), (5, 2, "S", at + hour))
    assert board(at + 3 * hour, hour) == [("04", "R", 1, 1), ("05", "S", 1, 1)]
    arrive((1, 0, "K", at - hour), (3, 2, "R", at + hour))  # the first one is late and changes nothing
    assert board(at, hour) == [("01", "E", 1, 1), ("02", "I", 1, 1), ("03", "R", 1, 1)]


@pytest.mark.parametrize("parts", [3])
def test_register_stream_equals_batch_registration(spark, odd, parts):
    folder, paths = _split(odd, "api_requests", parts, shuffle=False, sort_by=["received_at", "request_id"])
    for t in ("schedules", "runs"):
        shutil.copyfile(f"{odd}/{t}.parquet", f"{folder}/{t}.parquet")
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(folder, paths[:1])
    streaming.stream_register_schedules(spark, folder, state=state, files_per_trigger=1)
    _land(folder, paths[1:])
    got = streaming.stream_register_schedules(spark, folder, state=state, files_per_trigger=1).collect()
    schedules, runs = table(spark, odd, "schedules"), table(spark, odd, "runs")
    valid = mt.schedule_requests(table(spark, odd, "api_requests")).filter("valid")
    nxt = mt.upsert_schedules(schedules, valid, DEFAULT_AS_OF)
    want = mt.regenerate_runs(nxt, runs, valid.select("task_name"), DEFAULT_AS_OF).collect()
    start_max = max(r.run_id for r in runs.collect())

    def shape(rs):
        return sorted((r.task_name, r.scheduled_at, r.status, r.created_at, r.updated_at) for r in rs)

    assert shape(got) == shape(want)
    ids = [r.run_id for r in got]
    assert len(set(ids)) == len(ids)
    old = {r.run_id for r in runs.collect()}
    assert all(i > start_max for i in ids if i not in old)


@pytest.mark.parametrize("job, name", [
    (streaming.stream_hourly_status, "runs"), (streaming.stream_ready_runs, "runs"),
    (streaming.stream_current_status, "status_events"), (streaming.stream_host_metrics, "host_samples"),
    (streaming.stream_status_board, "status_events"), (streaming.stream_stage_alerts, "status_events"),
    (streaming.stream_register_schedules, "api_requests"),
])
def test_table_stored_as_a_folder_equals_one_file(spark, odd, job, name):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for other in ("runs", "schedules"):
        if other != name:
            shutil.copyfile(f"{odd}/{other}.parquet", f"{folder}/{other}.parquet")
    table(spark, odd, name).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    got, want = rows(job(spark, folder).collect()), rows(job(spark, odd).collect())
    assert got and same(got, want)
