"""Silences, peaks, filled values, streaks, forecasts and replays on hand-worked rows."""

from __future__ import annotations

import datetime as dt

import pytest

from cadence import schemas
from cadence.operators import series

DAY = dt.datetime(2025, 5, 1)


def at(hours: float) -> dt.datetime:
    return DAY + dt.timedelta(hours=hours)


def executions(spark, rows):
    return spark.createDataFrame([(i, task, state, None, None, start, end, pid, None, None) for i, task, state, start, end, pid in rows], schemas.EXECUTIONS)


def test_values_carried_over_days_and_columns(spark):
    rows = [("a", at(1), None, 5.0), ("a", at(2), 1.0, None), ("a", at(50), None, None), ("a", at(51), 2.0, 6.0), ("a", at(80), None, 7.0), ("b", at(60), None, None)]
    frame = spark.createDataFrame(rows, "host string, t timestamp, cpu double, mem double")
    got = series.carry_forward(frame, "host", "t", ["cpu", "mem"])
    want = [("a", at(1), None, 5.0, 0), ("a", at(2), 1.0, 5.0, 1), ("a", at(50), 1.0, 5.0, 2), ("a", at(51), 2.0, 6.0, 0), ("a", at(80), 2.0, 7.0, 1),
            ("b", at(60), None, None, 0)]
    assert [tuple(r) for r in got.orderBy("host", "t").collect()] == want
    again = series.carry_forward(got.drop("filled"), "host", "t", ["cpu", "mem"]).orderBy("host", "t").collect()
    assert [tuple(r)[:4] for r in again] == [w[:4] for w in want] and not any(r.filled for r in again)


def test_outages_and_the_executions_they_hit(spark):
    reports = spark.createDataFrame([(h, t, None, None, None) for h, t in [
        ("a", at(1)), ("a", at(1)), ("a", at(1.5)), ("a", at(2.25)), ("a", at(23.9)), ("a", at(60)), ("a", at(99)), ("b", at(71.8))]], schemas.AGENT_REPORTS)
    runs = executions(spark, [
        (1, "t", "done", at(1), at(1.5), 1), (2, "t", "done", at(1), at(1.6), 1), (3, "t", "done", at(2.25), at(3), 1), (4, "t", "running", at(3), None, 1),
        (5, "t", "failed", at(3), None, 1), (6, "t", "done", at(30), at(59), 1), (7, "t", "done", at(30), at(29), 1), (8, "t", "done", at(1), at(70), 1)])
    placements = spark.createDataFrame([(i, "a") for i in range(1, 8)] + [(8, "b")], schemas.PLACEMENTS)
    got = series.host_outages(reports, placements, runs, at(72)).orderBy("host", "last_seen_at").collect()
    assert [(r.host, r.last_seen_at, r.back_at, round(r.silent_minutes), r.executions_hit) for r in got] == [
        ("a", at(1.5), at(2.25), 45, 1), ("a", at(2.25), at(23.9), 1299, 2), ("a", at(23.9), at(60), 2166, 2), ("a", at(60), None, 720, 1)]


def test_peaks_keep_reused_pids_apart(spark):
    runs = executions(spark, [(1, "t", "done", at(1), at(30), 7), (2, "t", "done", at(31), at(32), 7), (3, "t", "done", at(1), at(30), 7), (4, "u", "failed", at(1), None, 7)])
    placements = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "a")], schemas.PLACEMENTS)
    reports = spark.createDataFrame([
        ("a", at(1), 7, None, 10), ("a", at(1), 7, None, 10), ("a", at(20), 7, 50.0, 30), ("a", at(30), 7, 40.0, 30), ("a", at(30.5), 7, 99.0, 99),
        ("a", at(31.5), 7, 1.0, None), ("a", at(2), 8, 98.0, 98), ("a", at(3), None, None, None)], schemas.AGENT_REPORTS)
    got = series.execution_peaks(runs, placements, reports, at(72)).orderBy("run_id").collect()
    assert [tuple(r) for r in got] == [(1, "t", "a", 3, 50.0, 30, at(20)), (2, "t", "a", 1, 1.0, None, None), (3, "t", "b", 0, None, None, None),
                                       (4, "u", "a", 0, None, None, None)]


def test_streaks_end_with_the_next_success(spark):
    states = "failed killed done done failed running killed done failed".split()
    rows = [(i, "t", s, at(10 * i), None, 1) for i, s in enumerate(states)] + [(20, "u", "failed", at(5), None, 1), (19, None, "killed", at(5), None, 1)]
    got = series.failure_streaks(executions(spark, rows)).orderBy("first_run_id").collect()
    assert [tuple(r) for r in got] == [
        (0, "t", 2, at(0), at(10), at(20)), (4, "t", 2, at(40), at(60), at(70)), (8, "t", 1, at(80), at(80), None),
        (19, None, 1, at(5), at(5), None), (20, "u", 1, at(5), at(5), None)]


def test_days_until_a_disk_is_full(spark):
    rows = [("a", at(24 * d), "/", 100, 50 + 2 * d, None) for d in range(5)] + [("a", at(24), "/tmp", 10, 5, None), ("a", at(48), "/tmp", 0, 0, None)]
    rows += [("b", at(24 * d), "/", 10, 5, None) for d in range(3)] + [("b", at(24 * 9), "/", 10, 9, None)]
    got = series.disk_full_forecast(spark.createDataFrame(rows, schemas.DISK_SAMPLES), at(24 * 5)).orderBy("host", "drive").collect()
    assert [(r.host, r.drive, r.samples, r.used_gb) for r in got] == [("a", "/", 5, 58), ("a", "/tmp", 1, 5), ("b", "/", 3, 5)]
    assert got[0].growth_gb_per_day == pytest.approx(2) and got[0].days_left == pytest.approx(21)
    assert (got[1].growth_gb_per_day, got[1].days_left, got[2].growth_gb_per_day, got[2].days_left) == (None, None, 0, None)


def test_counts_at_every_full_hour(spark):
    runs = spark.createDataFrame([(i, 1, "t", at(9), "S", created, None) for i, created in [(1, at(0.5)), (2, None), (3, at(2)), (3, at(2))]], schemas.RUNS)
    events = spark.createDataFrame([(1, 1, "I", at(1.2)), (1, 2, "S", at(1.2)), (1, 9, "R", at(3)), (2, 1, "I", at(2.5)), (9, 1, "I", at(1))], schemas.STATUS_EVENTS)
    got = series.status_timeline(runs, events, at(0.5), at(4.5)).orderBy("hour", "status").collect()
    assert [(r.hour, r.status, r.runs) for r in got] == [
        (at(1), "R", 1), (at(2), "R", 1), (at(2), "S", 1), (at(3), "I", 1), (at(3), "R", 2), (at(4), "I", 1), (at(4), "R", 2)]
