"""Formatted reports and time helpers on small built rows."""

from __future__ import annotations

import datetime as dt

from cadence import schemas
from cadence.functions.timefmt import format_times, parse_times
from cadence.operators import executions as ex
from cadence.operators import resources, runs, worklists

T = dt.datetime
GIB = 1024 ** 3


def test_host_report_formats(spark):
    rows = [
        ("h1", T(2024, 1, 1, 0, 0), 12.345, None, 99.95, 64 * GIB, 48 * GIB, 16 * GIB, 1264189, 5 * 1024 ** 2),
        ("h1", T(2024, 1, 1, 0, 0), 12.345, None, 99.95, 64 * GIB, 48 * GIB, 16 * GIB, 1264189, 5 * 1024 ** 2),
        ("h1", T(2023, 1, 1), 1.0, 1.0, 1.0, 1, 1, 1, 1, 1),
    ]
    df = spark.createDataFrame(rows, schemas.HOST_SAMPLES)
    (kb,) = resources.host_metrics_report(df, "KB").collect()
    assert (kb.cpu, kb.memory, kb.disk) == ("12.3%", "N/A", "100.0%")
    assert (kb.mem_total, kb.mem_used, kb.mem_available) == ("64.00 GB", "48.00 GB", "16.00 GB")
    assert kb.net_recv == "1,234.56 KB" and kb.net_sent == "5,120.00 KB"
    (mb,) = resources.host_metrics_report(df).collect()
    assert mb.net_recv == "1.21 MB" and mb.net_sent == "5.00 MB"


def test_memory_breakdown_shares(spark):
    df = spark.createDataFrame([("h", T(2024, 1, 1), 1.0, 1.0, 1.0, 64 * GIB, 48 * GIB, 16 * GIB, 0, 0)],
                               schemas.HOST_SAMPLES)
    got = {r.part: (r.gb, r.share_pct) for r in resources.memory_breakdown(df).collect()}
    assert got == {"total": (64.0, 100.0), "used": (48.0, 75.0), "free": (16.0, 25.0)}


def test_disk_and_latest_cpu(spark):
    disks = spark.createDataFrame([
        ("h", T(2024, 1, 1), "/", 500, 350, 150), ("h", T(2024, 1, 1), "/data", 1000, 700, 300),
        ("h", T(2024, 1, 1), "/x", 2000, 500, 1500), ("h", T(2024, 1, 1), "/mnt", 0, 0, 0),
    ], schemas.DISK_SAMPLES)
    got = {r.drive: r.used_pct for r in resources.disk_utilization(disks).collect()}
    assert got == {"/": 70.0, "/data": 70.0, "/x": 25.0, "/mnt": None}
    cpu = [45, 52, 38, 45, 42, 48, 55]
    samples = spark.createDataFrame(
        [("h", T(2024, 1, 1) + dt.timedelta(minutes=10 * i), float(c), 1.0, 1.0, 1, 1, 1, 0, 0) for i, c in enumerate(cpu)],
        schemas.HOST_SAMPLES)
    latest = [r.cpu_pct for r in sorted(resources.latest_cpu_samples(samples).collect(), key=lambda r: r.rank)]
    assert latest == [55.0, 48.0, 42.0, 45.0, 38.0]


def test_execution_kpis(spark):
    start = T(2025, 5, 28, 9)
    rows = [
        (1, "t", "done", "u", "d1", start, start + dt.timedelta(minutes=120), 1, 1.0, 1.0),
        (2, "t", "done", "u", "d1", start, start + dt.timedelta(minutes=5), 2, 1.0, 1.0),
        (3, "t", "failed", "u", None, start, start + dt.timedelta(minutes=90), 3, 1.0, 1.0),
        (4, "t", "done", "u", "d2", start, start + dt.timedelta(minutes=10), 4, 1.0, 1.0),
        (5, "t", "failed", "u", "d2", start, start + dt.timedelta(minutes=5), 5, 1.0, 1.0),
        (6, "t", "running", "u", "d2", start, None, 6, 1.0, 1.0),
        (7, "t", "done", "u", "d2", start, start - dt.timedelta(minutes=1), 7, 1.0, 1.0),
    ]
    df = spark.createDataFrame(rows, schemas.EXECUTIONS)
    got = {r.days: (r.executions, r.avg_minutes) for r in ex.average_duration(df, "2025-05-29 00:00:00").collect()}
    assert got == {7: (5, 46.0), 30: (5, 46.0)}
    (tp,) = ex.average_throughput(df, "2025-05-29 00:00:00", days=7).collect()
    assert tp.finished == 5 and tp.previous_finished == 0 and tp.change_pct is None
    assert abs(tp.per_week - 5.0) < 1e-9
    depts = [(r.department, r.executions) for r in ex.department_counts(df, "2025-05-29 00:00:00").collect()]
    assert depts == [("d1", 2), ("d2", 2), (None, 1)]


def test_business_days_count_weekdays_only():
    assert ex.business_days_in(dt.date(2025, 5, 4), 7) == 5
    assert ex.business_days_in(dt.date(2025, 5, 3), 1) == 0


def test_daily_counts_and_calendar(spark):
    notes = spark.createDataFrame([
        (1, "task", "x", None, "read", T(2025, 5, 28, 9)),
        *[(i, "task", "x", "b", "unread", T(2025, 5, 29, i)) for i in range(2, 7)],
    ], schemas.NOTIFICATIONS)
    got = {r.day: (r["count"], r.title) for r in worklists.daily_notification_counts(notes).collect()}
    assert got == {"2025-05-28": (1, "알림: 1 건"), "2025-05-29": (5, "알림: 5 건")}
    items = spark.createDataFrame([
        (1, "c", "a", "running", "u1", dt.date(2025, 5, 1), None),
        (2, "c", "b", "done", "u1", dt.date(2025, 4, 1), dt.date(2025, 4, 2)),
        (3, "c", "c", "waiting", None, dt.date(2025, 5, 20), dt.date(2025, 5, 10)),
    ], schemas.WORK_ITEMS)
    win = {r.item_id: r.end_date for r in worklists.calendar_window(items, "2025-05-10 12:00:00").collect()}
    assert win == {1: dt.date(2025, 5, 1), 3: dt.date(2025, 5, 20)}
    assert sorted(r.item_id for r in worklists.work_item_list(items, owner="u1").collect()) == [1, 2]
    assert sorted(r.item_id for r in worklists.open_item_calendar(items).collect()) == [1, 3]


def test_time_text_round_trip(spark):
    df = spark.createDataFrame([("2024-01-02 03:04:05",), ("",), ("bad",)], "t string")
    parsed = parse_times(df, {"t": "yyyy-MM-dd HH:mm:ss"})
    assert [r.t for r in parsed.collect()] == [T(2024, 1, 2, 3, 4, 5), None, None]
    assert parse_times(df, {"t": "yyyy-MM-dd HH:mm:ss"}, drop_invalid=True).count() == 1
    text = format_times(parsed.dropna(), {"t": "yyyyMMddHHmmss"})
    assert [r.t for r in text.collect()] == ["20240102030405"]


def test_hourly_concurrency_fills_quiet_hours(spark):
    day = T(2025, 5, 1)
    spans = [  # minutes from midnight; the second starts as the first ends
        ("done", 0, 60), ("done", 60, 90), ("done", 75, 250), ("running", 400, None), ("waiting", 10, None), ("done", 50, 50)]
    rows = [(i, "t", state, "u", "d", day + dt.timedelta(minutes=a), None if b is None else day + dt.timedelta(minutes=b), i, 1.0, 1.0)
            for i, (state, a, b) in enumerate(spans)]
    got = ex.hourly_concurrency(spark.createDataFrame(rows, schemas.EXECUTIONS), "2025-05-01 07:00:00").collect()
    assert sorted((r.hour.hour, r.started, r.peak_running, round(r.avg_running * 60)) for r in got) == [
        (0, 1, 1, 60), (1, 2, 2, 75), (2, 0, 1, 60), (3, 0, 1, 60), (4, 0, 1, 10), (6, 1, 1, 20)]


def test_daily_traffic_over_restarts_gaps_and_days(spark):
    readings = [(1, 0, 100, None), (1, 5, 150, 7), (1, 9, 30, None), (3, 0, 50, 9), (4, 0, None, None)]
    rows = [("h", T(2025, 5, d, h), 1.0, 1.0, 1.0, 1, 1, 1, r, s) for d, h, r, s in readings * 2]
    got = resources.daily_network_traffic(spark.createDataFrame(rows, schemas.HOST_SAMPLES)).collect()
    assert sorted((r.day.day, r.received_bytes, r.sent_bytes) for r in got) == [(1, 80, 0), (3, 20, 2), (4, 0, 0)]


def test_reconcile_runs_with_executions(spark):
    at = T(2025, 5, 1)
    run = [(i, 1, f"t{i}", at, s, at, at) for i, s in enumerate("RXSFR")]
    executed = [(i, "x", s, "u", "d", at, at, i, 1.0, 1.0) for i, s in ((1, "running"), (3, "done"), (4, "Done"), (9, "killed"))]
    got = runs.reconcile_with_executions(
        spark.createDataFrame(run, schemas.RUNS), spark.createDataFrame([], schemas.STATUS_EVENTS),
        spark.createDataFrame(executed, schemas.EXECUTIONS)).collect()
    assert sorted(map(tuple, got)) == [
        (2, "t2", "S", None, "no_execution"), (3, "t3", "E", "S", "status_differs"),
        (4, "t4", "R", None, "status_differs"), (9, "x", None, "K", "no_run")]
