"""The job store refresh on a small example worked out by hand."""

from __future__ import annotations

import datetime as dt

from cadence.operators.jobstore import refresh_job_store

AS_OF = dt.datetime(2025, 5, 3, 0, 0)


def at(hour: int, minute: int = 0) -> float:
    return (dt.datetime(2025, 5, 3, hour, minute) - dt.datetime(1970, 1, 1)).total_seconds()


def test_each_job_gets_its_tasks_next_launch(spark):
    tasks = spark.createDataFrame([
        ("moved", "0 6 * * *", "", "Y"), ("moved", "30 5 * * *", "", "Y"), ("moved", "* * * * *", "", "y"),
        ("right", "0 7 * * *", "", "Y"), ("new", "@hourly", "run", "Y"), ("off", "* * * * *", "", "N"),
        ("never", "0 0 30 2 *", "", "Y"), ("unheld", "bad", "", "Y"), ("paused", "0 8 * * *", "", "Y"),
        ("paused off", None, None, None), (None, "* * * * *", "", "Y"),
    ], "task_name string, cron string, command string, use_flag string")
    jobs = spark.createDataFrame([
        ("moved", at(6), b"1"), ("right", at(7), b"2"), ("off", at(1), b"3"), ("never", at(1), b"4"),
        ("paused", None, b"5"), ("paused off", None, b"6"), ("other", 12.5, b"7"), ("RIGHT", at(9), b"8"),
    ], "job_id string, next_run_epoch double, payload binary")
    after = refresh_job_store(jobs, tasks, AS_OF)
    got = {r.job_id: (r.next_run_epoch, r.action) for r in after.collect()}
    assert got == {
        "moved": (at(5, 30), "updated"), "right": (at(7), "unchanged"), "new": (at(1), "inserted"),
        "off": (None, "removed"), "never": (None, "removed"), "paused": (None, "unchanged"),
        "paused off": (None, "removed"), "other": (12.5, "unchanged"), "RIGHT": (at(9), "unchanged"),
    }
    kept = after.filter("action <> 'removed'").drop("action")
    payloads = {r.job_id: bytes(r.payload) for r in kept.collect()}
    assert payloads.pop("new") and payloads == {"moved": b"1", "right": b"2", "paused": b"5", "other": b"7", "RIGHT": b"8"}
    assert {r.action for r in refresh_job_store(kept, tasks, AS_OF).collect()} == {"unchanged"}
