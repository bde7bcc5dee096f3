"""Cron rules: worked examples, diagnostics and a minute-by-minute model."""

from __future__ import annotations

import datetime as dt
import random

from cadence import schemas
from cadence.operators import cron
from tests import models

T = dt.datetime


def tasks(spark, exprs, flags=None):
    rows = [
        (f"task_{i:03d}", e, "run it", "alice", None, None, T(2024, 1, 1), T(2024, 1, 1),
         (flags[i] if flags else "Y"))
        for i, e in enumerate(exprs)
    ]
    return spark.createDataFrame(rows, schemas.CRON_TASKS)


def launches(spark, exprs, start, end):
    df = cron.expand_cron(tasks(spark, exprs), start, end)
    out = {}
    for r in df.collect():
        out.setdefault(r.task_name, []).append(r.launch_at)
    return {k: sorted(v) for k, v in out.items()}


def test_worked_examples(spark):
    june = launches(spark, ["0 9 * * *"], T(2024, 6, 1, 9), T(2024, 6, 3, 9))
    assert june["task_000"] == [T(2024, 6, 2, 9), T(2024, 6, 3, 9)]
    week = launches(spark, ["*/15 9-10 * * 1-5"], T(2024, 6, 1), T(2024, 6, 8))
    assert len(week["task_000"]) == 40
    either = launches(spark, ["0 0 13 * 5"], T(2024, 6, 1), T(2024, 6, 30))
    assert [t.day for t in either["task_000"]] == [7, 13, 14, 21, 28]
    sundays = launches(spark, ["0 0 * * 0", "0 0 * * 7"], T(2024, 6, 1), T(2024, 6, 30))
    assert [t.day for t in sundays["task_000"]] == [2, 9, 16, 23, 30] == [t.day for t in sundays["task_001"]]


def test_diagnostics(spark):
    exprs = ["0 0 30 2 *", "61 * * * *", None, "", "   ", "0 9 * * * 2025", "0 0 L * *", "0 0 * * 1#2",
             "*/0 * * * *", "0 9 * * 5-1", "5/15 * * * *", "0 9 * *", "0 9 * * *"]
    got = {r.task_name: r.diagnostic for r in cron.audit_cron(tasks(spark, exprs)).collect()}
    assert got["task_000"] == "Invalid Crontab: 0 0 30 2 *"
    assert got["task_001"] == "Invalid Crontab Format: 61 * * * *"
    for i in (2, 3, 4):
        assert got[f"task_{i:03d}"] == "No Crontab Provided"
    for i in range(5, 12):
        assert got[f"task_{i:03d}"] == f"Invalid Crontab Format: {exprs[i]}"
    assert "task_012" not in got


def _random_exprs(seed: int, n: int) -> list[str]:
    rnd = random.Random(seed)
    limits = [(0, 59), (0, 23), (1, 31), (1, 12), (0, 7)]

    def item(lo, hi, k):
        kind = rnd.random()
        a, b = sorted(rnd.randint(lo, hi) for _ in range(2))
        if k == 3 and rnd.random() < 0.2:
            return rnd.choice(models.MONTHS).upper()
        if k == 4 and rnd.random() < 0.2:
            return rnd.choice(models.DAYS) + ("-" + rnd.choice(models.DAYS[4:]) if rnd.random() < 0.3 else "")
        if kind < 0.3:
            return "*"
        if kind < 0.5:
            return str(a)
        if kind < 0.7:
            return f"{a}-{b}"
        if kind < 0.85:
            return f"*/{rnd.randint(1, 20)}"
        if kind < 0.95:
            return f"{a}-{b}/{rnd.randint(1, 5)}"
        return rnd.choice([f"{hi + 1}", f"{b}-{a}" if a != b else "x", "*/0", "L"])

    out = []
    for _ in range(n):
        if rnd.random() < 0.1:
            out.append(rnd.choice(list(models.MACROS)) if rnd.random() < 0.8 else "@DAILY")
            continue
        fields = [",".join(item(lo, hi, k) for _ in range(rnd.randint(1, 2))) for k, (lo, hi) in enumerate(limits)]
        if rnd.random() < 0.1:
            fields[3] = "2"
            fields[2] = rnd.choice(["29", "30", "30,31"])
            fields[4] = "*"
        out.append(("  " if rnd.random() < 0.1 else "") + rnd.choice([" ", "  "]).join(fields))
    return out


def test_expansion_matches_minute_by_minute_model(spark):
    exprs = _random_exprs(5, 120)
    start, end = T(2024, 2, 27, 10, 30), T(2024, 3, 2, 6, 0)
    got = launches(spark, exprs, start, end)
    for i, e in enumerate(exprs):
        assert got.get(f"task_{i:03d}", []) == models.cron_launches(e, start, end), e


def test_audit_states_match_model(spark):
    exprs = _random_exprs(9, 200)
    got = {r.task_name: r.diagnostic for r in cron.audit_cron(tasks(spark, exprs)).collect()}
    for i, e in enumerate(exprs):
        state, _ = models.parse_cron(e)
        assert (f"task_{i:03d}" in got) == (state != "ok"), e


def test_next_launch_matches_model(spark):
    exprs = _random_exprs(13, 120) + ["0 0 29 2 *", "0 0 29 2 1", "59 23 31 12 *"]
    as_of = T(2024, 3, 1, 12, 30, 15)
    df = cron.next_cron_launch(tasks(spark, exprs), as_of)
    got = {r.task_name: r.next_launch_at for r in df.collect()}
    for i, e in enumerate(exprs):
        assert got[f"task_{i:03d}"] == models.next_cron(e, as_of), e


def test_next_launch_far_away(spark):
    df = cron.next_cron_launch(tasks(spark, ["0 0 29 2 *"]), T(2096, 3, 1))
    assert df.first().next_launch_at == T(2104, 2, 29)


def test_list_launches_search_and_range(spark):
    exprs = ["0 9 * * *", "61 * * * *", "0 9 * * *"]
    df = tasks(spark, exprs, flags=["Y", "Y", "y"])
    listed = cron.list_cron_launches(df, start="20240601000000", end="20240603000000").collect()
    assert [(r.task_name, r.launch) for r in listed] == [
        ("task_000", "20240601090000"), ("task_000", "20240602090000"),
        ("task_001", "Invalid Crontab Format: 61 * * * *"),
    ]
    plain = cron.list_cron_launches(df, name="task_00").collect()
    assert [(r.task_name, r.launch) for r in plain] == [("task_000", None), ("task_001", None)]


def test_search_patterns_keep_wildcards_and_backslash(spark):
    rows = [(name, "@daily", "", "alice", None, None, T(2024, 1, 1), T(2024, 1, 1), "Y")
            for name in ("a_b", "axb", "a\\b", "ab")]
    df = spark.createDataFrame(rows, schemas.CRON_TASKS)
    assert [r.task_name for r in cron.search_cron_tasks(df, name="a_b").collect()] == ["a\\b", "a_b", "axb"]
    assert [r.task_name for r in cron.search_cron_tasks(df, name="a\\b").collect()] == ["a\\b"]
    assert [r.task_name for r in cron.search_cron_tasks(df, requestor="ali").collect()] == ["a\\b", "a_b", "ab", "axb"]
    assert cron.search_cron_tasks(df, modifier="x").count() == 0


def test_names_count_only_as_whole_words(spark):
    bad = ["0 0 * * sunmon", "0 0 * * 0mon", "0 0 * 1jan *", "0 0 * jan1 *", "0 0 * */jan *"]
    good = ["0 0 * * mon-fri", "0 0 * * SUN,sat", "0 0 1 jan-MAR/2 *"]
    got = {r.task_name: r.diagnostic for r in cron.audit_cron(tasks(spark, bad + good)).collect() if r.diagnostic}
    assert sorted(got) == [f"task_{i:03d}" for i in range(len(bad))]
    assert all(text.startswith("Invalid Crontab Format") for text in got.values())
    assert [models.parse_cron(e)[0] for e in bad + good] == ["malformed"] * 5 + ["ok"] * 3
