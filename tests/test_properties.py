"""Property tests: generated inputs against the brute-force models and invariants."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cadence import schemas
from cadence.operators import cron, monitoring, recurrence
from tests import models

T = dt.datetime
FEW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

field_item = st.one_of(
    st.just("*"),
    st.integers(0, 65).map(str),
    st.tuples(st.integers(0, 31), st.integers(0, 31)).map(lambda ab: f"{min(ab)}-{max(ab)}"),
    st.integers(0, 25).map(lambda s: f"*/{s}"),
    st.sampled_from(["mon-fri", "SUN", "jan,JUL", "L", "1#2", "5-1", "x"]),
)
field = st.lists(field_item, min_size=1, max_size=3).map(",".join)
expression = st.one_of(
    st.lists(field, min_size=5, max_size=5).map(" ".join),
    st.lists(field, min_size=4, max_size=6).map(" ".join),
    st.sampled_from(list(models.MACROS) + ["@DAILY", "", "   ", None]),
)


@FEW
@given(st.lists(expression, min_size=1, max_size=25))
def test_cron_expansion_matches_model(spark, exprs):
    rows = [(f"t{i:03d}", e, "", "r", None, None, T(2024, 1, 1), T(2024, 1, 1), "Y") for i, e in enumerate(exprs)]
    df = spark.createDataFrame(rows, schemas.CRON_TASKS)
    start, end = T(2024, 2, 28, 22, 0), T(2024, 3, 1, 2, 0)
    got = {}
    for r in cron.expand_cron(df, start, end).collect():
        got.setdefault(r.task_name, []).append(r.launch_at)
    for i, e in enumerate(exprs):
        assert sorted(got.get(f"t{i:03d}", [])) == models.cron_launches(e, start, end), e


day = st.dates(dt.date(2023, 12, 1), dt.date(2025, 3, 1))
int_list = st.one_of(st.none(), st.lists(st.integers(-1, 33), max_size=4).map(lambda xs: ",".join(map(str, xs))))
rule = st.tuples(
    day, st.integers(-10, 120), st.sampled_from([None, "07:30:00", " 23:59:59", "8:00", "12:00:60"]),
    st.sampled_from([None, "daily", "weekly", "monthly", "montly"]), int_list, int_list, int_list,
)


@FEW
@given(st.lists(rule, min_size=1, max_size=20))
def test_calendar_expansion_matches_model(spark, rules):
    full = [(s, s + dt.timedelta(days=n), t, f, mo, wd, dm) for s, n, t, f, mo, wd, dm in rules]
    rows = [(i + 1, f"r{i}", *r[:2], *r[2:], "Y", "u", "u", None, None) for i, r in enumerate(full)]
    df = spark.createDataFrame(rows, schemas.SCHEDULES)
    got = sorted((r.schedule_id, r.launch_at) for r in recurrence.expand_schedules(df).collect())
    want = sorted((i + 1, t) for i, r in enumerate(full) for t in models.calendar_launches(*r))
    assert got == want


run = st.tuples(st.integers(1, 40), st.integers(0, 47), st.sampled_from(["R", "I", "S", "E", "K", "X", "F", "Q"]))


@FEW
@given(st.lists(run, min_size=1, max_size=60))
def test_board_counts_sum_to_totals_and_count_runs_once(spark, runs):
    base = T(2024, 5, 1)
    by_id = {}
    for run_id, hour, status in runs:
        by_id.setdefault(run_id, (hour, status))
    rows = [(rid, 1, "t", base + dt.timedelta(hours=h), s, None, None) for rid, (h, s) in by_id.items()]
    rows += rows[: len(rows) // 2]  # repeated copies, as overlapping extracts deliver them
    df = spark.createDataFrame(rows, schemas.RUNS)
    board = monitoring.hourly_status_board(df, base + dt.timedelta(hours=24), dt.timedelta(hours=24)).collect()
    totals = {}
    for r in board:
        totals[r.hour] = totals.get(r.hour, 0) + r.cnt
    assert all(r.total_cnt == totals[r.hour] for r in board)
    assert sum(r.cnt for r in board) == len(by_id)
    assert [(r.hour, r.status) for r in board] == sorted((r.hour, r.status) for r in board)
