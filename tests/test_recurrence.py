"""Calendar-rule expansion: worked examples, edge cases and a day-by-day model."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cadence import schemas
from cadence.operators import maintenance, recurrence
from cadence.sources import tables
from tests import models

D = dt.date


def rule_frame(spark, rules):
    rows = [
        (i + 1, f"rule_{i + 1}", s, e, t, f, mo, wd, dm, "Y", "tester", "tester", None, None)
        for i, (s, e, t, f, mo, wd, dm) in enumerate(rules)
    ]
    return spark.createDataFrame(rows, schemas.SCHEDULES)


# (start, end, time, frequency, months, weekdays, days_of_month), rows, first day, last day.
WORKED = [
    ((D(2024, 6, 1), D(2024, 6, 10), "09:00:00", "daily", None, None, None), 10, D(2024, 6, 1), D(2024, 6, 10)),
    ((D(2024, 6, 1), D(2024, 6, 30), "15:00:00", "weekly", None, "0,4", None), 8, D(2024, 6, 3), D(2024, 6, 28)),
    ((D(2024, 6, 1), D(2024, 8, 31), "19:00:00", "monthly", None, None, "1,15"), 6, D(2024, 6, 1), D(2024, 8, 15)),
    ((D(2024, 1, 1), D(2025, 12, 31), "10:00:00", "weekly", "1,4,7,10", "1,3", None), 74, D(2024, 1, 2), D(2025, 10, 30)),
    ((D(2024, 7, 1), D(2024, 7, 10), "14:00:00", "daily", "7", None, None), 10, D(2024, 7, 1), D(2024, 7, 10)),
    ((D(2024, 6, 1), D(2024, 8, 31), "11:00:00", "monthly", "6,8", None, "15"), 2, D(2024, 6, 15), D(2024, 8, 15)),
]

Y0, Y1 = D(2024, 1, 1), D(2024, 12, 31)
EDGES = [
    ((Y0, Y1, "08:00:00", "monthly", None, None, None), 12),
    ((Y0, Y1, "08:00:00", "monthly", None, None, "31"), 7),
    ((Y0, Y1, "08:00:00", "monthly", "2", None, "29"), 1),
    ((Y0, Y1, "08:00:00", "monthly", None, None, "15,15"), 12),
    ((Y0, Y1, "08:00:00", "daily", None, "0", None), 366),
    ((Y0, Y1, None, None, None, None, None), 366),
    ((Y0, Y1, "08:00:00", "weekly", None, None, None), 0),
    ((Y0, Y1, "08:00:00", "montly", None, None, None), 0),
    ((Y0, Y1, "08:00:00", "daily", "", None, None), 0),
    ((Y1, Y0, "08:00:00", "daily", None, None, None), 0),
    ((None, Y1, "08:00:00", "daily", None, None, None), 0),
    ((Y0, Y1, "24:00:00", "daily", None, None, None), 0),
    ((Y0, Y1, " 09:30:00", "daily", "1", None, None), 31),
    ((Y0, Y1, "8:00", "daily", None, None, None), 0),
    ((Y0, Y1, "08:00:00", "Weekly", None, "1", None), 0),
    ((Y0, Y1, "08:00:00", "daily", "1, 2,x", None, "1, 31"), 3),
]


def test_worked_examples(spark):
    df = recurrence.expand_schedules(rule_frame(spark, [r for r, *_ in WORKED]))
    got = {r.schedule_id: sorted(x.launch_at for x in df.collect() if x.schedule_id == r.schedule_id)
           for r in df.select("schedule_id").distinct().collect()}
    for i, (_, count, first, last) in enumerate(WORKED, start=1):
        launches = got.get(i, [])
        assert len(launches) == count
        assert launches[0].date() == first and launches[-1].date() == last


@pytest.mark.parametrize("rule,count", EDGES)
def test_edge_cases(spark, rule, count):
    df = recurrence.expand_schedules(rule_frame(spark, [rule]))
    assert df.count() == count


def test_null_time_defaults_to_eight(spark):
    df = recurrence.expand_schedules(rule_frame(spark, [(Y0, D(2024, 1, 2), None, None, None, None, None)]))
    assert {r.launch_at.time() for r in df.collect()} == {dt.time(8, 0, 0)}


def _random_rules(seed: int, n: int):
    rnd = random.Random(seed)

    def lst(hi, lo=0):
        if rnd.random() < 0.3:
            return None
        pieces = [str(rnd.randint(lo - 1, hi + 1)) for _ in range(rnd.randint(0, 4))]
        if rnd.random() < 0.2:
            pieces.append(" x")
        return (", " if rnd.random() < 0.3 else ",").join(pieces)

    rules = []
    for _ in range(n):
        start = D(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 500))
        end = start + dt.timedelta(days=rnd.randint(-20, 400))
        time = rnd.choice([None, "08:00:00", "23:59:59", " 07:15:00", "8:00", "24:00:00", "12:00:60", "x"])
        freq = rnd.choice([None, "daily", "weekly", "monthly", "montly", "Weekly"])
        rules.append((rnd.choice([start, None]) if rnd.random() < 0.05 else start, end, time, freq,
                      lst(12, 1), lst(6), lst(31, 1)))
    return rules


def test_expansion_matches_day_by_day_model(spark):
    rules = _random_rules(7, 150)
    window = (D(2024, 3, 1), D(2025, 2, 28))
    for win in (None, window):
        df = recurrence.expand_schedules(rule_frame(spark, rules), *(win or (None, None)))
        got = sorted((r.schedule_id, r.launch_at) for r in df.collect())
        want = sorted(
            (i, t) for i, rule in enumerate(rules, start=1) for t in models.calendar_launches(*rule, window=win)
        )
        assert got == want


def test_next_launch_matches_model(spark):
    rules = _random_rules(11, 150)
    as_of = dt.datetime(2024, 9, 10, 12, 0, 0)
    df = recurrence.next_schedule_launch(rule_frame(spark, rules), as_of)
    got = {r.schedule_id: r.next_launch_at for r in df.collect()}
    for i, rule in enumerate(rules, start=1):
        later = [t for t in models.calendar_launches(*rule) if t >= as_of]
        assert got[i] == (later[0] if later else None), rule


def test_materialized_ids_are_consecutive_in_rule_then_time_order(spark):
    rules = _random_rules(3, 60)
    df = maintenance.materialize_runs(rule_frame(spark, rules), "2024-01-01 00:00:00", start_id=100)
    got = sorted((r.run_id, r.schedule_id, r.scheduled_at) for r in df.collect())
    want = sorted((i, t) for i, rule in enumerate(rules, start=1) for t in models.calendar_launches(*rule))
    assert [g[0] for g in got] == list(range(100, 100 + len(want)))
    assert [(g[1], g[2]) for g in got] == want


def test_launches_are_numbered_in_parts_of_bounded_size(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(tables, "ROWS_PER_PART", 500)
    daily = [(D(2024, 1, 1), D(2024, 4, 9), "06:00:00", "daily", None, None, None)] * 100
    df = tables.write_table(
        maintenance.materialize_runs(rule_frame(spark, daily), "2024-01-01 00:00:00"), str(tmp_path / "runs"))
    sizes = [r["count"] for r in df.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 10_000 and max(sizes) <= 1_500
    assert df.filter("run_id = (schedule_id - 1) * 100 + datediff(scheduled_at, date'2024-01-01') + 1").count() == 10_000


def test_next_launch_beyond_every_tier(spark):
    rules = [
        (D(2097, 1, 1), D(2110, 12, 31), "06:00:00", "monthly", "2", None, "29"),
        (D(2025, 1, 1), D(2025, 12, 31), "06:00:00", "monthly", "3", None, "31"),
        (D(2025, 1, 1), D(2025, 1, 31), "06:00:00", "monthly", "3", None, "31"),
    ]
    got = {r.schedule_id: r.next_launch_at for r in recurrence.next_schedule_launch(
        rule_frame(spark, rules), "2025-01-10 07:00:00").collect()}
    assert got == {1: dt.datetime(2104, 2, 29, 6), 2: dt.datetime(2025, 3, 31, 6), 3: None}


def test_per_frequency_expansion_splits_the_whole(spark):
    rules = _random_rules(21, 80)
    df = rule_frame(spark, rules)
    parts = sum(f(df).count() for f in (recurrence.expand_daily, recurrence.expand_weekly, recurrence.expand_monthly))
    assert parts == recurrence.expand_schedules(df).count()
