"""Approximate aggregates stay within their stated error of the exact answer."""

from __future__ import annotations

import math

from cadence.plans import kpis, monitoring
from tests.compare import duck


def test_daily_active_tasks_within_five_percent(spark, sf001):
    got = {r.day: r.tasks for r in monitoring.approx_daily_active_tasks(spark, sf001).collect()}
    exact = dict(duck(sf001).execute("""
        SELECT CAST(timezone('UTC', scheduled_at) AS DATE), count(DISTINCT task_name) FROM runs
        WHERE (CASE status WHEN 'X' THEN 'I' WHEN 'F' THEN 'E' ELSE status END) IN ('I', 'S', 'E', 'K')
        GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


def test_duration_quantiles_within_rank_error(spark, sf001):
    got = {r.task_name: r for r in kpis.duration_quantiles(spark, sf001).collect()}
    rows = duck(sf001).execute("""
        SELECT task_name, list_sort(list((epoch_us(ended_at) - epoch_us(started_at)) / 1e6))
        FROM executions WHERE ended_at IS NOT NULL AND ended_at >= started_at GROUP BY task_name""").fetchall()
    assert set(got) == {t for t, _ in rows}
    for task, durations in rows:
        n = len(durations)
        r = got[task]
        assert r.executions == n
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert durations[lo - 1] - 1e-6 <= value <= durations[hi - 1] + 1e-6, (task, q)
