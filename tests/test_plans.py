"""Physical plans: pushed filters, pruned scans, partial aggregates, no Python evaluation."""

from __future__ import annotations

import re

import pytest

from cadence.operators import resources as samples
from cadence.plans import cron, kpis, monitoring, recurrence, resources, runs
from cadence.sources import tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


JOBS = [
    monitoring.hourly_status_board, monitoring.run_status_counts, kpis.start_delay_by_task,
    kpis.duration_quantiles, recurrence.expand_schedules, recurrence.next_schedule_launch,
    cron.expand_cron, cron.next_cron_launch, cron.audit_cron, runs.invalid_status_transitions,
    runs.overdue_runs, resources.top_cpu_processes, resources.host_metrics_report,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_board_prunes_columns_and_pushes_the_time_filter(spark, sf001):
    text = plan_text(monitoring.hourly_status_board(spark, sf001))
    assert text.count("FileScan parquet") == 1
    assert "ReadSchema: struct<run_id:bigint,scheduled_at:timestamp,status:string>" in text
    assert "PushedFilters: [IsNotNull(scheduled_at), GreaterThanOrEqual(scheduled_at" in text


def test_top_k_is_cut_before_the_shuffle(spark, sf001):
    text = plan_text(resources.top_cpu_processes(spark, sf001))
    below = text.split("Exchange hashpartitioning(host", 1)[1]
    assert "WindowGroupLimit" in below and text.count("WindowGroupLimit") == 2


def test_top_k_sorts_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_PART", 500)
    monkeypatch.setattr(samples, "NEIGHBOURS", 7)
    frame = spark.range(10_000).selectExpr(
        "concat('host', id div 5000) AS host", "timestamp_seconds(id div 10) AS sampled_at", "id AS pid", "'python' AS name",
        "CAST(id * 7 % 10 AS double) AS cpu_pct", "array('python', 'job.py') AS cmdline")
    top = samples.top_cpu_processes(frame, 2)
    below = plan_text(top).split("Exchange hashpartitioning(host", 1)[1].split("WindowGroupLimit", 1)[1]
    assert re.search(r"Exchange hashpartitioning\(_place#\d+L, 21\)", below)
    got = sorted((r.rank, r.pid % 10, r.cpu_pct) for r in top.collect())
    assert got == [(1, 7, 9.0)] * 1_000 + [(2, 4, 8.0)] * 1_000


def test_search_limit_is_a_top_n_not_a_sort(spark, sf001):
    text = plan_text(runs.search_runs(spark, sf001, limit="10"))
    assert "TakeOrderedAndProject" in text


def test_latest_per_host_is_a_partial_aggregate(spark, sf001):
    text = plan_text(resources.host_metrics_report(spark, sf001))
    assert "partial_max_by" in text


def test_cron_parse_is_not_copied_into_filters(spark, sf001):
    # The parse must be evaluated in its projections only; a filter copying it
    # would make the optimized plan many times larger than the parse itself.
    assert len(optimized(cron.expand_cron(spark, sf001))) < 60_000


def test_day_partitions_are_pruned(spark, sf001, tmp_path):
    from cadence.operators import monitoring as ops
    from cadence.sources.tables import write_partitioned
    from pyspark.sql import functions as F

    runs = spark.read.parquet(f"{sf001}/runs.parquet").withColumn("run_day", F.to_date("scheduled_at"))
    laid_out = write_partitioned(runs, str(tmp_path / "runs"), ["run_day"], ["run_id"])
    text = plan_text(ops.hourly_status_board(laid_out, "2025-05-03 00:00:00"))
    assert "PartitionFilters: [isnotnull(run_day" in text and "run_day#" in text


def test_transitions_shuffle_the_events_once(spark, sf001):
    df = runs.invalid_status_transitions(spark, sf001)
    df.collect()
    assert "ReusedExchange" in plan_text(df)
