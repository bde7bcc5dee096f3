"""Execution KPIs: durations, throughput, departments, start delays, quantiles.

A period of ``p`` days is ``(as_of - p days, as_of]`` on ``started_at``. A
finished execution has ``ended_at`` set, not after ``as_of`` and not before
``started_at`` (earlier ends are clock errors). All periods are computed in
one pass with conditional aggregates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.timefmt import seconds_between, to_datetime, ts_lit
from cadence.operators.runs import distinct_runs


def finished(as_of: dt.datetime) -> Column:
    """Whether an execution had finished by ``as_of``."""
    ended = F.col("ended_at")
    return ended.isNotNull() & (ended <= ts_lit(as_of)) & (ended >= F.col("started_at"))


def started_within(as_of: dt.datetime, days: int, offset_days: int = 0) -> Column:
    """``started_at`` in ``(as_of - (offset + days), as_of - offset]``."""
    hi = as_of - dt.timedelta(days=offset_days)
    lo = hi - dt.timedelta(days=days)
    return (F.col("started_at") > ts_lit(lo)) & (F.col("started_at") <= ts_lit(hi))


def _duration_micros() -> Column:
    return F.unix_micros("ended_at") - F.unix_micros("started_at")


def average_duration(executions: DataFrame, as_of, periods: Sequence[int] = (7, 30)) -> DataFrame:
    """Per period: finished executions and their mean duration in minutes."""
    at = to_datetime(as_of)
    longest = max(periods)
    base = executions.filter(finished(at) & started_within(at, longest))
    aggs = []
    for p in periods:
        inside = started_within(at, p)
        aggs += [
            F.count_if(inside).alias(f"n{p}"),
            F.avg(F.when(inside, _duration_micros())).alias(f"a{p}"),
        ]
    one = base.agg(*aggs)
    rows = [
        F.struct(F.lit(p).cast("int").alias("days"), F.col(f"n{p}").alias("executions"),
                 (F.col(f"a{p}") / 60e6).alias("avg_minutes"))
        for p in periods
    ]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def business_days_in(last_day: dt.date, days: int) -> int:
    """Monday-to-Friday dates among the ``days`` dates ending at ``last_day``."""
    return sum(1 for i in range(days) if (last_day - dt.timedelta(days=i)).weekday() < 5)


def average_throughput(
    executions: DataFrame, as_of, days: int = 30, business_days: bool = False
) -> DataFrame:
    """Finished executions per day and per week, and the change from the period before."""
    at = to_datetime(as_of)
    cond = finished(at) & started_within(at, 2 * days)
    if business_days:
        cond = cond & (F.weekday("started_at") < 5)
        divisor = business_days_in(at.date(), days)
        week = 5
    else:
        divisor, week = days, 7
    base = executions.filter(cond)
    one = base.agg(
        F.count_if(started_within(at, days)).alias("finished"),
        F.count_if(started_within(at, days, offset_days=days)).alias("previous_finished"),
    )
    per_day = F.try_divide(F.col("finished").cast("double"), F.lit(float(divisor)))
    change = F.when(
        F.col("previous_finished") != 0,
        (F.col("finished") - F.col("previous_finished")) / F.col("previous_finished") * 100.0,
    )
    return one.select(
        "finished", per_day.alias("per_day"), (per_day * week).alias("per_week"),
        "previous_finished", change.cast("double").alias("change_pct"),
    )


def department_counts(executions: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Finished executions per department (NULL its own row), largest first."""
    at = to_datetime(as_of)
    base = executions.filter(finished(at) & started_within(at, days))
    return (
        base.groupBy("department").agg(F.count("*").alias("executions"))
        .orderBy(F.desc("executions"), F.asc_nulls_first("department"))
    )


def start_delay_by_task(executions: DataFrame, runs: DataFrame, late_seconds: float = 60) -> DataFrame:
    """Per task: executions, mean and largest start delay, and how many were late.

    Executions join their run on ``run_id`` (both sides are keyed by it,
    so the join adds no shuffle beyond the de-duplication of runs).
    """
    planned = distinct_runs(runs.select("run_id", "scheduled_at"))
    joined = executions.select("run_id", "task_name", "started_at").join(planned, "run_id")
    # Whole microseconds are summed exactly, so the mean does not depend on
    # the order in which partitions are combined.
    delay = F.unix_micros("started_at") - F.unix_micros("scheduled_at")
    return joined.withColumn("_d", delay).groupBy("task_name").agg(
        F.count("*").alias("executions"),
        (F.avg("_d") / 1e6).alias("avg_delay_s"),
        (F.max("_d") / 1e6).alias("max_delay_s"),
        F.count_if(F.col("_d") > late_seconds * 1e6).alias("late"),
    )


def duration_quantiles(executions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile duration (seconds) per task.

    Quantile sketches are merged across partitions, so a task with most of
    the executions is never sorted in one place. ``accuracy`` 10000 keeps
    the rank error near 1/10000.
    """
    done = executions.filter(F.col("ended_at").isNotNull() & (F.col("ended_at") >= F.col("started_at")))
    secs = seconds_between(F.col("ended_at"), F.col("started_at"))
    q = F.percentile_approx(secs, [0.5, 0.9, 0.99], accuracy)
    return done.groupBy("task_name").agg(F.count("*").alias("executions"), q.alias("_q")).select(
        "task_name", "executions",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def running_detail(executions: DataFrame) -> DataFrame:
    """Executions in state exactly 'running', with process id and resource use."""
    return executions.filter(F.col("state") == "running").select(
        "run_id", "task_name", "pid", "mem_pct", "cpu_pct"
    )


def failure_rate(executions: DataFrame) -> DataFrame:
    """Per task and start day: executions, failed or killed ones, and their share in percent."""
    bad = F.col("state").isin("failed", "killed")
    return executions.groupBy("task_name", F.to_date("started_at").alias("day")).agg(
        F.count("*").alias("executions"),
        F.count_if(bad).alias("failed"),
        (F.count_if(bad) * 100.0 / F.count("*")).alias("failure_pct"),
    )


def hourly_concurrency(executions: DataFrame, as_of) -> DataFrame:
    """Peak and average number of executions running at once, per clock hour.

    Every start adds one and every end takes one away. Changes are summed per
    instant, then per hour; the number still open from earlier hours is a
    running total over one row per clock hour. Hours in which nothing starts or
    ends are filled in from that total, so long executions are never copied to
    every hour they span.
    """
    at = ts_lit(to_datetime(as_of))
    end = F.least(F.coalesce("ended_at", F.when(F.col("state") == "running", at)), at)
    runs = executions.select("started_at", F.when(F.col("ended_at").isNotNull() | (F.col("state") == "running"), end).alias("end"))
    changes = runs.where("end > started_at").select(F.inline(F.array(
        F.struct(F.col("started_at").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("start")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("start")))))
    instants = changes.groupBy("at").agg(F.sum("change").alias("change"), F.sum("start").alias("started"))
    instants = instants.withColumn("hour", F.date_trunc("hour", "at"))
    micros = F.unix_micros("at") - F.unix_micros("hour")
    so_far = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    hours = instants.withColumn("level", F.sum("change").over(so_far)).groupBy("hour").agg(
        F.sum("started").alias("started"), F.sum("change").alias("change"), F.max("level").alias("highest"),
        F.min("at").alias("first"), F.sum(F.col("change") * (F.lit(3_600_000_000) - micros)).alias("micros"))
    calendar = Window.orderBy("hour")  # one row per clock hour, however many executions there are
    hours = hours.select(
        "*", F.coalesce(F.sum("change").over(calendar.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("open"),
        F.lead("hour").over(calendar).alias("next"))
    own = hours.select(
        "hour", "started",
        F.greatest(F.col("open") + F.col("highest"), F.when(F.col("first") > F.col("hour"), F.col("open"))).alias("peak_running"),
        (F.col("open") + F.col("micros") / F.lit(3_600_000_000)).alias("avg_running"))
    hour = F.expr("INTERVAL 1 HOUR")
    level = F.col("open") + F.col("change")
    between = hours.where((level > 0) & (F.col("next") > F.col("hour") + hour)).select(
        F.explode(F.sequence(F.col("hour") + hour, F.col("next") - hour, hour)).alias("hour"),
        F.lit(0).cast("bigint").alias("started"), level.alias("peak_running"), level.cast("double").alias("avg_running"))
    return own.where("peak_running > 0").union(between)
