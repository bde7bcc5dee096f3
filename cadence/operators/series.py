"""Operators over time series of hosts and tasks: gaps filled, silences, peaks, streaks, growth.

Each series is first worked through day by day, and only a few values of each
day are compared with those of other days. So a host or task with a very large
share of the rows is spread over its days instead of being sorted in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.timefmt import seconds_between, to_datetime, ts_lit


def carry_forward(rows: DataFrame, key: str, at: str, columns: Sequence[str], name: str = "filled") -> DataFrame:
    """Give NULLs in ``columns`` the last known value of the same ``key``, however old.

    Each column is filled on its own, never from later rows. ``name`` counts
    the columns that were filled in a row. Instants of a key must be unique.
    """
    dated = rows.withColumn("_day", F.to_date(at))
    known = lambda c: F.when(F.col(c).isNotNull(), F.col(at))
    days = dated.groupBy(key, "_day").agg(*(F.max_by(c, known(c)).alias(f"_{c}") for c in columns))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(key, "_day", *(F.last(f"_{c}", ignorenulls=True).over(earlier).alias(f"_{c}") for c in columns))
    so_far = Window.partitionBy(key, "_day").orderBy(at).rowsBetween(Window.unboundedPreceding, 0)
    full = {c: F.coalesce(F.last(c, ignorenulls=True).over(so_far), F.col(f"_{c}")) for c in columns}
    filled = dated.join(days, [key, "_day"], "left").select(
        *(full[c].alias(c) if c in columns else F.col(c) for c in rows.columns),
        *(F.col(c).alias(f"_own_{c}") for c in columns))
    count = sum(((F.col(f"_own_{c}").isNull() & F.col(c).isNotNull()).cast("int") for c in columns), F.lit(0))
    return filled.select(*rows.columns, count.alias(name))


def silent_periods(reports: DataFrame, as_of, silence: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """``(host, last_seen_at, back_at, until)`` for every stretch without a report longer than ``silence``.

    ``back_at`` is NULL when no report follows; the stretch then lasts until ``as_of``.
    """
    at = ts_lit(to_datetime(as_of))
    seen = reports.where(F.col("reported_at") <= at).select("host", "reported_at").distinct().withColumn("_day", F.to_date("reported_at"))
    inside = seen.select("host", F.col("reported_at").alias("last_seen_at"), F.lead("reported_at").over(
        Window.partitionBy("host", "_day").orderBy("reported_at")).alias("back_at")).where("back_at is not null")
    days = seen.groupBy("host", "_day").agg(F.min("reported_at").alias("first"), F.max("reported_at").alias("last_seen_at"))
    between = days.select("host", "last_seen_at", F.lead("first").over(Window.partitionBy("host").orderBy("_day")).alias("back_at"))
    gaps = inside.union(between).withColumn("until", F.coalesce("back_at", at))
    return gaps.where(seconds_between(F.col("until"), F.col("last_seen_at")) > silence.total_seconds())


def _end(as_of) -> Column:
    """When an execution ended; the present for one that still runs, NULL if its end was lost."""
    return F.coalesce("ended_at", F.when(F.col("state") == "running", ts_lit(to_datetime(as_of))))


def placed_executions(executions: DataFrame, placements: DataFrame, as_of) -> DataFrame:
    """``(run_id, host, pid, started_at, end)`` of executions with a known host and a span of time."""
    spans = executions.select("run_id", "pid", "started_at", _end(as_of).alias("end")).where("end >= started_at")
    return spans.join(placements.select("run_id", "host").where("host is not null"), "run_id")


def _by_day(rows: DataFrame, start: str, end: str) -> DataFrame:
    """Each row once for every day that its span touches, with ``_day`` and its first day ``_from``."""
    days = F.sequence(F.to_date(start), F.to_date(end))
    return rows.withColumn("_from", F.to_date(start)).withColumn("_day", F.explode(days))


def host_outages(reports: DataFrame, placements: DataFrame, executions: DataFrame, as_of,
                 silence: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Silent periods of hosts, each with the number of executions that it overlaps.

    Spans meet in days that both touch, and a pair counts in the first of these only.
    """
    outages = silent_periods(reports, as_of, silence)
    runs = _by_day(placed_executions(executions, placements, as_of), "started_at", "end").withColumnRenamed("_from", "_begun")
    pairs = _by_day(outages, "last_seen_at", "until").join(runs, ["host", "_day"]).where(
        "started_at < until and end > last_seen_at and _day = greatest(_from, _begun)")
    hit = pairs.groupBy("host", "last_seen_at").agg(F.count("*").alias("executions_hit"))
    minutes = seconds_between(F.col("until"), F.col("last_seen_at")) / 60.0
    return outages.join(hit, ["host", "last_seen_at"], "left").select(
        "host", "last_seen_at", "back_at", minutes.alias("silent_minutes"), F.coalesce("executions_hit", F.lit(0)).alias("executions_hit"))


def execution_peaks(executions: DataFrame, placements: DataFrame, reports: DataFrame, as_of) -> DataFrame:
    """Peak CPU and memory of every execution, from the reports on its process while it ran.

    A process is known by host, pid and time, so a pid used again later or on
    another host never counts. Executions without reports have 0 samples.
    """
    spans = _by_day(placed_executions(executions, placements, as_of).where("pid is not null"), "started_at", "end")
    rows = reports.where("pid is not null").select("host", "pid", "reported_at", "cpu_pct", "rss_bytes").distinct()
    found = spans.join(rows.withColumn("_day", F.to_date("reported_at")), ["host", "pid", "_day"]).where("reported_at between started_at and end")
    largest = F.when(F.col("rss_bytes").isNotNull(), F.struct(-F.col("rss_bytes"), F.col("reported_at")))
    peaks = found.groupBy("run_id").agg(
        F.count("*").alias("samples"), F.max("cpu_pct").alias("peak_cpu_pct"), F.max("rss_bytes").alias("peak_rss_bytes"),
        F.min_by("reported_at", largest).alias("peak_rss_at"))
    return (
        executions.select("run_id", "task_name").join(placements.select("run_id", "host"), "run_id", "left").join(peaks, "run_id", "left")
        .select("run_id", "task_name", "host", F.coalesce("samples", F.lit(0)).alias("samples"), "peak_cpu_pct", "peak_rss_bytes", "peak_rss_at")
    )


def failure_streaks(executions: DataFrame) -> DataFrame:
    """Every series of failed or killed executions of a task, and when it next succeeded.

    The executions since the same number of successes belong together: the
    failures are the streak, and the one success among them ends it.
    """
    done = (F.col("state") == "done").cast("bigint")
    rows = executions.where(F.col("state").isin("done", "failed", "killed")).select(
        "run_id", F.coalesce("task_name", F.lit("")).alias("_task"), "task_name", "started_at", done.alias("done"), F.to_date("started_at").alias("_day"))
    days = rows.groupBy("_task", "_day").agg(F.sum("done").alias("_n"))
    earlier = Window.partitionBy("_task").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("_task", "_day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_task", "_day").orderBy("started_at", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    counted = rows.withColumn("_n", F.coalesce(F.sum("done").over(inside), F.lit(0))).join(days, ["_task", "_day"])
    failed, place = F.col("done") == 0, F.struct("started_at", "run_id")
    return counted.groupBy("task_name", (F.col("_before") + F.col("_n")).alias("_successes")).agg(
        F.min_by("run_id", F.when(failed, place)).alias("first_run_id"), F.count_if(failed).alias("failures"),
        F.min(F.when(failed, F.col("started_at"))).alias("first_failed_at"), F.max(F.when(failed, F.col("started_at"))).alias("last_failed_at"),
        F.min(F.when(~failed, F.col("started_at"))).alias("recovered_at"),
    ).where("failures > 0").select("first_run_id", "task_name", "failures", "first_failed_at", "last_failed_at", "recovered_at")


def disk_full_forecast(samples: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Days until each drive is full, from the straight line through its recent use."""
    at = to_datetime(as_of)
    recent = samples.where((F.col("sampled_at") > ts_lit(at - dt.timedelta(days=days))) & (F.col("sampled_at") <= ts_lit(at)))
    recent = recent.where("total_gb > 0 and used_gb is not null").select("host", "drive", "sampled_at", "total_gb", "used_gb").distinct()
    slope = F.regr_slope(F.col("used_gb").cast("double"), seconds_between(F.col("sampled_at"), ts_lit(at)) / 86_400)
    drives = recent.groupBy("host", "drive").agg(
        F.count("*").alias("samples"), F.max_by("total_gb", "sampled_at").alias("total_gb"), F.max_by("used_gb", "sampled_at").alias("used_gb"),
        slope.alias("_slope"))
    growth = F.when(F.abs("_slope") < 1e-6, F.lit(0.0)).otherwise(F.col("_slope"))
    left = F.when(F.col("growth_gb_per_day") > 0, (F.col("total_gb") - F.col("used_gb")) / F.col("growth_gb_per_day"))
    return drives.select("host", "drive", "samples", "total_gb", "used_gb", growth.alias("growth_gb_per_day")).withColumn("days_left", left)


def status_timeline(runs: DataFrame, status_events: DataFrame, start, end) -> DataFrame:
    """How many runs stood in each status at every full hour of ``[start, end]``.

    Of a run's changes between two full hours only the last one counts. It adds
    one to its status and takes one from the status before; running totals over
    the hours then give the counts.
    """
    hour = dt.timedelta(hours=1)
    first, last = (to_datetime(t).replace(minute=0, second=0, microsecond=0) for t in (start, end))
    first += hour * (first < to_datetime(start))
    known = runs.groupBy("run_id").agg(F.min(F.coalesce("created_at", "scheduled_at")).alias("at"))
    events = status_events.select("run_id", "status", F.col("changed_at").alias("at"), "seq").join(known.select("run_id"), "run_id", "left_semi")
    begun = known.union(events.groupBy("run_id").agg(F.min("at").alias("at"))).groupBy("run_id").agg(F.min("at").alias("at"))
    changes = begun.select("run_id", F.lit("R").alias("status"), "at", F.lit(None).cast("int").alias("seq")).union(events)
    full = F.date_trunc("hour", F.col("at") + F.expr("INTERVAL 1 HOUR") - F.expr("INTERVAL 1 MICROSECOND"))
    held = changes.withColumn("hour", F.greatest(full, ts_lit(first))).where(F.col("hour") <= ts_lit(last)).groupBy("run_id", "hour").agg(
        F.max_by("status", F.struct("at", "seq")).alias("status"))
    before = F.lag("status").over(Window.partitionBy("run_id").orderBy("hour"))
    steps = held.withColumn("before", before).select("hour", F.explode(F.array(
        F.struct("status", F.lit(1).alias("n")), F.struct(F.col("before").alias("status"), F.lit(-1).alias("n")))).alias("s"))
    sums = steps.where("s.status is not null").groupBy("s.status", "hour").agg(F.sum("s.n").alias("n"))
    hours = Window.partitionBy("status").orderBy("hour")  # at most one row for each hour
    levels = sums.select("status", "hour", F.sum("n").over(hours).alias("runs"), F.coalesce(F.lead("hour").over(hours), ts_lit(last + hour)).alias("next"))
    return levels.where("runs > 0").select(
        F.explode(F.sequence("hour", F.col("next") - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))).alias("hour"), "status", "runs")
