"""Run monitoring aggregates: hourly status boards and status counts.

Counts are over distinct runs: rows of overlapping extracts repeat a run as
an identical copy, so ``(run_id, status, hour)`` is de-duplicated with a
map-side partial aggregate before anything is counted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.status import canonical_status
from cadence.functions.timefmt import HOUR_PATTERN, date_lit, to_datetime, ts_lit


# Partition column of the day-partitioned run layout (see write_runs_by_day).
DAY_PARTITION = "run_day"


def filter_between(df: DataFrame, column: str, start, end) -> DataFrame:
    """Rows with ``column`` in the closed range ``[start, end]``; reversed gives none.

    On a table partitioned by ``run_day`` the matching day range is added
    as well, so whole day folders are skipped before any file is opened.
    """
    cond = F.col(column).between(ts_lit(start), ts_lit(end))
    if DAY_PARTITION in df.columns:
        lo, hi = to_datetime(start).date(), to_datetime(end).date()
        cond = cond & F.col(DAY_PARTITION).between(date_lit(lo), date_lit(hi))
    return df.filter(cond)


def filter_around(df: DataFrame, column: str, as_of, radius: dt.timedelta) -> DataFrame:
    """Rows with ``column`` in ``[as_of - radius, as_of + radius]``."""
    at = to_datetime(as_of)
    return filter_between(df, column, at - radius, at + radius)


def filter_status(df: DataFrame, column: str, statuses: Sequence[str] | None) -> DataFrame:
    """IN-list filter; an empty or absent list means no filter."""
    return df.filter(F.col(column).isin(list(statuses))) if statuses else df


def _distinct_runs(runs: DataFrame) -> DataFrame:
    """``run_id, status (canonical), scheduled_at`` once per run."""
    return runs.select(
        "run_id", canonical_status(F.col("status")).alias("status"), "scheduled_at"
    ).distinct()


def hourly_status_counts(
    runs: DataFrame,
    start,
    end,
    statuses: Sequence[str] | None = None,
) -> DataFrame:
    """Distinct runs per hour and canonical status for ``scheduled_at`` in ``[start, end]``.

    ``statuses`` are compared with the canonical code; empty means all.
    Empty buckets are absent; edge hours are partial.
    """
    chosen = filter_between(runs, "scheduled_at", start, end)
    runs_once = filter_status(_distinct_runs(chosen), "status", statuses)
    return runs_once.groupBy(
        F.date_trunc("hour", "scheduled_at").alias("hour"), "status"
    ).agg(F.count("*").alias("cnt"))


def default_chart_range(as_of) -> tuple[dt.datetime, dt.datetime]:
    """The day before ``as_of``'s date at 00:00:00 to the day after at 23:59:00."""
    day = to_datetime(as_of).date()
    start = dt.datetime.combine(day - dt.timedelta(days=1), dt.time(0, 0, 0))
    end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(23, 59, 0))
    return start, end


def hourly_totals(counts: DataFrame) -> DataFrame:
    """Second-level aggregate: the counts summed per hour."""
    return counts.groupBy("hour").agg(F.sum("cnt").alias("total_cnt"))


def hourly_status_board(runs: DataFrame, as_of, radius: dt.timedelta = dt.timedelta(hours=12)) -> DataFrame:
    """Hour x status counts around ``as_of``, each row carrying its hour's total.

    One scan and one aggregate: the hour total is a window sum over the
    small aggregated result, partitioned by hour, instead of a second
    aggregate joined back. ``hour`` is ``yyyy-MM-dd HH`` text.
    """
    at = to_datetime(as_of)
    return board_of_counts(hourly_status_counts(runs, at - radius, at + radius))


def board_of_counts(counts: DataFrame) -> DataFrame:
    """Counts per hour and status as a board: with each hour's total, in hour and status order."""
    total = F.sum("cnt").over(Window.partitionBy("hour"))
    return (
        counts.select(
            F.date_format("hour", HOUR_PATTERN).alias("hour"), "status", "cnt",
            total.cast("bigint").alias("total_cnt"),
        )
        .orderBy("hour", "status")
    )


def run_status_counts(runs: DataFrame) -> DataFrame:
    """Distinct runs per canonical status, largest first."""
    runs_once = runs.select("run_id", canonical_status(F.col("status")).alias("status")).distinct()
    return (
        runs_once.groupBy("status").agg(F.count("*").alias("runs"))
        .orderBy(F.desc("runs"), F.asc("status"))
    )


def status_counts(df: DataFrame, column: str, name: str = "count") -> DataFrame:
    """Rows per non-NULL value of ``column``, largest first, ties by value."""
    return (
        df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias(name))
        .orderBy(F.desc(name), F.asc(column))
    )


def approx_daily_active_tasks(runs: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct task names per day among launched runs (I, S, E or K).

    A HyperLogLog sketch per day is merged across partitions, so no day's
    names are ever gathered in one place.
    """
    launched = runs.filter(canonical_status(F.col("status")).isin("I", "S", "E", "K"))
    return launched.groupBy(F.to_date("scheduled_at").alias("day")).agg(
        F.approx_count_distinct("task_name", relative_error).cast("double").alias("tasks")
    )
