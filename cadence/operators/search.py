"""Searches over runs and rules: optional predicates, day ranges, ordering and limits.

Every given parameter becomes a ``Column`` predicate on the raw column, so
it reaches the Parquet scan. Bad arguments raise ``ValueError`` before any
job starts.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.timefmt import MINUTE_PATTERN, SECOND_PATTERN, date_lit, ts_lit

_DAY = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def parse_day(text: str) -> dt.date:
    """``yyyy-MM-dd`` text to a date; anything else is an error."""
    if not _DAY.match(text):
        raise ValueError(f"not a yyyy-MM-dd day: {text!r}")
    try:
        return dt.date.fromisoformat(text)
    except ValueError as exc:
        raise ValueError(f"not a calendar day: {text!r}") from exc


def parse_limit(limit) -> int | None:
    """``'all'`` (None) or an integer row count; other text is an error."""
    if limit is None or (isinstance(limit, str) and limit.strip().lower() == "all"):
        return None
    if isinstance(limit, int) and not isinstance(limit, bool):
        return limit
    text = str(limit).strip()
    if re.fullmatch(r"[+-]?\d+", text):
        return int(text)
    raise ValueError(f"limit must be 'all' or an integer, not {limit!r}")


def limit_rows(df: DataFrame, key: str, limit="all") -> DataFrame:
    """All rows, or the ``n`` rows with the smallest ``key``, in ``key`` order; ``n <= 0`` gives none.

    Sort-then-limit is planned as a per-partition top-n followed by one
    small merge, never a full sort.
    """
    n = parse_limit(limit)
    if n is None:
        return df.orderBy(key)
    if n <= 0:
        return df.limit(0)
    return df.orderBy(key).limit(n)


def _given(value) -> bool:
    return value is not None and value != ""


def day_range(column: str, start_day: str | None, end_day: str | None) -> Column:
    """``column >= start_day 00:00`` and ``column < end_day + 1 day`` for the given ends."""
    cond = F.lit(True)
    if _given(start_day):
        cond = cond & (F.col(column) >= ts_lit(dt.datetime.combine(parse_day(start_day), dt.time())))
    if _given(end_day):
        after = parse_day(end_day) + dt.timedelta(days=1)
        cond = cond & (F.col(column) < ts_lit(dt.datetime.combine(after, dt.time())))
    return cond


def search_runs(
    runs: DataFrame,
    run_id=None,
    task_name: str | None = None,
    start_day: str | None = None,
    end_day: str | None = None,
    limit="all",
) -> DataFrame:
    """Run search: optional id, exact name and whole-day range, then limit by ``run_id``."""
    parse_limit(limit)
    cond = day_range("scheduled_at", start_day, end_day)
    if _given(run_id):
        cond = cond & (F.col("run_id") == F.lit(int(run_id)))
    if _given(task_name):
        cond = cond & (F.col("task_name") == F.lit(task_name))
    found = runs.filter(cond).select("run_id", "schedule_id", "task_name", "scheduled_at", "status")
    return limit_rows(found.distinct(), "run_id", limit)


def search_schedules(
    schedules: DataFrame,
    schedule_id=None,
    task_name: str | None = None,
    start_day: str | None = None,
    end_day: str | None = None,
    limit="all",
) -> DataFrame:
    """Rule search: optional id, exact name and whole-day range on ``updated_at``."""
    parse_limit(limit)
    cond = day_range("updated_at", start_day, end_day)
    if _given(schedule_id):
        cond = cond & (F.col("schedule_id") == F.lit(int(schedule_id)))
    if _given(task_name):
        cond = cond & (F.col("task_name") == F.lit(task_name))
    return limit_rows(schedules.filter(cond), "schedule_id", limit)


def run_json(found: DataFrame) -> DataFrame:
    """``run_id`` and one JSON object per run, NULL fields kept, times as text."""
    obj = F.struct(
        "run_id", "schedule_id", "task_name",
        F.date_format("scheduled_at", SECOND_PATTERN).alias("scheduled_at"), "status",
    )
    return found.select("run_id", F.to_json(obj, {"ignoreNullFields": "false"}).alias("json"))


def list_runs(
    runs: DataFrame,
    start=None,
    end=None,
    statuses: Sequence[str] | None = None,
    descending: bool = False,
) -> DataFrame:
    """Dashboard run listing in time order, with ``scheduled_text`` as ``yyyy-MM-dd HH:mm``.

    ``start`` and ``end`` are applied together, as a closed range;
    ``statuses`` filters stored codes exactly (empty means all).
    """
    cond = F.lit(True)
    if start is not None and end is not None:
        cond = F.col("scheduled_at").between(ts_lit(start), ts_lit(end))
    if statuses:
        cond = cond & F.col("status").isin(list(statuses))
    found = runs.filter(cond).select("run_id", "task_name", "scheduled_at", "status").distinct()
    order = [F.desc("scheduled_at"), F.desc("run_id")] if descending else [F.asc("scheduled_at"), F.asc("run_id")]
    return found.withColumn(
        "scheduled_text", F.date_format("scheduled_at", MINUTE_PATTERN)
    ).orderBy(*order)


def filter_facets(df: DataFrame, **facets) -> DataFrame:
    """Equality on each facet; ``None`` or ``'all'`` switches a facet off.

    A NULL column never matches a given value.
    """
    cond = F.lit(True)
    for column, value in facets.items():
        if value is not None and value != "all":
            cond = cond & F.coalesce(F.col(column) == F.lit(value), F.lit(False))
    return df.filter(cond)


def between_days(column: str, lo: dt.date, hi: dt.date) -> Column:
    """``column`` (a DATE) in ``[lo, hi]``."""
    return F.col(column).between(date_lit(lo), date_lit(hi))
