"""Cron tasks: expansion into firing minutes, diagnostics and next launches.

Each rule is parsed once per row into sorted value arrays (see
``cadence.functions.cron``); expansion then explodes only the matching days
and the firing minutes of a day, never every minute of the range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions import cron as cronf
from cadence.functions.text import contains_pattern
from cadence.functions.timefmt import COMPACT_PATTERN, date_lit, to_datetime, ts_lit

# A satisfiable rule fires within eight years (a 29 February rule skips a
# century year that is not a leap year); the next-launch search stops there.
SEARCH_HORIZON_DAYS = 8 * 366 + 31


def _parsed(cron_tasks: DataFrame) -> DataFrame:
    return cronf.with_parsed_cron(cron_tasks, "cron", "_rule")


# The parse is a deep expression. A Filter on any of its results would be
# pushed down through the parse stages, copying the whole parse into the
# predicate; so would the non-empty filter Spark infers under an inner
# explode. The operators below therefore never filter on parsed values:
# they explode with ``explode_outer`` and drop the NULL rows of unusable
# rules or non-matching days by the generated column, which stays put.


def _spread(df: DataFrame) -> DataFrame:
    """Round-robin the small task table over every core before a large fan-out."""
    spark = df.sparkSession
    return df.repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))))


def _fire(parsed: DataFrame, lo: dt.datetime, hi: dt.datetime, keep: tuple[str, ...]) -> DataFrame:
    """Firings in ``(lo, hi]`` of parsed task rows (column ``_rule``)."""
    rule = F.col("_rule")
    candidate_days = F.sequence(date_lit(lo.date()), date_lit(hi.date()))
    days = F.when(rule["state"] == cronf.OK, F.filter(candidate_days, lambda d: cronf.day_matches(d, rule)))
    by_day = (
        parsed.withColumn("_day", F.explode_outer(days))
        .filter(F.col("_day").isNotNull())
        .withColumn("_minute", F.explode_outer(rule["minute_of_day"]))
        .filter(F.col("_minute").isNotNull())
    )
    launch = F.timestamp_seconds(
        F.unix_date("_day").cast("bigint") * 86400 + F.col("_minute").cast("bigint") * 60
    )
    out = by_day.withColumn("launch_at", launch).filter(
        (F.col("launch_at") > ts_lit(lo)) & (F.col("launch_at") <= ts_lit(hi))
    )
    return out.select("task_name", "cron", "launch_at", *keep)


def _diagnose(parsed: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Diagnostics of the unusable rules among parsed task rows."""
    only_bad = F.when(F.col("_rule.state") != cronf.OK, F.array(cronf.diagnostic(F.col("cron"), F.col("_rule"))))
    out = parsed.select("task_name", "cron", *keep, F.explode_outer(only_bad).alias("diagnostic"))
    return out.filter(F.col("diagnostic").isNotNull())


def _check_order(start, end) -> tuple[dt.datetime, dt.datetime]:
    lo, hi = to_datetime(start), to_datetime(end)
    if hi < lo:
        raise ValueError("end is before start")
    return lo, hi


def expand_cron(
    cron_tasks: DataFrame,
    start: str | dt.datetime,
    end: str | dt.datetime,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per task row and firing minute ``t`` with ``start < t <= end``.

    Output: ``task_name, cron, launch_at`` plus ``keep`` columns. Unusable
    rules give no rows; repeated task rows give repeated rows. Only the
    matching days are exploded, then the firing minutes of a day.
    """
    lo, hi = _check_order(start, end)
    parsed = _spread(_parsed(cron_tasks.select("task_name", "cron", *keep)))
    return _fire(parsed, lo, hi, keep)


def audit_cron(cron_tasks: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per task row whose rule is missing, malformed or never fires."""
    return _diagnose(_parsed(cron_tasks.select("task_name", "cron", *keep)), keep)


# First search tier for next firings, in days; most rules fire within it.
FIRST_TIER_DAYS = 35


def _first_day(lo: Column, first: int, last: int, rule: Column) -> Column:
    days = F.sequence(F.date_add(lo, first), F.date_add(lo, last))
    return F.try_element_at(F.filter(days, lambda d: cronf.day_matches(d, rule)), F.lit(1))


def next_cron_launch(cron_tasks: DataFrame, as_of: str | dt.datetime, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each task row's first firing minute strictly after ``as_of``, however far ahead.

    Computed per row with array functions, with no launch rows generated: a
    firing later today if there is one, else the first matching day of the
    next year at its first minute, else (29 February rules) the first one up
    to the point where every cron pattern repeats. Unusable rules give NULL.
    ``keep`` names further task columns to carry along.
    """
    at = to_datetime(as_of)
    today = at.date()
    second_now = at.hour * 3600 + at.minute * 60 + at.second + at.microsecond / 1e6
    rule = F.col("_rule")
    today_lit = date_lit(today)
    later_today = F.try_element_at(
        F.filter(rule["minute_of_day"], lambda m: m * 60 > F.lit(second_now)), F.lit(1)
    )
    fires_today = cronf.day_matches(today_lit, rule) & later_today.isNotNull()
    # Tiers of five weeks, a year and the repeat horizon; coalesce stops at
    # the first tier that finds a day.
    later = F.coalesce(
        _first_day(today_lit, 1, FIRST_TIER_DAYS, rule),
        _first_day(today_lit, FIRST_TIER_DAYS + 1, 366, rule),
        _first_day(today_lit, 367, SEARCH_HORIZON_DAYS, rule),
    )
    first_minute = F.try_element_at(rule["minute_of_day"], F.lit(1))
    day = F.when(fires_today, today_lit).otherwise(later)
    minute = F.when(fires_today, later_today).otherwise(first_minute)
    launch = F.timestamp_seconds(
        F.unix_date(day).cast("bigint") * 86400 + minute.cast("bigint") * 60
    )
    return _parsed(cron_tasks).select(
        "task_name",
        "cron",
        F.when(rule["state"] == cronf.OK, launch).alias("next_launch_at"),
        *keep,
    )


def _matching_active(cron_tasks: DataFrame, name, requestor, modifier) -> DataFrame:
    cond = F.col("use_flag") == "Y"
    for column, pattern in (("task_name", name), ("requestor", requestor), ("modifier", modifier)):
        if pattern:
            cond = cond & F.coalesce(contains_pattern(F.col(column), pattern), F.lit(False))
    return cron_tasks.filter(cond)


def search_cron_tasks(
    cron_tasks: DataFrame,
    name: str | None = None,
    requestor: str | None = None,
    modifier: str | None = None,
) -> DataFrame:
    """Active tasks (flag exactly 'Y') whose given fields contain the given patterns, by name.

    Each pattern matches as SQL ``LIKE '%p%'``: case-sensitive, ``%`` and
    ``_`` stay wildcards, a backslash is an ordinary character and a NULL
    column never matches. Empty or absent patterns are skipped.
    """
    return _matching_active(cron_tasks, name, requestor, modifier).orderBy("task_name")


def _check_range(start, end) -> tuple[dt.datetime, dt.datetime] | None:
    if start in (None, "") or end in (None, ""):
        return None
    lo = dt.datetime.strptime(str(start), "%Y%m%d%H%M%S")
    hi = dt.datetime.strptime(str(end), "%Y%m%d%H%M%S")
    if hi < lo:
        raise ValueError("end is before start")
    return lo, hi


def list_cron_launches(
    cron_tasks: DataFrame,
    name: str | None = None,
    requestor: str | None = None,
    modifier: str | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Search active tasks, then list their launches or diagnostics in a range.

    ``start`` and ``end`` are ``yyyyMMddHHmmss`` text and count only when both
    are given. With a range: one row per firing (``launch`` as
    ``yyyyMMddHHmmss``) or one row whose ``launch`` is the diagnostic of an
    unusable rule. Without: one row per task with NULL ``launch``. Ordered by
    task name, then launch.
    """
    window = _check_range(start, end)
    if not (name or requestor or modifier) and window is None:
        raise ValueError("give at least one pattern or a range")
    found = _matching_active(cron_tasks, name, requestor, modifier)
    cols = ("requestor", "modifier")
    if window is None:
        out = found.select("task_name", *cols, F.lit(None).cast("string").alias("launch"))
    else:
        lo, hi = window
        # Both branches read the same spread of parsed rules, so the shuffle
        # (and the parse before it) is computed once and reused.
        parsed = _spread(_parsed(found.select("task_name", "cron", *cols)))
        fired = _fire(parsed, lo, hi, cols).select(
            "task_name", *cols, F.date_format("launch_at", COMPACT_PATTERN).alias("launch")
        )
        bad = _diagnose(parsed, cols).select("task_name", *cols, F.col("diagnostic").alias("launch"))
        out = fired.unionByName(bad)
    return out.orderBy("task_name", "launch")


def forecast_cron_load(cron_tasks: DataFrame, start, end) -> DataFrame:
    """Firings and distinct firing task names per hour for active tasks over ``(start, end]``."""
    active = cron_tasks.filter(F.col("use_flag") == "Y")
    fired = expand_cron(active, start, end)
    return fired.groupBy(F.date_trunc("hour", "launch_at").alias("hour")).agg(
        F.count("*").alias("launches"), F.count_distinct("task_name").alias("tasks")
    )
