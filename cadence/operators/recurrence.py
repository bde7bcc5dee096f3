"""Calendar rules expanded into launch times.

A rule launches once per matching day, at its time of day, inside its
inclusive date range. The day sequence is clamped to the optional window
before it is generated, because a later filter does not shrink a generator.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions import rules
from cadence.functions.timefmt import at_second_of_day, date_lit, to_date, to_datetime, ts_lit

# A satisfiable calendar pattern repeats within eight years (29 February
# rules skip a century year that is not a leap year), so the search for the
# next launch never needs to look further than this many days ahead.
SEARCH_HORIZON_DAYS = 8 * 366 + 31


def normalize_rules(schedules: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rule table: time parts, ``time_valid`` and integer list arrays.

    ``keep`` names further schedule columns to carry along.
    """
    base = ["schedule_id", "task_name", "start_date", "end_date", "frequency"]
    typed = [c.alias(n) for n, c in rules.normalized_columns(schedules).items()]
    return schedules.select(*base, *typed, *keep)


def _spread(df: DataFrame) -> DataFrame:
    """Spread a small rule table over every core before a large fan-out.

    Round-robin keeps the spread even when one rule or name dominates; an
    explicit partition count is kept as is by adaptive execution.
    """
    spark = df.sparkSession
    return df.repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))))


def _launch_second() -> Column:
    return F.col("hour") * 3600 + F.col("minute") * 60 + F.col("second")


def _clamp(day: Column, bound: Column, pick) -> Column:
    """``pick(day, bound)`` that stays NULL when ``day`` is NULL.

    ``greatest`` and ``least`` skip NULL arguments, which would turn a rule
    without a start or end date into one that has the window's bound.
    """
    return F.when(day.isNotNull(), pick(day, bound))


def _bounds(from_day, to_day) -> tuple[Column, Column]:
    lo, hi = F.col("start_date"), F.col("end_date")
    if from_day is not None:
        lo = _clamp(lo, date_lit(from_day), F.greatest)
    if to_day is not None:
        hi = _clamp(hi, date_lit(to_day), F.least)
    return lo, hi


def _matches(day: Column) -> Column:
    return rules.day_matches(
        day, F.col("frequency"), F.col("months"), F.col("weekdays"), F.col("days_of_month")
    )


def expand_schedules(
    schedules: DataFrame,
    from_day: str | dt.date | None = None,
    to_day: str | dt.date | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per rule row and launch: ``schedule_id, task_name, launch_at``.

    Daily, weekly and monthly rules are expanded in one pass. ``keep`` names
    further schedule columns to carry along.
    """
    typed = normalize_rules(schedules, keep)
    lo, hi = _bounds(from_day, to_day)
    days = F.when(
        F.col("time_valid") & lo.isNotNull() & hi.isNotNull() & (lo <= hi),
        F.sequence(lo, hi),
    )
    exploded = _spread(typed.filter(F.col("time_valid"))).withColumn("_day", F.explode(days))
    return exploded.filter(_matches(F.col("_day"))).select(
        "schedule_id",
        "task_name",
        at_second_of_day(F.col("_day"), _launch_second()).alias("launch_at"),
        *keep,
    )


def expand_daily(schedules: DataFrame, from_day=None, to_day=None) -> DataFrame:
    """Launches of the daily rules (frequency 'daily' or NULL) only."""
    daily = schedules.filter(F.col("frequency").isNull() | (F.col("frequency") == "daily"))
    return expand_schedules(daily, from_day, to_day)


def expand_weekly(schedules: DataFrame, from_day=None, to_day=None) -> DataFrame:
    """Launches of the weekly rules only; a weekly rule without weekdays gives none."""
    return expand_schedules(schedules.filter(F.col("frequency") == "weekly"), from_day, to_day)


def expand_monthly(schedules: DataFrame, from_day=None, to_day=None) -> DataFrame:
    """Launches of the monthly rules only; without days of the month, the 1st."""
    return expand_schedules(schedules.filter(F.col("frequency") == "monthly"), from_day, to_day)


def launch_days(from_day=None, to_day=None) -> Column:
    """Array of matching days of each typed rule (ascending), NULL when none can exist."""
    lo, hi = _bounds(from_day, to_day)
    days = F.when(
        F.col("time_valid") & lo.isNotNull() & hi.isNotNull() & (lo <= hi),
        F.sequence(lo, hi),
    )
    return F.filter(days, _matches)


# First search tier for next launches: any weekly rule, and most monthly
# ones, launch within this many days.
FIRST_TIER_DAYS = 35


def _first_matching_day(lo: Column, end: Column) -> Column:
    """First day in ``[lo, end]`` on which the typed rule launches, NULL if none.

    The search runs in tiers (five weeks, one year, the repeat horizon);
    ``coalesce`` stops at the first tier that finds a day, so most rules
    never build more than a five-week array.
    """

    def tier(first: int, last: int) -> Column:
        a = F.date_add(lo, first)
        b = _clamp(end, F.date_add(lo, last), F.least)
        days = F.when(a <= b, F.sequence(a, b))
        return F.try_element_at(F.filter(days, _matches), F.lit(1))

    return F.coalesce(
        tier(0, FIRST_TIER_DAYS - 1), tier(FIRST_TIER_DAYS, 366), tier(367, SEARCH_HORIZON_DAYS)
    )


def next_schedule_launch(schedules: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Each rule's earliest launch at or after ``as_of``; NULL when none is left.

    Computed per rule row with array functions, so no launch rows are
    generated. If the first launch day is today but its time has passed,
    the search starts again from tomorrow.
    """
    at = to_datetime(as_of)
    today = at.date()
    second_now = at.hour * 3600 + at.minute * 60 + at.second + at.microsecond / 1e6
    typed = normalize_rules(schedules)
    start = _clamp(F.col("start_date"), date_lit(today), F.greatest)
    end = F.col("end_date")
    sec = _launch_second()
    usable = F.col("time_valid") & start.isNotNull() & end.isNotNull()
    first = _first_matching_day(start, end)
    passed_today = (first == date_lit(today)) & (sec < F.lit(second_now))
    day = F.when(passed_today, _first_matching_day(F.date_add(start, 1), end)).otherwise(first)
    return typed.select(
        "schedule_id",
        "task_name",
        F.when(usable & day.isNotNull(), at_second_of_day(day, sec)).alias("next_launch_at"),
    )


def forecast_calendar_load(schedules: DataFrame, from_day, to_day) -> DataFrame:
    """Launches and distinct task names per hour over a window of days."""
    launches = expand_schedules(schedules, from_day, to_day)
    return (
        launches.groupBy(F.date_trunc("hour", "launch_at").alias("hour"))
        .agg(F.count("*").alias("launches"), F.count_distinct("task_name").alias("tasks"))
    )


def reconcile_runs_with_rules(schedules: DataFrame, runs: DataFrame, from_day, to_day) -> DataFrame:
    """Launch slots over a window that are missing, unexpected or doubled.

    Expected slots ``(schedule_id, launch_at)`` come from the rules; runs
    count with ``scheduled_at`` on a day of the window (the day predicate is
    a range on the raw column, so it reaches the scan). One row per slot
    that is expected without a run, has runs without being expected, or has
    more than one distinct ``run_id``.
    """
    lo, hi = to_date(from_day), to_date(to_day)
    expected = expand_schedules(schedules, lo, hi).select(
        "schedule_id", F.col("launch_at").alias("scheduled_at"), F.lit(True).alias("expected")
    )
    start = dt.datetime.combine(lo, dt.time())
    stop = dt.datetime.combine(hi + dt.timedelta(days=1), dt.time())
    in_window = runs.filter((F.col("scheduled_at") >= ts_lit(start)) & (F.col("scheduled_at") < ts_lit(stop)))
    actual = in_window.groupBy("schedule_id", "scheduled_at").agg(F.count_distinct("run_id").alias("run_count"))
    joined = actual.join(expected, ["schedule_id", "scheduled_at"], "full_outer")
    out = joined.select(
        "schedule_id", "scheduled_at",
        F.coalesce(F.col("expected"), F.lit(False)).alias("expected"),
        F.coalesce(F.col("run_count"), F.lit(0)).cast("bigint").alias("run_count"),
    )
    return out.filter(~F.col("expected") | (F.col("run_count") != 1))
