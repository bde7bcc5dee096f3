"""Work items and notifications for the dashboard lists and calendars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.timefmt import DAY_PATTERN, date_lit, to_datetime
from cadence.operators.search import filter_facets


def work_item_list(work_items: DataFrame, owner="all", category="all", state="all") -> DataFrame:
    """Work items filtered by owner, category and state; 'all' switches a facet off."""
    return filter_facets(work_items, owner=owner, category=category, state=state)


def open_item_calendar(work_items: DataFrame, owner=None) -> DataFrame:
    """Calendar entries for items still running or waiting, coloured blue."""
    items = filter_facets(work_items, owner=owner).filter(F.col("state").isin("running", "waiting"))
    return items.select(
        "item_id", "title", F.col("start_date").alias("start"), F.col("due_date").alias("end"),
        F.lit("blue").alias("color"),
    )


def calendar_window(work_items: DataFrame, as_of, days: int = 15) -> DataFrame:
    """Items whose span overlaps ``date(as_of) ± days``; a missing or early end lasts one day."""
    today = to_datetime(as_of).date()
    lo, hi = today - dt.timedelta(days=days), today + dt.timedelta(days=days)
    end = F.when(
        F.col("due_date").isNull() | (F.col("due_date") < F.col("start_date")), F.col("start_date")
    ).otherwise(F.col("due_date"))
    items = work_items.withColumn("end_date", end)
    return items.filter((F.col("start_date") <= date_lit(hi)) & (F.col("end_date") >= date_lit(lo))).select(
        "item_id", "title", "start_date", "end_date", "state"
    )


def notification_feed(notifications: DataFrame, category="all", state="all") -> DataFrame:
    """Alerts filtered by category and read state, newest first (ties by id, descending)."""
    return filter_facets(notifications, category=category, state=state).orderBy(
        F.desc("occurred_at"), F.desc("notification_id")
    )


# Title of a daily alert-count calendar entry: a Korean "alerts: N items" label.
DAILY_TITLE_PREFIX = "알림: "
DAILY_TITLE_SUFFIX = " 건"


def daily_notification_counts(notifications: DataFrame) -> DataFrame:
    """Alert counts per day as all-day, red calendar entries, over every alert."""
    per_day = notifications.groupBy(F.to_date("occurred_at").alias("_d")).agg(F.count("*").alias("count"))
    return per_day.select(
        F.date_format("_d", DAY_PATTERN).alias("day"), "count",
        F.concat(F.lit(DAILY_TITLE_PREFIX), F.col("count").cast("string"), F.lit(DAILY_TITLE_SUFFIX)).alias("title"),
        F.lit(True).alias("all_day"), F.lit("red").alias("color"),
    )


def due_jobs(jobs: DataFrame, as_of) -> DataFrame:
    """Jobs whose next launch (epoch seconds, with fractions) is at or before ``as_of``."""
    at = to_datetime(as_of)
    epoch = (at - dt.datetime(1970, 1, 1)).total_seconds()
    micros = F.round(F.col("next_run_epoch") * 1_000_000).cast("bigint")
    found = jobs.filter(F.col("next_run_epoch").isNotNull() & (F.col("next_run_epoch") <= F.lit(epoch)))
    return found.select("job_id", "next_run_epoch", F.timestamp_micros(micros).alias("next_run_at"))


def next_run_time(jobs: DataFrame) -> DataFrame:
    """The smallest non-NULL next-run epoch (NULL if none) and how many jobs have one."""
    return jobs.agg(
        F.min("next_run_epoch").alias("next_run_epoch"),
        F.count("next_run_epoch").alias("jobs"),
    )
