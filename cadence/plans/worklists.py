"""Work item and notification jobs for the dashboard lists and calendars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import worklists as wl
from cadence.plans.common import DEFAULT_AS_OF, table, utc


def work_item_list(spark: SparkSession, root: str, owner="all", category="all", state="all") -> DataFrame:
    """Work items filtered by owner, category and state."""
    return wl.work_item_list(table(spark, root, "work_items"), owner, category, state)


WORK_ITEM_LIST_SQL = "SELECT * FROM work_items"


def open_item_calendar(spark: SparkSession, root: str, owner=None) -> DataFrame:
    """Calendar entries for work items still running or waiting."""
    return wl.open_item_calendar(table(spark, root, "work_items"), owner)


OPEN_ITEM_CALENDAR_SQL = """
SELECT item_id, title, start_date AS start, due_date AS "end", 'blue' AS color
FROM work_items WHERE state IN ('running', 'waiting')
"""


def calendar_window(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 15) -> DataFrame:
    """Work items overlapping a window of days around ``as_of``."""
    return wl.calendar_window(table(spark, root, "work_items"), as_of, days)


CALENDAR_WINDOW_SQL = """
SELECT item_id, title, start_date, end_date, state FROM (
  SELECT *, CASE WHEN due_date IS NULL OR due_date < start_date THEN start_date ELSE due_date END AS end_date
  FROM work_items
) WHERE start_date <= DATE '2025-05-18' AND end_date >= DATE '2025-04-18'
"""


def notification_feed(spark: SparkSession, root: str, category="all", state="all") -> DataFrame:
    """Alerts filtered by category and read state, newest first."""
    return wl.notification_feed(table(spark, root, "notifications"), category, state)


NOTIFICATION_FEED_SQL = f"""
SELECT notification_id, category, title, body, state, {utc('occurred_at')} AS occurred_at
FROM notifications ORDER BY occurred_at DESC, notification_id DESC
"""


def daily_notification_counts(spark: SparkSession, root: str) -> DataFrame:
    """Alert counts per day as all-day calendar entries."""
    return wl.daily_notification_counts(table(spark, root, "notifications"))


DAILY_NOTIFICATION_COUNTS_SQL = f"""
SELECT strftime(CAST({utc('occurred_at')} AS DATE), '%Y-%m-%d') AS day, count(*) AS count,
       '알림: ' || CAST(count(*) AS VARCHAR) || ' 건' AS title, true AS all_day, 'red' AS color
FROM notifications GROUP BY 1
"""
