"""Dashboard jobs over runs and executions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import monitoring
from cadence.plans.common import DEFAULT_AS_OF, canonical_sql, table, utc


def hourly_status_board(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, radius_hours: float = 12) -> DataFrame:
    """Flagship board: runs per hour and status within ``radius_hours`` of ``as_of``."""
    return monitoring.hourly_status_board(table(spark, root, "runs"), as_of, dt.timedelta(hours=radius_hours))


HOURLY_STATUS_BOARD_SQL = f"""
WITH r AS (
  SELECT DISTINCT run_id, {canonical_sql()} AS status, {utc('scheduled_at')} AS scheduled_at
  FROM runs
  WHERE {utc('scheduled_at')} BETWEEN TIMESTAMP '2025-05-02 12:00:00' AND TIMESTAMP '2025-05-03 12:00:00'
), c AS (
  SELECT date_trunc('hour', scheduled_at) AS h, status, count(*) AS cnt FROM r GROUP BY 1, 2
)
SELECT strftime(h, '%Y-%m-%d %H') AS hour, status, cnt,
       CAST(sum(cnt) OVER (PARTITION BY h) AS BIGINT) AS total_cnt
FROM c ORDER BY hour, status
"""


def hourly_status_counts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, start=None, end=None,
                         statuses=None) -> DataFrame:
    """Status chart data; the range defaults to the day before to the day after ``as_of``."""
    if start is None or end is None:
        start, end = monitoring.default_chart_range(as_of)
    return monitoring.hourly_status_counts(table(spark, root, "runs"), start, end, statuses)


HOURLY_STATUS_COUNTS_SQL = f"""
WITH r AS (
  SELECT DISTINCT run_id, {canonical_sql()} AS status, {utc('scheduled_at')} AS scheduled_at
  FROM runs
  WHERE {utc('scheduled_at')} BETWEEN TIMESTAMP '2025-05-02 00:00:00' AND TIMESTAMP '2025-05-04 23:59:00'
)
SELECT date_trunc('hour', scheduled_at) AS hour, status, count(*) AS cnt
FROM r GROUP BY 1, 2
"""


def run_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct runs per canonical status over the whole run table."""
    return monitoring.run_status_counts(table(spark, root, "runs"))


RUN_STATUS_COUNTS_SQL = f"""
WITH r AS (SELECT DISTINCT run_id, {canonical_sql()} AS status FROM runs)
SELECT status, count(*) AS runs FROM r GROUP BY status ORDER BY runs DESC, status
"""


def execution_state_counts(spark: SparkSession, root: str) -> DataFrame:
    """Executions per non-NULL state, largest first."""
    return monitoring.status_counts(table(spark, root, "executions"), "state", "executions")


EXECUTION_STATE_COUNTS_SQL = """
SELECT state, count(*) AS executions FROM executions WHERE state IS NOT NULL
GROUP BY state ORDER BY executions DESC, state
"""


def approx_daily_active_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct launched tasks per day."""
    return monitoring.approx_daily_active_tasks(table(spark, root, "runs"))
