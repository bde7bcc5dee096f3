"""Execution KPI jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import executions as ex
from cadence.plans.common import DEFAULT_AS_OF, table, utc

_FINISHED = f"""ended_at IS NOT NULL AND {utc('ended_at')} <= TIMESTAMP '2025-05-03 00:00:00'
      AND ended_at >= started_at"""


def _within(days: int, offset: int = 0) -> str:
    return (f"{utc('started_at')} > TIMESTAMP '2025-05-03 00:00:00' - INTERVAL {days + offset} DAY "
            f"AND {utc('started_at')} <= TIMESTAMP '2025-05-03 00:00:00' - INTERVAL {offset} DAY")


def average_duration(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, periods=(7, 30)) -> DataFrame:
    """Mean execution minutes over each trailing period."""
    return ex.average_duration(table(spark, root, "executions"), as_of, periods)


AVERAGE_DURATION_SQL = f"""
WITH e AS (SELECT * FROM executions WHERE {_FINISHED}),
p AS (SELECT * FROM (VALUES (7), (30)) t(days))
SELECT CAST(p.days AS INTEGER) AS days, count(e.run_id) AS executions,
       avg(epoch_us(e.ended_at) - epoch_us(e.started_at)) / 60e6 AS avg_minutes
FROM p LEFT JOIN e ON {utc('e.started_at')} > TIMESTAMP '2025-05-03 00:00:00' - p.days * INTERVAL 1 DAY
                  AND {utc('e.started_at')} <= TIMESTAMP '2025-05-03 00:00:00'
GROUP BY p.days
"""


def average_throughput(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 30,
                       business_days: bool = False) -> DataFrame:
    """Finished executions per day and week, and the change from the previous period."""
    return ex.average_throughput(table(spark, root, "executions"), as_of, days, business_days)


AVERAGE_THROUGHPUT_SQL = f"""
WITH c AS (
  SELECT count(*) FILTER (WHERE {_within(30)}) AS finished,
         count(*) FILTER (WHERE {_within(30, 30)}) AS previous_finished
  FROM executions WHERE {_FINISHED}
)
SELECT finished, finished / 30.0 AS per_day, finished / 30.0 * 7 AS per_week, previous_finished,
       CASE WHEN previous_finished <> 0
            THEN (finished - previous_finished) / CAST(previous_finished AS DOUBLE) * 100 END AS change_pct
FROM c
"""


def department_counts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Finished executions per department over a trailing period."""
    return ex.department_counts(table(spark, root, "executions"), as_of, days)


DEPARTMENT_COUNTS_SQL = f"""
SELECT department, count(*) AS executions FROM executions
WHERE {_FINISHED} AND {_within(30)}
GROUP BY department ORDER BY executions DESC, department NULLS FIRST
"""


def start_delay_by_task(spark: SparkSession, root: str, late_seconds: float = 60) -> DataFrame:
    """Start delay of executions against their planned launch, per task."""
    return ex.start_delay_by_task(table(spark, root, "executions"), table(spark, root, "runs"), late_seconds)


START_DELAY_BY_TASK_SQL = """
WITH r AS (SELECT DISTINCT run_id, scheduled_at FROM runs),
d AS (
  SELECT e.task_name, epoch_us(e.started_at) - epoch_us(r.scheduled_at) AS delay
  FROM executions e JOIN r USING (run_id)
)
SELECT task_name, count(*) AS executions, avg(delay) / 1e6 AS avg_delay_s, max(delay) / 1e6 AS max_delay_s,
       count(*) FILTER (WHERE delay > 60000000) AS late
FROM d GROUP BY task_name
"""


def duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90 and p99 execution seconds per task."""
    return ex.duration_quantiles(table(spark, root, "executions"))


def running_executions(spark: SparkSession, root: str) -> DataFrame:
    """Executions in progress with process id and resource use."""
    return ex.running_detail(table(spark, root, "executions"))


RUNNING_EXECUTIONS_SQL = """
SELECT run_id, task_name, pid, mem_pct, cpu_pct FROM executions WHERE state = 'running'
"""


def execution_failure_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of failed and killed executions per task and start day, for the error chart."""
    return ex.failure_rate(table(spark, root, "executions"))


EXECUTION_FAILURE_RATE_SQL = f"""
SELECT task_name, CAST({utc('started_at')} AS DATE) AS day, count(*) AS executions,
       count(*) FILTER (WHERE state IN ('failed', 'killed')) AS failed,
       count(*) FILTER (WHERE state IN ('failed', 'killed')) * 100.0 / count(*) AS failure_pct
FROM executions GROUP BY 1, 2
"""


def hourly_concurrency(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Executions running at the same time, per hour: peak and average."""
    return ex.hourly_concurrency(table(spark, root, "executions"), as_of)


HOURLY_CONCURRENCY_SQL = f"""
WITH e AS (
  SELECT {utc('started_at')} AS s, least(TIMESTAMP '2025-05-03 00:00:00', CASE
           WHEN ended_at IS NOT NULL THEN {utc('ended_at')}
           WHEN state = 'running' THEN TIMESTAMP '2025-05-03 00:00:00' END) AS t
  FROM executions WHERE ended_at IS NOT NULL OR state = 'running'
),
h AS (
  SELECT s, t, unnest(generate_series(date_trunc('hour', s), date_trunc('hour', t - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour
  FROM e WHERE t > s
),
inside AS (SELECT hour, s, greatest(s, hour) AS a, least(t, hour + INTERVAL 1 HOUR) AS b FROM h),
moves AS (SELECT hour, a AS moment, 1 AS n FROM inside UNION ALL SELECT hour, b, -1 FROM inside),
levels AS (SELECT hour, sum(n) OVER (PARTITION BY hour ORDER BY moment) AS level FROM moves),
peaks AS (SELECT hour, max(level) AS peak FROM levels GROUP BY 1)
SELECT hour, count(*) FILTER (WHERE s >= hour) AS started, CAST(any_value(peak) AS BIGINT) AS peak_running,
       sum(epoch_us(b) - epoch_us(a)) / 3600e6 AS avg_running
FROM inside JOIN peaks USING (hour) GROUP BY 1
"""
