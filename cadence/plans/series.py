"""Jobs over time series: host outages, execution peaks, filled samples, failure streaks, forecasts, replays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import series
from cadence.plans.common import DEFAULT_AS_OF, table, utc


def fill_host_samples(spark: SparkSession, root: str) -> DataFrame:
    """Host metrics in which missing values take the host's last known one."""
    samples = table(spark, root, "host_samples").distinct()
    return series.carry_forward(samples, "host", "sampled_at", ["cpu_pct", "mem_pct", "disk_pct", "net_recv", "net_sent"])


_FILLED = ("cpu_pct", "mem_pct", "disk_pct", "net_recv", "net_sent")

FILL_HOST_SAMPLES_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM host_samples),
f AS (SELECT *, {", ".join(f"last_value({c} IGNORE NULLS) OVER w AS f_{c}" for c in _FILLED)}
      FROM s WINDOW w AS (PARTITION BY host ORDER BY sampled_at))
SELECT host, {utc('sampled_at')} AS sampled_at, f_cpu_pct AS cpu_pct, f_mem_pct AS mem_pct, f_disk_pct AS disk_pct,
  mem_total, mem_used, mem_available, f_net_recv AS net_recv, f_net_sent AS net_sent,
  CAST({" + ".join(f"(CASE WHEN {c} IS NULL AND f_{c} IS NOT NULL THEN 1 ELSE 0 END)" for c in _FILLED)} AS INTEGER) AS filled
FROM f
"""


def host_outages(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, silence_minutes: float = 30) -> DataFrame:
    """Periods in which a worker host fell silent, with the executions they hit."""
    return series.host_outages(
        table(spark, root, "agent_reports"), table(spark, root, "placements"), table(spark, root, "executions"), as_of,
        dt.timedelta(minutes=silence_minutes))


# DuckDB: executions with their host and the time they took, up to the present for running ones.
PLACED_SQL = f"""
SELECT run_id, host, pid, {utc('started_at')} AS started_at,
       coalesce({utc('ended_at')}, CASE WHEN state = 'running' THEN TIMESTAMP '{DEFAULT_AS_OF}' END) AS ended
FROM executions JOIN placements USING (run_id)
"""

HOST_OUTAGES_SQL = f"""
WITH r AS (SELECT DISTINCT host, {utc('reported_at')} AS t FROM agent_reports WHERE {utc('reported_at')} <= TIMESTAMP '{DEFAULT_AS_OF}'),
g AS (SELECT host, t AS last_seen_at, lead(t) OVER (PARTITION BY host ORDER BY t) AS back_at FROM r),
o AS (SELECT *, coalesce(back_at, TIMESTAMP '{DEFAULT_AS_OF}') AS until FROM g),
x AS ({PLACED_SQL})
SELECT o.host, last_seen_at, back_at, epoch_us(until - last_seen_at) / 60e6 AS silent_minutes, count(run_id) AS executions_hit
FROM o LEFT JOIN x ON x.host = o.host AND ended >= started_at AND started_at < until AND ended > last_seen_at
WHERE until - last_seen_at > INTERVAL 30 MINUTE
GROUP BY ALL
"""


def execution_resource_peaks(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Peak memory and CPU of every execution, from its host's reports while it ran."""
    return series.execution_peaks(
        table(spark, root, "executions"), table(spark, root, "placements"), table(spark, root, "agent_reports"), as_of)


EXECUTION_RESOURCE_PEAKS_SQL = f"""
WITH r AS (SELECT DISTINCT * REPLACE ({utc('reported_at')} AS reported_at) FROM agent_reports), x AS ({PLACED_SQL}),
p AS (
  SELECT x.run_id, count(*) AS samples, max(cpu_pct) AS cpu, max(rss_bytes) AS rss, arg_min(reported_at, (-rss_bytes, reported_at)) FILTER (rss_bytes IS NOT NULL) AS rss_at
  FROM x JOIN r ON r.host = x.host AND r.pid = x.pid AND reported_at BETWEEN started_at AND ended GROUP BY x.run_id
)
SELECT run_id, task_name, host, coalesce(samples, 0) AS samples, cpu AS peak_cpu_pct, rss AS peak_rss_bytes, rss_at AS peak_rss_at
FROM executions LEFT JOIN placements USING (run_id) LEFT JOIN p USING (run_id)
"""


def failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Every series of consecutive failures of a task, and when the task recovered."""
    return series.failure_streaks(table(spark, root, "executions"))


FAILURE_STREAKS_SQL = f"""
WITH x AS (
  SELECT run_id, task_name, {utc('started_at')} AS t, state,
         row_number() OVER w - row_number() OVER (PARTITION BY task_name, state = 'done' ORDER BY started_at, run_id) AS streak,
         lead(CASE WHEN state = 'done' THEN {utc('started_at')} END) OVER w AS next_done
  FROM executions WHERE state IN ('done', 'failed', 'killed') WINDOW w AS (PARTITION BY task_name ORDER BY started_at, run_id)
)
SELECT arg_min(run_id, (t, run_id)) AS first_run_id, task_name, count(*) AS failures, min(t) AS first_failed_at, max(t) AS last_failed_at,
       max(next_done) AS recovered_at
FROM x WHERE state <> 'done' GROUP BY task_name, streak
"""


def disk_full_forecast(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """In how many days each drive will be full at its recent growth."""
    return series.disk_full_forecast(table(spark, root, "disk_samples"), as_of, days)


DISK_FULL_FORECAST_SQL = f"""
WITH s AS (
  SELECT DISTINCT host, drive, total_gb, used_gb, {utc('sampled_at')} AS t FROM disk_samples
  WHERE {utc('sampled_at')} > TIMESTAMP '{DEFAULT_AS_OF}' - INTERVAL 30 DAY AND {utc('sampled_at')} <= TIMESTAMP '{DEFAULT_AS_OF}'
    AND total_gb > 0 AND used_gb IS NOT NULL
), g AS (
  SELECT host, drive, count(*) AS samples, arg_max(total_gb, t) AS total_gb, arg_max(used_gb, t) AS used_gb,
         CASE WHEN count(*) > 1 THEN regr_slope(used_gb, epoch_us(t - TIMESTAMP '{DEFAULT_AS_OF}') / 86400e6) END AS slope
  FROM s GROUP BY host, drive
), h AS (SELECT * EXCLUDE (slope), CASE WHEN abs(slope) < 0.000001 THEN 0 ELSE slope END AS growth_gb_per_day FROM g)
SELECT *, CASE WHEN growth_gb_per_day > 0 THEN (total_gb - used_gb) / growth_gb_per_day END AS days_left FROM h
"""


def status_timeline(spark: SparkSession, root: str, start="2025-04-26 00:00:00", end=DEFAULT_AS_OF) -> DataFrame:
    """How many runs stood in each status at every full hour of a week."""
    return series.status_timeline(table(spark, root, "runs"), table(spark, root, "status_events"), start, end)


STATUS_TIMELINE_SQL = f"""
WITH r AS (SELECT run_id, min({utc('coalesce(created_at, scheduled_at)')}) AS t FROM runs GROUP BY run_id),
e AS (SELECT DISTINCT run_id, seq, status, {utc('changed_at')} AS t FROM status_events SEMI JOIN r USING (run_id)),
b AS (SELECT run_id, least(r.t, min(e.t)) AS t FROM r LEFT JOIN e USING (run_id) GROUP BY run_id, r.t),
c AS (
  SELECT run_id, status, t, lead(t) OVER (PARTITION BY run_id ORDER BY t, seq) AS until
  FROM (SELECT run_id, 'R' AS status, t, -1 AS seq FROM b UNION ALL SELECT run_id, status, t, seq FROM e)
), h AS (SELECT unnest(generate_series(TIMESTAMP '2025-04-26 00:00:00', TIMESTAMP '{DEFAULT_AS_OF}', INTERVAL 1 HOUR)) AS hour)
SELECT hour, status, count(*) AS runs FROM h JOIN c ON t <= hour AND (until IS NULL OR until > hour) GROUP BY ALL
"""
