"""Host and process resource report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import resources as rs
from cadence.plans.common import table


def host_metrics_report(spark: SparkSession, root: str, network_unit: str = "MB") -> DataFrame:
    """Formatted summary of each host's latest sample."""
    return rs.host_metrics_report(table(spark, root, "host_samples"), network_unit)


def _pct(c: str) -> str:
    return f"coalesce(printf('%.1f', {c}) || '%', 'N/A')"


def _gb(c: str) -> str:
    return f"coalesce(printf('%.2f', {c} / 1073741824.0) || ' GB', 'N/A')"


LATEST_HOST_SAMPLE_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY host ORDER BY sampled_at DESC) AS rn FROM host_samples
) WHERE rn = 1
"""

HOST_METRICS_REPORT_SQL = f"""
SELECT host, timezone('UTC', sampled_at) AS sampled_at,
  {_pct('cpu_pct')} AS cpu, {_pct('mem_pct')} AS memory, {_pct('disk_pct')} AS disk,
  {_gb('mem_total')} AS mem_total, {_gb('mem_used')} AS mem_used, {_gb('mem_available')} AS mem_available,
  coalesce(printf('%.2f', net_recv / 1048576.0) || ' MB', 'N/A') AS net_recv,
  coalesce(printf('%.2f', net_sent / 1048576.0) || ' MB', 'N/A') AS net_sent
FROM ({LATEST_HOST_SAMPLE_SQL})
"""


def top_cpu_processes(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k busiest processes by CPU per host and sample instant."""
    return rs.top_cpu_processes(table(spark, root, "process_samples"), k)


TOP_CPU_PROCESSES_SQL = """
SELECT host, timezone('UTC', sampled_at) AS sampled_at, CAST(rank AS INTEGER) AS rank, pid, name,
       round(cpu, 1) AS cpu_pct,
       coalesce(CASE WHEN len(cmdline) > 0 THEN array_to_string(cmdline, ' ') END, name, 'Unknown') AS command
FROM (
  SELECT *, coalesce(cpu_pct, 0.0) AS cpu,
         row_number() OVER (PARTITION BY host, sampled_at ORDER BY coalesce(cpu_pct, 0.0) DESC, pid) AS rank
  FROM process_samples
) WHERE rank <= 5
"""


def top_memory_processes(spark: SparkSession, root: str, k: int = 5, by: str = "rss") -> DataFrame:
    """The k largest processes by resident memory (or memory percent)."""
    return rs.top_memory_processes(table(spark, root, "process_samples"), k, by)


TOP_MEMORY_PROCESSES_SQL = """
SELECT host, timezone('UTC', sampled_at) AS sampled_at, CAST(rank AS INTEGER) AS rank, pid, name,
       round(coalesce(rss_bytes, 0) / 1048576.0, 2) AS value
FROM (
  SELECT *, row_number() OVER (PARTITION BY host, sampled_at ORDER BY coalesce(rss_bytes, 0) DESC, pid) AS rank
  FROM process_samples
) WHERE rank <= 5
"""


def latest_cpu_samples(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Each host's last few CPU readings, newest first."""
    return rs.latest_cpu_samples(table(spark, root, "host_samples"), n)


LATEST_CPU_SAMPLES_SQL = """
SELECT host, CAST(rank AS INTEGER) AS rank, timezone('UTC', sampled_at) AS sampled_at, cpu_pct
FROM (
  SELECT *, row_number() OVER (PARTITION BY host ORDER BY sampled_at DESC) AS rank
  FROM (SELECT DISTINCT host, sampled_at, cpu_pct FROM host_samples)
) WHERE rank <= 5
"""


def memory_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Latest memory per host as total, used and free with shares of the total."""
    return rs.memory_breakdown(table(spark, root, "host_samples"))


MEMORY_BREAKDOWN_SQL = f"""
WITH l AS ({LATEST_HOST_SAMPLE_SQL})
SELECT host, timezone('UTC', sampled_at) AS sampled_at, part, gb, share_pct FROM (
  SELECT host, sampled_at, 'total' AS part, mem_total / 1073741824.0 AS gb,
         CASE WHEN mem_total <> 0 THEN 100.0 END AS share_pct FROM l
  UNION ALL
  SELECT host, sampled_at, 'used', mem_used / 1073741824.0,
         CASE WHEN mem_total <> 0 THEN mem_used * 100.0 / mem_total END FROM l
  UNION ALL
  SELECT host, sampled_at, 'free', mem_available / 1073741824.0,
         CASE WHEN mem_total <> 0 THEN mem_available * 100.0 / mem_total END FROM l
)
"""


def disk_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Latest used share of every drive of every host."""
    return rs.disk_utilization(table(spark, root, "disk_samples"))


DISK_UTILIZATION_SQL = """
SELECT host, drive, timezone('UTC', sampled_at) AS sampled_at, total_gb, used_gb,
       CASE WHEN total_gb <> 0 THEN used_gb * 100.0 / total_gb END AS used_pct
FROM (
  SELECT *, row_number() OVER (PARTITION BY host, drive ORDER BY sampled_at DESC) AS rn FROM disk_samples
) WHERE rn = 1
"""


def process_commands(spark: SparkSession, root: str) -> DataFrame:
    """Readable command text for every sampled process."""
    return rs.process_commands(table(spark, root, "process_samples"))


PROCESS_COMMANDS_SQL = """
SELECT host, timezone('UTC', sampled_at) AS sampled_at, pid,
       coalesce(CASE WHEN len(cmdline) > 0 THEN array_to_string(cmdline, ' ') END, name, 'Unknown') AS command
FROM process_samples
"""


def host_cpu_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly CPU profile of every host."""
    return rs.host_cpu_hourly(table(spark, root, "host_samples"))


HOST_CPU_HOURLY_SQL = """
SELECT host, date_trunc('hour', timezone('UTC', sampled_at)) AS hour, count(*) AS samples,
       count(cpu_pct) AS cpu_samples, avg(cpu_pct) AS avg_cpu, max(cpu_pct) AS max_cpu
FROM (SELECT DISTINCT host, sampled_at, cpu_pct FROM host_samples)
GROUP BY 1, 2
"""


def search_processes(spark: SparkSession, root: str, needle: str = "py") -> DataFrame:
    """Sampled processes whose command line contains ``needle``."""
    return rs.search_processes(table(spark, root, "process_samples"), needle)


SEARCH_PROCESSES_SQL = """
SELECT host, timezone('UTC', sampled_at) AS sampled_at, pid, name, array_to_string(cmdline, ' ') AS command
FROM process_samples
WHERE len(cmdline) > 0 AND contains(array_to_string(cmdline, ' '), 'py')
"""


def daily_network_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Network traffic of every host per day."""
    return rs.daily_network_traffic(table(spark, root, "host_samples"))


DAILY_NETWORK_TRAFFIC_SQL = """
WITH s AS (SELECT DISTINCT host, timezone('UTC', sampled_at) AS moment, net_recv, net_sent FROM host_samples),
counters AS (
  SELECT host, moment, 'r' AS kind, net_recv AS v FROM s WHERE net_recv IS NOT NULL
  UNION ALL SELECT host, moment, 's', net_sent FROM s WHERE net_sent IS NOT NULL
),
steps AS (SELECT *, lag(v) OVER (PARTITION BY host, kind ORDER BY moment) AS p FROM counters),
added AS (SELECT host, CAST(moment AS DATE) AS day, kind, CASE WHEN v >= p THEN v - p WHEN v < p THEN v ELSE 0 END AS n FROM steps),
days AS (SELECT DISTINCT host, CAST(moment AS DATE) AS day FROM s)
SELECT d.host, d.day, CAST(coalesce(sum(n) FILTER (WHERE kind = 'r'), 0) AS BIGINT) AS received_bytes,
       CAST(coalesce(sum(n) FILTER (WHERE kind = 's'), 0) AS BIGINT) AS sent_bytes
FROM days d LEFT JOIN added a ON a.host = d.host AND a.day = d.day GROUP BY 1, 2
"""
