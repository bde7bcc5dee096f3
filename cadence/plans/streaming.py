"""Streaming jobs over a folder of tables.

Each job streams its table from ``root``, stored as one file or as a folder of
files (more files landing there, or beside it under the same name pattern, join
the stream), processes what
has arrived, and returns the resolved sink as a batch table. State and
sinks live in a fresh folder under ``spark.checkpoint.dir`` unless
``state`` names one; running again with the same ``state`` resumes from
the checkpoint.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from cadence import schemas
from cadence.plans.common import DEFAULT_AS_OF, canonical_sql, table, utc, utc_session
from cadence.plans.requests import REGISTER_SCHEDULES_SQL
from cadence.operators.runs import set_status
from cadence.plans.runs import DISPATCH_DUE_RUNS_SQL, LATEST_EVENTS_SQL, RUNS_UTC_SQL
from cadence.session import new_output_dir
from cadence.sources.tables import scan_table, write_table
from cadence.streaming import views


def _source(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    utc_session(spark)
    return views.read_stream(spark, f"{root.rstrip('/')}/{name}*.parquet", schemas.TABLES[name], files_per_trigger)


def _folder(spark: SparkSession, job: str, state: str | None) -> str:
    return state or new_output_dir(spark, job)


def stream_hourly_status(spark: SparkSession, root: str, state: str | None = None,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Live distinct-run counts per hour and status from a stream of run rows."""
    folder = _folder(spark, "stream_hourly_status", state)
    q = views.start_hourly_status(_source(spark, root, "runs", files_per_trigger), f"{folder}/sink",
                                  f"{folder}/checkpoint")
    q.awaitTermination()
    return views.read_hourly_status(spark, f"{folder}/sink")


def stream_current_status(spark: SparkSession, root: str, state: str | None = None,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Latest status of every run from a stream of status changes."""
    folder = _folder(spark, "stream_current_status", state)
    q = views.start_current_status(_source(spark, root, "status_events", files_per_trigger), f"{folder}/sink",
                                   f"{folder}/checkpoint")
    q.awaitTermination()
    return views.read_current_status(spark, f"{folder}/sink")


def stream_ready_runs(spark: SparkSession, root: str, state: str | None = None,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Registered runs emitted once each to the launcher."""
    folder = _folder(spark, "stream_ready_runs", state)
    q = views.start_ready_runs(_source(spark, root, "runs", files_per_trigger), f"{folder}/sink",
                               f"{folder}/checkpoint")
    q.awaitTermination()
    return views.read_ready_runs(spark, f"{folder}/sink")


def stream_dispatch_due_runs(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, horizon_seconds: float = 5,
                             include_overdue: bool = False, state: str | None = None,
                             files_per_trigger: int | None = None) -> DataFrame:
    """Due runs marked running once each from a stream of run rows, with the next run table written."""
    folder = _folder(spark, "stream_dispatch_due_runs", state)
    q = views.start_dispatch_due_runs(
        _source(spark, root, "runs", files_per_trigger), table(spark, root, "status_events"), f"{folder}/sink",
        f"{folder}/checkpoint", as_of, dt.timedelta(seconds=horizon_seconds), include_overdue,
    )
    q.awaitTermination()
    dispatched = views.read_dispatched_runs(spark, f"{folder}/sink")
    runs = scan_table(spark, f"{root.rstrip('/')}/runs*.parquet", schemas.RUNS)
    write_table(set_status(runs, dispatched, "I"), f"{folder}/runs/{uuid.uuid4().hex}")
    return dispatched


def stream_host_metrics(spark: SparkSession, root: str, network_unit: str = "MB", state: str | None = None,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Live formatted report of each host's newest sample."""
    folder = _folder(spark, "stream_host_metrics", state)
    q = views.start_host_metrics(_source(spark, root, "host_samples", files_per_trigger), f"{folder}/sink",
                                 f"{folder}/checkpoint", network_unit)
    q.awaitTermination()
    return views.read_host_metrics(spark, f"{folder}/sink")


def stream_status_board(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, radius_hours: float = 12,
                        state: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Live hourly board while status changes stream into the run table."""
    folder = _folder(spark, "stream_status_board", state)
    q = views.start_status_board(
        table(spark, root, "runs"), _source(spark, root, "status_events", files_per_trigger), f"{folder}/state",
        f"{folder}/checkpoint", as_of, dt.timedelta(hours=radius_hours),
    )
    q.awaitTermination()
    return views.read_status_board(spark, f"{folder}/state", as_of, dt.timedelta(hours=radius_hours))


def stream_register_schedules(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, state: str | None = None,
                              files_per_trigger: int | None = None) -> DataFrame:
    """Continuous registration: the run table after every streamed request is applied."""
    folder = _folder(spark, "stream_register_schedules", state)
    runs = table(spark, root, "runs")
    q = views.start_register_schedules(
        table(spark, root, "schedules"), runs, _source(spark, root, "api_requests", files_per_trigger),
        f"{folder}/state", f"{folder}/checkpoint", as_of,
    )
    q.awaitTermination()
    return views.read_registered_runs(spark, f"{folder}/state", runs)


def stream_stage_alerts(spark: SparkSession, root: str, state: str | None = None,
                        files_per_trigger: int | None = None) -> DataFrame:
    """One unread alert for every status change of every run, from a stream of changes."""
    folder = _folder(spark, "stream_stage_alerts", state)
    q = views.start_stage_alerts(_source(spark, root, "status_events", files_per_trigger), table(spark, root, "runs"),
                                 f"{folder}/sink", f"{folder}/checkpoint")
    q.awaitTermination()
    return views.read_stage_alerts(spark, f"{folder}/sink")


# The streams' final results equal these batch statements over the whole tables.
STREAM_HOURLY_STATUS_SQL = f"""
SELECT date_trunc('hour', scheduled_at) AS hour, status, count(*) AS cnt
FROM (SELECT DISTINCT run_id, {canonical_sql()} AS status, {utc('scheduled_at')} AS scheduled_at FROM runs)
GROUP BY 1, 2
"""

STREAM_CURRENT_STATUS_SQL = f"""
SELECT run_id, arg_max(status, (changed_at, seq)) AS status, {utc('max(changed_at)')} AS changed_at,
       arg_max(seq, (changed_at, seq)) AS seq
FROM status_events GROUP BY run_id
"""

STREAM_READY_RUNS_SQL = f"""
SELECT DISTINCT run_id, schedule_id, task_name, {utc('scheduled_at')} AS scheduled_at FROM runs WHERE status = 'R'
"""

STREAM_DISPATCH_DUE_RUNS_SQL = DISPATCH_DUE_RUNS_SQL

STREAM_STATUS_BOARD_SQL = f"""
WITH r AS ({RUNS_UTC_SQL}), e AS ({LATEST_EVENTS_SQL}),
m AS (
  SELECT r.run_id, {canonical_sql('CASE WHEN e.run_id IS NOT NULL THEN e.status ELSE r.status END')} AS status,
         r.scheduled_at
  FROM r LEFT JOIN e USING (run_id)
  WHERE r.scheduled_at BETWEEN TIMESTAMP '2025-05-02 12:00:00' AND TIMESTAMP '2025-05-03 12:00:00'
), c AS (SELECT date_trunc('hour', scheduled_at) AS h, status, count(*) AS cnt FROM m GROUP BY 1, 2)
SELECT strftime(h, '%Y-%m-%d %H') AS hour, status, cnt, CAST(sum(cnt) OVER (PARTITION BY h) AS BIGINT) AS total_cnt
FROM c ORDER BY hour, status
"""

# A table that lands as one file is one micro-batch, so the streamed registration then equals
# the batch one exactly, new ids included (over several batches only the new ids may differ).
STREAM_REGISTER_SCHEDULES_SQL = REGISTER_SCHEDULES_SQL

STREAM_STAGE_ALERTS_SQL = f"""
WITH e AS (SELECT DISTINCT run_id, seq, status, {utc('changed_at')} AS occurred_at FROM status_events),
r AS (SELECT DISTINCT run_id, task_name FROM runs)
SELECT run_id, seq, task_name, status, occurred_at, 'task' AS category, 'unread' AS state,
  coalesce(task_name, 'run ' || run_id) || ': ' || CASE status WHEN 'R' THEN 'waiting' WHEN 'I' THEN 'running' WHEN 'X' THEN 'running'
    WHEN 'S' THEN 'done' WHEN 'E' THEN 'failed' WHEN 'F' THEN 'failed' WHEN 'K' THEN 'killed' ELSE status END AS title
FROM e LEFT JOIN r USING (run_id)
"""
