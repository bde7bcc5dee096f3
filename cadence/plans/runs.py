"""Run-table jobs: status merges, scheduler polls, exports, searches and checks."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence import schemas
from cadence.functions.timefmt import to_datetime, ts_lit
from cadence.operators import runs as ops
from cadence.operators import search
from cadence.operators.worklists import due_jobs as _due_jobs, next_run_time as _next_run_time
from cadence.plans.common import DEFAULT_AS_OF, canonical_sql, table, utc
from cadence.session import new_output_dir
from cadence.sources.files import path_exists
from cadence.sources.sinks import export_csv, write_json_lines
from cadence.sources.tables import write_partitioned, write_table
from cadence.sources.versions import current_version, publish, read_version

RUN_COLUMNS = ", ".join(ops.RUN_COLUMNS)
RUNS_UTC_SQL = (
    f"SELECT DISTINCT run_id, schedule_id, task_name, {utc('scheduled_at')} AS scheduled_at, status, "
    f"{utc('created_at')} AS created_at, {utc('updated_at')} AS updated_at FROM runs"
)

# DuckDB: each run's latest status change.
LATEST_EVENTS_SQL = """
SELECT run_id, arg_max(status, (changed_at, seq)) AS status, max(changed_at) AS changed_at
FROM status_events GROUP BY run_id
"""


def apply_status_events(spark: SparkSession, root: str) -> DataFrame:
    """Merge status changes into the run table; write it and the unknown-run report."""
    runs, events = table(spark, root, "runs"), table(spark, root, "status_events")
    out = new_output_dir(spark, "apply_status_events")
    ops.unknown_run_events(runs, events).write.parquet(out + "/unknown_run_events")
    return write_table(ops.apply_status_events(runs, events), out + "/runs")


APPLY_STATUS_EVENTS_SQL = f"""
WITH r AS ({RUNS_UTC_SQL}), e AS ({LATEST_EVENTS_SQL})
SELECT r.run_id, r.schedule_id, r.task_name, r.scheduled_at,
       CASE WHEN e.run_id IS NOT NULL THEN e.status ELSE r.status END AS status, r.created_at,
       CASE WHEN e.run_id IS NOT NULL THEN {utc('e.changed_at')} ELSE r.updated_at END AS updated_at
FROM r LEFT JOIN e USING (run_id)
"""


def dispatch_due_runs(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, horizon_seconds: float = 5,
                      include_overdue: bool = False, state_dir: str | None = None) -> DataFrame:
    """Scheduler poll: due runs marked running, with the next run table written.

    Dispatched ids are recorded under ``state_dir`` (a fresh folder when not
    given); later polls with the same folder dispatch none of them again, and
    their run tables keep all of them marked.
    """
    runs, events = table(spark, root, "runs"), table(spark, root, "status_events")
    state = state_dir or new_output_dir(spark, "dispatch_due_runs")
    at = to_datetime(as_of)
    ledger_path = f"{state}/dispatched"
    previous = None
    if path_exists(spark, ledger_path):
        previous = spark.read.parquet(ledger_path)
    dispatched = ops.dispatch_due_runs(
        runs, events, at, dt.timedelta(seconds=horizon_seconds), include_overdue, previous
    )
    written = write_table(dispatched, f"{state}/batches/{_stamp()}")
    written.select("run_id", "updated_at").write.mode("append").parquet(ledger_path)
    write_table(ops.set_status(runs, spark.read.parquet(ledger_path), "I"), f"{state}/runs/{_stamp()}")
    return written


DISPATCH_DUE_RUNS_SQL = f"""
WITH r AS ({RUNS_UTC_SQL}), e AS ({LATEST_EVENTS_SQL})
SELECT r.run_id, r.task_name, r.scheduled_at,
       (epoch_us(r.scheduled_at) - epoch_us(TIMESTAMP '2025-05-03 00:00:00')) / 1e6 AS wait_seconds,
       'I' AS status, TIMESTAMP '2025-05-03 00:00:00' AS updated_at
FROM r LEFT JOIN e USING (run_id)
WHERE {canonical_sql('coalesce(e.status, r.status)')} = 'R'
  AND r.scheduled_at BETWEEN TIMESTAMP '2025-05-03 00:00:00' AND TIMESTAMP '2025-05-03 00:00:05'
"""


def _stamp() -> str:
    """A folder name no other run uses."""
    return uuid.uuid4().hex


def due_runs(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, horizon_seconds: float = 5,
             include_overdue: bool = False) -> DataFrame:
    """Registered runs due within the look-ahead horizon."""
    return ops.due_runs(table(spark, root, "runs"), as_of, dt.timedelta(seconds=horizon_seconds), include_overdue)


DUE_RUNS_SQL = f"""
SELECT DISTINCT run_id, schedule_id, task_name, {utc('scheduled_at')} AS scheduled_at,
       (epoch_us(scheduled_at) - epoch_us(TIMESTAMPTZ '2025-05-03 00:00:00+00')) / 1e6 AS wait_seconds
FROM runs
WHERE status = 'R' AND {utc('scheduled_at')} BETWEEN TIMESTAMP '2025-05-03 00:00:00' AND TIMESTAMP '2025-05-03 00:00:05'
"""


def overdue_runs(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Runs still registered after their launch time has passed."""
    return ops.overdue_runs(table(spark, root, "runs"), table(spark, root, "status_events"), as_of)


OVERDUE_RUNS_SQL = f"""
WITH r AS ({RUNS_UTC_SQL}), e AS ({LATEST_EVENTS_SQL})
SELECT r.run_id, r.schedule_id, r.task_name, r.scheduled_at,
       (epoch_us(TIMESTAMP '2025-05-03 00:00:00') - epoch_us(r.scheduled_at)) / 60e6 AS late_minutes
FROM r LEFT JOIN e USING (run_id)
WHERE {canonical_sql('coalesce(e.status, r.status)')} = 'R' AND r.scheduled_at < TIMESTAMP '2025-05-03 00:00:00'
"""


def export_runs_csv(spark: SparkSession, root: str, start="2025-05-02 00:00:00", end="2025-05-02 23:59:59",
                    as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """Export a time range of runs as CSV in ``target/<yyyyMMddHHmmss>``, then mark them 'S'.

    ``target`` defaults to a fresh folder; the export fails if its folder exists.
    """
    runs = table(spark, root, "runs")
    base = target or new_output_dir(spark, "export_runs_csv")
    at = to_datetime(as_of)
    chosen = ops.distinct_runs(runs.filter(F.col("scheduled_at").between(ts_lit(start), ts_lit(end))))
    export_csv(chosen, f"{base}/{at.strftime('%Y%m%d%H%M%S')}")
    write_table(ops.set_status(runs, chosen, "S", at), f"{base}/runs/{_stamp()}")
    return chosen


EXPORT_RUNS_CSV_SQL = f"""
SELECT * FROM ({RUNS_UTC_SQL})
WHERE scheduled_at BETWEEN TIMESTAMP '2025-05-02 00:00:00' AND TIMESTAMP '2025-05-02 23:59:59'
"""


def write_runs_by_day(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Day-partitioned copy of the run table; rows missing required fields are quarantined.

    Writing again to the same ``target`` replaces the table, so a restart or
    a rerun never doubles rows.
    """
    runs = table(spark, root, "runs")
    base = target or new_output_dir(spark, "write_runs_by_day")
    required = ["run_id", "task_name", "scheduled_at", "status"]
    complete = F.lit(True)
    for c in required:
        complete = complete & F.col(c).isNotNull()
    runs.filter(~complete).write.mode("overwrite").parquet(base + "/quarantine")
    rows = ops.distinct_runs(runs.filter(complete)).withColumn("run_day", F.to_date("scheduled_at"))
    return write_partitioned(rows, base + "/runs", ["run_day"], ["run_id"])


WRITE_RUNS_BY_DAY_SQL = f"""
SELECT *, CAST(scheduled_at AS DATE) AS run_day FROM ({RUNS_UTC_SQL})
WHERE run_id IS NOT NULL AND task_name IS NOT NULL AND scheduled_at IS NOT NULL AND status IS NOT NULL
"""


def orphan_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose rule reference points to no existing rule."""
    return ops.orphan_runs(table(spark, root, "runs"), table(spark, root, "schedules"))


ORPHAN_RUNS_SQL = f"""
SELECT DISTINCT run_id, schedule_id, task_name, {utc('scheduled_at')} AS scheduled_at, status FROM runs
WHERE schedule_id IS NOT NULL AND schedule_id NOT IN (SELECT schedule_id FROM schedules WHERE schedule_id IS NOT NULL)
"""


def invalid_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Status changes that break the run lifecycle."""
    return ops.invalid_status_transitions(table(spark, root, "status_events"))


INVALID_STATUS_TRANSITIONS_SQL = """
WITH e AS (SELECT DISTINCT run_id, seq, status, changed_at FROM status_events),
p AS (
  SELECT *, coalesce(lag(status) OVER (PARTITION BY run_id ORDER BY changed_at, seq), 'R') AS from_status FROM e
)
SELECT run_id, seq, timezone('UTC', changed_at) AS changed_at, from_status, status AS to_status FROM p
WHERE NOT ((from_status = 'R' AND status = 'I') OR (from_status = 'I' AND status IN ('S', 'E', 'K'))
        OR (from_status IN ('S', 'E', 'K') AND status IN ('R', 'I')))
"""


def label_status(spark: SparkSession, root: str) -> DataFrame:
    """Each run's status code with canonical code, label and colour."""
    return ops.label_status(table(spark, root, "runs"))


LABEL_STATUS_SQL = """
WITH r AS (SELECT DISTINCT run_id, status FROM runs),
c AS (SELECT *, CASE WHEN status IN ('R', 'I', 'S', 'E', 'K') THEN status WHEN status = 'X' THEN 'I'
                     WHEN status = 'F' THEN 'E' END AS code FROM r)
SELECT run_id, status, code,
       CASE code WHEN 'R' THEN 'waiting' WHEN 'I' THEN 'running' WHEN 'S' THEN 'done' WHEN 'E' THEN 'failed'
                 WHEN 'K' THEN 'killed' END AS label,
       CASE code WHEN 'R' THEN 'gray' WHEN 'I' THEN 'blue' WHEN 'S' THEN 'green' WHEN 'E' THEN 'yellow'
                 WHEN 'K' THEN 'red' END AS color
FROM c
"""

def search_runs(spark: SparkSession, root: str, run_id=None, task_name=None, start_day=None,
                end_day=None, limit="all") -> DataFrame:
    """The run search endpoint as a job; with no filters, every run in id order."""
    return search.search_runs(table(spark, root, "runs"), run_id, task_name, start_day, end_day, limit)


SEARCH_RUNS_SQL = f"""
SELECT DISTINCT run_id, schedule_id, task_name, {utc('scheduled_at')} AS scheduled_at, status FROM runs
ORDER BY run_id
"""


def search_schedules(spark: SparkSession, root: str, schedule_id=None, task_name=None,
                     start_day=None, end_day=None, limit="all") -> DataFrame:
    """The rule search endpoint as a job: filters on id, name and last change day."""
    return search.search_schedules(table(spark, root, "schedules"), schedule_id, task_name, start_day, end_day, limit)


SEARCH_SCHEDULES_SQL = f"""
SELECT schedule_id, task_name, start_date, end_date, start_time, frequency, months, weekdays, days_of_month,
       use_flag, created_by, updated_by, {utc('created_at')} AS created_at, {utc('updated_at')} AS updated_at
FROM schedules ORDER BY schedule_id
"""


def lookup_run(spark: SparkSession, root: str, run_id: int = 1001) -> DataFrame:
    """One run by id, as the executor fetches it before running it."""
    return ops.lookup_run(table(spark, root, "runs"), run_id)


LOOKUP_RUN_SQL = f"SELECT * FROM ({RUNS_UTC_SQL}) WHERE run_id = 1001"


def export_runs_json(spark: SparkSession, root: str, run_id=None, task_name=None, start_day=None,
                     end_day=None, limit="all", target: str | None = None) -> DataFrame:
    """Search results as one JSON object per run, also written as JSON lines."""
    found = search.search_runs(table(spark, root, "runs"), run_id, task_name, start_day, end_day, limit)
    rendered = search.run_json(found)
    write_json_lines(rendered.select("json"), target or new_output_dir(spark, "export_runs_json"))
    return rendered


EXPORT_RUNS_JSON_SQL = f"""
SELECT run_id, CAST(json_object('run_id', run_id, 'schedule_id', schedule_id, 'task_name', task_name,
                                'scheduled_at', strftime(scheduled_at, '%Y-%m-%d %H:%M:%S'), 'status', status) AS VARCHAR) AS json
FROM ({SEARCH_RUNS_SQL})
"""


def list_runs(spark: SparkSession, root: str, start=None, end=None, statuses=None, descending: bool = False) -> DataFrame:
    """Dashboard run listing in time order."""
    return search.list_runs(table(spark, root, "runs"), start, end, statuses, descending)


LIST_RUNS_SQL = f"""
SELECT DISTINCT run_id, task_name, {utc('scheduled_at')} AS scheduled_at, status,
       strftime({utc('scheduled_at')}, '%Y-%m-%d %H:%M') AS scheduled_text
FROM runs ORDER BY scheduled_at, run_id
"""


def task_overview(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per task: run count, last finished run and its outcome, next planned launch."""
    return ops.task_overview(table(spark, root, "runs"), as_of)


TASK_OVERVIEW_SQL = f"""
WITH r AS (SELECT DISTINCT run_id, task_name, {utc('scheduled_at')} AS scheduled_at, {canonical_sql()} AS status FROM runs),
f AS (SELECT *, status IN ('S', 'E', 'K') AND scheduled_at < TIMESTAMP '2025-05-03 00:00:00' AS done,
             status = 'R' AND scheduled_at >= TIMESTAMP '2025-05-03 00:00:00' AS planned FROM r)
SELECT task_name, count(*) AS runs,
       max(scheduled_at) FILTER (WHERE done) AS last_finished_at,
       arg_max(status, (scheduled_at, run_id)) FILTER (WHERE done) AS last_status,
       min(scheduled_at) FILTER (WHERE planned) AS next_planned_at
FROM f GROUP BY task_name
"""


def due_jobs(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Jobs in the job store whose next launch time has come."""
    return _due_jobs(table(spark, root, "jobs"), as_of)


DUE_JOBS_SQL = """
SELECT job_id, next_run_epoch, make_timestamp(CAST(round(next_run_epoch * 1000000) AS BIGINT)) AS next_run_at
FROM jobs WHERE next_run_epoch IS NOT NULL AND next_run_epoch <= epoch(TIMESTAMP '2025-05-03 00:00:00')
"""


def next_run_time(spark: SparkSession, root: str) -> DataFrame:
    """The earliest next launch over the whole job store."""
    return _next_run_time(table(spark, root, "jobs"))


NEXT_RUN_TIME_SQL = "SELECT min(next_run_epoch) AS next_run_epoch, count(next_run_epoch) AS jobs FROM jobs"


def reconcile_runs_with_executions(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose status and execution record disagree."""
    return ops.reconcile_with_executions(*(table(spark, root, t) for t in ("runs", "status_events", "executions")))


RECONCILE_RUNS_WITH_EXECUTIONS_SQL = f"""
WITH base AS ({RUNS_UTC_SQL}), e AS ({LATEST_EVENTS_SQL}),
r AS (SELECT base.run_id, base.task_name, coalesce(e.status, base.status) AS status FROM base LEFT JOIN e USING (run_id)),
p AS (SELECT run_id, task_name, {canonical_sql()} AS code FROM r),
x AS (SELECT run_id, task_name, CASE state WHEN 'waiting' THEN 'R' WHEN 'running' THEN 'I' WHEN 'done' THEN 'S'
        WHEN 'failed' THEN 'E' WHEN 'killed' THEN 'K' END AS code FROM executions)
SELECT run_id, task_name, NULL AS run_status, code AS execution_status, 'no_run' AS problem
FROM x WHERE run_id NOT IN (SELECT run_id FROM p)
UNION ALL
SELECT run_id, task_name, code, NULL, 'no_execution'
FROM p WHERE code <> 'R' AND run_id NOT IN (SELECT run_id FROM x)
UNION ALL
SELECT p.run_id, p.task_name, p.code, x.code, 'status_differs'
FROM p JOIN x USING (run_id) WHERE p.code IS DISTINCT FROM x.code OR p.code IS NULL
"""


def archive_runs(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, keep_days: int = 30, tables: str | None = None) -> DataFrame:
    """Move old finished runs into the archive, publish the smaller run table, and return the archive.

    ``tables`` is a folder with two versioned tables, ``runs`` and ``archive``;
    the first call fills ``runs`` from ``root``. The archive grows before the
    run table shrinks, and a run that is there already is not added again, so a
    repeat after a failure completes the move. If another job has changed the
    run table meanwhile, ``VersionConflict`` is raised and that job's version
    stays; calling again then works on it.
    """
    folder = tables or new_output_dir(spark, "archive_runs")
    current, archive = f"{folder}/runs", f"{folder}/archive"
    base = current_version(spark, current)
    if not base.number:
        base = publish(ops.distinct_runs(table(spark, root, "runs")), current, base)
    runs = read_version(spark, current, schemas.RUNS, base)
    archived, kept = ops.split_finished(runs, table(spark, root, "status_events"), as_of, keep_days)
    before = current_version(spark, archive)
    known = read_version(spark, archive, schemas.RUNS, before).select("run_id")
    publish(archived.join(known, "run_id", "left_anti"), archive, before, append=True)
    publish(kept, current, base)
    return read_version(spark, archive, schemas.RUNS)


ARCHIVE_RUNS_SQL = f"""
WITH r AS ({RUNS_UTC_SQL}), e AS ({LATEST_EVENTS_SQL}),
c AS (
  SELECT r.* EXCLUDE (status, updated_at), {canonical_sql('CASE WHEN e.run_id IS NULL THEN r.status ELSE e.status END')} AS status,
         coalesce({utc('e.changed_at')}, r.updated_at) AS updated_at
  FROM r LEFT JOIN e USING (run_id)
)
SELECT run_id, schedule_id, task_name, scheduled_at, status, created_at, updated_at
FROM c WHERE status IN ('S', 'E', 'K') AND scheduled_at < TIMESTAMP '2025-04-03 00:00:00'
"""
