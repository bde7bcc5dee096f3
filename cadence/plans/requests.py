"""Request-driven maintenance jobs: ingest, validate, create, upsert, register, audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import maintenance as mt
from cadence.plans.common import DEFAULT_AS_OF, table, utc
from cadence.plans.recurrence import launches_sql
from cadence.schemas import REQUEST_FIELDS
from cadence.session import new_output_dir
from cadence.sources.requests import ingest_requests
from cadence.sources.tables import write_table


def ingest_api_requests(spark: SparkSession, root: str) -> DataFrame:
    """Typed request rows, written with a quarantine of unusable bodies."""
    typed, quarantined = ingest_requests(table(spark, root, "api_requests"))
    out = new_output_dir(spark, "ingest_api_requests")
    quarantined.write.parquet(out + "/quarantine")
    return write_table(typed, out + "/requests")


_FIELDS_SQL = ",\n  ".join(f"json_extract_string(j, '$.{k}') AS {k}" for k in REQUEST_FIELDS)

# DuckDB: every request with its trimmed body and whether it is one JSON object.
PARSED_REQUESTS_SQL = f"""
SELECT request_id, timezone('UTC', received_at) AS received_at, endpoint,
  j IS NOT NULL AS body_ok,
  {_FIELDS_SQL}
FROM (
  SELECT *, CASE WHEN json_type(v) = 'OBJECT' THEN v END AS j
  FROM (SELECT *, CASE WHEN json_valid(b) THEN b END AS v
        FROM (SELECT *, trim(body, ' \t\n\r') AS b FROM api_requests))
)
"""

INGEST_API_REQUESTS_SQL = f"""
SELECT request_id, received_at, endpoint, {", ".join(REQUEST_FIELDS)}
FROM ({PARSED_REQUESTS_SQL}) WHERE body_ok
"""


def validate_schedule_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every '/tasks' request with its list of reasons it cannot be applied."""
    return mt.schedule_requests(table(spark, root, "api_requests")).select(
        "request_id", "task_name", "valid", "errors"
    )


def _day_ok(c: str) -> str:
    return f"(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST({c} AS DATE) IS NOT NULL)"


def _time_ok(c: str) -> str:
    parts = f"string_split({c}, ':')"
    return (
        f"(len({parts}) = 3 AND list_bool_and(list_transform({parts}, lambda x: regexp_full_match(trim(x), '[+-]?[0-9]+'))) "
        f"AND coalesce(TRY_CAST(trim({parts}[1]) AS INTEGER) BETWEEN 0 AND 23, false) "
        f"AND coalesce(TRY_CAST(trim({parts}[2]) AS INTEGER) BETWEEN 0 AND 59, false) "
        f"AND coalesce(TRY_CAST(trim({parts}[3]) AS INTEGER) BETWEEN 0 AND 59, false))"
    )


_LONG_SQL = " OR ".join(
    f"coalesce(length({k}) > {n}, false)" for k, n in mt.MAX_LENGTHS.items()
)

SCHEDULE_ERRORS_SQL = f"""
SELECT *, CASE WHEN NOT body_ok THEN ['malformed_body'] ELSE list_filter([
    CASE WHEN taskname IS NULL OR taskname = '' THEN 'missing_taskname' END,
    CASE WHEN start_date IS NULL OR start_date = '' THEN 'missing_start_date' END,
    CASE WHEN end_date IS NULL OR end_date = '' THEN 'missing_end_date' END,
    CASE WHEN start_date <> '' AND NOT {_day_ok('start_date')} THEN 'bad_start_date' END,
    CASE WHEN end_date <> '' AND NOT {_day_ok('end_date')} THEN 'bad_end_date' END,
    CASE WHEN start_time IS NOT NULL AND NOT coalesce({_time_ok('start_time')}, false) THEN 'bad_start_time' END,
    CASE WHEN frequency IS NOT NULL AND frequency NOT IN ('daily', 'weekly', 'monthly') THEN 'bad_frequency' END,
    CASE WHEN {_LONG_SQL} THEN 'too_long' END
  ], lambda x: x IS NOT NULL) END AS errors
FROM ({PARSED_REQUESTS_SQL}) WHERE endpoint = '/tasks'
"""

VALIDATE_SCHEDULE_REQUESTS_SQL = f"""
SELECT request_id, taskname AS task_name, len(errors) = 0 AS valid, errors FROM ({SCHEDULE_ERRORS_SQL})
"""


def validate_cron_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every '/cron/tasks' request with the fields the task table requires that it lacks."""
    return mt.cron_requests(table(spark, root, "api_requests")).select("request_id", "task_name", "valid", "errors")


CRON_ERRORS_SQL = f"""
SELECT *, CASE WHEN NOT body_ok THEN ['malformed_body'] ELSE list_filter([
    CASE WHEN taskname IS NULL THEN 'missing_taskname' END,
    CASE WHEN startconfition IS NULL THEN 'missing_startconfition' END,
    CASE WHEN requestor IS NULL THEN 'missing_requestor' END
  ], lambda x: x IS NOT NULL) END AS errors
FROM ({PARSED_REQUESTS_SQL}) WHERE endpoint = '/cron/tasks'
"""

VALIDATE_CRON_REQUESTS_SQL = f"""
SELECT request_id, taskname AS task_name, len(errors) = 0 AS valid, errors FROM ({CRON_ERRORS_SQL})
"""


def _checked(validated: DataFrame, out: str) -> DataFrame:
    """Write the validated requests once, with the quarantine of invalid ones, and read them back.

    Later steps then filter a stored ``valid`` column instead of re-running
    the parse and the checks for every output.
    """
    checked = write_table(validated, out + "/requests_checked")
    mt.quarantine(checked).write.parquet(out + "/quarantine")
    return checked


def create_cron_tasks(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Apply cron-task creation requests; write the next task table and the quarantine."""
    tasks = table(spark, root, "cron_tasks")
    out = new_output_dir(spark, "create_cron_tasks")
    valid = _checked(mt.cron_requests(table(spark, root, "api_requests")), out).filter("valid")
    outcomes, inserted = mt.create_cron_tasks(tasks, valid, as_of)
    outcomes = write_table(outcomes, out + "/outcomes")
    write_table(tasks.unionByName(inserted), out + "/cron_tasks")
    return outcomes


CREATE_CRON_TASKS_SQL = f"""
WITH v AS (SELECT * FROM ({CRON_ERRORS_SQL}) WHERE len(errors) = 0),
f AS (SELECT taskname, arg_min(request_id, (received_at, request_id)) AS first_id FROM v GROUP BY taskname)
SELECT v.request_id, v.taskname AS task_name,
       CASE WHEN v.request_id = f.first_id AND v.taskname NOT IN (SELECT task_name FROM cron_tasks)
            THEN 'inserted' ELSE 'conflict' END AS outcome
FROM v JOIN f USING (taskname)
"""


def _upserted(spark: SparkSession, root: str, as_of, out: str) -> tuple[DataFrame, DataFrame]:
    schedules = table(spark, root, "schedules")
    valid = _checked(mt.schedule_requests(table(spark, root, "api_requests")), out).filter("valid")
    return mt.upsert_schedules(schedules, valid, as_of), valid


def upsert_schedules(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Apply valid calendar-rule requests by name; the next rule table, written to a new folder."""
    out = new_output_dir(spark, "upsert_schedules")
    upserted, _ = _upserted(spark, root, as_of, out)
    return write_table(upserted, out + "/schedules")


_VALID_SCHEDULE_REQUESTS_SQL = f"SELECT * FROM ({SCHEDULE_ERRORS_SQL}) WHERE len(errors) = 0"

# DuckDB: the next rule table after the valid '/tasks' requests, applied in arrival order.
UPSERTED_SCHEDULES_SQL = f"""
WITH v AS ({_VALID_SCHEDULE_REQUESTS_SQL}),
p AS (
  SELECT taskname,
         arg_max({{'start_date': CAST(start_date AS DATE), 'end_date': CAST(end_date AS DATE),
                  'start_time': start_time, 'frequency': frequency, 'months': specific_months,
                  'weekdays': specific_weekdays, 'days_of_month': specific_days_of_month,
                  'lastchanger': lastchanger}}, (received_at, request_id)) AS l,
         arg_min({{'register': register, 'request_id': request_id}}, (received_at, request_id)) AS f
  FROM v GROUP BY taskname
),
touched AS (
  SELECT s.schedule_id, s.task_name,
    CASE WHEN p.taskname IS NULL THEN s.start_date ELSE p.l.start_date END AS start_date,
    CASE WHEN p.taskname IS NULL THEN s.end_date ELSE p.l.end_date END AS end_date,
    CASE WHEN p.taskname IS NULL THEN s.start_time ELSE p.l.start_time END AS start_time,
    CASE WHEN p.taskname IS NULL THEN s.frequency ELSE p.l.frequency END AS frequency,
    CASE WHEN p.taskname IS NULL THEN s.months ELSE p.l.months END AS months,
    CASE WHEN p.taskname IS NULL THEN s.weekdays ELSE p.l.weekdays END AS weekdays,
    CASE WHEN p.taskname IS NULL THEN s.days_of_month ELSE p.l.days_of_month END AS days_of_month,
    CASE WHEN p.taskname IS NULL THEN s.use_flag ELSE 'C' END AS use_flag,
    s.created_by,
    CASE WHEN p.taskname IS NULL THEN s.updated_by ELSE coalesce(p.l.lastchanger, s.created_by) END AS updated_by,
    timezone('UTC', s.created_at) AS created_at,
    CASE WHEN p.taskname IS NULL THEN timezone('UTC', s.updated_at) ELSE TIMESTAMP '2025-05-03 00:00:00' END AS updated_at
  FROM schedules s LEFT JOIN p ON s.task_name = p.taskname
),
fresh AS (
  SELECT (SELECT max(schedule_id) FROM schedules) + row_number() OVER (ORDER BY p.f.request_id) AS schedule_id,
    p.taskname AS task_name, p.l.start_date, p.l.end_date, p.l.start_time, p.l.frequency, p.l.months,
    p.l.weekdays, p.l.days_of_month, 'C' AS use_flag, p.f.register AS created_by,
    coalesce(p.l.lastchanger, p.f.register) AS updated_by,
    TIMESTAMP '2025-05-03 00:00:00' AS created_at, TIMESTAMP '2025-05-03 00:00:00' AS updated_at
  FROM p WHERE p.taskname NOT IN (SELECT task_name FROM schedules)
)
SELECT * FROM touched UNION ALL SELECT * FROM fresh
"""

UPSERT_SCHEDULES_SQL = UPSERTED_SCHEDULES_SQL


REGISTER_SCHEDULES_SQL = f"""
WITH nx AS ({UPSERTED_SCHEDULES_SQL}),
applied AS (SELECT DISTINCT taskname FROM ({_VALID_SCHEDULE_REQUESTS_SQL})),
lowest AS (
  SELECT * FROM nx WHERE task_name IN (SELECT taskname FROM applied)
  QUALIFY row_number() OVER (PARTITION BY task_name ORDER BY schedule_id) = 1
),
l AS ({launches_sql("start_date", "end_date", "lowest")}),
kept AS (
  SELECT DISTINCT run_id, schedule_id, task_name, timezone('UTC', scheduled_at) AS scheduled_at, status,
         timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at
  FROM runs WHERE task_name NOT IN (SELECT taskname FROM applied)
)
SELECT * FROM kept
UNION ALL
SELECT (SELECT max(run_id) FROM runs) + row_number() OVER (ORDER BY schedule_id, launch_at) AS run_id,
       schedule_id, task_name, launch_at AS scheduled_at, 'R' AS status,
       TIMESTAMP '2025-05-03 00:00:00' AS created_at, TIMESTAMP '2025-05-03 00:00:00' AS updated_at
FROM l
"""


def register_schedules(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, keep_history: bool = False) -> DataFrame:
    """Whole registration: validate, upsert rules, delete and regenerate the runs of each name.

    The next rule table is written and read back before runs are generated
    from it; the next run table goes to its own new folder, so no path the
    plan reads is ever overwritten. With ``keep_history`` runs that already
    left status 'R' survive and their launches are not planned again.
    """
    runs = table(spark, root, "runs")
    out = new_output_dir(spark, "register_schedules")
    upserted, valid = _upserted(spark, root, as_of, out)
    next_schedules = write_table(upserted, out + "/schedules")
    applied = valid.select("task_name")
    next_runs = mt.regenerate_runs(next_schedules, runs, applied, as_of, keep_history=keep_history)
    return write_table(next_runs, out + "/runs")


def schedule_change_log(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, log_path: str | None = None) -> DataFrame:
    """Audit rows between the rule table and its upserted next version, appended to a log."""
    before = table(spark, root, "schedules")
    out = new_output_dir(spark, "schedule_change_log")
    after = write_table(_upserted(spark, root, as_of, out)[0], out + "/schedules")
    rows = write_table(mt.schedule_change_log(before, after, as_of), out + "/rows")
    rows.write.mode("append").parquet(log_path or out + "/schedule_log")
    return rows


SCHEDULE_CHANGE_LOG_SQL = f"""
WITH a AS ({UPSERTED_SCHEDULES_SQL}), b AS (SELECT * FROM schedules),
j AS (
  SELECT coalesce(a.schedule_id, b.schedule_id) AS schedule_id, a.schedule_id IS NOT NULL AS in_a,
         b.schedule_id IS NOT NULL AS in_b, a AS ra, b AS rb
  FROM a FULL OUTER JOIN b ON a.schedule_id = b.schedule_id
),
c AS (
  SELECT *, CASE WHEN in_a AND NOT in_b THEN 'C' WHEN in_b AND NOT in_a THEN 'D'
    WHEN ra.task_name IS DISTINCT FROM rb.task_name OR ra.start_date IS DISTINCT FROM rb.start_date
      OR ra.end_date IS DISTINCT FROM rb.end_date OR ra.start_time IS DISTINCT FROM rb.start_time
      OR ra.frequency IS DISTINCT FROM rb.frequency OR ra.months IS DISTINCT FROM rb.months
      OR ra.weekdays IS DISTINCT FROM rb.weekdays OR ra.days_of_month IS DISTINCT FROM rb.days_of_month
      OR ra.use_flag IS DISTINCT FROM rb.use_flag THEN 'U' END AS change_type
  FROM j
)
SELECT TIMESTAMP '2025-05-03 00:00:00' AS logged_at, schedule_id,
  CASE WHEN in_a THEN ra.task_name ELSE rb.task_name END AS task_name,
  CASE WHEN in_a THEN ra.start_date ELSE rb.start_date END AS start_date,
  CASE WHEN in_a THEN ra.end_date ELSE rb.end_date END AS end_date,
  CASE WHEN in_a THEN ra.start_time ELSE rb.start_time END AS start_time,
  CASE WHEN in_a THEN ra.frequency ELSE rb.frequency END AS frequency,
  CASE WHEN in_a THEN ra.months ELSE rb.months END AS months,
  CASE WHEN in_a THEN ra.weekdays ELSE rb.weekdays END AS weekdays,
  CASE WHEN in_a THEN ra.days_of_month ELSE rb.days_of_month END AS days_of_month,
  CASE WHEN in_a THEN ra.use_flag ELSE rb.use_flag END AS use_flag,
  change_type,
  CASE WHEN in_a THEN ra.updated_by ELSE rb.updated_by END AS updated_by
FROM c WHERE change_type IS NOT NULL
"""


def classify_requests(spark: SparkSession, root: str) -> DataFrame:
    """Valid calendar-rule requests split into new and already registered names."""
    validated = mt.schedule_requests(table(spark, root, "api_requests"))
    checked = _checked(validated, new_output_dir(spark, "classify_requests"))
    return mt.classify_requests(table(spark, root, "schedules"), checked.filter("valid"))


CLASSIFY_REQUESTS_SQL = f"""
SELECT request_id, taskname AS task_name,
       CASE WHEN taskname IN (SELECT task_name FROM schedules) THEN 'existing' ELSE 'new' END AS kind
FROM ({SCHEDULE_ERRORS_SQL}) WHERE len(errors) = 0
"""


def duplicate_schedule_names(spark: SparkSession, root: str) -> DataFrame:
    """Task names held by more than one rule row."""
    return mt.duplicate_schedule_names(table(spark, root, "schedules"))


DUPLICATE_SCHEDULE_NAMES_SQL = """
SELECT task_name, count(*) AS rule_count, list_sort(list(schedule_id)) AS schedule_ids,
       count(DISTINCT (start_date, end_date, start_time, frequency, months, weekdays, days_of_month)) > 1 AS differing
FROM schedules GROUP BY task_name HAVING count(*) > 1
"""


def update_cron_tasks(spark: SparkSession, root: str) -> DataFrame:
    """The next cron-task table after partial updates, written with a report of requests for unknown tasks."""
    updated, unknown = mt.update_cron_tasks(table(spark, root, "cron_tasks"), table(spark, root, "api_requests"))
    out = new_output_dir(spark, "update_cron_tasks")
    unknown.write.parquet(out + "/unknown_tasks")
    return write_table(updated, out + "/cron_tasks")


_PATCHED_SQL = ",\n  ".join(
    f"arg_max({{'v': {f'upper({k})' if k == 'useyn' else k}}}, (received_at, request_id)) FILTER (list_contains(keys, '{k}')) AS p_{c}"
    for k, c in mt.CRON_FIELDS.items())

UPDATE_CRON_TASKS_SQL = f"""
WITH p AS (
  SELECT taskname, max(received_at) AS touched_at,
  {_PATCHED_SQL}
  FROM ({PARSED_REQUESTS_SQL}) r
  JOIN (SELECT request_id, json_keys(CASE WHEN json_valid(trim(body, ' \t\n\r')) THEN trim(body, ' \t\n\r') END) AS keys FROM api_requests) k USING (request_id)
  WHERE body_ok AND endpoint = '/cron/tasks' GROUP BY taskname
)
SELECT t.task_name, {", ".join(f"CASE WHEN p_{c} IS NULL THEN t.{c} ELSE p_{c}.v END AS {c}" for c in list(mt.CRON_FIELDS.values())[:-1])},
  {utc('t.created_at')} AS created_at, coalesce(touched_at, {utc('t.updated_at')}) AS updated_at,
  CASE WHEN p_use_flag IS NULL THEN t.use_flag ELSE p_use_flag.v END AS use_flag
FROM cron_tasks t LEFT JOIN p ON p.taskname = t.task_name
"""
