"""Calendar-rule jobs: typing, expansion, next launches, load forecasts, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import recurrence
from cadence.operators.maintenance import materialize_runs as _materialize
from cadence.plans.common import DEFAULT_AS_OF, table
from cadence.session import new_output_dir
from cadence.sources.tables import write_table

# Default forecast and reconciliation window: the week after the extract.
WINDOW_FROM, WINDOW_TO = "2025-05-03", "2025-05-09"

def normalized_rules_sql(source: str = "schedules") -> str:
    """DuckDB: the rule relation ``source`` typed as normalize_rules describes."""
    return NORMALIZED_RULES_TEMPLATE.replace("{source}", source)


NORMALIZED_RULES_TEMPLATE = r"""
WITH s AS (
  SELECT *, string_split(start_time, ':') AS tp FROM {source}
), t AS (
  SELECT *,
    start_time IS NULL OR (
      len(tp) = 3
      AND list_bool_and(list_transform(tp, lambda x: regexp_full_match(trim(x), '[+-]?[0-9]+')))
      AND coalesce(TRY_CAST(trim(tp[1]) AS INTEGER) BETWEEN 0 AND 23, false)
      AND coalesce(TRY_CAST(trim(tp[2]) AS INTEGER) BETWEEN 0 AND 59, false)
      AND coalesce(TRY_CAST(trim(tp[3]) AS INTEGER) BETWEEN 0 AND 59, false)) AS time_valid
  FROM s
)
SELECT schedule_id, task_name, start_date, end_date, frequency,
  CAST(CASE WHEN start_time IS NULL THEN 8 WHEN time_valid THEN TRY_CAST(trim(tp[1]) AS INTEGER) END AS INTEGER) AS hour,
  CAST(CASE WHEN start_time IS NULL THEN 0 WHEN time_valid THEN TRY_CAST(trim(tp[2]) AS INTEGER) END AS INTEGER) AS minute,
  CAST(CASE WHEN start_time IS NULL THEN 0 WHEN time_valid THEN TRY_CAST(trim(tp[3]) AS INTEGER) END AS INTEGER) AS second,
  time_valid,
  CASE WHEN months IS NOT NULL THEN list_filter(list_transform(list_filter(list_transform(string_split(months, ','), lambda x: trim(x)), lambda x: regexp_full_match(x, '[+-]?[0-9]+')), lambda x: TRY_CAST(x AS INTEGER)), lambda x: x IS NOT NULL) END AS months,
  CASE WHEN weekdays IS NOT NULL THEN list_filter(list_transform(list_filter(list_transform(string_split(weekdays, ','), lambda x: trim(x)), lambda x: regexp_full_match(x, '[+-]?[0-9]+')), lambda x: TRY_CAST(x AS INTEGER)), lambda x: x IS NOT NULL) END AS weekdays,
  CASE WHEN days_of_month IS NOT NULL THEN list_filter(list_transform(list_filter(list_transform(string_split(days_of_month, ','), lambda x: trim(x)), lambda x: regexp_full_match(x, '[+-]?[0-9]+')), lambda x: TRY_CAST(x AS INTEGER)), lambda x: x IS NOT NULL) END AS days_of_month
FROM t
"""


NORMALIZED_RULES_SQL = normalized_rules_sql()


def launches_sql(lo: str, hi: str, source: str = "schedules") -> str:
    """DuckDB: (schedule_id, task_name, launch_at) of every rule between two day expressions."""
    return f"""
WITH n AS ({normalized_rules_sql(source)}),
d AS (
  SELECT n.*, CAST(g.d AS DATE) AS d
  FROM n, LATERAL (SELECT unnest(generate_series(CAST({lo} AS TIMESTAMP), CAST({hi} AS TIMESTAMP), INTERVAL 1 DAY)) AS d) g
  WHERE time_valid AND start_date IS NOT NULL AND end_date IS NOT NULL AND {lo} <= {hi}
)
SELECT schedule_id, task_name,
       CAST(d AS TIMESTAMP) + to_seconds(hour * 3600 + minute * 60 + second) AS launch_at
FROM d
WHERE (months IS NULL OR list_contains(months, month(d)))
  AND ((frequency IS NULL OR frequency = 'daily') AND (days_of_month IS NULL OR list_contains(days_of_month, dayofmonth(d)))
    OR frequency = 'weekly' AND coalesce(list_contains(weekdays, isodow(d) - 1), false)
    OR frequency = 'monthly' AND list_contains(coalesce(days_of_month, [1]), dayofmonth(d)))
"""


def normalize_rules(spark: SparkSession, root: str) -> DataFrame:
    """The rule table with typed time and list columns."""
    return recurrence.normalize_rules(table(spark, root, "schedules"))


NORMALIZE_RULES_SQL = NORMALIZED_RULES_SQL


def expand_schedules(spark: SparkSession, root: str, from_day=None, to_day=None) -> DataFrame:
    """Every launch of every calendar rule, optionally inside a window of days."""
    return recurrence.expand_schedules(table(spark, root, "schedules"), from_day, to_day)


EXPAND_SCHEDULES_SQL = launches_sql("start_date", "end_date")


def next_schedule_launch(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each calendar rule's next launch at or after ``as_of``."""
    return recurrence.next_schedule_launch(table(spark, root, "schedules"), as_of)


NEXT_SCHEDULE_LAUNCH_SQL = f"""
WITH l AS ({launches_sql("greatest(start_date, DATE '2025-05-03')", "end_date")})
SELECT s.schedule_id, s.task_name, min(l.launch_at) FILTER (WHERE l.launch_at >= TIMESTAMP '2025-05-03 00:00:00') AS next_launch_at
FROM schedules s LEFT JOIN l USING (schedule_id)
GROUP BY s.schedule_id, s.task_name
"""


def forecast_calendar_load(spark: SparkSession, root: str, from_day=WINDOW_FROM, to_day=WINDOW_TO) -> DataFrame:
    """Planned launches and distinct tasks per hour over a window of days."""
    return recurrence.forecast_calendar_load(table(spark, root, "schedules"), from_day, to_day)


_WINDOW_LAUNCHES_SQL = launches_sql(
    f"greatest(start_date, DATE '{WINDOW_FROM}')", f"least(end_date, DATE '{WINDOW_TO}')"
)

FORECAST_CALENDAR_LOAD_SQL = f"""
WITH l AS ({_WINDOW_LAUNCHES_SQL})
SELECT date_trunc('hour', launch_at) AS hour, count(*) AS launches, count(DISTINCT task_name) AS tasks
FROM l GROUP BY 1
"""


def reconcile_runs_with_rules(spark: SparkSession, root: str, from_day=WINDOW_FROM, to_day=WINDOW_TO) -> DataFrame:
    """Missing, unexpected and doubled runs against the rules over a window of days."""
    return recurrence.reconcile_runs_with_rules(
        table(spark, root, "schedules"), table(spark, root, "runs"), from_day, to_day
    )


RECONCILE_RUNS_WITH_RULES_SQL = f"""
WITH e AS (SELECT DISTINCT schedule_id, launch_at FROM ({_WINDOW_LAUNCHES_SQL})),
r AS (
  SELECT schedule_id, timezone('UTC', scheduled_at) AS scheduled_at, count(DISTINCT run_id) AS run_count
  FROM runs
  WHERE CAST(timezone('UTC', scheduled_at) AS DATE) BETWEEN DATE '{WINDOW_FROM}' AND DATE '{WINDOW_TO}'
  GROUP BY 1, 2
)
SELECT coalesce(r.schedule_id, e.schedule_id) AS schedule_id, coalesce(r.scheduled_at, e.launch_at) AS scheduled_at,
       e.schedule_id IS NOT NULL AS expected, coalesce(r.run_count, 0) AS run_count
FROM r FULL OUTER JOIN e ON r.schedule_id = e.schedule_id AND r.scheduled_at = e.launch_at
WHERE e.schedule_id IS NULL OR r.schedule_id IS NULL OR r.run_count > 1
"""


def materialize_runs(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, start_id: int = 1,
                     from_day=None, to_day=None) -> DataFrame:
    """A freshly built run table of every rule's launches, written and read back."""
    runs = _materialize(table(spark, root, "schedules"), as_of, start_id, from_day, to_day)
    return write_table(runs, new_output_dir(spark, "materialize_runs") + "/runs")


MATERIALIZE_RUNS_SQL = f"""
WITH l AS ({EXPAND_SCHEDULES_SQL})
SELECT CAST(row_number() OVER (ORDER BY schedule_id, launch_at) AS BIGINT) AS run_id,
       schedule_id, task_name, launch_at AS scheduled_at, 'R' AS status,
       TIMESTAMP '2025-05-03 00:00:00' AS created_at, TIMESTAMP '2025-05-03 00:00:00' AS updated_at
FROM l
"""
