"""Cron-task jobs: expansion, diagnostics, search, next launches and load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.functions import cron as cronf
from cadence.operators import cron, jobstore
from cadence.plans.common import DEFAULT_AS_OF, table
from cadence.session import new_output_dir
from cadence.sources.tables import write_table

# Default range (start excluded, end included): the week after the extract.
RANGE_START, RANGE_END = "2025-05-03 00:00:00", "2025-05-10 00:00:00"


def expand_cron(spark: SparkSession, root: str, start=RANGE_START, end=RANGE_END) -> DataFrame:
    """Every firing minute of every cron task in ``(start, end]``."""
    return cron.expand_cron(table(spark, root, "cron_tasks"), start, end)


def audit_cron(spark: SparkSession, root: str) -> DataFrame:
    """Diagnostics for every task whose rule is missing, malformed or never fires."""
    return cron.audit_cron(table(spark, root, "cron_tasks"))


def list_cron_launches(spark: SparkSession, root: str, name=None, requestor=None, modifier=None,
                       start="20250503000000", end="20250510000000") -> DataFrame:
    """The cron search endpoint as a job: matching active tasks and their launches."""
    return cron.list_cron_launches(table(spark, root, "cron_tasks"), name, requestor, modifier, start, end)


def next_cron_launch(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each cron task's first firing after ``as_of``."""
    return cron.next_cron_launch(table(spark, root, "cron_tasks"), as_of)


def refresh_job_store(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What happens to every job so that it holds its cron task's next launch; the next job store is written."""
    out = new_output_dir(spark, "refresh_job_store")
    changes = write_table(
        jobstore.refresh_job_store(table(spark, root, "jobs"), table(spark, root, "cron_tasks"), as_of), out + "/changes")
    changes.filter("action <> 'removed'").select("job_id", "next_run_epoch", "payload").write.parquet(out + "/jobs")
    return changes.drop("payload")


def forecast_cron_load(spark: SparkSession, root: str, start=RANGE_START, end=RANGE_END) -> DataFrame:
    """Planned firings and distinct tasks per hour from the active cron tasks."""
    return cron.forecast_cron_load(table(spark, root, "cron_tasks"), start, end)


def search_cron_tasks(spark: SparkSession, root: str, name=None, requestor=None, modifier=None) -> DataFrame:
    """Active cron tasks whose name, requestor or modifier contain the given text."""
    return cron.search_cron_tasks(table(spark, root, "cron_tasks"), name, requestor, modifier)


SEARCH_CRON_TASKS_SQL = """
SELECT task_name, cron, command, requestor, modifier, result, timezone('UTC', created_at) AS created_at,
       timezone('UTC', updated_at) AS updated_at, use_flag
FROM cron_tasks WHERE use_flag = 'Y' ORDER BY task_name
"""


# DuckDB statement of the cron dialect, used to check the Spark jobs above.

_ITEM = r"^(\*|([0-9]+)(-([0-9]+))?)(/([0-9]+))?$"


def _field_sql(text: str, lo: int, hi: int) -> str:
    """DuckDB: a field's text to ``{'ok': bool, 'vals': list}``."""
    item = (
        "lambda x: {"
        f"'ok': regexp_full_match(x, '{_ITEM[1:-1]}')"
        f" AND NOT (regexp_extract(x, '{_ITEM}', 2) <> '' AND regexp_extract(x, '{_ITEM}', 4) = ''"
        f"          AND regexp_extract(x, '{_ITEM}', 6) <> '')"
        f" AND coalesce(_a >= {lo} AND _b <= {hi} AND _a <= _b AND _s >= 1, false),"
        f" 'vals': CASE WHEN regexp_full_match(x, '{_ITEM[1:-1]}') AND coalesce(_a >= {lo} AND _b <= {hi}"
        f" AND _a <= _b AND _s >= 1, false) THEN range(_a, _b + 1, _s) END}}"
    )
    a = f"(CASE WHEN regexp_extract(x, '{_ITEM}', 1) = '*' THEN {lo} ELSE TRY_CAST(regexp_extract(x, '{_ITEM}', 2) AS INTEGER) END)"
    b = (f"(CASE WHEN regexp_extract(x, '{_ITEM}', 1) = '*' THEN {hi} "
         f"WHEN regexp_extract(x, '{_ITEM}', 4) <> '' THEN TRY_CAST(regexp_extract(x, '{_ITEM}', 4) AS INTEGER) "
         f"ELSE {a} END)")
    step = f"(CASE WHEN regexp_extract(x, '{_ITEM}', 6) <> '' THEN TRY_CAST(regexp_extract(x, '{_ITEM}', 6) AS INTEGER) ELSE 1 END)"
    item = item.replace("_a", a).replace("_b", b).replace("_s", step)
    return f"list_transform(string_split({text}, ','), {item})"


def _names_sql(text: str, names: list[str], first: int) -> str:
    # Neighbouring names share the separator between them, so every other one is left for the second pass.
    for i, name in [*enumerate(names)] * 2:
        text = f"regexp_replace({text}, '(^|[^a-z0-9/]){name}($|[^a-z0-9])', '\\1{first + i}\\2', 'g')"
    return text


def _macro_sql(low: str) -> str:
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in cronf.MACROS.items())
    return f"CASE {low} {cases} ELSE {low} END"


_FIELD_SPECS = [("minute", 0, 59, None, 0), ("hour", 0, 23, None, 0), ("dom", 1, 31, None, 0),
                ("month", 1, 12, cronf.MONTH_NAMES, 1), ("dow", 0, 7, cronf.DAY_NAMES, 0)]


def _parsed_sql(source: str) -> str:
    texts = ", ".join(
        f"{_names_sql(f'coalesce(fl[{i}], {chr(39)}{chr(39)})', names, first) if names else f'coalesce(fl[{i}], {chr(39)}{chr(39)})'} AS t_{name}"
        for i, (name, _, _, names, first) in enumerate(_FIELD_SPECS, start=1)
    )
    items = ", ".join(f"{_field_sql(f't_{name}', lo, hi)} AS i_{name}" for name, lo, hi, _, _ in _FIELD_SPECS)
    valid = " AND ".join(f"coalesce(list_bool_and(list_transform(i_{n}, lambda p: p.ok)), false)" for n, *_ in _FIELD_SPECS)
    vals = ", ".join(
        f"list_sort(list_distinct(flatten(list_transform(i_{n}, lambda p: coalesce(p.vals, []))))) AS v_{n}"
        if n != "dow" else
        "list_sort(list_distinct(list_transform(flatten(list_transform(i_dow, lambda p: coalesce(p.vals, []))), lambda d: d % 7))) AS v_dow"
        for n, *_ in _FIELD_SPECS
    )
    return f"""
WITH b AS (
  SELECT *, row_number() OVER () AS _row, regexp_replace(cron, '^\\s+|\\s+$', '', 'g') AS trimmed FROM {source}
), m AS (
  SELECT *, regexp_split_to_array({_macro_sql('lower(trimmed)')}, '\\s+') AS fl FROM b
), t AS (SELECT *, {texts} FROM m),
i AS (SELECT *, {items} FROM t),
v AS (SELECT *, len(fl) = 5 AND {valid} AS well_formed, {vals}, t_dom = '*' AS dom_star, t_dow = '*' AS dow_star FROM i)
SELECT *,
  CASE WHEN cron IS NULL OR trimmed = '' THEN 'missing'
       WHEN NOT well_formed THEN 'malformed'
       WHEN NOT dom_star AND dow_star AND NOT list_bool_or(list_transform(v_month, lambda mo:
            list_bool_or(list_transform(v_dom, lambda d: d <= CASE WHEN mo = 2 THEN 29 WHEN mo IN (4, 6, 9, 11) THEN 30 ELSE 31 END))))
         THEN 'never'
       ELSE 'ok' END AS state,
  flatten(list_transform(v_hour, lambda h: list_transform(v_minute, lambda mi: h * 60 + mi))) AS minute_of_day
FROM v
"""


def _day_match_sql(d: str) -> str:
    dom, dow = f"list_contains(v_dom, dayofmonth({d}))", f"list_contains(v_dow, dayofweek({d}))"
    return (f"(list_contains(v_month, month({d})) AND CASE WHEN dom_star AND dow_star THEN true "
            f"WHEN dom_star THEN {dow} WHEN dow_star THEN {dom} ELSE {dom} OR {dow} END)")


def _fired_sql(source: str, start: str, end: str) -> str:
    return f"""
WITH p AS ({_parsed_sql(source)}),
d AS (
  SELECT p.*, CAST(g.d AS DATE) AS d FROM p,
    LATERAL (SELECT unnest(generate_series(TIMESTAMP '{start[:10]}', TIMESTAMP '{end[:10]}', INTERVAL 1 DAY)) AS d) g
  WHERE state = 'ok'
), f AS (
  SELECT d.*, CAST(d AS TIMESTAMP) + to_minutes(CAST(unnest(minute_of_day) AS BIGINT)) AS launch_at
  FROM d WHERE {_day_match_sql('d')}
)
SELECT * FROM f WHERE launch_at > TIMESTAMP '{start}' AND launch_at <= TIMESTAMP '{end}'
"""


def _diagnostics_sql(source: str) -> str:
    return f"""
SELECT *, CASE state WHEN 'missing' THEN '{cronf.NO_RULE_TEXT}' WHEN 'malformed' THEN '{cronf.MALFORMED_PREFIX}' || cron
                     WHEN 'never' THEN '{cronf.NEVER_PREFIX}' || cron END AS diagnostic
FROM ({_parsed_sql(source)}) WHERE state <> 'ok'
"""


EXPAND_CRON_SQL = f"SELECT task_name, cron, launch_at FROM ({_fired_sql('cron_tasks', RANGE_START, RANGE_END)})"

AUDIT_CRON_SQL = f"SELECT task_name, cron, diagnostic FROM ({_diagnostics_sql('cron_tasks')})"

_ACTIVE = "(SELECT * FROM cron_tasks WHERE use_flag = 'Y')"

LIST_CRON_LAUNCHES_SQL = f"""
SELECT task_name, requestor, modifier, launch FROM (
  SELECT task_name, requestor, modifier, strftime(launch_at, '%Y%m%d%H%M%S') AS launch
  FROM ({_fired_sql(_ACTIVE, RANGE_START, RANGE_END)})
  UNION ALL
  SELECT task_name, requestor, modifier, diagnostic FROM ({_diagnostics_sql(_ACTIVE)})
) ORDER BY task_name, launch
"""

FORECAST_CRON_LOAD_SQL = f"""
SELECT date_trunc('hour', launch_at) AS hour, count(*) AS launches, count(DISTINCT task_name) AS tasks
FROM ({_fired_sql(_ACTIVE, RANGE_START, RANGE_END)}) GROUP BY 1
"""


def _next_launch_sql(source: str) -> str:
    return f"""
WITH p AS ({_parsed_sql(source)}),
d AS (
  SELECT p._row, p.minute_of_day, CAST(g.d AS DATE) AS d, p.v_dom, p.v_dow, p.v_month, p.dom_star, p.dow_star
  FROM p, LATERAL (SELECT unnest(generate_series(TIMESTAMP '2025-05-03', TIMESTAMP '2025-05-03' + INTERVAL 3000 DAY,
                                                 INTERVAL 1 DAY)) AS d) g
  WHERE p.state = 'ok'
), c AS (
  SELECT _row, min(CAST(d AS TIMESTAMP) + to_minutes(CAST(list_filter(minute_of_day,
           lambda mi: CAST(d AS TIMESTAMP) + to_minutes(CAST(mi AS BIGINT)) > TIMESTAMP '2025-05-03 00:00:00')[1] AS BIGINT))) AS next_launch_at
  FROM d WHERE {_day_match_sql('d')}
  GROUP BY _row
)
SELECT p.task_name, p.cron, c.next_launch_at FROM p LEFT JOIN c USING (_row)
"""


NEXT_CRON_LAUNCH_SQL = _next_launch_sql("cron_tasks")

REFRESH_JOB_STORE_SQL = f"""
WITH t AS (
  SELECT task_name, epoch(min(next_launch_at) FILTER (WHERE active)) AS launch
  FROM (
    SELECT task_name, next_launch_at, true AS active FROM ({_next_launch_sql(_ACTIVE)})
    UNION ALL SELECT task_name, NULL, false FROM cron_tasks
  ) WHERE task_name IS NOT NULL GROUP BY 1
), j AS (
  SELECT coalesce(job_id, task_name) AS job_id, next_run_epoch AS held, launch,
         CASE WHEN job_id IS NULL THEN 'inserted'
              WHEN task_name IS NOT NULL AND launch IS NULL THEN 'removed'
              WHEN held <> launch THEN 'updated' ELSE 'unchanged' END AS action
  FROM jobs FULL JOIN t ON job_id = task_name
)
SELECT job_id, CASE action WHEN 'unchanged' THEN held WHEN 'removed' THEN NULL ELSE launch END AS next_run_epoch, action
FROM j WHERE action <> 'inserted' OR launch IS NOT NULL
"""
