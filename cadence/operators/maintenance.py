"""Rule, run and cron-task table maintenance from batches of requests.

Requests are applied as if one at a time in ``(received_at, request_id)``
order, but computed for the whole batch at once: per name, the last request
supplies the rule fields and the first one the creator. Tables are
immutable; each operator returns the next snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions import rules
from cadence.functions.timefmt import SECOND_PATTERN, ts_lit
from cadence.operators import ids
from cadence.operators.keyed import patch_by_key
from cadence.operators.recurrence import expand_schedules
from cadence.operators.runs import RUN_COLUMNS, distinct_runs
from cadence.session import new_output_dir
from cadence.sources.requests import parse_requests
from cadence.sources.tables import deal_rows, write_table

SCHEDULE_ENDPOINT = "/tasks"
CRON_ENDPOINT = "/cron/tasks"

FREQUENCIES = ("daily", "weekly", "monthly")

# Request key -> rule column, for the fields a registration overwrites.
RULE_FIELDS = {
    "start_date": "start_date",
    "end_date": "end_date",
    "start_time": "start_time",
    "frequency": "frequency",
    "specific_months": "months",
    "specific_weekdays": "weekdays",
    "specific_days_of_month": "days_of_month",
}

# Longest accepted text per request key.
MAX_LENGTHS = {
    "taskname": 100,
    "start_time": 20,
    "frequency": 20,
    "specific_months": 40,
    "specific_weekdays": 40,
    "specific_days_of_month": 40,
    "register": 40,
    "lastchanger": 40,
}

# Request key -> cron-task column, for the fields an update may name.
CRON_FIELDS = {
    "startconfition": "cron",
    "taskcontents": "command",
    "requestor": "requestor",
    "modifier": "modifier",
    "result": "result",
    "useyn": "use_flag",
}

_DAY_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _missing(c: Column) -> Column:
    return c.isNull() | (c == "")


def _as_day(c: Column) -> Column:
    """``yyyy-MM-dd`` text of a real calendar date to DATE, else NULL."""
    parsed = F.to_date(F.try_to_timestamp(c, F.lit("yyyy-MM-dd")))
    return F.when(c.rlike(_DAY_TEXT), parsed)


def _errors(checks: list[tuple[str, Column]], body_ok: Column) -> Column:
    codes = F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]))
    return F.when(body_ok, codes).otherwise(F.array(F.lit("malformed_body")))


def validate_schedule_requests(parsed: DataFrame) -> DataFrame:
    """Parsed '/tasks' requests with ``task_name``, ``valid`` and ordered ``errors``."""
    c = F.col
    time_ok = rules.parse_time(c("start_time"))["valid"]
    checks = [
        ("missing_taskname", _missing(c("taskname"))),
        ("missing_start_date", _missing(c("start_date"))),
        ("missing_end_date", _missing(c("end_date"))),
        ("bad_start_date", ~_missing(c("start_date")) & _as_day(c("start_date")).isNull()),
        ("bad_end_date", ~_missing(c("end_date")) & _as_day(c("end_date")).isNull()),
        ("bad_start_time", c("start_time").isNotNull() & ~time_ok),
        ("bad_frequency", c("frequency").isNotNull() & ~c("frequency").isin(*FREQUENCIES)),
        ("too_long", F.coalesce(
            F.greatest(*[F.length(c(k)) > n for k, n in MAX_LENGTHS.items()]), F.lit(False))),
    ]
    errors = _errors(checks, c("body_ok"))
    return parsed.withColumn("errors", errors).withColumns(
        {"task_name": c("taskname"), "valid": F.size("errors") == 0}
    )


def validate_cron_requests(parsed: DataFrame) -> DataFrame:
    """Parsed '/cron/tasks' requests with ``task_name``, ``valid`` and ordered ``errors``."""
    c = F.col
    checks = [
        ("missing_taskname", c("taskname").isNull()),
        ("missing_startconfition", c("startconfition").isNull()),
        ("missing_requestor", c("requestor").isNull()),
    ]
    errors = _errors(checks, c("body_ok"))
    return parsed.withColumn("errors", errors).withColumns(
        {"task_name": c("taskname"), "valid": F.size("errors") == 0}
    )


def schedule_requests(api_requests: DataFrame) -> DataFrame:
    """Validated '/tasks' requests (every request, valid or not)."""
    return validate_schedule_requests(
        parse_requests(api_requests.filter(F.col("endpoint") == SCHEDULE_ENDPOINT))
    )


def cron_requests(api_requests: DataFrame) -> DataFrame:
    """Validated '/cron/tasks' requests (every request, valid or not)."""
    return validate_cron_requests(
        parse_requests(api_requests.filter(F.col("endpoint") == CRON_ENDPOINT))
    )


def quarantine(validated: DataFrame) -> DataFrame:
    """Invalid requests with their reasons."""
    return validated.filter(~F.col("valid")).select("request_id", "received_at", "endpoint", "task_name", "errors")


def _arrival() -> Column:
    return F.struct("received_at", "request_id")


def _requests_by_name(valid: DataFrame) -> DataFrame:
    """Per name: the last request's rule fields and the first request's creator.

    Both are ``max_by``/``min_by`` aggregates with map-side partial
    aggregation, so a name sent very often is folded before the shuffle.
    """
    fields = [
        (_as_day(F.col(k)) if k in ("start_date", "end_date") else F.col(k)).alias(col)
        for k, col in RULE_FIELDS.items()
    ]
    last = F.max_by(F.struct(*fields, F.col("lastchanger")), _arrival())
    first = F.min_by(F.struct("register", "request_id"), _arrival())
    return valid.groupBy("task_name").agg(last.alias("_last"), first.alias("_first"))


def upsert_schedules(schedules: DataFrame, valid: DataFrame, as_of, id_floor: int = 0) -> DataFrame:
    """Next rule table after applying valid '/tasks' requests by exact name.

    Existing names: every row carrying the name takes the last request's
    rule fields (absent meaning NULL), ``updated_by`` = its lastchanger else
    the row's creator, ``updated_at`` = ``as_of`` and flag 'C'. New names: a
    new row with an id above ``id_floor`` and every existing id, in order of first arrival.
    """
    now = ts_lit(as_of)
    by_name = _requests_by_name(valid)
    joined = schedules.join(by_name, "task_name", "left")
    hit = F.col("_last").isNotNull()

    def pick(column: str) -> Column:
        return F.when(hit, F.col(f"_last.{column}")).otherwise(F.col(column))

    rule_cols = list(RULE_FIELDS.values())
    touched = joined.select(
        "schedule_id", "task_name", *[pick(c).alias(c) for c in rule_cols],
        F.when(hit, F.lit("C")).otherwise(F.col("use_flag")).alias("use_flag"),
        "created_by",
        F.when(hit, F.coalesce(F.col("_last.lastchanger"), F.col("created_by")))
        .otherwise(F.col("updated_by")).alias("updated_by"),
        "created_at",
        F.when(hit, now).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    fresh = by_name.join(schedules.select("task_name"), "task_name", "left_anti").withColumn(
        "_first_request", F.col("_first.request_id")
    )
    fresh = ids.assign_ids(fresh, schedules, "schedule_id", "_first_request", id_floor)
    inserted = fresh.select(
        "schedule_id", "task_name", *[F.col(f"_last.{c}").alias(c) for c in rule_cols],
        F.lit("C").alias("use_flag"),
        F.col("_first.register").alias("created_by"),
        F.coalesce(F.col("_last.lastchanger"), F.col("_first.register")).alias("updated_by"),
        now.alias("created_at"), now.alias("updated_at"),
    )
    return touched.unionByName(inserted)


def classify_requests(schedules: DataFrame, valid: DataFrame) -> DataFrame:
    """'existing' when a stored rule has exactly this name, else 'new'."""
    names = schedules.select("task_name").distinct().withColumn("_known", F.lit(True))
    joined = valid.select("request_id", "task_name").join(names, "task_name", "left")
    kind = F.when(F.col("_known"), F.lit("existing")).otherwise(F.lit("new"))
    return joined.select("request_id", "task_name", kind.alias("kind"))


def materialize_runs(
    schedules: DataFrame,
    as_of,
    start_id: int = 1,
    from_day=None,
    to_day=None,
) -> DataFrame:
    """Planned runs (status 'R') of every rule row, ids consecutive in (rule, time) order.

    Launches are expanded once, into a table under the shared work folder,
    and then counted and numbered from there. A rule launches at
    most once per day, so the launches of one rule are bounded by its
    calendar span, never by the data volume: numbering them with a window
    per rule cannot skew. The number of parts grows with the launches, so a
    task sorts about as many however many rules there are. Rule offsets are
    the running launch counts of all lower rules (``ids.prefix_offsets`` over
    the per-rule counts), and the join on ``schedule_id`` shares its shuffle
    and its sort with the window.
    """
    now = ts_lit(as_of)
    launches = write_table(
        expand_schedules(schedules, from_day, to_day), new_output_dir(schedules.sparkSession, "launches"))
    counts = launches.groupBy("schedule_id").agg(F.count("*").alias("_n"))
    offsets = ids.prefix_offsets(counts, "schedule_id", "_n").select("schedule_id", "_offset")
    position = F.row_number().over(Window.partitionBy("schedule_id").orderBy("launch_at"))
    # Stored launches are so compact that the planner would take many rows for a table to broadcast.
    placed = deal_rows(launches, "schedule_id").withColumn("_position", position).join(offsets.hint("merge"), "schedule_id")
    return placed.select(
        (F.lit(start_id) + F.col("_offset") + F.col("_position") - 1).cast("bigint").alias("run_id"),
        "schedule_id", "task_name", F.col("launch_at").alias("scheduled_at"), F.lit("R").alias("status"),
        now.alias("created_at"), now.alias("updated_at"),
    )


def regenerate_runs(next_schedules: DataFrame, runs: DataFrame, applied: DataFrame, as_of,
                    keep_history: bool = False, id_floor: int | None = None) -> DataFrame:
    """Next run table: drop every run of an applied name, regenerate it from its rule.

    Each applied name is expanded from the rule row carrying it with the
    lowest ``schedule_id``; new run ids lie above every existing one. With
    ``keep_history`` runs that already left status 'R' are kept, and their
    launch times are not planned again. ``id_floor`` raises the lowest new
    id above a value known to the caller (ids already handed out elsewhere).
    """
    names = applied.select("task_name").distinct()
    start_id = max(ids.high_water_mark(runs, "run_id"), id_floor or 0) + 1
    all_runs = distinct_runs(deal_rows(runs, "run_id"))
    kept = all_runs.join(names, "task_name", "left_anti")
    history = None
    if keep_history:
        history = all_runs.join(names, "task_name", "left_semi").filter(F.col("status") != "R")
        kept = kept.unionByName(history)
    lowest = (
        next_schedules.join(names, "task_name", "left_semi")
        .groupBy("task_name")
        .agg(F.min_by(F.struct(*next_schedules.columns), F.col("schedule_id")).alias("_r"))
        .select("_r.*")
    )
    fresh = materialize_runs(lowest, as_of, start_id=start_id)
    if history is not None:
        fresh = fresh.join(history.select("task_name", "scheduled_at"), ["task_name", "scheduled_at"], "left_anti")
    return kept.select(*RUN_COLUMNS).unionByName(fresh.select(*RUN_COLUMNS))


def schedule_change_log(before: DataFrame, after: DataFrame, as_of) -> DataFrame:
    """One audit row per rule inserted ('C'), deleted ('D') or changed ('U').

    Rows match on ``schedule_id``; rule columns and the flag are compared
    with NULL equal to NULL; changes only in the audit columns give no row.
    """
    compared = ["task_name", "start_date", "end_date", "start_time", "frequency",
                "months", "weekdays", "days_of_month", "use_flag"]
    carried = compared + ["updated_by"]
    b = before.select("schedule_id", F.lit(True).alias("_in_b"), *[F.col(c).alias(f"b_{c}") for c in carried])
    a = after.select("schedule_id", F.lit(True).alias("_in_a"), *[F.col(c).alias(f"a_{c}") for c in carried])
    j = b.join(a, "schedule_id", "full_outer")
    same = F.lit(True)
    for c in compared:
        same = same & F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}"))
    in_a, in_b = F.col("_in_a").isNotNull(), F.col("_in_b").isNotNull()
    change = F.when(in_a & ~in_b, F.lit("C")).when(in_b & ~in_a, F.lit("D")).when(~same, F.lit("U"))
    pick = {c: F.when(in_a, F.col(f"a_{c}")).otherwise(F.col(f"b_{c}")) for c in carried}
    return j.withColumn("change_type", change).filter(F.col("change_type").isNotNull()).select(
        ts_lit(as_of).alias("logged_at"), "schedule_id",
        *[pick[c].alias(c) for c in compared], "change_type", pick["updated_by"].alias("updated_by"),
    )


def duplicate_schedule_names(schedules: DataFrame) -> DataFrame:
    """Names held by two or more rule rows, their ids and whether the rules differ."""
    rule = F.struct(*RULE_FIELDS.values())
    grouped = schedules.groupBy("task_name").agg(
        F.count("*").alias("rule_count"),
        F.array_sort(F.collect_list("schedule_id")).alias("schedule_ids"),
        F.min(rule).alias("_lo"), F.max(rule).alias("_hi"),
    )
    return grouped.filter(F.col("rule_count") > 1).select(
        "task_name", "rule_count", "schedule_ids", (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("differing")
    )


def _parse_second(c: Column) -> Column:
    return F.try_to_timestamp(c, F.lit(SECOND_PATTERN))


def create_cron_tasks(cron_tasks: DataFrame, valid: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """(outcomes, inserted rows) for valid cron-task creation requests.

    A request inserts when neither a stored row nor an earlier request has
    its exact name; otherwise it is a conflict. The earliest request per
    name is found with a partial aggregate and joined back on the unique
    ``request_id``, so a name sent very often does not skew a join.
    """
    now = ts_lit(as_of)
    first = valid.groupBy("task_name").agg(F.min_by("request_id", _arrival()).alias("request_id"))
    first = first.select("request_id", F.lit(True).alias("_first"))
    known = cron_tasks.select("task_name").distinct().withColumn("_known", F.lit(True))
    marked = valid.join(first, "request_id", "left").join(known, "task_name", "left")
    inserted = F.coalesce(F.col("_first"), F.lit(False)) & F.col("_known").isNull()
    marked = marked.withColumn("outcome", F.when(inserted, F.lit("inserted")).otherwise(F.lit("conflict")))
    outcomes = marked.select("request_id", "task_name", "outcome")
    rows = marked.filter(F.col("outcome") == "inserted").select(
        "task_name",
        F.col("startconfition").alias("cron"),
        F.coalesce(F.col("taskcontents"), F.lit("")).alias("command"),
        "requestor",
        F.coalesce(F.col("modifier"), F.col("requestor")).alias("modifier"),
        F.coalesce(F.col("result"), F.lit("Pending")).alias("result"),
        F.coalesce(_parse_second(F.col("createdate")), now).alias("created_at"),
        F.coalesce(_parse_second(F.col("modifieddate")), now).alias("updated_at"),
        F.coalesce(F.upper(F.col("useyn")), F.lit("Y")).alias("use_flag"),
    )
    return outcomes, rows


def update_cron_tasks(cron_tasks: DataFrame, api_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(next table, requests that name no task) after partial updates to cron tasks by exact name.

    A request changes the fields that its body names, JSON null included, and
    every request for a task sets its ``updated_at``.
    """
    usable = parse_requests(api_requests.filter(F.col("endpoint") == CRON_ENDPOINT), with_keys=True).filter("body_ok")
    named = F.array_compact(F.array(F.lit("updated_at"), *(F.when(F.array_contains("keys", k), F.lit(c)) for k, c in CRON_FIELDS.items())))
    patches = usable.select(
        "request_id", "received_at", F.col("taskname").alias("task_name"), F.col("received_at").alias("updated_at"), named.alias("named"),
        *((F.upper(k) if k == "useyn" else F.col(k)).alias(c) for k, c in CRON_FIELDS.items()))
    unknown = patches.join(cron_tasks.select("task_name"), "task_name", "left_anti").select("request_id", "received_at", "task_name")
    return patch_by_key(cron_tasks, patches, "task_name", [*CRON_FIELDS.values(), "updated_at"], ["received_at", "request_id"]), unknown
