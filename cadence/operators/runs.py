"""Run-table operators: current status, status merges, due and overdue runs, labels.

The run table repeats rows of overlapping extracts as identical copies, so
every operator that returns runs collapses them by ``run_id`` first; rows
equal in ``run_id`` are copies, so keeping one of them loses nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.status import LABELS, canonical_status, status_code, status_color, status_label
from cadence.functions.timefmt import seconds_between, to_datetime, ts_lit

RUN_COLUMNS = ["run_id", "schedule_id", "task_name", "scheduled_at", "status", "created_at", "updated_at"]


def distinct_runs(runs: DataFrame) -> DataFrame:
    """One row per ``run_id``; hash-partitions on ``run_id`` for later joins on it.

    Used where the result is joined on ``run_id`` next, so the join reuses
    this shuffle. Where the rows are only returned, ``once`` is cheaper.
    """
    return runs.dropDuplicates(["run_id"])


def once(rows: DataFrame) -> DataFrame:
    """Collapse identical copies with a hash aggregate over the projected columns."""
    return rows.distinct()


def latest_events(status_events: DataFrame) -> DataFrame:
    """Each run's latest status change: greatest ``(changed_at, seq)``.

    A map-side partial aggregate keeps one candidate per run and partition,
    so a run with a very large share of the events costs no single task
    more than its own partition. Repeated copies and arrival order do not
    change the result.
    """
    order = F.struct("changed_at", "seq")
    latest = F.max_by(F.struct("status", "changed_at", "seq"), order)
    return status_events.groupBy("run_id").agg(latest.alias("_e")).select(
        "run_id", "_e.status", "_e.changed_at", "_e.seq"
    )


def apply_status_events(runs: DataFrame, status_events: DataFrame) -> DataFrame:
    """Next run table: each run's latest event sets its status and ``updated_at``.

    Transitions are not checked. Runs without events are unchanged; events
    for unknown runs change nothing (see ``unknown_run_events``).
    """
    latest = latest_events(status_events).select(
        "run_id", F.col("status").alias("_status"), F.col("changed_at").alias("_at")
    )
    joined = distinct_runs(runs).join(latest, "run_id", "left")
    return joined.select(
        "run_id", "schedule_id", "task_name", "scheduled_at",
        F.when(F.col("_at").isNotNull(), F.col("_status")).otherwise(F.col("status")).alias("status"),
        "created_at",
        F.when(F.col("_at").isNotNull(), F.col("_at")).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def unknown_run_events(runs: DataFrame, status_events: DataFrame) -> DataFrame:
    """Distinct events whose ``run_id`` is not in ``runs``."""
    return status_events.join(runs.select("run_id"), "run_id", "left_anti").distinct()


def current_status(runs: DataFrame, status_events: DataFrame) -> DataFrame:
    """Runs with ``current`` = latest event's status, else the stored one, canonical."""
    latest = latest_events(status_events).select("run_id", F.col("status").alias("_event_status"))
    joined = distinct_runs(runs).join(latest, "run_id", "left")
    return joined.withColumn(
        "current", canonical_status(F.coalesce(F.col("_event_status"), F.col("status")))
    ).drop("_event_status")


def _due_window(at: dt.datetime, horizon: dt.timedelta, include_overdue: bool):
    hi = ts_lit(at + horizon)
    if include_overdue:
        return F.col("scheduled_at") <= hi
    return F.col("scheduled_at").between(ts_lit(at), hi)


def due_runs(
    runs: DataFrame,
    as_of,
    horizon: dt.timedelta = dt.timedelta(seconds=5),
    include_overdue: bool = False,
) -> DataFrame:
    """Runs stored as 'R' with ``scheduled_at`` in ``[as_of, as_of + horizon]``.

    With ``include_overdue`` every 'R' run up to ``as_of + horizon``.
    ``wait_seconds`` is negative for overdue runs.
    """
    at = to_datetime(as_of)
    chosen = runs.filter((F.col("status") == "R") & _due_window(at, horizon, include_overdue))
    return once(chosen.select("run_id", "schedule_id", "task_name", "scheduled_at")).withColumn(
        "wait_seconds", seconds_between(F.col("scheduled_at"), ts_lit(at))
    )


def dispatch_due_runs(
    runs: DataFrame,
    status_events: DataFrame,
    as_of,
    horizon: dt.timedelta = dt.timedelta(seconds=5),
    include_overdue: bool = False,
    already_dispatched: DataFrame | None = None,
) -> DataFrame:
    """Runs whose current status is 'R' and that are due; marked 'I' at ``as_of``.

    The time filter is applied before the status merge, so only due runs
    are joined with their events. ``already_dispatched`` (a frame with
    ``run_id``) excludes runs an earlier poll handed out.
    """
    at = to_datetime(as_of)
    due = runs.filter(_due_window(at, horizon, include_overdue))
    if already_dispatched is not None:
        due = due.join(already_dispatched.select("run_id"), "run_id", "left_anti")
    events = status_events.join(due.select("run_id"), "run_id", "left_semi")
    ready = current_status(due, events).filter(F.col("current") == "R")
    return ready.select(
        "run_id", "task_name", "scheduled_at",
        seconds_between(F.col("scheduled_at"), ts_lit(at)).alias("wait_seconds"),
        F.lit("I").alias("status"),
        ts_lit(at).alias("updated_at"),
    )


def set_status(runs: DataFrame, changed: DataFrame, status: str, as_of=None) -> DataFrame:
    """Next run table with the runs in ``changed`` (by ``run_id``) set to ``status``.

    They are updated at ``as_of``, or at their ``updated_at`` in ``changed``
    when it is not given.
    """
    at = F.col("updated_at") if as_of is None else ts_lit(as_of)
    marks = changed.groupBy("run_id").agg(F.min(at).alias("_at"), F.lit(True).alias("_hit"))
    joined = distinct_runs(runs).join(marks, "run_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select(
        "run_id", "schedule_id", "task_name", "scheduled_at",
        F.when(hit, F.lit(status)).otherwise(F.col("status")).alias("status"),
        "created_at",
        F.when(hit, F.col("_at")).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def overdue_runs(runs: DataFrame, status_events: DataFrame, as_of) -> DataFrame:
    """Runs whose current status is still 'R' after their launch time passed."""
    at = to_datetime(as_of)
    past = runs.filter(F.col("scheduled_at") < ts_lit(at))
    # Past runs are most runs, so the events are not pre-filtered by them:
    # the latest-event aggregate folds them map-side and joins once.
    late = current_status(past, status_events).filter(F.col("current") == "R")
    return late.select(
        "run_id", "schedule_id", "task_name", "scheduled_at",
        (seconds_between(ts_lit(at), F.col("scheduled_at")) / 60.0).alias("late_minutes"),
    )


def task_overview(runs: DataFrame, as_of) -> DataFrame:
    """Per task: runs, the last finished run (S, E or K) before ``as_of`` and the next planned one.

    One aggregate over the distinct runs; ``max_by`` and ``min_by`` fold a
    task with very many runs map-side.
    """
    at = ts_lit(as_of)
    runs_once = once(runs.select("run_id", "task_name", "scheduled_at", canonical_status(F.col("status")).alias("status")))
    done = F.col("status").isin("S", "E", "K") & (F.col("scheduled_at") < at)
    planned = (F.col("status") == "R") & (F.col("scheduled_at") >= at)
    return runs_once.groupBy("task_name").agg(
        F.count("*").alias("runs"),
        F.max(F.when(done, F.col("scheduled_at"))).alias("last_finished_at"),
        F.max_by(F.when(done, F.col("status")), F.when(done, F.struct("scheduled_at", "run_id"))).alias("last_status"),
        F.min(F.when(planned, F.col("scheduled_at"))).alias("next_planned_at"),
    )


def orphan_runs(runs: DataFrame, schedules: DataFrame) -> DataFrame:
    """Runs whose non-NULL ``schedule_id`` matches no rule; NULL is allowed."""
    referenced = runs.filter(F.col("schedule_id").isNotNull())
    missing = referenced.join(schedules.select("schedule_id"), "schedule_id", "left_anti")
    return once(missing.select("run_id", "schedule_id", "task_name", "scheduled_at", "status"))


def label_status(runs: DataFrame) -> DataFrame:
    """Stored status with canonical code, label and colour (NULL for unknown codes)."""
    code = status_code(F.col("status"))
    return once(runs.select("run_id", "status")).select(
        "run_id", "status", code.alias("code"),
        status_label(code).alias("label"), status_color(code).alias("color"),
    )


def lookup_by_key(df: DataFrame, key: str, value) -> DataFrame:
    """Point lookup; no match gives no rows."""
    return df.filter(F.col(key) == F.lit(value))


def lookup_run(runs: DataFrame, run_id: int) -> DataFrame:
    """The run with ``run_id``, repeated copies collapsed."""
    return once(lookup_by_key(runs, "run_id", run_id))


# Allowed moves of the run lifecycle R -> I -> S, E or K; a finished run may rerun.
ALLOWED_TRANSITIONS = {
    "R": ("I",),
    "I": ("S", "E", "K"),
    "S": ("R", "I"),
    "E": ("R", "I"),
    "K": ("R", "I"),
}


def _allowed(from_status, to_status):
    cond = F.lit(False)
    for src, targets in ALLOWED_TRANSITIONS.items():
        cond = cond | ((from_status == src) & to_status.isin(*targets))
    return cond


def invalid_status_transitions(status_events: DataFrame) -> DataFrame:
    """Status changes that break the lifecycle; the first change starts from 'R'.

    Each change needs the status of the change before it in the same run. A
    plain window over the run would send all of one run's changes to one
    task, so the lag is taken in two levels: within ``(run_id, hour)``
    slices, and for the first change of a slice, from the last change of
    the run's previous non-empty hour (a table with one row per run and
    hour). Both levels come from one windowed pass over the events, so the
    events are scanned and shuffled once.
    """
    # The join below would infer a NOT NULL filter on one side only; stating
    # it here keeps both sides identical up to the shuffle, which is reused.
    events = (
        status_events.filter(F.col("run_id").isNotNull() & F.col("changed_at").isNotNull())
        .distinct()
        .withColumn("_slice", F.date_trunc("hour", "changed_at"))
    )
    in_slice = Window.partitionBy("run_id", "_slice").orderBy("changed_at", "seq")
    marked = events.withColumns({
        "_prev": F.lag("status").over(in_slice),
        "_is_last": F.lead("seq").over(in_slice).isNull(),
    })
    slice_last = marked.filter("_is_last").select("run_id", "_slice", F.col("status").alias("_last"))
    prior_slice = slice_last.withColumn(
        "_carry", F.lag("_last").over(Window.partitionBy("run_id").orderBy("_slice"))
    ).select("run_id", "_slice", "_carry")
    joined = marked.join(prior_slice, ["run_id", "_slice"], "left")
    from_status = F.coalesce(F.col("_prev"), F.col("_carry"), F.lit("R"))
    return joined.select(
        "run_id", "seq", "changed_at", from_status.alias("from_status"), F.col("status").alias("to_status")
    ).filter(~_allowed(F.col("from_status"), F.col("to_status")))


def reconcile_with_executions(runs: DataFrame, status_events: DataFrame, executions: DataFrame) -> DataFrame:
    """Runs whose current status and execution record disagree, with the kind of problem."""
    planned = current_status(runs, status_events).select(
        "run_id", F.col("task_name").alias("_task"), F.col("current").alias("run_status"), F.lit(True).alias("_run"))
    codes = F.create_map(*[F.lit(x) for code, label in LABELS.items() for x in (label, code)])
    executed = executions.select(
        "run_id", "task_name", F.try_element_at(codes, F.col("state")).alias("execution_status"), F.lit(True).alias("_execution"))
    problem = (
        F.when(F.col("_run").isNull(), "no_run")
        .when(F.col("_execution").isNull(), F.when(~F.col("run_status").eqNullSafe("R"), "no_execution"))
        .when(F.coalesce(F.col("run_status") != F.col("execution_status"), F.lit(True)), "status_differs"))
    return planned.join(executed, "run_id", "full").select(
        "run_id", F.coalesce("_task", "task_name").alias("task_name"), "run_status", "execution_status",
        problem.alias("problem")).where("problem is not null")


def split_finished(runs: DataFrame, status_events: DataFrame, as_of, keep_days: int = 30) -> tuple[DataFrame, DataFrame]:
    """(runs to archive, runs to keep): finished runs launched over ``keep_days`` days before ``as_of`` leave the table.

    Archived runs take the status and time of their latest change; the others stay as stored.
    """
    latest = latest_events(status_events).select("run_id", F.col("status").alias("_status"), F.col("changed_at").alias("_at"))
    current = canonical_status(F.when(F.col("_at").isNotNull(), F.col("_status")).otherwise(F.col("status")))
    known = distinct_runs(runs).join(latest, "run_id", "left").withColumn("_current", current)
    oldest = ts_lit(to_datetime(as_of) - dt.timedelta(days=keep_days))
    old = F.coalesce(F.col("_current").isin("S", "E", "K") & (F.col("scheduled_at") < oldest), F.lit(False))
    archived = known.where(old).withColumns({"status": F.col("_current"), "updated_at": F.coalesce("_at", "updated_at")})
    return archived.select(*RUN_COLUMNS), known.where(~old).select(*RUN_COLUMNS)
