"""Live views over streams of runs, status changes, host samples and requests.

Each ``start_*`` function starts a streaming query from a source folder
and returns it; each ``read_*`` function resolves the sink into the current
batch table. ``trigger`` is passed to ``DataStreamWriter.trigger`` (for
example ``{"availableNow": True}`` to process what has arrived and stop).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadence import schemas
from cadence.functions.status import canonical_status, status_label
from cadence.functions.timefmt import to_datetime
from cadence.operators import ids
from cadence.operators import maintenance as mt
from cadence.operators import monitoring, resources
from cadence.operators import runs as ops
from cadence.sources.files import child_names
from cadence.sources.requests import parse_requests
from cadence.sources.tables import write_table
from cadence.sources.versions import Version, current_version, publish, read_version
from cadence.streaming import sinks

RUNS_COLUMNS = ops.RUN_COLUMNS


def read_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files that match ``source`` or lie in folders that do, read with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _start(df: DataFrame, checkpoint: str, mode: str, batch_fn, trigger: dict | None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(batch_fn)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# Hourly status counts --------------------------------------------------------

HOURLY_SCHEMA = "hour TIMESTAMP, status STRING, cnt BIGINT"


def hourly_status(runs_stream: DataFrame) -> DataFrame:
    """Distinct runs per hour and canonical status, over a stream of run rows.

    Repeats are dropped by ``run_id`` with every id kept in the checkpoint, so
    an extract delivered again in a later batch counts once and no row is ever
    dropped as late.
    """
    return runs_stream.dropDuplicates(["run_id"]).groupBy(
        F.date_trunc("hour", "scheduled_at").alias("hour"), canonical_status(F.col("status")).alias("status")
    ).agg(F.count("*").alias("cnt"))


def start_hourly_status(runs_stream: DataFrame, sink: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Keep the hourly counts in ``sink``; each batch writes the counts it changed."""
    return _start(hourly_status(runs_stream), checkpoint, "update",
                  sinks.keyed_batch_writer(sink, ["hour", "status"]), trigger)


def read_hourly_status(spark: SparkSession, sink: str) -> DataFrame:
    """Current hourly counts: the latest count of every (hour, status)."""
    return sinks.latest_by_key(sinks.batches(spark, sink, HOURLY_SCHEMA), ["hour", "status"])


# Latest status per run ------------------------------------------------------

CURRENT_SCHEMA = "run_id BIGINT, status STRING, changed_at TIMESTAMP, seq INT"


def current_status(events_stream: DataFrame) -> DataFrame:
    """Latest change per run by ``(changed_at, seq)``, whatever the arrival order."""
    return ops.latest_events(events_stream)


def start_current_status(events_stream: DataFrame, sink: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Upsert each run's latest change into ``sink`` per micro-batch."""
    return _start(current_status(events_stream), checkpoint, "update",
                  sinks.keyed_batch_writer(sink, ["run_id"], ["changed_at", "seq"]), trigger)


def read_current_status(spark: SparkSession, sink: str) -> DataFrame:
    """Current status of every run: its row with the greatest ``(changed_at, seq)``."""
    rows = sinks.batches(spark, sink, CURRENT_SCHEMA)
    return sinks.latest_by_key(rows, ["run_id"], ["changed_at", "seq"]).select("run_id", "status", "changed_at", "seq")


# Registered runs handed to the launcher once ----------------------------------

READY_COLUMNS = ["run_id", "schedule_id", "task_name", "scheduled_at"]


def ready_runs(runs_stream: DataFrame) -> DataFrame:
    """Runs stored as 'R', each ``run_id`` once across all batches and restarts."""
    return runs_stream.filter(F.col("status") == "R").dropDuplicates(["run_id"]).select(*READY_COLUMNS)


def start_ready_runs(runs_stream: DataFrame, sink: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Append ready runs to a Parquet sink; the file sink's log makes each batch land once."""
    writer = ready_runs(runs_stream).writeStream.outputMode("append").format("parquet")
    writer = writer.option("checkpointLocation", checkpoint).option("path", sink)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_ready_runs(spark: SparkSession, sink: str) -> DataFrame:
    """Everything emitted to the launcher so far."""
    return spark.read.parquet(sink)


# Due runs dispatched once ------------------------------------------------------

DISPATCHED_SCHEMA = ("run_id BIGINT, task_name STRING, scheduled_at TIMESTAMP, wait_seconds DOUBLE, status STRING, "
                     "updated_at TIMESTAMP")


def start_dispatch_due_runs(runs_stream: DataFrame, status_events: DataFrame, sink: str, checkpoint: str, as_of,
                            horizon: dt.timedelta = dt.timedelta(seconds=5), include_overdue: bool = False,
                            trigger=None) -> StreamingQuery:
    """Mark each due run as running in ``sink``, once across all batches and restarts.

    The sink itself says what earlier batches dispatched, so the stream keeps
    no other state; a replayed batch replaces only its own rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = sinks.batches(batch.sparkSession, sink, DISPATCHED_SCHEMA, before=batch_id)
        sinks.write_batch(
            ops.dispatch_due_runs(batch, status_events, as_of, horizon, include_overdue, earlier), sink, batch_id)

    return _start(runs_stream, checkpoint, "append", write, trigger)


def read_dispatched_runs(spark: SparkSession, sink: str) -> DataFrame:
    """Every run dispatched so far."""
    return sinks.batches(spark, sink, DISPATCHED_SCHEMA).drop(sinks.BATCH_COLUMN)


# Host metric reports -------------------------------------------------------

def latest_host_samples(host_stream: DataFrame) -> DataFrame:
    """Each host's sample with the greatest ``sampled_at``; a late older sample never wins."""
    return resources.latest_per(host_stream, ["host"])


def start_host_metrics(host_stream: DataFrame, sink: str, checkpoint: str, network_unit: str = "MB",
                       trigger=None) -> StreamingQuery:
    """Keep a formatted report of every host's latest sample in ``sink``."""

    def write(df: DataFrame, batch_id: int) -> None:
        sinks.write_keyed(resources.metrics_report(df, network_unit), sink, batch_id, ["host"], ["sampled_at"])

    return _start(latest_host_samples(host_stream), checkpoint, "update", write, trigger)


def read_host_metrics(spark: SparkSession, sink: str) -> DataFrame:
    """Current report per host: the row of its newest sample."""
    schema = ("host STRING, sampled_at TIMESTAMP, cpu STRING, memory STRING, disk STRING, mem_total STRING, "
              "mem_used STRING, mem_available STRING, net_recv STRING, net_sent STRING")
    return sinks.latest_by_key(sinks.batches(spark, sink, schema), ["host"], ["sampled_at"])


# Live board over changing statuses -------------------------------------------------

BOARD_RUNS_SCHEMA = "run_id BIGINT, hour TIMESTAMP, status STRING, changed_at TIMESTAMP, seq INT"


def _board_window(state: str, start: dt.datetime, end: dt.datetime) -> str:
    return f"{state}/boards/{start:%Y%m%d%H%M%S%f}-{end:%Y%m%d%H%M%S%f}"


def _newest_board(spark: SparkSession, window: str) -> str | None:
    """The folder of a window's board that was begun last."""
    begun = [int(n.split("=")[1]) for n in child_names(spark, window) if n.startswith("from=")]
    return f"{window}/from={max(begun)}" if begun else None


def _board_runs(runs: DataFrame, changes: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """The runs of a board's window, each with its hour and its status after ``changes``."""
    inside = ops.distinct_runs(monitoring.filter_between(runs, "scheduled_at", start, end))
    latest = ops.latest_events(changes).withColumnRenamed("status", "_new")
    return inside.join(latest, "run_id", "left").select(
        "run_id", F.date_trunc("hour", "scheduled_at").alias("hour"),
        canonical_status(F.when(F.col("changed_at").isNotNull(), F.col("_new")).otherwise(F.col("status"))).alias("status"),
        "changed_at", "seq")


def start_status_board(runs: DataFrame, events_stream: DataFrame, state: str, checkpoint: str, as_of,
                       radius: dt.timedelta = dt.timedelta(hours=12), trigger=None) -> StreamingQuery:
    """Merge streamed status changes into the run table and move the board's counts per batch.

    When a board is first asked for, or was left out of some batches, its runs
    are read once, with their hours and statuses. From then on a batch reads what it brings and what is known of
    the board's own runs, never the run table or the history of changes:

    * the latest change of each run goes to ``state/changes``, which together
      with ``runs`` is the updated run table (see ``read_updated_runs``);
    * a run of the board that changes takes one from the count of its old
      status and adds one to that of its new status; the new counts replace the
      old ones.

    Every output lies in the batch's own folder and follows from those of
    earlier batches, so a replayed batch writes the same rows again.
    """
    at = to_datetime(as_of)
    start, end = at - radius, at + radius
    session, window, changes = runs.sparkSession, _board_window(state, start, end), f"{state}/changes"
    board, latest_batch = _newest_board(session, window), max(sinks.batch_ids(session, changes), default=-1)
    begin = current_version(session, f"{board}/begin") if board else Version()
    if not begin.number or int(board.split("from=")[1]) <= latest_batch not in sinks.batch_ids(session, f"{board}/counts"):
        board = f"{window}/from={latest_batch + 1}"
        known = _board_runs(runs, sinks.batches(session, changes, CURRENT_SCHEMA), start, end)
        begin = publish(known, f"{board}/begin", current_version(session, f"{board}/begin"))

    def write(latest: DataFrame, batch_id: int) -> None:
        spark = latest.sparkSession
        sinks.write_keyed(latest, changes, batch_id, ["run_id"], ["changed_at", "seq"])
        fresh = spark.read.schema(CURRENT_SCHEMA).parquet(sinks.batch_path(changes, batch_id))
        moved = sinks.batches(spark, f"{board}/runs", BOARD_RUNS_SCHEMA, before=batch_id).drop(sinks.BATCH_COLUMN)
        known = read_version(spark, f"{board}/begin", BOARD_RUNS_SCHEMA, begin).unionByName(moved)
        before = sinks.latest_by_key(known, ["run_id"], ["changed_at", "seq"]).select("run_id", "hour", F.col("status").alias("_old"))
        steps = write_table(
            before.join(fresh, "run_id").select("run_id", "hour", "_old", canonical_status(F.col("status")).alias("status"), "changed_at", "seq"),
            sinks.batch_path(f"{board}/steps", batch_id), "overwrite")
        counts = _board_counts(spark, board, batch_id)
        for status, change in (("_old", -1), ("status", 1)):
            counts = counts.union(steps.select("hour", status, F.lit(change).cast("bigint")))
        totals = counts.groupBy("hour", "status").agg(F.sum("cnt").alias("cnt")).where("cnt > 0")
        sinks.write_batch(totals, f"{board}/counts", batch_id)
        sinks.write_keyed(steps.drop("_old"), f"{board}/runs", batch_id, ["run_id"], ["changed_at", "seq"])

    return _start(current_status(events_stream), checkpoint, "update", write, trigger)


def _board_counts(spark: SparkSession, board: str, before: int | None = None) -> DataFrame:
    """The board's counts after all batches before ``before``."""
    if any(before is None or b < before for b in sinks.batch_ids(spark, f"{board}/counts")):
        return sinks.last_batch(spark, f"{board}/counts", HOURLY_SCHEMA, before)
    known = read_version(spark, f"{board}/begin", BOARD_RUNS_SCHEMA)
    return known.groupBy("hour", "status").agg(F.count("*").alias("cnt"))


def read_status_board(spark: SparkSession, state: str, as_of, radius: dt.timedelta = dt.timedelta(hours=12)) -> DataFrame:
    """The board after the latest batch, in hour and status order."""
    at = to_datetime(as_of)
    return monitoring.board_of_counts(_board_counts(spark, _newest_board(spark, _board_window(state, at - radius, at + radius))))


def read_updated_runs(spark: SparkSession, runs: DataFrame, state: str) -> DataFrame:
    """The run table with every streamed status change applied."""
    return ops.apply_status_events(runs, sinks.batches(spark, f"{state}/changes", CURRENT_SCHEMA))


# Continuous registration ---------------------------------------------------------

HIGHEST_SCHEMA = "schedule_id BIGINT, run_id BIGINT"


def registered_rules(spark: SparkSession, schedules: DataFrame, state: str, before: int | None = None,
                     names: DataFrame | None = None) -> DataFrame:
    """The rule table after every batch before ``before``: the starting rules overlaid with the changed ones.

    With ``names``, only rules of those names.
    """
    changed = sinks.latest_by_key(sinks.batches(spark, f"{state}/rules", schemas.SCHEDULES, before), ["schedule_id"])
    columns = schemas.SCHEDULES.names
    if names is not None:
        schedules, changed = (rows.join(names, "task_name", "left_semi") for rows in (schedules, changed))
    untouched = schedules.join(changed.select("schedule_id"), "schedule_id", "left_anti")
    return untouched.select(*columns).unionByName(changed.select(*columns))


def registered_runs(spark: SparkSession, runs: DataFrame, state: str) -> DataFrame:
    """The run table after every batch so far.

    The starting runs lose every name any batch applied; each applied name
    then has the runs regenerated by the last batch that applied it.
    """
    names = sinks.batches(spark, f"{state}/applied_names", "task_name STRING")
    added = sinks.batches(spark, f"{state}/added_runs", schemas.RUNS)
    last = names.groupBy("task_name").agg(F.max(sinks.BATCH_COLUMN).alias(sinks.BATCH_COLUMN))
    current_added = added.join(last, ["task_name", sinks.BATCH_COLUMN], "left_semi").drop(sinks.BATCH_COLUMN)
    kept = ops.distinct_runs(runs).join(names.select("task_name"), "task_name", "left_anti")
    return kept.select(*RUNS_COLUMNS).unionByName(current_added.select(*RUNS_COLUMNS))


def start_register_schedules(schedules: DataFrame, runs: DataFrame, requests_stream: DataFrame, state: str,
                             checkpoint: str, as_of, trigger=None) -> StreamingQuery:
    """Apply calendar-rule requests as they arrive, keeping rules and runs current.

    Both tables are log-structured. A batch looks up the rules of its own names
    and logs those rules as changed, the names it applied, and the runs it
    regenerated for them (see ``registered_rules`` and ``registered_runs``); it
    never writes a whole table. The highest ids so far are kept with each
    batch, so no batch reads earlier runs. Invalid requests go to a quarantine.
    Everything is written under the batch's own folder, so a replayed batch
    rewrites the same rows and each request is applied exactly once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        validated = mt.validate_schedule_requests(
            parse_requests(batch.filter(F.col("endpoint") == mt.SCHEDULE_ENDPOINT))
        )
        checked = write_table(validated, sinks.batch_path(f"{state}/requests", batch_id), "overwrite")
        sinks.write_batch(mt.quarantine(checked), f"{state}/quarantine", batch_id)
        valid = checked.filter("valid")
        names = valid.select("task_name").distinct()
        highest = sinks.last_batch(spark, f"{state}/highest_ids", HIGHEST_SCHEMA, before=batch_id).first()
        rule_id, run_id = highest or (ids.high_water_mark(schedules, "schedule_id"), ids.high_water_mark(runs, "run_id"))
        own = registered_rules(spark, schedules, state, batch_id, names)
        sinks.write_keyed(mt.upsert_schedules(own, valid, as_of, rule_id), f"{state}/rules", batch_id, ["schedule_id"])
        changed = spark.read.schema(schemas.SCHEDULES).parquet(sinks.batch_path(f"{state}/rules", batch_id))
        # Regenerate from an empty run table: only the ids' floor matters here.
        fresh = write_table(mt.regenerate_runs(changed, runs.limit(0), names, as_of, id_floor=run_id),
                            sinks.batch_path(f"{state}/added_runs", batch_id), "overwrite")
        new = [(max(rule_id, ids.high_water_mark(changed, "schedule_id")), max(run_id, ids.high_water_mark(fresh, "run_id")))]
        sinks.write_batch(spark.createDataFrame(new, HIGHEST_SCHEMA), f"{state}/highest_ids", batch_id)
        sinks.write_keyed(names, f"{state}/applied_names", batch_id, ["task_name"])

    return _start(requests_stream, checkpoint, "append", write, trigger)


def read_registered_runs(spark: SparkSession, state: str, runs: DataFrame) -> DataFrame:
    """The current run table kept by the registration stream."""
    return registered_runs(spark, runs, state)


# Alerts ---------------------------------------------------------------------------

ALERT_COLUMNS = ["run_id", "seq", "task_name", "status", "occurred_at", "category", "state", "title"]


def stage_alerts(events_stream: DataFrame, runs: DataFrame) -> DataFrame:
    """An unread alert for every status change, each ``(run_id, seq)`` once across batches and restarts.

    Repeats are dropped by a key that the checkpoint keeps for good, so no
    change is dropped as late. The task name comes from the run table, read
    anew for each batch; the alert of an unknown run has none.
    """
    names = runs.select("run_id", "task_name").distinct()
    changes = events_stream.dropDuplicates(["run_id", "seq"])
    stage = F.coalesce(status_label(canonical_status(F.col("status"))), F.col("status"), F.lit("unknown"))
    task = F.coalesce("task_name", F.concat(F.lit("run "), F.col("run_id").cast("string")), F.lit("a run"))
    return changes.join(names, "run_id", "left").select(
        "run_id", "seq", "task_name", "status", F.col("changed_at").alias("occurred_at"), F.lit("task").alias("category"),
        F.lit("unread").alias("state"), F.concat(task, F.lit(": "), stage).alias("title"))


def start_stage_alerts(events_stream: DataFrame, runs: DataFrame, sink: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Append alerts to a Parquet table; the file sink's log makes each batch land once."""
    writer = stage_alerts(events_stream, runs).writeStream.outputMode("append").format("parquet")
    writer = writer.option("checkpointLocation", checkpoint).option("path", sink)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_stage_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """Every alert given so far."""
    return spark.read.parquet(sink)
