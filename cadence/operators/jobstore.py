"""The job store kept in line with the cron tasks.

A job holds the next launch of the task it is named after, in seconds since
1970, and a payload for the scheduler that runs it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.cron import next_cron_launch


def task_launches(cron_tasks: DataFrame, as_of) -> DataFrame:
    """Per task name its next launch over all rows in use, NULL when it has none, and a payload for it.

    Columns: ``task_name, launch_epoch, task_payload``. The payload is the
    earliest launching rule as JSON. A name stored in many rows is folded
    before the shuffle.
    """
    fires = (F.col("use_flag") == "Y") & F.col("next_launch_at").isNotNull()
    launch = F.struct(F.col("next_launch_at").alias("at"), F.struct("task_name", "cron", "command").alias("rule"))
    return (
        next_cron_launch(cron_tasks, as_of, ("command", "use_flag"))
        .groupBy("task_name")
        .agg(F.min(F.when(fires, launch)).alias("_first"))
        .select(
            "task_name",
            F.unix_timestamp("_first.at").cast("double").alias("launch_epoch"),
            F.encode(F.to_json("_first.rule"), "UTF-8").alias("task_payload"),
        )
    )


def refresh_job_store(jobs: DataFrame, cron_tasks: DataFrame, as_of) -> DataFrame:
    """Every job with what must happen to it: ``job_id, next_run_epoch, payload, action``.

    * ``inserted``: the task has a launch but no job yet.
    * ``removed``: the job's task is stored but never launches again.
    * ``updated``: the job held another instant than its task's next launch.
    * ``unchanged``: all others, among them paused jobs (NULL
      ``next_run_epoch``) and jobs that are named after no task.
    """
    tasks = task_launches(cron_tasks, as_of).filter(F.col("task_name").isNotNull())
    stored = jobs.select("job_id", "next_run_epoch", "payload", F.lit(True).alias("_job"))
    both = stored.join(tasks.withColumn("_task", F.lit(True)), F.col("job_id") == F.col("task_name"), "full_outer")
    launch, held = F.col("launch_epoch"), F.col("next_run_epoch")
    action = (
        F.when(F.col("_job").isNull(), F.when(launch.isNotNull(), F.lit("inserted")))
        .when(F.col("_task").isNotNull() & launch.isNull(), F.lit("removed"))
        .when(held != launch, F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    changed = F.col("action").isin("inserted", "updated")
    return both.withColumn("action", action).filter(F.col("action").isNotNull()).select(
        F.coalesce("job_id", "task_name").alias("job_id"),
        F.when(changed, launch).when(F.col("action") == "unchanged", held).alias("next_run_epoch"),
        F.when(F.col("action") == "inserted", F.col("task_payload")).otherwise(F.col("payload")).alias("payload"),
        "action",
    )
