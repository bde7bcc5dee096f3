"""Declared schemas of every table the library reads or writes.

Tables are always read with these schemas, never inferred. Timestamps are
wall-clock times in a UTC session.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "STRING": StringType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampType(),
    "DOUBLE": DoubleType(),
    "BOOLEAN": BooleanType(),
    "BINARY": BinaryType(),
    "ARRAY<STRING>": ArrayType(StringType()),
    "ARRAY<INT>": ArrayType(IntegerType()),
    "ARRAY<BIGINT>": ArrayType(LongType()),
}


def _struct(columns: str) -> StructType:
    """A schema from ``"name TYPE, name TYPE, ..."`` over the flat types above."""
    fields = []
    for spec in columns.split(", "):
        name, type_name = spec.split(" ", 1)
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

RUNS = _struct(
    "run_id BIGINT, schedule_id BIGINT, task_name STRING, scheduled_at TIMESTAMP, "
    "status STRING, created_at TIMESTAMP, updated_at TIMESTAMP"
)

SCHEDULES = _struct(
    "schedule_id BIGINT, task_name STRING, start_date DATE, end_date DATE, start_time STRING, "
    "frequency STRING, months STRING, weekdays STRING, days_of_month STRING, use_flag STRING, "
    "created_by STRING, updated_by STRING, created_at TIMESTAMP, updated_at TIMESTAMP"
)

API_REQUESTS = _struct(
    "request_id BIGINT, received_at TIMESTAMP, endpoint STRING, body STRING"
)

STATUS_EVENTS = _struct(
    "run_id BIGINT, seq INT, status STRING, changed_at TIMESTAMP"
)

EXECUTIONS = _struct(
    "run_id BIGINT, task_name STRING, state STRING, owner STRING, department STRING, "
    "started_at TIMESTAMP, ended_at TIMESTAMP, pid BIGINT, mem_pct DOUBLE, cpu_pct DOUBLE"
)

CRON_TASKS = _struct(
    "task_name STRING, cron STRING, command STRING, requestor STRING, modifier STRING, "
    "result STRING, created_at TIMESTAMP, updated_at TIMESTAMP, use_flag STRING"
)

JOBS = _struct("job_id STRING, next_run_epoch DOUBLE, payload BINARY")

HOST_SAMPLES = _struct(
    "host STRING, sampled_at TIMESTAMP, cpu_pct DOUBLE, mem_pct DOUBLE, disk_pct DOUBLE, "
    "mem_total BIGINT, mem_used BIGINT, mem_available BIGINT, net_recv BIGINT, net_sent BIGINT"
)

PROCESS_SAMPLES = _struct(
    "host STRING, sampled_at TIMESTAMP, pid BIGINT, name STRING, cpu_pct DOUBLE, "
    "mem_pct DOUBLE, rss_bytes BIGINT, cmdline ARRAY<STRING>"
)

DISK_SAMPLES = _struct(
    "host STRING, sampled_at TIMESTAMP, drive STRING, total_gb BIGINT, used_gb BIGINT, free_gb BIGINT"
)

NOTIFICATIONS = _struct(
    "notification_id BIGINT, category STRING, title STRING, body STRING, state STRING, "
    "occurred_at TIMESTAMP"
)

WORK_ITEMS = _struct(
    "item_id BIGINT, category STRING, title STRING, state STRING, owner STRING, "
    "start_date DATE, due_date DATE"
)

PLACEMENTS = _struct("run_id BIGINT, host STRING")

AGENT_REPORTS = _struct("host STRING, reported_at TIMESTAMP, pid BIGINT, cpu_pct DOUBLE, rss_bytes BIGINT")

SCHEDULE_LOG = _struct(
    "logged_at TIMESTAMP, schedule_id BIGINT, task_name STRING, start_date DATE, end_date DATE, "
    "start_time STRING, frequency STRING, months STRING, weekdays STRING, days_of_month STRING, "
    "use_flag STRING, change_type STRING, updated_by STRING"
)

# The fields a request body may carry, for both registration endpoints. Calendar
# rules use the first eleven; cron tasks the rest.
REQUEST_FIELDS = [
    "taskname", "start_date", "end_date", "start_time", "frequency", "specific_months",
    "specific_weekdays", "specific_days_of_month", "use_yn", "register", "lastchanger",
    "startconfition", "taskcontents", "requestor", "modifier", "result", "useyn",
    "createdate", "modifieddate",
]

TABLES = {
    "runs": RUNS,
    "schedules": SCHEDULES,
    "api_requests": API_REQUESTS,
    "status_events": STATUS_EVENTS,
    "executions": EXECUTIONS,
    "cron_tasks": CRON_TASKS,
    "jobs": JOBS,
    "host_samples": HOST_SAMPLES,
    "process_samples": PROCESS_SAMPLES,
    "disk_samples": DISK_SAMPLES,
    "notifications": NOTIFICATIONS,
    "work_items": WORK_ITEMS,
    "placements": PLACEMENTS,
    "agent_reports": AGENT_REPORTS,
}
