"""Every named job, by name, for tools that run jobs by name (the command line, timing)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cadence.plans import cron, kpis, monitoring, recurrence, requests, resources, runs, series, streaming, worklists

JOBS: dict[str, Callable[..., DataFrame]] = {
    "hourly_status_board": monitoring.hourly_status_board,
    "hourly_status_counts": monitoring.hourly_status_counts,
    "run_status_counts": monitoring.run_status_counts,
    "execution_state_counts": monitoring.execution_state_counts,
    "approx_daily_active_tasks": monitoring.approx_daily_active_tasks,
    "average_duration": kpis.average_duration,
    "average_throughput": kpis.average_throughput,
    "department_counts": kpis.department_counts,
    "start_delay_by_task": kpis.start_delay_by_task,
    "duration_quantiles": kpis.duration_quantiles,
    "running_executions": kpis.running_executions,
    "execution_failure_rate": kpis.execution_failure_rate,
    "hourly_concurrency": kpis.hourly_concurrency,
    "normalize_rules": recurrence.normalize_rules,
    "expand_schedules": recurrence.expand_schedules,
    "next_schedule_launch": recurrence.next_schedule_launch,
    "forecast_calendar_load": recurrence.forecast_calendar_load,
    "reconcile_runs_with_rules": recurrence.reconcile_runs_with_rules,
    "materialize_runs": recurrence.materialize_runs,
    "expand_cron": cron.expand_cron,
    "audit_cron": cron.audit_cron,
    "list_cron_launches": cron.list_cron_launches,
    "next_cron_launch": cron.next_cron_launch,
    "forecast_cron_load": cron.forecast_cron_load,
    "search_cron_tasks": cron.search_cron_tasks,
    "ingest_api_requests": requests.ingest_api_requests,
    "validate_schedule_requests": requests.validate_schedule_requests,
    "validate_cron_requests": requests.validate_cron_requests,
    "create_cron_tasks": requests.create_cron_tasks,
    "upsert_schedules": requests.upsert_schedules,
    "register_schedules": requests.register_schedules,
    "update_cron_tasks": requests.update_cron_tasks,
    "schedule_change_log": requests.schedule_change_log,
    "classify_requests": requests.classify_requests,
    "duplicate_schedule_names": requests.duplicate_schedule_names,
    "apply_status_events": runs.apply_status_events,
    "dispatch_due_runs": runs.dispatch_due_runs,
    "due_runs": runs.due_runs,
    "overdue_runs": runs.overdue_runs,
    "export_runs_csv": runs.export_runs_csv,
    "write_runs_by_day": runs.write_runs_by_day,
    "orphan_runs": runs.orphan_runs,
    "invalid_status_transitions": runs.invalid_status_transitions,
    "label_status": runs.label_status,
    "task_overview": runs.task_overview,
    "reconcile_runs_with_executions": runs.reconcile_runs_with_executions,
    "search_runs": runs.search_runs,
    "search_schedules": runs.search_schedules,
    "lookup_run": runs.lookup_run,
    "export_runs_json": runs.export_runs_json,
    "list_runs": runs.list_runs,
    "archive_runs": runs.archive_runs,
    "due_jobs": runs.due_jobs,
    "next_run_time": runs.next_run_time,
    "refresh_job_store": cron.refresh_job_store,
    "host_metrics_report": resources.host_metrics_report,
    "top_cpu_processes": resources.top_cpu_processes,
    "top_memory_processes": resources.top_memory_processes,
    "latest_cpu_samples": resources.latest_cpu_samples,
    "memory_breakdown": resources.memory_breakdown,
    "disk_utilization": resources.disk_utilization,
    "process_commands": resources.process_commands,
    "host_cpu_hourly": resources.host_cpu_hourly,
    "daily_network_traffic": resources.daily_network_traffic,
    "search_processes": resources.search_processes,
    "fill_host_samples": series.fill_host_samples,
    "host_outages": series.host_outages,
    "execution_resource_peaks": series.execution_resource_peaks,
    "failure_streaks": series.failure_streaks,
    "disk_full_forecast": series.disk_full_forecast,
    "status_timeline": series.status_timeline,
    "work_item_list": worklists.work_item_list,
    "open_item_calendar": worklists.open_item_calendar,
    "calendar_window": worklists.calendar_window,
    "notification_feed": worklists.notification_feed,
    "daily_notification_counts": worklists.daily_notification_counts,
    "stream_hourly_status": streaming.stream_hourly_status,
    "stream_current_status": streaming.stream_current_status,
    "stream_ready_runs": streaming.stream_ready_runs,
    "stream_dispatch_due_runs": streaming.stream_dispatch_due_runs,
    "stream_host_metrics": streaming.stream_host_metrics,
    "stream_status_board": streaming.stream_status_board,
    "stream_register_schedules": streaming.stream_register_schedules,
    "stream_stage_alerts": streaming.stream_stage_alerts,
}


def run_job(spark: SparkSession, name: str, root: str, **params) -> DataFrame:
    """Run job ``name`` over the tables in ``root``."""
    if name not in JOBS:
        raise KeyError(f"unknown job {name!r}; known: {', '.join(sorted(JOBS))}")
    return JOBS[name](spark, root, **params)
