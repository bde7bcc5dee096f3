"""Every job whose result is stated in SQL gives exactly the rows its SQL states.

Run over the sf0.01 tables and over the small folder of odd rows (NULLs,
repeated rows and repeated keys).
"""

from __future__ import annotations

import pytest

from cadence.plans import cron, kpis, monitoring, recurrence, requests, resources, runs, series, streaming, worklists
from tests.compare import assert_same_rows, duck

JOBS = [
    (monitoring.hourly_status_board, monitoring.HOURLY_STATUS_BOARD_SQL),
    (monitoring.hourly_status_counts, monitoring.HOURLY_STATUS_COUNTS_SQL),
    (monitoring.run_status_counts, monitoring.RUN_STATUS_COUNTS_SQL),
    (monitoring.execution_state_counts, monitoring.EXECUTION_STATE_COUNTS_SQL),
    (kpis.average_duration, kpis.AVERAGE_DURATION_SQL),
    (kpis.average_throughput, kpis.AVERAGE_THROUGHPUT_SQL),
    (kpis.department_counts, kpis.DEPARTMENT_COUNTS_SQL),
    (kpis.start_delay_by_task, kpis.START_DELAY_BY_TASK_SQL),
    (kpis.running_executions, kpis.RUNNING_EXECUTIONS_SQL),
    (kpis.execution_failure_rate, kpis.EXECUTION_FAILURE_RATE_SQL),
    (kpis.hourly_concurrency, kpis.HOURLY_CONCURRENCY_SQL),
    (recurrence.normalize_rules, recurrence.NORMALIZE_RULES_SQL),
    (recurrence.expand_schedules, recurrence.EXPAND_SCHEDULES_SQL),
    (recurrence.next_schedule_launch, recurrence.NEXT_SCHEDULE_LAUNCH_SQL),
    (recurrence.forecast_calendar_load, recurrence.FORECAST_CALENDAR_LOAD_SQL),
    (recurrence.reconcile_runs_with_rules, recurrence.RECONCILE_RUNS_WITH_RULES_SQL),
    (recurrence.materialize_runs, recurrence.MATERIALIZE_RUNS_SQL),
    (cron.search_cron_tasks, cron.SEARCH_CRON_TASKS_SQL),
    (cron.expand_cron, cron.EXPAND_CRON_SQL),
    (cron.audit_cron, cron.AUDIT_CRON_SQL),
    (cron.list_cron_launches, cron.LIST_CRON_LAUNCHES_SQL),
    (cron.next_cron_launch, cron.NEXT_CRON_LAUNCH_SQL),
    (cron.refresh_job_store, cron.REFRESH_JOB_STORE_SQL),
    (cron.forecast_cron_load, cron.FORECAST_CRON_LOAD_SQL),
    (requests.ingest_api_requests, requests.INGEST_API_REQUESTS_SQL),
    (requests.validate_schedule_requests, requests.VALIDATE_SCHEDULE_REQUESTS_SQL),
    (requests.validate_cron_requests, requests.VALIDATE_CRON_REQUESTS_SQL),
    (requests.create_cron_tasks, requests.CREATE_CRON_TASKS_SQL),
    (requests.upsert_schedules, requests.UPSERT_SCHEDULES_SQL),
    (requests.register_schedules, requests.REGISTER_SCHEDULES_SQL),
    (requests.schedule_change_log, requests.SCHEDULE_CHANGE_LOG_SQL),
    (requests.classify_requests, requests.CLASSIFY_REQUESTS_SQL),
    (requests.duplicate_schedule_names, requests.DUPLICATE_SCHEDULE_NAMES_SQL),
    (runs.apply_status_events, runs.APPLY_STATUS_EVENTS_SQL),
    (runs.dispatch_due_runs, runs.DISPATCH_DUE_RUNS_SQL),
    (runs.due_runs, runs.DUE_RUNS_SQL),
    (runs.overdue_runs, runs.OVERDUE_RUNS_SQL),
    (runs.export_runs_csv, runs.EXPORT_RUNS_CSV_SQL),
    (runs.write_runs_by_day, runs.WRITE_RUNS_BY_DAY_SQL),
    (runs.orphan_runs, runs.ORPHAN_RUNS_SQL),
    (runs.invalid_status_transitions, runs.INVALID_STATUS_TRANSITIONS_SQL),
    (runs.label_status, runs.LABEL_STATUS_SQL),
    (runs.task_overview, runs.TASK_OVERVIEW_SQL),
    (runs.reconcile_runs_with_executions, runs.RECONCILE_RUNS_WITH_EXECUTIONS_SQL),
    (runs.search_runs, runs.SEARCH_RUNS_SQL),
    (runs.search_schedules, runs.SEARCH_SCHEDULES_SQL),
    (runs.lookup_run, runs.LOOKUP_RUN_SQL),
    (runs.list_runs, runs.LIST_RUNS_SQL),
    (runs.export_runs_json, runs.EXPORT_RUNS_JSON_SQL),
    (runs.due_jobs, runs.DUE_JOBS_SQL),
    (runs.next_run_time, runs.NEXT_RUN_TIME_SQL),
    (resources.host_metrics_report, resources.HOST_METRICS_REPORT_SQL),
    (resources.top_cpu_processes, resources.TOP_CPU_PROCESSES_SQL),
    (resources.top_memory_processes, resources.TOP_MEMORY_PROCESSES_SQL),
    (resources.latest_cpu_samples, resources.LATEST_CPU_SAMPLES_SQL),
    (resources.memory_breakdown, resources.MEMORY_BREAKDOWN_SQL),
    (resources.disk_utilization, resources.DISK_UTILIZATION_SQL),
    (resources.process_commands, resources.PROCESS_COMMANDS_SQL),
    (resources.host_cpu_hourly, resources.HOST_CPU_HOURLY_SQL),
    (resources.daily_network_traffic, resources.DAILY_NETWORK_TRAFFIC_SQL),
    (resources.search_processes, resources.SEARCH_PROCESSES_SQL),
    (worklists.work_item_list, worklists.WORK_ITEM_LIST_SQL),
    (worklists.open_item_calendar, worklists.OPEN_ITEM_CALENDAR_SQL),
    (worklists.calendar_window, worklists.CALENDAR_WINDOW_SQL),
    (worklists.notification_feed, worklists.NOTIFICATION_FEED_SQL),
    (worklists.daily_notification_counts, worklists.DAILY_NOTIFICATION_COUNTS_SQL),
    (requests.update_cron_tasks, requests.UPDATE_CRON_TASKS_SQL),
    (runs.archive_runs, runs.ARCHIVE_RUNS_SQL),
    (series.fill_host_samples, series.FILL_HOST_SAMPLES_SQL),
    (series.host_outages, series.HOST_OUTAGES_SQL),
    (series.execution_resource_peaks, series.EXECUTION_RESOURCE_PEAKS_SQL),
    (series.failure_streaks, series.FAILURE_STREAKS_SQL),
    (series.disk_full_forecast, series.DISK_FULL_FORECAST_SQL),
    (series.status_timeline, series.STATUS_TIMELINE_SQL),
    (streaming.stream_stage_alerts, streaming.STREAM_STAGE_ALERTS_SQL),
    (streaming.stream_hourly_status, streaming.STREAM_HOURLY_STATUS_SQL),
    (streaming.stream_current_status, streaming.STREAM_CURRENT_STATUS_SQL),
    (streaming.stream_ready_runs, streaming.STREAM_READY_RUNS_SQL),
    (streaming.stream_dispatch_due_runs, streaming.STREAM_DISPATCH_DUE_RUNS_SQL),
    (streaming.stream_host_metrics, resources.HOST_METRICS_REPORT_SQL),
    (streaming.stream_status_board, streaming.STREAM_STATUS_BOARD_SQL),
    (streaming.stream_register_schedules, streaming.STREAM_REGISTER_SCHEDULES_SQL),
]

IDS = [job.__name__ for job, _ in JOBS]


@pytest.mark.parametrize("job,sql", JOBS, ids=IDS)
def test_matches_sql_at_sf001(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("job,sql", JOBS, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd), sql)
