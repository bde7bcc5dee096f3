"""Request-driven maintenance: batches equal one-by-one application."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from cadence import schemas
from cadence.operators import maintenance as mt
from cadence.operators import runs as ops
from cadence.sources import tables
from cadence.sources.requests import ingest_requests, parse_requests

T = dt.datetime
AS_OF = "2025-01-01 00:00:00"


def requests_frame(spark, bodies):
    rows = [(i + 1, T(2024, 12, 1) + dt.timedelta(minutes=i), ep, b) for i, (ep, b) in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.API_REQUESTS)


def schedules_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.SCHEDULES)


def body(**kw):
    return json.dumps(kw, ensure_ascii=False)


def test_ingest_quarantines_unusable_bodies(spark):
    bodies = [
        ("/tasks", body(taskname="a", start_date="2025-01-01", end_date="2025-01-31", n=5)),
        ("/tasks", '  {"taskname": 12, "start_time": null, "frequency": ["x", 1]}  '),
        ("/tasks", '{"taskname": "cut'),
        ("/tasks", ""),
        ("/tasks", None),
        ("/tasks", "[1, 2]"),
        ("/tasks", '{"taskname": "a"} trailing'),
        ("/cron/tasks", '{"taskname": "\\uc791\\uc5c5", "useyn": true}'),
    ]
    typed, quarantined = ingest_requests(requests_frame(spark, bodies))
    got = {r.request_id: r for r in typed.collect()}
    assert sorted(got) == [1, 2, 8]
    assert got[2].taskname == "12" and got[2].start_time is None and got[2].frequency == '["x",1]'
    assert got[8].taskname == "작업" and got[8].useyn == "true"
    reasons = {r.request_id: r.reason for r in quarantined.collect()}
    assert reasons == {3: "not_a_json_object", 4: "empty_body", 5: "null_body", 6: "not_a_json_object",
                       7: "not_a_json_object"}


def test_schedule_validation_codes_in_order(spark):
    bodies = [
        ("/tasks", body(taskname="ok", start_date="2025-01-01", end_date="2024-12-01")),
        ("/tasks", body(start_date="", end_date="2025-02-30", start_time="8:00", frequency="Daily",
                        register="x" * 41)),
        ("/tasks", "not json"),
    ]
    got = {r.request_id: (r.valid, r.errors)
           for r in mt.validate_schedule_requests(parse_requests(requests_frame(spark, bodies))).collect()}
    assert got[1] == (True, [])
    assert got[2] == (False, ["missing_taskname", "missing_start_date", "bad_end_date", "bad_start_time",
                              "bad_frequency", "too_long"])
    assert got[3] == (False, ["malformed_body"])


def _apply_one_by_one(schedules, requests, as_of):
    """Model: apply valid requests in arrival order to a list of rule dicts."""
    table = [dict(r) for r in schedules]
    next_id = max(r["schedule_id"] for r in table) + 1
    for req in requests:
        name = req["taskname"]
        fields = {
            "start_date": dt.date.fromisoformat(req["start_date"]), "end_date": dt.date.fromisoformat(req["end_date"]),
            "start_time": req.get("start_time"), "frequency": req.get("frequency"),
            "months": req.get("specific_months"), "weekdays": req.get("specific_weekdays"),
            "days_of_month": req.get("specific_days_of_month"),
        }
        hits = [r for r in table if r["task_name"] == name]
        if hits:
            for r in hits:
                r.update(fields, use_flag="C", updated_at=as_of,
                         updated_by=req.get("lastchanger") or r["created_by"])
        else:
            table.append(dict(schedule_id=next_id, task_name=name, **fields, use_flag="C",
                              created_by=req.get("register"),
                              updated_by=req.get("lastchanger") or req.get("register"),
                              created_at=as_of, updated_at=as_of))
            next_id += 1
    return table


def test_upsert_equals_one_by_one_application(spark):
    base = [
        (1, "a", dt.date(2024, 1, 1), dt.date(2024, 2, 1), "09:00:00", "daily", "1", None, None, "Y",
         "ann", "ann", T(2024, 1, 1), T(2024, 1, 1)),
        (2, "b", dt.date(2024, 1, 1), dt.date(2024, 2, 1), None, None, None, None, None, "N",
         "bob", "bob", T(2024, 1, 1), None),
        (5, "b", dt.date(2024, 1, 1), dt.date(2024, 2, 1), None, None, None, None, None, "Y",
         "cid", "cid", T(2024, 1, 1), None),
        (7, "untouched", dt.date(2024, 1, 1), dt.date(2024, 2, 1), None, None, None, None, None, "Y",
         "dan", "dan", T(2024, 1, 1), None),
    ]
    reqs = [
        dict(taskname="a", start_date="2025-01-01", end_date="2025-03-01", frequency="weekly", specific_weekdays="1"),
        dict(taskname="new", start_date="2025-01-01", end_date="2025-01-31", register="eve"),
        dict(taskname="b", start_date="2025-02-01", end_date="2025-02-28", lastchanger="fay"),
        dict(taskname="new", start_date="2025-01-05", end_date="2025-01-31", register="gus", lastchanger="hal"),
        dict(taskname="a", start_date="2025-01-01", end_date="2025-03-01", start_time="10:00:00"),
        dict(taskname="new2", start_date="2025-01-01", end_date="2025-01-31", register="ivy"),
        dict(taskname="new2", start_date="2025-01-01", end_date="2025-01-31", register="ivy"),
    ]
    api = requests_frame(spark, [("/tasks", body(**r)) for r in reqs])
    valid = mt.schedule_requests(api).filter("valid")
    got = mt.upsert_schedules(schedules_frame(spark, base), valid, AS_OF).collect()
    as_of = T(2025, 1, 1)
    keys = [f.name for f in schemas.SCHEDULES.fields]
    base_dicts = [dict(zip(keys, r)) for r in base]
    want = _apply_one_by_one(base_dicts, reqs, as_of)
    assert sorted((r.asDict() for r in got), key=lambda r: r["schedule_id"]) == sorted(
        want, key=lambda r: r["schedule_id"])


def test_kept_runs_are_collapsed_in_parts_of_bounded_size(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(tables, "ROWS_PER_PART", 500)
    runs = spark.range(5_000).select(
        F.col("id").alias("run_id"), F.lit(1).cast("long").alias("schedule_id"), F.lit("kept").alias("task_name"),
        F.lit(T(2024, 1, 1)).alias("scheduled_at"), F.lit("S").alias("status"),
        F.lit(T(2024, 1, 1)).alias("created_at"), F.lit(T(2024, 1, 1)).alias("updated_at"))
    out = mt.regenerate_runs(
        schedules_frame(spark, []), runs.union(runs), spark.createDataFrame([("gone",)], "task_name string"), AS_OF)
    stored = tables.write_table(out, str(tmp_path / "runs"))
    sizes = [r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 5_000 and max(sizes) <= 750


def test_register_regenerates_runs_above_existing_ids(spark):
    base = [
        (1, "a", dt.date(2024, 1, 1), dt.date(2024, 1, 3), "09:00:00", "daily", None, None, None, "Y",
         "ann", "ann", T(2024, 1, 1), T(2024, 1, 1)),
    ]
    runs = spark.createDataFrame([
        (10, 1, "a", T(2024, 1, 1, 9), "S", T(2024, 1, 1), None),
        (10, 1, "a", T(2024, 1, 1, 9), "S", T(2024, 1, 1), None),
        (11, 9, "other", T(2024, 1, 1, 9), "R", T(2024, 1, 1), None),
        (11, 9, "other", T(2024, 1, 1, 9), "R", T(2024, 1, 1), None),
    ], schemas.RUNS)
    reqs = [dict(taskname="a", start_date="2025-01-01", end_date="2025-01-02", start_time="07:00:00"),
            dict(taskname="a", start_date="2025-01-01", end_date="2025-01-02", start_time="07:00:00"),
            dict(taskname="z", start_date="2025-01-01", end_date="2025-01-01")]
    validated = mt.schedule_requests(requests_frame(spark, [("/tasks", body(**r)) for r in reqs]))
    nxt = mt.upsert_schedules(schedules_frame(spark, base), validated.filter("valid"), AS_OF)
    out = mt.regenerate_runs(nxt, runs, validated.filter("valid"), AS_OF).collect()
    got = sorted((r.run_id, r.schedule_id, r.task_name, r.scheduled_at, r.status) for r in out)
    assert got == [
        (11, 9, "other", T(2024, 1, 1, 9), "R"),
        (12, 1, "a", T(2025, 1, 1, 7), "R"),
        (13, 1, "a", T(2025, 1, 2, 7), "R"),
        (14, 2, "z", T(2025, 1, 1, 8), "R"),
    ]


def test_create_cron_tasks_conflicts(spark):
    existing = spark.createDataFrame(
        [("taken", "@daily", "", "ann", "ann", "Pending", T(2024, 1, 1), T(2024, 1, 1), "Y")], schemas.CRON_TASKS)
    bodies = [
        ("/cron/tasks", body(taskname="taken", startconfition="@daily", requestor="bob")),
        ("/cron/tasks", body(taskname="fresh", startconfition="0 9 * * *", requestor="cy", useyn="n",
                             createdate="2024-05-01 10:00:00", modifieddate="bad")),
        ("/cron/tasks", body(taskname="fresh", startconfition="0 9 * * *", requestor="cy")),
        ("/cron/tasks", body(taskname="nocron", requestor="cy")),
    ]
    validated = mt.cron_requests(requests_frame(spark, bodies))
    assert {r.request_id: r.errors for r in validated.collect()}[4] == ["missing_startconfition"]
    outcomes, rows = mt.create_cron_tasks(existing, validated.filter("valid"), AS_OF)
    assert {r.request_id: r.outcome for r in outcomes.collect()} == {1: "conflict", 2: "inserted", 3: "conflict"}
    (row,) = rows.collect()
    assert (row.task_name, row.command, row.modifier, row.result, row.use_flag) == ("fresh", "", "cy", "Pending", "N")
    assert row.created_at == T(2024, 5, 1, 10) and row.updated_at == T(2025, 1, 1)


def test_change_log_types(spark):
    r = (1, "a", dt.date(2024, 1, 1), dt.date(2024, 2, 1), None, "daily", None, None, None, "Y",
         "ann", "ann", T(2024, 1, 1), T(2024, 1, 1))
    before = schedules_frame(spark, [r, (2,) + r[1:], (3,) + r[1:]])
    after = schedules_frame(spark, [
        r[:10] + ("ann", "zed", T(2024, 1, 1), T(2025, 1, 1)),
        (2,) + r[1:5] + ("weekly",) + r[6:],
        (4,) + r[1:],
    ])
    got = {x.schedule_id: x.change_type for x in mt.schedule_change_log(before, after, AS_OF).collect()}
    assert got == {2: "U", 3: "D", 4: "C"}


def test_duplicate_names_differing_is_null_safe(spark):
    r = (1, "a", dt.date(2024, 1, 1), None, None, "daily", None, None, None, "Y",
         "ann", "ann", T(2024, 1, 1), None)
    df = schedules_frame(spark, [r, (2,) + r[1:], (3, "b") + r[2:], (4, "b") + r[2:5] + ("weekly",) + r[6:]])
    got = {x.task_name: (x.rule_count, x.schedule_ids, x.differing)
           for x in mt.duplicate_schedule_names(df).collect()}
    assert got == {"a": (2, [1, 2], False), "b": (2, [3, 4], True)}


def test_status_merge_ignores_arrival_order_and_copies(spark):
    runs = spark.createDataFrame([(1, 1, "a", T(2024, 1, 1), "R", None, None)] * 2, schemas.RUNS)
    events = spark.createDataFrame([
        (1, 2, "S", T(2024, 1, 1, 0, 5)), (1, 1, "I", T(2024, 1, 1, 0, 5)), (1, 2, "S", T(2024, 1, 1, 0, 5)),
        (99, 1, "I", T(2024, 1, 1)),
    ], schemas.STATUS_EVENTS)
    (row,) = ops.apply_status_events(runs, events).collect()
    assert (row.status, row.updated_at) == ("S", T(2024, 1, 1, 0, 5))
    assert [r.run_id for r in ops.unknown_run_events(runs, events).collect()] == [99]


def test_transitions_span_hour_slices(spark):
    events = spark.createDataFrame([
        (1, 1, "I", T(2024, 1, 1, 9, 59)), (1, 2, "S", T(2024, 1, 1, 10, 1)), (1, 3, "E", T(2024, 1, 1, 12, 0)),
        (2, 1, "S", T(2024, 1, 1, 9, 0)),
    ], schemas.STATUS_EVENTS)
    got = sorted((r.run_id, r.seq, r.from_status, r.to_status)
                 for r in ops.invalid_status_transitions(events).collect())
    assert got == [(1, 3, "S", "E"), (2, 1, "R", "S")]


def test_ids_are_unique_and_above_existing(spark):
    from cadence.operators import ids

    existing = spark.range(0, 50).withColumnRenamed("id", "k")
    new = spark.range(0, 1000).select((F.col("id") * 7919 % 100003).alias("order"))
    got = ids.assign_ids(new, existing, "k", "order").orderBy("order").collect()
    assert [r.k for r in got] == list(range(50, 1050))


def test_register_can_keep_finished_runs(spark):
    base = [
        (1, "a", dt.date(2025, 1, 1), dt.date(2025, 1, 3), "09:00:00", "daily", None, None, None, "Y",
         "ann", "ann", T(2024, 1, 1), T(2024, 1, 1)),
    ]
    runs = spark.createDataFrame([
        (10, 1, "a", T(2025, 1, 1, 9), "S", T(2024, 1, 1), None),
        (11, 1, "a", T(2025, 1, 2, 9), "R", T(2024, 1, 1), None),
    ], schemas.RUNS)
    reqs = [dict(taskname="a", start_date="2025-01-01", end_date="2025-01-03", start_time="09:00:00")]
    validated = mt.schedule_requests(requests_frame(spark, [("/tasks", body(**r)) for r in reqs]))
    nxt = mt.upsert_schedules(schedules_frame(spark, base), validated.filter("valid"), AS_OF)
    out = mt.regenerate_runs(nxt, runs, validated.filter("valid"), AS_OF, keep_history=True).collect()
    got = sorted((r.run_id, r.scheduled_at, r.status) for r in out)
    assert got == [(10, T(2025, 1, 1, 9), "S"), (13, T(2025, 1, 2, 9), "R"), (14, T(2025, 1, 3, 9), "R")]


def test_bodies_must_be_one_strict_object_and_numbers_keep_their_spelling(spark):
    bad = ['{"taskname":"a"}}', '{"taskname":"a"} {"taskname":"b"}', "{'taskname':'a'}", '{"taskname":"a\tb"}']
    good = ['{"taskname": 1.50, "frequency": -1e3, "register": "7 \\" 8.0", "start_time": {"h": 1.5}, "use_yn": false}']
    typed, quarantined = ingest_requests(requests_frame(spark, [("/tasks", b) for b in bad + good]))
    assert {r.reason for r in quarantined.collect()} == {"not_a_json_object"} and quarantined.count() == len(bad)
    (row,) = typed.collect()
    assert (row.taskname, row.frequency, row.register, row.start_time, row.use_yn) == (
        "1.50", "-1e3", '7 " 8.0', '{"h":1.5}', "false")
