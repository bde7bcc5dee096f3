"""Keyed insert, update and delete; first value per key; anti and inner probes."""

from __future__ import annotations

from cadence.operators import keyed


def test_insert_unique_reports_conflicts(spark):
    target = spark.createDataFrame([("a", 1)], "job_id string, v int")
    new = spark.createDataFrame([("a", 2, 1), ("b", 3, 2), ("b", 4, 3)], "job_id string, v int, seq int")
    nxt, conflicts = keyed.insert_unique(target, new.select("job_id", "v", "seq"), "job_id", ["seq"])
    assert sorted(tuple(r) for r in nxt.select("job_id", "v").collect()) == [("a", 1), ("b", 3)]
    assert sorted((r.job_id, r.seq) for r in conflicts.collect()) == [("a", 1), ("b", 3)]


def test_delete_and_update_by_key(spark):
    target = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), ("b", 2, "y")], "k string, v int, w string")
    rest, unmatched = keyed.delete_by_key(target, spark.createDataFrame([("b",), ("z",)], "k string"), "k")
    assert [r.k for r in rest.collect()] == ["a"] and [r.k for r in unmatched.collect()] == ["z"]
    emptied, _ = keyed.delete_by_key(target, "ALL", "k")
    assert emptied.count() == 0
    changes = spark.createDataFrame([("a", None, 1), ("a", 5, 2), ("q", 9, 1)], "k string, v int, seq int")
    upd = keyed.update_by_key(target, changes, "k", ["v"])
    assert sorted(tuple(r) for r in upd.collect()) == [("a", 5, "x"), ("b", 2, "y"), ("b", 2, "y")]


def test_first_non_null_per_key(spark):
    df = spark.createDataFrame([("h", 1, None, "p"), ("h", 2, 7, None), ("h", 3, 8, "q")], "k string, t int, a int, b string")
    (row,) = keyed.first_per_key(df, ["k"], "t").collect()
    assert (row.t, row.a, row.b) == (1, 7, "p")


def test_unclaimed_and_resolved(spark):
    due = spark.createDataFrame([(1,), (2,)], "run_id bigint")
    claimed = spark.createDataFrame([(2,)], "run_id bigint")
    assert [r.run_id for r in keyed.unclaimed_runs(due, claimed).collect()] == [1]
    reqs = spark.createDataFrame([(1, "a"), (2, "c")], "request_id bigint, task_name string")
    rules = spark.createDataFrame([(10, "a"), (10, "a"), (11, "a")], "schedule_id bigint, task_name string")
    got = sorted((r.request_id, r.schedule_id) for r in keyed.resolve_schedule_ids(reqs, rules).collect())
    assert got == [(1, 10), (1, 11)]


def test_validate_records_lists_reasons_in_order(spark):
    from cadence.operators.keyed import validate_records

    df = spark.createDataFrame([("", None, "x" * 5), ("ok", "2024-01-01", "y")], "name string, day string, note string")
    got = [r.errors for r in validate_records(df, ["name", "day"], {"note": 3}).orderBy("note").collect()]
    assert got == [["missing_name", "missing_day", "too_long_note"], []]


def test_apply_defaults_fills_null_and_empty(spark):
    from pyspark.sql import functions as F

    from cadence.operators.keyed import apply_defaults

    df = spark.createDataFrame([("ann", None, ""), ("bob", "cy", "Y")], "requestor string, modifier string, flag string")
    out = apply_defaults(df, {"modifier": F.col("requestor"), "flag": "Y"}).orderBy("requestor").collect()
    assert [(r.modifier, r.flag) for r in out] == [("ann", "Y"), ("cy", "Y")]
