"""Sources and sinks: declared-schema scans, snapshot writes, JDBC argument checks."""

from __future__ import annotations

import pytest

from cadence import schemas
from cadence.sources.jdbc import read_jdbc
from cadence.sources.tables import load_table, scan_table, write_table


def test_scan_projects_and_keeps_declared_types(spark, sf0001):
    df = scan_table(spark, f"{sf0001}/runs.parquet", schemas.RUNS, ["run_id", "scheduled_at"])
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("run_id", "bigint"), ("scheduled_at", "timestamp")]
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<run_id:bigint,scheduled_at:timestamp>" in text


def test_snapshot_write_never_overwrites(spark, sf0001, tmp_path):
    path = str(tmp_path / "jobs")
    back = write_table(load_table(spark, sf0001, "jobs"), path)
    assert back.count() == load_table(spark, sf0001, "jobs").count()
    with pytest.raises(Exception):
        write_table(load_table(spark, sf0001, "jobs"), path)


def test_partitioned_jdbc_read_needs_bounds(spark):
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:none://nowhere", "runs", partition_column="run_id", num_partitions=4)
