"""The job catalog and the command-line runner."""

from __future__ import annotations

import inspect

import pytest

from cadence.__main__ import _value, main
from cadence.plans.catalog import JOBS, run_job


def test_every_job_takes_spark_and_root_first():
    for name, job in JOBS.items():
        params = list(inspect.signature(job).parameters)
        assert params[:2] == ["spark", "root"], name
        assert all(p.default is not inspect.Parameter.empty
                   for p in list(inspect.signature(job).parameters.values())[2:]), name


def test_unknown_job_is_an_error(spark):
    with pytest.raises(KeyError):
        run_job(spark, "no_such_job", "/nowhere")


def test_command_line_values():
    assert _value("6") == 6 and _value("0.5") == 0.5 and _value("true") is True
    assert _value("R,I") == ["R", "I"] and _value("7,30") == [7, 30]
    assert _value("2025-05-03 00:00:00") == "2025-05-03 00:00:00"


def test_command_line_runs_a_job(spark, sf0001, tmp_path):
    out = tmp_path / "board"
    assert main(["hourly_status_board", sf0001, str(out), "radius_hours=48"]) == 0
    assert spark.read.parquet(str(out)).count() > 0
    assert main([]) == 2
