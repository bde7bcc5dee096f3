"""Defaults shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.sources.tables import load_table

# The moment the operational tables are looked at: the dashboards' "now".
DEFAULT_AS_OF = "2025-05-03 00:00:00"


def utc_session(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    The tables hold UTC instants that the jobs read as wall-clock times
    (hours, days, time literals).
    """
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``root``, in a UTC session."""
    utc_session(spark)
    return load_table(spark, root, name)


def utc(column: str) -> str:
    """SQL (DuckDB) for a stored instant as UTC wall-clock time."""
    return f"timezone('UTC', {column})"


def canonical_sql(column: str = "status") -> str:
    """SQL (DuckDB) for the canonical status code."""
    return f"CASE {column} WHEN 'X' THEN 'I' WHEN 'F' THEN 'E' ELSE {column} END"
