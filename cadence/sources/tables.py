"""Parquet tables read with declared schemas, and the writers for new snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cadence import schemas


def scan_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a Parquet table with a declared schema, optionally projected.

    The projection and any later filter reach the Parquet scan, so only the
    named columns and the matching row groups are read.
    """
    df = spark.read.schema(schema).parquet(path)
    return df.select(*columns) if columns else df


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside a folder of tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(
    spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read one of the known tables (``runs``, ``schedules``, ...) from ``root``."""
    return scan_table(spark, table_path(root, name), schemas.TABLES[name], columns)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    The default mode refuses to touch an existing path, so a snapshot is
    never written over the table the plan is reading. Reading the result back
    also cuts the lineage for the steps that follow.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Rows that one task sorts or numbers at a time: some tens of megabytes.
ROWS_PER_PART = 250_000


def deal_rows(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` hash-partitioned by ``keys`` into parts of about ``ROWS_PER_PART`` rows.

    For a stored table, whose rows are counted first. Adaptive execution sizes
    parts by their compressed bytes, and rows that compress well take many
    times as much once they are sorted. It keeps an explicit number of parts,
    so here a task's memory stays the same however large the table is. Rows
    that fit one part are left where they are.
    """
    parts = 1 + df.count() // ROWS_PER_PART
    return df.repartition(parts, *keys) if parts > 1 else df


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    tie_breakers: Sequence[str] = (),
    mode: str = "overwrite",
) -> DataFrame:
    """Write ``df`` partitioned by ``partition_by`` and return it read back.

    Rows are range-partitioned on the partition columns followed by
    ``tie_breakers``, so each task writes few partition values, and a value
    holding a large share of the rows (one busy day) is still split over
    several tasks instead of landing in one.
    """
    (
        df.repartitionByRange(*partition_by, *tie_breakers)
        .write.mode(mode)
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)
