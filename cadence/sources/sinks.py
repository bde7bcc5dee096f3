"""Exports: CSV folders and JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cadence.functions.timefmt import SECOND_PATTERN


def export_csv(df: DataFrame, path: str) -> None:
    """CSV with a header line, timestamps as ``yyyy-MM-dd HH:mm:ss``, NULL as an empty field.

    Blanks around values are kept, and quotes inside them are doubled.

    Fails, writing nothing, when ``path`` already exists.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("timestampFormat", SECOND_PATTERN)
        .option("nullValue", "")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write a single string column of JSON objects as JSON lines (text files)."""
    df.write.mode("errorifexists").text(path)


def export_json(df: DataFrame, path: str) -> None:
    """One JSON object per row, NULL fields kept, timestamps as ``yyyy-MM-dd HH:mm:ss``."""
    (
        df.write.mode("errorifexists")
        .option("timestampFormat", SECOND_PATTERN)
        .option("ignoreNullFields", False)
        .json(path)
    )
