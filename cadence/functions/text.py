"""Text helpers: LIKE patterns and readable command lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_pattern(column: Column, pattern: str) -> Column:
    """SQL ``column LIKE '%pattern%'`` with ``%`` and ``_`` as wildcards.

    A backslash in ``pattern`` is an ordinary character: it is doubled so
    that Spark's default escape character does not apply to it.
    """
    return column.like("%" + pattern.replace("\\", "\\\\") + "%")


def command_text(cmdline: Column, name: Column) -> Column:
    """Arguments joined with single spaces; else the process name; else 'Unknown'."""
    joined = F.when(F.size(cmdline) > 0, F.array_join(cmdline, " "))
    return F.coalesce(joined, name, F.lit("Unknown"))
