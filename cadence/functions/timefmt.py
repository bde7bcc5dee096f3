"""Time literals, patterns and conversions.

Literals are built from text so that no machine time zone is involved; the
session runs in UTC and timestamps are read as wall-clock times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text patterns used by the reports and endpoints.
HOUR_PATTERN = "yyyy-MM-dd HH"
SECOND_PATTERN = "yyyy-MM-dd HH:mm:ss"
MINUTE_PATTERN = "yyyy-MM-dd HH:mm"
DAY_PATTERN = "yyyy-MM-dd"
COMPACT_PATTERN = "yyyyMMddHHmmss"


def to_datetime(value: str | dt.datetime) -> dt.datetime:
    """Parse ``yyyy-MM-dd HH:mm:ss[.ffffff]`` text, or pass a datetime through."""
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


def to_date(value: str | dt.date) -> dt.date:
    """Parse ``yyyy-MM-dd`` text, or pass a date through."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def ts_lit(value: str | dt.datetime) -> Column:
    """A TIMESTAMP literal for a wall-clock time."""
    return F.expr(f"TIMESTAMP '{to_datetime(value).isoformat(sep=' ')}'")


def date_lit(value: str | dt.date) -> Column:
    """A DATE literal."""
    return F.expr(f"DATE '{to_date(value).isoformat()}'")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def at_second_of_day(day: Column, seconds: Column) -> Column:
    """The timestamp ``seconds`` after midnight of ``day``."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86400 + seconds)


def format_times(df, patterns: dict[str, str]):
    """Render timestamp columns as text: ``{column: pattern}``, in place."""
    return df.withColumns({c: F.date_format(c, p) for c, p in patterns.items()})


def parse_times(df, patterns: dict[str, str], drop_invalid: bool = False):
    """Parse text columns to timestamps; empty or bad text becomes NULL.

    With ``drop_invalid`` rows where any parsed column is NULL are dropped.
    """
    out = df.withColumns(
        {c: F.try_to_timestamp(F.nullif(F.col(c), F.lit("")), F.lit(p)) for c, p in patterns.items()}
    )
    return out.dropna(subset=list(patterns)) if drop_invalid else out
