"""Number formatting for reports.

``format_number`` rounds the exact stored double to nearest, which is how
the reports are specified.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed(value: Column, decimals: int, grouping: bool = False) -> Column:
    """``value`` with ``decimals`` decimals, optionally with comma thousands separators."""
    pattern = ("#,##0" if grouping else "0") + ("." + "0" * decimals if decimals else "")
    return F.call_function("format_number", value.cast("double"), F.lit(pattern))


def with_unit(value: Column, decimals: int, unit: str, grouping: bool = False) -> Column:
    """Formatted number followed by ``unit`` (``'%'`` or ``' GB'``); NULL becomes ``N/A``."""
    return F.coalesce(F.concat(fixed(value, decimals, grouping), F.lit(unit)), F.lit("N/A"))
