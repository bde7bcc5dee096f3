"""Calendar rules: parsing the stored text and testing a day against a rule.

A rule is stored with text fields: ``start_time`` as ``HH:MM:SS`` and the
``months``, ``weekdays`` (Monday = 0) and ``days_of_month`` lists as comma
text. These expressions type them without failing on dirty values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer written in text, after trimming blanks.
INT_TEXT = r"^[+-]?[0-9]+$"

# Time of day used when a rule names none.
DEFAULT_TIME = (8, 0, 0)


def int_list(text: Column) -> Column:
    """Comma text to an integer array.

    NULL stays NULL. Pieces are trimmed; pieces that are not integers are
    dropped; order, repeats and out-of-range numbers are kept. Text with no
    integer piece gives an empty array, which matches nothing.
    """
    pieces = F.transform(F.split(text, ",", -1), lambda x: F.trim(x))
    ints = F.transform(F.filter(pieces, lambda x: x.rlike(INT_TEXT)), lambda x: x.try_cast("int"))
    return F.when(text.isNotNull(), F.filter(ints, lambda x: x.isNotNull()))


def parse_time(text: Column) -> Column:
    """``HH:MM:SS`` text to ``struct(hour, minute, second, valid)``.

    NULL means the default 08:00:00. Otherwise the text needs exactly three
    ':'-separated integer fields (blanks trimmed) with hour 0-23 and minute
    and second 0-59; the parts are NULL when it is invalid.
    """
    parts = F.split(text, ":", -1)
    shaped = (F.size(parts) == 3) & F.forall(parts, lambda p: F.trim(p).rlike(INT_TEXT))
    h, m, s = (F.trim(F.try_element_at(parts, F.lit(i))).try_cast("int") for i in (1, 2, 3))
    in_range = h.between(0, 23) & m.between(0, 59) & s.between(0, 59)
    valid = text.isNull() | F.coalesce(shaped & in_range, F.lit(False))
    dh, dm, ds = DEFAULT_TIME

    def part(value: Column, default: int) -> Column:
        return F.when(text.isNull(), F.lit(default)).when(valid, value)

    return F.struct(
        part(h, dh).alias("hour"),
        part(m, dm).alias("minute"),
        part(s, ds).alias("second"),
        valid.alias("valid"),
    )


def normalized_columns(df) -> dict[str, Column]:
    """Typed rule columns for a schedules frame (used by ``normalize_rules``)."""
    t = parse_time(F.col("start_time"))
    return {
        "hour": t["hour"],
        "minute": t["minute"],
        "second": t["second"],
        "time_valid": t["valid"],
        "months": int_list(F.col("months")),
        "weekdays": int_list(F.col("weekdays")),
        "days_of_month": int_list(F.col("days_of_month")),
    }


def day_matches(day: Column, frequency: Column, months: Column, weekdays: Column,
                days_of_month: Column) -> Column:
    """Whether a rule launches on ``day`` (typed lists, see ``int_list``).

    The month list applies to every frequency (NULL = every month). Then by
    frequency, exact text: 'daily' or NULL uses the day-of-month list (NULL =
    every day); 'weekly' the weekday list, Monday = 0 (NULL = none);
    'monthly' the day-of-month list (NULL = the 1st); anything else none.
    """
    month_ok = months.isNull() | F.array_contains(months, F.month(day))
    dom = F.dayofmonth(day)
    daily = (frequency.isNull() | (frequency == "daily")) & (
        days_of_month.isNull() | F.array_contains(days_of_month, dom)
    )
    weekly = (frequency == "weekly") & F.coalesce(
        F.array_contains(weekdays, F.weekday(day)), F.lit(False)
    )
    monthly = (frequency == "monthly") & F.array_contains(
        F.coalesce(days_of_month, F.array(F.lit(1))), dom
    )
    return F.coalesce(month_ok & (daily | weekly | monthly), F.lit(False))
