"""Cron rules as column expressions.

Dialect: five blank-separated fields (minute 0-59, hour 0-23, day of month
1-31, month 1-12, weekday 0-7 with 0 and 7 Sunday). Each field is a comma
list of ``*``, ``n``, ``a-b``, ``*/s`` or ``a-b/s`` (s > 0, a <= b). Month
names jan-dec and day names sun-sat are accepted in any case, and so are the
macros below. When both day fields are restricted (not ``*``), a day matches
if either matches. Seconds, years, ``L``, ``W``, ``#`` and wrap-around
ranges are malformed.

``with_parsed_cron`` turns the text into a struct of sorted value arrays once per
row; the expansion operators only test membership in those arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Macro spellings and the five-field rule each stands for.
MACROS = {
    "@hourly": "0 * * * *",
    "@daily": "0 0 * * *",
    "@weekly": "0 0 * * 0",
    "@monthly": "0 0 1 * *",
    "@yearly": "0 0 1 1 *",
}

# Month names in calendar order; January is 1.
MONTH_NAMES = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# Day names from Sunday; Sunday is 0.
DAY_NAMES = ["sun", "mon", "tue", "wed", "thu", "fri", "sat"]

# One list item: '*', 'n' or 'a-b', optionally followed by '/s'.
ITEM_PATTERN = r"^(\*|([0-9]+)(-([0-9]+))?)(/([0-9]+))?$"

# Status of a parsed rule.
OK, MISSING, MALFORMED, NEVER = "ok", "missing", "malformed", "never"

# Diagnostics reported for unusable rules.
NO_RULE_TEXT = "No Crontab Provided"
MALFORMED_PREFIX = "Invalid Crontab Format: "
NEVER_PREFIX = "Invalid Crontab: "


def _replace_names(field: Column, names: list[str], first: int) -> Column:
    """Numbers for names that stand alone; text such as ``sunmon`` or ``1jan`` stays and is malformed."""
    for i, name in enumerate(names):
        field = F.regexp_replace(field, f"(?<![a-z0-9/]){name}(?![a-z0-9])", str(first + i))
    return field


def _items(text: Column, lo: int, hi: int) -> Column:
    """A field's comma list as ``array<struct(ok, values)>``, one entry per item."""

    def item_struct(item: Column) -> Column:
        star = F.regexp_extract(item, ITEM_PATTERN, 1) == "*"
        g_a = F.regexp_extract(item, ITEM_PATTERN, 2)
        g_b = F.regexp_extract(item, ITEM_PATTERN, 4)
        g_s = F.regexp_extract(item, ITEM_PATTERN, 6)
        a = F.when(star, F.lit(lo)).otherwise(g_a.try_cast("int"))
        b = F.when(star, F.lit(hi)).when(g_b != "", g_b.try_cast("int")).otherwise(a)
        s = F.when(g_s != "", g_s.try_cast("int")).otherwise(F.lit(1))
        single_with_step = (g_a != "") & (g_b == "") & (g_s != "")
        ok = item.rlike(ITEM_PATTERN) & ~single_with_step & (a >= lo) & (b <= hi) & (a <= b) & (s >= 1)
        ok = F.coalesce(ok, F.lit(False))
        return F.struct(ok.alias("ok"), F.when(ok, F.sequence(a, b, s)).alias("values"))

    return F.transform(F.split(text, ",", -1), item_struct)


def _field(text: Column, items: Column, sunday_fold: bool = False) -> Column:
    """``struct(valid, values, star)`` from a field's text and parsed items."""
    values = F.flatten(F.transform(items, lambda p: p["values"]))
    if sunday_fold:
        values = F.transform(values, lambda d: d % 7)
    return F.struct(
        F.forall(items, lambda p: p["ok"]).alias("valid"),
        F.array_sort(F.array_distinct(values)).alias("values"),
        (text == "*").alias("star"),
    )


def _days_in_month(month: Column) -> Column:
    """Most days a month can have (February counts 29)."""
    return (
        F.when(month == 2, F.lit(29))
        .when(month.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )


# (name, lowest value, highest value, names, first name value) per field.
_FIELDS = [
    ("minute", 0, 59, None, 0),
    ("hour", 0, 23, None, 0),
    ("dom", 1, 31, None, 0),
    ("month", 1, 12, MONTH_NAMES, 1),
    ("dow", 0, 7, DAY_NAMES, 0),
]


def with_parsed_cron(df: DataFrame, column: str = "cron", name: str = "_rule") -> DataFrame:
    """Add ``name``: the parsed rule of text column ``column``.

    The struct has ``state`` (ok, missing, malformed, never), the sorted
    integer arrays ``minutes``, ``hours``, ``doms``, ``months`` and ``dows``
    (Sunday = 0), ``dom_star``, ``dow_star`` and ``minute_of_day`` (every
    firing minute of a matching day, ascending); arrays are NULL unless the
    rule is usable. The parse is built in stages of separate columns, so
    that each step is evaluated once per row rather than copied into every
    expression that uses it.
    """
    cron = F.col(column)
    trimmed = F.regexp_replace(cron, r"^\s+|\s+$", "")
    out = df.withColumns({"_c_low": F.lower(trimmed), "_c_missing": cron.isNull() | (trimmed == "")})
    macro = None
    for spelling, rule in MACROS.items():
        hit = F.col("_c_low") == spelling
        macro = F.when(hit, F.lit(rule)) if macro is None else macro.when(hit, F.lit(rule))
    out = out.withColumn("_c_split", F.split(macro.otherwise(F.col("_c_low")), r"\s+", -1))
    texts = {}
    for i, (field, _, _, names, first) in enumerate(_FIELDS, start=1):
        text = F.coalesce(F.try_element_at(F.col("_c_split"), F.lit(i)), F.lit(""))
        texts[f"_t_{field}"] = _replace_names(text, names, first) if names else text
    out = out.withColumns(texts)
    out = out.withColumns(
        {f"_i_{field}": _items(F.col(f"_t_{field}"), lo, hi) for field, lo, hi, _, _ in _FIELDS}
    )
    out = out.withColumns(
        {f"_v_{field}": _field(F.col(f"_t_{field}"), F.col(f"_i_{field}"), field == "dow")
         for field, *_ in _FIELDS}
    )
    v = {field: F.col(f"_v_{field}") for field, *_ in _FIELDS}
    well_formed = (F.size("_c_split") == 5)
    for field in v:
        well_formed = well_formed & v[field]["valid"]
    some_day = F.exists(
        v["month"]["values"], lambda m: F.exists(v["dom"]["values"], lambda d: d <= _days_in_month(m))
    )
    never = ~v["dom"]["star"] & v["dow"]["star"] & ~F.coalesce(some_day, F.lit(False))
    state = (
        F.when(F.col("_c_missing"), F.lit(MISSING))
        .when(~F.coalesce(well_formed, F.lit(False)), F.lit(MALFORMED))
        .when(never, F.lit(NEVER))
        .otherwise(F.lit(OK))
    )
    out = out.withColumn("_c_usable", state == OK).withColumn("_c_state", state)
    usable = F.col("_c_usable")
    minute_of_day = F.flatten(
        F.transform(v["hour"]["values"], lambda h: F.transform(v["minute"]["values"], lambda m: h * 60 + m))
    )
    rule = F.struct(
        F.col("_c_state").alias("state"),
        F.when(usable, v["minute"]["values"]).alias("minutes"),
        F.when(usable, v["hour"]["values"]).alias("hours"),
        F.when(usable, v["dom"]["values"]).alias("doms"),
        F.when(usable, v["month"]["values"]).alias("months"),
        F.when(usable, v["dow"]["values"]).alias("dows"),
        v["dom"]["star"].alias("dom_star"),
        v["dow"]["star"].alias("dow_star"),
        F.when(usable, minute_of_day).alias("minute_of_day"),
    )
    scratch = [c for c in out.columns if c.startswith(("_c_", "_t_", "_i_", "_v_"))]
    return out.withColumn(name, rule).drop(*scratch)


def diagnostic(cron: Column, parsed: Column) -> Column:
    """Diagnostic text for an unusable rule; NULL for a usable one."""
    state = parsed["state"]
    return (
        F.when(state == MISSING, F.lit(NO_RULE_TEXT))
        .when(state == MALFORMED, F.concat(F.lit(MALFORMED_PREFIX), cron))
        .when(state == NEVER, F.concat(F.lit(NEVER_PREFIX), cron))
    )


def day_matches(day: Column, parsed: Column) -> Column:
    """Whether a usable rule fires on ``day``."""
    dom = F.array_contains(parsed["doms"], F.dayofmonth(day))
    dow = F.array_contains(parsed["dows"], F.dayofweek(day) - 1)
    by_day = (
        F.when(parsed["dom_star"] & parsed["dow_star"], F.lit(True))
        .when(parsed["dom_star"], dow)
        .when(parsed["dow_star"], dom)
        .otherwise(dom | dow)
    )
    return F.coalesce(F.array_contains(parsed["months"], F.month(day)) & by_day, F.lit(False))
