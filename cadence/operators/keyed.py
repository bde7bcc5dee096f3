"""Generic keyed-table maintenance: insert, update, delete and first value per key.

Tables are immutable snapshots; each operator returns the next one plus,
where useful, a report of the keys it could not apply.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALL_KEYS = "ALL"


def insert_unique(target: DataFrame, new: DataFrame, key: str, order_by: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(next table, conflicts): new keys are inserted once; keys already stored are reported.

    Among new rows sharing a key, the first in ``order_by`` wins and the
    rest are conflicts too. The first row per key is found with a partial
    ``min_by`` aggregate, so a key sent very often is folded map-side.
    """
    order = F.struct(*order_by)
    firsts = new.groupBy(key).agg(F.min_by(F.struct(*new.columns), order).alias("_r")).select("_r.*")
    fresh = firsts.join(target.select(key).distinct(), key, "left_anti")
    conflicts = new.join(fresh.select(*order_by, key), [key, *order_by], "left_anti")
    return target.unionByName(fresh.select(*target.columns)), conflicts


def delete_by_key(target: DataFrame, keys: DataFrame | str, key: str) -> tuple[DataFrame, DataFrame]:
    """(next table, keys that matched nothing). ``keys == 'ALL'`` empties the table."""
    if isinstance(keys, str):
        if keys != ALL_KEYS:
            raise ValueError("keys must be a DataFrame or 'ALL'")
        return target.limit(0), target.sparkSession.createDataFrame([], target.select(key).schema)
    wanted = keys.select(key).distinct()
    remaining = target.join(wanted, key, "left_anti")
    unmatched = wanted.join(target.select(key), key, "left_anti")
    return remaining, unmatched


def update_by_key(target: DataFrame, changes: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Overwrite ``columns`` (NULL included) of rows whose key has a change; unknown keys are ignored.

    With several changes for one key, the last one in the changes frame's own
    ``seq`` column wins, and among equals, or without that column, the one with
    the greatest values in order of ``columns``.
    """
    change = F.struct(*columns)
    latest = changes.groupBy(key).agg(F.max(F.struct("seq", change.alias("_c")) if "seq" in changes.columns else F.struct(change.alias("_c"))).alias("_l"))
    joined = target.join(latest.select(key, "_l._c"), key, "left")
    hit = F.col("_c").isNotNull()
    out = [F.when(hit, F.col(f"_c.{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
           for c in target.columns]
    return joined.select(*out)


def patch_by_key(target: DataFrame, patches: DataFrame, key: str, columns: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Apply partial updates in the order of ``order_by``; each overwrites only the columns it names.

    A patch lists the columns it names in ``named``: a named column takes the
    patch's value, NULL included, and any other stays as it is. A row can so
    end with values from several patches. Every row of ``target`` with the key
    is patched, and none is added. Per column, the last value is found with a
    partial aggregate, so a key patched very often is folded map-side.
    """
    order = F.struct(*order_by)
    last = patches.groupBy(key).agg(*(
        F.max_by(F.struct(F.col(c).alias("value")), F.when(F.array_contains("named", c), order)).alias(f"_{c}") for c in columns))
    joined = target.join(last, key, "left")
    return joined.select(*(
        F.when(F.col(f"_{c}").isNotNull(), F.col(f"_{c}.value")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
        for c in target.columns))


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """One row per key holding, for each column, its first non-NULL value in ``order_by`` order."""
    others = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(
        *[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order_by))).alias(c) for c in others]
    )


def unclaimed_runs(due: DataFrame, claimed: DataFrame) -> DataFrame:
    """Due runs that no worker is already handling."""
    return due.join(claimed.select("run_id"), "run_id", "left_anti")


def resolve_schedule_ids(requests: DataFrame, schedules: DataFrame) -> DataFrame:
    """Each request with the distinct ``(schedule_id, task_name)`` pairs its name maps to."""
    pairs = schedules.select("schedule_id", "task_name").distinct()
    return requests.join(pairs, "task_name", "inner")


def validate_records(df: DataFrame, required: Sequence[str] = (), max_lengths: dict[str, int] | None = None,
                     name: str = "errors") -> DataFrame:
    """Add ``name``: reasons a row cannot be stored, in a fixed order; empty when valid.

    ``missing_<column>`` for each required column that is NULL or empty
    text, then ``too_long_<column>`` for each text column over its limit
    (in characters).
    """
    checks = []
    for c in required:
        col = F.col(c)
        empty = (col.cast("string") == "") if dict(df.dtypes)[c] == "string" else F.lit(False)
        checks.append(F.when(col.isNull() | empty, F.lit(f"missing_{c}")))
    for c, n in (max_lengths or {}).items():
        checks.append(F.when(F.length(F.col(c)) > n, F.lit(f"too_long_{c}")))
    errors = F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")
    return df.withColumn(name, errors)


def apply_defaults(df: DataFrame, defaults: dict, empty_is_null: bool = True) -> DataFrame:
    """Fill NULL (and, with ``empty_is_null``, empty text) in the named columns.

    ``defaults`` maps a column to a literal or a ``Column`` (for example
    another column of the same row).
    """
    filled = {}
    types = dict(df.dtypes)
    for c, value in defaults.items():
        col = F.col(c)
        if empty_is_null and types.get(c) == "string":
            col = F.nullif(col, F.lit(""))
        filled[c] = F.coalesce(col, value if hasattr(value, "_jc") else F.lit(value))
    return df.withColumns(filled)
