"""Surrogate keys without a single-task global sort.

``prefix_offsets`` gives every row the sum of a weight over all rows with a
smaller key. It works in two levels: rows are cut into at most ``buckets``
key ranges that hold about equally many rows; a window over the (tiny) table
of range totals gives each range its offset, and a window partitioned by range
gives each row its offset inside the range. Only the bucket table, whose size
is bounded by ``buckets``, is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 512


def key_cuts(df: DataFrame, key: str, buckets: int = DEFAULT_BUCKETS) -> list[int]:
    """Ascending values of an integer column that cut its rows into about equal parts.

    They are approximate quantiles, so a few outlying keys do not push all
    other rows into one part.
    """
    shares = [i / buckets for i in range(1, buckets)]
    return sorted(set(df.agg(F.percentile_approx(key, shares)).first()[0] or []))


def prefix_offsets(df: DataFrame, key: str, weight: str | None = None,
                   buckets: int = DEFAULT_BUCKETS, name: str = "_offset") -> DataFrame:
    """Add ``name``: the exclusive running sum of ``weight`` (1 if None) in ``key`` order.

    ``key`` must be an integer column; with unique keys the result is
    deterministic, so recomputing a lost partition gives the same ids.
    """
    w = F.col(weight) if weight else F.lit(1)
    cuts = key_cuts(df, key, buckets)
    bounds = F.split(F.lit(",".join(map(str, cuts))), ",").cast("array<bigint>") if cuts else F.array().cast("array<bigint>")
    with_bucket = df.withColumn("_bucket", F.size(F.filter(bounds, lambda c: c < F.col(key))))
    totals = with_bucket.groupBy("_bucket").agg(F.sum(w).alias("_total"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket", F.coalesce(F.sum("_total").over(before), F.lit(0)).cast("bigint").alias("_bucket_offset")
    )
    inside = Window.partitionBy("_bucket").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    within = with_bucket.withColumn("_within", F.coalesce(F.sum(w).over(inside), F.lit(0)))
    return (
        within.join(F.broadcast(offsets), "_bucket")
        .withColumn(name, (F.col("_bucket_offset") + F.col("_within")).cast("bigint"))
        .drop("_bucket", "_bucket_offset", "_within")
    )


def high_water_mark(df: DataFrame, key: str) -> int:
    """Largest value of ``key`` (0 for an empty table): one scalar aggregate."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def assign_ids(new: DataFrame, existing: DataFrame, key: str, order_by: str, floor: int = 0) -> DataFrame:
    """Give ``new`` rows consecutive ``key`` values above ``floor`` and every value in ``existing``.

    Ids follow ascending ``order_by`` (a unique integer column).
    """
    start = max(floor, high_water_mark(existing, key)) + 1
    with_pos = prefix_offsets(new, order_by, name="_pos")
    return with_pos.withColumn(key, (F.lit(start) + F.col("_pos")).cast("bigint")).drop("_pos")
