"""Running sums over key ranges of about equal size."""

from __future__ import annotations

from pyspark.sql import functions as F

from cadence.operators import ids


def test_outlying_keys_leave_the_ranges_even(spark):
    df = spark.range(1, 4001).union(spark.createDataFrame([(-(1 << 62),), (1 << 62,)], "id bigint"))
    cuts = ids.key_cuts(df, "id", 16)
    assert len(cuts) == 15 and max(b - a for a, b in zip(cuts, cuts[1:])) < 300
    got = ids.prefix_offsets(df.withColumn("w", F.lit(2)), "id", "w", 16).orderBy("id").collect()
    assert [r._offset for r in got] == [2 * i for i in range(4002)]


def test_no_rows_and_one_row(spark):
    none = spark.range(0)
    assert ids.prefix_offsets(none, "id").count() == 0
    assert [r._offset for r in ids.prefix_offsets(spark.range(5, 6), "id").collect()] == [0]
