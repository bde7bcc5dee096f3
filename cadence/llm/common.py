"""Helpers shared by the text operators: tables, scratch tables, numbering, grouped batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.session import new_output_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint folder and read back.

    This cuts the lineage with files that every executor can read, so losing
    an executor never repeats the work before them.
    """
    path = new_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, group: str, order: list[Column], cells: int, name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... without gaps inside each value of ``group``.

    A group is cut into ``cells`` parts by a hash of ``order``; only the table
    of part sizes is summed up, so no task has to sort a whole group. ``group``
    must not be null.
    """
    spread = df.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells)))
    sizes = spread.groupBy(group, "_cell").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        F.col(group).alias("_g"), F.col("_cell").alias("_c"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
    )
    inside = Window.partitionBy(group, "_cell").orderBy(*order)
    return (
        spread.withColumn("_i", F.row_number().over(inside) - 1)
        .join(starts, (F.col(group) == F.col("_g")) & (F.col("_cell") == F.col("_c")))
        .withColumn(name, (F.col("_start") + F.col("_i")).cast("bigint"))
        .drop("_cell", "_g", "_c", "_start", "_i")
    )


def likely_among(df: DataFrame, ids: DataFrame, id_col: str = "id", slots: int = 1 << 27) -> DataFrame:
    """The rows of ``df`` whose id is in ``ids``, and by chance a few more, found without shuffling ``df``.

    Ids are hashed to ``slots`` bits, which are broadcast: 16 MB, however many
    ids there are. The more of the bits are set, the more other rows stay, so
    a join by id has to follow.
    """
    def placed(rows: DataFrame) -> DataFrame:
        slot = F.pmod(F.xxhash64(id_col), F.lit(slots))
        return rows.select(F.struct("*").alias("row"), F.bitmap_bucket_number(slot).alias("map"), F.bitmap_bit_position(slot).alias("bit"))

    maps = placed(ids).select("map", "bit").repartition("map").groupBy("map").agg(F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), F.col("bit") % 8)) % 2 == 1
    return placed(df).join(F.broadcast(maps), "map").where(is_set).select("row.*")


def runs_of(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, pa.Table]]:
    """Consecutive rows with equal ``keys`` as one table each; the rows must come sorted by them.

    Only the run being read is held, so a task needs memory for one run.
    """
    held: list[pa.Table] = []
    current: tuple | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(batch.schema.get_field_index(k)).to_pylist() for k in keys]
        start = 0
        rows = list(zip(*columns))
        for i in range(1, len(rows) + 1):
            if i < len(rows) and rows[i] == rows[start]:
                continue
            if rows[start] != current and held:
                yield current, pa.concat_tables(held)
                held = []
            current = rows[start]
            held.append(pa.Table.from_batches([batch.slice(start, i - start)]))
            start = i
    if held:
        yield current, pa.concat_tables(held)


def block_pairs(df: DataFrame, group: str, spread_by: str, block_rows: int) -> DataFrame:
    """Deal every group's rows to tasks in which each two of its rows meet exactly once.

    A group of up to ``block_rows`` rows stays whole (blocks 0 and 0). A larger
    one is cut into blocks, and each pair of blocks becomes a task of its own,
    so the memory of a task is bounded however large the group is. Adds
    ``_left`` and ``_right``, the two blocks of the task, and ``_block``, the
    row's own.
    """
    sizes = df.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / F.lit(block_rows)).cast("int").alias("_blocks"))
    cut = df.join(sizes, group).withColumn("_block", F.pmod(F.xxhash64(spread_by), F.col("_blocks")).cast("int"))
    other = F.sequence(F.lit(0), F.col("_blocks") - 1)
    return (
        cut.withColumn("_other", F.explode(other))
        .withColumn("_left", F.least("_block", "_other"))
        .withColumn("_right", F.greatest("_block", "_other"))
        .drop("_other", "_blocks")
    )
