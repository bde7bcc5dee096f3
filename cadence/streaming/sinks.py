"""Idempotent sinks for micro-batches, and the readers that resolve them.

A micro-batch writes its rows to a folder of its own, which a replay of the
batch replaces. A keyed sink also folds its older batches into one table of
the latest rows, every ``COMPACT_EVERY`` batches, so a read touches that table
and the few batches since, however long the stream has run. Only batches before
the one being written are folded: those are never replayed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from cadence.sources.files import child_names
from cadence.sources.versions import current_version, publish, read_version

BATCH_COLUMN = "batch_id"
#: Batches between two compactions of a keyed sink.
COMPACT_EVERY = 10


def batch_path(path: str, batch_id: int) -> str:
    """Folder holding the rows written by one micro-batch."""
    return f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows, replacing what a replay of the same batch wrote."""
    df.write.mode("overwrite").parquet(batch_path(path, batch_id))


def _compacted(path: str) -> str:
    return f"{path.rstrip('/')}/_compacted"


def _folded_until(spark: SparkSession, path: str) -> tuple:
    """The newest compacted table and the first batch that it does not hold."""
    version = current_version(spark, _compacted(path))
    return version, int(version.labels[-1]) if version.labels else 0


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Every batch that has written to ``path``, in order."""
    return sorted(int(n.split("=", 1)[1]) for n in child_names(spark, path) if n.startswith(f"{BATCH_COLUMN}="))


def _with_batch(schema) -> StructType:
    """``schema`` with the batch column at its end."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return StructType([*fields.fields]).add(BATCH_COLUMN, IntegerType())


def batches(spark: SparkSession, path: str, schema, before: int | None = None) -> DataFrame:
    """Every row of batches before ``before`` that the sink still tells apart, with its ``batch_id``.

    Of folded batches, only the latest row per key is left.
    """
    version, first = _folded_until(spark, path)
    rows = read_version(spark, _compacted(path), _with_batch(schema), version)
    newer = [batch_path(path, b) for b in batch_ids(spark, path) if b >= first and (before is None or b < before)]
    if not newer:
        return rows
    fresh = spark.read.schema(_with_batch(schema)).option("basePath", path).parquet(*newer)
    return rows.unionByName(fresh) if version.folders else fresh


def latest_by_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str] = (BATCH_COLUMN,)) -> DataFrame:
    """The row with the greatest ``order`` per key, without the batch column.

    A ``max_by`` aggregate folds each key map-side, so a key updated in many
    batches is not gathered in one task.
    """
    return _latest(rows, keys, order).drop(BATCH_COLUMN)


def _latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    others = [c for c in rows.columns if c not in keys]
    best = F.max_by(F.struct(*others), F.struct(*[F.col(c) for c in order]))
    return rows.groupBy(*keys).agg(best.alias("_r")).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])


def write_keyed(df: DataFrame, path: str, batch_id: int, keys: Sequence[str], order: Sequence[str] = (BATCH_COLUMN,),
                every: int = COMPACT_EVERY) -> None:
    """Write a batch's changed rows to a keyed sink, and fold the batches before it when ``every`` have gathered."""
    spark = df.sparkSession
    write_batch(df, path, batch_id)
    version, first = _folded_until(spark, path)
    if batch_id - first >= every:
        rows = _latest(batches(spark, path, df.schema, before=batch_id), keys, order)
        columns = [c for c in df.columns if c not in keys]
        publish(rows.select(*keys, *columns, BATCH_COLUMN), _compacted(path), version, label=str(batch_id))


def keyed_batch_writer(path: str, keys: Sequence[str], order: Sequence[str] = (BATCH_COLUMN,)) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps the latest row per key in ``path``."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_keyed(df, path, batch_id, keys, order)

    return write


def last_batch(spark: SparkSession, path: str, schema, before: int | None = None) -> DataFrame:
    """The rows written by the latest batch (for sinks that replace the whole result)."""
    done = [b for b in batch_ids(spark, path) if before is None or b < before]
    return spark.read.schema(schema).parquet(batch_path(path, done[-1])) if done else spark.createDataFrame([], schema)
