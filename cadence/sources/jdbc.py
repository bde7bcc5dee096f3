"""Reading operational tables over JDBC, in parallel by a numeric column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` (or a ``(SELECT ...) alias`` query) from a database.

    With a partition column and its bounds, Spark opens ``num_partitions``
    connections, each reading one stride of the column, so a large table is
    read in parallel rather than through one connection. Filters and
    projections on the result are pushed into the database query.
    """
    props = dict(properties or {})
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def read_runs_and_rules(spark: SparkSession, url: str, runs_table: str, runs_key: str, rules_table: str,
                        rules_key: str, properties: dict[str, str] | None = None,
                        num_partitions: int = 8) -> tuple[DataFrame, DataFrame]:
    """The run and rule tables of the operational database, split by their id ranges.

    Bounds come from one ``min``/``max`` query per table, pushed into the
    database.
    """
    def bounds(name: str, column: str) -> tuple[int, int]:
        q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {name}) b"
        row = read_jdbc(spark, url, q, properties=properties).first()
        return int(row[0] or 0), int(row[1] or 0)

    lo, hi = bounds(runs_table, runs_key)
    runs = read_jdbc(spark, url, runs_table, runs_key, lo, hi + 1, num_partitions, properties)
    lo, hi = bounds(rules_table, rules_key)
    rules = read_jdbc(spark, url, rules_table, rules_key, lo, hi + 1, num_partitions, properties)
    return runs, rules


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None, batch_size: int = 10000,
               num_partitions: int | None = None) -> None:
    """Write ``df`` into a database table in batched inserts, one connection per partition.

    ``num_partitions`` caps the number of concurrent connections (the frame
    is coalesced to it) so a large frame does not open more connections
    than the database accepts.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    out = df.coalesce(num_partitions) if num_partitions else df
    out.write.jdbc(url, table, mode=mode, properties=props)
