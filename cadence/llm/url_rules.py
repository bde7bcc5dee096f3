"""Allow and block rules for URLs, joined by a sweep over sorted host keys.

A host's labels are reversed and each closed with a dot (``www.example.org``
becomes ``org.example.www.``), so a rule for a host and its subdomains covers
one interval of keys: all that start with the rule's key. URLs and rules are
dealt into key ranges taken from a bounded sample of the URLs, a rule to each
range that its interval touches. Each range is sorted and swept once with a
stack of the nested rules that are active at the current key. A rule fits when
the URL's path also starts with the rule's path; the longest rule wins, and of
equally long ones that with the longer host.

The host reaches from the first ``://`` to the next ``/``, ``?``, ``#`` or the
end, with A-Z in lower case; the path from there to ``?``, ``#`` or the end. A
null URL, or one without ``://``, has an empty host and path and fits no rule.
Repeated rows come back as often as they occur. Null ids are kept. Rules need
a host and a path that starts with ``/``; of repeated rules any one is used.
"""

from __future__ import annotations

import string
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: URLs whose keys set the ranges.
SAMPLE = 10_000


def _key(host):
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def _deal(bounds: list[str]):
    """Add the range of every row: one for a URL, each that its interval touches for a rule."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = 0
        for batch in batches:
            at, to = [], []
            for i, (key, kind) in enumerate(zip(batch.column("key").to_pylist(), batch.column("kind").to_pylist())):
                low = bisect_left(bounds, key)
                high = bisect_right(bounds, key if kind else key[:-1] + "/")  # "/" follows "." in byte order
                if kind:  # equal keys may fill several ranges; take turns
                    turn += 1
                    low = high = low + turn % (high - low + 1)
                for part in range(low, high + 1):
                    at.append(i)
                    to.append(part)
            rows = batch.take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(to, pa.int32())], [*rows.schema.names, "part"])
    return deal


def _sweep(default: str):
    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[tuple[str, dict[str, tuple[str, str]]]] = []  # host key, path -> rule and verdict
        part = None
        for batch in batches:
            out = []
            names = ("part", "key", "kind", "id", "host", "path", "verdict")
            for to, key, kind, page, host, path, verdict in zip(*(batch.column(batch.schema.get_field_index(n)).to_pylist() for n in names)):
                if to != part:
                    part, stack = to, []
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if not kind:
                    if not stack or stack[-1][0] != key:
                        stack.append((key, {}))
                    stack[-1][1][path] = (host + path, verdict)
                    continue
                best = (None, default)
                for _, paths in stack:
                    for start, rule in paths.items():
                        if path.startswith(start) and len(rule[0]) >= len(best[0] or ""):
                            best = rule
                out.append((page, host, path, *best))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in out], pa.int64()), *(pa.array([r[i] for r in out], pa.string()) for i in range(1, 5))],
                ["id", "host", "path", "rule", "verdict"])
    return sweep


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """``(id, host, path, rule, verdict)`` for every URL; ``rules`` has ``host``, ``path`` and ``verdict``.

    ``rule`` is the host and path of the rule that decides, or null where none
    fits and ``default`` is the verdict.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise(F.lit(""))
    urls = pages.select(F.col(id_col).cast("bigint").alias("id"), rest.alias("rest")).select(
        F.lit(1).alias("kind"), "id",
        F.translate(F.regexp_extract("rest", r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"), F.lit(None).cast("string").alias("verdict"),
    ).withColumn("key", _key(F.col("host")))
    listed = rules.select(F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("id"), "host", "path", "verdict").withColumn(
        "key", _key(F.col("host")))
    spark = pages.sparkSession
    # About SAMPLE keys go to the driver, however many pages there are.
    sample = sorted(r[0] for r in urls.select("key").sample(min(1.0, SAMPLE / max(1, pages.count())), seed=1).collect())
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = [sample[len(sample) * i // parts] for i in range(1, parts)] if sample else []
    schema = "kind int, id bigint, host string, path string, verdict string, key string"
    return (
        urls.union(listed).mapInArrow(_deal(bounds), schema + ", part int")
        .repartition("part").sortWithinPartitions("part", "key", "kind")
        .mapInArrow(_sweep(default), "id bigint, host string, path string, rule string, verdict string")
        .withColumnRenamed("id", id_col)
    )
