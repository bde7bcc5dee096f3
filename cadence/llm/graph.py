"""Connected components of a graph whose links are a DataFrame."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every node: rows of ``(node, component)``.

    ``links`` has two BIGINT columns; repeated links, links of a node with
    itself and nulls are allowed, and nodes without any other link are left
    out. Each round joins every node to its first neighbour in some order and
    contracts the graph to the nodes joined to. An order serves two rounds, in
    which any star vanishes; new orders make paths shrink by a constant share.
    The first order is that of the ids, as most links lead to a smallest id.
    Neighbours are only ever reduced to a minimum, never gathered, so a node
    may have any number of them.
    """
    a, b = links.columns
    edges = written(
        links.where(F.col(a) != F.col(b))
        .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct(),
        "links",
    )
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        turn = len(steps) // 2
        mask = F.lit(random.Random(turn).getrandbits(62) if turn else 0)
        both = edges.union(edges.select("b", "a"))
        first = written(
            both.groupBy("a").agg(F.min(F.col("b").bitwiseXOR(mask)).alias("m"))
            .select(F.col("a").alias("node"), F.least("m", F.col("a").bitwiseXOR(mask)).bitwiseXOR(mask).alias("to")),
            "joined",
        )
        steps.append(first)
        edges = written(
            edges.join(first.toDF("a", "ta"), "a").join(first.toDF("b", "tb"), "b")
            .where("ta <> tb").select(F.least("ta", "tb").alias("a"), F.greatest("ta", "tb").alias("b")).distinct(),
            "links",
        )
    if not steps:
        return edges.toDF("node", "component")
    labels = steps[0]
    for step in steps[1:]:
        labels = labels.join(step.toDF("to", "next"), "to", "left").select(
            "node", F.coalesce("next", "to").alias("to"))
    smallest = labels.groupBy("to").agg(F.min("node").alias("component"))
    return labels.join(smallest, "to").select("node", "component")
