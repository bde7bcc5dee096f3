"""Balanced shards by vector bin packing over bytes, words and rows.

Equal texts form groups that go to one shard together. A group that holds a
large part of a shard is placed by itself, and one above a sixteenth of a shard
is split first. All other groups are hashed into cells of falling sizes, so the
number of things to place never exceeds a fixed bound. The largest thing comes
first, and each goes where the dot product of its sizes with the remaining
capacity is highest among the shards whose bytes still have room for it; the
small cells at the end level out what is left.

A null text has no bytes and forms one group with the empty texts. Rows may
repeat and ids may be null; every row gets a shard and a slot of its own. An
empty table gives an empty result. Extra columns are never looked at.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.common import numbered, written

#: Cells of each size; the groups of level n are about half as many as those of level n - 1.
CELLS, LEVELS = 512, 10
#: Groups above this part of a shard are placed by themselves; pieces of split groups are at most this part.
ALONE, PIECE = 1 / 64, 1 / 16


def place(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each row of ``sizes`` (bytes first), by the highest dot product with the room left."""
    totals = sizes.sum(axis=0)
    parts = sizes / np.maximum(totals, 1)
    room = np.full((shards, sizes.shape[1]), 1 / shards)
    chosen = np.zeros(len(sizes), int)
    for i in np.lexsort((np.arange(len(sizes)), -parts.max(axis=1))):
        fits = room[:, 0] >= parts[i, 0]
        value = room @ parts[i]
        chosen[i] = s = int(np.where(fits, value, -np.inf).argmax() if fits.any() else room[:, 0].argmax())
        room[s] -= parts[i]
    return chosen


def balanced_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                    overhead: int = 8) -> DataFrame:
    """``(id, size, text_crc32, shard, slot)`` for every row; ``slot`` counts from 0 in each shard.

    ``size`` is the text's UTF-8 bytes plus ``overhead`` for its frame.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = written(docs.select(
        F.col(id_col).cast("bigint").alias("id"),
        (F.octet_length(text) + overhead).cast("bigint").alias("size"),
        (F.length(text) - F.length(F.translate(text, " \t\n\r", "")) + 1).cast("bigint").alias("words"),
        F.crc32(text.cast("binary")).alias("crc"), F.xxhash64(text).alias("text"),
    ), "sizes")
    groups = rows.groupBy("text", "crc").agg(
        F.sum("size").alias("size"), F.sum("words").alias("words"), F.count(F.lit(1)).alias("rows"))
    total = rows.agg(F.sum("size"), F.sum("words"), F.count(F.lit(1))).first()
    shares = [F.col(c) * shards / max(t or 0, 1) for c, t in zip(("size", "words", "rows"), total)]
    large = written(
        groups.withColumn("share", F.greatest(*shares)).where(F.col("share") > ALONE)
        .select("text", "crc", F.ceil(F.col("share") / PIECE).alias("pieces")), "large")  # at most 3 * shards / ALONE rows
    level = F.least(F.lit(LEVELS - 1), F.floor(-F.log2(
        (F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1 << 20)) + 1) / F.lit(float(1 << 20)))))
    things = rows.join(F.broadcast(large), ["text", "crc"], "left").withColumn("thing", F.when(
        F.col("pieces").isNotNull(),
        F.concat_ws(":", "text", "crc", F.pmod(F.xxhash64("id", "text"), F.col("pieces"))),
    ).otherwise(F.concat_ws(":", level, F.pmod("text", F.lit(CELLS)))))
    sizes = things.groupBy("thing").agg(F.sum("size"), F.sum("words"), F.count(F.lit(1))).orderBy("thing").toPandas()
    chosen = place(sizes.iloc[:, 1:].to_numpy(float), shards) if len(sizes) else []
    placed = docs.sparkSession.createDataFrame(
        [(t, int(s)) for t, s in zip(sizes["thing"], chosen)], "thing string, shard int")
    cells = max(4, (total[2] or 0) // (shards * 50_000))
    return numbered(
        things.join(F.broadcast(placed), "thing"), "shard", [F.col("id"), F.col("text")], cells, "slot",
    ).select(F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard", "slot")
