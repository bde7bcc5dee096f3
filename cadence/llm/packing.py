"""Batches of texts of similar length, with bucket boundaries that waste the least padding.

The lengths of all texts form one histogram, exact up to 512 tokens and with
steps of at most 1/256 above. Dynamic programming over it finds the boundaries
for which padding every text to its bucket's upper boundary adds the fewest
tokens. Inside a bucket, batches take as many texts as the token budget allows
at that length. A text longer than the budget is a batch by itself; no text is
cut or left out.

``count_tokens`` counts the tokens of a byte-level vocabulary. Without a column
of counts, length is the number of words (runs of anything but ASCII blanks).
Null and empty texts have length 0 and a null count is read as 0. Rows may
repeat and ids may be null; every row gets a place. An empty table gives an
empty result.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.common import numbered, written

# How texts are split before the ranks of a byte-level vocabulary merge their bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def best_boundaries(upper: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper boundaries that pad least; ``upper`` are the sorted distinct lengths of the histogram."""
    n, before = len(upper), np.concatenate([[0], np.cumsum(counts)])
    best, cuts = upper * before[1:], []
    for _ in range(min(buckets, n) - 1):
        cost, cut = np.empty(n), np.zeros(n, int)
        for j in range(n):  # the last bucket holds lengths i + 1 to j; best[i] covers those before
            options = np.append(best[:j] + upper[j] * (before[j + 1] - before[1:j + 1]), upper[j] * before[j + 1])
            cut[j] = options.argmin()
            cost[j] = options[cut[j]]
        best = cost
        cuts.append(cut)
    found, j = [int(upper[-1])], n - 1
    for cut in reversed(cuts):
        i = int(cut[j])
        if i == j:  # one bucket from the start is as good
            break
        found.append(int(upper[i]))
        j = i
    return found[::-1]


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII blanks in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def count_tokens(docs: DataFrame, ranks_file: str, text_col: str = "text", name: str = "n_tokens") -> DataFrame:
    """``docs`` as rows of ``(doc, name)``: each row as a struct, and the number of tokens in its text.

    ``ranks_file`` holds a byte-level vocabulary in tiktoken's format. The
    driver reads it and sends it to the executors.
    """
    with open(ranks_file, "rb") as file:
        lines = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tiktoken import Encoding

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.value.splitlines())}
        encode = Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        for batch in batches:
            sizes = [len(encode(t)) if t else 0 for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64())], ["doc", name])

    return rows.mapInArrow(counted, rows.select("doc", F.lit(0).cast("bigint").alias(name)).schema)


def length_batches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length_col: str | None = None,
                   buckets: int = 8, token_budget: int = 16_384, with_text: bool = False) -> DataFrame:
    """``(id, n_tokens, bucket_length, batch, place)`` per row, and the text if asked for.

    ``batch`` counts from 0 inside each bucket, ``place`` inside each batch.
    """
    length = F.coalesce(F.col(length_col).cast("bigint"), F.lit(0)) if length_col else word_count(F.col(text_col))
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), length.cast("bigint").alias("n_tokens"),
                       *([F.col(text_col).alias("text")] if with_text else []))
    rows = written(rows, "lengths")  # counted once, read for the histogram and the places
    step = F.pow(F.lit(2), F.greatest(F.lit(0), F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))) - 8)).cast("bigint")
    histogram = (
        rows.select((F.ceil(F.col("n_tokens") / step) * step).cast("bigint").alias("upper"))
        .groupBy("upper").agg(F.count(F.lit(1)).alias("n")).orderBy("upper").toPandas()
    )
    bounds = best_boundaries(histogram["upper"].to_numpy(float), histogram["n"].to_numpy(float), buckets) if len(histogram) else [0]
    bucket = F.lit(bounds[-1])
    for bound in reversed(bounds[:-1]):
        bucket = F.when(F.col("n_tokens") <= bound, F.lit(bound)).otherwise(bucket)
    cells = max(8, int(histogram["n"].sum()) // 100_000)
    slots = numbered(rows.withColumn("bucket_length", bucket.cast("bigint")), "bucket_length",
                     [F.col("id"), F.col("n_tokens")], cells, "slot")
    room = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.greatest("bucket_length", F.lit(1))))
    return slots.select(
        F.col("id").alias(id_col), "n_tokens", "bucket_length", F.floor(F.col("slot") / room).alias("batch"),
        (F.col("slot") % room).cast("int").alias("place"), *([F.col("text").alias(text_col)] if with_text else []))
