"""Near-duplicate embeddings by Euclidean p-stable hashing and exact cosines.

Each vector is normalised and projected on random Gaussian directions; the
projections, shifted and cut into cells of a fixed width, form one bucket key
per table. Vectors at cosine 0.93 (distance 0.37) share a bucket in at least
one of 24 tables with a chance of 0.97, those at 0.97 almost surely. Vectors
that meet in a bucket first compare sketches of 256 signs, which drops those far
from all others before any whole vector is sent. The rest are compared by their
exact cosine in double precision, and a pair that already met in an earlier
table is not counted again.

Only vectors with equal labels and equal lengths are compared. A vector that
is null, empty, zero, or holds null or non-finite components, or whose label
or id is null, is linked with nothing and kept. Vectors that are equal in
every component are hashed once. Rows that repeat an id are vectors of their
own: each comes back with its own links. An empty table gives an empty result,
and other columns are never looked at.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.common import block_pairs, runs_of, written
from cadence.llm.graph import connected_components

TABLES, PROJECTIONS, WIDTH, SEED = 24, 12, 2.0, 7
#: Vectors in a block of a full bucket; a task compares two blocks.
BLOCK_VECTORS = 1000
#: Random directions whose signs make up a vector's sketch.
SKETCH_BITS = 256


def bucket_keys(unit: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per vector and table for unit vectors of equal length."""
    random = np.random.default_rng([SEED, unit.shape[1]])
    directions = random.standard_normal((unit.shape[1], TABLES * PROJECTIONS))
    shifts = random.uniform(0, WIDTH, TABLES * PROJECTIONS)
    cells = np.floor((unit @ directions + shifts) / WIDTH).astype(np.int64).reshape(len(unit), TABLES, PROJECTIONS)
    odd = random.integers(1, 1 << 62, PROJECTIONS) * 2 + 1
    return (cells * odd).sum(axis=2)  # wraps around: a hash of the cells


def sketches(unit: np.ndarray) -> np.ndarray:
    """On which side of random planes each unit vector lies, as rows of bytes."""
    planes = np.random.default_rng([SEED + 1, unit.shape[1]]).standard_normal((unit.shape[1], SKETCH_BITS))
    return np.packbits(unit @ planes > 0, axis=1)


def most_differing_bits(least: float) -> int:
    """Bits in which sketches of vectors at cosine ``least`` differ at most, but for one pair in a hundred million."""
    share = math.acos(max(-1.0, min(1.0, least))) / math.pi
    return math.ceil(SKETCH_BITS * share + 6 * math.sqrt(SKETCH_BITS * share * (1 - share)))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket keys and sketches of every usable vector; the others come back without a digest."""
    for batch in batches:
        ids, labels, vectors = (c.to_pylist() for c in batch.columns)
        digests, keys, signs, raw = ([None] * len(ids) for _ in range(4))
        by_length: dict[int, list[int]] = {}
        for i, v in enumerate(vectors):
            if v and ids[i] is not None and labels[i] is not None and None not in v:
                by_length.setdefault(len(v), []).append(i)
        for at in by_length.values():
            some = np.array([vectors[i] for i in at], np.float64)
            scale = np.abs(some).max(axis=1)
            good = np.isfinite(some).all(axis=1) & (scale > 0)
            some, at = some[good] / scale[good, None], [i for i, g in zip(at, good) if g]
            if at:
                unit = _unit(some)
                for i, v, k, bits in zip(at, some, bucket_keys(unit), sketches(unit)):
                    raw[i], keys[i], signs[i] = v.tobytes(), k, bits.tobytes()
                    label = labels[i].encode("utf-8", "surrogatepass")
                    digests[i] = hashlib.blake2b(raw[i] + label, digest_size=16).digest()
        yield pa.RecordBatch.from_pydict({
            "id": batch.column(0), "label": batch.column(1), "digest": pa.array(digests, pa.binary()),
            "keys": pa.array(keys, pa.list_(pa.int64())), "sketch": pa.array(signs, pa.binary()),
            "vector": pa.array(raw, pa.binary())})


def _promising(most_bits: int):
    """Keep the rows whose sketch is close to that of another row of their bucket, a batch of buckets at a time."""
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):
            if batch is not None:
                held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            if held is None or not held.num_rows:
                continue
            task = np.stack([held.column(c).to_numpy() for c in ("bucket", "_left", "_right")])
            starts = np.flatnonzero(np.r_[True, (task[:, 1:] != task[:, :-1]).any(axis=0)])
            cut = held.num_rows if batch is None else int(starts[-1])  # the last bucket may go on in the next batch
            rows, held = held.slice(0, cut), held.slice(cut)
            if not cut:
                continue
            starts = starts[starts < cut]
            ends = np.repeat(np.r_[starts[1:], cut], np.diff(np.r_[starts, cut]))
            bits = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint64).reshape(cut, -1)
            block, whole = rows.column("_block").to_numpy(), task[1, :cut] == task[2, :cut]
            close, at, step = np.zeros(cut, bool), np.arange(cut), 1
            while len(at := at[at + step < ends[at]]):
                one = at[whole[at] | (block[at] != block[at + step])]
                one = one[np.bitwise_count(bits[one] ^ bits[one + step]).sum(axis=1) <= most_bits]
                close[one] = close[one + step] = True
                step += 1
            yield from rows.drop_columns(["sketch"]).filter(pa.array(close)).to_batches()
    return near


def _compare(least: float):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, left, right), rows in runs_of(batches, ["bucket", "_left", "_right"]):
            if rows.num_rows < 2:
                continue
            table = rows.column("place")[0].as_py()
            ids, copies, block = (rows.column(c).to_numpy() for c in ("node", "copies", "_block"))
            unit = _unit(np.frombuffer(b"".join(rows.column("vector").to_pylist())).reshape(len(ids), -1))
            keys = np.array(rows.column("keys").to_pylist())
            linked = unit @ unit.T >= least
            np.fill_diagonal(linked, False)
            if left != right:
                linked &= block[:, None] != block[None, :]
            a, b = np.nonzero(linked)
            fresh = (keys[a, :table] != keys[b, :table]).all(axis=1)
            a, b = a[fresh], b[fresh]
            if not len(a):
                continue
            first = np.arange(len(ids))
            while True:  # spread the smallest position over the links
                new = first.copy()
                np.minimum.at(new, a, first[b])
                new = new[new]
                if (new == first).all():
                    break
                first = new
            at = np.unique(a)
            yield pa.RecordBatch.from_pydict({
                "node": pa.array(ids[at]), "links": pa.array(np.bincount(a, copies[b])[at].astype(np.int64)),
                "to": pa.array(ids[first[at]])})
    return links


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", least: float = 0.93) -> DataFrame:
    """One row per vector: ``(id, n_links, component_id, kept)``.

    ``n_links`` counts the other vectors found at cosine ``least`` or more,
    ``component_id`` is the smallest id reachable by links, and the vector with
    that id is kept.
    """
    hashed = written(
        vectors.select(F.col(id_col).cast("bigint"), F.col(label_col).cast("string"),
                       F.col(vector_col).cast("array<double>"))
        .mapInArrow(_hash, "id bigint, label string, digest binary, keys array<bigint>, sketch binary, vector binary"),
        "vectors")
    usable = hashed.where("digest is not null").withColumn("node", F.xxhash64("digest"))
    same = usable.groupBy("node").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))

    placed = (
        usable.select("node", "label", F.length("vector").alias("size"), "keys", "sketch").dropDuplicates(["node"])
        .select("node", "label", "size", "sketch", F.posexplode("keys").alias("place", "key"))
        .select("node", "place", "sketch", F.xxhash64("label", "size", "place", "key").alias("bucket"))
    )
    full = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    task = ["bucket", "_left", "_right"]
    close = written(
        block_pairs(placed.join(full, "bucket"), "bucket", "node", BLOCK_VECTORS)
        .select(*task, "_block", "node", "place", "sketch").repartition(*task).sortWithinPartitions(*task)
        .mapInArrow(_promising(most_differing_bits(least)),
                    "bucket bigint, _left int, _right int, _block int, node bigint, place int"), "close")
    fetched = (
        usable.join(close.select("node").distinct(), "node", "left_semi").select("node", "keys", "vector")
        .dropDuplicates(["node"]).join(same.select("node", "copies"), "node")
    )
    found = written(
        close.join(fetched, "node").repartition(*task).sortWithinPartitions(*task)
        .mapInArrow(_compare(least), "node bigint, links bigint, to bigint"), "links")

    parts = connected_components(found.select("node", "to")).join(same.select("node", "first"), "node")
    smallest = parts.groupBy("component").agg(F.min("first").alias("component_id"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = (
        same.join(counts, "node", "left")
        .join(parts.join(smallest, "component").select("node", "component_id"), "node", "left")
        .select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component_id", "first").alias("component_id"))
    )
    return hashed.select("id", F.when(F.col("digest").isNotNull(), F.xxhash64("digest")).alias("node")).join(
        groups, "node", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.col("id").eqNullSafe(F.coalesce("component_id", "id")).alias("kept"))
