"""Near-duplicate texts: a Jaccard join of word n-gram sets by T-occurrence search.

Two sets can only reach the required similarity when they share at least T
n-grams, so the partners of a set are those that occur T times in the inverted
lists of its n-grams. Following DivideSkip, the longest lists of a set are set
aside: a partner must already occur in the short ones, which are merged with a
heap, and the long ones are only probed for it by binary search.

The same bound deals the work out. Of every set only its smallest n-gram
hashes are listed, just enough that partners share ``spare`` of them, and the
``spare - 1`` longest of these lists are set aside. Passages that many texts
share therefore bring no texts together. Lists with the same smallest id are
searched together, by one task, or by one task for each pair of blocks when
they are long. So a set only meets sets that share a list with it or with that
smallest id, however far chains of shared n-grams reach.

Words are runs of anything but ASCII blanks, with A-Z in lower case. A text
with fewer words than an n-gram has its whole word sequence as its only
n-gram. A null, empty or blank text has none and is linked with nothing.
Rows without an id take no part and get no component. Rows that repeat an id
are one node of the graph: each comes back, and a link of one holds for all.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import merge
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.common import block_pairs, likely_among, runs_of, written
from cadence.llm.graph import connected_components

#: Sets in a block of long lists; a task holds two blocks.
BLOCK_SETS = 1000
#: DivideSkip's weight of a heap step against a binary search.
MU = 0.0085


class _WordHashes(dict):
    """64-bit hashes of words, remembered up to a fixed number."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 1_000_000:
            self.clear()
        value = self[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return value


_HASHES = _WordHashes()


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word n-grams of a whole text."""
    split = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not split:
        return np.empty(0, np.uint64)
    hashes = np.array([_HASHES[w] for w in split], np.uint64)
    width = min(words, len(split))
    mixed = np.full(len(split) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i:len(split) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def least_overlap(size: int, percent: int) -> int:
    """Fewest n-grams that a set of ``size`` shares with any partner."""
    return -(-percent * size // 100)


def has_partners(size: int, percent: int) -> bool:
    """Whether a set of ``size`` can match any set but its equals; the closest one has a single n-gram more."""
    return 100 * size >= percent * (size + 1)


def _spare(size: int, percent: int) -> int:
    """How many of their listed n-grams two partners of at least ``size`` share."""
    return max(1, least_overlap(size, percent) // 9)


def t_occurrence_links(sets: list[np.ndarray], percent: int, left: int = 0) -> Iterator[tuple[int, int]]:
    """Links that join all sets connected by pairs of the required similarity.

    A pair is skipped when earlier links already connect it. With ``left``,
    only pairs between the first ``left`` sets and the others are looked for.
    """
    flat = np.concatenate(sets)
    _, token, counts = np.unique(flat, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    listed = owner[np.argsort(token, kind="stable")].tolist()
    ends = np.cumsum(counts)
    starts, ends, token = (ends - counts).tolist(), ends.tolist(), np.split(token, np.cumsum([len(s) for s in sets])[:-1])
    root = list(range(len(sets)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    cost = MU * math.log2(len(sets) + 1) + 1
    for x in range(max(left, 1), len(sets)):
        size, limit = len(sets[x]), left or x
        if not size:
            continue
        least = least_overlap(size, percent)
        mine = token[x][counts[token[x]] > 1]
        mine = mine[np.argsort(counts[mine], kind="stable")].tolist()
        spans = [(starts[t], bisect_left(listed, limit, starts[t], ends[t])) for t in mine]
        aside = min(least - 1, int(least / cost))
        short, long = (spans[:-aside], spans[-aside:]) if aside else (spans, [])
        if size - len(mine) > size - least:  # too many n-grams that no other set here has
            continue
        for y, found in groupby(merge(*(listed[a:b] for a, b in short if a < b))):
            seen = sum(1 for _ in found)
            if seen < least - len(long) or find(x) == find(y):
                continue
            needed = -(-percent * (size + len(sets[y])) // (100 + percent))
            rest = len(long)
            for a, b in long:
                if seen + rest < needed:
                    break
                at = bisect_left(listed, y, a, b)
                seen += at < b and listed[at] == y
                rest -= 1
            if seen >= needed:
                root[find(x)] = find(y)
                yield x, y


def _sets(words: int, percent: int):
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                grams = shingles(text, words)
                size, first, digest, some = len(grams), None, None, None
                if size and doc_id is not None:
                    key = hashlib.blake2b(grams.tobytes(), digest_size=16).digest()
                    first = known.get(key)
                    if first is None:
                        if len(known) >= 500_000:
                            known.clear()
                        known[key], digest = doc_id, key
                        if has_partners(size, percent):
                            some = grams[:size - least_overlap(size, percent) + _spare(size, percent)].view(np.int64)
                rows.append((doc_id, size, first, digest, some))
            yield pa.RecordBatch.from_pydict({
                "id": pa.array([r[0] for r in rows], pa.int64()), "size": pa.array([r[1] for r in rows], pa.int64()),
                "first": pa.array([r[2] for r in rows], pa.int64()), "digest": pa.array([r[3] for r in rows], pa.binary()),
                "grams": pa.array([r[4] for r in rows], pa.list_(pa.int64())),
            })
    return listed


def meetings(listed: DataFrame, percent: int) -> DataFrame:
    """Deal sets to groups in which any two that share a list and may be partners meet: ``(group, id)``.

    ``listed`` has a row ``(id, size, gram)`` for every list a set is in. A group
    holds the lists with the same smallest id, for sets of similar size. A group
    whose members all meet in an earlier one as well is left out.
    """
    def scale(size: Column) -> Column:  # rises by one when the size grows fourfold
        return F.floor(F.length(F.bin(size)) / 2).cast("int")

    largest = F.floor(F.col("size") * 100 / percent).cast("bigint")
    sized = listed.select("id", "gram", F.explode(F.sequence(scale(F.col("size")), scale(largest))).alias("scale"))
    heads = sized.groupBy("gram", "scale").agg(F.min("id").alias("head"), F.max("id").alias("last")).where("head < last")
    dealt = sized.join(heads, ["gram", "scale"]).select("scale", "head", "id").distinct()
    earliest = dealt.groupBy("scale", "id").agg(F.min("head").alias("first"))
    needed = (
        dealt.join(earliest, ["scale", "id"]).groupBy("scale", "head")
        .agg(F.min("first").alias("low"), F.max("first").alias("high"))
        .where("low < high or low = head").select("scale", "head")
    )
    return dealt.join(needed, ["scale", "head"]).select(F.struct("scale", "head").alias("group"), "id")


def _search(words: int, percent: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, _, left, right), rows in runs_of(batches, ["scale", "head", "_left", "_right"]):
            ids, texts, block = (rows.column(c).to_pylist() for c in ("id", "text", "_block"))
            order = sorted(range(len(ids)), key=lambda i: (block[i], ids[i]))
            sets = [shingles(texts[i], words) for i in order]
            split = block.count(left) if left != right else 0
            if left != right and split in (0, len(ids)):
                continue
            found = [(ids[order[x]], ids[order[y]]) for x, y in t_occurrence_links(sets, percent, split)]
            if found:
                yield pa.RecordBatch.from_pydict({
                    "a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})
    return links


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``(id, n_shingles, component_id)``.

    Two texts are linked when their n-gram sets have a Jaccard similarity of at
    least ``percent`` hundredths; the component is the smallest id reachable
    by links.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    sets = written(
        texts.mapInArrow(_sets(words, percent),
                         "id bigint, size bigint, first bigint, digest binary, grams array<bigint>"), "ngrams")
    holders = sets.where("digest is not null")
    same = holders.groupBy("digest").agg(F.min("id").alias("b"), F.max("size").alias("size"))
    copies = (holders.select("id", "digest").join(same.drop("size"), "digest").select(F.col("id").alias("a"), "b")
              .union(sets.where("first is not null").select("id", "first")))

    lists = sets.where("grams is not null").select("id", F.explode("grams").alias("gram"))
    lengths = lists.groupBy("gram").agg(F.count(F.lit(1)).alias("length")).where("length > 1")

    def least(size: Column) -> Column:
        return F.ceil(F.lit(percent) * size / F.lit(100))

    shared = (
        lists.join(lengths, "gram").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("length", "gram"))).alias("l"))
        .join(same.select(F.col("b").alias("id"), "size"), "id")  # one row of each group of equal sets
        .withColumn("aside", F.greatest(F.lit(1), F.floor(least(least(F.col("size"))) / F.lit(9))) - 1)
        .where(F.size("l") > F.col("aside"))
        .select("id", "size", F.explode(F.slice("l", F.lit(1), F.size("l") - F.col("aside").cast("int"))).alias("l"))
        .select("id", "size", "l.gram")
    )
    met = written(meetings(written(shared, "shared"), percent), "meetings")
    task = ["scale", "head", "_left", "_right"]
    links = (
        likely_among(texts, met).join(block_pairs(met, "group", "id", BLOCK_SETS).select("group.*", "id", "_left", "_right", "_block"), "id")
        .repartition(*task).sortWithinPartitions(*task)
        .mapInArrow(_search(words, percent), "a bigint, b bigint")
    )
    found = connected_components(links.union(copies))
    return sets.select("id", "size").join(found, sets.id == found.node, "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"))
