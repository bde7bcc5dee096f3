"""Exact duplicates found by inserting whole texts into Patricia tries.

Texts count as equal when they are identical after deleting every blank
(space, tab, line feed, vertical tab, form feed, carriage return). Each task
first folds the copies inside its own rows in a trie, so a text that fills a
third of the table leaves every task once. The remaining texts are dealt by
length and content hash to owner tasks, which insert the full byte strings
into tries of their own; the terminal node of a text holds the row that stays.

Of equal texts the row with the most code points in its original text stays,
then the smallest id (nulls last), then the first row read.

A null text counts as empty, and all empty texts are copies of each other.
Rows that repeat an id are rows of their own: exactly one row of a group stays.
Extra columns, whatever their names, are never looked at. An empty table gives
an empty result.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.common import written

BLANKS = b" \t\n\v\f\r"
#: Text that a trie may hold before it is emptied; a task needs about three times as much memory.
TRIE_BYTES = 64 << 20
#: Text in a batch that a task hands on, about.
BATCH_BYTES = 16 << 20


class PatriciaTrie:
    """Byte strings in a compressed radix trie; each terminal node holds one value."""

    __slots__ = ("root", "held")

    def __init__(self) -> None:
        # A node is [edge label, children by first byte, value].
        self.root: list = [b"", {}, None]
        self.held = 0

    def setdefault(self, key: bytes, value):
        """The value stored for ``key``, after storing ``value`` if there was none."""
        node, at, end = self.root, 0, len(key)
        while at < end:
            child = node[1].get(key[at])
            if child is None:
                node[1][key[at]] = [key[at:], {}, value]
                self.held += end - at
                return value
            label = child[0]
            if not key.startswith(label, at):
                child = self._split(node, child, key, at)
            at += len(child[0])
            node = child
        if node[2] is None:
            node[2] = value
        return node[2]

    @staticmethod
    def _split(parent: list, child: list, key: bytes, at: int) -> list:
        """Cut an edge where ``key`` leaves it and return the new node between."""
        label, low, high = child[0], 1, min(len(child[0]), len(key) - at)
        while low < high:  # longest common prefix by halving
            middle = (low + high + 1) // 2
            if label[:middle] == key[at:at + middle]:
                low = middle
            else:
                high = middle - 1
        between = [label[:low], {label[low]: child}, None]
        child[0] = label[low:]
        parent[1][label[0]] = between
        return between


def normalised(text: str | None) -> bytes:
    """The UTF-8 bytes of a text without its blanks."""
    return (text or "").encode("utf-8", "surrogatepass").translate(None, BLANKS)


def _order(length: int, doc_id: int | None, row: int) -> tuple:
    return (-length, doc_id is None, doc_id or 0, row)


def _fold_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold the copies inside one task; the first row of each text carries the text itself."""
    base, row = TaskContext.get().partitionId() << 40, 0
    # A group is its best row, its number of rows, its text and the text's hash: once, however many copies there are.
    trie, rows = PatriciaTrie(), []

    def fold() -> Iterator[pa.RecordBatch]:
        start = size = 0
        for at, (me, _, group) in enumerate(rows, 1):
            size += len(group[2]) if group[0][3] == me else 0
            if at < len(rows) and at - start < 4096 and size < BATCH_BYTES:
                continue
            part, start, size = rows[start:at], at, 0
            yield pa.RecordBatch.from_pydict({
                "row": pa.array([r for r, *_ in part], pa.int64()),
                "id": pa.array([i for _, i, _ in part], pa.int64()),
                "digest": pa.array([g[3] for *_, g in part], pa.string()),
                "first": pa.array([g[0][3] for *_, g in part], pa.int64()),
                "length": pa.array([-g[0][0] for *_, g in part], pa.int64()),
                "copies": pa.array([g[1] for *_, g in part], pa.int64()),
                "text": pa.array([g[2] if g[0][3] == r else None for r, _, g in part], pa.binary()),
            })

    for batch in batches:
        for at in range(batch.num_rows):
            doc_id, text = batch.column(0)[at].as_py(), batch.column(1)[at].as_py()
            key, me = normalised(text), base + row
            best = _order(len(text or ""), doc_id, me)
            fresh = [best, 0, key, None]
            group = trie.setdefault(key, fresh)
            if group is fresh:
                group[3] = hashlib.sha256(key).hexdigest()
            group[0], group[1] = min(group[0], best), group[1] + 1
            rows.append((me, doc_id, group))
            row += 1
        if trie.held >= TRIE_BYTES or len(rows) >= 200_000:
            yield from fold()
            trie, rows = PatriciaTrie(), []
    yield from fold()


def _own_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge what the tasks have folded; rows come sorted by length and hash of the text.

    A trie that has grown large is emptied between two (length, hash) keys.
    No later row can belong to the subtrees dropped there, because Spark's
    sort, which spills to disk, has brought all their rows together.
    """
    trie, groups, last = PatriciaTrie(), [], None

    def owned() -> pa.RecordBatch:
        flat = [(row, best, copies) for best, copies, members in groups for row in members]
        return pa.RecordBatch.from_pydict({
            "first": pa.array([r for r, _, _ in flat], pa.int64()),
            "keep_row": pa.array([b[3] for _, b, _ in flat], pa.int64()),
            "keep_id": pa.array([None if b[1] else b[2] for _, b, _ in flat], pa.int64()),
            "group_size": pa.array([n for _, _, n in flat], pa.int64()),
        })

    for batch in batches:
        columns = [batch.column(batch.schema.get_field_index(c)).to_pylist()
                   for c in ("row", "id", "digest", "length", "copies", "text")]
        for row, doc_id, digest, length, copies, text in zip(*columns):
            if trie.held >= TRIE_BYTES and (len(text), digest) != last:
                yield owned()
                trie, groups = PatriciaTrie(), []
            last = (len(text), digest)
            fresh = [_order(length, doc_id, row), 0, []]
            group = trie.setdefault(text, fresh)
            if group is fresh:
                groups.append(group)
            group[0] = min(group[0], fresh[0])
            group[1] += copies
            group[2].append(row)
    yield owned()


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    Returns ``(id, keep_id, group_size, kept, text_sha256)``; the digest is of
    the text without blanks.
    """
    folded = written(
        docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(
            _fold_rows, "row bigint, id bigint, digest string, first bigint, length bigint, copies bigint, text binary"),
        "texts",
    )
    owned = (
        folded.where(F.col("text").isNotNull())
        .withColumn("bytes", F.octet_length("text"))
        .repartition("bytes", "digest").sortWithinPartitions("bytes", "digest")
        .mapInArrow(_own_texts, "first bigint, keep_row bigint, keep_id bigint, group_size bigint")
    )
    return folded.select("row", "id", "digest", "first").join(owned, "first").select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"), F.col("digest").alias("text_sha256"),
    )


def _keep_best(batches: Iterator[pa.RecordBatch], sorted_rows: bool) -> Iterator[pa.RecordBatch]:
    """The best row of every text, whole; ``sorted_rows``: all rows of a text follow each other by (bytes, digest)."""
    trie, kept, last, row = PatriciaTrie(), [], None, 0
    # Of each batch only the rows that are still the best of their text are held.
    held: dict[int, pa.RecordBatch] = {}
    alive: Counter = Counter()

    def best_rows() -> Iterator[pa.RecordBatch]:
        by_batch: dict[int, list[int]] = {}
        for _, where, at in kept:
            by_batch.setdefault(where, []).append(at)
        for where, ats in by_batch.items():
            yield held[where].take(pa.array(sorted(ats)))

    for number, batch in enumerate(batches):
        held[number], won = batch, []
        id_at, text_at, digest_at = (batch.schema.get_field_index(c) for c in ("id", "text", "digest"))
        for at in range(batch.num_rows):
            doc_id, text, digest = (batch.column(c)[at].as_py() for c in (id_at, text_at, digest_at))
            if sorted_rows and trie.held >= TRIE_BYTES and digest != last:
                yield from best_rows()
                trie, kept, won, held = PatriciaTrie(), [], [], {number: batch}
                alive.clear()
            last = digest
            fresh = [_order(len(text or ""), doc_id, row), number, at]
            group = trie.setdefault(normalised(text), fresh)
            if group is fresh:
                kept.append(group)
                won.append(group)
            elif fresh[0] < group[0]:
                if group[1] != number:
                    won.append(group)
                    alive[group[1]] -= 1
                    if not alive[group[1]]:
                        del held[group[1]]
                group[:] = fresh
            row += 1
        if not sorted_rows and trie.held >= TRIE_BYTES:
            yield from best_rows()
            trie, kept, held = PatriciaTrie(), [], {}
            alive.clear()
        elif won:
            held[number], alive[number] = batch.take(pa.array([at for *_, at in won])), len(won)
            for at, group in enumerate(won):
                group[2] = at
        else:
            del held[number]
    yield from best_rows()


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged.

    Only the rows that win inside their own task are shuffled.
    """
    bare = F.translate(F.coalesce(F.col(text_col), F.lit("")), BLANKS.decode(), "")
    rows = docs.select(
        F.struct("*").alias("doc"), F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"),
        F.octet_length(bare).alias("bytes"), F.xxhash64(bare).alias("digest"),
    )
    best = rows.mapInArrow(lambda batches: _keep_best(batches, False), rows.schema)
    return (
        best.repartition("bytes", "digest").sortWithinPartitions("bytes", "digest")
        .mapInArrow(lambda batches: _keep_best(batches, True), rows.schema)
        .select("doc.*")
    )
