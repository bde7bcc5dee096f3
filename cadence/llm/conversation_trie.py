"""A trie of conversations: which ones start alike, and how many words sharing their starts saves.

Every distinct sequence of first turns is a node; the root is the empty one.
Conversations are sorted by their turns, so those that share a start are
neighbours. Each task links neighbours by the number of turns they share and
works through these links from the deepest up with union-find: a merge of two
components makes the node where they branch. Only the nodes on the way to a
task's first and last conversation can reach into other tasks. They are left
open, and a join by their turns merges them across tasks.

A null role or text counts as empty. Turns come in order of their number, nulls
first, then of role and text; a repeated row is a turn of its own. Turns
without a conversation id are left out. Extra columns are never looked at. An
empty table gives an empty result. The marks of one conversation, 16 bytes and
a number for each turn, have to fit into a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.common import written
from cadence.llm.packing import word_count

#: Bytes that mark a turn, and the conversations and bytes of marks that a task merges at a time.
MARK, PART_ROWS, PART_BYTES = 16, 20_000, 32 << 20
NO_ENDS = hashlib.sha256(b"").hexdigest()
NODES = ("part bigint, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
         "saved_tokens bigint, ends string, node binary, parent binary, words bigint, on_first boolean, on_last boolean, is_last boolean")


def gathered_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, turns)`` from rows of ``(conv_id, turn, role, text)``: each turn as ``(mark, words)``, in order.

    The mark is a hash of role and text in hexadecimal digits.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    place = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), role, text)
    marked = turns.where("conv_id is not null").select(
        "conv_id", F.row_number().over(place).alias("at"),
        F.substring(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256), 1, 2 * MARK).alias("mark"),
        word_count(text).cast("bigint").alias("words"))
    listed = F.sort_array(F.collect_list(F.struct("at", "mark", "words")))
    return marked.groupBy("conv_id").agg(F.transform(listed, lambda t: F.struct(t.mark.alias("mark"), t.words.alias("words"))).alias("turns"))


def common_turns(a: bytes, b: bytes) -> int:
    """Number of first turns that two sequences of marks share, found by halving."""
    low, high = 0, min(len(a), len(b)) // MARK
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * MARK:middle * MARK] == b[low * MARK:middle * MARK]:
            low = middle
        else:
            high = middle - 1
    return low


class _Component:
    """Neighbouring conversations that share their first ``depth`` turns, and what lies below that node."""

    __slots__ = ("depth", "first", "last", "smallest", "ended", "leaves", "saved", "children")

    def __init__(self, row: int, depth: int, conv_id: int) -> None:
        self.depth, self.first, self.last, self.smallest = depth, row, row, conv_id
        self.ended, self.leaves, self.saved = 1, 0, 0
        self.children: list[list] = []


def build_forest(part: int, rows: list[tuple[int, bytes, list[int]]]) -> list[list]:
    """The nodes of sorted ``(conv_id, marks, words)`` as lists in the order of ``NODES``."""
    nodes: list[list] = []
    end = len(rows) - 1
    parts = [_Component(i, len(marks) // MARK, conv_id) for i, (conv_id, marks, _) in enumerate(rows)]
    above = list(range(len(rows)))

    def find(i: int) -> int:
        while above[i] != i:
            above[i] = i = above[above[i]]
        return i

    def close(c: _Component, depth: int) -> None:
        """Write the nodes of ``c`` from its own down to just below ``depth``, where it then stands."""
        _, marks, words = rows[c.first]
        n, is_open = c.last - c.first + 1, c.first == 0 or c.last == end
        names = {}
        if is_open:
            name = hashlib.blake2b(digest_size=MARK)
            names[0] = name.digest()
            for d in range(1, c.depth + 1):
                name.update(marks[(d - 1) * MARK:d * MARK])
                names[d] = name.copy().digest()
        for d in range(c.depth, depth, -1):
            size = words[d - 1] if d else 0
            c.saved += (n - 1) * size
            c.leaves = c.leaves if c.children else 1
            ids = ",".join(str(rows[i][0]) for i in range(c.first, c.first + c.ended))
            ends = ids if is_open else hashlib.sha256(ids.encode()).hexdigest() if ids else NO_ENDS
            node = [part, d, c.smallest, None, n, len(c.children), c.leaves, c.saved, ends, names.get(d), names.get(d - 1), size,
                    c.first == 0, c.last == end, c.last == end and d * MARK == len(rows[end][1])]
            for child in c.children:
                if is_open:
                    child[10] = names[d]
                else:
                    child[3] = c.smallest
            nodes.append(node)
            c.children, c.ended = [node], 0
        c.depth = depth

    shared = [common_turns(a[1], b[1]) for a, b in zip(rows, rows[1:])]
    for i in sorted(range(end), key=shared.__getitem__, reverse=True):
        a, b = find(i), find(i + 1)
        left, right = parts[a], parts[b]
        for side in (left, right):
            if side.depth > shared[i]:
                close(side, shared[i])
        if len(left.children) < len(right.children):
            left.children, right.children = right.children, left.children
        left.children += right.children
        left.last, left.smallest = right.last, min(left.smallest, right.smallest)
        left.ended, left.leaves, left.saved = left.ended + right.ended, left.leaves + right.leaves, left.saved + right.saved
        above[b] = a
    if rows:
        close(parts[find(0)], -1)
    return nodes


def _build(batches: Iterator[pa.RecordBatch], part_rows: int) -> Iterator[pa.RecordBatch]:
    """The forest of every ``part_rows`` sorted conversations of a task."""
    schema = pa.schema([(name, {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}[kind])
                        for name, kind in (column.split() for column in NODES.split(", "))])
    part, rows, size = TaskContext.get().partitionId() << 32, [], 0

    def built() -> Iterator[pa.RecordBatch]:
        nodes = build_forest(part, rows)
        for at in range(0, len(nodes), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*nodes[at:at + 10_000]), schema)], schema=schema)

    for batch in batches:
        for row in zip(*(batch.column(i).to_pylist() for i in range(3))):
            rows.append(row)
            size += len(row[1])
            if len(rows) >= part_rows or size >= PART_BYTES:
                yield from built()
                part, rows, size = part + 1, [], 0
    yield from built()


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash for each node over the ids that its parts list; rows come sorted by node and part."""
    node, digest = None, None
    for batch in batches:
        found = []
        for name, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if name != node:
                if node is not None:
                    found.append((node, digest.hexdigest()))
                node, digest = name, hashlib.sha256(ends.encode())
            else:
                digest.update(f",{ends}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in found], pa.binary()), pa.array([h for _, h in found], pa.string())], ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def _merge_open(nodes: DataFrame) -> DataFrame:
    """The open nodes of all parts, each once, with what the parts counted more than once taken out."""
    reach = nodes.groupBy("node").agg(F.min("part").alias("from"), F.max("part").alias("to"))
    placed = nodes.join(reach, "node")
    again = (F.col("part") > F.col("from")).cast("bigint")
    # Nodes that an earlier part has too lie on the way to the part's first conversation.
    way = Window.partitionBy("part", "on_first").orderBy(F.col("depth").desc())
    ends_later = F.max((F.col("is_last") & (F.col("part") < F.col("to"))).cast("bigint")).over(Window.partitionBy("part"))
    counted = placed.select(
        "node", "parent", "depth", "conv_id", "n_convs",
        (F.col("n_children") - F.coalesce(F.lag(again).over(way), F.lit(0))).alias("n_children"),
        (F.col("n_leaves") - ends_later * F.col("on_last").cast("bigint")).alias("n_leaves"),
        (F.col("saved_tokens") + F.sum(again * F.col("words")).over(way)).alias("saved_tokens"))
    return counted.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")))


def prefix_trie(conversations: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """One row per node of the trie of ``(conv_id, turns)``, as ``gathered_turns`` returns them.

    ``conv_id`` is the node's smallest member and ``parent_conv_id`` that of
    its parent; ``n_convs`` counts its members, ``n_children`` and ``n_leaves``
    its children and the childless nodes below it, itself included.
    ``saved_tokens`` are the words of the repeated turns in its subtree.
    ``ends_sha256`` is of the comma-joined ids of the members that end there.
    A conversation may have no turns; each id stands in one row. A task merges
    ``part_rows`` conversations at a time.
    """
    rows = written(conversations.select(
        "conv_id", F.unhex(F.array_join("turns.mark", "")).alias("marks"), F.col("turns.words").alias("words")), "conversations")
    order = ["marks", "conv_id"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    nodes = written(ordered.mapInArrow(lambda batches: _build(batches, part_rows), NODES), "trie")
    is_open = nodes.where("node is not null")
    shared = written(_merge_open(is_open), "open_nodes")
    ends = (
        is_open.where("ends <> ''").select("node", "ends", "part").repartition("node").sortWithinPartitions("node", "part")
        .mapInArrow(_hash_ends, "node binary, ends_sha256 string")
    )
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    merged = shared.join(parents, "parent", "left").join(ends, "node", "left").withColumn("parent_conv_id", F.col("above"))
    closed = nodes.where("node is null").withColumn("ends_sha256", F.col("ends"))
    # A parent's children are looked up part by part, as one node may have most of them.
    known = is_open.select("part", F.col("node").alias("parent")).join(parents, "parent")
    below = closed.where("parent is not null").join(known, ["part", "parent"]).withColumn("parent_conv_id", F.col("above"))
    return (
        closed.where("parent is null").select(*columns).union(below.select(*columns))
        .union(merged.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))).select(*columns))
    )
