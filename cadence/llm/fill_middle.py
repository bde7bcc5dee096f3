"""Texts rearranged so that a model learns to fill in their middle.

A text is cut at two of its token boundaries into prefix, middle and suffix,
and the middle moves to the end, behind markers. A token is a run of ASCII
letters or any other single character. Which boundaries are taken, and which
texts stay plain, follows from a hash of the text's id, so a text is always cut
alike.

The cuts are found with a learned index. For the boundaries of many texts at
once, straight segments that miss no boundary by more than a fixed error
predict a boundary's offset from its rank; the stored difference between
prediction and truth then gives the exact offset.

A null text counts as empty. Empty texts, and texts that hold a marker
themselves, stay plain. Rows may repeat, and null ids are hashed as an empty
string. Extra columns are never looked at. An empty table gives an empty
result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Markers before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
#: Characters that are indexed together; a longer text is indexed by itself.
CHUNK = 2_000_000
#: Boundaries in a segment at first, and how far it may miss one of them.
SPAN, ERROR = 2048, 127


class RankIndex:
    """Piecewise-linear index from rank to value over a sorted array of integers."""

    def __init__(self, values: np.ndarray, span: int = SPAN, error: int = ERROR) -> None:
        n = len(values)
        starts = np.arange(0, n, span)
        fitted = []
        self.misses = np.zeros(n, np.int8)
        while len(starts):  # segments that miss too much are halved until none is left
            ends = np.minimum(starts + span, n)
            slopes = (values[ends - 1] - values[starts]) / np.maximum(ends - 1 - starts, 1)
            sizes = ends - starts
            first = np.cumsum(sizes) - sizes
            inside = np.arange(sizes.sum()) - np.repeat(first, sizes)
            at = np.repeat(starts, sizes) + inside
            miss = values[at] - np.repeat(values[starts], sizes) - (np.repeat(slopes, sizes) * inside).astype(np.int64)
            good = np.maximum.reduceat(np.abs(miss), first) <= error
            kept = np.repeat(good, sizes)
            self.misses[at[kept]] = miss[kept]
            fitted.append((starts[good], values[starts[good]], slopes[good]))
            bad, span = starts[~good], span // 2
            starts = np.sort(np.concatenate([bad, (bad + span)[bad + span < n]]))
        parts = [np.concatenate(p) for p in zip(*fitted)] or [np.empty(0, np.int64)] * 3
        order = np.argsort(parts[0])
        self.starts, self.bases, self.slopes = (p[order] for p in parts)

    def find(self, ranks: np.ndarray) -> np.ndarray:
        """The values at ``ranks``."""
        segment = np.searchsorted(self.starts, ranks, "right") - 1
        predicted = self.bases[segment] + (self.slopes[segment] * (ranks - self.starts[segment])).astype(np.int64)
        return predicted + self.misses[ranks]


def cut_points(texts: list[str], draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(tokens, cuts)``: the number of tokens of each text, and its two cuts as character offsets.

    ``draws`` has two random integers for each text.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    letter = (chars | 32) - np.uint32(97) < 26
    begins = np.ones(len(chars) + 1, bool)
    begins[1:-1] = ~(letter[1:] & letter[:-1])
    edges = np.concatenate([[0], np.cumsum(sizes)])
    begins[edges] = True
    offsets = np.flatnonzero(begins)
    ranks = np.searchsorted(offsets, edges)
    tokens = np.diff(ranks)
    chosen = np.sort(draws.astype(np.int64) % (tokens + 1)[:, None], axis=1)
    return tokens, RankIndex(offsets).find(ranks[:-1, None] + chosen) - edges[:-1, None]


def _chunks(texts: list[str]) -> Iterator[slice]:
    """Consecutive texts of about ``CHUNK`` characters."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > CHUNK:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def fill_in_middle(docs: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20, id_col: str = "doc_id",
                   text_col: str = "text", markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """``(id, n_tokens, form, prefix_chars, middle_chars, output)`` for every row of ``docs``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``, whose two lengths are null. ``plain`` percent of the texts stay
    plain, and ``suffix_first`` percent of the others have their suffix first.
    """
    p, s, m = markers

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            for some in _chunks(texts):
                digests = b"".join(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in ids[some])
                draws = np.frombuffer(digests, ">u4").reshape(-1, 4)
                tokens, cuts = cut_points(texts[some], draws[:, :2])
                forms, outputs, lengths = [], [], []
                for text, (a, b), stay, first in zip(texts[some], cuts.tolist(), draws[:, 2] % 100 >= 100 - plain, draws[:, 3] % 100 < suffix_first):
                    if stay or not text or p in text or s in text or m in text:
                        forms.append("plain")
                        outputs.append(text)
                        lengths.append((None, None))
                        continue
                    forms.append("spm" if first else "psm")
                    head = f"{s}{text[b:]}{p}{text[:a]}" if first else f"{p}{text[:a]}{s}{text[b:]}"
                    outputs.append(f"{head}{m}{text[a:b]}")
                    lengths.append((a, b - a))
                yield pa.RecordBatch.from_pydict({
                    "id": pa.array(ids[some], pa.int64()), "n_tokens": pa.array(tokens, pa.int64()), "form": pa.array(forms, pa.string()),
                    "prefix_chars": pa.array([a for a, _ in lengths], pa.int64()),
                    "middle_chars": pa.array([b for _, b in lengths], pa.int64()), "output": pa.array(outputs, pa.string()),
                })

    rows = docs.select(F.col(id_col).cast("bigint"), F.col(text_col))
    schema = "id bigint, n_tokens bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    return rows.mapInArrow(rearrange, schema).withColumnRenamed("id", id_col)


def restored_text(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The original text, from the rearranged one and its form."""
    parts = F.split(output, "|".join(re.escape(mark) for mark in markers), -1)
    return (
        F.when(form == "psm", F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2))))
        .when(form == "spm", F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1))))
        .otherwise(output)
    )
