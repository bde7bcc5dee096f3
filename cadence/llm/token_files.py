"""Token ids of whole texts in compressed binary files that can be read from any position.

The texts are encoded in ascending order of their ids and end with an end id.
Their ids fill blocks, and each block is compressed with a grammar of its own
(Re-Pair): pairs of neighbouring ids that occur often become one new symbol,
the most frequent first, until no pair pays for its rule. Every rule is stored
with the number of ids it stands for, so the place of any id is found by adding
up lengths, and only the symbols around it are expanded.

A token file table is a folder of Parquet files with one row for each block:

========  ==================================================================
part      number of the file, in order of the ids
block     number of the block in its part
start     ids in the part before the block
n_ids     ids in the block
doc_ids   ids of the texts in the block
ends      ids in the block up to the end of each text
rules     pairs of symbols, packed; symbol ``vocabulary + i`` stands for pair ``i``
lengths   number of ids that each rule stands for, packed
symbols   the compressed sequence, packed
========  ==================================================================

Packed values are little-endian unsigned integers of the smallest width in
bits that holds the largest of them. Their number, in eight bytes, and the
width, in one, come first.

A null text counts as empty and holds the end id only. Null ids come first.
Rows may repeat; rows of equal ids come in order of a hash of their texts.
Extra columns are never looked at. An empty table gives an empty result.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Ids that fill a block; a longer text makes a longer one.
BLOCK_IDS = 1 << 20
#: Uses that a pair needs to get a rule, and the share of symbols that a further pass has to save.
USES, GAIN = 8, 0.02
#: Words whose ids a Python worker remembers.
REMEMBERED = 1_500_000
_SLOTS = 20
# Marks that end the token before them.
MARKS = ".,;:!?#$%&*"

FILES = ("part int, block int, start bigint, n_ids bigint, vocabulary int, doc_ids array<bigint>, ends array<bigint>, "
         "rules binary, lengths binary, symbols binary")


def pack(values: np.ndarray) -> bytes:
    """Unsigned integers with as many bits each as the largest one needs."""
    width = max(1, int(values.max()).bit_length()) if len(values) else 1
    raw = np.ascontiguousarray(values, "<u4").view(np.uint8).reshape(-1, 4)
    bits = np.unpackbits(raw, axis=1, count=width, bitorder="little")
    return len(values).to_bytes(8, "little") + bytes([width]) + np.packbits(bits, bitorder="little").tobytes()


def unpack(data: bytes) -> np.ndarray:
    """What ``pack`` was given."""
    size, width = int.from_bytes(data[:8], "little"), data[8]
    bits = np.unpackbits(np.frombuffer(data, np.uint8, offset=9), bitorder="little")
    whole = bits[:size * width].reshape(-1, width)
    raw = np.packbits(whole, axis=1, bitorder="little")
    out = np.zeros((len(whole), 4), np.uint8)
    out[:, :raw.shape[1]] = raw
    return out.view("<u4").ravel()


def _frequent_pairs(pairs: np.ndarray, uses: int) -> np.ndarray:
    """The pairs that occur at least ``uses`` times, the least frequent first."""
    ordered = np.sort(pairs)
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    counts = np.diff(np.append(starts, len(ordered)))
    often = counts >= uses
    found = ordered[starts[often]]
    return found[np.argsort(counts[often], kind="stable")]


def compress(ids: np.ndarray, vocabulary: int, uses: int = USES, gain: float = GAIN) -> tuple[np.ndarray, np.ndarray]:
    """``(symbols, rules)``: the shortened sequence and the pair behind each symbol from ``vocabulary`` on.

    A pass replaces all frequent pairs at once. Where they overlap, the more
    frequent one is replaced, and the other gets its turn in a later pass.
    """
    symbols, rules, turn = ids.astype(np.uint64), [np.empty((0, 2), np.uint32)], 0
    size = vocabulary
    while len(symbols) > uses:
        pairs = symbols[:-1] << np.uint64(32) | symbols[1:]
        frequent = _frequent_pairs(pairs, uses)
        if not len(frequent):
            break
        # A table by hash finds the rank of every pair; a pair that another one displaces waits for the next pass.
        turn += 1
        odd, shift = np.uint64(0x9E3779B97F4A7C15 + 2 * turn), np.uint64(64 - _SLOTS)
        ranks = np.zeros(1 << _SLOTS, np.int32)
        ranks[(frequent * odd) >> shift] = np.arange(len(frequent), dtype=np.int32)
        rank = ranks[(pairs * odd) >> shift]
        rank = np.where(frequent[rank] == pairs, rank, -1)
        order = np.concatenate([[-1], rank * 2, [-1]])
        alike = np.flatnonzero((rank[1:] == rank[:-1]) & (rank[1:] >= 0)) + 1
        if len(alike):  # one symbol many times over: every second pair of the run
            first = np.concatenate([[True], np.diff(alike) > 1])
            start = np.maximum.accumulate(np.where(first, np.arange(len(alike)), 0))
            order[alike + 1] += (np.arange(len(alike)) - start) % 2
            order[alike[first]] += 1
        here = np.flatnonzero((rank >= 0) & (order[1:-1] > order[:-2]) & (order[1:-1] > order[2:]))
        used = np.bincount(rank[here], minlength=len(frequent))
        paying = used >= uses
        here = here[paying[rank[here]]]
        if len(here) < max(1, gain * len(symbols)):
            break
        numbers = size + np.cumsum(paying) - 1
        new = frequent[paying]
        rules.append(np.stack([new >> np.uint64(32), new & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32))
        size += len(new)
        symbols[here] = numbers[rank[here]].astype(np.uint64)
        stays = np.ones(len(symbols), bool)
        stays[here + 1] = False
        symbols = symbols[stays]
    return symbols.astype(np.uint32), np.concatenate(rules)


def packed_rules(rules: np.ndarray, vocabulary: int) -> tuple[bytes, bytes]:
    """The pairs of a grammar and the number of ids behind each, packed."""
    lengths = np.ones(vocabulary + len(rules), np.uint32)
    for i, (a, b) in enumerate(rules.tolist(), vocabulary):
        lengths[i] = lengths[a] + lengths[b]
    return pack(rules.ravel()), pack(lengths[vocabulary:])


class BlockReader:
    """Random access to the ids of one block."""

    def __init__(self, vocabulary: int, rules: bytes, lengths: bytes, symbols: bytes) -> None:
        pairs = unpack(rules).reshape(-1, 2)
        self.lengths = np.concatenate([np.ones(vocabulary, np.int64), unpack(lengths).astype(np.int64)])
        self.symbols = unpack(symbols)
        # The ids behind every symbol, one after the other.
        spelled = np.arange(vocabulary, vocabulary + len(pairs), dtype=np.uint32)
        while (long := spelled >= vocabulary).any():
            ends = np.cumsum(1 + long)
            out = np.repeat(spelled, 1 + long)
            out[ends[long] - 2], out[ends[long] - 1] = pairs[spelled[long] - vocabulary].T
            spelled = out
        self.spelled = np.concatenate([np.arange(vocabulary, dtype=np.uint32), spelled])
        self.at = np.cumsum(self.lengths) - self.lengths
        self.ends = np.cumsum(self.lengths[self.symbols])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` (exclusive) of the block."""
        if start >= stop:
            return np.empty(0, np.uint32)
        first, last = np.searchsorted(self.ends, [start, stop - 1], "right")
        some = self.symbols[first:last + 1]
        sizes = self.lengths[some]
        before = np.cumsum(sizes) - sizes
        ids = self.spelled[np.repeat(self.at[some] - before, sizes) + np.arange(before[-1] + sizes[-1])]
        skipped = start - int(self.ends[first] - sizes[0])
        return ids[skipped:skipped + stop - start]


class _Spelling(dict):
    """How the tokenizer's model is given each letter, asked from the library once."""

    def __init__(self, splitter) -> None:
        super().__init__()
        self.splitter = splitter

    def __missing__(self, letter: int) -> str:
        self[letter] = spelled = "".join(part for part, _ in self.splitter.pre_tokenize_str(chr(letter)))
        return spelled


class WordEncoder(dict):
    """Ids of texts from the tokenizers library, whose words are remembered up to a fixed number.

    It suits tokenizers that drop blanks: a text has the ids of its words, one after the other.
    """

    def __init__(self, model: str) -> None:
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(model)
        self.vocabulary = self.library.get_vocab_size()
        self.model = self.library.model
        self.spelling = _Spelling(self.library.pre_tokenizer)
        #: Whether capitals have the ids of small letters, marks after a word their own, and small Latin letters reach the model unchanged.
        self.small = self.whole("Évitons") == self.whole("évitons")
        self.apart = self.whole("évitons.") == self.whole("évitons") + self.whole(".")
        self.plain = self.library.pre_tokenizer is not None and self.whole("évitons") == self.letters("évitons")

    def whole(self, text: str) -> bytes:
        """The ids of ``text`` in one call of the library, as little-endian unsigned 32-bit integers."""
        ids = self.library.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def letters(self, word: str) -> bytes:
        """The ids of small Latin letters, without the steps of the library that only change other text."""
        return b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(word.translate(self.spelling))])

    def __missing__(self, word: str) -> bytes:
        bare = word.rstrip(MARKS) if self.apart else word
        if len(bare) < len(word) and bare[-1:].lower().isalpha():
            found = self[bare] + self[word[len(bare):]]
        elif self.plain and (low := word.lower() if self.small else word).isalpha() and low.islower() and max(low) < "\u0250":
            found = self.letters(low)
        else:
            found = self.whole(word)
        if len(word) <= 60:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, found word by word."""
        if self.small and text.isascii():
            text = text.lower()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_ENCODERS: dict[int, WordEncoder] = {}


def encoder(model: str) -> WordEncoder:
    """The encoder of a tokenizer, kept for later tasks of the same Python worker."""
    key = hash(model)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(model)
    return _ENCODERS[key]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", by_words: bool = True, block_ids: int = BLOCK_IDS) -> None:
    """Encode ``text_col`` and write the token files to ``path``, a folder that all executors share.

    ``by_words=False`` gives every text to the library whole, as tokenizers
    that keep blanks need. Otherwise the first text of each Arrow batch is also
    encoded whole, and a difference fails the task. The driver reads
    ``tokenizer_file`` and sends it to the executors.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, part = encoder(model.value), TaskContext.get().partitionId()
        vocabulary = max(tool.vocabulary, end_id + 1)
        held: list[bytes] = []
        doc_ids: list[int | None] = []
        size = block = start = 0

        def filled() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            symbols, rules = compress(ids, vocabulary)
            pairs, lengths = packed_rules(rules, vocabulary)
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "block": pa.array([block], pa.int32()), "start": pa.array([start], pa.int64()),
                "n_ids": pa.array([len(ids)], pa.int64()), "vocabulary": pa.array([vocabulary], pa.int32()),
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "ends": pa.array([np.cumsum([len(h) // 4 for h in held])], pa.list_(pa.int64())),
                "rules": [pairs], "lengths": [lengths], "symbols": [pack(symbols)],
            })

        for batch in batches:
            texts = batch.column(1).to_pylist()
            for i, (doc_id, text) in enumerate(zip(batch.column(0).to_pylist(), texts)):
                ids = tool.encode(text or "") if by_words else tool.whole(text or "")
                if by_words and not i and ids != tool.whole(text or ""):
                    raise ValueError("this tokenizer does not encode word by word; set by_words=False")
                held.append(ids + end)
                doc_ids.append(doc_id)
                size += len(ids) // 4 + 1
                if size >= block_ids:
                    yield filled()
                    start, block, size, held, doc_ids = start + size, block + 1, 0, [], []
        if held:
            yield filled()

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    order = [F.col("id").asc_nulls_first(), F.xxhash64("text")]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(encode, FILES).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """Every text of the token files: ``(id, start, n_tokens, ids_crc32, ids)``.

    ``start`` counts the ids of all texts before it. ``ids`` are little-endian
    unsigned 32-bit integers, and ``ids_crc32`` is their checksum;
    ``with_ids=False`` leaves the ids out.
    """
    files = spark.read.schema(FILES).parquet(path)
    # One number for every part goes to the driver.
    before, total = {}, 0
    for part, size in sorted(map(tuple, files.groupBy("part").agg(F.sum("n_ids")).collect())):
        before[part], total = total, total + size

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = BlockReader(row["vocabulary"], row["rules"], row["lengths"], row["symbols"])
                ends = row["ends"]
                starts = [0, *ends[:-1]]
                first = before[row["part"]] + row["start"]
                ids = block.read(0, row["n_ids"]).astype("<u4", copy=False).tobytes()
                for at in range(0, len(ends), 4096):
                    some = [ids[4 * a:4 * b] for a, b in zip(starts[at:at + 4096], ends[at:at + 4096])]
                    out = {
                        "id": pa.array(row["doc_ids"][at:at + 4096], pa.int64()),
                        "start": pa.array([first + a for a in starts[at:at + 4096]], pa.int64()),
                        "n_tokens": pa.array([len(own) // 4 for own in some], pa.int64()),
                        "ids_crc32": pa.array([zlib.crc32(own) for own in some], pa.int64()),
                    }
                    if with_ids:
                        out["ids"] = pa.array(some, pa.binary())
                    yield pa.RecordBatch.from_pydict(out)

    schema = "id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + (", ids binary" if with_ids else "")
    return files.mapInArrow(decode, schema).withColumnRenamed("id", id_col)
