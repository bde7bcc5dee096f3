"""Subword ids of whole texts for merge-type SentencePiece vocabularies, and back.

A text is cut where no piece of the vocabulary can reach across, before each
run of blanks. Inside a part, an agenda of adjacent symbol pairs, ordered by
the score of the piece they form and then from left to right, says which pair
merges next; what no piece covers becomes byte pieces. Parts repeat often, so
their ids are remembered up to a fixed number.

Every Arrow batch is checked against the sentencepiece library, which also
decodes the ids: ``checked`` texts of a batch are encoded by both, and a
difference fails the task.

A null text counts as empty and has no ids. Rows may repeat, ids may be null
and extra columns are never looked at; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts of texts whose ids a Python worker remembers.
REMEMBERED = 600_000
#: Symbols up to which a list serves as the agenda; longer parts take a heap.
SHORT = 60
_BLANK = "▁"
_PARTS = re.compile(f"{_BLANK}*[^{_BLANK}]+|{_BLANK}+")
_NEVER = float("inf")


class MergeEncoder:
    """Encodes texts with the pieces and scores of a merge-type model."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.library = p = SentencePieceProcessor(model_proto=model)
        self.scores: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.bytes: dict[int, int] = {}
        for i in range(p.get_piece_size()):
            piece = p.id_to_piece(i)
            if p.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
            elif not (p.is_control(i) or p.is_unknown(i) or p.is_unused(i)):
                self.ids[piece], self.scores[piece] = i, -p.get_score(i)
        self.unknown = p.unk_id()
        self.crossing = any(re.search(f"[^{_BLANK}]{_BLANK}", piece) for piece in self.ids)
        self.words, self.others = _Remembered(self, _BLANK), _Remembered(self, "")

    def merge(self, part: str) -> list[str]:
        """The pieces of a part: the best-scored adjacent pair merges until none is a piece."""
        return self._merge_short(part) if len(part) <= SHORT else self._merge_long(part)

    def _merge_short(self, part: str) -> list[str]:
        """The agenda is a plain list in text order, whose least entry is found by scanning it."""
        symbols, score = list(part), self.scores.get
        agenda = [score(a + b, _NEVER) for a, b in zip(symbols, symbols[1:])]
        while agenda and (best := min(agenda)) != _NEVER:
            i = agenda.index(best)
            symbols[i] += symbols.pop(i + 1)
            del agenda[i]
            if i:
                agenda[i - 1] = score(symbols[i - 1] + symbols[i], _NEVER)
            if i < len(agenda):
                agenda[i] = score(symbols[i] + symbols[i + 1], _NEVER)
        return symbols

    def _merge_long(self, part: str) -> list[str]:
        """The agenda is a heap; entries whose symbols have merged otherwise since are skipped."""
        symbols, scores = list(part), self.scores
        end = len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        agenda = [(scores[p], i, p) for i in range(end - 1) if (p := symbols[i] + symbols[i + 1]) in scores]
        heapify(agenda)
        while agenda:
            _, i, pair = heappop(agenda)
            j = after[i]
            if not symbols[i] or j >= end or symbols[i] + symbols[j] != pair:
                continue
            symbols[i], symbols[j] = pair, ""
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (new := pair + symbols[k]) in scores:
                    heappush(agenda, (scores[new], i, new))
            h = before[i]
            if h >= 0 and (new := symbols[h] + pair) in scores:
                heappush(agenda, (scores[new], h, new))
        return [s for s in symbols if s]

    def piece_ids(self, part: str) -> list[int]:
        """The ids of a part; a symbol that is no piece becomes its bytes."""
        ids: list[int] = []
        for symbol in self.merge(part):
            known = self.ids.get(symbol)
            if known is not None:
                ids.append(known)
            elif self.bytes:
                ids += [self.bytes[b] for b in symbol.encode("utf-8", "surrogatepass")]
            else:
                ids.append(self.unknown)
        return ids

    def encode(self, text: str) -> tuple[str, list[int]]:
        """The ids of a text, as comma-joined decimals and as a list."""
        if not text:
            return "", []
        plain = self.library.normalize(text)
        words = plain.split(_BLANK)
        if self.crossing:
            found = [self.others[plain]]
        elif words[0] or "" in words[1:]:  # runs of blanks may form pieces of their own
            found = [self.others[part] for part in _PARTS.findall(plain)]
        else:
            found = [self.words[word] for word in words[1:]]
        ids: list[int] = []
        for _, some in found:
            ids += some
        return ",".join([joined for joined, _ in found]), ids


class _Remembered(dict):
    """``text -> (ids as text, ids)`` of ``prefix + text``, remembered up to a fixed number."""

    def __init__(self, encoder: MergeEncoder, prefix: str) -> None:
        super().__init__()
        self.encoder, self.prefix = encoder, prefix

    def __missing__(self, text: str) -> tuple[str, tuple[int, ...]]:
        ids = self.encoder.piece_ids(self.prefix + text)
        value = (",".join(map(str, ids)), tuple(ids))
        if len(text) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[text] = value
        return value


_ENCODERS: dict[bytes, MergeEncoder] = {}


def encoder(model: bytes) -> MergeEncoder:
    """The encoder of a model, kept for later tasks of the same Python worker."""
    key = hashlib.sha256(model).digest()
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = MergeEncoder(model)
    return _ENCODERS[key]


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                 with_ids: bool = True, checked: int = 16) -> DataFrame:
    """Encode and decode every text: ``(id, n_tokens, ids_sha256, decoded_sha256, ids, decoded)``.

    ``ids_sha256`` is of the comma-joined decimal ids, ``decoded_sha256`` of
    the decoded text in UTF-8. ``with_ids=False`` leaves out the last two
    columns. The driver reads ``model_file`` and sends it to the executors, so
    it need not exist there.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(model.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            coded = [tool.encode(t) for t in texts]
            step = max(1, len(texts) // checked) if checked else len(texts) + 1
            for text, (_, ids) in list(zip(texts, coded))[step - 1::step]:
                if tool.library.encode(text) != ids:
                    raise ValueError(f"the library encodes this text differently: {text[:200]!r}")
            decoded = [tool.library.decode(ids) for _, ids in coded]
            out = {
                "id": batch.column(0), "n_tokens": pa.array([len(ids) for _, ids in coded], pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(joined.encode()).hexdigest() for joined, _ in coded]),
                "decoded_sha256": pa.array([hashlib.sha256(d.encode("utf-8", "surrogatepass")).hexdigest() for d in decoded]),
            }
            if with_ids:
                out |= {"ids": pa.array([ids for _, ids in coded], pa.list_(pa.int32())), "decoded": pa.array(decoded)}
            yield pa.RecordBatch.from_pydict(out)

    schema = "id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    coded = docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(
        encode, schema + (", ids array<int>, decoded string" if with_ids else ""))
    return coded.withColumnRenamed("id", id_col)
