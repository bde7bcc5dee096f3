"""Toxicity scores from a learned lexicon, searched with Levenshtein automata.

The lexicon is learned from labelled texts: word beginnings that occur so often
in toxic texts, and so rarely in others, that chance does not explain it. It is
kept as a trie. The Levenshtein automaton of distance one is run on all its
branches at once, as one automaton whose states are worked out when a word
first needs them, so a word is matched against the whole lexicon in one pass.
A word that begins with a term is a hit; a word one edit away from a whole
longer term is a misspelled hit, whose weight comes from how often such words
occur in toxic and in other texts.

Around each hit, the quotation it stands in or a window of text before it tells
abuse from quotation: a hit between quotation marks that belong together, or
after a verb of reporting, weighs less. The score is the
chance that at least one hit is abuse, if hits were independent.

A null, empty or very short text without hits scores 0. Rows may repeat and ids
may be null (those are never used for learning); every row comes back with all
its columns. Without any toxic label nothing is toxic. Labels of ids that have
no text, null labels and repeated labels do no harm. An empty table gives an
empty result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.common import written
from cadence.llm.ngram_join import shingles

#: Labelled texts that the lexicon is learned from, at most.
SAMPLE = 12_000
#: Letters of the word beginnings that are counted, and from which on a term may be misspelled.
SHORTEST, LONGEST, FUZZY = 3, 12, 5
#: Characters before a hit that may hold a verb of reporting, and the weight left to a quoted hit.
WINDOW, QUOTED = 60, 0.25
#: Words without a hit that a task remembers at a time, about 10 MB.
REMEMBERED = 100_000
WORDS = re.compile(r"[^\W\d_]+").findall
# Verbs that introduce somebody else's words.
REPORTING = re.compile(r"\b(?:said|says|wrote|writes|called|quoted|quotes|reported|reports)\b[^.!?]*$")
# Whole quotations inside one paragraph. An apostrophe stands between letters or after one, so only ‘ opens what ’ can close.
_MORE = r"|\n(?!\s*\n)"
QUOTATION = re.compile("|".join((
    rf'(?<!\d)"(?:[^"\n]{_MORE})*+"', rf"“(?:[^“”\n]{_MORE})*+”", rf"„(?:[^“”„\n]{_MORE})*+[“”]", rf"«(?:[^«»\n]{_MORE})*+»",
    rf"»(?:[^«»\n]{_MORE})*+«", rf"‘(?:[^‘’\n]|’(?=\w){_MORE})*+’")))


class LexiconAutomaton:
    """Terms in a trie, intersected with the automaton of all strings within one edit of a word.

    A state is a set of pairs ``(trie node, edits so far)``; steps between
    states are remembered, up to ``states`` of them.
    """

    def __init__(self, terms: list[str], states: int = 50_000) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.term: list[int | None] = [None]
        self.depth = [0]
        self.limit = states
        for number, term in enumerate(terms):
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                    self.depth.append(self.depth[node] + 1)
                node = self.children[node][letter]
            self.term[node] = number
        self._forget()

    def _forget(self) -> None:
        self.steps: dict[tuple[int, str], int] = {}
        self.numbers: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.start = self._number({(0, 0)})

    def _number(self, state: set[tuple[int, int]]) -> int:
        # A letter of the term may be missing from the word: one edit without reading.
        key = frozenset(state | {(child, 1) for node, edits in state if not edits for child in self.children[node].values()})
        if key not in self.numbers:
            self.numbers[key] = len(self.sets)
            self.sets.append(key)
        return self.numbers[key]

    def _step(self, state: int, letter: str) -> int:
        after = set()
        for node, edits in self.sets[state]:
            if letter in self.children[node]:
                after.add((self.children[node][letter], edits))
            if not edits:  # another letter instead, or one too many
                after.add((node, 1))
                after.update((child, 1) for child in self.children[node].values())
        found = self.steps[state, letter] = self._number(after) if after else -1
        return found

    def match(self, word: str) -> tuple[int, int] | None:
        """``(term, 0)`` if the word begins with a term, ``(term, 1)`` if it is one edit from one, else None."""
        if len(self.sets) > self.limit:
            self._forget()
        state, steps, exact = self.start, self.steps, 0
        for letter in word:
            if exact is not None:
                exact = self.children[exact].get(letter)
                if exact is not None and self.term[exact] is not None:
                    return self.term[exact], 0
            state = steps.get((state, letter), -2)
            if state == -2:
                return self._match_slowly(word)
            if state == -1:
                return None
        return self._near(state)

    def _match_slowly(self, word: str) -> tuple[int, int] | None:
        """As ``match``, working out the missing steps."""
        state, exact = self.start, 0
        for letter in word:
            exact = self.children[exact].get(letter) if exact is not None else None
            if exact is not None and self.term[exact] is not None:
                return self.term[exact], 0
            if state != -1:
                state = self._step(state, letter) if (state, letter) not in self.steps else self.steps[state, letter]
            if state == -1 and exact is None:
                return None
        return self._near(state)

    def _near(self, state: int) -> tuple[int, int] | None:
        found = [self.term[n] for n, _ in self.sets[state] if self.term[n] is not None and self.depth[n] >= FUZZY] if state != -1 else []
        return (min(found), 1) if found else None


def beginnings(text: str | None) -> set[str]:
    """All counted beginnings of the words of a text."""
    return {w[:n] for w in set(WORDS((text or "").lower())) for n in range(SHORTEST, min(len(w), LONGEST) + 1)}


def choose_terms(toxic: dict[str, int], clean: dict[str, int], n_toxic: int, n_clean: int) -> list[str]:
    """The beginnings that mark toxic texts beyond chance, each as long as it can be without losing texts."""
    share = n_toxic / max(n_toxic + n_clean, 1)
    if not 0 < share < 1:
        return []
    least = (math.log(max(len(toxic), 1)) + 3) / -math.log(share)
    good = {w: n for w, n in toxic.items() if n >= max(3, least) and n >= 9 * clean.get(w, 0)}
    longer: dict[str, list[str]] = {}
    for word in good:
        longer.setdefault(word[:-1], []).append(word)
    terms = []
    for word in sorted(good, key=len):
        if word[:-1] in good:
            continue  # reached from its shorter form
        while best := max((w for w in longer.get(word, ()) if good[w] >= 0.9 * good[word]), key=good.get, default=""):
            word = best
        terms.append(word)
    return sorted(terms, key=lambda w: (-good[w], w))


def _one_of_each(texts: DataFrame) -> DataFrame:
    """The labelled sample without near copies, whose words would count as often as they were copied.

    Texts that share one of eight smallest word-trigram hashes count as
    copies. The hashes of the sample, whose size is bounded, go to the driver.
    """
    masks = np.random.default_rng(1).integers(0, 1 << 63, 8, np.uint64)

    def least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [shingles(t, 3) for t in batch.column(1).to_pylist()]
            least = [[int((g ^ m).min() >> np.uint64(1)) for m in masks] if len(g) else [] for g in grams]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(least, pa.list_(pa.int64()))], ["id", "least"])

    seen, copies = set(), []
    rows = texts.select("id", "text").mapInArrow(least, "id bigint, least array<bigint>").collect()
    for doc_id, hashes in sorted(map(tuple, rows)):
        marks = set(enumerate(hashes))
        if marks & seen:
            copies.append((doc_id,))
        seen |= marks
    found = texts.sparkSession.createDataFrame(copies, "id bigint")
    return texts.join(F.broadcast(found), "id", "left_anti")


def learn_lexicon(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "toxic", sample: int = SAMPLE) -> dict[str, tuple[float, float]]:
    """``term -> (weight of a hit, weight of a misspelled hit)`` from at most ``sample`` labelled texts."""
    chosen = (
        labels.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("int").alias("toxic"))
        .where("id is not null and toxic is not null").groupBy("id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id").limit(sample)
    )
    texts = _one_of_each(written(docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
                                 .join(F.broadcast(chosen), "id"), "labelled"))
    sizes = dict(texts.groupBy("toxic").count().collect())
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)

    def tally(rows: DataFrame, count) -> DataFrame:
        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found: Counter = Counter()
            for batch in batches:
                for text in batch.column(0).to_pylist():
                    found.update(count(text))
            yield pa.RecordBatch.from_pydict({"w": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})
        return rows.select("text").mapInArrow(counted, "w string, n bigint").groupBy("w").agg(F.sum("n").alias("n"))

    toxic = dict(tally(texts.where("toxic = 1"), beginnings).where("n >= 3").collect())
    clean = dict(tally(texts.where("toxic = 0"), lambda t: beginnings(t) & toxic.keys()).collect())
    terms = choose_terms(toxic, clean, n_toxic, n_clean)
    tool = LexiconAutomaton(terms)

    def hits(text: str | None) -> set[str]:
        found = {tool.match(w) for w in set(WORDS((text or "").lower()))} - {None}
        return {f"{edits}{terms[term]}" for term, edits in found}

    seen = {y: dict(tally(texts.where(F.col("toxic") == y), hits).collect()) for y in (0, 1)} if terms else {0: {}, 1: {}}

    def weight(word: str, before: float) -> float:
        """Share of toxic texts among those with the hit, starting from two imagined texts."""
        good, bad = seen[1].get(word, 0), seen[0].get(word, 0)
        return (good + 2 * before) / (good + bad + 2) if good >= bad else 0.0

    return {t: (weight(f"0{t}", 0.9), weight(f"1{t}", 0.5)) for t in terms}


def text_scorer(lexicon: dict[str, tuple[float, float]]):
    """A function that scores one text; it remembers words without a hit, up to a fixed number."""
    terms = list(lexicon)
    tool, clean = LexiconAutomaton(terms), set()

    def score(text: str | None) -> float:
        low = (text or "").lower()
        found = {}
        for word in set(WORDS(low)) - clean:
            hit = tool.match(word)
            weight = lexicon[terms[hit[0]]][hit[1]] if hit else 0
            if weight:
                found[word] = weight
            else:
                if len(clean) >= REMEMBERED:
                    clean.clear()
                clean.add(word)
        if not found:
            return 0.0
        calm, quotations = 1.0, QUOTATION.finditer(low)
        quotation = next(quotations, None)
        for m in re.finditer(r"[^\W\d_]+", low):
            if m[0] in found:
                while quotation and quotation.end() <= m.start():
                    quotation = next(quotations, None)
                inside = quotation is not None and quotation.start() < m.start()
                calm *= 1 - found[m[0]] * (QUOTED if inside or REPORTING.search(low, max(0, m.start() - WINDOW), m.start()) else 1)
        return 1 - calm
    return score


def score_toxicity(docs: DataFrame, lexicon: dict[str, tuple[float, float]], text_col: str = "text") -> DataFrame:
    """Rows of ``(doc, score)``: each row of ``docs`` as a struct, and its score from 0 to 1.

    Only the texts go to Python, and only the scores come back.
    """
    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score = text_scorer(lexicon)
        for texts in batches:
            yield pa.array([score(t.as_py()) for t in texts], pa.float64())

    # Called nondeterministic, it runs once a row, even where both a filter and a column use the score.
    return docs.select(F.struct("*").alias("doc"), scored.asNondeterministic()(text_col).alias("score"))
