"""Exact copies, near copies and near vectors against brute force."""

from __future__ import annotations

import random
import re
import tracemalloc
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa

from cadence.llm import embedding_dedup, exact_dedup, ngram_join
from cadence.llm.common import likely_among
from cadence.llm.graph import connected_components
from tests.llm.conftest import PROSE, ROWS


def components(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_trie_keeps_one_value_per_string():
    words = ["", "a", "ab", "abc", "abd", "b", "abcabc", "ab"] + ["x" * n for n in range(40)]
    trie = exact_dedup.PatriciaTrie()
    assert [trie.setdefault(w.encode(), w) for w in words] == words
    assert [trie.setdefault(w.encode(), None) for w in words] == words


def test_exact_copies_of_odd_rows(docs, none):
    got = exact_dedup.exact_copies(docs).collect()
    assert len(got) == len(ROWS)
    groups = {}
    for doc_id, text in ROWS:
        groups.setdefault(re.sub(r"[ \t-\r]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id or 0))
    assert sum(r.kept for r in got) == len(groups)
    want = sorted((i or 0, min(g)[2], len(g)) for g in groups.values() for _, _, i in g)
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size) for r in got) == want
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.exact_copies(none).count() == exact_dedup.drop_copies(none).count() == 0


def test_memory_does_not_grow_with_the_number_of_copies(monkeypatch):
    monkeypatch.setattr(exact_dedup, "TaskContext", type("Task", (), {"get": staticmethod(lambda: type("T", (), {"partitionId": lambda self: 0})())}))
    text = "x" * 100_000

    def peak(fold, columns, copies):
        """Most bytes held at once while ``copies`` rows of one text pass in batches of 20."""
        def batches():
            for start in range(0, copies, 20):
                rows = {"id": list(range(start, start + 20)), "text": [text] * 20, "digest": [7] * 20}
                yield pa.RecordBatch.from_pydict({c: rows[c] for c in columns})
        tracemalloc.start()
        before, most = pa.total_allocated_bytes(), 0
        found = fold(b for b in batches() if not (most := max(most, pa.total_allocated_bytes() - before)) < 0)
        assert sum(b.num_rows for b in found) in (1, copies)
        most += tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    keep = lambda sorted_rows: lambda batches: exact_dedup._keep_best(batches, sorted_rows)
    for fold, columns in ((exact_dedup._fold_rows, ["id", "text"]), (keep(True), ["id", "text", "digest"]), (keep(False), ["id", "text", "digest"])):
        assert peak(fold, columns, 1200) < 1.3 * peak(fold, columns, 200) + 1_000_000


def brute_sets(rows, words):
    for doc_id, text in rows:
        split = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        yield doc_id, {tuple(split[i:i + words]) for i in range(max(1, len(split) - words + 1))} if split else set()


def test_near_copies_equal_all_pairs(spark, docs, none):
    random.seed(3)
    rows = [(i, t) for i, t in dict(ROWS).items() if i]
    for family in range(6):  # copies with a few words changed, around the threshold
        base = [random.choice(PROSE.split()) + str(random.randrange(60)) for _ in range(30 * (family + 1))]
        for _ in range(12):
            copy = list(base)
            for _ in range(random.randrange(3 * (family + 1))):
                copy[random.randrange(len(copy))] = str(random.random())
            rows.append((len(rows) + 100, " ".join(copy)))
    for length in range(1, 16):  # short texts, and the same with one word added
        text = " ".join(f"short{length}x{i}" for i in range(length))
        rows += [(1000 + length, text), (1100 + length, text + " more")]
    for words, percent in ((4, 85), (5, 80)):
        sets = dict(brute_sets(rows, words))
        links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
        root = components(sets, links)
        got = ngram_join.near_copies(spark.createDataFrame(rows, "doc_id long, text string"), words=words, percent=percent)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == {i: (len(s), root[i]) for i, s in sets.items()}
    odd = ngram_join.near_copies(docs).collect()
    assert len(odd) == len(ROWS) and {r.component_id for r in odd if r.doc_id in (7, 8)} == {7}
    assert ngram_join.near_copies(none).count() == 0


def test_chains_of_shared_ngrams_do_not_gather(spark):
    chain = [(i, 20, g) for i in range(200) for g in (i, i + 1)]  # each set shares one list with the next
    family = [(i, 20, g) for i in range(500, 540) for g in range(1000, 1010) if (i + g) % 11]  # sets that miss a few lists
    sizes = [(900, 20, 5000), (901, 23, 5000), (902, 24, 5000), (903, 900, 5000), (904, 63, 7000), (905, 64, 7000)]
    rows = chain + family + sizes
    groups = {}
    for r in ngram_join.meetings(spark.createDataFrame(rows, "id long, size long, gram long"), 85).collect():
        groups.setdefault(r.group, set()).add(r.id)
    assert max(len(g) for g in groups.values() if min(g) < 200) == 2
    assert not any(903 in g for g in groups.values())
    for _, a in groupby(sorted(rows, key=lambda r: r[2]), key=lambda r: r[2]):
        for (x, m, _), (y, n, _) in combinations(list(a), 2):
            if 100 * min(m, n) >= 85 * max(m, n):
                assert any({x, y} <= g for g in groups.values())


def test_long_lists_are_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 5)
    rows = [(i, PROSE + " " + PROSE[::-1] + f" {i}") for i in range(40)]
    got = ngram_join.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0}


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(60)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 160)}


def test_near_vectors_recall_and_odd_rows(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(150):
        base = rng.standard_normal(32)
        for scale in (0, 0.03, 0.05):  # cosines from 0.92 to 0.99
            rows.append((len(rows), (base + scale * np.linalg.norm(base) * rng.standard_normal(32)).tolist(), i % 3))
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [1.0, None], [1.0], [2.0], [float("inf")]]
    frame = spark.createDataFrame(rows + [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, [1.0], None), (None, [1.0], 1)],
                                  "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in embedding_dedup.near_vectors(frame).collect()}
    assert len(got) == len(rows) + len(odd) + 2
    unit = np.array([v for _, v, _ in rows]) / np.linalg.norm([v for _, v, _ in rows], axis=1, keepdims=True)
    near, label = unit @ unit.T >= 0.93, np.array([x for *_, x in rows])
    want = (near & (label[:, None] == label)).sum(axis=1) - 1
    found = np.array([got[i].n_links for i, *_ in rows])
    assert (found <= want).all() and found.sum() >= 0.9 * want.sum() > 0
    assert {i for i in range(1000, 1008) if got[i].n_links} == {1005, 1006} and got[1006].component_id == 1005
    assert not got[2000].n_links and got[2000].kept and embedding_dedup.near_vectors(frame.limit(0)).count() == 0


def test_vectors_that_share_an_id_keep_their_own_links(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 4)
    rows = [(1, [1.0, 0.0, 0.0], "a", 0), (1, [0.0, 1.0, 0.0], "a", 0), (2, [1.0, 0.01, 0.0], "a", 0), (3, [0.0, 0.0, 1.0], "a", 0)]
    rows += [(10 + i, [0.0, -1.0, i / 1000], "b", 0) for i in range(20)]  # one full bucket, dealt in blocks
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string, node int")
    got = sorted((r.vec_id, r.n_links, r.component_id) for r in embedding_dedup.near_vectors(frame).collect())
    assert got == [(1, 0, 1), (1, 1, 1), (2, 1, 1), (3, 0, 3)] + [(10 + i, 19, 10) for i in range(20)]


def test_rows_are_picked_by_a_bitmap_of_fixed_size(spark, docs, none):
    rows = spark.range(-2000, 2000).selectExpr("id", "'x' AS _bits").repartition(3)
    ids = rows.where("id % 40 = 0").select("id")
    want = {r.id for r in ids.collect()}
    exact = likely_among(rows, ids.union(ids).repartition(5))
    assert exact.columns == rows.columns and {r.id for r in exact.collect()} == want
    crowded = [r.id for r in likely_among(rows, ids, slots=1000).collect()]
    assert want < set(crowded) and len(set(crowded)) == len(crowded) < 1000
    assert likely_among(rows, ids.limit(0)).count() == 0
    assert likely_among(docs, docs.where("doc_id = 3"), "doc_id").count() == 2
    assert likely_among(none, docs, "doc_id").count() == 0
