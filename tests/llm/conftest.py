"""Small tables of odd rows for the text operators."""

from __future__ import annotations

import pytest

# Invented texts: copies that differ in blanks only, nulls, repeated rows and ids, non-ASCII text.
PROSE = "the quick brown fox jumps over the lazy dog while seven wizards boil green tea in an old kettle near the river"
ROWS = [
    (1, PROSE), (2, PROSE.replace(" ", "\n ")), (3, PROSE.replace("seven", "eight")), (3, PROSE.replace("seven", "eight")),
    (4, None), (5, ""), (6, " \t\n"), (7, "one two"), (8, "ONE\vtwo"), (None, "one two"), (None, None),
    (9, "été 日本語 😀 " * 300), (10, "un texte tout à fait différent des autres, avec des mots à lui et une fin"),
]


@pytest.fixture(scope="session")
def docs(spark):
    """The odd rows, with columns whose names the operators use themselves."""
    rows = [(i, t, n, "x", None) for n, (i, t) in enumerate(ROWS)]
    return spark.createDataFrame(rows, "doc_id long, text string, id int, component string, spans string").repartition(3)


@pytest.fixture(scope="session")
def none(docs):
    return docs.limit(0)
