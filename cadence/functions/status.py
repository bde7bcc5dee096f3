"""Run status codes.

The lifecycle is R (registered), then I (in progress), then S (succeeded),
E (ended with error) or K (killed). Older writers used X for I and F for E.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CANONICAL_CODES = ("R", "I", "S", "E", "K")

# Legacy aliases and the canonical code each stands for.
ALIASES = {"X": "I", "F": "E"}

# Display label of each canonical code.
LABELS = {"R": "waiting", "I": "running", "S": "done", "E": "failed", "K": "killed"}

# Display colour of each canonical code.
COLORS = {"R": "gray", "I": "blue", "S": "green", "E": "yellow", "K": "red"}


def canonical_status(status: Column) -> Column:
    """X read as I and F as E; every other code kept as stored."""
    expr = F.when(status == "X", F.lit("I")).when(status == "F", F.lit("E"))
    return expr.otherwise(status)


def status_code(status: Column) -> Column:
    """Canonical code of a stored status, NULL for unknown codes (case-sensitive)."""
    known = F.create_map(
        *[F.lit(x) for pair in ({c: c for c in CANONICAL_CODES} | ALIASES).items() for x in pair]
    )
    return F.try_element_at(known, status)


def _lookup(table: dict[str, str], code: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for pair in table.items() for x in pair])
    return F.try_element_at(mapping, code)


def status_label(code: Column) -> Column:
    """Label of a canonical code, NULL for anything else."""
    return _lookup(LABELS, code)


def status_color(code: Column) -> Column:
    """Colour of a canonical code, NULL for anything else."""
    return _lookup(COLORS, code)
