"""Row predicates shared by the loads and the history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_present(*cols: str) -> Column:
    """True when none of the columns is NULL (empty strings pass)."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols], F.lit(True))


def in_range(c: Column | str, lo, hi) -> Column:
    """Inclusive range test."""
    c = F.col(c) if isinstance(c, str) else c
    return c.between(lo, hi)


def row_changed(old: str, new: str, cols: list[str]) -> Column:
    """True when any column differs between two aliases, NULL counting as a value."""
    return reduce(
        lambda a, b: a | b,
        [~F.col(f"{old}.{c}").eqNullSafe(F.col(f"{new}.{c}")) for c in cols],
        F.lit(False),
    )
