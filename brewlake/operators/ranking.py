"""Sorting and top-k with explicit tie-breaks and NULL order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, measure: str, name: str, k: int = 5) -> DataFrame:
    """The ``k`` rows with the highest ``measure``; ties by ``name`` ascending.

    Spark plans ``orderBy(...).limit(k)`` as a per-partition top-k followed by
    a merge of k rows per partition, never a full sort.
    """
    return df.orderBy(F.col(measure).desc_nulls_first(), F.col(name).asc_nulls_last()).limit(k)


def sort_rows(df: DataFrame, *order: Column) -> DataFrame:
    """Sort on several keys in mixed directions (NULL order spelled out)."""
    return df.orderBy(*order)
