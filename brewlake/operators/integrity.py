"""Constraint checks as set operations over whole tables.

Parquet tables enforce no keys, so the jobs check them: row rules (NOT NULL,
length, range), unique keys (keys holding a NULL never clash) and foreign keys
(a non-NULL reference needs a parent).  Each check is a join or aggregation
that runs in parallel and returns the offending rows or counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(RuntimeError):
    """New rows would break a key or a reference."""


def check_rows(df: DataFrame, rules: list[tuple[str, object]]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (accepted, rejected); rejected rows carry ``broken_rules``.

    ``rules`` is a list of (name, broken-condition column).
    """
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    tagged = df.withColumn("broken_rules", broken)
    accepted = tagged.filter(F.size("broken_rules") == 0).drop("broken_rules")
    rejected = tagged.filter(F.size("broken_rules") > 0)
    return accepted, rejected


def check_unique(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row, with their row count."""
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return df.filter(present).groupBy(*keys).count().filter(F.col("count") > 1)


def check_foreign_key(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent."""
    parents = parent.select(F.col(parent_col).alias("_parent_key")).distinct()
    return (child.filter(F.col(col).isNotNull())
            .join(parents, F.col(col) == F.col("_parent_key"), "left_anti"))


def check_append(new: DataFrame, existing: DataFrame, keys: list[str],
                 refs: list[tuple[str, DataFrame, str]], table: str) -> int:
    """Check new rows before they are appended; return their count.

    Raises ``ConstraintViolation`` if a key repeats among the new rows or
    clashes with a stored row, or a reference points at a missing parent.
    All checks run as one job.
    """
    parts = [new.groupBy().count().select(F.lit("rows").alias("check"), F.col("count").alias("n"))]
    parts.append(check_unique(new, keys).groupBy().count()
                 .select(F.lit("repeated key").alias("check"), F.col("count").alias("n")))
    parts.append(new.join(existing.select(*keys), keys, "left_semi").groupBy().count()
                 .select(F.lit("key already stored").alias("check"), F.col("count").alias("n")))
    for col, parent, pcol in refs:
        parts.append(check_foreign_key(new, col, parent, pcol).groupBy().count()
                     .select(F.lit(f"{col} has no parent").alias("check"), F.col("count").alias("n")))
    result = {r.check: r.n for r in reduce(DataFrame.union, parts).collect()}
    problems = {k: v for k, v in result.items() if k != "rows" and v}
    if problems:
        raise ConstraintViolation(f"{table}: {problems}")
    return int(result["rows"])
