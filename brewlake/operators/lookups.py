"""Name lookups, date keys and decorrelated child totals.

Feed rows name their parents (user, product, supplier, ...) instead of giving
ids.  A lookup swaps the name for the id of every stored parent with that
exact name, and only parents stored by the row's own batch or earlier are
visible, so results match a batch-by-batch load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewlake.functions import to_day


def visible(parent: DataFrame, name_col: str, out: dict[str, str], batch_alias: str) -> DataFrame:
    """Project a parent table to (name, ids..., its load_batch) under new names."""
    cols = [F.col(name_col).alias(f"_{batch_alias}_name"), F.col("load_batch").alias(f"_{batch_alias}_batch")]
    cols += [F.col(src).alias(dst) for src, dst in out.items()]
    return parent.select(*cols)


def lookup_required(df: DataFrame, parent: DataFrame, name: str, parent_name: str,
                    out: dict[str, str], tag: str) -> DataFrame:
    """Inner lookup: one output row per visible parent with that exact name.

    Unmatched rows vanish and namesake parents fan out.
    """
    p = visible(parent, parent_name, out, tag)
    cond = (F.col(name) == F.col(f"_{tag}_name")) & (F.col(f"_{tag}_batch") <= F.col("load_batch"))
    return df.join(p, cond, "inner").drop(f"_{tag}_name", f"_{tag}_batch")


def lookup_optional(df: DataFrame, parent: DataFrame, name: str, parent_name: str,
                    out: dict[str, str], tag: str) -> DataFrame:
    """Left lookup: unmatched rows stay with NULL ids; namesakes fan out."""
    p = visible(parent, parent_name, out, tag)
    cond = (F.col(name) == F.col(f"_{tag}_name")) & (F.col(f"_{tag}_batch") <= F.col("load_batch"))
    return df.join(p, cond, "left").drop(f"_{tag}_name", f"_{tag}_batch")


def name_index(parent: DataFrame, name_col: str, id_col: str, extra: list[str] | None = None) -> DataFrame:
    """Per name: first visible parent (batch, id, extras) and the batch of the second.

    With it a row of batch b sees 0 parents if b < first batch, exactly the
    first parent if first <= b < second, and several otherwise, without
    fanning the row out.  The parents of a name stream by in order, so they are
    dealt out once and a name with many of them needs no memory.
    """
    in_order = Window.partitionBy(name_col).orderBy("load_batch", id_col)
    placed = parent.select(F.col(name_col).alias("_name"), F.col("load_batch").alias("first_batch"), id_col, *(extra or []),
                           F.lead("load_batch").over(in_order).alias("second_batch"), F.row_number().over(in_order).alias("_place"))
    return placed.filter(F.col("_place") == 1).drop("_place")


def new_by_key(df: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose key is not in ``target`` (``NOT EXISTS``)."""
    return df.join(target.select(*keys).distinct(), keys, "left_anti")


def lookup_date_key(df: DataFrame, dates: DataFrame, ts_col: str, out: str) -> DataFrame:
    """Inner join of a timestamp's day to the calendar, adding its ``date_id``.

    The calendar has one row per day, at most a few hundred thousand rows for
    a millennium, so it is broadcast.
    """
    d = dates.select(F.col("date").alias("_day"), F.col("date_id").alias(out))
    return df.join(F.broadcast(d), to_day(F.col(ts_col)) == F.col("_day")).drop("_day")


def child_total(parent: DataFrame, child: DataFrame, key: str, col: str, out: str) -> DataFrame:
    """Parent rows with the sum of a child column; NULL when there are no children."""
    sums = child.groupBy(key).agg(F.sum(col).alias(out))
    return parent.join(sums, key, "left")
