"""Surrogate keys and first-row selection.

``assign_keys`` numbers new rows after the highest stored id in a total order,
like a database sequence, without a global single-task window: rows are
bucketed by an order-preserving function of the sort key, numbered inside
their bucket, and shifted by the cumulative size of the earlier buckets.  The
bucket-count table is small (one row per bucket) and is broadcast.

``first_rows`` keeps, per key, the values of the first row in a given order;
it is an aggregation (``min`` of a struct), so Spark combines map-side before
the shuffle and a hot key never gathers its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Lines per numbering bucket.  Buckets are ranges of the leading sort key, so
# their sizes are bounded by this many feed lines times the fan-out.
BUCKET_LINES = 1 << 20


def assign_keys(
    df: DataFrame,
    id_col: str,
    order_cols: list[str],
    start: int = 1,
    bucket_cols: list[str] | None = None,
) -> DataFrame:
    """Add ``id_col`` = ``start`` + rank of the row in ``order_cols`` order.

    ``order_cols`` must order the rows totally.  ``bucket_cols`` are columns
    (or defaults to the leading ``load_batch`` / line columns) whose values,
    together with the line block, give an order-preserving bucket.  The result
    equals a global ``row_number()`` but runs in parallel.
    """
    if bucket_cols is None:
        bucket_cols = order_cols[:2]
    lead = [F.col(c) for c in bucket_cols[:-1]]
    block = F.floor(F.col(bucket_cols[-1]) / F.lit(BUCKET_LINES)).alias("_blk")
    keyed = df.select("*", *[c.alias(f"_b{i}") for i, c in enumerate(lead)], block)
    bkeys = [f"_b{i}" for i in range(len(lead))] + ["_blk"]
    counts = keyed.groupBy(*bkeys).count()
    # The cumulative sum runs over bucket counts only: one row per bucket.
    running = Window.orderBy(*bkeys).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*bkeys, F.coalesce(F.sum("count").over(running), F.lit(0)).alias("_offset"))
    numbered = keyed.join(F.broadcast(offsets), bkeys)
    within = Window.partitionBy(*bkeys).orderBy(*order_cols)
    return numbered.withColumn(
        id_col, (F.lit(start) + F.col("_offset") + F.row_number().over(within) - 1).cast("long")
    ).drop(*bkeys, "_offset")


def first_rows(df: DataFrame, keys: list[str], order_cols: list[str], value_cols: list[str]) -> DataFrame:
    """One row per key with the values of its first row in ``order_cols`` order."""
    first = F.min(F.struct(*[F.col(c) for c in order_cols + value_cols])).alias("_first")
    return df.groupBy(*keys).agg(first).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order_cols + value_cols])


def insert_ignore(new: DataFrame, stored: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """Rows of ``new`` that would survive ``INSERT ... ON CONFLICT DO NOTHING``.

    A stored key wins; otherwise the first new row of each key in
    ``order_cols`` order is kept.
    """
    fresh = new.join(stored.select(*keys).distinct(), keys, "left_anti")
    value_cols = [c for c in new.columns if c not in keys and c not in order_cols]
    return first_rows(fresh, keys, order_cols, value_cols)


def bucket_of(batch_col: str, line_col: str) -> list:
    """Order-preserving numbering bucket: the batch and the block of its line."""
    return [F.col(batch_col).alias("_b0"), F.floor(F.col(line_col) / F.lit(BUCKET_LINES)).alias("_blk")]


def offsets_from_counts(spark, counts: dict[tuple, int], start: int) -> DataFrame:
    """Small table of bucket -> first id, from per-bucket row counts.

    ``counts`` maps (batch, block) to the number of rows to number there; it
    has one entry per bucket, so it is collected and summed on the driver.
    """
    rows, running = [], start
    for key in sorted(counts):
        rows.append((int(key[0]), int(key[1]), running))
        running += counts[key]
    return spark.createDataFrame(rows, "_b0 int, _blk long, _offset long")


def number_rows(df: DataFrame, offsets: DataFrame, batch_col: str, line_col: str,
                order_cols: list[str], id_col: str) -> DataFrame:
    """Add ``id_col`` from bucket offsets and the rank inside the bucket."""
    batch, block = bucket_of(batch_col, line_col)
    ranked = df.withColumn("_rank", F.row_number().over(Window.partitionBy(batch, block).orderBy(*order_cols)))
    # Offsets come last, so that the rows don't carry them while they are dealt out.
    return ranked.select("*", batch, block).join(F.broadcast(offsets), ["_b0", "_blk"]).withColumn(
        id_col, (F.col("_offset") + F.col("_rank") - 1).cast("long")).drop("_b0", "_blk", "_offset", "_rank")
