"""Readers for the weekly shop feeds.

Feeds are delivered either as Parquet tables (one per feed, all text columns
plus ``line_no`` and ``load_batch``) or as CSV files.  Both end up as the same
all-text DataFrame, bound by position to the declared columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from brewlake.schemas import FEED_COLUMNS, FEEDS, feed_schema

#: The three name lists that make up the ``reference_names`` feed are delivered as files of their own.
NAME_LISTS = ["flavor_profiles", "origins", "roles"]
CSV_FEEDS = [f for f in FEEDS if f != "reference_names"] + NAME_LISTS


def read_feed(spark: SparkSession, feed_dir: str, feed: str) -> DataFrame:
    """Read one feed table with its declared schema; a missing feed is an error."""
    return spark.read.schema(feed_schema(feed)).parquet(f"{feed_dir.rstrip('/')}/{feed}.parquet")


def read_feeds(spark: SparkSession, feed_dir: str, feeds=None) -> dict[str, DataFrame]:
    return {f: read_feed(spark, feed_dir, f) for f in (feeds or FEEDS)}


def feed_batches(feeds: dict[str, DataFrame]) -> list[int]:
    """Every load_batch present in any feed, ascending (a small collect)."""
    parts = [df.select("load_batch").distinct() for df in feeds.values()]
    batches = reduce(DataFrame.union, parts).distinct().collect()
    return sorted(r.load_batch for r in batches)


def _csv_rows(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The rows of delivered CSV files as text, bound by position; a row with more or fewer fields stops the job.

    Unquoted empty fields are read as the null value, so that must be no text that a field can hold; quoted ones stay "".
    """
    text = StructType([StructField(c, StringType(), True) for c in columns])
    return (spark.read.schema(text)
            .option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .option("nullValue", "\u0001no value\u0001")
            .option("emptyValue", "")
            .option("columnPruning", False)  # pruned rows are not checked for their number of fields
            .option("mode", "FAILFAST")
            .csv(path))


def read_csv_deliveries(spark: SparkSession, folder: str, feed: str, scratch: str) -> DataFrame:
    """All weekly CSV deliveries of one feed below ``folder``, as its feed table.

    Files lie in ``<feed>/load_batch=<week>/``.  They are parsed once, into the folder ``scratch``.  A row's ``line_no``
    holds its week and its place in that week's files by name, so it stays the same when later weeks arrive.
    """
    path = f"{folder.rstrip('/')}/{feed}"
    columns = ["name"] if feed in NAME_LISTS else FEED_COLUMNS[feed]
    (_csv_rows(spark, path, columns)
     .select(*columns, "load_batch", F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_id"))
     .write.parquet(scratch))
    rows = spark.read.parquet(scratch)
    # A file is read by one task, so its ids have no gaps.
    files = rows.groupBy("load_batch", "_file").agg(F.min("_id").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy("load_batch").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("_file", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    week = F.col("load_batch").cast("int")
    line = F.shiftleft(week.cast("long"), 40) + F.col("_before") + F.col("_id") - F.col("_first")
    return rows.join(F.broadcast(starts), "_file").select(line.alias("line_no"), week.alias("load_batch"), *columns)


def stage_csv(spark: SparkSession, path: str, feed: str, load_batch: int, first_line: int = 1) -> DataFrame:
    """Read a delivered CSV file or folder of one feed as all-text rows.

    The header is skipped and columns are bound by position.  Quoted fields
    may hold commas and line breaks.  An unquoted empty field is NULL while a
    quoted empty string stays an empty string.  Rows are numbered without gaps
    from ``first_line`` by file path, then position; multi-line CSV is not
    splittable, so each file is read by one task and keeps its order.
    """
    raw = _csv_rows(spark, path, FEED_COLUMNS[feed])
    placed = raw.select("*", F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_id"))
    numbered = placed.withColumn("_pos", F.row_number().over(Window.partitionBy("_file").orderBy("_id")))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    starts = placed.groupBy("_file").count().select(
        "_file", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    return numbered.join(starts, "_file").select(
        (F.lit(first_line - 1) + F.col("_before") + F.col("_pos")).cast("long").alias("line_no"),
        F.lit(load_batch).cast("int").alias("load_batch"),
        *FEED_COLUMNS[feed],
    )
