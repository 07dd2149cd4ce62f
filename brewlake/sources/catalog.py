"""Expose tables of another store under their names.

The warehouse load reads the operational layer either from its Parquet store
or from a relational database over JDBC.  Credentials are the caller's
business and never live in this repository.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewlake.sources.store import TableStore


def attach_store(store: TableStore, tables: list[str], prefix: str = "") -> dict[str, DataFrame]:
    """Register committed store tables as temporary views and return them."""
    out = {}
    for t in tables:
        df = store.read(t)
        df.createOrReplaceTempView(f"{prefix}{t}")
        out[t] = df
    return out


def attach_jdbc(
    spark: SparkSession,
    url: str,
    tables: list[str],
    properties: dict[str, str] | None = None,
    partitioning: dict[str, tuple[str, int, int, int]] | None = None,
    prefix: str = "",
) -> dict[str, DataFrame]:
    """Register database tables as temporary views.

    ``partitioning`` maps a table to (column, lower, upper, partitions) so a
    large table is read by several tasks in parallel ranges of its key.
    """
    out = {}
    for t in tables:
        reader = spark.read.format("jdbc").option("url", url).option("dbtable", t)
        for k, v in (properties or {}).items():
            reader = reader.option(k, v)
        if partitioning and t in partitioning:
            col, lo, hi, n = partitioning[t]
            reader = (reader.option("partitionColumn", col).option("lowerBound", lo)
                      .option("upperBound", hi).option("numPartitions", n))
        df = reader.load()
        df.createOrReplaceTempView(f"{prefix}{t}")
        out[t] = df
    return out
