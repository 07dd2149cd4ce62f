"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``: bigint).

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its smaller ones, to the
    smallest node it knows.  The number of rounds grows with the logarithm of the longest path, and a node with very
    many links is only ever met in joins and minima.
    """

    def point(edges: DataFrame, larger: bool) -> DataFrame:
        """Each node ``u`` links its neighbours on one side to the smallest node in reach."""
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
        if larger:
            both = both.unionAll(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        out = both.join(least, "u")
        out = out.filter("v > u").select("v", "m") if larger else out.select("v", "m").unionAll(least.select("u", "m"))
        return out.filter("v <> m").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()

    def print_of(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    now, before = print_of(edges), None
    while now != before:
        before = now
        edges = stored(point(point(edges, True), False), "links")
        now = print_of(edges)
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionAll(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
