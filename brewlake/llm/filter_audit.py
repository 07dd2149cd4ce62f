"""What each of several document filters removes, for every order in which they could run.

Five filters fail a document: A, under 50 words; B, few different words; C, many
capitals; D, markup or currency signs; E, the text of an earlier document.  All
that an order does to a document follows from the set of filters that it fails,
so documents are first counted by source and failed set.  Each count is then
folded over all orders.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
ORDERS = ["".join(p) for p in permutations(FILTERS)]
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def _bit(name: str) -> int:
    return 1 << FILTERS.index(name)


def text_failures(text: Column) -> Column:
    """The filters A to D that a text fails, one bit each."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    fails = {"A": F.size(words) < 50, "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
             "C": 100 * capitals > 5 * F.length(text), "D": text.rlike("[#$%&*|]")}
    return sum((F.when(failed, _bit(name)).otherwise(0) for name, failed in fails.items()), F.lit(0))


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by source (``part``) and failed filters (``failed``): how many, how many good and how many toxic.

    Copies are found by the md5 of their text.  They are counted by text, source and label before equal texts meet, so
    a text with very many copies is a few rows by then.
    """
    marked = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    text = F.coalesce("text", F.lit(""))
    rows = (documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text_failures(text).alias("failed"),
                             F.unhex(F.md5(text)).alias("same"))
            .join(marked, "doc_id", "left").fillna(False, ["good", "toxic"]))
    kind = ["same", "part", "failed", "good", "toxic"]
    same_text = (rows.groupBy("doc_id", *kind).agg(F.count("*").alias("n")).groupBy(*kind)
                 .agg(F.sum("n").alias("n"), F.min("doc_id").alias("low"), F.min_by("n", "doc_id").alias("n_low"),
                      F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("n_unnamed")))
    first = F.col("low") == F.min("low").over(Window.partitionBy("same"))
    counted = same_text.withColumn("firsts", F.col("n_unnamed") + F.when(first, F.col("n_low")).otherwise(0))
    split = F.explode(F.array(F.struct("failed", F.col("firsts").alias("n")),
                              F.struct(F.col("failed").bitwiseOR(_bit("E")).alias("failed"), (F.col("n") - F.col("firsts")).alias("n"))))
    weight = lambda label: F.sum(F.when(F.col(label), F.col("cell.n")).otherwise(0)).alias(label)
    return (counted.select("part", "good", "toxic", split.alias("cell")).filter("cell.n > 0")
            .groupBy("part", "cell.failed").agg(F.sum("cell.n").alias("n"), weight("good"), weight("toxic")))


def _steps(order: Column) -> Column:
    """Fold the documents of one count over an order: one struct of counts for each step."""

    def step(state: Column, bit: Column) -> Column:
        fails = F.col("failed").bitwiseAND(bit) != 0
        before = F.col("failed").bitwiseAND(state["done"]) != 0
        n = lambda condition, count="n": F.when(condition, F.col(count)).otherwise(F.lit(0).cast("bigint"))
        counts = F.struct(n(~fails & ~before).alias("kept"), n(fails & ~before).alias("removed"),
                          n(fails & before).alias("redundant"), n(F.col("failed") == bit).alias("unique_fails"),
                          n(fails & ~before, "good").alias("good_lost"), n(fails & ~before, "toxic").alias("toxic_lost"))
        return F.struct(state["done"].bitwiseOR(bit).alias("done"), F.concat(state["steps"], F.array(counts)).alias("steps"))

    kind = f"array<struct<{','.join(f'{c}:bigint' for c in COUNTS)}>>"
    start = F.struct(F.lit(0).alias("done"), F.array().cast(kind).alias("steps"))
    return F.aggregate(order, start, step, lambda state: state["steps"])


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per source, filter order and step: what the step's filter removes and what it would have removed elsewhere.

    Returns part (the source; null and empty sources are one), filter_order (each of the 120), step (1 to 5) and the
    numbers of documents kept after the step, removed by it, redundant (failing the filter but removed before),
    unique_fails (failing this filter only), good_lost and toxic_lost (removed here with such a label), and shapley (what
    the filter removes, summed over all orders).  A null text is empty.  Repeated rows count as often as they occur;
    those with one ``doc_id`` are not copies of one another.  Rows without ``doc_id`` are not copies of any text.  A
    document is good or toxic if any of its labels says so.  An empty table gives no rows.
    """
    spark = documents.sparkSession
    orders = spark.createDataFrame([([[_bit(f) for f in order] for order in ORDERS],)], "orders array<array<int>>")
    folded = (failure_counts(documents, labels).crossJoin(F.broadcast(orders))  # one row with all orders
              .select("part", F.flatten(F.transform("orders", _steps)).alias("steps")))
    total = F.aggregate(F.collect_list("steps"), F.array_repeat(F.struct(*[F.lit(0).cast("bigint").alias(c) for c in COUNTS]), 600),
                        lambda a, b: F.zip_with(a, b, lambda x, y: F.struct(*[(x[c] + y[c]).alias(c) for c in COUNTS])))
    names = F.array(*map(F.lit, ORDERS))
    at = F.col("at")
    return (folded.groupBy("part").agg(total.alias("total"))  # at most 32 arrays a source
            .select("part", F.posexplode("total").alias("at", "counts"))
            .select("part", F.element_at(names, (F.floor(at / 5) + 1).cast("int")).alias("filter_order"),
                    (at % 5 + 1).cast("int").alias("step"), "counts.*")
            .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", F.expr("substr(filter_order, step, 1)")))))
