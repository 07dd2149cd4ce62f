import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from brewlake.operators.keys import BUCKET_LINES, assign_keys, first_rows, number_rows, offsets_from_counts


def test_assign_keys_equals_a_global_row_number(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(1, 5), rnd.randint(0, 3 * BUCKET_LINES), rnd.randint(0, 3)) for _ in range(400)]
    rows = list({(b, l, k) for b, l, k in rows})
    df = spark.createDataFrame(rows, "load_batch int, line long, k int").repartition(7)
    got = assign_keys(df, "id", ["load_batch", "line", "k"], start=101)
    brute = df.withColumn("want", F.row_number().over(Window.orderBy("load_batch", "line", "k")) + 100)
    joined = got.join(brute, ["load_batch", "line", "k"])
    assert joined.filter(F.col("id") != F.col("want")).count() == 0
    assert got.count() == len(rows)


def test_number_rows_from_counts_matches_assign_keys(spark):
    rows = [(1, 5, 0), (1, 3, 0), (2, 1, 0), (2, BUCKET_LINES + 2, 0), (3, 9, 1), (3, 9, 0)]
    df = spark.createDataFrame(rows, "load_batch int, line long, k int")
    counts = {}
    for b, l, _ in rows:
        counts[(b, l // BUCKET_LINES)] = counts.get((b, l // BUCKET_LINES), 0) + 1
    got = number_rows(df, offsets_from_counts(spark, counts, 1), "load_batch", "line", ["load_batch", "line", "k"], "id")
    order = sorted(rows)
    assert sorted((r.load_batch, r.line, r.k, r.id) for r in got.collect()) == [
        (b, l, k, i + 1) for i, (b, l, k) in enumerate(order)]


def test_first_rows_keeps_the_first_row_values(spark):
    df = spark.createDataFrame([("a", 2, 1, "late"), ("a", 1, 9, "first"), ("a", 1, 10, "second"), ("b", 3, 1, "x")],
                               "key string, load_batch int, line_no int, v string")
    got = {r.key: r.v for r in first_rows(df, ["key"], ["load_batch", "line_no"], ["v"]).collect()}
    assert got == {"a": "first", "b": "x"}
