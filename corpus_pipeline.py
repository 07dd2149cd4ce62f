"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a training corpus.

Each stage takes (spark, docs, folder) and returns a table that is written before the next stage reads it.  All but the
last return documents with the columns that they were given; only ``doc_id`` and ``text`` are needed, and further columns
may have any names.  A null text counts as empty.  Empty tables give empty tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlake.llm import byte_bpe, decontamination, jaccard_join, quality_rules, repeats
from brewlake.llm.storage import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject; the rules are learned from the labelled ones.

    Each row is judged by its text alone, so repeated rows and rows without ``doc_id`` stay if their text is good.  Empty
    texts have too few words and go.
    """
    rules = quality_rules.learn_from_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    whole = F.struct(*[docs[c] for c in docs.columns]).alias("document")
    return quality_rules.judge(docs, rules, whole).filter("kept").select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents linked by a similarity of 0.8 or more, keep the one with the smallest id.

    Of rows with equal ``doc_id`` and text, one stays.  Rows without ``doc_id`` and texts without words are linked with
    nothing.
    """
    others = jaccard_join.near_duplicates(docs).filter("component_id <> doc_id").select("doc_id").distinct()
    same_row = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    whole = F.struct(*[docs[c] for c in docs.columns]).alias("document")
    return (docs.join(others, "doc_id", "left_anti").select("doc_id", "text", whole)
            .withColumn("copy", F.row_number().over(same_row)).filter("copy = 1").select("document.*"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 200 bytes or more that an earlier document has too; drop documents with nothing left.

    Where there is a column ``n_chars``, it gets the new length.  Rows with equal ``doc_id`` and text are one document.
    """
    changed = {"text": F.col("kept_text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
    return (repeats.cut_repeats(docs, length=200, keep_first=True).filter(F.col("kept_text").rlike(r"\S"))
            .select(*[changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns]))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item.

    Texts are searched by their hash and not by ``doc_id``, so rows that lack an id or share one are judged by their own text.
    """
    text_hash = F.xxhash64("text")
    found = decontamination.contaminated(docs.select(text_hash.alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct().withColumnRenamed("doc_id", "_found"), text_hash == F.col("_found"), "left_anti")


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with check sums of the ids and of the text decoded from them.

    Every row is encoded, also repeated ones and those without ``doc_id``; an empty text has no ids.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode_decode(docs, ranks, keep_ids=True).drop("decoded")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_passages),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
