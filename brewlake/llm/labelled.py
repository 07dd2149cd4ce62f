"""Labelled documents for fitting small models, and the split that keeps some of them unseen."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(folds: int) -> Column:
    """Whether a document is kept from training: one in ``folds`` by the crc32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, folds: int, limit: int) -> pa.Table:
    """Text and label (0 or 1) of at most ``limit`` documents outside the held-out fold, picked by hash of the id."""
    picked = (labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(folds))
              .select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(limit))
    return (documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")  # at most ``limit`` rows
            .orderBy(F.xxhash64("doc_id", F.lit(1))).select("text", "label").toArrow())
