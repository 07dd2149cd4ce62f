"""Intermediate tables on the storage that all executors share, so that later steps never repeat earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame

from brewlake.session import new_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint folder and read it back."""
    path = new_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
