"""Session helpers: the shared work folder and per-session loaded state.

Jobs write their tables under the folder the cluster names in
``spark.checkpoint.dir`` (shared storage on a cluster).  The library reads
that setting and never invents a machine-local folder.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Base folder for written tables: the session's checkpoint folder.

    On a cluster the setting must name shared storage and is required.  Only a
    ``local`` master without the setting gets a fresh folder of its own, since
    there every task runs on this machine.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not re.fullmatch(r"local(\[[^\[\]]*\])?", sc.master):
            raise RuntimeError("brewlake writes its tables under spark.checkpoint.dir; set it to a shared "
                               "folder on the session")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="brewlake-"))
        d = sc.getCheckpointDir()
    return d.rstrip("/")


def new_root(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for one store."""
    return f"{work_root(spark)}/brewlake/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it on shared storage, so that later steps never repeat it."""
    work_root(df.sparkSession)
    return df.checkpoint()


def builder(app: str = "brewlake", master: str | None = None, shuffle_partitions: int | None = None):
    """A session builder with the settings the jobs are tuned for.

    Adaptive execution re-plans joins from runtime sizes, coalesces small
    shuffle partitions and splits skewed ones (a hot product or user).
    """
    b = (SparkSession.builder.appName(app)
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.ui.enabled", "false"))
    if master:
        b = b.master(master)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b


_LOADED: dict[tuple, str] = {}


def memo_key(spark: SparkSession, *parts) -> tuple:
    return (spark.sparkContext.applicationId, work_root(spark)) + tuple(
        os.path.abspath(p) if isinstance(p, str) and os.sep in p else p for p in parts)


def folder_state(spark: SparkSession, folder: str) -> str:
    """Number of files and bytes below ``folder``; changes when deliveries arrive."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path)
    return f"{found.getFileCount()} files, {found.getLength()} bytes"


def remembered(key: tuple) -> str | None:
    """Root of a store already loaded in this session for ``key``."""
    return _LOADED.get(key)


def remember(key: tuple, root: str) -> None:
    _LOADED[key] = root
