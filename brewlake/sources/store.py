"""A folder of Parquet tables that grow by committed increments.

Each load writes its new rows to a fresh folder under the table and then
appends a commit record to the ledger ``_commits``.  Readers only see folders
named by a commit, so a load that stops half way leaves nothing visible and a
rerun simply writes a new increment.  Commit records also carry per-batch
counts of inserted and rejected rows, which the jobs report.

The store assumes a single writer per root, like any batch warehouse job.
"""

from __future__ import annotations

import threading
import uuid
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

COMMIT_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("path", StringType()),
    StructField("load_batch", IntegerType()),
    StructField("inserted_rows", LongType()),
    StructField("rejected_rows", LongType()),
    StructField("run_id", StringType()),
])

#: Of all Parquet files: about a third smaller than Spark's usual ones.
COMPRESSION = "zstd"


@dataclass
class Commit:
    table_name: str
    path: str | None
    load_batch: int
    inserted_rows: int
    rejected_rows: int
    run_id: str


class TableStore:
    """Tables under ``root``, each the union of its committed increments."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas
        self.run_id = uuid.uuid4().hex[:12]
        self._ledger: list[Commit] | None = None
        self._lock = threading.RLock()
        self._held: list[tuple] | None = None

    # -- ledger -------------------------------------------------------------
    def ledger(self) -> list[Commit]:
        with self._lock:
            if self._ledger is None:
                try:
                    rows = self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/_commits").collect()
                except AnalysisException:
                    rows = []
                self._ledger = [Commit(**r.asDict()) for r in rows]
            return list(self._ledger)

    def ledger_frame(self) -> DataFrame:
        rows = [(c.table_name, c.path, c.load_batch, c.inserted_rows, c.rejected_rows, c.run_id)
                for c in self.ledger()]
        return self.spark.createDataFrame(rows, COMMIT_SCHEMA)

    def committed_batches(self, table: str) -> set[int]:
        return {c.load_batch for c in self.ledger() if c.table_name == table}

    def last_id(self, table: str) -> int:
        """Highest id ever given in ``table``: ids run from 1, and commits keep the count of rows deleted since."""
        return sum(c.inserted_rows for c in self.ledger() if c.table_name == table)

    def paths(self, table: str) -> list[str]:
        return sorted({c.path for c in self.ledger() if c.table_name == table and c.path})

    # -- data ---------------------------------------------------------------
    def read(self, table: str) -> DataFrame:
        schema = self.schemas[table]
        paths = self.paths(table)
        if not paths:
            return self._no_rows(table)
        return self.spark.read.schema(schema).parquet(*paths)

    def _no_rows(self, table: str) -> DataFrame:
        """An empty table that Spark knows to be empty, so that joins with it move no rows."""
        return self.spark.createDataFrame([], self.schemas[table]).filter(F.lit(False))

    def read_latest(self, table: str) -> DataFrame:
        """The last increment only, for a table whose every commit holds all its rows; commits are numbered by batch."""
        last = max((c for c in self.ledger() if c.table_name == table), key=lambda c: c.load_batch, default=None)
        if last is None:
            return self._no_rows(table)
        return self.spark.read.schema(self.schemas[table]).parquet(last.path)

    def write(self, table: str, df: DataFrame) -> str:
        """Write an uncommitted increment and return its folder."""
        path = f"{self.root}/{table}/part-{self.run_id}-{uuid.uuid4().hex[:8]}"
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schemas[table].fields]
        df.select(*cols).write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        return path

    def commit(self, table: str, path: str | None, counts: dict[int, tuple[int, int]]) -> None:
        """Make an increment visible, recording (inserted, rejected) per batch.

        ``counts`` must name every batch the load covered, even empty ones, so
        that a rerun knows the batch is done.
        """
        self.commit_many([(table, path, counts)])

    def commit_many(self, commits: list[tuple[str, str | None, dict[int, tuple[int, int]]]]) -> None:
        """Commit several increments in one ledger file, so they appear together."""
        rows = [(table, path, int(b), int(i), int(r), self.run_id)
                for table, path, counts in commits for b, (i, r) in sorted(counts.items())]
        if not rows:
            return
        with self._lock:
            self.ledger()
            if self._held is not None:
                self._held.extend(rows)
                self._ledger.extend(Commit(*r) for r in rows)
                return
            (self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1)
             .write.mode("append").json(f"{self.root}/_commits"))
            self._ledger.extend(Commit(*r) for r in rows)

    @contextmanager
    def together(self):
        """Make all commits inside the block one: this object sees each at once, others see all or none."""
        before, self._held = self.ledger(), []
        try:
            yield
        except BaseException:
            self._held, self._ledger = None, before
            raise
        held, self._held, self._ledger = self._held, None, before
        by_increment: dict[tuple, dict] = {}
        for table, path, batch, inserted, rejected, _ in held:
            by_increment.setdefault((table, path), {})[batch] = (inserted, rejected)
        self.commit_many([(*key, counts) for key, counts in by_increment.items()])

    @contextmanager
    def increment(self, table: str, df: DataFrame):
        """Write an increment, whose folder the block commits; removed again if the block fails."""
        path = self.write(table, df)
        try:
            yield path
        except BaseException:
            self._remove(path)
            raise

    @contextmanager
    def scratch(self, name: str):
        """A fresh folder for intermediate results, removed again after the block."""
        path = f"{self.root}/_scratch/{name}-{self.run_id}-{uuid.uuid4().hex[:8]}"
        try:
            yield path
        finally:
            self._remove(path)

    def _remove(self, path: str) -> None:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
