"""First-batch admission: the weekly guard of the feed loads.

A feed load skips rows whose key was stored by an *earlier* batch, while all
rows of the batch that first stores a key load together.  Run one batch at a
time this is an anti join per batch; here all pending batches are decided at
once, which gives the same result with one shuffle instead of one per batch:

* ``key_batch`` = the earliest batch holding a valid row for the key (keys
  already stored by a previous run never get one);
* a row with ``load_batch == key_batch`` and no broken rule is stored;
* a row with a broken rule is rejected unless its key was stored by an
  earlier batch (then it is silently skipped, like any later row).

The earliest batch is a running minimum over the rows of a key, valid ones
first.  The rows stream by, so a hot key needs no memory, and the lookups that
made the candidates run once; an aggregate joined back would repeat them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewlake.functions import all_present

STORED, REJECTED, SKIPPED = "stored", "rejected", "skipped"


def admit_first_batch(
    cands: DataFrame,
    keys: list[str],
    existing_keys: DataFrame | None = None,
    rule_col: str = "_rule",
    together: list[str] | None = None,
) -> DataFrame:
    """Tag candidate rows with ``_fate`` (stored, rejected or skipped).

    ``cands`` holds ``load_batch``, the key columns and ``rule_col`` (NULL when
    the row breaks no rule).  ``existing_keys`` are keys stored by earlier
    runs; rows with such keys are dropped as skipped.  ``together`` names columns
    that the keys determine: rows that a join has dealt out by them stay where
    they are.
    """
    if existing_keys is not None:
        cands = cands.join(existing_keys.select(*keys).distinct(), keys, "left_anti")
    b, broken = F.col("load_batch"), F.col(rule_col).isNotNull()
    so_far = Window.partitionBy(*(together or []), *keys).orderBy(broken, "load_batch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tagged = cands.withColumn("_key_batch", F.min(F.when(~broken & all_present(*keys), b)).over(so_far))
    kb = F.col("_key_batch")
    fate = (F.when(~broken & (b == kb), F.lit(STORED))
            .when(broken & (kb.isNull() | (b <= kb)), F.lit(REJECTED))
            .otherwise(F.lit(SKIPPED)))
    return tagged.withColumn("_fate", fate).filter(F.col("_fate") != SKIPPED).drop("_key_batch")
