"""The weekly refresh: load the week's feed batch, then refresh the warehouse.

Run every week, ``refresh`` loads the new batch into the operational store and
copies new rows into the warehouse; order facts keep the item count they had
when first loaded.  When several weeks are pending (a first run, or a
restart after missed weeks) they are caught up in one pass that gives the
same tables as running the weeks one by one: the operational load is
batch-exact by construction, facts waiting for a calendar day are retried on
every run, and an order's item count is taken over the lines of the first
week that stored any of its lines, which is when the weekly run first loaded
it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewlake.plans.operational import load_operational, operational_store
from brewlake.plans.warehouse import DEFAULT_AS_OF, load_warehouse, warehouse_store
from brewlake.sources.store import TableStore


def refresh(spark: SparkSession, feeds: dict[str, DataFrame] | str, op_root: str, wh_root: str,
            through_batch: int | None = None, as_of: str = DEFAULT_AS_OF) -> tuple[TableStore, TableStore]:
    """Load pending batches (up to ``through_batch``) and refresh the warehouse."""
    load_operational(spark, feeds, op_root, on_error="quarantine", through_batch=through_batch)
    op = operational_store(spark, op_root)
    load_warehouse(spark, op, wh_root, as_of=as_of, items="first_week")
    return op, warehouse_store(spark, wh_root)
