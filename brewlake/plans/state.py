"""Loaded state shared by the reports of one session.

Reports read the operational tables or the warehouse produced from a feed
folder.  The first report in a session runs the load jobs into a fresh
folder under the work root; later reports of the same session reuse it.
Reruns are cheap anyway because the jobs skip committed batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from brewlake.plans.operational import TABLE_ORDER, load_operational, operational_store
from brewlake.plans.warehouse import DEFAULT_AS_OF, WAREHOUSE_ORDER, load_warehouse, source_tables, warehouse_store, with_parents
from brewlake.session import folder_state, memo_key, new_root, remember, remembered
from brewlake.sources.store import TableStore


def operational(spark: SparkSession, feed_dir: str, tables: list[str] = TABLE_ORDER) -> TableStore:
    """Operational store holding every batch of the feeds in ``feed_dir``, at least for these tables."""
    key = memo_key(spark, "operational", feed_dir, folder_state(spark, feed_dir))
    root = remembered(key)
    if root is None:
        root = new_root(spark, "operational")
        remember(key, root)
    store = operational_store(spark, root)
    if all(store.committed_batches(t) for t in tables):
        return store
    load_operational(spark, feed_dir, root, on_error="quarantine", tables=tables)
    return operational_store(spark, root)


class TablesOnRead:
    """The tables that ``load`` makes of a feed folder, each loaded with the tables it refers to when it is first read."""

    def __init__(self, load: Callable[..., TableStore], order: list[str], spark: SparkSession, feed_dir: str):
        self.load, self.order, self.spark, self.feed_dir = load, order, spark, feed_dir

    def read(self, table: str) -> DataFrame:
        needed = [table] if table in self.order else self.order  # any table can have refused rows
        if table == "orders":  # most reports on orders read their lines too, which come from the same rows
            needed = ["orders", "order_details"]
        return self.load(self.spark, self.feed_dir, tables=needed).read(table)


def operational_on_read(spark: SparkSession, feed_dir: str) -> TablesOnRead:
    return TablesOnRead(operational, TABLE_ORDER, spark, feed_dir)


def warehouse_on_read(spark: SparkSession, feed_dir: str) -> TablesOnRead:
    return TablesOnRead(warehouse, WAREHOUSE_ORDER, spark, feed_dir)


def warehouse(spark: SparkSession, feed_dir: str, as_of: str = DEFAULT_AS_OF,
              calendar: str = "orders", tables: list[str] = WAREHOUSE_ORDER) -> TableStore:
    """Warehouse loaded once from the operational state of ``feed_dir``, at least these tables of it."""
    key = memo_key(spark, "warehouse", feed_dir, folder_state(spark, feed_dir), as_of, calendar)
    root = remembered(key)
    if root is None:
        root = new_root(spark, "warehouse")
        remember(key, root)
    store = warehouse_store(spark, root)
    missing = [t for t in with_parents(tables) if not store.committed_batches(t)]
    if not missing:
        return store
    source = operational(spark, feed_dir, source_tables(missing, calendar))
    load_warehouse(spark, source, root, as_of=as_of, calendar=calendar, tables=missing)
    return warehouse_store(spark, root)


def _derived(spark: SparkSession, name: str, feed_dir: str, build) -> str:
    key = memo_key(spark, name, feed_dir, folder_state(spark, feed_dir))
    root = remembered(key)
    if root is None:
        root = new_root(spark, name)
        build(root)
        remember(key, root)
    return root


def history(spark: SparkSession, feed_dir: str):
    """User history written once per session: (store, table name)."""
    from brewlake.plans.history import user_history
    from brewlake.schemas import USER_HISTORY
    from brewlake.sources.feeds import read_feed

    def build(root):
        store = TableStore(spark, root, {"user_history": USER_HISTORY})
        h = user_history(operational(spark, feed_dir, ["users"]), read_feed(spark, feed_dir, "shop_users"))
        store.commit("user_history", store.write("user_history", h), {1: (0, 0)})

    root = _derived(spark, "history", feed_dir, build)
    return TableStore(spark, root, {"user_history": USER_HISTORY}).read("user_history")


def applied_history(spark: SparkSession, feed_dir: str) -> TableStore:
    """The user history to which every batch of the feeds was applied."""
    from brewlake.plans.history import apply_user_changes
    from brewlake.schemas import USER_VERSIONS
    from brewlake.sources.feeds import read_feed

    root = _derived(spark, "user-versions", feed_dir, lambda root: apply_user_changes(
        operational(spark, feed_dir, ["users"]), read_feed(spark, feed_dir, "shop_users"), root))
    return TableStore(spark, root, USER_VERSIONS)


def weekly(spark: SparkSession, feed_dir: str) -> TableStore:
    """Warehouse of the weekly refresh run over every batch of the feeds."""
    from brewlake.plans.refresh import refresh

    def build(root):
        refresh(spark, feed_dir, f"{root}/operational", f"{root}/warehouse")

    root = _derived(spark, "weekly", feed_dir, build)
    return warehouse_store(spark, f"{root}/warehouse")


def stream(spark: SparkSession, feed_dir: str, kind: str) -> TableStore:
    """Store filled by the streaming ingestion of views or orders."""
    from brewlake.streaming.ingest import ingest_orders, ingest_product_views, stream_store

    op = operational(spark, feed_dir, ["users", "products"])
    run = ingest_product_views if kind == "views" else ingest_orders

    def build(root):
        run(spark, feed_dir, op, f"{root}/store", f"{root}/checkpoint")

    root = _derived(spark, f"stream-{kind}", feed_dir, build)
    return stream_store(spark, f"{root}/store")


def after_delete(spark: SparkSession, feed_dir: str, kind: str):
    """Run a delete job once per session; returns its report DataFrame, written to the store."""
    from brewlake.plans import maintenance

    key = memo_key(spark, f"delete-{kind}", feed_dir, folder_state(spark, feed_dir))
    if key not in _REPORTS:
        root = new_root(spark, f"delete-{kind}")
        if kind == "cascade":
            out = maintenance.delete_users_cascade(operational(spark, feed_dir), root)
        elif kind == "set_null":
            out = maintenance.delete_categories_set_null(operational(spark, feed_dir), root)
        elif kind == "erase":
            out = maintenance.erase_users(warehouse(spark, feed_dir), root)
        else:
            out = maintenance.delete_users_restricted(warehouse(spark, feed_dir), root)
        _REPORTS[key] = out
    return _REPORTS[key]


_REPORTS: dict = {}
