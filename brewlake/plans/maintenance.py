"""Deletes and integrity audits over the stored tables.

Deletes never touch the folders they read: they write the changed tables as
new increments of a new store and keep unchanged tables by reference, then
return what they did.  Audits count key and reference violations in one job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.operators.deletes import delete_cascade, delete_restrict, delete_set_null, keep_rest
from brewlake.operators.integrity import check_foreign_key, check_unique
from brewlake.plans.operational import TABLE_ORDER, operational_store
from brewlake.plans.warehouse import REFERENCES, warehouse_store
from brewlake.schemas import OPERATIONAL_ID, WAREHOUSE_ID
from brewlake.sources.store import TableStore

TEST_INBOX_SUFFIX = "@inbox.test"


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, parts)


def _count(df: DataFrame, label: str, name: str) -> DataFrame:
    return df.groupBy().count().select(F.lit(label).alias("table_name"), F.col("count").alias(name))


def _copy_store(src: TableStore, dst: TableStore, replaced: dict[str, DataFrame]) -> None:
    """Write ``replaced`` tables into ``dst`` and keep the others by reference, so ``src`` must stay.

    The loaded batches and their counts are carried over: later loads go on from there and never give an id twice.
    """
    commits = []
    for t in src.schemas:
        loaded: dict[tuple, dict] = {}
        new_path = dst.write(t, replaced[t]) if t in replaced else None
        for c in src.ledger():
            if c.table_name == t:
                inserted, rejected = loaded.setdefault((t, new_path or c.path), {}).get(c.load_batch, (0, 0))
                loaded[t, new_path or c.path][c.load_batch] = (inserted + c.inserted_rows, rejected + c.rejected_rows)
        if new_path and not loaded:
            loaded[t, new_path] = {1: (0, 0)}
        commits += [(*key, marks) for key, marks in loaded.items()]
    dst.commit_many(commits)


def delete_users_cascade(op: TableStore, out_root: str, emails: list[str] | None = None) -> DataFrame:
    """Delete users (default: e-mails ending in the test inbox domain) and all they own.

    Writes the sixteen operational tables without the deleted rows to
    ``out_root`` and returns (table_name, rows_before, rows_deleted).
    """
    tables = {t: op.read(t) for t in TABLE_ORDER}
    users = tables["users"]
    doomed = (users.filter(F.col("email").endswith(TEST_INBOX_SUFFIX)) if emails is None
              else users.filter(F.col("email").isin(emails)))
    gone = delete_cascade(tables, "users", doomed, "user_id", TABLE_ORDER)
    report = _union([
        _count(tables[t], t, "rows_before").join(
            _count(gone[t], t, "rows_deleted") if t in gone
            else _count(tables[t].limit(0), t, "rows_deleted"), "table_name")
        for t in TABLE_ORDER])
    rows = {r.table_name: (r.rows_before, r.rows_deleted) for r in report.collect()}
    kept = {t: keep_rest(tables[t], gone[t], OPERATIONAL_ID[t]) for t in gone}
    dst = operational_store(op.spark, out_root)
    _copy_store(op, dst, kept)
    return op.spark.createDataFrame([(t, int(b), int(d)) for t, (b, d) in rows.items()],
                                    "table_name string, rows_before bigint, rows_deleted bigint")


def delete_categories_set_null(op: TableStore, out_root: str, names: list[str] | None = None) -> DataFrame:
    """Delete categories by exact name; their products stay with a NULL category.

    Writes categories and products to ``out_root`` and returns the affected
    products (product_line, name, former_category).
    """
    names = ["Gift Sets"] if names is None else names
    cats, products = op.read("categories"), op.read("products")
    doomed = cats.filter(F.col("name").isin(names))
    affected = products.join(doomed.select("category_id", F.col("name").alias("former_category")), "category_id")
    out = affected.select("product_line", "name", "former_category")
    new_cats = keep_rest(cats, doomed, "category_id")
    new_products = delete_set_null(products, "category_id", doomed, "category_id")
    dst = operational_store(op.spark, out_root)
    _copy_store(op, dst, {"categories": new_cats, "products": new_products})
    return out


BLOCKING = [("fact_orders", "user_id"), ("fact_reviews", "user_id"), ("fact_product_views", "user_id"),
            ("dim_wishlists", "user_id")]


def delete_users_restricted(wh: TableStore, out_root: str, emails: list[str] | None = None) -> DataFrame:
    """Delete warehouse users only if no fact refers to them.

    Returns (table_name, email, blocking_rows); when it is empty the users
    and their profiles are deleted into ``out_root``, otherwise nothing is
    written.
    """
    users = wh.read("dim_users")
    doomed = (users.filter(F.col("email").endswith(TEST_INBOX_SUFFIX)) if emails is None
              else users.filter(F.col("email").isin(emails)))
    ids = doomed.select("user_id", "email").distinct()
    blocks = delete_restrict([(t, wh.read(t), c) for t, c in BLOCKING], ids, "user_id")
    out = blocks.join(ids, "user_id").select("table_name", "email", "blocking_rows")
    if out.limit(1).count() == 0:
        kept_users = keep_rest(users, ids, "user_id")
        kept_profiles = keep_rest(wh.read("dim_user_profiles"), ids, "user_id")
        dst = warehouse_store(wh.spark, out_root)
        _copy_store(wh, dst, {"dim_users": kept_users, "dim_user_profiles": kept_profiles})
    return out


def erase_users(wh: TableStore, out_root: str, emails: list[str] | None = None) -> DataFrame:
    """Erase users (default: e-mails ending in the test inbox domain) and their activity from the warehouse.

    Their profiles, orders, order lines, reviews, views and wishlists go with them; products, suppliers and the calendar
    stay, and so do the ids of all other rows.  Writes the changed tables to ``out_root`` with a list of the erased ids,
    whom later loads leave out even if the operational tables still have them.  Returns (table_name, rows_before,
    rows_deleted) for every warehouse table.
    """
    users = wh.read("dim_users")
    chosen = F.col("email").endswith(TEST_INBOX_SUFFIX) if emails is None else F.col("email").isin(emails)
    out = warehouse_store(wh.spark, out_root)
    with out.scratch("doomed") as scratch:
        # From a file of their own, Spark knows that the ids are few, and leaves the rows of the facts where they are.
        users.filter(chosen).select("user_id").distinct().write.parquet(f"{scratch}/users")
        doomed = wh.spark.read.parquet(f"{scratch}/users")
        wh.read("dim_wishlists").join(doomed, "user_id", "left_semi").select("wishlist_id").write.parquet(f"{scratch}/lists")
        ids = {t: doomed for t in WAREHOUSE_ID if "user_id" in wh.schemas[t].names}
        ids["fact_wishlist_items"] = wh.spark.read.parquet(f"{scratch}/lists")
        gone = {t: wh.read(t).join(of, of.columns[0], "left_semi") for t, of in ids.items()}
        counts = _union([_count(wh.read(t), t, "n").withColumn("gone", F.lit(False)) for t in WAREHOUSE_ID]
                        + [_count(rows, t, "n").withColumn("gone", F.lit(True)) for t, rows in gone.items()]).collect()
        n = {(r.table_name, r.gone): int(r.n) for r in counts}
        kept = {t: keep_rest(wh.read(t), of, of.columns[0]) for t, of in ids.items() if n[t, True]}
        if n["fact_orders", True]:
            kept["fact_order_lines"] = keep_rest(wh.read("fact_order_lines"), gone["fact_orders"], "order_id")
        kept["erased_users"] = wh.read("erased_users").union(doomed).distinct()
        _copy_store(wh, out, kept)
    return wh.spark.createDataFrame([(t, n[t, False], n.get((t, True), 0)) for t in WAREHOUSE_ID],
                                    "table_name string, rows_before bigint, rows_deleted bigint")


# ------------------------------------------------------------------ audits
UNIQUE_KEYS = [
    ("users", ["email"]), ("flavor_profiles", ["name"]), ("origins", ["country_name"]), ("roles", ["role_name"]),
    ("orders", ["user_id", "order_date"]), ("order_details", ["order_id", "product_id"]),
    ("wishlists", ["user_id"]), ("wishlist_items", ["wishlist_id", "product_id"]),
]


def audit_unique_keys(op: TableStore) -> DataFrame:
    """Key values held by more than one row, per checked operational key."""
    checks = UNIQUE_KEYS + [(t, [OPERATIONAL_ID[t]]) for t in TABLE_ORDER]
    return _union([
        check_unique(op.read(t), keys).groupBy().count().select(
            F.lit(t).alias("table_name"), F.lit(",".join(keys)).alias("key_name"), F.col("count").alias("violations"))
        for t, keys in checks])


def audit_foreign_keys(wh: TableStore) -> DataFrame:
    """Child rows whose non-NULL reference has no parent, per warehouse reference."""
    return _union([
        check_foreign_key(wh.read(child), col, wh.read(parent), pcol).groupBy().count().select(
            F.lit(child).alias("child_table"), F.lit(parent).alias("parent_table"), F.col("count").alias("orphans"))
        for child, col, parent, pcol in REFERENCES])


def audit_warehouse_keys(wh: TableStore) -> DataFrame:
    """Repeated ids per warehouse table (the calendar by its date)."""
    return _union([
        check_unique(wh.read(t), ["date" if t == "dim_dates" else WAREHOUSE_ID[t]]).groupBy().count().select(
            F.lit(t).alias("table_name"), F.col("count").alias("violations"))
        for t in WAREHOUSE_ID])
