"""Deletes with referential actions: cascade, set NULL and restrict.

Parquet files are immutable and a plan must not overwrite the folder it reads,
so deletes return new DataFrames; the jobs write them as new increments of a
new store and keep unaffected tables by reference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Operational references that cascade: child table, its column, parent table, parent key.
CASCADES = [
    ("user_profiles", "user_id", "users", "user_id"),
    ("orders", "user_id", "users", "user_id"),
    ("order_details", "order_id", "orders", "order_id"),
    ("order_details", "product_id", "products", "product_id"),
    ("product_suppliers", "product_id", "products", "product_id"),
    ("product_suppliers", "supplier_id", "suppliers", "supplier_id"),
    ("reviews", "product_id", "products", "product_id"),
    ("reviews", "user_id", "users", "user_id"),
    ("wishlists", "user_id", "users", "user_id"),
    ("wishlist_items", "wishlist_id", "wishlists", "wishlist_id"),
    ("wishlist_items", "product_id", "products", "product_id"),
    ("product_views", "user_id", "users", "user_id"),
    ("product_views", "product_id", "products", "product_id"),
    ("user_roles", "user_id", "users", "user_id"),
    ("user_roles", "role_id", "roles", "role_id"),
]

# References that clear the column instead: products keep their rows.
SET_NULLS = [
    ("products", "category_id", "categories", "category_id"),
    ("products", "origin_id", "origins", "origin_id"),
    ("products", "flavor_id", "flavor_profiles", "flavor_id"),
]


def delete_cascade(tables: dict[str, DataFrame], table: str, doomed: DataFrame, key: str,
                   order: list[str]) -> dict[str, DataFrame]:
    """Doomed rows per table: ``doomed`` keys of ``table`` and, transitively, their children.

    ``order`` lists tables parents first.  Each step is a semi join of a child
    on its parent's doomed keys.
    """
    gone = {table: tables[table].join(doomed.select(key).distinct(), key, "left_semi")}
    for t in order:
        if t == table:
            continue
        parts = [tables[t].join(gone[p].select(F.col(pk).alias(c)).distinct(), c, "left_semi")
                 for child, c, p, pk in CASCADES if child == t and p in gone]
        if parts:
            hit = parts[0]
            for extra in parts[1:]:
                hit = hit.union(extra)
            gone[t] = hit.distinct() if len(parts) > 1 else hit
    return gone


def keep_rest(df: DataFrame, gone: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key is not doomed."""
    return df.join(gone.select(key), key, "left_anti")


def delete_set_null(child: DataFrame, col: str, doomed: DataFrame, parent_key: str) -> DataFrame:
    """Clear ``col`` where it points at a doomed parent; other columns stay."""
    hit = doomed.select(F.col(parent_key).alias("_gone_key"), F.lit(True).alias("_hit")).distinct()
    out = child.join(hit, F.col(col) == F.col("_gone_key"), "left")
    return out.withColumn(col, F.when(F.col("_hit"), F.lit(None).cast(child.schema[col].dataType))
                          .otherwise(F.col(col))).drop("_gone_key", "_hit")


def delete_restrict(children: list[tuple[str, DataFrame, str]], doomed: DataFrame, key: str) -> DataFrame:
    """Rows blocking the delete: (table_name, key, blocking_rows) per referring table."""
    parts = []
    for name, child, col in children:
        parts.append(child.join(doomed.select(F.col(key).alias(col)).distinct(), col, "left_semi")
                     .groupBy(F.col(col).alias(key)).agg(F.count(F.lit(1)).alias("blocking_rows"))
                     .select(F.lit(name).alias("table_name"), key, "blocking_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out
