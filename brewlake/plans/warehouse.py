"""Warehouse load: operational tables into a snowflake of dimensions and facts.

Every table is insert-only: a run copies the operational rows whose id is not
yet in the warehouse table (an anti join on the id), checks keys and
references of the new rows, and appends them.  Dimensions and the calendar
load before the facts that point at them.  Rows already in the warehouse are
never changed, so later operational changes do not reach copied rows.

The calendar holds the days of stored orders by default (``calendar='orders'``):
reviews, supplies, views and wishlists dated on other days wait, unloaded,
until an order falls on their day, and are retried by every run.  With
``calendar='all'`` the calendar covers every day with any stored activity.

Orders without lines are refused by the order fact and reported as rejected
on every run until a line arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.functions import date_id, date_parts, to_day, validity_columns
from brewlake.operators.integrity import ConstraintViolation, check_append
from brewlake.operators.lookups import lookup_date_key
from brewlake.plans.operational import levels, run_levels
from brewlake.schemas import ERASED_USERS, ORDER_LINES, REJECTS, WAREHOUSE, WAREHOUSE_ID
from brewlake.sources.store import TableStore

DEFAULT_AS_OF = "2025-01-01 00:00:00"

WAREHOUSE_ORDER = [
    "dim_users", "dim_user_profiles", "dim_categories", "dim_flavor_profiles", "dim_origins", "dim_products",
    "dim_suppliers", "dim_dates", "fact_orders", "fact_reviews", "fact_product_suppliers",
    "fact_product_views", "dim_wishlists", "fact_wishlist_items",
]

# (child table, column, parent table, parent column) for every warehouse reference.
REFERENCES = [
    ("dim_user_profiles", "user_id", "dim_users", "user_id"),
    ("dim_products", "category_id", "dim_categories", "category_id"),
    ("dim_products", "origin_id", "dim_origins", "origin_id"),
    ("dim_products", "flavor_id", "dim_flavor_profiles", "flavor_id"),
    ("dim_wishlists", "user_id", "dim_users", "user_id"),
    ("dim_wishlists", "created_at_id", "dim_dates", "date_id"),
    ("fact_orders", "user_id", "dim_users", "user_id"),
    ("fact_orders", "order_date_id", "dim_dates", "date_id"),
    ("fact_reviews", "product_id", "dim_products", "product_id"),
    ("fact_reviews", "user_id", "dim_users", "user_id"),
    ("fact_reviews", "review_date_id", "dim_dates", "date_id"),
    ("fact_product_views", "product_id", "dim_products", "product_id"),
    ("fact_product_views", "user_id", "dim_users", "user_id"),
    ("fact_product_views", "view_date_id", "dim_dates", "date_id"),
    ("fact_product_suppliers", "product_id", "dim_products", "product_id"),
    ("fact_product_suppliers", "supplier_id", "dim_suppliers", "supplier_id"),
    ("fact_product_suppliers", "supply_date_id", "dim_dates", "date_id"),
    ("fact_wishlist_items", "wishlist_id", "dim_wishlists", "wishlist_id"),
    ("fact_wishlist_items", "product_id", "dim_products", "product_id"),
    ("fact_wishlist_items", "added_date_id", "dim_dates", "date_id"),
]

DEPENDS = {t: sorted({p for child, _, p, _ in REFERENCES if child == t}) for t in WAREHOUSE_ORDER}

STORE_SCHEMAS = {**WAREHOUSE, "fact_order_lines": ORDER_LINES, "rejects": REJECTS, "erased_users": ERASED_USERS}


def warehouse_store(spark: SparkSession, root: str) -> TableStore:
    return TableStore(spark, root, STORE_SCHEMAS)


def with_parents(tables: list[str]) -> list[str]:
    """These warehouse tables and all that they refer to."""
    found = set(tables)
    while more := {p for t in found for p in DEPENDS[t]} - found:
        found |= more
    return [t for t in WAREHOUSE_ORDER if t in found]


def source_tables(tables: list[str], calendar: str = "orders") -> list[str]:
    """The operational tables that these warehouse tables are copied from."""
    dated = ["orders", "reviews", "product_suppliers", "product_views", "wishlists"] if calendar == "all" else ["orders"]
    several = {"dim_dates": dated, "fact_orders": ["orders", "order_details"], "fact_wishlist_items": ["wishlists", "wishlist_items"]}
    return sorted({s for t in tables for s in several.get(t, [t.split("_", 1)[1]])})


def calendar_days(source: TableStore, calendar: str = "orders") -> DataFrame:
    """Distinct days of stored activity: orders only, or every dated table."""
    days = source.read("orders").select(to_day("order_date").alias("date"))
    if calendar == "all":
        for table, col in [("reviews", "review_date"), ("product_suppliers", "supply_date"),
                           ("product_views", "view_date"), ("wishlists", "created_at")]:
            days = days.union(source.read(table).select(to_day(col).alias("date")))
    elif calendar != "orders":
        raise ValueError("calendar must be 'orders' or 'all'")
    return days.filter(F.col("date").isNotNull()).distinct()


def build_dates(days: DataFrame) -> DataFrame:
    """Calendar rows for a set of days: key yyyyMMdd and the date parts."""
    return days.select(date_id("date").alias("date_id"), "date", *date_parts("date"))


class _WithoutErased:
    """Operational tables without the rows of users that the warehouse has erased."""

    def __init__(self, source: TableStore, warehouse: TableStore):
        self.source, self.erased = source, warehouse.read("erased_users") if warehouse.paths("erased_users") else None

    def read(self, table: str) -> DataFrame:
        rows = self.source.read(table)
        if self.erased is None:
            return rows
        if table == "wishlist_items":
            return rows.join(self.read("wishlists").select("wishlist_id"), "wishlist_id", "left_semi")
        return rows.join(self.erased, "user_id", "left_anti") if "user_id" in rows.columns else rows


def new_rows(table: str, src: TableStore, wh: TableStore, as_of: str, calendar: str,
             items: str = "all") -> tuple[DataFrame, DataFrame | None]:
    """Rows to append to ``table`` and, for the order fact, the refused orders.

    ``items='first_week'`` counts an order's items over the lines stored in
    the first batch that stored any of its lines: what a weekly refresh saw
    when the order first reached the fact.
    """
    dates = wh.read("dim_dates")
    plain = {
        "dim_user_profiles": ("user_profiles", ["profile_id", "user_id", "first_name", "last_name",
                                                "phone_number", "address", "profile_line"]),
        "dim_categories": ("categories", ["category_id", "name", "description"]),
        "dim_flavor_profiles": ("flavor_profiles", ["flavor_id", "name"]),
        "dim_origins": ("origins", ["origin_id", "country_name"]),
        "dim_products": ("products", ["product_id", "name", "description", "price", "stock_quantity",
                                      "category_id", "origin_id", "flavor_id", "created_at", "updated_at",
                                      "product_line"]),
        "dim_suppliers": ("suppliers", ["supplier_id", "name", "contact_name", "phone_number", "email",
                                        "address", "supplier_line"]),
    }
    refused = None
    if table == "dim_users":
        rows = src.read("users").select("user_id", "username", "email", "password", "created_at", "updated_at",
                                        *validity_columns(as_of))
    elif table in plain:
        name, cols = plain[table]
        rows = src.read(name).select(*cols)
    elif table == "dim_dates":
        existing = wh.read("dim_dates").select("date")
        rows = build_dates(calendar_days(src, calendar).join(existing, "date", "left_anti"))
    elif table == "fact_orders":
        details = src.read("order_details")
        if items == "first_week":
            first = details.groupBy("order_id").agg(F.min("load_batch").alias("_first_batch"))
            details = details.join(first, "order_id").filter(F.col("load_batch") == F.col("_first_batch"))
        lines = details.groupBy("order_id").agg(F.sum("quantity").cast("int").alias("total_items"))
        orders = src.read("orders").join(wh.read("fact_orders").select("order_id"), "order_id", "left_anti")
        with_lines = orders.join(lines, "order_id")
        rows = lookup_date_key(with_lines, dates, "order_date", "order_date_id").select(
            "order_id", "user_id", "order_date", "order_date_id", "status",
            F.col("total_amount").cast("decimal(15,2)").alias("total_order_amount"), "total_items",
            "delivery_address", "payment_method")
        refused = orders.join(lines, "order_id", "left_anti").select(
            F.lit("fact_orders").alias("table_name"), F.col("order_id").alias("record_id"),
            F.lit("order has no lines").alias("reason"))
    elif table == "fact_reviews":
        rows = lookup_date_key(src.read("reviews"), dates, "review_date", "review_date_id").select(
            "review_id", "product_id", "user_id", "rating", "comment", "review_date_id", "review_line")
    elif table == "fact_product_suppliers":
        rows = lookup_date_key(src.read("product_suppliers"), dates, "supply_date", "supply_date_id").select(
            "product_supplier_id", "product_id", "supplier_id", "supply_price", "supply_date_id", "supply_line")
    elif table == "fact_product_views":
        rows = lookup_date_key(src.read("product_views"), dates, "view_date", "view_date_id").select(
            "view_id", "user_id", "product_id", "view_date_id", "view_line")
    elif table == "dim_wishlists":
        rows = lookup_date_key(src.read("wishlists"), dates, "created_at", "created_at_id").select(
            "wishlist_id", "user_id", "created_at_id")
    elif table == "fact_wishlist_items":
        lists = src.read("wishlists").select("wishlist_id", "created_at")
        items = src.read("wishlist_items").join(lists, "wishlist_id")
        rows = lookup_date_key(items, dates, "created_at", "added_date_id").select(
            "wishlist_item_id", "wishlist_id", "product_id", "added_date_id")
    else:
        raise KeyError(table)
    if table != "dim_dates":
        key = WAREHOUSE_ID[table]
        rows = rows.join(wh.read(table).select(key), key, "left_anti")
    return rows, refused


def load_warehouse(
    spark: SparkSession,
    source: TableStore,
    root: str,
    as_of: str = DEFAULT_AS_OF,
    calendar: str = "orders",
    on_error: str = "quarantine",
    items: str = "all",
    tables: list[str] = WAREHOUSE_ORDER,
) -> DataFrame:
    """Copy new operational rows into the warehouse at ``root``.

    Returns (table_name, inserted_rows, rejected_rows) for this run.  A table
    whose new rows break a key or reference raises before anything of it is
    stored.  With ``on_error='fail'`` refused orders raise too.  A run may load some
    ``tables`` only, if those they refer to are loaded already or with them.
    """
    wh = warehouse_store(spark, root)
    left_out = set(WAREHOUSE_ORDER) - set(tables)
    run = max((c.load_batch for c in wh.ledger() if c.table_name in tables or not left_out), default=0) + 1
    report = []

    def one(table: str) -> None:
        rows, refused = new_rows(table, _WithoutErased(source, wh), wh, as_of, calendar, items)
        with wh.increment(table, rows) as path:  # checked where it stays; nobody sees it before the commit
            store(table, path, refused)

    def store(table: str, path: str, refused: DataFrame | None) -> None:
        staged = spark.read.schema(wh.schemas[table]).parquet(path)
        refused_n = 0
        commits = []
        if refused is not None:
            refused_path = wh.write("rejects", refused)
            refused_n = spark.read.parquet(refused_path).count()
            if refused_n and on_error == "fail":
                raise RuntimeError(f"{table}: {refused_n} orders have no lines")
            commits.append(("rejects", refused_path, {run: (refused_n, 0)}))
        key = "date" if table == "dim_dates" else WAREHOUSE_ID[table]
        refs = [(c, wh.read(p), pc) for child, c, p, pc in REFERENCES if child == table]
        inserted = check_append(staged, wh.read(table), [key], refs, table)
        commits.append((table, path, {run: (inserted, refused_n)}))
        wh.commit_many(commits)
        report.append((table, inserted, refused_n))

    depends = {t: [p for p in DEPENDS[t] if p in tables] for t in tables}
    run_levels(levels(depends, tables), one)
    report.sort(key=lambda r: WAREHOUSE_ORDER.index(r[0]))
    return spark.createDataFrame(report, "table_name string, inserted_rows bigint, rejected_rows bigint")


def load_order_lines(source: TableStore, wh: TableStore) -> int:
    """Append the lines of all orders that the order fact has and the line fact has not; returns how many.

    An order's lines are loaded together, right after its fact, and must add up to the number of items there.  Lines that
    reach an order later are left out of both.  A line without its order, product or day in the warehouse, or an order
    that does not add up, stops the load before anything is written.
    """
    orders = (wh.read("fact_orders").select("order_id", "order_date_id", "total_items")
              .join(wh.read("fact_order_lines").select("order_id"), "order_id", "left_anti"))
    amount = (F.col("price") * F.col("quantity")).cast("decimal(38,2)").alias("line_amount")
    lines = source.read("order_details").join(orders, "order_id").select(
        "order_detail_id", "order_id", "product_id", "order_date_id", "quantity", "price", amount, "total_items")
    with wh.scratch("fact_order_lines") as scratch:
        lines.write.parquet(scratch)
        staged = wh.spark.read.parquet(scratch)
        uneven = staged.groupBy("order_id", "total_items").agg(F.sum("quantity").alias("n")).filter("n <> total_items").limit(5)
        if wrong := [r.order_id for r in uneven.collect()]:
            raise ConstraintViolation(f"fact_order_lines: lines don't add up to the items of orders {wrong}")
        references = [("order_id", wh.read("fact_orders"), "order_id"), ("product_id", wh.read("dim_products"), "product_id"),
                      ("order_date_id", wh.read("dim_dates"), "date_id")]
        added = check_append(staged, wh.read("fact_order_lines"), ["order_detail_id"], references, "fact_order_lines")
        if added:
            run = max((c.load_batch for c in wh.ledger()), default=0)
            wh.commit("fact_order_lines", wh.write("fact_order_lines", staged), {run: (added, 0)})
    return added


def run_report(wh: TableStore, run: int | None = None) -> DataFrame:
    """(table_name, inserted_rows, rejected_rows) of one run, the first by default."""
    run = run or min((c.load_batch for c in wh.ledger()), default=1)
    rows = [(c.table_name, c.inserted_rows, c.rejected_rows) for c in wh.ledger()
            if c.load_batch == run and c.table_name in WAREHOUSE_ORDER]
    return wh.spark.createDataFrame(rows, "table_name string, inserted_rows bigint, rejected_rows bigint")
