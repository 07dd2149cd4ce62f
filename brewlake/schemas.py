"""Declared schemas of the feeds, the operational tables and the warehouse.

Schemas are fixed and declared, never inferred.  Every stored table carries
``load_batch``: the weekly batch whose load stored the row.  Operational rows
also keep the feed line that created them (``*_line``), which identifies them
in reports and lets a rerun recognise work already done.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
WIDE_MONEY = DecimalType(15, 2)
TS = TimestampNTZType()

# Text columns of each weekly feed, in delivery order.
FEED_COLUMNS: dict[str, list[str]] = {
    "shop_users": ["username", "email", "password", "created_at", "updated_at"],
    "user_profiles": ["username", "first_name", "last_name", "phone_number", "address"],
    "categories": ["name", "description"],
    "reference_names": ["feed", "name"],
    "products": [
        "name", "description", "price", "stock_quantity", "category_name",
        "origin_country", "flavor_name", "created_at", "updated_at",
    ],
    "suppliers": ["name", "contact_name", "phone_number", "email", "address"],
    "product_suppliers": ["product_name", "supplier_name", "supply_price", "supply_date"],
    "order_rows": [
        "username", "order_date", "status", "total_amount", "delivery_address",
        "payment_method", "order_detail_product_name", "order_detail_quantity",
        "order_detail_price",
    ],
    "reviews": ["product_name", "username", "rating", "comment", "review_date"],
    "wishlist_rows": ["username", "created_at", "product_name"],
    "product_views": ["username", "product_name", "view_date"],
    "user_roles": ["username", "role_name"],
}

FEEDS = list(FEED_COLUMNS)


def feed_schema(feed: str) -> StructType:
    """Row-order columns followed by the feed's all-text columns."""
    fields = [StructField("line_no", LongType(), False), StructField("load_batch", IntegerType(), False)]
    fields += [StructField(c, StringType(), True) for c in FEED_COLUMNS[feed]]
    return StructType(fields)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


L, I, S = LongType(), IntegerType(), StringType()

# Operational tables, parents before children.
OPERATIONAL: dict[str, StructType] = {
    "users": _schema(("user_id", L), ("username", S), ("email", S), ("password", S),
                     ("created_at", TS), ("updated_at", TS), ("user_line", L), ("load_batch", I)),
    "user_profiles": _schema(("profile_id", L), ("user_id", L), ("first_name", S), ("last_name", S),
                             ("phone_number", S), ("address", S), ("profile_line", L), ("load_batch", I)),
    "categories": _schema(("category_id", L), ("name", S), ("description", S),
                          ("category_line", L), ("load_batch", I)),
    "flavor_profiles": _schema(("flavor_id", L), ("name", S), ("flavor_line", L), ("load_batch", I)),
    "origins": _schema(("origin_id", L), ("country_name", S), ("origin_line", L), ("load_batch", I)),
    "products": _schema(("product_id", L), ("name", S), ("description", S), ("price", MONEY),
                        ("stock_quantity", I), ("category_id", L), ("origin_id", L), ("flavor_id", L),
                        ("created_at", TS), ("updated_at", TS), ("product_line", L), ("load_batch", I)),
    "orders": _schema(("order_id", L), ("user_id", L), ("order_date", TS), ("status", S),
                      ("total_amount", MONEY), ("delivery_address", S), ("payment_method", S),
                      ("order_line", L), ("load_batch", I)),
    "order_details": _schema(("order_detail_id", L), ("order_id", L), ("product_id", L),
                             ("quantity", I), ("price", MONEY), ("detail_line", L), ("load_batch", I)),
    "suppliers": _schema(("supplier_id", L), ("name", S), ("contact_name", S), ("phone_number", S),
                         ("email", S), ("address", S), ("supplier_line", L), ("load_batch", I)),
    "product_suppliers": _schema(("product_supplier_id", L), ("product_id", L), ("supplier_id", L),
                                 ("supply_price", MONEY), ("supply_date", TS), ("supply_line", L),
                                 ("load_batch", I)),
    "reviews": _schema(("review_id", L), ("product_id", L), ("user_id", L), ("rating", I),
                       ("comment", S), ("review_date", TS), ("review_line", L), ("load_batch", I)),
    "wishlists": _schema(("wishlist_id", L), ("user_id", L), ("created_at", TS),
                         ("wishlist_line", L), ("load_batch", I)),
    "wishlist_items": _schema(("wishlist_item_id", L), ("wishlist_id", L), ("product_id", L),
                              ("item_line", L), ("load_batch", I)),
    "product_views": _schema(("view_id", L), ("user_id", L), ("product_id", L), ("view_date", TS),
                             ("view_line", L), ("load_batch", I)),
    "roles": _schema(("role_id", L), ("role_name", S), ("role_line", L), ("load_batch", I)),
    "user_roles": _schema(("user_role_id", L), ("user_id", L), ("role_id", L), ("role_line", L),
                          ("load_batch", I)),
}

# Primary key column of each operational table.
OPERATIONAL_ID = {t: s.fields[0].name for t, s in OPERATIONAL.items()}

QUARANTINE = _schema(("feed", S), ("line_no", L), ("load_batch", I), ("table_name", S), ("rule", S))

DATES = _schema(("date_id", I), ("date", DateType()), ("day", I), ("month", I), ("year", I),
                ("quarter", I), ("week_of_year", I))

# Warehouse tables, in load order.
WAREHOUSE: dict[str, StructType] = {
    "dim_users": _schema(("user_id", L), ("username", S), ("email", S), ("password", S),
                         ("created_at", TS), ("updated_at", TS), ("start_date", TS), ("end_date", TS),
                         ("is_current", BooleanType())),
    "dim_user_profiles": _schema(("profile_id", L), ("user_id", L), ("first_name", S), ("last_name", S),
                                 ("phone_number", S), ("address", S), ("profile_line", L)),
    "dim_categories": _schema(("category_id", L), ("name", S), ("description", S)),
    "dim_flavor_profiles": _schema(("flavor_id", L), ("name", S)),
    "dim_origins": _schema(("origin_id", L), ("country_name", S)),
    "dim_products": _schema(("product_id", L), ("name", S), ("description", S), ("price", MONEY),
                            ("stock_quantity", I), ("category_id", L), ("origin_id", L), ("flavor_id", L),
                            ("created_at", TS), ("updated_at", TS), ("product_line", L)),
    "dim_suppliers": _schema(("supplier_id", L), ("name", S), ("contact_name", S), ("phone_number", S),
                             ("email", S), ("address", S), ("supplier_line", L)),
    "dim_dates": DATES,
    "fact_orders": _schema(("order_id", L), ("user_id", L), ("order_date", TS), ("order_date_id", I),
                           ("status", S), ("total_order_amount", WIDE_MONEY), ("total_items", I),
                           ("delivery_address", S), ("payment_method", S)),
    "fact_reviews": _schema(("review_id", L), ("product_id", L), ("user_id", L), ("rating", I),
                            ("comment", S), ("review_date_id", I), ("review_line", L)),
    "fact_product_suppliers": _schema(("product_supplier_id", L), ("product_id", L), ("supplier_id", L),
                                      ("supply_price", MONEY), ("supply_date_id", I), ("supply_line", L)),
    "fact_product_views": _schema(("view_id", L), ("user_id", L), ("product_id", L), ("view_date_id", I),
                                  ("view_line", L)),
    "dim_wishlists": _schema(("wishlist_id", L), ("user_id", L), ("created_at_id", I)),
    "fact_wishlist_items": _schema(("wishlist_item_id", L), ("wishlist_id", L), ("product_id", L),
                                   ("added_date_id", I)),
}

WAREHOUSE_ID = {t: s.fields[0].name for t, s in WAREHOUSE.items()}

#: One row per stored order line; loaded after the order fact, which it must add up to.
ORDER_LINES = _schema(("order_detail_id", L), ("order_id", L), ("product_id", L), ("order_date_id", I), ("quantity", I),
                      ("price", MONEY), ("line_amount", DecimalType(38, 2)))

#: Users erased from the warehouse, whom later loads leave out.
ERASED_USERS = _schema(("user_id", L))

REJECTS = _schema(("table_name", S), ("record_id", L), ("reason", S))

USER_HISTORY = _schema(("user_id", L), ("email", S), ("start_date", TS), ("end_date", TS),
                       ("is_current", BooleanType()), ("username", S), ("password", S), ("created_at", TS),
                       ("updated_at", TS))

_VERSION = [("user_id", L), ("email", S), ("start_date", TS), ("username", S), ("password", S), ("created_at", TS),
            ("updated_at", TS), ("opened_batch", IntegerType())]
#: The stored user history: versions that ended, which only grow, and one live version per user, written anew by each run.
USER_VERSIONS = {"closed_versions": _schema(*_VERSION, ("end_date", TS), ("closed_batch", IntegerType())),
                 "live_versions": _schema(*_VERSION)}
