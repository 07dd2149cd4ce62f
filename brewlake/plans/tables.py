"""Stored tables seen through natural keys.

Ids are internal; these views name users by e-mail, products by their feed
line (``product_line``), suppliers by ``supplier_line`` and so on, which is
how the tables are compared and reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.sources.store import TableStore


def _emails(users: DataFrame) -> DataFrame:
    return users.select("user_id", "email")


def _product_lines(products: DataFrame) -> DataFrame:
    return products.select("product_id", "product_line")


# ---------------------------------------------------------------- operational
def users(op: TableStore) -> DataFrame:
    return op.read("users").select("email", "username", "password", "created_at", "updated_at")


def user_profiles(op: TableStore) -> DataFrame:
    return op.read("user_profiles").join(_emails(op.read("users")), "user_id").select(
        "profile_line", "email", "first_name", "last_name", "phone_number", "address")


def categories(op: TableStore) -> DataFrame:
    return op.read("categories").select("name", "description")


def flavor_profiles(op: TableStore) -> DataFrame:
    return op.read("flavor_profiles").select("name")


def origins(op: TableStore) -> DataFrame:
    return op.read("origins").select("country_name")


def roles(op: TableStore) -> DataFrame:
    return op.read("roles").select("role_name")


def _product_names(products: DataFrame, cats: DataFrame, orgs: DataFrame, flvs: DataFrame) -> DataFrame:
    c = cats.select("category_id", F.col("name").alias("category_name"))
    o = orgs.select("origin_id", F.col("country_name").alias("origin_country"))
    f = flvs.select("flavor_id", F.col("name").alias("flavor_name"))
    return (products.join(c, "category_id", "left").join(o, "origin_id", "left").join(f, "flavor_id", "left")
            .select("product_line", "name", "description", "price", "stock_quantity", "category_name",
                    "origin_country", "flavor_name", "created_at", "updated_at"))


def products(op: TableStore) -> DataFrame:
    return _product_names(op.read("products"), op.read("categories"), op.read("origins"), op.read("flavor_profiles"))


def suppliers(op: TableStore) -> DataFrame:
    return op.read("suppliers").select("supplier_line", "name", "contact_name", "phone_number", "email", "address")


def orders(op: TableStore) -> DataFrame:
    return op.read("orders").join(_emails(op.read("users")), "user_id").select(
        "email", "order_date", "status", "total_amount", "delivery_address", "payment_method")


def order_details(op: TableStore) -> DataFrame:
    o = op.read("orders").join(_emails(op.read("users")), "user_id").select("order_id", "email", "order_date")
    return (op.read("order_details").join(o, "order_id").join(_product_lines(op.read("products")), "product_id")
            .select("email", "order_date", "product_line", "quantity", "price"))


def product_suppliers(op: TableStore) -> DataFrame:
    s = op.read("suppliers").select("supplier_id", "supplier_line")
    return (op.read("product_suppliers").join(_product_lines(op.read("products")), "product_id").join(s, "supplier_id")
            .select("supply_line", "product_line", "supplier_line", "supply_price", "supply_date"))


def reviews(op: TableStore) -> DataFrame:
    return (op.read("reviews").join(_product_lines(op.read("products")), "product_id")
            .join(_emails(op.read("users")), "user_id")
            .select("review_line", "product_line", "email", "rating", "comment", "review_date"))


def wishlists(op: TableStore) -> DataFrame:
    return op.read("wishlists").join(_emails(op.read("users")), "user_id").select("email", "created_at")


def wishlist_items(op: TableStore) -> DataFrame:
    w = op.read("wishlists").join(_emails(op.read("users")), "user_id").select("wishlist_id", "email")
    return (op.read("wishlist_items").join(w, "wishlist_id").join(_product_lines(op.read("products")), "product_id")
            .select("email", "product_line"))


def product_views(op: TableStore) -> DataFrame:
    return (op.read("product_views").join(_emails(op.read("users")), "user_id")
            .join(_product_lines(op.read("products")), "product_id")
            .select("view_line", "email", "product_line", "view_date"))


def user_roles(op: TableStore) -> DataFrame:
    r = op.read("roles").select("role_id", "role_name")
    return (op.read("user_roles").join(_emails(op.read("users")), "user_id").join(r, "role_id")
            .select("role_line", "email", "role_name"))


def quarantine(op: TableStore) -> DataFrame:
    return op.read("quarantine").select("feed", "line_no", "load_batch", "rule")


# ------------------------------------------------------------------ warehouse
def dim_users(wh: TableStore) -> DataFrame:
    return wh.read("dim_users").select("email", "username", "password", "created_at", "updated_at",
                                       "start_date", "end_date", "is_current")


def _wh_emails(wh: TableStore) -> DataFrame:
    return wh.read("dim_users").filter("is_current").select("user_id", "email")


def dim_user_profiles(wh: TableStore) -> DataFrame:
    return wh.read("dim_user_profiles").join(_wh_emails(wh), "user_id").select(
        "profile_line", "email", "first_name", "last_name", "phone_number", "address")


def dim_categories(wh: TableStore) -> DataFrame:
    return wh.read("dim_categories").select("name", "description")


def dim_flavor_profiles(wh: TableStore) -> DataFrame:
    return wh.read("dim_flavor_profiles").select("name")


def dim_origins(wh: TableStore) -> DataFrame:
    return wh.read("dim_origins").select("country_name")


def dim_products(wh: TableStore) -> DataFrame:
    return _product_names(wh.read("dim_products"), wh.read("dim_categories"), wh.read("dim_origins"),
                          wh.read("dim_flavor_profiles"))


def dim_suppliers(wh: TableStore) -> DataFrame:
    return wh.read("dim_suppliers").select("supplier_line", "name", "contact_name", "phone_number", "email",
                                           "address")


def dim_dates(wh: TableStore) -> DataFrame:
    return wh.read("dim_dates").select("date_id", "date", "day", "month", "year", "quarter", "week_of_year")


def dim_wishlists(wh: TableStore) -> DataFrame:
    return wh.read("dim_wishlists").join(_wh_emails(wh), "user_id").select("email", "created_at_id")


def fact_orders(wh: TableStore) -> DataFrame:
    return wh.read("fact_orders").join(_wh_emails(wh), "user_id").select(
        "email", "order_date", "order_date_id", "status", "total_order_amount", "total_items",
        "delivery_address", "payment_method")


def fact_order_lines(wh: TableStore) -> DataFrame:
    orders = wh.read("fact_orders").join(_wh_emails(wh), "user_id").select("order_id", "email", "order_date")
    return (wh.read("fact_order_lines").join(orders, "order_id").join(_product_lines(wh.read("dim_products")), "product_id")
            .select("email", "order_date", "product_line", "order_date_id", "quantity", "price", "line_amount"))


def fact_reviews(wh: TableStore) -> DataFrame:
    return (wh.read("fact_reviews").join(_product_lines(wh.read("dim_products")), "product_id")
            .join(_wh_emails(wh), "user_id")
            .select("review_line", "product_line", "email", "rating", "comment", "review_date_id"))


def fact_product_suppliers(wh: TableStore) -> DataFrame:
    s = wh.read("dim_suppliers").select("supplier_id", "supplier_line")
    return (wh.read("fact_product_suppliers").join(_product_lines(wh.read("dim_products")), "product_id")
            .join(s, "supplier_id")
            .select("supply_line", "product_line", "supplier_line", "supply_price", "supply_date_id"))


def fact_product_views(wh: TableStore) -> DataFrame:
    return (wh.read("fact_product_views").join(_wh_emails(wh), "user_id")
            .join(_product_lines(wh.read("dim_products")), "product_id")
            .select("view_line", "email", "product_line", "view_date_id"))


def fact_wishlist_items(wh: TableStore) -> DataFrame:
    w = wh.read("dim_wishlists").join(_wh_emails(wh), "user_id").select("wishlist_id", "email")
    return (wh.read("fact_wishlist_items").join(w, "wishlist_id")
            .join(_product_lines(wh.read("dim_products")), "product_id")
            .select("email", "product_line", "added_date_id"))
