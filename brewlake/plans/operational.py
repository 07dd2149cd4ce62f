"""Feed loads: weekly text feeds into sixteen normalized operational tables.

Batches are loaded in ascending ``load_batch``; within a batch the tables load
in ``TABLE_ORDER``, each seeing the rows stored by earlier batches and by
earlier tables of the same batch.  Rather than looping over batches, every
table is loaded for *all* pending batches in one plan: parent lookups only see
parents whose ``load_batch`` is not later than the row's, and the weekly guard
("skip keys stored by an earlier batch") is decided by first-batch admission.
This yields exactly the batch-by-batch result with one shuffle per table.

Row fates:

* silent drop: a required field is NULL, the e-mail is malformed, a name
  lookup fails, or the key was stored by an earlier batch;
* rejected: the row survived the drops but broke a parse, length, range or
  uniqueness rule.  Rejected rows go to the quarantine table with the first
  broken rule, checked in the order buyer, times, money, integers, lengths
  (``on_error='quarantine'``), or stop the load before the table is written
  (``on_error='fail'``);
* stored: the rest, with a new id after the highest stored one.

Progress lives in the store's commit ledger: a table's increment becomes
visible together with its per-batch counts, so a rerun skips committed
batches (inserting nothing) and a stopped run resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlake.functions import (
    all_present,
    first_failure,
    parse_integer,
    parse_money,
    parse_timestamp,
    text_too_long,
    valid_email,
)
from brewlake.operators.admission import REJECTED, STORED, admit_first_batch
from brewlake.operators.keys import BUCKET_LINES, first_rows, number_rows, offsets_from_counts
from brewlake.operators.lookups import lookup_optional, lookup_required, name_index
from brewlake.schemas import OPERATIONAL, OPERATIONAL_ID, QUARANTINE
from brewlake.sources.feeds import feed_batches, read_feeds
from brewlake.sources.store import COMPRESSION, TableStore

TABLE_ORDER = [
    "users", "user_profiles", "categories", "flavor_profiles", "origins", "products", "orders",
    "order_details", "suppliers", "product_suppliers", "reviews", "wishlists", "wishlist_items",
    "product_views", "roles", "user_roles",
]

# Feed that each table is loaded from.
TABLE_FEED = {
    "users": "shop_users", "user_profiles": "user_profiles", "categories": "categories",
    "flavor_profiles": "reference_names", "origins": "reference_names", "products": "products",
    "orders": "order_rows", "order_details": "order_rows", "suppliers": "suppliers",
    "product_suppliers": "product_suppliers", "reviews": "reviews", "wishlists": "wishlist_rows",
    "wishlist_items": "wishlist_rows", "product_views": "product_views", "roles": "reference_names",
    "user_roles": "user_roles",
}

# Parent tables each load reads; tables of one level only depend on earlier
# levels, so a level's tables load concurrently.
DEPENDS = {
    "users": [], "categories": [], "flavor_profiles": [], "origins": [], "suppliers": [], "roles": [],
    "user_profiles": ["users"], "products": ["categories", "flavor_profiles", "origins"],
    "user_roles": ["users", "roles"], "orders": ["users", "products"],
    "product_suppliers": ["products", "suppliers"], "reviews": ["users", "products"],
    "wishlists": ["users", "products"], "product_views": ["users", "products"],
    "order_details": ["orders", "users", "products"], "wishlist_items": ["wishlists", "users", "products"],
}


def levels(depends: dict[str, list[str]], order: list[str]) -> list[list[str]]:
    """Group tables into levels whose parents all sit in earlier levels."""
    out, placed = [], set()
    while len(placed) < len(order):
        level = [t for t in order if t not in placed and all(p in placed for p in depends[t])]
        out.append(level)
        placed.update(level)
    return out


def with_parents(tables: list[str]) -> list[str]:
    """These tables and all that they refer to."""
    found = set(tables)
    while more := {p for t in found for p in DEPENDS[t]} - found:
        found |= more
    return [t for t in TABLE_ORDER if t in found]


# Columns that order new rows for id assignment (insertion order).
ID_ORDER = {
    "users": ["load_batch", "user_line"],
    "user_profiles": ["load_batch", "profile_line", "user_id"],
    "categories": ["load_batch", "category_line"],
    "flavor_profiles": ["load_batch", "flavor_line"],
    "origins": ["load_batch", "origin_line"],
    "products": ["load_batch", "product_line", "category_id"],
    "orders": ["load_batch", "order_line"],
    "order_details": ["load_batch", "detail_line", "product_id"],
    "suppliers": ["load_batch", "supplier_line"],
    "product_suppliers": ["load_batch", "supply_line", "product_id", "supplier_id"],
    "reviews": ["load_batch", "review_line", "product_id", "user_id"],
    "wishlists": ["load_batch", "wishlist_line"],
    "wishlist_items": ["load_batch", "item_line", "product_id"],
    "product_views": ["load_batch", "view_line", "user_id", "product_id", "_copy"],
    "roles": ["load_batch", "role_line"],
    "user_roles": ["load_batch", "role_line", "user_id", "role_id"],
}

# Character limits of the stored text columns.
TEXT_LIMITS = {
    "users": {"username": 255, "email": 255, "password": 255},
    "user_profiles": {"first_name": 255, "last_name": 255, "phone_number": 22, "address": 255},
    "categories": {"name": 255},
    "flavor_profiles": {"name": 255},
    "origins": {"name": 255},
    "roles": {"name": 50},
    "products": {"name": 255},
    "orders": {"status": 50, "delivery_address": 255, "payment_method": 50},
    "suppliers": {"name": 255, "contact_name": 255, "phone_number": 25, "email": 255, "address": 255},
}

STORE_SCHEMAS = {**OPERATIONAL, "quarantine": QUARANTINE}


class LoadRejected(RuntimeError):
    """Raised by ``on_error='fail'`` when a table has rejected rows."""


def operational_store(spark: SparkSession, root: str) -> TableStore:
    return TableStore(spark, root, STORE_SCHEMAS)


def _length_rules(table: str) -> list[tuple]:
    return [(text_too_long(c, n), f"{c} over {n} characters") for c, n in TEXT_LIMITS[table].items()]


def _with_rule(df: DataFrame, rules: list[tuple]) -> DataFrame:
    return df.withColumn("_rule", first_failure(*rules))


def _tagged(stored: DataFrame, rejected: DataFrame) -> DataFrame:
    """Union of stored rows and rejected feed lines, tagged by ``_fate``."""
    s = stored.withColumn("_fate", F.lit(STORED))
    r = rejected.select("load_batch", F.col("line_no").alias("_src_line"), "_rule", F.lit(REJECTED).alias("_fate"))
    return s.unionByName(r, allowMissingColumns=True)


def _one_pass(tagged: DataFrame, columns: list) -> DataFrame:
    """Stored and rejected rows as they come out of the admission, so that what led to them runs once."""
    return tagged.select(*columns, F.when(F.col("_fate") == REJECTED, F.col("line_no")).alias("_src_line"), "_rule", "_fate")


def _first_stored(tagged: DataFrame, keys: list[str]) -> DataFrame:
    """Without the stored rows whose ``keys`` repeat those of an earlier line of their batch."""
    place = F.row_number().over(Window.partitionBy(*keys, "load_batch", "_fate").orderBy("line_no"))
    return tagged.withColumn("_place", place).filter((F.col("_fate") == REJECTED) | (F.col("_place") == 1)).drop("_place")


# --------------------------------------------------------------------- users
def build_users(feed: DataFrame, st: dict, existing: DataFrame) -> DataFrame:
    """New users; e-mail identifies a user and is unique."""
    f = feed.filter(all_present("username", "email", "password", "created_at", "updated_at") & valid_email("email"))
    f = f.join(existing.select("email"), "email", "left_anti")
    f = f.withColumn("created_ts", parse_timestamp("created_at")).withColumn("updated_ts", parse_timestamp("updated_at"))
    f = _with_rule(f, [(F.col("created_ts").isNull(), "created_at is not a time"),
                       (F.col("updated_ts").isNull(), "updated_at is not a time")] + _length_rules("users"))
    # Dealt out by e-mail once, for the clashes, the admission and the first lines.
    values = F.when(F.col("_rule").isNull(), F.struct("username", "password", "created_ts", "updated_ts"))
    same = Window.partitionBy("email", "load_batch")
    f = f.repartition("email").withColumns({"_lo": F.min(values).over(same), "_hi": F.max(values).over(same)})
    f = f.withColumn("_rule", F.coalesce("_rule", F.when(F.col("_lo") != F.col("_hi"), "two different rows with one new e-mail")))
    tagged = _first_stored(admit_first_batch(f, ["email"]), ["email"])
    return _one_pass(tagged, ["username", "email", "password", F.col("created_ts").alias("created_at"),
                              F.col("updated_ts").alias("updated_at"), F.col("line_no").alias("user_line"), "load_batch"])


def build_user_profiles(feed: DataFrame, st: dict, existing: DataFrame) -> DataFrame:
    """Profiles of stored users; one batch of profiles per user, namesakes fan out."""
    f = feed.filter(all_present("first_name", "last_name", "phone_number", "address"))
    f = lookup_required(f, st["users"], "username", "username", {"user_id": "user_id"}, "usr")
    f = _with_rule(f, _length_rules("user_profiles"))
    tagged = admit_first_batch(f, ["user_id"], existing, together=["username"])
    return _one_pass(tagged, ["user_id", "first_name", "last_name", "phone_number", "address",
                              F.col("line_no").alias("profile_line"), "load_batch"])


# ------------------------------------------------------------ lookup tables
def build_categories(feed: DataFrame, st: dict, existing: DataFrame) -> DataFrame:
    f = feed.filter(all_present("name", "description"))
    f = _with_rule(f, _length_rules("categories"))
    tagged = _first_stored(admit_first_batch(f, ["name"], existing), ["name", "description"])
    return _one_pass(tagged, ["name", "description", F.col("line_no").alias("category_line"), "load_batch"])


def _build_names(kind: str, table: str, out_col: str, line_col: str) -> Callable:
    def build(feed: DataFrame, st: dict, existing: DataFrame) -> DataFrame:
        f = feed.filter((F.col("feed") == kind) & F.col("name").isNotNull())
        f = _with_rule(f, _length_rules(table))
        tagged = _first_stored(admit_first_batch(f, ["name"], existing.select(F.col(out_col).alias("name"))), ["name"])
        return _one_pass(tagged, [F.col("name").alias(out_col), F.col("line_no").alias(line_col), "load_batch"])

    build.__doc__ = f"New {table} from reference_names rows with feed = '{kind}'; names are unique."
    return build


build_flavor_profiles = _build_names("flavor_profiles", "flavor_profiles", "name", "flavor_line")
build_origins = _build_names("origins", "origins", "country_name", "origin_line")
build_roles = _build_names("roles", "roles", "role_name", "role_line")


# ------------------------------------------------------------------ products
def build_products(feed: DataFrame, st: dict, existing: DataFrame) -> DataFrame:
    """New products by name; category, origin and flavor names become ids or NULL."""
    f = feed.filter(all_present("name", "description", "price", "stock_quantity", "category_name",
                                "created_at", "updated_at"))
    f = f.withColumns({
        "price_d": parse_money("price"), "stock_i": parse_integer("stock_quantity"),
        "created_ts": parse_timestamp("created_at"), "updated_ts": parse_timestamp("updated_at"),
    })
    f = _with_rule(f, [(F.col("created_ts").isNull(), "created_at is not a time"),
                       (F.col("updated_ts").isNull(), "updated_at is not a time"),
                       (F.col("price_d").isNull(), "price is not money"),
                       (F.col("stock_i").isNull(), "stock_quantity is not an integer")] + _length_rules("products"))
    tagged = admit_first_batch(f, ["name"], existing)
    tagged = lookup_optional(tagged, st["categories"], "category_name", "name", {"category_id": "category_id"}, "cat")
    tagged = lookup_optional(tagged, st["origins"], "origin_country", "country_name", {"origin_id": "origin_id"}, "org")
    tagged = lookup_optional(tagged, st["flavor_profiles"], "flavor_name", "name", {"flavor_id": "flavor_id"}, "flv")
    return _one_pass(tagged, [
        "name", "description", F.col("price_d").alias("price"), F.col("stock_i").alias("stock_quantity"),
        "category_id", "origin_id", "flavor_id", F.col("created_ts").alias("created_at"),
        F.col("updated_ts").alias("updated_at"), F.col("line_no").alias("product_line"), "load_batch"])


# -------------------------------------------------------------------- orders
def _with_buyer(f: DataFrame, st: dict) -> DataFrame:
    """Resolve the buyer: ``_n_users`` is 0, 1 or 2 for several visible users, ``user_id`` that of a single one."""
    users = name_index(st["users"], "username", "user_id").select(
        F.col("_name").alias("_u_name"), F.col("first_batch").alias("_u_first"),
        F.col("second_batch").alias("_u_second"), F.col("user_id").alias("_u_id"))
    f = f.join(users, f["username"] == users["_u_name"], "left")
    b = F.col("load_batch")
    f = f.withColumn("_n_users", F.when(F.col("_u_second") <= b, 2).when(F.col("_u_first") <= b, 1).otherwise(0))
    return f.withColumn("user_id", F.when(F.col("_n_users") == 1, F.col("_u_id"))).drop("_u_name", "_u_first", "_u_second", "_u_id")


def _with_products(f: DataFrame, st: dict, product_col: str) -> DataFrame:
    """Resolve the ids of all visible products of that name."""
    products = (st["products"].groupBy(F.col("name").alias("_p_name"))
                .agg(F.collect_list(F.struct("load_batch", "product_id")).alias("_p_all")))
    f = f.join(products, f[product_col] == products["_p_name"], "left")
    seen = F.filter("_p_all", lambda p: p["load_batch"] <= F.col("load_batch"))
    f = f.withColumn("_products", F.coalesce(F.transform(seen, lambda p: p["product_id"]), F.array().cast("array<bigint>")))
    f = f.withColumn("_known", F.size("_products") > 0)
    # Unknown buyer ordering an unknown product: dropped without a trace.
    return f.filter((F.col("_n_users") > 0) | F.col("_known")).drop("_p_name", "_p_all")


def _buyer_rules() -> list[tuple]:
    return [(F.col("_n_users") >= 2, "username matches several users"),
            (F.col("_n_users") == 0, "unknown user with a known product")]


# What the first surviving row of an order supplies to its header.
HEADER = ["status", "total_d", "delivery_address", "payment_method"]

# Columns of resolved order rows that orders and their lines are built from.
RESOLVED_ORDER_ROWS = ["line_no", "load_batch", "user_id", "order_ts", "_header", "_products", "qty_i", "price_d", "_known", "_rule"]


def _with_header(f: DataFrame) -> DataFrame:
    """Pack the header fields into ``_header``, only in rows that can be the first surviving one of their order.

    Whether a row survives depends on its product only if its price or quantity is wrong.  Of the others the first one is
    enough, so most rows go on without the long texts.  Rows already lie together by username, which the buyer's id implies.
    """
    lost = F.col("_first_rule").isNotNull() | F.col("_last_rule").isNotNull()
    sure = ~lost & F.col("price_d").isNotNull() & F.col("qty_i").isNotNull()
    place = F.row_number().over(Window.partitionBy("username", "user_id", "order_ts", "_sure").orderBy("load_batch", "line_no", *HEADER))
    f = f.withColumn("_sure", sure).withColumn("_place", place)
    return f.withColumn("_header", F.when(~lost & (~F.col("_sure") | (F.col("_place") == 1)), F.struct(*HEADER))).drop("_sure", "_place", *HEADER)


def order_candidates(feed: DataFrame, st: dict) -> DataFrame:
    """Order feed rows that survive the silent drops, with parsed fields and rule; rows that have a rule stay as they are."""
    if "_rule" in feed.columns:
        return feed
    f = feed.filter(all_present("username", "order_date", "status", "total_amount", "delivery_address",
                                "payment_method", "order_detail_product_name", "order_detail_quantity",
                                "order_detail_price"))
    f = f.withColumns({  # before the lookups, which then move the short values instead of the texts
        "order_ts": parse_timestamp("order_date"), "total_d": parse_money("total_amount"),
        "qty_i": parse_integer("order_detail_quantity"), "price_d": parse_money("order_detail_price"),
    })
    f = _with_buyer(f, st)
    f = f.withColumns({
        "_first_rule": first_failure(*_buyer_rules(), (F.col("order_ts").isNull(), "order_date is not a time"),
                                     (F.col("total_d").isNull(), "total_amount is not money")),
        "_last_rule": first_failure(*_length_rules("orders")),
    })
    f = _with_products(_with_header(f), st, "order_detail_product_name")
    line_rule = first_failure((F.col("_known") & F.col("price_d").isNull(), "order_detail_price is not money"),
                              (F.col("_known") & F.col("qty_i").isNull(), "order_detail_quantity is not an integer"))
    return f.withColumn("_rule", F.coalesce("_first_rule", line_rule, "_last_rule"))


def build_orders(feed: DataFrame, st: dict, existing: DataFrame) -> DataFrame:
    """One header per (buyer, second); the batch's first surviving row supplies it."""
    c = order_candidates(feed, st)
    surv = c.filter(F.col("_rule").isNull() & F.col("_header").isNotNull()).select("user_id", "order_ts", "load_batch", "line_no", "_header.*")
    heads = first_rows(surv, ["user_id", "order_ts"], ["load_batch", "line_no"], HEADER)
    heads = heads.join(existing.select("user_id", F.col("order_date").alias("order_ts")),
                       ["user_id", "order_ts"], "left_anti")
    stored = heads.select("user_id", F.col("order_ts").alias("order_date"), "status",
                          F.col("total_d").alias("total_amount"), "delivery_address", "payment_method",
                          F.col("line_no").alias("order_line"), "load_batch")
    return _tagged(stored, c.filter(F.col("_rule").isNotNull()))


def build_order_details(feed: DataFrame, st: dict, existing: DataFrame) -> DataFrame:
    """One line per (order, product); the first row wins and quantities never add.

    Rows that break a rule are rejected, and counted, with the orders.
    """
    c = order_candidates(feed, st)
    surv = c.filter(F.col("_rule").isNull() & F.col("_known")).select(
        "user_id", "order_ts", F.explode("_products").alias("product_id"), "load_batch", "line_no", "qty_i", "price_d")
    orders = st["orders"].select("order_id", "user_id", F.col("order_date").alias("order_ts"))
    d = surv.join(orders, ["user_id", "order_ts"])
    # Buyer and second tell orders apart as the id does; rows are already dealt out by them.
    lines = first_rows(d, ["user_id", "order_ts", "order_id", "product_id"], ["load_batch", "line_no"], ["qty_i", "price_d"])
    lines = lines.join(existing.select("order_id", "product_id"), ["order_id", "product_id"], "left_anti")
    stored = lines.select("order_id", "product_id", F.col("qty_i").alias("quantity"),
                          F.col("price_d").alias("price"), F.col("line_no").alias("detail_line"), "load_batch")
    return stored.withColumns({"_fate": F.lit(STORED), "_rule": F.lit(None).cast("string"),
                               "_src_line": F.lit(None).cast("long")})


# ------------------------------------------------------------------ suppliers
def build_suppliers(feed: DataFrame, st: dict, existing: DataFrame) -> DataFrame:
    f = feed.filter(all_present("name", "contact_name", "phone_number", "address") & valid_email("email"))
    f = _with_rule(f, _length_rules("suppliers"))
    vals = ["name", "contact_name", "phone_number", "email", "address"]
    tagged = _first_stored(admit_first_batch(f, ["name"], existing), vals)
    return _one_pass(tagged, [*vals, F.col("line_no").alias("supplier_line"), "load_batch"])


def build_product_suppliers(feed: DataFrame, st: dict, existing: DataFrame) -> DataFrame:
    f = feed.filter(all_present("supply_price", "supply_date"))
    f = lookup_required(f, st["products"], "product_name", "name", {"product_id": "product_id"}, "prd")
    f = lookup_required(f, st["suppliers"], "supplier_name", "name", {"supplier_id": "supplier_id"}, "sup")
    f = f.withColumns({"price_d": parse_money("supply_price"), "date_ts": parse_timestamp("supply_date")})
    f = _with_rule(f, [(F.col("date_ts").isNull(), "supply_date is not a time"),
                       (F.col("price_d").isNull(), "supply_price is not money")])
    tagged = admit_first_batch(f, ["product_id", "supplier_id"], existing)
    return _one_pass(tagged, ["product_id", "supplier_id", F.col("price_d").alias("supply_price"),
                              F.col("date_ts").alias("supply_date"), F.col("line_no").alias("supply_line"),
                              "load_batch"])


# -------------------------------------------------------------------- reviews
def build_reviews(feed: DataFrame, st: dict, existing: DataFrame) -> DataFrame:
    f = feed.filter(all_present("rating", "comment", "review_date"))
    f = f.withColumns({"rating_i": parse_integer("rating"), "date_ts": parse_timestamp("review_date")})
    f = lookup_required(f, st["products"], "product_name", "name", {"product_id": "product_id"}, "prd")
    f = lookup_required(f, st["users"], "username", "username", {"user_id": "user_id"}, "usr")
    f = _with_rule(f, [(F.col("date_ts").isNull(), "review_date is not a time"),
                       (F.col("rating_i").isNull(), "rating is not an integer"),
                       (~F.col("rating_i").between(1, 5), "rating outside 1 to 5")])
    tagged = admit_first_batch(f, ["product_id", "user_id"], existing, together=["username"])
    return _one_pass(tagged, ["product_id", "user_id", F.col("rating_i").alias("rating"), "comment",
                              F.col("date_ts").alias("review_date"), F.col("line_no").alias("review_line"),
                              "load_batch"])


# ------------------------------------------------------------------ wishlists
def wishlist_candidates(feed: DataFrame, st: dict) -> DataFrame:
    f = feed.filter(all_present("username", "created_at", "product_name"))
    f = f.withColumn("created_ts", parse_timestamp("created_at"))
    f = _with_products(_with_buyer(f, st), st, "product_name")
    return _with_rule(f, _buyer_rules() + [(F.col("created_ts").isNull(), "created_at is not a time")])


def build_wishlists(feed: DataFrame, st: dict, existing: DataFrame) -> DataFrame:
    """At most one list per user ever, dated by the user's first surviving row."""
    c = wishlist_candidates(feed, st)
    surv = c.filter(F.col("_rule").isNull())
    lists = first_rows(surv, ["user_id"], ["load_batch", "line_no"], ["created_ts"])
    lists = lists.join(existing.select("user_id"), "user_id", "left_anti")
    stored = lists.select("user_id", F.col("created_ts").alias("created_at"),
                          F.col("line_no").alias("wishlist_line"), "load_batch")
    return _tagged(stored, c.filter(F.col("_rule").isNotNull()))


def build_wishlist_items(feed: DataFrame, st: dict, existing: DataFrame) -> DataFrame:
    """One item per (list, product); exact repeats and unknown products add nothing."""
    c = wishlist_candidates(feed, st)
    surv = c.filter(F.col("_rule").isNull() & F.col("_known"))
    d = surv.join(st["wishlists"].select("wishlist_id", "user_id"), "user_id").withColumn("product_id", F.explode("_products"))
    items = first_rows(d, ["wishlist_id", "product_id"], ["load_batch", "line_no"], [])
    items = items.join(existing.select("wishlist_id", "product_id"), ["wishlist_id", "product_id"], "left_anti")
    stored = items.select("wishlist_id", "product_id", F.col("line_no").alias("item_line"), "load_batch")
    return _tagged(stored, c.limit(0))


# ---------------------------------------------------------------------- views
def build_product_views(feed: DataFrame, st: dict, existing: DataFrame) -> DataFrame:
    """Views of stored products by stored users; every row of an admitted pair loads."""
    f = feed.filter(F.col("view_date").isNotNull()).withColumn("view_ts", parse_timestamp("view_date"))
    f = lookup_required(f, st["products"], "product_name", "name", {"product_id": "product_id"}, "prd")
    f = lookup_required(f, st["users"], "username", "username", {"user_id": "user_id"}, "usr")
    f = _with_rule(f, [(F.col("view_ts").isNull(), "view_date is not a time")])
    tagged = admit_first_batch(f, ["user_id", "product_id"], existing, together=["username"])
    # Re-delivered copies are separate views; a copy number keeps their ids apart.
    return _one_pass(tagged, ["user_id", "product_id", F.col("view_ts").alias("view_date"), F.col("line_no").alias("view_line"),
                              "load_batch", F.monotonically_increasing_id().alias("_copy")])


def build_user_roles(feed: DataFrame, st: dict, existing: DataFrame) -> DataFrame:
    f = feed.filter(F.col("role_name").isNotNull())
    f = lookup_required(f, st["users"], "username", "username", {"user_id": "user_id"}, "usr")
    f = lookup_required(f, st["roles"], "role_name", "role_name",
                        {"role_id": "role_id"}, "rol")
    f = f.withColumn("_rule", F.lit(None).cast("string"))
    tagged = admit_first_batch(f, ["user_id", "role_id"], existing, together=["username"])
    return _one_pass(tagged, ["user_id", "role_id", F.col("line_no").alias("role_line"), "load_batch"])


BUILDERS: dict[str, Callable[[DataFrame, dict, DataFrame], DataFrame]] = {
    "users": build_users, "user_profiles": build_user_profiles, "categories": build_categories,
    "flavor_profiles": build_flavor_profiles, "origins": build_origins, "products": build_products,
    "orders": build_orders, "order_details": build_order_details, "suppliers": build_suppliers,
    "product_suppliers": build_product_suppliers, "reviews": build_reviews, "wishlists": build_wishlists,
    "wishlist_items": build_wishlist_items, "product_views": build_product_views, "roles": build_roles,
    "user_roles": build_user_roles,
}


# ----------------------------------------------------------------- the job
class _Tables(dict):
    """Stored parent tables, read on first use, each from its own store.

    A row sees parents of its own and earlier batches.  Parents loaded in an earlier run count as older than the
    ``pending`` batches even if their number is higher, so that a late delivery finds all that is stored.
    """

    def __init__(self, store: TableStore, pending: list[int], parents: dict[str, TableStore] | None = None):
        super().__init__()
        self.pending = pending
        self.others = parents or {}
        self.sources = {t: (parents or {}).get(t, store) for t in TABLE_ORDER}

    def __missing__(self, table: str) -> DataFrame:
        df = self.sources[table].read(table)
        if [b for b in self.sources[table].committed_batches(table) if b > min(self.pending)] and table not in self.others:
            stored_before = (F.col("load_batch") > min(self.pending)) & ~F.col("load_batch").isin(self.pending)
            df = df.withColumn("load_batch", F.when(stored_before, 0).otherwise(F.col("load_batch")))
        self[table] = df
        return df


def resolve_order_rows(store: TableStore, feed: DataFrame, pending: list[int], folder: str,
                       parents: dict[str, TableStore] | None = None) -> DataFrame:
    """Order candidates of the pending batches, kept in ``folder`` for both tables that are loaded from them."""
    rows = feed.filter(F.col("load_batch").isin(pending))
    order_candidates(rows, _Tables(store, pending, parents)).select(*RESOLVED_ORDER_ROWS).write.parquet(folder, compression=COMPRESSION)
    return store.spark.read.parquet(folder)


def load_table(store: TableStore, table: str, feed: DataFrame, pending: list[int], on_error: str,
               parents: dict[str, TableStore] | None = None,
               extra: list[tuple[str, DataFrame, dict]] | None = None) -> None:
    """Load one table for the pending batches and commit it with its quarantine.

    ``parents`` names another store for some parent tables (a stream reads
    users and products from the batch-loaded store).  ``extra`` tables are
    written and committed in the same ledger entry.
    """
    spark = store.spark
    feed = feed.filter(F.col("load_batch").isin(pending))
    tagged = BUILDERS[table](feed, _Tables(store, pending, parents), store.read(table))
    if "_copy" not in tagged.columns:
        tagged = tagged.withColumn("_copy", F.lit(0))
    # Materialize once: counts, quarantine and ids all read the staged rows.
    with store.scratch(table) as scratch:
        tagged.write.parquet(scratch, compression=COMPRESSION)
        _store_staged(store, table, spark.read.parquet(scratch), pending, on_error, extra or [])


def _store_staged(store: TableStore, table: str, staged: DataFrame, pending: list[int], on_error: str,
                  extra: list[tuple[str, DataFrame, dict]]) -> None:
    """Count, number and commit the rows of one table, whose fate is known."""
    id_col = OPERATIONAL_ID[table]
    batch_col, line_col = ID_ORDER[table][:2]
    # One small aggregation gives the per-batch report and the id buckets.
    is_stored = F.col("_fate") == STORED
    bucket = F.floor(F.coalesce(F.col(line_col), F.col("_src_line")) / F.lit(BUCKET_LINES))
    counts = {b: [0, 0] for b in pending}
    buckets: dict[tuple, int] = {}
    for r in (staged.groupBy("load_batch", bucket.alias("_blk"))
              .agg(F.sum(F.when(is_stored, 1).otherwise(0)).alias("ins"),
                   F.countDistinct(F.when(~is_stored, F.col("_src_line"))).alias("rej"))
              .collect()):
        counts[r.load_batch][0] += int(r.ins)
        counts[r.load_batch][1] += int(r.rej)
        if r.ins:
            buckets[(r.load_batch, r._blk)] = int(r.ins)
    rejected_total = sum(c[1] for c in counts.values())
    if on_error == "fail" and rejected_total:
        raise LoadRejected(f"{table}: {rejected_total} rejected feed rows; rerun with on_error='quarantine' "
                           f"to load the rest and list them")
    offsets = offsets_from_counts(store.spark, buckets, store.last_id(table) + 1)
    stored = number_rows(staged.filter(is_stored), offsets, batch_col, line_col, ID_ORDER[table], id_col)
    path = store.write(table, stored)
    commits = [(table, path, {b: tuple(c) for b, c in counts.items()})]
    if rejected_total:
        q = (staged.filter(~is_stored)
             .groupBy(F.col("_src_line").alias("line_no"), "load_batch").agg(F.min("_rule").alias("rule"))
             .select(F.lit(TABLE_FEED[table]).alias("feed"), "line_no", "load_batch",
                     F.lit(table).alias("table_name"), "rule"))
        commits.insert(0, ("quarantine", store.write("quarantine", q), {max(pending): (0, 0)}))
    for name, df, marks in extra:
        commits.insert(0, (name, store.write(name, df), marks))
    store.commit_many(commits)


def load_operational(
    spark: SparkSession,
    feeds: dict[str, DataFrame] | str,
    root: str,
    on_error: str = "quarantine",
    through_batch: int | None = None,
    not_yet: tuple[int, ...] = (),
    tables: list[str] | None = None,
) -> DataFrame:
    """Load all feed batches not yet loaded into the operational store at ``root``.

    ``feeds`` is a folder of feed tables or a dict of feed DataFrames.  With
    ``through_batch`` only batches up to it are loaded (a weekly run), and batches in ``not_yet`` wait.  A batch that
    was missing in earlier runs is loaded whenever it arrives, after what is stored by then.  With ``tables`` only these
    and the tables they refer to are loaded; later runs load the others with the same rows and ids.
    Returns (load_batch, table_name, inserted_rows, rejected_rows) for every
    batch present in the feeds and every table, from the commit ledger.
    """
    if on_error not in ("fail", "quarantine"):
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    if isinstance(feeds, str):
        feeds = read_feeds(spark, feeds)
    store = operational_store(spark, root)
    batches = feed_batches(feeds)
    if through_batch is not None:
        batches = [b for b in batches if b <= through_batch]
    batches = [b for b in batches if b not in not_yet]

    def missing(table: str) -> list[int]:
        return sorted(set(batches) - store.committed_batches(table))

    feeds_of = {table: feeds[feed] for table, feed in TABLE_FEED.items()}

    with store.scratch("order_rows") as scratch:
        def one(table: str) -> None:
            pending = missing(table)
            if table == "orders" and pending and pending == missing("order_details"):  # both tables read the rows resolved here
                feeds_of["orders"] = feeds_of["order_details"] = resolve_order_rows(store, feeds_of[table], pending, scratch)
            if pending:
                load_table(store, table, feeds_of[table], pending, on_error)

        run_levels(levels(DEPENDS, with_parents(tables or TABLE_ORDER)), one)
    return batch_report(store, batches)


def run_levels(groups: list[list[str]], work: Callable[[str], None], threads: int = 8) -> None:
    """Run ``work`` for every table, level by level, tables of a level concurrently.

    Spark schedules the concurrent jobs on the same executors; a failure in
    any table stops the run after its level, with earlier commits kept.
    """
    with ThreadPoolExecutor(max_workers=threads) as pool:
        for group in groups:
            for f in [pool.submit(work, t) for t in group]:
                f.result()


def batch_report(store: TableStore, batches: list[int] | None = None) -> DataFrame:
    """Inserted and rejected rows per (batch, table) as recorded by the commits."""
    led = store.ledger_frame().filter(F.col("table_name").isin(TABLE_ORDER))
    if batches is not None:
        led = led.filter(F.col("load_batch").isin(batches))
    return (led.groupBy("load_batch", "table_name")
            .agg(F.sum("inserted_rows").cast("long").alias("inserted_rows"),
                 F.sum("rejected_rows").cast("long").alias("rejected_rows")))
