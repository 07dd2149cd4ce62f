"""The set-based load equals a row-at-a-time batch-by-batch run on the shipped data."""

import os

import pytest

from brewlake.plans import tables
from brewlake.plans.operational import load_operational, operational_store
from brewlake.schemas import FEEDS
from brewlake.sources.feeds import read_feeds
from reference_load import run


def _spark_tables(op):
    return {
        "users": tables.users(op), "user_profiles": tables.user_profiles(op), "categories": tables.categories(op),
        "flavor_profiles": tables.flavor_profiles(op), "origins": tables.origins(op), "roles": tables.roles(op),
        "products": tables.products(op), "suppliers": tables.suppliers(op).select("name", "supplier_line"),
        "orders": tables.orders(op), "order_details": tables.order_details(op),
        "product_suppliers": tables.product_suppliers(op), "reviews": tables.reviews(op),
        "wishlists": tables.wishlists(op), "wishlist_items": tables.wishlist_items(op),
        "product_views": tables.product_views(op), "user_roles": tables.user_roles(op),
        "quarantine": tables.quarantine(op).select("feed", "line_no"),
    }


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_load_matches_reference(spark, data_dir, scratch, folder):
    path = os.path.join(data_dir, folder)
    if not os.path.exists(os.path.join(path, "shop_users.parquet")):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)
    feeds = read_feeds(spark, path)
    load_operational(spark, feeds, scratch)
    op = operational_store(spark, scratch)
    want = run({f: [r.asDict() for r in feeds[f].collect()] for f in FEEDS})
    got = _spark_tables(op)
    for name, df in got.items():
        g = sorted((tuple(r) for r in df.collect()), key=_key)
        w = sorted(want[name], key=_key)
        assert g == w, name
