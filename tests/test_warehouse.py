"""Warehouse load rules and the weekly refresh (feeds made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from brewlake.operators.integrity import ConstraintViolation
from brewlake.plans import tables
from brewlake.plans.maintenance import audit_foreign_keys, audit_unique_keys, erase_users
from brewlake.plans.operational import load_operational, operational_store
from brewlake.plans.refresh import refresh
from brewlake.plans.warehouse import load_order_lines, load_warehouse, warehouse_store
from feeds import make_feeds
from test_operational import ROWS, order

WEEKLY_ROWS = dict(ROWS)
WEEKLY_ROWS["order_rows"] = ROWS["order_rows"] + [
    order(20, 2, "ann", "2024-01-07 10:00:00", "Black", qty="4"),      # first line of a header-only order
    order(21, 1, "dan", "2024-01-10 10:00:00", "Black", qty="1"),      # dan is stored in batch 2: rejected
    order(22, 2, "dan", "2024-01-10 10:00:00", "Black", qty="2"),
    order(23, 3, "dan", "2024-01-10 10:00:00", "Green", qty="5"),      # later line: not in the first week
]


def test_warehouse_load_is_insert_only_and_consistent(spark, scratch):
    feeds = make_feeds(spark, ROWS)
    load_operational(spark, feeds, scratch + "/op")
    op = operational_store(spark, scratch + "/op")
    first = {r.table_name: (r.inserted_rows, r.rejected_rows)
             for r in load_warehouse(spark, op, scratch + "/wh").collect()}
    wh = warehouse_store(spark, scratch + "/wh")
    facts = {str(r.order_date): r.total_items for r in tables.fact_orders(wh).collect()}
    assert facts == {"2024-01-05 10:00:00": 7}
    assert first["fact_orders"] == (1, 1)          # the order without lines is refused
    assert first["dim_dates"][0] == 2
    second = {r.table_name: (r.inserted_rows, r.rejected_rows)
              for r in load_warehouse(spark, op, scratch + "/wh").collect()}
    assert all(v[0] == 0 for v in second.values()) and second["fact_orders"] == (0, 1)
    assert audit_foreign_keys(wh).agg(F.sum("orphans")).first()[0] == 0
    assert audit_unique_keys(op).agg(F.sum("violations")).first()[0] == 0


def test_catch_up_refresh_equals_week_by_week(spark, scratch):
    feeds = make_feeds(spark, WEEKLY_ROWS)
    for week in (1, 2, 3):
        refresh(spark, feeds, scratch + "/w-op", scratch + "/w-wh", through_batch=week)
    _, caught_up = refresh(spark, feeds, scratch + "/c-op", scratch + "/c-wh")
    weekly = warehouse_store(spark, scratch + "/w-wh")
    got = sorted(tuple(r) for r in tables.fact_orders(caught_up).collect())
    assert got == sorted(tuple(r) for r in tables.fact_orders(weekly).collect())
    items = {(r.email, str(r.order_date)): r.total_items for r in tables.fact_orders(weekly).collect()}
    assert items[("dan@x.test", "2024-01-10 10:00:00")] == 2
    assert items[("ann@x.test", "2024-01-07 10:00:00")] == 4


@pytest.fixture()
def shop(spark, scratch):
    """An operational store and a warehouse with two buyers, one of whom owns rows in every table."""
    rows = {**WEEKLY_ROWS,
            "product_views": [(1, 1, "ann", "Black", "2024-01-05 09:00:00"), (2, 2, "dan", "Black", "2024-01-05 09:00:00")],
            "user_profiles": [(1, 1, "ann", "Ann", "A", "1", "Road"), (2, 2, "dan", "Dan", "D", "2", "Road")],
            "reviews": [(1, 1, "Black", "ann", "5", "good", "2024-01-05 12:00:00"), (2, 2, "Black", "dan", "4", "fine", "2024-01-05 12:00:00")],
            "wishlist_rows": [(1, 1, "ann", "2024-01-05 00:00:00", "Black"), (2, 2, "dan", "2024-01-05 00:00:00", "Black")]}
    load_operational(spark, make_feeds(spark, rows), scratch + "/op")
    op = operational_store(spark, scratch + "/op")
    load_warehouse(spark, op, scratch + "/wh")
    return op, warehouse_store(spark, scratch + "/wh")


def test_order_lines_add_up_to_the_order_fact(spark, scratch, shop):
    op, wh = shop
    added = load_order_lines(op, wh)
    lines = tables.fact_order_lines(wh).collect()
    assert len(lines) == added == op.read("order_details").count()
    assert all(r.line_amount == r.price * r.quantity for r in lines)
    items = {}
    for r in lines:
        assert r.order_date_id == int(r.order_date.strftime("%Y%m%d"))
        items[r.email, r.order_date] = items.get((r.email, r.order_date), 0) + r.quantity
    assert items == {(r.email, r.order_date): r.total_items for r in tables.fact_orders(wh).collect()}
    assert load_order_lines(op, wh) == 0
    other = warehouse_store(spark, scratch + "/other")
    for table in ("fact_orders", "dim_products", "dim_dates"):
        rows = wh.read(table)
        rows = rows.withColumn("total_items", F.col("total_items") + 1) if table == "fact_orders" else rows
        other.commit(table, other.write(table, rows), {1: (0, 0)})
    with pytest.raises(ConstraintViolation):
        load_order_lines(op, other)
    assert not other.paths("fact_order_lines")


def test_erased_users_leave_no_trace_and_stay_away(spark, scratch, shop):
    op, wh = shop
    load_order_lines(op, wh)
    report = {r.table_name: (r.rows_before, r.rows_deleted) for r in erase_users(wh, scratch + "/erased", ["ann@x.test"]).collect()}
    after = warehouse_store(spark, scratch + "/erased")
    ann = {r.user_id for r in wh.read("dim_users").filter("email = 'ann@x.test'").collect()}
    touched = {t for t, (_, deleted) in report.items() if deleted}
    assert touched == {"dim_users", "dim_user_profiles", "fact_orders", "fact_reviews", "fact_product_views", "dim_wishlists",
                       "fact_wishlist_items"}
    for table, (before, deleted) in report.items():
        kept = after.read(table)
        assert kept.count() == before - deleted and set(kept.collect()) <= set(wh.read(table).collect())
        assert "user_id" not in kept.columns or not ann & {r.user_id for r in kept.collect()}
    orders = {r.order_id for r in after.read("fact_orders").collect()}
    assert {r.order_id for r in after.read("fact_order_lines").collect()} == orders
    assert audit_foreign_keys(after).agg(F.sum("orphans")).first()[0] == 0
    # The operational tables still hold the user; neither the next load nor a repeated erasure changes anything.
    assert all(r.inserted_rows == 0 for r in load_warehouse(spark, op, scratch + "/erased").collect())
    again = erase_users(warehouse_store(spark, scratch + "/erased"), scratch + "/again", ["ann@x.test"])
    assert again.agg(F.sum("rows_deleted")).first()[0] == 0
    assert all(r.inserted_rows == 0 for r in load_warehouse(spark, op, scratch + "/again").collect())
