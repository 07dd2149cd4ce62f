from feeds import make_feeds, user

from brewlake import queries
from brewlake.plans import state
from brewlake.plans.operational import TABLE_ORDER
from brewlake.plans.warehouse import WAREHOUSE_ORDER


def deliver(spark, folder):
    rows = {
        "shop_users": [user(1, 1, "ann", "ann@x.test")],
        "reference_names": [(1, 1, "roles", "staff")],
        "user_roles": [(1, 1, "ann", "staff")],
        "products": [(1, 1, "tea", "leaves", "2.50", "7", "Tea", None, None, "2024-01-01 00:00:00", "2024-01-01 00:00:00")],
        "order_rows": [(1, 1, "ann", "2024-01-02 00:00:00", "paid", "5.00", "Street 1", "card", "tea", "2", "2.50")],
        "reviews": [(1, 1, "tea", "ann", "5", "good", "2024-01-02 10:00:00")],
    }
    for feed, df in make_feeds(spark, rows).items():
        df.write.parquet(f"{folder}/{feed}.parquet")


def test_a_report_loads_only_the_tables_it_needs(spark, scratch):
    deliver(spark, scratch)
    loaded = lambda load: {c.table_name for c in load(spark, scratch, tables=[]).ledger()}
    assert [r.role_name for r in queries.load_user_roles(spark, scratch).collect()] == ["staff"]
    assert loaded(state.operational) == {"users", "roles", "user_roles"}
    assert [r.review_count for r in queries.product_review_summary(spark, scratch).collect()] == [1]
    assert not loaded(state.operational) & {"orders", "product_views", "suppliers"}
    assert queries.fact_reviews(spark, scratch).count() == 1
    assert not loaded(state.operational) & {"product_views", "suppliers", "wishlists"}
    assert "fact_orders" not in loaded(state.warehouse)
    report = {r.table_name: r.inserted_rows for r in queries.load_warehouse(spark, scratch).collect()}
    assert set(report) == set(WAREHOUSE_ORDER) and report["fact_reviews"] == report["fact_orders"] == 1
    assert loaded(state.operational) >= set(TABLE_ORDER)


def test_a_calendar_of_order_days_needs_no_order_lines(spark, scratch):
    deliver(spark, scratch)
    assert queries.fact_reviews(spark, scratch).count() == 1
    assert "order_details" not in {c.table_name for c in state.operational(spark, scratch, tables=[]).ledger()}
    assert [r.total_items for r in queries.fact_orders(spark, scratch).collect()] == [2]  # the lines follow when they are read
