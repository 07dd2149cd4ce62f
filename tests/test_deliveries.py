"""Deliveries that come late, in parts or after a delete (all values are made up for the tests)."""

from brewlake.plans import reports
from brewlake.plans.maintenance import delete_users_cascade
from brewlake.plans.operational import load_operational, operational_store
from feeds import make_feeds, user
from test_operational import ROWS, order, product


def test_late_week_is_loaded_and_sees_what_is_stored(spark, scratch):
    feeds = make_feeds(spark, {
        "shop_users": [user(1, 1, "ann", "ann@x.test"), user(2, 2, "bob", "bob@x.test"), user(3, 3, "cat", "cat@x.test")],
        "products": [product(1, 1, "Green")],
        "order_rows": [order(1, 2, "cat", "2024-01-09 10:00:00", "Green")]})
    load_operational(spark, feeds, scratch, not_yet=(2,))
    assert {r.username for r in operational_store(spark, scratch).read("users").collect()} == {"ann", "cat"}
    load_operational(spark, feeds, scratch)
    store = operational_store(spark, scratch)
    assert {r.username: r.user_id for r in store.read("users").collect()} == {"ann": 1, "cat": 2, "bob": 3}
    assert store.read("orders").count() == store.read("order_details").count() == 1
    load_operational(spark, feeds, scratch)
    assert operational_store(spark, scratch).read("users").count() == 3


def test_deleted_users_stay_deleted_and_ids_are_never_given_twice(spark, scratch):
    rows = [user(1, 1, "ann", "ann@x.test"), user(2, 1, "test", "a@inbox.test")]
    load_operational(spark, make_feeds(spark, {"shop_users": rows}), f"{scratch}/a")
    deleted = delete_users_cascade(operational_store(spark, f"{scratch}/a"), f"{scratch}/b").collect()
    assert {r.table_name: r.rows_deleted for r in deleted}["users"] == 1
    later = make_feeds(spark, {"shop_users": [*rows, user(3, 2, "bob", "bob@x.test")]})
    load_operational(spark, later, f"{scratch}/b")
    users = operational_store(spark, f"{scratch}/b").read("users").collect()
    assert {r.username: r.user_id for r in users} == {"ann": 1, "bob": 3}


def test_commits_made_together_appear_at_once_or_not_at_all(spark, scratch):
    load_operational(spark, make_feeds(spark, ROWS), f"{scratch}/op")
    store = operational_store(spark, f"{scratch}/op")
    users = store.read("users")
    before = users.count()
    try:
        with store.together():
            store.commit("users", store.write("users", users), {9: (before, 0)})
            assert store.read("users").count() == 2 * before
            assert operational_store(spark, f"{scratch}/op").read("users").count() == before
            raise InterruptedError
    except InterruptedError:
        pass
    assert store.read("users").count() == before


def test_small_groups_of_viewers_are_counted_exactly(spark, scratch):
    people = [user(i, 1, f"u{i}", f"u{i}@x.test") for i in range(1, 21)]
    products = [product(i, 1, f"p{i}") for i in range(5, 21)]
    views = [(100 * i + k, 1, f"u{k}", f"p{i}", "2024-01-02 00:00:00") for i in range(5, 21) for k in range(1, i + 1)]
    load_operational(spark, make_feeds(spark, {"shop_users": people, "products": products, "product_views": views}), scratch)
    found = reports.approx_unique_viewers_by_product(operational_store(spark, scratch)).collect()
    assert {r.product_line: round(r.unique_viewers) for r in found} == {i: i for i in range(5, 21)}
