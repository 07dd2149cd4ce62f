"""Feed-load rules on small hand-built feeds (all values are made up for the tests)."""

from pyspark.sql import functions as F

from brewlake.plans import tables
from brewlake.plans.operational import batch_report, load_operational, operational_store, order_candidates
from feeds import make_feeds, user


def product(line, batch, name, category="Tea", price="10.00", stock="5"):
    return (line, batch, name, "desc", price, stock, category, None, None, "2024-01-01 00:00:00",
            "2024-01-01 00:00:00")


def order(line, batch, username, date, product_name, qty="1", price="10.00", total="10.00", status="paid"):
    return (line, batch, username, date, status, total, "1 Road\nTown", "card", product_name, qty, price)


ROWS = {
    "shop_users": [
        user(1, 1, "ann", "ann@x.test"),
        user(2, 1, "ann", "ann@x.test"),                       # exact repeat: one user
        user(3, 1, "cle", "clash@x.test", password="p1"),
        user(4, 1, "cle", "clash@x.test", password="p2"),      # clash: both rejected
        user(5, 1, "bob", "not-an-email"),                     # silently dropped
        user(6, 1, "dan", "dan@x.test", created="abc"),        # rejected
        user(7, 2, "ann", "ann@x.test", password="new"),       # stored earlier: skipped
        user(8, 2, "cle", "clash@x.test", password="p3"),      # stored now
        user(9, 2, "dan", "dan@x.test"),                       # stored now
        user(10, 1, "twin", "twin1@x.test"),
        user(11, 1, "twin", "twin2@x.test"),                   # namesake of twin1
    ],
    "categories": [(1, 1, "Tea", "Leaves")],
    "products": [product(1, 1, "Green"), product(2, 1, "Green", price="12.50"), product(3, 1, "Black"),
                 product(4, 2, "Green", price="99.00")],      # name stored earlier: skipped
    "product_views": [
        (1, 1, "ann", "Black", "2024-01-02 00:00:00"),
        (1, 1, "ann", "Black", "2024-01-02 00:00:00"),         # re-delivered copy: loads too
        (2, 1, "ann", "Black", "2024-01-03 00:00:00"),
        (3, 2, "ann", "Black", "2024-01-09 00:00:00"),         # pair stored by batch 1: skipped
        (4, 2, "ann", "Black", "bad time"),                    # skipped before its time is checked
        (5, 2, "dan", "Black", "bad time"),                    # new pair: rejected
        (6, 1, "anonymous", "Black", "2024-01-02 00:00:00"),   # unknown user: dropped
        (7, 1, "twin", "Black", "2024-01-02 00:00:00"),        # namesakes fan out
    ],
    "order_rows": [
        order(1, 1, "ann", "2024-01-05 10:00:00.7", "Green", qty="2", total="45.00"),
        order(2, 1, "ann", "2024-01-05 10:00:00.1", "Black", qty="3", total="99.99", status="other"),
        order(3, 1, "ann", "2024-01-05 10:00:00", "Green", qty="7"),   # (order, product) exists: first wins
        order(4, 2, "ann", "2024-01-05 10:00:00", "Black", qty="9"),   # existing order, existing line
        order(5, 1, "twin", "2024-01-06 10:00:00", "Black"),           # two users named twin: rejected
        order(6, 1, "ghost", "2024-01-06 10:00:00", "Black"),          # unknown user, known product: rejected
        order(7, 1, "ghost", "2024-01-06 10:00:00", "Nothing"),        # unknown user and product: dropped
        order(8, 1, "ann", "2024-01-07 10:00:00", "Nothing"),          # header without lines
        order(9, 1, "ann", "2024-01-08 10:00:00", "Black", qty="x"),   # bad quantity: rejected
    ],
}


def _load(spark, scratch, **kw):
    feeds = make_feeds(spark, ROWS)
    load_operational(spark, feeds, scratch, **kw)
    return operational_store(spark, scratch)


def test_users_keep_first_batch_and_reject_clashes(spark, scratch):
    op = _load(spark, scratch)
    got = {r.email: (r.username, r.password) for r in tables.users(op).collect()}
    assert got == {"ann@x.test": ("ann", "pw-made-up"), "clash@x.test": ("cle", "p3"),
                   "dan@x.test": ("dan", "pw-made-up"), "twin1@x.test": ("twin", "pw-made-up"),
                   "twin2@x.test": ("twin", "pw-made-up")}
    q = {(r.feed, r.line_no) for r in tables.quarantine(op).collect()}
    assert {("shop_users", 3), ("shop_users", 4), ("shop_users", 6)} <= q
    assert ("shop_users", 5) not in q and ("shop_users", 7) not in q


def test_products_skip_names_stored_earlier_but_keep_namesakes(spark, scratch):
    op = _load(spark, scratch)
    got = sorted((r.product_line, r.name, str(r.price), r.category_name) for r in tables.products(op).collect())
    assert got == [(1, "Green", "10.00", "Tea"), (2, "Green", "12.50", "Tea"), (3, "Black", "10.00", "Tea")]


def test_views_guard_pairs_by_earlier_batches_only(spark, scratch):
    op = _load(spark, scratch)
    views = tables.product_views(op).collect()
    assert sorted((r.view_line, r.email) for r in views) == [
        (1, "ann@x.test"), (1, "ann@x.test"), (2, "ann@x.test"), (7, "twin1@x.test"), (7, "twin2@x.test")]
    q = {(r.feed, r.line_no) for r in tables.quarantine(op).collect()}
    assert ("product_views", 5) in q and ("product_views", 4) not in q


def test_orders_split_into_headers_and_first_lines(spark, scratch):
    op = _load(spark, scratch)
    heads = {(r.email, str(r.order_date)): (r.status, str(r.total_amount)) for r in tables.orders(op).collect()}
    assert heads == {("ann@x.test", "2024-01-05 10:00:00"): ("paid", "45.00"),
                     ("ann@x.test", "2024-01-07 10:00:00"): ("paid", "10.00")}
    lines = sorted((str(r.order_date), r.product_line, r.quantity) for r in tables.order_details(op).collect())
    # Green has two namesake products: the line fans out to both.
    assert lines == [("2024-01-05 10:00:00", 1, 2), ("2024-01-05 10:00:00", 2, 2), ("2024-01-05 10:00:00", 3, 3)]
    q = {(r.feed, r.line_no) for r in tables.quarantine(op).collect()}
    assert {("order_rows", 5), ("order_rows", 6), ("order_rows", 9)} <= q
    assert ("order_rows", 7) not in q


def test_rerun_inserts_nothing_and_split_runs_match_one_run(spark, scratch):
    feeds = make_feeds(spark, ROWS)
    once = scratch + "-once"
    load_operational(spark, feeds, once)
    again = load_operational(spark, feeds, once)
    assert again.agg(F.sum("inserted_rows")).first()[0] > 0  # the report keeps the first run's counts
    before = {t: operational_store(spark, once).read(t).count() for t in ("users", "orders", "product_views")}
    load_operational(spark, feeds, once)
    after = {t: operational_store(spark, once).read(t).count() for t in before}
    assert before == after
    split = scratch + "-split"
    load_operational(spark, feeds, split, through_batch=1)
    load_operational(spark, feeds, split)
    a, b = operational_store(spark, once), operational_store(spark, split)
    for view in (tables.users, tables.orders, tables.order_details, tables.product_views, tables.quarantine):
        assert sorted(view(a).collect()) == sorted(view(b).collect())
    report = {(r.load_batch, r.table_name): r.inserted_rows for r in batch_report(b).collect()}
    assert report[(1, "users")] == 3 and report[(2, "users")] == 2


def test_fail_mode_stops_before_writing_a_table_with_rejects(spark, scratch):
    import pytest

    from brewlake.plans.operational import LoadRejected

    with pytest.raises(LoadRejected):
        _load(spark, scratch, on_error="fail")
    assert operational_store(spark, scratch).read("users").count() == 0


def test_the_first_surviving_row_supplies_the_order_header(spark, scratch):
    at = "2024-01-09 10:00:00"
    feeds = make_feeds(spark, {**ROWS, "order_rows": [
        order(1, 1, "ann", at, "Black", qty="x", status="rejected"),    # known product: its quantity is checked
        order(2, 1, "ann", at, "Nothing", qty="x", status="unknown"),   # unknown product: survives
        order(3, 1, "ann", at, "Black", status="third"),
        order(4, 1, "ann", at, "Green", status="fourth"),
        order(5, 2, "ann", at, "Black", status="later"),
    ]})
    load_operational(spark, feeds, scratch)
    op = operational_store(spark, scratch)
    assert [r.status for r in tables.orders(op).collect()] == ["unknown"]
    rows = order_candidates(feeds["order_rows"], {t: op.read(t) for t in ("users", "products")})
    # The texts stay behind in rows that can't supply them.
    assert {r.line_no: r._header.status for r in rows.collect() if r._header} == {1: "rejected", 2: "unknown", 3: "third"}
