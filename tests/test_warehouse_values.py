"""Warehouse tables, their reports and the user history equal plain Python over the rows of the row-at-a-time load."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal
from types import SimpleNamespace

import pytest

from brewlake.plans import history, maintenance, reports, tables
from brewlake.plans.operational import operational_store
from brewlake.plans.warehouse import DEFAULT_AS_OF, build_dates, calendar_days, warehouse_store
from reference_load import long, ok_email, ts
from test_history import OPEN, reference


def collected(df):
    return [tuple(r) for r in df.collect()]


def day_id(t):
    return int(t.strftime("%Y%m%d"))


@pytest.fixture(scope="module")
def expected(stored_shop):
    """Rows of the warehouse tables: activity counts on days with an order, and orders count with their lines."""
    rows = stored_shop.rows
    days = {o[1].date() for o in rows["orders"]}
    items = Counter()
    for x in stored_shop.lines:
        items[x.order] += x.n
    has_lines = {x.order for x in stored_shop.lines}
    orders = [SimpleNamespace(email=o[0], at=o[1], status=o[2], total=o[3], items=items[o[0], o[1]], address=o[4], paid_by=o[5])
              for o in rows["orders"] if (o[0], o[1]) in has_lines]
    on_day = lambda table: [(*r[:-1], day_id(r[-1])) for r in rows[table] if r[-1].date() in days]
    lists = dict(on_day("wishlists"))
    return SimpleNamespace(days=days, orders=orders, reviews=on_day("reviews"), supplies=on_day("product_suppliers"),
                           views=on_day("product_views"), lists=lists,
                           items=[(u, p, lists[u]) for u, p in rows["wishlist_items"] if u in lists])


def calendar(days):
    return sorted((day_id(d), d, d.day, d.month, d.year, (d.month + 2) // 3, d.isocalendar().week) for d in days)


def test_dimensions(stored_shop):
    rows, wh = stored_shop.rows, stored_shop.wh
    valid = (dt.datetime.fromisoformat(DEFAULT_AS_OF), OPEN, True)
    sent = {r["line_no"]: r for r in stored_shop.sent["suppliers"]}
    suppliers = [(line, *(sent[line][c] for c in ("name", "contact_name", "phone_number", "email", "address")))
                 for _, line in rows["suppliers"]]
    for view, want in [(tables.dim_users, [(*u, *valid) for u in rows["users"]]), (tables.dim_suppliers, suppliers),
                       (tables.dim_user_profiles, rows["user_profiles"]), (tables.dim_categories, rows["categories"]),
                       (tables.dim_flavor_profiles, rows["flavor_profiles"]), (tables.dim_origins, rows["origins"]),
                       (tables.dim_products, rows["products"])]:
        assert want and Counter(collected(view(wh))) == Counter(want), view.__name__


def test_calendar(spark, stored_shop, expected):
    assert sorted(collected(tables.dim_dates(stored_shop.wh))) == calendar(expected.days)
    dated = [r[-1] for t in ("reviews", "product_suppliers", "product_views", "wishlists") for r in stored_shop.rows[t]]
    every = expected.days | {t.date() for t in dated}
    assert sorted(collected(build_dates(calendar_days(stored_shop.op, "all")))) == calendar(every)
    year_end = spark.createDataFrame([(dt.date(2024, 12, 30),)], "date date")  # in week 1 of the next year
    assert collected(build_dates(year_end)) == [(20241230, dt.date(2024, 12, 30), 30, 12, 2024, 4, 1)]


def test_facts(stored_shop, expected):
    orders = [(o.email, o.at, day_id(o.at), o.status, o.total, o.items, o.address, o.paid_by) for o in expected.orders]
    for view, want in [(tables.fact_orders, orders), (tables.fact_reviews, expected.reviews),
                       (tables.fact_product_suppliers, expected.supplies), (tables.fact_product_views, expected.views),
                       (tables.dim_wishlists, list(expected.lists.items())), (tables.fact_wishlist_items, expected.items)]:
        assert Counter(collected(view(stored_shop.wh))) == Counter(want), view.__name__
    loaded = {"fact_reviews": ("reviews", expected.reviews), "fact_product_suppliers": ("product_suppliers", expected.supplies),
              "fact_product_views": ("product_views", expected.views), "dim_wishlists": ("wishlists", expected.lists),
              "fact_wishlist_items": ("wishlist_items", expected.items)}
    gaps = sorted((t, len(stored_shop.rows[s]), len(r), len(stored_shop.rows[s]) - len(r)) for t, (s, r) in loaded.items())
    assert sorted(collected(reports.calendar_gap_report(stored_shop.op, stored_shop.wh))) == gaps


def grouped(orders, key):
    out = defaultdict(list)
    for o in orders:
        if key(o) is not None:
            out[key(o)].append(o.total)
    return out


def test_reports_over_order_facts(stored_shop, expected):
    wh, orders = stored_shop.wh, expected.orders
    name = {u[0]: u[1] for u in stored_shop.rows["users"]}
    mean = lambda v: float(sum(v)) / len(v)
    assert collected(reports.orders_by_year(wh)) == [
        (y, len(v), pytest.approx(mean(v))) for y, v in sorted(grouped(orders, lambda o: o.at.year).items())]
    assert collected(reports.weekly_sales_by_iso_week(wh)) == [
        (*w, len(v), sum(v)) for w, v in sorted(grouped(orders, lambda o: (o.at.year, o.at.isocalendar().week)).items())]
    paid = sorted(grouped(orders, lambda o: o.paid_by).items(), key=lambda kv: (-sum(kv[1]), kv[0]))
    assert collected(reports.sales_by_payment_method(wh)) == [(p, len(v), sum(v), pytest.approx(mean(v))) for p, v in paid]
    spent = sorted(((n, sum(v)) for n, v in grouped(orders, lambda o: name[o.email]).items()), key=lambda r: (-r[1], r[0]))
    assert collected(reports.top_users_by_spend(wh)) == spent[:5]
    daily = {d: [0, 0, Decimal(0)] for d in expected.days}
    for o in orders:
        daily[o.at.date()] = [a + b for a, b in zip(daily[o.at.date()], (1, o.items, o.total))]
    assert collected(reports.daily_order_summary(wh)) == [(d, *v) for d, v in sorted(daily.items())]


def test_most_reviewed_products(stored_shop, expected):
    ratings = defaultdict(list)
    for r in expected.reviews:
        ratings[stored_shop.product[r[1]].name].append(r[3])
    want = sorted(((n, len(v), sum(v) / len(v)) for n, v in ratings.items()), key=lambda r: (-r[1], r[0]))
    assert collected(reports.top_reviewed_products(stored_shop.wh)) == want[:5]


def test_origin_reports_credit_the_product_numbered_like_the_buyer(stored_shop, expected):
    number = {r.email: r.user_id for r in stored_shop.op.read("users").collect()}
    line = {r.product_id: r.product_line for r in stored_shop.op.read("products").collect()}
    origin = lambda o: stored_shop.product[line[number[o.email]]].origin if number[o.email] in line else None
    total = grouped(expected.orders, origin)
    assert collected(reports.revenue_by_origin(stored_shop.wh)) == sorted(
        ((c, sum(v)) for c, v in total.items()), key=lambda r: (-r[1], r[0]))
    quarter = grouped(expected.orders, lambda o: origin(o) and (origin(o), o.at.year, (o.at.month + 2) // 3))
    assert collected(reports.quarterly_sales_by_origin(stored_shop.wh)) == sorted(
        ((*k, sum(v)) for k, v in quarter.items()), key=lambda r: (r[1], r[2], -r[3], r[0]))


def test_user_versions(stored_shop):
    op = stored_shop.op
    since = {r.email: r.load_batch for r in op.read("users").collect()}
    texts = ("username", "email", "password", "created_at", "updated_at")
    changes = [(r["email"], ts(r["updated_at"]), (r["load_batch"], r["line_no"]), r["username"], r["password"], ts(r["created_at"]))
               for r in stored_shop.sent["shop_users"]
               if all(r[c] is not None for c in texts) and ok_email(r["email"]) and since.get(r["email"], 1 << 30) < r["load_batch"]
               and ts(r["created_at"]) and ts(r["updated_at"]) and not any(long(r[c], 255) for c in texts[:3])]
    versions = reference({u[0]: u[1:] for u in stored_shop.rows["users"]}, changes)
    stored = history.user_history(op, stored_shop.feeds["shop_users"])
    assert sorted(collected(stored.drop("user_id"))) == versions
    live = sorted((v[0], *v[4:], v[1]) for v in versions if v[3])
    assert len(live) == len(since) and sorted(collected(history.current_users(stored))) == live
    of_user = defaultdict(list)
    for v in versions:
        of_user[v[0]].append(v)
    at_order = sorted((o[0], o[1], v[4], v[5], v[1]) for o in stored_shop.rows["orders"] for v in of_user[o[0]] if v[1] <= o[1] < v[2])
    assert sorted(collected(history.user_version_at_order(op, stored))) == at_order


def busiest_user(shop):
    owned = [{r[0] for r in shop.rows["wishlist_items"]}, {r[1] for r in shop.rows["product_views"]}]
    orders = Counter(x.order[0] for x in shop.lines)
    return max(orders, key=lambda u: (sum(u in o for o in owned), orders[u], u))


def test_deleting_a_user_removes_all_they_own(stored_shop, scratch):
    email = busiest_user(stored_shop)
    report = {r[0]: r[1:] for r in collected(maintenance.delete_users_cascade(stored_shop.op, scratch, [email]))}
    after = operational_store(stored_shop.op.spark, scratch)
    for table, (before, deleted) in report.items():
        was, left = (Counter(collected(getattr(tables, table)(s))) for s in (stored_shop.op, after))
        assert left == Counter({r: n for r, n in was.items() if email not in r}), table
        assert (before, deleted) == (was.total(), was.total() - left.total()), table
    assert all(report[t][1] for t in ("users", "orders", "order_details", "wishlists", "wishlist_items", "product_views"))


def test_deleting_a_category_keeps_its_products(stored_shop, scratch):
    name = Counter(p[5] for p in stored_shop.rows["products"] if p[5] is not None).most_common(1)[0][0]
    affected = collected(maintenance.delete_categories_set_null(stored_shop.op, scratch, [name]))
    products = stored_shop.rows["products"]
    assert Counter(affected) == Counter((p[0], p[1], name) for p in products if p[5] == name)
    after = operational_store(stored_shop.op.spark, scratch)
    assert Counter(collected(tables.products(after))) == Counter((*p[:5], None if p[5] == name else p[5], *p[6:]) for p in products)
    assert Counter(collected(tables.categories(after))) == Counter(c for c in stored_shop.rows["categories"] if c[0] != name)


def test_users_with_facts_are_not_deleted(stored_shop, expected, scratch):
    wh, busy = stored_shop.wh, busiest_user(stored_shop)
    facts = {"fact_orders": Counter(o.email for o in expected.orders), "fact_reviews": Counter(r[2] for r in expected.reviews),
             "fact_product_views": Counter(v[1] for v in expected.views), "dim_wishlists": Counter(list(expected.lists))}
    blocked = collected(maintenance.delete_users_restricted(wh, f"{scratch}/busy", [busy]))
    assert sorted(blocked) == sorted((t, busy, n[busy]) for t, n in facts.items() if n[busy])
    assert not warehouse_store(wh.spark, f"{scratch}/busy").ledger()
    idle = [u[0] for u in stored_shop.rows["users"] if not any(n[u[0]] for n in facts.values())][:1]
    if idle:
        assert collected(maintenance.delete_users_restricted(wh, f"{scratch}/idle", idle)) == []
        left = tables.dim_users(warehouse_store(wh.spark, f"{scratch}/idle"))
        assert {r.email for r in left.collect()} == {u[0] for u in stored_shop.rows["users"]} - set(idle)


def test_audits_count_broken_keys_and_references(stored_shop):
    op, wh = stored_shop.op, stored_shop.wh

    def broken(store, **changed):
        return SimpleNamespace(read=lambda t: changed[t](store.read(t)) if t in changed else store.read(t))

    some = [r.user_id for r in op.read("users").orderBy("user_id").limit(3).collect()]
    twice = lambda key, ids: lambda df: df.union(df.filter(df[key].isin(ids)))
    found = {r[:2]: r[2] for r in collected(maintenance.audit_unique_keys(broken(op, users=twice("user_id", some))))}
    assert {k: n for k, n in found.items() if n} == {("users", "email"): 3, ("users", "user_id"): 3}
    found = dict(collected(maintenance.audit_warehouse_keys(broken(wh, dim_users=twice("user_id", some)))))
    assert {t: n for t, n in found.items() if n} == {"dim_users": 3}

    buyers = Counter(r.user_id for r in wh.read("fact_orders").collect())
    gone = buyers.most_common(1)[0][0]
    found = collected(maintenance.audit_foreign_keys(broken(wh, dim_users=lambda df: df.filter(df.user_id != gone))))
    orphans = {child: n for child, parent, n in found if n}
    assert orphans.pop("fact_orders") == buyers[gone]
    for child, n in orphans.items():
        assert n == wh.read(child).filter(f"user_id = {gone}").count()
