"""Reports over the operational tables equal plain Python over the rows of the row-at-a-time load."""

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from brewlake.plans import analysis, reports, tables


def collected(df):
    return [tuple(r) for r in df.collect()]


def totals(pairs):
    out = defaultdict(int)
    for key, value in pairs:
        if key is not None:
            out[key] += value
    return out


def highest_first(sums, k=None):
    return sorted(sums.items(), key=lambda kv: (-kv[1], kv[0]))[:k]


def month(t):
    return t.replace(day=1, hour=0, minute=0, second=0)


def test_top_lists(stored_shop):
    user = {u[0]: u[1] for u in stored_shop.rows["users"]}
    cases = [
        (reports.top_products_sold, totals((x.product.name, x.n) for x in stored_shop.lines)),
        (reports.top_viewed_products, Counter(stored_shop.product[v[2]].name for v in stored_shop.rows["product_views"])),
        (reports.top_wishlisted_products, Counter(stored_shop.product[i[1]].name for i in stored_shop.rows["wishlist_items"])),
        (reports.top_users_by_orders, Counter(user[o[0]] for o in stored_shop.rows["orders"])),
    ]
    for report, sums in cases:
        assert collected(report(stored_shop.op)) == highest_first(sums, 5), report.__name__


def test_revenue_by_product_group(stored_shop):
    for report, group in [(reports.revenue_by_category, "category"), (reports.revenue_by_origin_lines, "origin")]:
        sums = totals((getattr(x.product, group), x.price * x.n) for x in stored_shop.lines)
        assert collected(report(stored_shop.op)) == highest_first(sums), report.__name__
    units = totals((x.product.flavor, x.n) for x in stored_shop.lines)
    sums = totals((x.product.flavor, x.price * x.n) for x in stored_shop.lines)
    assert collected(reports.revenue_by_flavor(stored_shop.op)) == [(f, units[f], r) for f, r in highest_first(sums)]


def test_quarterly_revenue(stored_shop):
    for report, group in [(reports.quarterly_sales_by_origin_lines, "origin"),
                          (reports.quarterly_revenue_by_category, "category")]:
        sums = totals(((getattr(x.product, group), x.at.year, (x.at.month + 2) // 3), x.price * x.n)
                      for x in stored_shop.lines if getattr(x.product, group) is not None)
        want = sorted(((*k, v) for k, v in sums.items()), key=lambda r: (r[1], r[2], -r[3], r[0]))
        assert collected(report(stored_shop.op)) == want, report.__name__


def test_monthly_orders(stored_shop):
    groups, status = defaultdict(list), defaultdict(list)
    for o in stored_shop.rows["orders"]:
        groups[month(o[1])].append(o[3])
        status[month(o[1]), o[2]].append(o[3])
    got = collected(reports.monthly_average_order(stored_shop.op))
    assert [m for m, _ in got] == sorted(groups, reverse=True)
    assert [a for _, a in got] == pytest.approx([float(sum(groups[m])) / len(groups[m]) for m, _ in got])
    assert collected(reports.monthly_orders_by_status(stored_shop.op)) == [(*k, len(v), sum(v)) for k, v in sorted(status.items())]


def test_ratings(stored_shop):
    by_category, by_line = defaultdict(list), defaultdict(list)
    for r in stored_shop.rows["reviews"]:
        by_line[r[1]].append(r[3])
        if stored_shop.product[r[1]].category is not None:
            by_category[stored_shop.product[r[1]].category].append(r[3])
    per_line = {k: (len(v), sum(v) / len(v), *[v.count(i) for i in range(1, 6)]) for k, v in by_line.items()}
    assert {r[0]: r[1:] for r in collected(reports.product_review_summary(stored_shop.op))} == per_line
    got = {r[0]: r[1:] for r in collected(reports.average_rating_by_category(stored_shop.op))}
    assert got == {k: (len(v), sum(v) / len(v)) for k, v in by_category.items()}


def test_orders_against_their_lines(stored_shop):
    sums = totals((x.order, x.price * x.n) for x in stored_shop.lines)
    orders = {(o[0], o[1]): o for o in stored_shop.rows["orders"]}
    without = sorted((o[0], o[1], o[2], o[3]) for k, o in orders.items() if k not in sums)
    assert sorted(collected(reports.orders_without_lines(stored_shop.op))) == without
    differing = sorted((*k, orders[k][3], s, orders[k][3] - s) for k, s in sums.items() if orders[k][3] != s)
    assert sorted(collected(reports.order_total_mismatch(stored_shop.op))) == differing


def test_margin_costs_each_sale_at_the_price_then_valid(stored_shop):
    want = defaultdict(lambda: [0, Decimal(0), 0, Decimal(0), Decimal(0)])
    for x in stored_shop.lines:
        known = [(s[4], s[0], s[3]) for s in stored_shop.rows["product_suppliers"] if s[1] == x.line and s[4] <= x.at]
        w = want[x.product.name]
        w[0] += x.n
        w[1] += x.price * x.n
        if known:
            w[3] += max(known)[2] * x.n
            w[4] += (x.price - max(known)[2]) * x.n
        else:
            w[2] += x.n
    assert {r[0]: list(r[1:]) for r in collected(analysis.margin_by_product(stored_shop.op))} == dict(want)


def test_products_bought_together(stored_shop):
    baskets = defaultdict(set)
    for x in stored_shop.lines:
        baskets[x.order].add(x.product.name)
    single = Counter(n for b in baskets.values() for n in b)
    pairs = Counter((a, b) for names in baskets.values() for a in names for b in names if a < b)
    got = {r[:2]: r[2:] for r in collected(analysis.products_bought_together(stored_shop.op))}
    assert {k: v[:3] for k, v in got.items()} == {(a, b): (n, single[a], single[b]) for (a, b), n in pairs.items()}
    for (a, b), v in got.items():
        assert v[3] == pytest.approx(pairs[a, b] * len(baskets) / (single[a] * single[b]))


def test_retention_by_first_month(stored_shop):
    months = defaultdict(set)
    for o in stored_shop.rows["orders"]:
        months[o[0]].add(o[1].year * 12 + o[1].month - 1)
    size = Counter(min(m) for m in months.values())
    active = Counter((min(m), x - min(m)) for m in months.values() for x in m)
    got = {(r[0].year * 12 + r[0].month - 1, r[1]): r[2:] for r in collected(analysis.buyer_retention_by_cohort(stored_shop.op))}
    assert got == {k: (size[k[0]], n, n / size[k[0]]) for k, n in active.items()}


def test_quarantine_counts_every_rejected_row_once(stored_shop):
    counts = collected(analysis.quarantine_by_rule(stored_shop.op))
    assert totals((r[0], r[3]) for r in counts) == Counter(f for f, _ in stored_shop.rows["quarantine"])
    assert {r[2] for r in counts} <= {"user", "time", "money", "integer", "rating", "length", "email"}
    listed = collected(tables.quarantine(stored_shop.op).filter("rule like '%not a time'").select("line_no"))
    assert sum(r[3] for r in counts if r[2] == "time") == len(listed)


def test_stock_value(stored_shop):
    rows, value = Counter(), defaultdict(Decimal)
    for p in stored_shop.rows["products"]:
        rows[p[5]] += 1
        value[p[5]] += p[3] * p[4]
    got = collected(reports.stock_value_by_category(stored_shop.op))
    assert sorted(got, key=str) == sorted(((c, n, value[c]) for c, n in rows.items()), key=str)
    assert [r[2] for r in got] == sorted(value.values(), reverse=True)


def test_supplies_per_supplier(stored_shop):
    name = {line: n for n, line in stored_shop.rows["suppliers"]}
    delivered = defaultdict(list)
    for s in stored_shop.rows["product_suppliers"]:
        delivered[s[2]].append(s[1])
    want = sorted((s, name[s], len(p), len(set(p))) for s, p in delivered.items())
    assert sorted(collected(reports.products_per_supplier(stored_shop.op))) == want


def test_order_amount_quantiles(stored_shop):
    amounts = defaultdict(list)
    for o in stored_shop.rows["orders"]:
        amounts[month(o[1])].append(o[3])
    at = lambda v, percent: float(sorted(v)[-(-percent * len(v) // 100) - 1])
    want = [(m, len(v), at(v, 50), at(v, 90)) for m, v in sorted(amounts.items())]
    assert collected(reports.approx_order_amount_quantiles(stored_shop.op)) == want


def test_viewers_and_wishes_that_led_to_a_purchase(stored_shop):
    bought, viewers = defaultdict(list), defaultdict(set)
    for x in stored_shop.lines:
        bought[x.order[0], x.product.name].append(x.at)
    for v in stored_shop.rows["product_views"]:
        viewers[stored_shop.product[v[2]].name].add(v[1])
    got = {r[0]: r[1:] for r in collected(reports.view_to_purchase_conversion(stored_shop.op))}
    buyers = {name: sum((u, name) in bought for u in who) for name, who in viewers.items()}
    assert got == {name: (len(who), buyers[name], buyers[name] / len(who)) for name, who in viewers.items()}

    created = dict(stored_shop.rows["wishlists"])
    last = {}
    for x in stored_shop.lines:
        last[x.order[0], x.line] = max(x.at, last.get((x.order[0], x.line), x.at))
    want = Counter((u, line, (u, line) in last and last[u, line] >= created[u]) for u, line in stored_shop.rows["wishlist_items"])
    assert Counter(collected(reports.wishlist_to_purchase(stored_shop.op))) == want
