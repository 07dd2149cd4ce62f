"""Row-at-a-time, batch-by-batch reference of the feed-load rules.

Slow and simple on purpose: it walks every batch in order and every row in
feed order, keeping the stored tables in Python dicts, so the set-based Spark
load can be compared with it on small data.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

WS = "[ \t\n\x0b\f\r]"
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}", re.IGNORECASE | re.ASCII)
TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")
DEC = re.compile(rf"{WS}*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{WS}*")
INT = re.compile(rf"{WS}*[+-]?[0-9]+{WS}*")


def ok_email(s):
    return s is not None and EMAIL.fullmatch(s) is not None


def ts(s):
    if s is None or not TS.fullmatch(s[:19]):
        return None
    try:
        return dt.datetime.strptime(s[:19], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def money(s):
    if s is None or not DEC.fullmatch(s):
        return None
    try:
        v = Decimal(s.strip(" \t\n\x0b\f\r")).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal("1e8") else None


def integer(s):
    if s is None or not INT.fullmatch(s):
        return None
    v = int(s.strip(" \t\n\x0b\f\r"))
    return v if -2**31 <= v < 2**31 else None


def long(s, n):
    return s is not None and len(s) > n


def run(feeds: dict[str, list[dict]]):
    """Stored rows (natural keys) and rejected (feed, line_no) after every batch."""
    by_batch = defaultdict(lambda: defaultdict(list))
    batches = set()
    for feed, rows in feeds.items():
        for r in rows:
            by_batch[r["load_batch"]][feed].append(r)
            batches.add(r["load_batch"])
    users, profiles, cats, flavors, origins, roles = [], [], [], [], [], []
    products, orders, details, suppliers, supplies, reviews = [], [], [], [], [], []
    wishlists, items, views, grants = [], [], [], []
    rejected = set()
    profile_batch, pair_batch = {}, defaultdict(dict)

    def rows(b, feed):
        return sorted(by_batch[b][feed], key=lambda r: r["line_no"])

    def named_users(name, b):
        return [u for u in users if u["username"] == name and u["batch"] <= b]

    def named_products(name, b):
        return [p for p in products if p["name"] == name and p["batch"] <= b]

    def admit(key_space, key, b):
        """True when the key was not stored by an earlier batch."""
        first = pair_batch[key_space].get(key)
        return first is None or first == b

    for b in sorted(batches):
        # users
        stored_emails = {u["email"] for u in users}
        groups = defaultdict(list)
        for r in rows(b, "shop_users"):
            if any(r[c] is None for c in ("username", "email", "password", "created_at", "updated_at")):
                continue
            if not ok_email(r["email"]) or r["email"] in stored_emails:
                continue
            c, u = ts(r["created_at"]), ts(r["updated_at"])
            if c is None or u is None or any(long(r[x], 255) for x in ("username", "email", "password")):
                rejected.add(("shop_users", r["line_no"]))
                continue
            groups[r["email"]].append((r["line_no"], (r["username"], r["password"], c, u)))
        for email, g in groups.items():
            if len({v for _, v in g}) > 1:
                rejected.update(("shop_users", ln) for ln, _ in g)
                continue
            name, pw, c, u = g[0][1]
            users.append({"id": len(users) + 1, "email": email, "username": name, "password": pw, "created_at": c,
                          "updated_at": u, "batch": b, "line": min(ln for ln, _ in g)})
        # profiles
        for r in rows(b, "user_profiles"):
            if any(r[c] is None for c in ("first_name", "last_name", "phone_number", "address")):
                continue
            bad = long(r["phone_number"], 22) or any(long(r[c], 255) for c in ("first_name", "last_name", "address"))
            for u in named_users(r["username"], b):
                if profile_batch.get(u["id"], b) != b:
                    continue
                if bad:
                    rejected.add(("user_profiles", r["line_no"]))
                    continue
                profile_batch[u["id"]] = b
                profiles.append((r["line_no"], u["email"], r["first_name"], r["last_name"], r["phone_number"],
                                 r["address"]))
        # categories
        known = {c["name"] for c in cats}
        new = {}
        for r in rows(b, "categories"):
            if r["name"] is None or r["description"] is None or r["name"] in known:
                continue
            if long(r["name"], 255):
                rejected.add(("categories", r["line_no"]))
                continue
            new.setdefault((r["name"], r["description"]), r["line_no"])
        cats += [{"id": len(cats) + i + 1, "name": n, "description": d, "batch": b} for i, (n, d) in enumerate(new)]
        # flavors, origins (roles later)
        for kind, table, limit in (("flavor_profiles", flavors, 255), ("origins", origins, 255)):
            known = {x["name"] for x in table}
            for r in rows(b, "reference_names"):
                if r["feed"] != kind or r["name"] is None or r["name"] in known:
                    continue
                if long(r["name"], limit):
                    rejected.add(("reference_names", r["line_no"]))
                    continue
                known.add(r["name"])
                table.append({"id": len(table) + 1, "name": r["name"], "batch": b})
        # products
        known = {p["name"] for p in products}
        for r in rows(b, "products"):
            if any(r[c] is None for c in ("name", "description", "price", "stock_quantity", "category_name",
                                          "created_at", "updated_at")) or r["name"] in known:
                continue
            price, stock = money(r["price"]), integer(r["stock_quantity"])
            c, u = ts(r["created_at"]), ts(r["updated_at"])
            if price is None or stock is None or c is None or u is None or long(r["name"], 255):
                rejected.add(("products", r["line_no"]))
                continue
            cat_names = [x["name"] for x in cats if x["name"] == r["category_name"]] or [None]
            org = r["origin_country"] if any(x["name"] == r["origin_country"] for x in origins) else None
            flv = r["flavor_name"] if any(x["name"] == r["flavor_name"] for x in flavors) else None
            for cat in cat_names:
                products.append({"id": len(products) + 1, "name": r["name"], "line": r["line_no"], "batch": b,
                                 "row": (r["line_no"], r["name"], r["description"], price, stock, cat, org, flv, c, u)})
        # orders and details, row by row
        order_ids = {(o["user"], o["date"]): o for o in orders}
        line_keys = {(d["order"], d["product"]) for d in details}
        for r in rows(b, "order_rows"):
            fields = ("username", "order_date", "status", "total_amount", "delivery_address", "payment_method",
                      "order_detail_product_name", "order_detail_quantity", "order_detail_price")
            if any(r[c] is None for c in fields):
                continue
            us = named_users(r["username"], b)
            ps = named_products(r["order_detail_product_name"], b)
            if not us and not ps:
                continue
            d, total = ts(r["order_date"]), money(r["total_amount"])
            q, p = integer(r["order_detail_quantity"]), money(r["order_detail_price"])
            if (len(us) != 1 or d is None or total is None or long(r["status"], 50) or long(r["payment_method"], 50)
                    or long(r["delivery_address"], 255) or (ps and (q is None or p is None))):
                rejected.add(("order_rows", r["line_no"]))
                continue
            key = (us[0]["email"], d)
            if key not in order_ids:
                order_ids[key] = {"user": key[0], "date": d, "row": (key[0], d, r["status"], total,
                                                                       r["delivery_address"], r["payment_method"])}
                orders.append(order_ids[key])
            for prod in ps:
                if (key, prod["id"]) in line_keys:
                    continue
                line_keys.add((key, prod["id"]))
                details.append({"order": key, "product": prod["id"], "row": (key[0], d, prod["line"], q, p)})
        # suppliers
        known = {s["name"] for s in suppliers}
        new = {}
        for r in rows(b, "suppliers"):
            if any(r[c] is None for c in ("name", "contact_name", "phone_number", "address")):
                continue
            if not ok_email(r["email"]) or r["name"] in known:
                continue
            if long(r["phone_number"], 25) or any(long(r[c], 255) for c in ("name", "contact_name", "email", "address")):
                rejected.add(("suppliers", r["line_no"]))
                continue
            vals = (r["name"], r["contact_name"], r["phone_number"], r["email"], r["address"])
            new.setdefault(vals, r["line_no"])
        for vals, ln in new.items():
            suppliers.append({"id": len(suppliers) + 1, "name": vals[0], "line": ln, "batch": b})

        def pairs(space, r, left, right, bad, feed, out, row_of):
            for a in left:
                for c in right:
                    key = (a["id"], c["id"])
                    if not admit(space, key, b):
                        continue
                    if bad:
                        rejected.add((feed, r["line_no"]))
                        continue
                    pair_batch[space][key] = b
                    out.append(row_of(a, c))

        for r in rows(b, "product_suppliers"):
            if r["supply_price"] is None or r["supply_date"] is None:
                continue
            pr, sd = money(r["supply_price"]), ts(r["supply_date"])
            sups = [s for s in suppliers if s["name"] == r["supplier_name"] and s["batch"] <= b]
            pairs("ps", r, named_products(r["product_name"], b), sups, pr is None or sd is None, "product_suppliers",
                  supplies, lambda p, s: (r["line_no"], p["line"], s["line"], pr, sd))
        for r in rows(b, "reviews"):
            if r["rating"] is None or r["comment"] is None or r["review_date"] is None:
                continue
            rt, rd = integer(r["rating"]), ts(r["review_date"])
            bad = rt is None or not 1 <= rt <= 5 or rd is None
            pairs("rv", r, named_products(r["product_name"], b), named_users(r["username"], b), bad, "reviews",
                  reviews, lambda p, u: (r["line_no"], p["line"], u["email"], rt, r["comment"], rd))
        # wishlists and items, row by row
        lists = {w["user"]: w for w in wishlists}
        item_keys = {(i["user"], i["product"]) for i in items}
        for r in rows(b, "wishlist_rows"):
            if r["username"] is None or r["created_at"] is None or r["product_name"] is None:
                continue
            us, ps = named_users(r["username"], b), named_products(r["product_name"], b)
            if not us and not ps:
                continue
            c = ts(r["created_at"])
            if len(us) != 1 or c is None:
                rejected.add(("wishlist_rows", r["line_no"]))
                continue
            owner = us[0]["email"]
            if owner not in lists:
                lists[owner] = {"user": owner, "created_at": c}
                wishlists.append(lists[owner])
            for prod in ps:
                if (owner, prod["id"]) not in item_keys:
                    item_keys.add((owner, prod["id"]))
                    items.append({"user": owner, "product": prod["id"], "row": (owner, prod["line"])})
        for r in rows(b, "product_views"):
            if r["view_date"] is None:
                continue
            vd = ts(r["view_date"])
            pairs("pv", r, named_users(r["username"], b), named_products(r["product_name"], b), vd is None,
                  "product_views", views, lambda u, p: (r["line_no"], u["email"], p["line"], vd))
        known = {x["name"] for x in roles}
        for r in rows(b, "reference_names"):
            if r["feed"] != "roles" or r["name"] is None or r["name"] in known:
                continue
            if long(r["name"], 50):
                rejected.add(("reference_names", r["line_no"]))
                continue
            known.add(r["name"])
            roles.append({"id": len(roles) + 1, "name": r["name"], "batch": b})
        for r in rows(b, "user_roles"):
            if r["role_name"] is None:
                continue
            rs = [x for x in roles if x["name"] == r["role_name"] and x["batch"] <= b]
            pairs("ur", r, named_users(r["username"], b), rs, False, "user_roles", grants,
                  lambda u, x: (r["line_no"], u["email"], x["name"]))

    return {
        "users": [(u["email"], u["username"], u["password"], u["created_at"], u["updated_at"]) for u in users],
        "user_profiles": profiles,
        "categories": [(c["name"], c["description"]) for c in cats],
        "flavor_profiles": [(f["name"],) for f in flavors],
        "origins": [(o["name"],) for o in origins],
        "roles": [(r["name"],) for r in roles],
        "products": [p["row"] for p in products],
        "suppliers": [(s["name"], s["line"]) for s in suppliers],
        "orders": [o["row"] for o in orders],
        "order_details": [d["row"] for d in details],
        "product_suppliers": supplies,
        "reviews": reviews,
        "wishlists": [(w["user"], w["created_at"]) for w in wishlists],
        "wishlist_items": [i["row"] for i in items],
        "product_views": views,
        "user_roles": grants,
        "quarantine": sorted(rejected),
    }
