"""Loading CSV deliveries gives the tables that the feed tables give (rows made up for the tests)."""

import os
import tempfile

import pytest

from brewlake.plans import tables
from brewlake.plans.deliveries import load_operational_csv
from brewlake.plans.operational import load_operational, operational_store
from brewlake.schemas import FEED_COLUMNS
from brewlake.sources.feeds import CSV_FEEDS, NAME_LISTS
from feeds import make_feeds, user
from test_operational import ROWS

ROWS = {**ROWS, "shop_users": ROWS["shop_users"] + [
    user(900, 3, 'Quote "Q", \\ and\nline', "odd@x.test"), user(901, 3, "", "empty@x.test"), user(902, 3, None, "none@x.test")],
        "reference_names": [(1, 1, "roles", "buyer"), (2, 1, "origins", "Peru"), (3, 2, "roles", "editor"), (4, 2, "flavor_profiles", None)],
        "user_roles": [(1, 1, "ann", "buyer"), (2, 2, "ann", "editor"), (3, 2, "ann", "nobody")]}


def field(value):
    return "" if value is None else '"' + value.replace('"', '""') + '"'


def deliver(rows, per_file):
    """Write the rows as CSV files of at most ``per_file`` rows and return their folder."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for feed in CSV_FEEDS:
        os.makedirs(f"{folder}/{feed}/load_batch=1")
        of = (sorted(r[:2] + r[3:] for r in rows["reference_names"] if r[2] == feed) if feed in NAME_LISTS
              else sorted(rows.get(feed, []), key=lambda r: r[:2]))
        header = ",".join(f"column {i}" for i in range(1 if feed in NAME_LISTS else len(FEED_COLUMNS[feed]))) + "\n"
        with open(f"{folder}/{feed}/load_batch=1/none.csv", "w") as fh:
            fh.write(header)
        for batch in {r[1] for r in of}:
            week = [r[2:] for r in of if r[1] == batch]
            os.makedirs(f"{folder}/{feed}/load_batch={batch}", exist_ok=True)
            for at in range(0, len(week), per_file):
                with open(f"{folder}/{feed}/load_batch={batch}/part-{at:04}.csv", "w", newline="") as fh:
                    fh.write(header + "".join(",".join(map(field, r)) + "\n" for r in week[at:at + per_file]))
    return folder


def content(store):
    """Stored rows without their line numbers, which the files don't hold."""
    out = {}
    for name in ("users", "products", "orders", "order_details", "reviews", "roles", "user_roles", "wishlist_items"):
        df = getattr(tables, name)(store)
        out[name] = sorted(map(repr, df.drop(*[c for c in df.columns if c.endswith("_line")]).collect()))
    return out


def test_files_give_the_same_tables_however_they_are_split(spark, scratch):
    expected = {(r.load_batch, r.table_name): (r.inserted_rows, r.rejected_rows)
                for r in load_operational(spark, make_feeds(spark, ROWS), f"{scratch}/tables").collect()}
    wanted = content(operational_store(spark, f"{scratch}/tables"))
    assert any("Quote" in r and "\\" in r for r in wanted["users"])
    for per_file in (1, 100):
        root = f"{scratch}/csv-{per_file}"
        found = load_operational_csv(spark, deliver(ROWS, per_file), root).collect()
        assert {(r.load_batch, r.table_name): (r.inserted_rows, r.rejected_rows) for r in found} == expected
        store = operational_store(spark, root)
        assert content(store) == wanted
        users = [r for r in store.read("users").collect() if r.load_batch == 3]
        text = next(r.text_characters for r in found if (r.load_batch, r.table_name) == (3, "users"))
        assert text == sum(len(u.username + u.email + u.password) for u in users)


def test_a_wrong_number_of_fields_or_a_missing_feed_loads_nothing(spark, scratch):
    for text in ("name,description\nTea\n", "name,description\nTea,leaves,extra\n"):
        folder = deliver(ROWS, 100)
        with open(f"{folder}/categories/load_batch=1/wrong.csv", "w") as fh:
            fh.write(text)
        with pytest.raises(Exception, match="(?i)malformed"):
            load_operational_csv(spark, folder, scratch)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        load_operational_csv(spark, folder, scratch)
    assert not operational_store(spark, scratch).ledger()
