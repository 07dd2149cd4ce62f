"""The stored user history against applying one record after another (all users made up)."""

import datetime as dt
import random
import re

import pytest

from brewlake.plans.history import apply_user_changes
from brewlake.plans.operational import load_operational, operational_store
from brewlake.schemas import USER_VERSIONS
from brewlake.sources.store import TableStore
from feeds import make_feeds, user

OPEN = dt.datetime(9999, 12, 31)
START = dt.datetime(2024, 1, 1)


def records():
    """Twelve users, four of them new in the third week, and records that re-send users stored before."""
    rng = random.Random(6)
    day = lambda: f"2024-01-{rng.randrange(1, 9):02d} 00:00:00"
    rows = []
    for week in range(1, 7):
        new = {1: range(8), 3: range(8, 12)}.get(week, ())
        for k in [*new, *(rng.randrange(8 if week < 4 else 12) for _ in range(50 if week > 1 else 0))]:
            rows.append(user(len(rows), week, f"name{k}" if rng.random() < 0.6 else f"other{k}", f"u{k}@x.test",
                             rng.choice(["pw-a", "pw-b"]), created=day(), updated=day() if k in new or rng.random() < 0.8 else "not a time"))
    return rows


def apply_one_by_one(rows, stored):
    """``stored``: e-mail to (batch, username, password, created, updated) of the users that the load stored."""
    time = lambda t: dt.datetime.fromisoformat(t) if re.match(r"\d{4}-", t) else None
    versions = {}
    for batch in sorted({r[1] for r in rows}):
        changes = sorted((time(r[6]), r[0], r) for r in rows if r[1] == batch and time(r[5]) and time(r[6]) and r[3] in versions)
        for at, _, (_, _, name, email, password, created, _) in changes:
            live = versions[email][-1]
            if at <= live["start"]:
                continue
            if (name, password) == (live["name"], live["password"]):
                live.update(created=time(created), updated=at)
            else:
                live.update(end=at, closed=batch)
                versions[email].append(dict(start=at, end=OPEN, name=name, password=password, created=time(created), updated=at,
                                            opened=batch, closed=None))
        for email, (b, name, password, created, updated) in stored.items():
            if b == batch:
                versions[email] = [dict(start=START, end=OPEN, name=name, password=password, created=created, updated=updated,
                                        opened=b, closed=None)]
    return {(email, v["start"], v["end"], v["end"] == OPEN, v["name"], v["password"], v["created"], v["updated"], v["opened"],
             v["closed"]) for email, all_of in versions.items() for v in all_of}


@pytest.fixture(scope="module")
def loaded(spark):
    from brewlake.session import new_root

    rows = records()
    root = new_root(spark, "test")
    feeds = make_feeds(spark, {"shop_users": rows})
    load_operational(spark, feeds, root)
    op = operational_store(spark, root)
    stored = {r.email: (r.load_batch, r.username, r.password, r.created_at, r.updated_at) for r in op.read("users").collect()}
    return op, feeds["shop_users"], apply_one_by_one(rows, stored)


def found(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_one_pass_equals_applying_each_record(loaded, scratch):
    op, users, expected = loaded
    assert len({e for e, *_ in expected}) == 12 and len(expected) > 40
    assert found(apply_user_changes(op, users, scratch)) == expected


def test_weekly_runs_leave_ended_versions_as_stored(spark, loaded, scratch, monkeypatch):
    op, users, expected = loaded
    closed = []
    for week in range(1, 7):
        if week == 4:  # a run that stops before its commit
            with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
                m.setattr(TableStore, "commit_many", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt()))
                apply_user_changes(op, users, scratch, through_batch=week)
        result = apply_user_changes(op, users, scratch, through_batch=week)
        paths = TableStore(spark, scratch, USER_VERSIONS).paths("closed_versions")
        assert set(closed) < set(paths)  # older files stay as they are
        closed = paths
    assert found(result) == expected
    again = apply_user_changes(op, users, scratch)
    assert found(again) == expected and TableStore(spark, scratch, USER_VERSIONS).paths("closed_versions") == closed
