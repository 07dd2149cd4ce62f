"""Type 2 history against a row-at-a-time reference (values made up for the tests)."""

import datetime as dt
import random

import pytest

from brewlake.operators import history
from brewlake.operators.history import scd2_history

START = dt.datetime(2024, 1, 1)
OPEN = dt.datetime(9999, 12, 31)


def reference(initial, changes):
    out = []
    for key, (name, pw, created, updated) in initial.items():
        versions = [[START, OPEN, name, pw, created, updated]]
        for t, order, (n2, p2, c2) in sorted(((c[1], c[2], (c[3], c[4], c[5])) for c in changes if c[0] == key)):
            live = versions[-1]
            if t <= live[0]:
                continue
            if (n2, p2) != (live[2], live[3]):
                live[1] = t
                versions.append([t, OPEN, n2, p2, c2, t])
            else:
                live[4], live[5] = c2, t
        out += [(key, v[0], v[1], v[1] == OPEN, v[2], v[3], v[4], v[5]) for v in versions]
    return sorted(out)


@pytest.mark.parametrize("at_once", [10_000, 7])
def test_history_matches_sequential_application(spark, monkeypatch, at_once):
    monkeypatch.setattr(history, "FOLD_AT_ONCE", at_once)
    rnd = random.Random(3)
    initial = {k: (f"n{k}", "p0", dt.datetime(2023, 12, 1), dt.datetime(2023, 12, 2)) for k in range(6)}
    changes = []
    for line in range(120):
        k = rnd.randrange(6)
        t = dt.datetime(2024, 1, 1) + dt.timedelta(days=rnd.randrange(0, 6))  # many ties, some at the start
        changes.append((k, t, line, rnd.choice(["n", f"n{k}"]) + "", rnd.choice(["p0", "p1"]),
                        dt.datetime(2023, 1, 1) + dt.timedelta(hours=line)))
    init_df = spark.createDataFrame([(k, *v) for k, v in initial.items()],
                                    "k int, username string, password string, created_at timestamp_ntz, "
                                    "updated_at timestamp_ntz")
    ch_df = spark.createDataFrame([(c[0], c[3], c[4], c[5], c[1], c[2]) for c in changes],
                                  "k int, username string, password string, created_at timestamp_ntz, "
                                  "updated_at timestamp_ntz, line_no int")
    got = scd2_history(init_df, ch_df, "k", ["username", "password"], ["created_at", "updated_at"],
                       "updated_at", ["line_no"], "2024-01-01 00:00:00")
    rows = sorted(tuple(r) for r in got.select("k", "start_date", "end_date", "is_current", "username", "password",
                                               "created_at", "updated_at").collect())
    assert rows == reference(initial, changes)
