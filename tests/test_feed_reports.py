"""Feed profile reports against their reference SQL run by DuckDB."""

import os

import duckdb

from brewlake.plans.reports import (
    DUPLICATE_DELIVERIES_SQL,
    EVENT_TIME,
    LATE_ARRIVALS_SQL,
    duplicate_deliveries,
    late_arrivals_report,
)
from brewlake.schemas import FEEDS
from brewlake.sources.feeds import read_feeds


def _duck(path, sql):
    con = duckdb.connect()
    for f in FEEDS:
        con.execute(f"CREATE VIEW {f} AS SELECT * FROM read_parquet('{os.path.join(path, f + '.parquet')}')")
    return sorted(tuple(int(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else x for x in r)
                  for r in con.execute(sql).fetchall())


def test_late_arrivals_match_sql(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        path = os.path.join(data_dir, folder)
        got = sorted(tuple(r) for r in late_arrivals_report(read_feeds(spark, path, list(EVENT_TIME))).collect())
        assert got == _duck(path, LATE_ARRIVALS_SQL)


def test_duplicate_deliveries_match_sql(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        path = os.path.join(data_dir, folder)
        got = sorted(tuple(r) for r in duplicate_deliveries(read_feeds(spark, path)).collect())
        assert got == _duck(path, DUPLICATE_DELIVERIES_SQL)
