"""Small hand-built feeds for the tests.

All names, e-mails and passwords here are made up for the tests.
"""

from brewlake.schemas import FEED_COLUMNS, FEEDS, feed_schema


def make_feeds(spark, rows: dict[str, list[tuple]]):
    """Feed DataFrames from (line_no, load_batch, *text) tuples; missing feeds are empty."""
    return {f: spark.createDataFrame(rows.get(f, []), feed_schema(f)) for f in FEEDS}


def user(line, batch, name, email, password="pw-made-up", created="2024-01-02 10:00:00.5",
         updated="2024-01-03 10:00:00"):
    return (line, batch, name, email, password, created, updated)


__all__ = ["FEED_COLUMNS", "make_feeds", "user"]
