import os
import sys
import tempfile
from types import SimpleNamespace

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from brewlake.session import builder

    session = builder(app="brewlake-tests", master="local[4]", shuffle_partitions=4).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(spark):
    from brewlake.session import new_root

    return new_root(spark, "test")


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def stored_shop(request, spark, data_dir):
    """Loaded operational tables and warehouse, with the rows that a row-at-a-time load stores."""
    from brewlake.plans.operational import load_operational, operational_store
    from brewlake.plans.warehouse import load_warehouse, warehouse_store
    from brewlake.schemas import FEEDS
    from brewlake.session import new_root
    from brewlake.sources.feeds import read_feeds
    from reference_load import run

    feeds = read_feeds(spark, os.path.join(data_dir, request.param))
    root = new_root(spark, "stored-shop")
    load_operational(spark, feeds, f"{root}/operational")
    op = operational_store(spark, f"{root}/operational")
    load_warehouse(spark, op, f"{root}/warehouse")
    sent = {f: [r.asDict() for r in feeds[f].collect()] for f in FEEDS}
    rows = run(sent)
    product = {p[0]: SimpleNamespace(name=p[1], category=p[5], origin=p[6], flavor=p[7]) for p in rows["products"]}
    lines = [SimpleNamespace(order=(d[0], d[1]), at=d[1], line=d[2], product=product[d[2]], n=d[3], price=d[4])
             for d in rows["order_details"]]
    return SimpleNamespace(op=op, wh=warehouse_store(spark, f"{root}/warehouse"), feeds=feeds, sent=sent, rows=rows,
                           product=product, lines=lines)
