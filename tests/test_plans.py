"""Plan checks: built-in expressions only, no cartesian products, pruned scans."""

import re

import pytest

from brewlake.operators.lookups import name_index
from brewlake.plans import reports, tables
from brewlake.plans.maintenance import erase_users
from brewlake.plans.operational import BUILDERS, TABLE_FEED, load_operational, operational_store
from brewlake.plans.warehouse import load_warehouse, warehouse_store
from brewlake.sources.feeds import read_csv_deliveries
from brewlake.sources.store import TableStore
from feeds import make_feeds
from test_operational import ROWS


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm_and_prune_columns(spark, scratch):
    load_operational(spark, make_feeds(spark, ROWS), scratch)
    op = operational_store(spark, scratch)
    for df in (reports.top_products_sold(op), reports.revenue_by_category(op), reports.wishlist_to_purchase(op),
               reports.view_to_purchase_conversion(op), tables.order_details(op)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "EvalPython" not in plan
    plan = _plan(reports.revenue_by_category(op))
    assert "struct<category_id:bigint,name:string>" in plan
    assert "struct<product_id:bigint,quantity:int,price:decimal(10,2)>" in plan


def _optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("table, lookups", [("users", 0), ("suppliers", 0), ("user_profiles", 1), ("user_roles", 2), ("products", 3),
                                            ("product_suppliers", 2), ("reviews", 2), ("product_views", 2)])
def test_a_load_looks_each_name_up_once(spark, scratch, table, lookups):
    feeds = make_feeds(spark, ROWS)
    load_operational(spark, feeds, scratch + "/parents")
    parents = operational_store(spark, scratch + "/parents")
    empty = operational_store(spark, scratch + "/empty")
    names = {t: parents.read(t) for t in ("users", "products", "suppliers", "roles", "categories", "origins", "flavor_profiles")}
    feed = spark.createDataFrame(feeds[TABLE_FEED[table]].rdd, feeds[TABLE_FEED[table]].schema)  # its rows are unknown to the planner
    plan = _optimized(BUILDERS[table](feed, names, empty.read(table)))
    assert len(re.findall(r"\bJoin (?:Inner|Left)", plan)) == lookups
    assert len(re.findall(r"\bUnion\b", plan)) == 0


def test_warehouse_rows_are_written_once(spark, scratch, monkeypatch):
    load_operational(spark, make_feeds(spark, ROWS), scratch + "/op")

    def no_scratch(store, name):
        raise AssertionError(f"{name} is written twice")

    monkeypatch.setattr(TableStore, "scratch", no_scratch)
    assert load_warehouse(spark, operational_store(spark, scratch + "/op"), scratch + "/wh").count() == 14


def test_erasing_reads_each_fact_once_to_write_it(spark, scratch, monkeypatch):
    load_operational(spark, make_feeds(spark, ROWS), scratch + "/op")
    op = operational_store(spark, scratch + "/op")
    load_warehouse(spark, op, scratch + "/wh")
    wh, plans, write = warehouse_store(spark, scratch + "/wh"), {}, TableStore.write

    def noted(store, table, df):
        plans[table] = _optimized(df)
        return write(store, table, df)

    monkeypatch.setattr(TableStore, "write", noted)
    erase_users(wh, scratch + "/erased", [r.email for r in wh.read("dim_users").collect()])
    assert plans["fact_orders"].count("Relation [order_id") == 1


def test_delivered_csv_rows_stay_where_they_are_read(spark, scratch):
    rows = spark.createDataFrame([("Tea",), ("Coffee",)], "name string")
    rows.write.option("header", True).csv(f"{scratch}/origins/load_batch=1")
    plan = _optimized(read_csv_deliveries(spark, scratch, "origins", f"{scratch}/rows"))
    assert "strategy=broadcast" in plan


@pytest.fixture()
def large_tables(spark):
    """Joins as Spark plans them when no side is small."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


@pytest.mark.parametrize("table", ["reviews", "product_views"])
def test_rows_are_admitted_where_the_user_lookup_left_them(spark, scratch, large_tables, table):
    feeds = make_feeds(spark, ROWS)
    load_operational(spark, feeds, scratch, tables=["users", "products"])
    op = operational_store(spark, scratch)
    feed = spark.createDataFrame(feeds[TABLE_FEED[table]].rdd, feeds[TABLE_FEED[table]].schema)  # its rows are unknown to the planner
    plan = _plan(BUILDERS[table](feed, {t: op.read(t) for t in ("users", "products")}, op.read(table)))
    assert plan.count("Exchange hashpartitioning") == 4  # both sides of two lookups


def test_names_are_indexed_in_one_pass(spark, large_tables):
    users = spark.createDataFrame([("ann", 1, 1), ("twin", 1, 2), ("twin", 3, 3), ("twin", 5, 4)], "username string, load_batch int, user_id long")
    index = name_index(users, "username", "user_id")
    assert _plan(index).count("Exchange hashpartitioning") == 1
    assert {(r._name, r.first_batch, r.user_id, r.second_batch) for r in index.collect()} == {("ann", 1, 1, None), ("twin", 1, 2, 3)}
