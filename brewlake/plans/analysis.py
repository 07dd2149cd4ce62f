"""Analyses across the operational tables: margins, baskets, retention and feed quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewlake.functions import line_amount
from brewlake.plans import tables
from brewlake.plans.reports import MONEY_SUM
from brewlake.sources.store import TableStore


def quarantine_by_rule(op: TableStore) -> DataFrame:
    """Quarantined feed rows per feed, weekly batch and kind of the first broken rule."""
    rule = F.col("rule")
    kind = (F.when(rule.startswith("username matches") | rule.startswith("unknown user"), "user")
            .when(rule.endswith("is not a time"), "time")
            .when(rule.endswith("is not money"), "money")
            .when(rule.endswith("is not an integer"), "integer")
            .when(rule.startswith("rating outside"), "rating")
            .when(rule.endswith(" characters"), "length")
            .otherwise("email"))
    return (tables.quarantine(op).groupBy("feed", "load_batch", kind.alias("rule"))
            .agg(F.countDistinct("line_no").alias("quarantined_rows")))


def margin_by_product(op: TableStore) -> DataFrame:
    """Units, revenue, supply cost and margin per product name.

    A line costs the latest supply price of its product at the order time; of supplies in one second the last delivered
    counts.  Supply prices become periods that do not overlap, and lines are joined by product and month with the periods
    that touch the month, so a line of a hot product meets few of them.  Lines sold before the first supply count as
    uncosted units and stay out of the margin.
    """
    prices = (op.read("product_suppliers").groupBy("product_id", "supply_date")
              .agg(F.max_by("supply_price", "supply_line").alias("unit_cost")))
    until = F.lead("supply_date").over(Window.partitionBy("product_id").orderBy("supply_date"))
    last_order = op.read("orders").agg(F.max("order_date").alias("last_order"))  # one row
    month = lambda time: F.trunc(time, "month")
    touched = F.sequence(month("supply_date"), month(F.coalesce("until", "last_order")), F.expr("interval 1 month"))
    prices = (prices.withColumn("until", until).join(last_order).filter("supply_date <= last_order")
              .select(F.col("product_id").alias("supplied_id"), "supply_date", "until", "unit_cost", F.explode(touched).alias("in_month")))
    lines = (op.read("order_details").select("order_id", "product_id", "quantity", "price")
             .join(op.read("orders").select("order_id", "order_date"), "order_id"))
    valid = ((F.col("product_id") == F.col("supplied_id")) & (month("order_date") == F.col("in_month"))
             & (F.col("supply_date") <= F.col("order_date")) & (F.col("until").isNull() | (F.col("order_date") < F.col("until"))))
    revenue, costed = line_amount("price", "quantity"), F.col("unit_cost").isNotNull()
    sums = (lines.join(prices, valid, "left").groupBy("product_id")
            .agg(F.sum("quantity").alias("units_sold"), F.sum(revenue).alias("revenue"),
                 F.sum(F.when(~costed, F.col("quantity"))).alias("uncosted_units"),
                 F.sum(line_amount("unit_cost", "quantity")).alias("cost"),
                 F.sum(F.when(costed, revenue)).alias("costed_revenue")))
    named = sums.join(op.read("products").select("product_id", F.col("name").alias("product_name")), "product_id")
    total = {c: F.coalesce(F.sum(c), F.lit(0)) for c in sums.columns[1:]}
    return named.groupBy("product_name").agg(
        total["units_sold"].cast("long").alias("units_sold"), total["revenue"].cast(MONEY_SUM).alias("revenue"),
        total["uncosted_units"].cast("long").alias("uncosted_units"), total["cost"].cast(MONEY_SUM).alias("cost"),
        (total["costed_revenue"] - total["cost"]).cast(MONEY_SUM).alias("margin"))


def products_bought_together(op: TableStore) -> DataFrame:
    """Pairs of product names in the same order, with their lift over independent purchases."""
    names = op.read("products").select("product_id", "name")
    baskets = op.read("order_details").select("order_id", "product_id").join(names, "product_id").select(
        "order_id", "name").distinct()
    pairs = (baskets.withColumnRenamed("name", "product_a").join(baskets.withColumnRenamed("name", "product_b"), "order_id")
             .filter("product_a < product_b").groupBy("product_a", "product_b")
             .agg(F.count(F.lit(1)).alias("orders_together")))
    orders = baskets.groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    every = op.read("order_details").agg(F.countDistinct("order_id").alias("n_orders"))
    lift = F.col("orders_together").cast("double") * F.col("n_orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (pairs.join(orders.select(F.col("name").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
            .join(orders.select(F.col("name").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
            .join(every)  # one row
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")))


def buyer_retention_by_cohort(op: TableStore) -> DataFrame:
    """Share of the buyers of each first-order month who order again, per month since then."""
    buyers = op.read("orders").groupBy("user_id").agg(F.collect_set(F.trunc("order_date", "month")).alias("months"))
    active = buyers.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = active.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_buyers"))
    # Every buyer is active in the first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_buyers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_buyers", size).select(
        "cohort_month", "months_since", "cohort_buyers", "active_buyers",
        (F.col("active_buyers").cast("double") / F.col("cohort_buyers")).alias("retention"))
