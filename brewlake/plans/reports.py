"""Business reports over the operational tables and the warehouse.

Operational reports group by *name*, not id, so namesake products or users
merge, as the shop's analysts expect.  Sums of money are exact decimals;
averages are the exact sum divided by the count, as a double.  Joins are
inner unless stated, so entities without activity are absent.

Every report is one DataFrame plan: Spark pushes the column selection into
the Parquet scans, aggregates partially before each shuffle, and plans top-k
reports without a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.functions import line_amount, month_start, parse_timestamp
from brewlake.operators.ranking import top_k
from brewlake.sources.store import TableStore

MONEY_SUM = "decimal(38,2)"


def _sold_products(op: TableStore) -> DataFrame:
    """Units and revenue per sold product; lines are summed before the join, so a hot product moves little data."""
    sold = op.read("order_details").groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.sum(line_amount("price", "quantity")).alias("revenue"))
    return sold.join(op.read("products").select("product_id", "name", "category_id", "origin_id", "flavor_id"), "product_id")


def _rows_per_product_name(op: TableStore, table: str, out: str) -> DataFrame:
    """Rows of ``table`` per product name, counted by product id before the join."""
    p = op.read("products").select("product_id", F.col("name").alias("product_name"))
    return (op.read(table).groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")).join(p, "product_id")
            .groupBy("product_name").agg(F.sum("_n").alias(out)))


# ------------------------------------------------------ operational reports
def top_products_sold(op: TableStore, k: int = 5) -> DataFrame:
    """Product names with the most units sold."""
    g = _sold_products(op).groupBy(F.col("name").alias("product_name")).agg(F.sum("units").alias("total_sold"))
    return top_k(g, "total_sold", "product_name", k)


def revenue_by_category(op: TableStore) -> DataFrame:
    """Line revenue per category name, highest first."""
    c = op.read("categories").select("category_id", F.col("name").alias("category_name"))
    g = (_sold_products(op).join(c, "category_id").groupBy("category_name")
         .agg(F.sum("revenue").cast(MONEY_SUM).alias("total_revenue")))
    return g.orderBy(F.col("total_revenue").desc(), "category_name")


def top_users_by_orders(op: TableStore, k: int = 5) -> DataFrame:
    """Usernames with the most orders."""
    u = op.read("users").select("user_id", F.col("username").alias("user_name"))
    g = op.read("orders").select("user_id").join(u, "user_id").groupBy("user_name").agg(
        F.count(F.lit(1)).alias("total_orders"))
    return top_k(g, "total_orders", "user_name", k)


def monthly_average_order(op: TableStore) -> DataFrame:
    """Average order total per month, newest first."""
    g = (op.read("orders").groupBy(month_start("order_date").alias("order_month"))
         .agg(F.sum("total_amount").alias("_sum"), F.count(F.lit(1)).alias("_n")))
    return g.select("order_month", (F.col("_sum").cast("double") / F.col("_n")).alias("average_order_amount")
                    ).orderBy(F.col("order_month").desc())


def monthly_orders_by_status(op: TableStore) -> DataFrame:
    """Orders and order totals per month and status."""
    g = (op.read("orders").groupBy(month_start("order_date").alias("order_month"), "status")
         .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").cast(MONEY_SUM).alias("total_amount")))
    return g.orderBy("order_month", "status")


def _countries(op: TableStore) -> DataFrame:
    return op.read("origins").select("origin_id", F.col("country_name").alias("country"))


def revenue_by_origin_lines(op: TableStore) -> DataFrame:
    """Line revenue per product origin country, highest first."""
    g = _sold_products(op).join(_countries(op), "origin_id").groupBy("country").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"))
    return g.orderBy(F.col("total_revenue").desc(), "country")


def _quarterly_sales(op: TableStore) -> DataFrame:
    """Line revenue per product, year and quarter, summed before the product join."""
    sales = (op.read("order_details").select("order_id", "product_id", "quantity", "price")
             .join(op.read("orders").select("order_id", "order_date"), "order_id")
             .groupBy("product_id", F.year("order_date").alias("sale_year"), F.quarter("order_date").alias("sale_quarter"))
             .agg(F.sum(line_amount("price", "quantity")).alias("revenue")))
    return sales.join(op.read("products").select("product_id", "category_id", "origin_id"), "product_id")


def quarterly_sales_by_origin_lines(op: TableStore) -> DataFrame:
    """Line revenue per origin country, year and quarter of the order date."""
    g = (_quarterly_sales(op).join(_countries(op), "origin_id").groupBy("country", "sale_year", "sale_quarter")
         .agg(F.sum("revenue").cast(MONEY_SUM).alias("total_sales")))
    return g.orderBy("sale_year", "sale_quarter", F.col("total_sales").desc(), "country")


def quarterly_revenue_by_category(op: TableStore) -> DataFrame:
    """Line revenue per category name, year and quarter of the order date."""
    c = op.read("categories").select("category_id", F.col("name").alias("category_name"))
    g = (_quarterly_sales(op).join(c, "category_id").groupBy("category_name", "sale_year", "sale_quarter")
         .agg(F.sum("revenue").cast(MONEY_SUM).alias("total_revenue")))
    return g.orderBy("sale_year", "sale_quarter", F.col("total_revenue").desc(), "category_name")


def revenue_by_flavor(op: TableStore) -> DataFrame:
    """Units and line revenue per flavor, highest revenue first."""
    f = op.read("flavor_profiles").select("flavor_id", F.col("name").alias("flavor_name"))
    g = (_sold_products(op).join(f, "flavor_id").groupBy("flavor_name")
         .agg(F.sum("units").alias("total_quantity"), F.sum("revenue").cast(MONEY_SUM).alias("total_revenue")))
    return g.orderBy(F.col("total_revenue").desc(), "flavor_name")


def stock_value_by_category(op: TableStore) -> DataFrame:
    """Product rows and stock value at list price per category (NULL its own group)."""
    c = op.read("categories").select("category_id", F.col("name").alias("category_name"))
    g = (op.read("products").select("category_id", "price", "stock_quantity").join(c, "category_id", "left")
         .groupBy("category_name")
         .agg(F.count(F.lit(1)).alias("product_count"),
              F.sum(line_amount("price", "stock_quantity")).cast(MONEY_SUM).alias("stock_value")))
    return g.orderBy(F.col("stock_value").desc(), F.col("category_name").asc_nulls_last())


def top_viewed_products(op: TableStore, k: int = 5) -> DataFrame:
    """Product names with the most stored page views (repeats count)."""
    return top_k(_rows_per_product_name(op, "product_views", "total_views"), "total_views", "product_name", k)


def top_wishlisted_products(op: TableStore, k: int = 5) -> DataFrame:
    """Product names on the most wishlists."""
    return top_k(_rows_per_product_name(op, "wishlist_items", "total_wishlists"), "total_wishlists", "product_name", k)


def average_rating_by_category(op: TableStore) -> DataFrame:
    """Review count and average rating per category name."""
    c = op.read("categories").select("category_id", F.col("name").alias("category_name"))
    p = op.read("products").select("product_id", "category_id")
    g = (op.read("reviews").select("product_id", "rating").join(p, "product_id").join(c, "category_id")
         .groupBy("category_name").agg(F.count(F.lit(1)).alias("review_count"), F.sum("rating").alias("_s")))
    return g.select("category_name", "review_count",
                    (F.col("_s").cast("double") / F.col("review_count")).alias("average_rating")).orderBy("category_name")


def product_review_summary(op: TableStore) -> DataFrame:
    """Per product line: reviews, average rating and the count of each rating."""
    p = op.read("products").select("product_id", "product_line")
    r = op.read("reviews").select("product_id", "rating").join(p, "product_id")
    counts = [F.count(F.when(F.col("rating") == i, 1)).alias(f"rating_{i}") for i in range(1, 6)]
    g = r.groupBy("product_line").agg(F.count(F.lit(1)).alias("review_count"), F.sum("rating").alias("_s"), *counts)
    return g.select("product_line", "review_count",
                    (F.col("_s").cast("double") / F.col("review_count")).alias("average_rating"),
                    *[f"rating_{i}" for i in range(1, 6)])


def products_per_supplier(op: TableStore) -> DataFrame:
    """Per supplier: supplies and distinct products (by product line) delivered."""
    s = op.read("suppliers").select("supplier_id", "supplier_line", "name")
    p = op.read("products").select("product_id", "product_line")
    g = (op.read("product_suppliers").select("supplier_id", "product_id").join(p, "product_id")
         .groupBy("supplier_id").agg(F.count(F.lit(1)).alias("supply_count"),
                                     F.countDistinct("product_line").alias("product_count")))
    return g.join(s, "supplier_id").select("supplier_line", "name", "supply_count", "product_count")


def approx_unique_viewers_by_product(op: TableStore) -> DataFrame:
    """Estimated distinct viewers (by e-mail) per product line, by HyperLogLog sketches.

    Sketches merge map-side, so even the hot product costs one small state per
    partition.  With 2^14 registers small groups are counted exactly, large
    ones within 1 or 2 percent.
    """
    u = op.read("users").select("user_id", "email")
    p = op.read("products").select("product_id", "product_line")
    v = op.read("product_views").select("user_id", "product_id").join(u, "user_id").join(p, "product_id")
    return v.groupBy("product_line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("email", 14)).cast("double").alias("unique_viewers"))


def approx_order_amount_quantiles(op: TableStore, accuracy: int = 10000) -> DataFrame:
    """Per month: exact order count and approximate median and 90th percentile total.

    ``percentile_approx`` returns stored values whose rank error is at most
    1/accuracy of the month's order count.
    """
    g = (op.read("orders").groupBy(month_start("order_date").alias("order_month"))
         .agg(F.count(F.lit(1)).alias("order_count"),
              F.percentile_approx("total_amount", [0.5, 0.9], accuracy).alias("_q")))
    return g.select("order_month", "order_count", F.col("_q")[0].cast("double").alias("median_amount"),
                    F.col("_q")[1].cast("double").alias("p90_amount")).orderBy("order_month")


def view_to_purchase_conversion(op: TableStore) -> DataFrame:
    """Per product name: viewers, viewers who bought it, and the share."""
    u = op.read("users").select("user_id", "email")
    p = op.read("products").select("product_id", "name")
    viewers = (op.read("product_views").select("user_id", "product_id").join(p, "product_id")
               .join(u, "user_id").select("name", "email").distinct())
    buyers = (op.read("order_details").select("order_id", "product_id").join(p, "product_id")
              .join(op.read("orders").select("order_id", "user_id"), "order_id").join(u, "user_id")
              .select("name", "email").distinct().withColumn("_bought", F.lit(1)))
    g = (viewers.join(buyers, ["name", "email"], "left").groupBy(F.col("name").alias("product_name"))
         .agg(F.count(F.lit(1)).alias("viewers"), F.count("_bought").alias("buyers")))
    return g.select("product_name", "viewers", "buyers",
                    (F.col("buyers").cast("double") / F.col("viewers")).alias("conversion"))


def wishlist_to_purchase(op: TableStore) -> DataFrame:
    """Each wishlist item, marked when its owner later ordered that product line.

    Purchases are reduced to the latest order time per (user, product line)
    before the join, so a frequent buyer never multiplies the items.
    """
    u = op.read("users").select("user_id", "email")
    p = op.read("products").select("product_id", "product_line")
    lists = op.read("wishlists").select("wishlist_id", "user_id", "created_at")
    items = op.read("wishlist_items").select("wishlist_id", "product_id").join(lists, "wishlist_id").join(p, "product_id")
    last_buy = (op.read("order_details").select("order_id", "product_id").join(p, "product_id")
                .join(op.read("orders").select("order_id", "user_id", "order_date"), "order_id")
                .groupBy("user_id", "product_line").agg(F.max("order_date").alias("_last")))
    out = items.join(last_buy, ["user_id", "product_line"], "left").join(u, "user_id")
    return out.select("email", "product_line",
                      F.coalesce(F.col("_last") >= F.col("created_at"), F.lit(False)).alias("purchased"))


def orders_without_lines(op: TableStore) -> DataFrame:
    """Stored orders with no stored line (the order fact refuses them)."""
    u = op.read("users").select("user_id", "email")
    o = op.read("orders").join(op.read("order_details").select("order_id"), "order_id", "left_anti")
    return o.join(u, "user_id").select("email", "order_date", "status", "total_amount")


def order_total_mismatch(op: TableStore) -> DataFrame:
    """Orders whose header total differs from the exact sum of their lines."""
    u = op.read("users").select("user_id", "email")
    sums = (op.read("order_details").groupBy("order_id")
            .agg(F.sum(line_amount("price", "quantity")).cast(MONEY_SUM).alias("line_total")))
    o = op.read("orders").join(sums, "order_id").filter(F.col("total_amount") != F.col("line_total"))
    return o.join(u, "user_id").select("email", "order_date", "total_amount", "line_total",
                                       (F.col("total_amount") - F.col("line_total")).cast(MONEY_SUM).alias("difference"))


# -------------------------------------------------------- warehouse reports
def _fact_dates(wh: TableStore) -> DataFrame:
    d = wh.read("dim_dates").select(F.col("date_id").alias("order_date_id"), "date", "year", "quarter", "week_of_year")
    return wh.read("fact_orders").join(d, "order_date_id")


def orders_by_year(wh: TableStore) -> DataFrame:
    """Fact orders and average order total per calendar year."""
    g = (_fact_dates(wh).groupBy(F.col("year").alias("order_year"))
         .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("total_order_amount").alias("_s")))
    return g.select("order_year", "total_orders",
                    (F.col("_s").cast("double") / F.col("total_orders")).alias("average_order_amount")
                    ).orderBy("order_year")


def top_reviewed_products(wh: TableStore, k: int = 5) -> DataFrame:
    """Product names with the most warehouse reviews, with their average rating."""
    p = wh.read("dim_products").select("product_id", F.col("name").alias("product_name"))
    g = (wh.read("fact_reviews").select("product_id", "rating").join(p, "product_id").groupBy("product_name")
         .agg(F.count(F.lit(1)).alias("total_reviews"), F.sum("rating").alias("_s")))
    g = g.select("product_name", "total_reviews",
                 (F.col("_s").cast("double") / F.col("total_reviews")).alias("average_rating"))
    return top_k(g, "total_reviews", "product_name", k)


def _buyer_id_as_product(wh: TableStore) -> DataFrame:
    """Order facts credited to the product whose id equals the buyer's id.

    This is the shop's historical definition of revenue by origin; it ties an
    order to an unrelated product and is kept for continuity.  The ``*_lines``
    reports attribute revenue through the order lines instead.
    """
    p = wh.read("dim_products").select(F.col("product_id").alias("user_id"), "origin_id")
    o = wh.read("dim_origins").select("origin_id", F.col("country_name").alias("country"))
    return wh.read("fact_orders").join(p, "user_id").join(o, "origin_id")


def revenue_by_origin(wh: TableStore) -> DataFrame:
    """Order revenue per origin country, crediting each order to product id = buyer id."""
    g = _buyer_id_as_product(wh).groupBy("country").agg(
        F.sum("total_order_amount").cast(MONEY_SUM).alias("total_revenue"))
    return g.orderBy(F.col("total_revenue").desc(), "country")


def quarterly_sales_by_origin(wh: TableStore) -> DataFrame:
    """Order revenue per origin, year and quarter, crediting product id = buyer id."""
    d = wh.read("dim_dates").select(F.col("date_id").alias("order_date_id"), "year", "quarter")
    g = (_buyer_id_as_product(wh).join(d, "order_date_id")
         .groupBy("country", F.col("year").alias("sale_year"), F.col("quarter").alias("sale_quarter"))
         .agg(F.sum("total_order_amount").cast(MONEY_SUM).alias("total_sales")))
    return g.orderBy("sale_year", "sale_quarter", F.col("total_sales").desc(), "country")


def top_users_by_spend(wh: TableStore, k: int = 5) -> DataFrame:
    """Usernames with the highest total order amount."""
    u = wh.read("dim_users").filter("is_current").select("user_id", F.col("username").alias("user_name"))
    g = (wh.read("fact_orders").select("user_id", "total_order_amount").join(u, "user_id").groupBy("user_name")
         .agg(F.sum("total_order_amount").cast(MONEY_SUM).alias("total_spent")))
    return top_k(g, "total_spent", "user_name", k)


def daily_order_summary(wh: TableStore) -> DataFrame:
    """Orders, items and sales per calendar day (zeros for days without facts)."""
    f = (wh.read("fact_orders").groupBy("order_date_id")
         .agg(F.count(F.lit(1)).alias("_n"), F.sum("total_items").alias("_i"), F.sum("total_order_amount").alias("_s")))
    d = wh.read("dim_dates").select("date_id", "date")
    out = d.join(f, d["date_id"] == f["order_date_id"], "left")
    return out.select("date", F.coalesce("_n", F.lit(0)).cast("long").alias("total_orders"),
                      F.coalesce("_i", F.lit(0)).cast("long").alias("total_items"),
                      F.coalesce("_s", F.lit(0)).cast(MONEY_SUM).alias("total_sales")).orderBy("date")


def weekly_sales_by_iso_week(wh: TableStore) -> DataFrame:
    """Fact orders and sales per calendar year and ISO week as stored in the calendar."""
    g = (_fact_dates(wh).groupBy(F.col("year").alias("sale_year"), F.col("week_of_year").alias("sale_week"))
         .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("total_order_amount").cast(MONEY_SUM).alias("total_sales")))
    return g.orderBy("sale_year", "sale_week")


def sales_by_payment_method(wh: TableStore) -> DataFrame:
    """Fact orders, sales and average order per payment method."""
    g = (wh.read("fact_orders").groupBy("payment_method")
         .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("total_order_amount").cast(MONEY_SUM).alias("total_sales")))
    return g.select("payment_method", "total_orders", "total_sales",
                    (F.col("total_sales").cast("double") / F.col("total_orders")).alias("average_order_amount")
                    ).orderBy(F.col("total_sales").desc(), "payment_method")


def calendar_gap_report(op: TableStore, wh: TableStore) -> DataFrame:
    """Stored activity missing from the warehouse for want of a calendar day."""
    pairs = [("fact_reviews", "reviews"), ("fact_product_suppliers", "product_suppliers"),
             ("fact_product_views", "product_views"), ("dim_wishlists", "wishlists"),
             ("fact_wishlist_items", "wishlist_items")]
    parts = []
    for target, source in pairs:
        s = op.read(source).groupBy().count().select(F.lit(target).alias("table_name"), F.col("count").alias("source_rows"))
        t = wh.read(target).groupBy().count().select(F.lit(target).alias("table_name"), F.col("count").alias("loaded_rows"))
        parts.append(s.join(t, "table_name"))
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out.select("table_name", "source_rows", "loaded_rows",
                      (F.col("source_rows") - F.col("loaded_rows")).alias("missing_rows"))


# ------------------------------------------------------------ feed profiles
EVENT_TIME = {
    "order_rows": "order_date", "reviews": "review_date", "product_views": "view_date",
    "product_suppliers": "supply_date", "wishlist_rows": "created_at",
}


def late_arrivals_report(feeds: dict[str, DataFrame], year_start: str = "2024-01-01") -> DataFrame:
    """Feed rows delivered in a later weekly batch than the week of their event."""
    parts = []
    for feed, col in EVENT_TIME.items():
        ts = parse_timestamp(col)
        days = F.datediff(ts.cast("date"), F.lit(year_start).cast("date"))
        event_week = F.floor(days / 7) + 1
        df = (feeds[feed].filter(ts.isNotNull())
              .select("line_no", (F.col("load_batch") - event_week).cast("int").alias("lag_weeks"))
              .filter(F.col("lag_weeks") >= 1)
              .groupBy("lag_weeks").agg(F.countDistinct("line_no").alias("late_rows"))
              .select(F.lit(feed).alias("feed"), "lag_weeks", "late_rows"))
        parts.append(df)
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out.orderBy("feed", "lag_weeks")


def duplicate_deliveries(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed: rows, distinct lines, re-delivered rows and repeated content.

    One aggregation per feed: grouping by the text columns treats NULLs as
    equal, and since re-delivered copies are identical, summing the distinct
    lines of each content group gives the feed's distinct lines.
    """
    parts = []
    for feed, df in feeds.items():
        text = [c for c in df.columns if c not in ("line_no", "load_batch")]
        g = df.groupBy(*text).agg(F.count(F.lit(1)).alias("_rows"), F.countDistinct("line_no").alias("_lines"))
        parts.append(g.agg(F.sum("_rows").alias("total_rows"), F.sum("_lines").alias("distinct_lines"),
                           F.count(F.lit(1)).alias("_contents")).select(F.lit(feed).alias("feed"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out.select("feed", F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"),
                      F.coalesce("distinct_lines", F.lit(0)).cast("long").alias("distinct_lines"),
                      (F.coalesce("total_rows", F.lit(0)) - F.coalesce("distinct_lines", F.lit(0))).cast("long")
                      .alias("redelivered_rows"),
                      (F.coalesce("distinct_lines", F.lit(0)) - F.col("_contents")).cast("long")
                      .alias("repeated_content_rows"))


# Reference SQL (DuckDB dialect) over the feed tables registered under their
# names; the tests compare the Spark reports above with it.
LATE_ARRIVALS_SQL = """
WITH ev AS (
  SELECT 'order_rows' AS feed, line_no, load_batch, order_date AS t FROM order_rows
  UNION ALL SELECT 'reviews', line_no, load_batch, review_date FROM reviews
  UNION ALL SELECT 'product_views', line_no, load_batch, view_date FROM product_views
  UNION ALL SELECT 'product_suppliers', line_no, load_batch, supply_date FROM product_suppliers
  UNION ALL SELECT 'wishlist_rows', line_no, load_batch, created_at FROM wishlist_rows
), parsed AS (
  SELECT feed, line_no, load_batch,
         CASE WHEN regexp_full_match(substr(t, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(substr(t, 1, 19), '%Y-%m-%d %H:%M:%S') END AS ts
  FROM ev
), lagged AS (
  SELECT feed, line_no,
         CAST(load_batch - (1 + floor(date_diff('day', DATE '2024-01-01', CAST(ts AS DATE)) / 7)) AS INTEGER) AS lag_weeks
  FROM parsed WHERE ts IS NOT NULL
)
SELECT feed, lag_weeks, count(DISTINCT line_no) AS late_rows
FROM lagged WHERE lag_weeks >= 1
GROUP BY feed, lag_weeks
ORDER BY feed, lag_weeks
"""


def _duplicate_deliveries_sql() -> str:
    from brewlake.schemas import FEED_COLUMNS

    parts = [
        f"SELECT '{feed}' AS feed, (SELECT count(*) FROM {feed}) AS total_rows, "
        f"(SELECT count(DISTINCT line_no) FROM {feed}) AS distinct_lines, "
        f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(cols)} FROM {feed})) AS contents"
        for feed, cols in FEED_COLUMNS.items()
    ]
    return ("SELECT feed, total_rows, distinct_lines, total_rows - distinct_lines AS redelivered_rows, "
            "distinct_lines - contents AS repeated_content_rows FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)")


DUPLICATE_DELIVERIES_SQL = _duplicate_deliveries_sql()
