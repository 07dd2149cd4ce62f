"""Ready-to-run jobs and reports over a folder of weekly feed tables.

Each function takes a session and the folder holding the feed tables
(``shop_users.parquet``, ``order_rows.parquet``, ...) and returns a DataFrame.
Loads run once per session into a fresh folder under ``spark.checkpoint.dir``
(see ``brewlake.plans.state``), each table when a report first needs it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewlake.plans import analysis, reports, tables
from brewlake.plans import state
from brewlake.plans.operational import batch_report
from brewlake.plans.operational import load_operational as load_feeds
from brewlake.plans.warehouse import build_dates, calendar_days, run_report
from brewlake.session import new_root
from brewlake.sources.feeds import read_feeds


def _op(spark: SparkSession, feed_dir: str):
    return state.operational_on_read(spark, feed_dir)


def _wh(spark: SparkSession, feed_dir: str):
    return state.warehouse_on_read(spark, feed_dir)


# ------------------------------------------------------------- feed loads
def load_operational(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Inserted and rejected rows per (batch, table) of the operational load."""
    return batch_report(state.operational(spark, feed_dir))


def load_late_weeks(spark: SparkSession, feed_dir: str, late_weeks: tuple[int, ...] = (2,)) -> DataFrame:
    """Rows per (batch, table) when some weekly deliveries arrive after all others were loaded."""
    root = new_root(spark, "late-weeks")
    load_feeds(spark, feed_dir, root, not_yet=late_weeks)
    return load_feeds(spark, feed_dir, root)


def feed_quarantine(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every feed row the operational load rejected, with the rule it broke."""
    return tables.quarantine(_op(spark, feed_dir))


def load_users(spark, feed_dir):
    """Stored users."""
    return tables.users(_op(spark, feed_dir))


def load_user_profiles(spark, feed_dir):
    """Stored user profiles."""
    return tables.user_profiles(_op(spark, feed_dir))


def load_categories(spark, feed_dir):
    """Stored categories."""
    return tables.categories(_op(spark, feed_dir))


def load_flavor_profiles(spark, feed_dir):
    """Stored flavor names."""
    return tables.flavor_profiles(_op(spark, feed_dir))


def load_origins(spark, feed_dir):
    """Stored origin countries."""
    return tables.origins(_op(spark, feed_dir))


def load_roles(spark, feed_dir):
    """Stored role names."""
    return tables.roles(_op(spark, feed_dir))


def load_products(spark, feed_dir):
    """Stored products with their category, origin and flavor names."""
    return tables.products(_op(spark, feed_dir))


def load_suppliers(spark, feed_dir):
    """Stored suppliers."""
    return tables.suppliers(_op(spark, feed_dir))


def load_orders(spark, feed_dir):
    """Stored order headers."""
    return tables.orders(_op(spark, feed_dir))


def load_order_details(spark, feed_dir):
    """Stored order lines."""
    return tables.order_details(_op(spark, feed_dir))


def load_product_suppliers(spark, feed_dir):
    """Stored supplies."""
    return tables.product_suppliers(_op(spark, feed_dir))


def load_reviews(spark, feed_dir):
    """Stored reviews."""
    return tables.reviews(_op(spark, feed_dir))


def load_wishlists(spark, feed_dir):
    """Stored wishlists."""
    return tables.wishlists(_op(spark, feed_dir))


def load_wishlist_items(spark, feed_dir):
    """Stored wishlist items."""
    return tables.wishlist_items(_op(spark, feed_dir))


def load_product_views(spark, feed_dir):
    """Stored product views."""
    return tables.product_views(_op(spark, feed_dir))


def load_user_roles(spark, feed_dir):
    """Stored role grants."""
    return tables.user_roles(_op(spark, feed_dir))


# -------------------------------------------------------------- warehouse
def load_warehouse(spark, feed_dir):
    """Inserted and rejected rows per warehouse table of the first warehouse run."""
    return run_report(state.warehouse(spark, feed_dir))


def dim_users(spark, feed_dir):
    return tables.dim_users(_wh(spark, feed_dir))


def dim_user_profiles(spark, feed_dir):
    return tables.dim_user_profiles(_wh(spark, feed_dir))


def dim_categories(spark, feed_dir):
    return tables.dim_categories(_wh(spark, feed_dir))


def dim_flavor_profiles(spark, feed_dir):
    return tables.dim_flavor_profiles(_wh(spark, feed_dir))


def dim_origins(spark, feed_dir):
    return tables.dim_origins(_wh(spark, feed_dir))


def dim_products(spark, feed_dir):
    return tables.dim_products(_wh(spark, feed_dir))


def dim_suppliers(spark, feed_dir):
    return tables.dim_suppliers(_wh(spark, feed_dir))


def dim_dates(spark, feed_dir):
    return tables.dim_dates(_wh(spark, feed_dir))


def dim_dates_all_sources(spark, feed_dir):
    """Calendar over every day with a stored order, review, supply, view or wishlist."""
    return build_dates(calendar_days(_op(spark, feed_dir), "all"))


def dim_wishlists(spark, feed_dir):
    return tables.dim_wishlists(_wh(spark, feed_dir))


def fact_orders(spark, feed_dir):
    return tables.fact_orders(_wh(spark, feed_dir))


def fact_reviews(spark, feed_dir):
    return tables.fact_reviews(_wh(spark, feed_dir))


def fact_product_suppliers(spark, feed_dir):
    return tables.fact_product_suppliers(_wh(spark, feed_dir))


def fact_product_views(spark, feed_dir):
    return tables.fact_product_views(_wh(spark, feed_dir))


def fact_wishlist_items(spark, feed_dir):
    return tables.fact_wishlist_items(_wh(spark, feed_dir))


def calendar_gap_report(spark, feed_dir):
    return reports.calendar_gap_report(_op(spark, feed_dir), _wh(spark, feed_dir))


# ---------------------------------------------------------------- reports
def top_products_sold(spark, feed_dir):
    return reports.top_products_sold(_op(spark, feed_dir))


def revenue_by_category(spark, feed_dir):
    return reports.revenue_by_category(_op(spark, feed_dir))


def top_users_by_orders(spark, feed_dir):
    return reports.top_users_by_orders(_op(spark, feed_dir))


def monthly_average_order(spark, feed_dir):
    return reports.monthly_average_order(_op(spark, feed_dir))


def orders_by_year(spark, feed_dir):
    return reports.orders_by_year(_wh(spark, feed_dir))


def top_reviewed_products(spark, feed_dir):
    return reports.top_reviewed_products(_wh(spark, feed_dir))


def revenue_by_origin(spark, feed_dir):
    return reports.revenue_by_origin(_wh(spark, feed_dir))


def quarterly_sales_by_origin(spark, feed_dir):
    return reports.quarterly_sales_by_origin(_wh(spark, feed_dir))


def revenue_by_origin_lines(spark, feed_dir):
    return reports.revenue_by_origin_lines(_op(spark, feed_dir))


def quarterly_sales_by_origin_lines(spark, feed_dir):
    return reports.quarterly_sales_by_origin_lines(_op(spark, feed_dir))


def top_users_by_spend(spark, feed_dir):
    return reports.top_users_by_spend(_wh(spark, feed_dir))


def product_review_summary(spark, feed_dir):
    return reports.product_review_summary(_op(spark, feed_dir))


def daily_order_summary(spark, feed_dir):
    return reports.daily_order_summary(_wh(spark, feed_dir))


def quarterly_revenue_by_category(spark, feed_dir):
    return reports.quarterly_revenue_by_category(_op(spark, feed_dir))


def stock_value_by_category(spark, feed_dir):
    return reports.stock_value_by_category(_op(spark, feed_dir))


def approx_unique_viewers_by_product(spark, feed_dir):
    return reports.approx_unique_viewers_by_product(_op(spark, feed_dir))


def approx_order_amount_quantiles(spark, feed_dir):
    return reports.approx_order_amount_quantiles(_op(spark, feed_dir))


def weekly_sales_by_iso_week(spark, feed_dir):
    return reports.weekly_sales_by_iso_week(_wh(spark, feed_dir))


def revenue_by_flavor(spark, feed_dir):
    return reports.revenue_by_flavor(_op(spark, feed_dir))


def top_viewed_products(spark, feed_dir):
    return reports.top_viewed_products(_op(spark, feed_dir))


def top_wishlisted_products(spark, feed_dir):
    return reports.top_wishlisted_products(_op(spark, feed_dir))


def average_rating_by_category(spark, feed_dir):
    return reports.average_rating_by_category(_op(spark, feed_dir))


def monthly_orders_by_status(spark, feed_dir):
    return reports.monthly_orders_by_status(_op(spark, feed_dir))


def sales_by_payment_method(spark, feed_dir):
    return reports.sales_by_payment_method(_wh(spark, feed_dir))


def products_per_supplier(spark, feed_dir):
    return reports.products_per_supplier(_op(spark, feed_dir))


def view_to_purchase_conversion(spark, feed_dir):
    return reports.view_to_purchase_conversion(_op(spark, feed_dir))


def wishlist_to_purchase(spark, feed_dir):
    return reports.wishlist_to_purchase(_op(spark, feed_dir))


def orders_without_lines(spark, feed_dir):
    return reports.orders_without_lines(_op(spark, feed_dir))


def order_total_mismatch(spark, feed_dir):
    return reports.order_total_mismatch(_op(spark, feed_dir))


def quarantine_by_rule(spark, feed_dir):
    return analysis.quarantine_by_rule(_op(spark, feed_dir))


def margin_by_product(spark, feed_dir):
    return analysis.margin_by_product(_op(spark, feed_dir))


def products_bought_together(spark, feed_dir):
    return analysis.products_bought_together(_op(spark, feed_dir))


def buyer_retention_by_cohort(spark, feed_dir):
    return analysis.buyer_retention_by_cohort(_op(spark, feed_dir))


def late_arrivals_report(spark, feed_dir):
    return reports.late_arrivals_report(read_feeds(spark, feed_dir, list(reports.EVENT_TIME)))


def duplicate_deliveries(spark, feed_dir):
    return reports.duplicate_deliveries(read_feeds(spark, feed_dir))


# ------------------------------------------------- history, deletes, audits
def user_history(spark, feed_dir):
    """Every version of the type 2 user history."""
    return state.history(spark, feed_dir).select(
        "email", "start_date", "end_date", "is_current", "username", "password", "created_at", "updated_at")


def apply_user_changes(spark, feed_dir):
    """Every version of the user history to which the weekly records were applied batch by batch."""
    from brewlake.plans.history import user_versions
    return user_versions(state.applied_history(spark, feed_dir))


def current_users(spark, feed_dir):
    from brewlake.plans.history import current_users as live
    return live(state.history(spark, feed_dir))


def user_version_at_order(spark, feed_dir):
    from brewlake.plans.history import user_version_at_order as at_order
    return at_order(_op(spark, feed_dir), state.history(spark, feed_dir))


def delete_users_cascade(spark, feed_dir):
    """Delete the test-inbox users with everything they own; rows before and deleted per table."""
    return state.after_delete(spark, feed_dir, "cascade")


def erase_users_from_warehouse(spark, feed_dir):
    """Erase the test-inbox users and their activity from the warehouse; rows before and deleted per table."""
    return state.after_delete(spark, feed_dir, "erase")


def fact_order_lines(spark, feed_dir):
    """Order lines of the warehouse, which add up to its order fact."""
    from brewlake.plans.warehouse import load_order_lines
    wh = state.warehouse(spark, feed_dir)
    load_order_lines(state.operational(spark, feed_dir), wh)
    return tables.fact_order_lines(wh)


def delete_categories_set_null(spark, feed_dir):
    """Delete the gift-set categories; their products keep loading with no category."""
    return state.after_delete(spark, feed_dir, "set_null")


def delete_users_restricted(spark, feed_dir):
    """Refuse to delete warehouse users still referenced by facts; what blocks it."""
    return state.after_delete(spark, feed_dir, "restrict")


def audit_unique_keys(spark, feed_dir):
    from brewlake.plans.maintenance import audit_unique_keys as audit
    return audit(state.operational(spark, feed_dir))


def audit_foreign_keys(spark, feed_dir):
    from brewlake.plans.maintenance import audit_foreign_keys as audit
    return audit(state.warehouse(spark, feed_dir))


def incremental_weekly_refresh(spark, feed_dir):
    """Order facts after refreshing week by week, item counts as first seen."""
    return tables.fact_orders(state.weekly(spark, feed_dir))


def audit_warehouse_keys(spark, feed_dir):
    """Repeated ids per warehouse table after a load (zero everywhere when correct)."""
    from brewlake.plans.maintenance import audit_warehouse_keys as audit
    return audit(state.warehouse(spark, feed_dir))
