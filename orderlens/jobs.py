"""Ready-to-run jobs.

Each job reads the order-management tables from ``base_dir`` (one Parquet file
per table, named after the table) and returns its result as a DataFrame. Jobs
that publish or ingest data write it under the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans import (
    assortment,
    conformance,
    customers,
    effects,
    employees,
    fulfilment,
    history,
    ingest,
    logistics,
    loyalty,
    mart,
    models,
    outlook,
    products,
    quality,
    reconciliation,
    returns,
    sales,
    turning_points,
    views,
)
from orderlens.session import new_output_path, shared_folder
from orderlens.sources import load_tables, read_table
from orderlens.sources.batch_table import BatchTable
from orderlens.sources.streams import read_stream
from orderlens.streaming import orders, revenue


def _read(spark: SparkSession, base_dir: str, *names: str):
    return [read_table(spark, base_dir, n) for n in names]


# --- data quality ---------------------------------------------------------

def active_customer_count(spark: SparkSession, base_dir: str) -> DataFrame:
    (h,) = _read(spark, base_dir, "order_headers")
    return quality.active_customer_count(h)


def total_net_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    (d,) = _read(spark, base_dir, "order_details")
    return quality.total_net_revenue(d)


def unshipped_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    (h,) = _read(spark, base_dir, "order_headers")
    return quality.unshipped_orders(h)


def ship_date_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    (h,) = _read(spark, base_dir, "order_headers")
    return quality.ship_date_anomalies(h)


def reorder_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    (p,) = _read(spark, base_dir, "products")
    return quality.reorder_alerts(p)


def late_arriving_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    (h,) = _read(spark, base_dir, "order_headers")
    return quality.late_arriving_orders(h)


def overdue_open_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    (h,) = _read(spark, base_dir, "order_headers")
    return quality.overdue_open_orders(h)


def referential_integrity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return quality.referential_integrity_report(
        t.order_headers, t.order_details, t.products, t.customer_accounts,
        t.employees, t.shippers, t.categories,
    )


def quarantine_order_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the quarantined lines with their reason and returns them."""
    d, h, p = _read(spark, base_dir, "order_details", "order_headers", "products")
    out = quality.quarantine_order_details(d, h, p)
    return ingest.write_table(out, new_output_path(spark, "quarantined_lines"))


def quarantine_order_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the quarantined order ids with their reason and returns them."""
    h, c, e, s = _read(spark, base_dir, "order_headers", "customer_accounts", "employees", "shippers")
    out = quality.quarantine_order_headers(h, c, e, s)
    return ingest.write_table(out, new_output_path(spark, "quarantined_orders"))


# --- ingest ----------------------------------------------------------------

def ingest_order_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the current orders table (newest version per order) and returns it."""
    (h,) = _read(spark, base_dir, "order_headers")
    return ingest.write_table(ingest.current_orders(h), new_output_path(spark, "current_orders"))


def ingest_order_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the clean lines table (distinct, priced, flagged) and returns it."""
    d, h, p = _read(spark, base_dir, "order_details", "order_headers", "products")
    return ingest.write_table(ingest.clean_lines(d, h, p), new_output_path(spark, "clean_lines"))


def order_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the order version history table and returns it."""
    (h,) = _read(spark, base_dir, "order_headers")
    return ingest.write_table(ingest.version_history(h), new_output_path(spark, "order_version_history"))


def conform_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the country mapping table and returns it."""
    c, h = _read(spark, base_dir, "customer_accounts", "order_headers")
    return ingest.write_table(conformance.conform_countries(c, h), new_output_path(spark, "country_mapping"))


# --- sales -----------------------------------------------------------------

def monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    h, d = _read(spark, base_dir, "order_headers", "order_details")
    return sales.monthly_revenue(h, d)


def cumulative_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    h, d = _read(spark, base_dir, "order_headers", "order_details")
    return sales.cumulative_revenue(h, d)


def monthly_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    h, d = _read(spark, base_dir, "order_headers", "order_details")
    return sales.monthly_growth(h, d)


def new_customers_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    (h,) = _read(spark, base_dir, "order_headers")
    return sales.new_customers_by_year(h)


def sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    (d,) = _read(spark, base_dir, "order_details")
    return sales.sales_summary(d)


def regional_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    h, d = _read(spark, base_dir, "order_headers", "order_details")
    return sales.regional_turnover(h, d)


def regional_order_value(spark: SparkSession, base_dir: str) -> DataFrame:
    h, d = _read(spark, base_dir, "order_headers", "order_details")
    return sales.regional_order_value(h, d)


def order_size_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    (d,) = _read(spark, base_dir, "order_details")
    return sales.order_size_classes(d)


def order_size_classes_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    (d,) = _read(spark, base_dir, "order_details")
    return sales.order_size_classes_approx(d)


def order_amount_deciles(spark: SparkSession, base_dir: str) -> DataFrame:
    (d,) = _read(spark, base_dir, "order_details")
    return sales.order_amount_deciles(d)


def freight_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    (h,) = _read(spark, base_dir, "order_headers")
    return sales.freight_by_country(h)


def daily_revenue_moving_average(spark: SparkSession, base_dir: str) -> DataFrame:
    h, d = _read(spark, base_dir, "order_headers", "order_details")
    return sales.daily_revenue_moving_average(h, d)


def order_weekday_hour_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    h, d = _read(spark, base_dir, "order_headers", "order_details")
    return sales.order_weekday_hour_profile(h, d)


def distinct_customers_by_month_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    (h,) = _read(spark, base_dir, "order_headers")
    return sales.distinct_customers_by_month_approx(h)


def revenue_rollup_country_category_year(spark: SparkSession, base_dir: str) -> DataFrame:
    h, d, p, c = _read(spark, base_dir, "order_headers", "order_details", "products", "categories")
    return sales.revenue_rollup_country_category_year(h, d, p, c)


# --- customers -------------------------------------------------------------

def top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    h, d = _read(spark, base_dir, "order_headers", "order_details")
    return customers.top_customers(h, d)


def rfm_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    h, d = _read(spark, base_dir, "order_headers", "order_details")
    return customers.rfm_segments(h, d)


def rfm_segments_recent_first(spark: SparkSession, base_dir: str) -> DataFrame:
    h, d = _read(spark, base_dir, "order_headers", "order_details")
    return customers.rfm_segments(h, d, recent_is_best=True)


def inactive_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    (h,) = _read(spark, base_dir, "order_headers")
    return customers.inactive_customers(h)


def basket_vs_country(spark: SparkSession, base_dir: str) -> DataFrame:
    h, d = _read(spark, base_dir, "order_headers", "order_details")
    return customers.basket_vs_country(h, d)


def customer_lifetime_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    h, d = _read(spark, base_dir, "order_headers", "order_details")
    return customers.customer_lifetime_revenue(h, d)


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    (h,) = _read(spark, base_dir, "order_headers")
    return customers.customer_cohort_retention(h)


def customer_order_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    (h,) = _read(spark, base_dir, "order_headers")
    return customers.customer_order_intervals(h)


def top_customers_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    h, d = _read(spark, base_dir, "order_headers", "order_details")
    return customers.top_customers_by_country(h, d)


def customer_buying_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    (h,) = _read(spark, base_dir, "order_headers")
    return customers.customer_buying_sessions(h)


def customer_country_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    h, d, c = _read(spark, base_dir, "order_headers", "order_details", "customer_accounts")
    return conformance.customer_country_revenue(h, d, c)


def foreign_ship_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    h, c = _read(spark, base_dir, "order_headers", "customer_accounts")
    return conformance.foreign_ship_orders(h, c)


def customer_reactivation(spark: SparkSession, base_dir: str) -> DataFrame:
    h, d = _read(spark, base_dir, "order_headers", "order_details")
    return customers.customer_reactivation(h, d)


def customer_ship_country_mismatch_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    h, c = _read(spark, base_dir, "order_headers", "customer_accounts")
    return conformance.customer_ship_country_mismatch_rate(h, c)


def duplicate_customer_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    (c,) = _read(spark, base_dir, "customer_accounts")
    return conformance.duplicate_customer_accounts(c)


# --- products --------------------------------------------------------------

def product_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    (d,) = _read(spark, base_dir, "order_details")
    return products.product_revenue(d)


def product_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    d, p = _read(spark, base_dir, "order_details", "products")
    return products.product_ranking(d, p)


def discount_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    (d,) = _read(spark, base_dir, "order_details")
    return products.discount_impact(d)


def product_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    (d,) = _read(spark, base_dir, "order_details")
    return products.product_pairs(d)


def category_share(spark: SparkSession, base_dir: str) -> DataFrame:
    d, p, c = _read(spark, base_dir, "order_details", "products", "categories")
    return products.category_share(d, p, c)


def product_pair_association(spark: SparkSession, base_dir: str) -> DataFrame:
    (d,) = _read(spark, base_dir, "order_details")
    return products.product_pair_association(d)


def frequent_product_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    (d,) = _read(spark, base_dir, "order_details")
    return products.frequent_product_sets(d)


def top_products_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    d, p, c = _read(spark, base_dir, "order_details", "products", "categories")
    return products.top_products_per_category(d, p, c)


def product_abc_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    d, p = _read(spark, base_dir, "order_details", "products")
    return products.product_abc_classes(d, p)


def stock_cover_days(spark: SparkSession, base_dir: str) -> DataFrame:
    h, d, p = _read(spark, base_dir, "order_headers", "order_details", "products")
    return products.stock_cover_days(h, d, p)


def slow_moving_products(spark: SparkSession, base_dir: str) -> DataFrame:
    h, d, p = _read(spark, base_dir, "order_headers", "order_details", "products")
    return products.slow_moving_products(h, d, p)


def reorder_lead_time_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    h, d, p, s = _read(spark, base_dir, "order_headers", "order_details", "products", "shippers")
    return products.reorder_lead_time_risk(h, d, p, s)


def realized_price_vs_list(spark: SparkSession, base_dir: str) -> DataFrame:
    d, p = _read(spark, base_dir, "order_details", "products")
    return products.realized_price_vs_list(d, p)


def category_yearly_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    h, d, p, c = _read(spark, base_dir, "order_headers", "order_details", "products", "categories")
    return products.category_yearly_growth(h, d, p, c)


def discount_elasticity_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    d, p, c = _read(spark, base_dir, "order_details", "products", "categories")
    return products.discount_elasticity_by_category(d, p, c)


def product_price_elasticity(spark: SparkSession, base_dir: str) -> DataFrame:
    (d,) = _read(spark, base_dir, "order_details")
    return products.product_price_elasticity(d)


def top_products_by_units(spark: SparkSession, base_dir: str) -> DataFrame:
    (d,) = _read(spark, base_dir, "order_details")
    return products.top_products_by_units(d)


def top_products_by_units_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    (d,) = _read(spark, base_dir, "order_details")
    return products.top_products_by_units_approx(d)


# --- employees -------------------------------------------------------------

def employee_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    e, h, d = _read(spark, base_dir, "employees", "order_headers", "order_details")
    return employees.employee_revenue(e, h, d)


def employee_territories(spark: SparkSession, base_dir: str) -> DataFrame:
    h, d = _read(spark, base_dir, "order_headers", "order_details")
    return employees.employee_territories(h, d)


def employee_monthly_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    h, d = _read(spark, base_dir, "order_headers", "order_details")
    return employees.employee_monthly_leaderboard(h, d)


def employee_order_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    h, d = _read(spark, base_dir, "order_headers", "order_details")
    return employees.employee_order_profile(h, d)


def rep_tenure_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    e, h, d = _read(spark, base_dir, "employees", "order_headers", "order_details")
    return employees.rep_tenure_performance(e, h, d)


def management_chain_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    e, h, d = _read(spark, base_dir, "employees", "order_headers", "order_details")
    return employees.management_chain_revenue(e, h, d)


# --- logistics -------------------------------------------------------------

def shipping_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    h, s = _read(spark, base_dir, "order_headers", "shippers")
    return logistics.shipping_performance(h, s)


def late_shipment_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    h, s = _read(spark, base_dir, "order_headers", "shippers")
    return logistics.late_shipment_rate(h, s)


def shipping_lead_times(spark: SparkSession, base_dir: str) -> DataFrame:
    h, s = _read(spark, base_dir, "order_headers", "shippers")
    return logistics.shipping_lead_times(h, s)


def shipping_lead_times_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    h, s = _read(spark, base_dir, "order_headers", "shippers")
    return logistics.shipping_lead_times(h, s, by="ship_country")


def shipper_lead_time_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    h, s = _read(spark, base_dir, "order_headers", "shippers")
    return logistics.shipper_lead_time_percentiles(h, s)


def shipper_lead_time_percentiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    h, s = _read(spark, base_dir, "order_headers", "shippers")
    return logistics.shipper_lead_time_percentiles_approx(h, s)


def freight_estimate_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    h, s = _read(spark, base_dir, "order_headers", "shippers")
    return logistics.freight_estimate_revisions(h, s)


def carrier_cost_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    h, s = _read(spark, base_dir, "order_headers", "shippers")
    return logistics.carrier_cost_per_day(h, s)


def open_backlog_by_shipper(spark: SparkSession, base_dir: str) -> DataFrame:
    (h,) = _read(spark, base_dir, "order_headers")
    return logistics.open_backlog_by_shipper(h)


# --- published views -------------------------------------------------------

def publish_kpi_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publishes shipping_performance, regional_turnover and order_size_classes as views."""
    h, d, s = _read(spark, base_dir, "order_headers", "order_details", "shippers")
    results = {
        "shipping_performance": logistics.shipping_performance(h, s),
        "regional_turnover": sales.regional_turnover(h, d),
        "order_size_classes": sales.order_size_classes(d),
    }
    return views.publish_views(spark, results, f"{shared_folder(spark)}/kpi_views")


def publish_sales_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publishes all order lines with their names and delivery facts as view ``sales_mart``."""
    lines = mart.sales_mart(load_tables(spark, base_dir))
    return views.publish_view(spark, "sales_mart", lines, f"{shared_folder(spark)}/marts")


def publish_customer_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publishes all customer accounts with what sales staff ask about them as view ``customer_mart``."""
    accounts = mart.customer_mart(load_tables(spark, base_dir), read_table(spark, base_dir, "order_returns"))
    return views.publish_view(spark, "customer_mart", accounts, f"{shared_folder(spark)}/marts")


# --- past reports, returns and reconciliation ---------------------------------

def order_backlog_history(spark: SparkSession, base_dir: str) -> DataFrame:
    (h,) = _read(spark, base_dir, "order_headers")
    return history.order_backlog_history(h)


def churn_alert_history(spark: SparkSession, base_dir: str) -> DataFrame:
    (h,) = _read(spark, base_dir, "order_headers")
    return history.churn_alert_history(h)


def customer_segment_migration(spark: SparkSession, base_dir: str) -> DataFrame:
    h, d = _read(spark, base_dir, "order_headers", "order_details")
    return customers.customer_segment_migration(h, d)


def monthly_revenue_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    h, d = _read(spark, base_dir, "order_headers", "order_details")
    return sales.monthly_revenue_restatement(h, d)


def product_return_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    d, r = _read(spark, base_dir, "order_details", "order_returns")
    return returns.product_return_rates(d, r)


def revenue_after_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    h, d, r = _read(spark, base_dir, "order_headers", "order_details", "order_returns")
    return returns.revenue_after_returns(h, d, r)


def revenue_variance_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reconciliation.revenue_variance_report(load_tables(spark, base_dir))


# --- fulfilment, waits and effects --------------------------------------------

def backlog_fill_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    h, d, p = _read(spark, base_dir, "order_headers", "order_details", "products")
    return fulfilment.backlog_fill_plan(h, d, p)


def order_line_freight(spark: SparkSession, base_dir: str) -> DataFrame:
    h, d = _read(spark, base_dir, "order_headers", "order_details")
    return fulfilment.order_line_freight(h, d)


def time_to_next_order(spark: SparkSession, base_dir: str) -> DataFrame:
    (h,) = _read(spark, base_dir, "order_headers")
    return customers.time_to_next_order(h)


def customers_shared_between_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes a sketch of every month's customers and compares months by them alone."""
    (h,) = _read(spark, base_dir, "order_headers")
    sketches = ingest.write_table(loyalty.monthly_customer_sketches(h), new_output_path(spark, "customer_sketches"))
    return loyalty.customers_shared_between_months(sketches)


def purchase_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    h, d = _read(spark, base_dir, "order_headers", "order_details")
    return loyalty.purchase_sequences(h, d)


def product_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    (d,) = _read(spark, base_dir, "order_details")
    return assortment.product_groups(d)


def matched_discount_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    h, d = _read(spark, base_dir, "order_headers", "order_details")
    return effects.matched_discount_effect(h, d)


def revenue_level_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    h, d, c = _read(spark, base_dir, "order_headers", "order_details", "customer_accounts")
    return turning_points.revenue_level_shifts(h, d, c)


# --- streaming -------------------------------------------------------------

# Each job runs until it has read all files there are. With ``state_dir`` it keeps
# its table and its progress there, and the next run goes on where it stopped.
# Without it, every run starts afresh in a folder of its own.

def stream_order_headers_current(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Streams the header extract into a current orders table and returns the table."""
    root = state_dir or new_output_path(spark, "stream_current_orders")
    table = ingest.current_orders_table(spark, f"{root}/orders")
    stream = read_stream(spark, base_dir, "order_headers")
    orders.keep_current_orders(stream, table, f"{root}/checkpoint").awaitTermination()
    return table.read()


def stream_hourly_order_counts(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Streams headers into current orders, then counts distinct orders per hour."""
    return orders.hourly_order_counts(stream_order_headers_current(spark, base_dir, state_dir))


def stream_new_customer_alerts(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Streams headers and keeps one corrected first-order alert per customer."""
    root = state_dir or new_output_path(spark, "stream_new_customer_alerts")
    current = ingest.current_orders_table(spark, f"{root}/orders")
    alerts = BatchTable(spark, f"{root}/alerts", orders.FIRST_ORDER_SCHEMA, ["customer_id"])
    stream = read_stream(spark, base_dir, "order_headers")
    orders.alert_new_customers(stream, current, alerts, f"{root}/checkpoint").awaitTermination()
    return alerts.read()


def stream_overdue_order_alerts(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Streams headers and keeps one alert per order not shipped by its required date."""
    root = state_dir or new_output_path(spark, "stream_overdue_order_alerts")
    watched = BatchTable(spark, f"{root}/orders", orders.WATCHED_SCHEMA, ["order_id"])
    alerts = BatchTable(spark, f"{root}/alerts", orders.OVERDUE_SCHEMA, ["order_id"])
    clock = BatchTable(spark, f"{root}/clock", orders.CLOCK_SCHEMA, ["name"])
    stream = read_stream(spark, base_dir, "order_headers")
    orders.alert_overdue_orders(stream, watched, alerts, clock, f"{root}/checkpoint").awaitTermination()
    return alerts.read()


def stream_monthly_revenue(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Streams lines into revenue per order and keeps the monthly revenue in a table of its own."""
    root = state_dir or new_output_path(spark, "stream_monthly_revenue")
    totals = BatchTable(spark, f"{root}/order_revenue", revenue.ORDER_REVENUE_SCHEMA, ["order_id"])
    updates = revenue.order_revenue_updates(read_stream(spark, base_dir, "order_details"))
    revenue.run_into_table(updates, totals, f"{root}/checkpoint").awaitTermination()
    months = BatchTable(spark, f"{root}/monthly_revenue", revenue.MONTHLY_REVENUE_SCHEMA, ["order_year", "order_month"])
    months.replace(revenue.monthly_revenue_of(totals.read(), read_table(spark, base_dir, "order_headers")))
    return months.read()


def stream_product_units_sliding_week(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Streams lines into units per order and returns them per product and sliding 7-day window."""
    root = state_dir or new_output_path(spark, "stream_product_units_sliding_week")
    totals = BatchTable(spark, f"{root}/order_units", revenue.ORDER_UNITS_SCHEMA, ["order_id", "product_id"])
    updates = revenue.order_units_updates(read_stream(spark, base_dir, "order_details"))
    revenue.run_into_table(updates, totals, f"{root}/checkpoint").awaitTermination()
    return revenue.sliding_week_units_of(totals.read(), read_table(spark, base_dir, "order_headers"))


def stream_daily_revenue_watermarked(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Streams lines into daily revenue closed by a two-day lateness watermark."""
    root = state_dir or new_output_path(spark, "stream_daily_revenue_watermarked")
    waiting = BatchTable(spark, f"{root}/waiting", revenue.WAITING_LINE_SCHEMA, ["order_id", "line_no"])
    lines, headers = read_stream(spark, base_dir, "order_details"), read_table(spark, base_dir, "order_headers")
    revenue.date_lines(lines, headers, f"{root}/dated", waiting, f"{root}/dating").awaitTermination()
    days = BatchTable(spark, f"{root}/days", revenue.DAILY_REVENUE_SCHEMA, ["order_day"])
    dated = spark.readStream.schema(revenue.DATED_LINE_SCHEMA).parquet(f"{root}/dated")
    updates = revenue.daily_revenue_watermarked(dated)
    revenue.run_into_table(updates, days, f"{root}/checkpoint", output_mode="append").awaitTermination()
    return days.read()


# --- learned models --------------------------------------------------------

def customer_segment_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    h, d = _read(spark, base_dir, "order_headers", "order_details")
    return models.customer_segment_clusters(h, d)


def churn_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    h, d = _read(spark, base_dir, "order_headers", "order_details")
    return models.churn_risk_model(h, d)


def customer_lifetime_value_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    h, d = _read(spark, base_dir, "order_headers", "order_details")
    return models.customer_lifetime_value_forecast(h, d)


def open_order_late_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    (h,) = _read(spark, base_dir, "order_headers")
    return outlook.open_order_late_risk(h)


def country_revenue_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    h, d, c = _read(spark, base_dir, "order_headers", "order_details", "customer_accounts")
    return outlook.country_revenue_forecast(h, d, c)


def customer_features(spark: SparkSession, base_dir: str) -> DataFrame:
    h, d = _read(spark, base_dir, "order_headers", "order_details")
    return models.customer_features_as_of_latest(h, d)


def product_monthly_units(spark: SparkSession, base_dir: str) -> DataFrame:
    h, d = _read(spark, base_dir, "order_headers", "order_details")
    return models.product_monthly_units(h, d)


def product_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    h, d = _read(spark, base_dir, "order_headers", "order_details")
    return models.product_demand_forecast(h, d)


def product_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    h, d, p = _read(spark, base_dir, "order_headers", "order_details", "products")
    return models.product_recommendations(h, d, p)
