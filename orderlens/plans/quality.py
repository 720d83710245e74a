"""Data-quality audits, backlog lists and stock alerts.

These analyses read the extracts as they are: nothing here changes or removes
rows from the revenue figures. Where a rule needs "today", it is the latest
order date in the data, never the wall clock, so results are reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import day_gap
from orderlens.plans.sql_blocks import WITH_CURRENT, WITH_LINES
from orderlens.sources import current_headers, latest_order_date, priced_lines

MICROS_PER_DAY = 86_400_000_000


def active_customer_count(headers: DataFrame) -> DataFrame:
    """Distinct non-null customer ids among current headers; one row, 0 when empty."""
    return current_headers(headers).agg(
        F.count_distinct("customer_id").alias("customer_count")
    )


ACTIVE_CUSTOMER_COUNT_SQL = WITH_CURRENT + """
SELECT count(DISTINCT customer_id) AS customer_count FROM current_headers
"""


def total_net_revenue(details: DataFrame) -> DataFrame:
    """Reconciliation total: net revenue over every distinct line, no exclusions."""
    return priced_lines(details).agg(F.sum("net").cast("decimal(38,8)").alias("net_revenue"))


TOTAL_NET_REVENUE_SQL = WITH_LINES + """
SELECT CAST(sum(net) AS DECIMAL(38,8)) AS net_revenue FROM lines
"""


def unshipped_orders(headers: DataFrame) -> DataFrame:
    """Backlog: current orders with no ship date, with or without lines."""
    return (
        current_headers(headers)
        .where(F.col("shipped_date").isNull())
        .select("order_id", "customer_id", "order_date", "required_date", "freight")
    )


UNSHIPPED_ORDERS_SQL = WITH_CURRENT + """
SELECT order_id, customer_id, order_date, required_date, freight
FROM current_headers WHERE shipped_date IS NULL
"""


def ship_date_anomalies(headers: DataFrame) -> DataFrame:
    """Current orders shipped strictly before they were placed, with the day gap.

    The gap counts calendar dates, so it is 0 within one date and negative
    otherwise.
    """
    return (
        current_headers(headers)
        .where(F.col("shipped_date") < F.col("order_date"))
        .select(
            "order_id",
            "customer_id",
            "order_date",
            "shipped_date",
            day_gap("shipped_date", "order_date").cast("int").alias("days_to_ship"),
        )
    )


SHIP_DATE_ANOMALIES_SQL = WITH_CURRENT + """
SELECT order_id, customer_id, order_date, shipped_date,
       CAST(CAST(shipped_date AS DATE) - CAST(order_date AS DATE) AS INTEGER) AS days_to_ship
FROM current_headers WHERE shipped_date < order_date
"""


def reorder_alerts(products: DataFrame) -> DataFrame:
    """Active products with stock at or below the reorder level, lowest stock first."""
    return (
        products.where(
            (~F.col("discontinued")) & (F.col("units_in_stock") <= F.col("reorder_level"))
        )
        .select("product_id", "product_name", "units_in_stock", "reorder_level", "units_on_order")
        .orderBy("units_in_stock", "product_id")
    )


REORDER_ALERTS_SQL = """
SELECT product_id, product_name, units_in_stock, reorder_level, units_on_order
FROM products WHERE NOT discontinued AND units_in_stock <= reorder_level
ORDER BY units_in_stock, product_id
"""


def late_arriving_orders(headers: DataFrame, max_lag_days: int = 30) -> DataFrame:
    """Orders first extracted more than ``max_lag_days`` (exact duration) after placement.

    order_date comes from the order's highest version; lag_days is the lag in
    whole days, rounded down.
    """
    per_order = headers.groupBy("order_id").agg(
        F.max_by("order_date", "row_version").alias("order_date"),
        F.min("extracted_at").alias("first_extracted_at"),
    )
    lag = F.timestamp_diff("MICROSECOND", F.col("order_date"), F.col("first_extracted_at"))
    return per_order.where(lag > F.lit(max_lag_days * MICROS_PER_DAY)).select(
        "order_id",
        "order_date",
        "first_extracted_at",
        F.floor(lag / F.lit(MICROS_PER_DAY)).cast("bigint").alias("lag_days"),
    )


LATE_ARRIVING_ORDERS_SQL = WITH_CURRENT + """,
firsts AS (SELECT order_id, min(extracted_at) AS first_extracted_at
           FROM order_headers GROUP BY order_id)
SELECT h.order_id, h.order_date, f.first_extracted_at,
       CAST(floor(date_diff('microsecond', h.order_date, f.first_extracted_at)
                  / 86400000000.0) AS BIGINT) AS lag_days
FROM current_headers h JOIN firsts f USING (order_id)
WHERE date_diff('microsecond', h.order_date, f.first_extracted_at) > 30 * 86400000000
"""


def overdue_open_orders(headers: DataFrame) -> DataFrame:
    """Unshipped current orders whose required date is before the latest order date."""
    current = current_headers(headers)
    as_of = latest_order_date(headers).select("as_of").scalar()
    return current.where(
        F.col("shipped_date").isNull() & (F.col("required_date") < as_of)
    ).select(
        "order_id",
        "customer_id",
        "required_date",
        day_gap(as_of, F.col("required_date")).cast("int").alias("days_overdue"),
    )


OVERDUE_OPEN_ORDERS_SQL = WITH_CURRENT + """,
a AS (SELECT max(order_date) AS as_of FROM current_headers)
SELECT order_id, customer_id, required_date,
       CAST(CAST(as_of AS DATE) - CAST(required_date AS DATE) AS INTEGER) AS days_overdue
FROM current_headers, a WHERE shipped_date IS NULL AND required_date < as_of
"""


def _keys(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Distinct non-null key values of a table with a presence flag."""
    return (
        df.select(F.col(column).alias(alias))
        .where(F.col(alias).isNotNull())
        .distinct()
        .withColumn(f"{alias}_known", F.lit(True))
    )


def _flag_known(df: DataFrame, column: str, reference: DataFrame, ref_column: str, flag: str) -> DataFrame:
    """Left-join a reference key set and add ``flag``: does ``column`` occur in it."""
    keys = _keys(reference, ref_column, f"_{flag}_key")
    joined = df.join(keys, df[column] == keys[f"_{flag}_key"], "left")
    return joined.withColumn(flag, F.coalesce(F.col(f"_{flag}_key_known"), F.lit(False))).drop(
        f"_{flag}_key", f"_{flag}_key_known"
    )


def line_failure_reason(order_known: Column, product_known: Column) -> Column:
    """The first validation rule a line breaks, NULL when it passes all of them."""
    q, p, d = F.col("quantity"), F.col("unit_price"), F.col("discount")
    return (
        F.when(q.isNull(), "missing_quantity")
        .when(q <= 0, "non_positive_quantity")
        .when(p.isNull(), "missing_price")
        .when(p < 0, "negative_price")
        .when(d.isNull(), "missing_discount")
        .when((d < 0) | (d >= 1), "discount_out_of_range")
        .when(~order_known, "unknown_order")
        .when(~product_known, "unknown_product")
    )


def checked_lines(details: DataFrame, headers: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct lines with their net revenue and the first rule each breaks."""
    lines = priced_lines(details)
    lines = _flag_known(lines, "order_id", headers, "order_id", "_order_known")
    lines = _flag_known(lines, "product_id", products, "product_id", "_product_known")
    return lines.withColumn(
        "reason", line_failure_reason(F.col("_order_known"), F.col("_product_known"))
    ).drop("_order_known", "_product_known")


LINE_COLUMNS = ["order_id", "line_no", "product_id", "unit_price", "quantity", "discount"]


def quarantine_order_details(details: DataFrame, headers: DataFrame, products: DataFrame) -> DataFrame:
    """Lines failing validation, as stored, with the first rule each breaks."""
    return checked_lines(details, headers, products).where(F.col("reason").isNotNull()).select(
        *LINE_COLUMNS, "reason"
    )


QUARANTINE_ORDER_DETAILS_SQL = WITH_LINES + """
SELECT order_id, line_no, product_id, unit_price, quantity, discount,
       CASE WHEN quantity IS NULL THEN 'missing_quantity'
            WHEN quantity <= 0 THEN 'non_positive_quantity'
            WHEN unit_price IS NULL THEN 'missing_price'
            WHEN unit_price < 0 THEN 'negative_price'
            WHEN discount IS NULL THEN 'missing_discount'
            WHEN discount < 0 OR discount >= 1 THEN 'discount_out_of_range'
            WHEN order_id NOT IN (SELECT order_id FROM order_headers) THEN 'unknown_order'
            WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
       END AS reason
FROM lines WHERE reason IS NOT NULL
"""


def quarantine_order_headers(
    headers: DataFrame, customers: DataFrame, employees: DataFrame, shippers: DataFrame
) -> DataFrame:
    """Current headers breaking a reference or date rule, with the first rule broken."""
    orders = current_headers(headers)
    orders = _flag_known(orders, "customer_id", customers, "customer_id", "_cust")
    orders = _flag_known(orders, "employee_id", employees, "employee_id", "_emp")
    orders = _flag_known(orders, "ship_via", shippers, "shipper_id", "_ship")
    reason = (
        F.when(F.col("customer_id").isNull(), "missing_customer")
        .when(~F.col("_cust"), "unknown_customer")
        .when(F.col("employee_id").isNull(), "missing_employee")
        .when(~F.col("_emp"), "unknown_employee")
        .when(F.col("shipped_date") < F.col("order_date"), "shipped_before_ordered")
        .when(F.col("ship_via").isNotNull() & ~F.col("_ship"), "unknown_shipper")
        .when(F.col("freight").isNull(), "missing_freight")
        .when(F.col("freight") < 0, "negative_freight")
    )
    return (
        orders.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("order_id", "row_version", "reason")
    )


QUARANTINE_ORDER_HEADERS_SQL = WITH_CURRENT + """
SELECT order_id, row_version,
       CASE WHEN customer_id IS NULL THEN 'missing_customer'
            WHEN customer_id NOT IN (SELECT customer_id FROM customer_accounts) THEN 'unknown_customer'
            WHEN employee_id IS NULL THEN 'missing_employee'
            WHEN employee_id NOT IN (SELECT employee_id FROM employees) THEN 'unknown_employee'
            WHEN shipped_date < order_date THEN 'shipped_before_ordered'
            WHEN ship_via IS NOT NULL AND ship_via NOT IN (SELECT shipper_id FROM shippers)
                THEN 'unknown_shipper'
            WHEN freight IS NULL THEN 'missing_freight'
            WHEN freight < 0 THEN 'negative_freight'
       END AS reason
FROM current_headers WHERE reason IS NOT NULL
"""


def _check(name: str, df: DataFrame, column: str, reference: DataFrame, ref_column: str) -> DataFrame:
    """checked = rows with a non-null reference; violations = those not found."""
    flagged = _flag_known(df.select(column), column, reference, ref_column, "_found")
    return flagged.agg(
        F.lit(name).alias("check_name"),
        F.count(column).alias("checked"),
        F.count(F.when(F.col(column).isNotNull() & ~F.col("_found"), 1)).alias("violations"),
    )


def referential_integrity_report(
    headers: DataFrame,
    details: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    employees: DataFrame,
    shippers: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Counts of broken references between orders, lines and dimensions, one row per check."""
    lines = priced_lines(details).select("order_id", "product_id")
    orders = current_headers(headers).select("order_id", "customer_id", "employee_id", "ship_via")
    with_lines = _flag_known(orders.select("order_id"), "order_id", lines, "order_id", "_has_lines")
    checks = [
        _check("line_order", lines, "order_id", headers, "order_id"),
        _check("line_product", lines, "product_id", products, "product_id"),
        with_lines.agg(
            F.lit("order_without_lines").alias("check_name"),
            F.count(F.lit(1)).alias("checked"),
            F.count(F.when(~F.col("_has_lines"), 1)).alias("violations"),
        ),
        _check("order_customer", orders, "customer_id", customers, "customer_id"),
        _check("order_employee", orders, "employee_id", employees, "employee_id"),
        _check("order_shipper", orders, "ship_via", shippers, "shipper_id"),
        _check("product_category", products, "category_id", categories, "category_id"),
        _check("employee_manager", employees, "reports_to", employees, "employee_id"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


REFERENTIAL_INTEGRITY_REPORT_SQL = WITH_CURRENT + """,
""" + WITH_LINES[len("WITH "):] + """
SELECT 'line_order' AS check_name, count(order_id) AS checked,
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM order_headers)) AS violations
FROM lines
UNION ALL
SELECT 'line_product', count(product_id),
       count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM products)) FROM lines
UNION ALL
SELECT 'order_without_lines', count(*),
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM lines)) FROM current_headers
UNION ALL
SELECT 'order_customer', count(customer_id),
       count(*) FILTER (WHERE customer_id IS NOT NULL
                        AND customer_id NOT IN (SELECT customer_id FROM customer_accounts))
FROM current_headers
UNION ALL
SELECT 'order_employee', count(employee_id),
       count(*) FILTER (WHERE employee_id IS NOT NULL
                        AND employee_id NOT IN (SELECT employee_id FROM employees))
FROM current_headers
UNION ALL
SELECT 'order_shipper', count(ship_via),
       count(*) FILTER (WHERE ship_via IS NOT NULL
                        AND ship_via NOT IN (SELECT shipper_id FROM shippers))
FROM current_headers
UNION ALL
SELECT 'product_category', count(category_id),
       count(*) FILTER (WHERE category_id IS NOT NULL
                        AND category_id NOT IN (SELECT category_id FROM categories))
FROM products
UNION ALL
SELECT 'employee_manager', count(reports_to),
       count(*) FILTER (WHERE reports_to IS NOT NULL
                        AND reports_to NOT IN (SELECT employee_id FROM employees))
FROM employees
"""
