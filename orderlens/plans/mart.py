"""Clean tables of order lines and of customers, with the names and facts that dashboards show."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import day_gap, net_amount
from orderlens.plans.conformance import CONFORM_COUNTRIES_SQL, conform_countries
from orderlens.plans.customers import (
    CUSTOMER_LIFETIME_REVENUE_SQL,
    INACTIVE_CUSTOMERS_SQL,
    RFM_SEGMENTS_RECENT_FIRST_SQL,
    customer_revenue,
    inactive_customers,
    rfm_segments,
)
from orderlens.plans.sql_blocks import WITH_CURRENT, WITH_JOINED
from orderlens.sources import Tables, current_headers


def sales_mart(tables: Tables) -> DataFrame:
    """Every order line whose order has a header, with customer, rep, carrier and product.

    Names are NULL where a key is unknown; no line is lost or repeated. Names of
    the order's side are joined to orders, before the lines multiply them.
    ``days_to_ship`` and ``is_late`` are NULL for orders that are not shipped,
    or shipped before they were placed.
    """
    countries = conform_countries(tables.customer_accounts, tables.order_headers).select(
        F.col("raw_country").alias("ship_country"), "canonical_country"
    )
    customers = tables.customer_accounts.select("customer_id", F.col("company_name").alias("customer_name"))
    reps = tables.employees.select("employee_id", F.concat("first_name", F.lit(" "), "last_name").alias("employee_name"))
    carriers = tables.shippers.select(F.col("shipper_id").alias("ship_via"), F.col("company_name").alias("shipper_name"))
    products = tables.products.select("product_id", "product_name", "category_id").join(
        tables.categories.select("category_id", "category_name"), "category_id", "left"
    )
    shipped = F.col("shipped_date") >= F.col("order_date")
    orders = (
        current_headers(tables.order_headers)
        .join(F.broadcast(countries), "ship_country", "left")  # a few spellings for each country
        .join(customers, "customer_id", "left")
        .join(reps, "employee_id", "left")
        .join(carriers, "ship_via", "left")
        .select(
            "order_id", "order_date", "customer_id", "customer_name", F.col("canonical_country").alias("ship_country"),
            "employee_name", "shipper_name",
            F.when(shipped, day_gap("shipped_date", "order_date")).cast("int").alias("days_to_ship"),
            F.when(shipped, F.col("shipped_date") > F.col("required_date")).alias("is_late"),
        )
    )
    # lines are narrow when they go to their products, and go to their order only once
    same = Window.partitionBy("product_id").orderBy("product_name", "category_name")
    products = products.withColumn("_entry", F.row_number().over(same))
    lines = tables.order_details.join(products, "product_id", "left").repartition("order_id")
    lines = lines.dropDuplicates(["order_id", "line_no", "_entry"]).withColumn("net", net_amount())
    return lines.join(orders, "order_id").select(
        "order_id", "line_no", "order_date", "customer_id", "customer_name", "ship_country", "employee_name",
        "shipper_name", "product_id", "product_name", "category_name", "quantity",
        F.col("net").cast("decimal(38,8)").alias("net_amount"), "days_to_ship", "is_late",
    )


SALES_MART_SQL = WITH_JOINED + f""",
countries AS ({CONFORM_COUNTRIES_SQL})
SELECT j.order_id, j.line_no, j.order_date, j.customer_id, a.company_name AS customer_name,
       n.canonical_country AS ship_country, e.first_name || ' ' || e.last_name AS employee_name,
       s.company_name AS shipper_name, j.product_id, p.product_name, c.category_name, j.quantity,
       CAST(j.net AS DECIMAL(38,8)) AS net_amount,
       CASE WHEN shipped_date >= order_date
            THEN CAST(CAST(shipped_date AS DATE) - CAST(order_date AS DATE) AS INTEGER) END AS days_to_ship,
       CASE WHEN shipped_date >= order_date THEN shipped_date > required_date END AS is_late
FROM joined j
LEFT JOIN countries n ON n.raw_country = j.ship_country
LEFT JOIN customer_accounts a ON a.customer_id = j.customer_id
LEFT JOIN employees e ON e.employee_id = j.employee_id
LEFT JOIN shippers s ON s.shipper_id = j.ship_via
LEFT JOIN products p ON p.product_id = j.product_id
LEFT JOIN categories c ON c.category_id = p.category_id
"""


def customer_mart(tables: Tables, returns: DataFrame) -> DataFrame:
    """Every customer account with its segment, churn alert, revenue, credits and open orders.

    No account is lost or repeated. ``last_order_date`` and ``is_inactive`` are NULL
    for accounts without orders, ``segment`` and ``net_revenue`` for those without
    order lines. Everything is summed per customer before it is joined.
    """
    accounts, headers, details = tables.customer_accounts, tables.order_headers, tables.order_details
    countries = conform_countries(accounts, headers).select(
        F.col("raw_country").alias("country"), "canonical_country"
    )
    orders = current_headers(headers)
    activity = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.count_if(F.col("shipped_date").isNull()).alias("open_orders"),
        F.max("order_date").alias("last_order_date"),
    )
    idle = inactive_customers(headers).select("customer_id", F.lit(True).alias("_idle"))
    segments = rfm_segments(headers, details, recent_is_best=True).select("customer_id", "segment")
    revenue = customer_revenue(headers, details)
    returned = returns.dropDuplicates(["return_id"]).select("order_id", "line_no", "credit_amount")
    credits = (
        returned.join(details.select("order_id", "line_no"), ["order_id", "line_no"], "left_semi")
        .groupBy("order_id").agg(F.sum("credit_amount").alias("_credit"))
        .join(orders.select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id").agg(F.sum("_credit").alias("credited_amount"))
    )
    known = accounts.join(countries, "country", "left")
    for facts in (activity, idle, segments, revenue, credits):
        known = known.join(facts.where(F.col("customer_id").isNotNull()), "customer_id", "left")
    none = F.lit(0).cast("bigint")
    return known.select(
        "customer_id", "company_name", "contact_name", "phone", F.col("canonical_country").alias("country"), "segment",
        F.coalesce("order_count", none).alias("order_count"), F.coalesce("open_orders", none).alias("open_orders"),
        "last_order_date", F.when(F.col("order_count").isNotNull(), F.coalesce("_idle", F.lit(False))).alias("is_inactive"),
        F.col("net_revenue").cast("decimal(38,8)").alias("net_revenue"),
        F.coalesce("credited_amount", F.lit(0)).cast("decimal(38,4)").alias("credited_amount"),
    )


CUSTOMER_MART_SQL = WITH_CURRENT + f""",
countries AS ({CONFORM_COUNTRIES_SQL}),
segments AS ({RFM_SEGMENTS_RECENT_FIRST_SQL}),
revenue AS ({CUSTOMER_LIFETIME_REVENUE_SQL}),
idle AS ({INACTIVE_CUSTOMERS_SQL}),
activity AS (SELECT customer_id, count(*) AS order_count, count(*) FILTER (WHERE shipped_date IS NULL) AS open_orders,
                    max(order_date) AS last_order_date FROM current_headers GROUP BY 1),
credits AS (SELECT h.customer_id, sum(r.credit_amount) AS credited
            FROM (SELECT DISTINCT * FROM order_returns) r JOIN current_headers h ON h.order_id = r.order_id
            WHERE EXISTS (SELECT 1 FROM order_details d WHERE d.order_id = r.order_id AND d.line_no = r.line_no) GROUP BY 1)
SELECT a.customer_id, a.company_name, a.contact_name, a.phone, c.canonical_country AS country, s.segment,
       coalesce(o.order_count, 0) AS order_count, coalesce(o.open_orders, 0) AS open_orders, o.last_order_date,
       CASE WHEN o.customer_id IS NOT NULL THEN i.customer_id IS NOT NULL END AS is_inactive,
       CAST(r.net_revenue AS DECIMAL(38,8)) AS net_revenue, CAST(coalesce(k.credited, 0) AS DECIMAL(38,4)) AS credited_amount
FROM customer_accounts a
LEFT JOIN countries c ON c.raw_country = a.country
LEFT JOIN activity o ON o.customer_id = a.customer_id
LEFT JOIN idle i ON i.customer_id = a.customer_id
LEFT JOIN segments s ON s.customer_id = a.customer_id
LEFT JOIN revenue r ON r.customer_id = a.customer_id
LEFT JOIN credits k ON k.customer_id = a.customer_id
"""
