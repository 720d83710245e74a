"""Shipping KPIs: lead times, lateness, percentiles, freight and open backlog.

A valid shipment is a current order with a ship date not before its order
date whose carrier id is a known shipper. Shipping days count calendar dates
between the order and the shipment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import day_gap
from orderlens.plans.sql_blocks import WITH_CURRENT
from orderlens.sources import current_headers


def valid_shipments(headers: DataFrame, shippers: DataFrame) -> DataFrame:
    """Valid shipments with ``shipper_name`` and whole shipping ``days``."""
    shipped = current_headers(headers).where(
        F.col("shipped_date").isNotNull() & (F.col("shipped_date") >= F.col("order_date"))
    )
    carriers = shippers.select("shipper_id", F.col("company_name").alias("shipper_name"))
    return shipped.join(carriers, shipped["ship_via"] == carriers["shipper_id"]).withColumn(
        "days", day_gap("shipped_date", "order_date")
    )


VALID_SHIPMENTS = WITH_CURRENT + """,
v AS (SELECT h.*, s.company_name AS shipper_name,
             CAST(h.shipped_date AS DATE) - CAST(h.order_date AS DATE) AS days
      FROM current_headers h JOIN shippers s ON h.ship_via = s.shipper_id
      WHERE h.shipped_date IS NOT NULL AND h.shipped_date >= h.order_date)
"""


def shipping_performance(headers: DataFrame, shippers: DataFrame) -> DataFrame:
    """Mean whole shipping days (rounded down) and shipments per country and carrier."""
    return valid_shipments(headers, shippers).groupBy("ship_country", "shipper_name").agg(
        F.floor(F.sum("days") / F.count("days")).cast("int").alias("avg_days_to_ship"),
        F.count(F.lit(1)).alias("orders_shipped"),
    )


SHIPPING_PERFORMANCE_SQL = VALID_SHIPMENTS + """
SELECT ship_country, shipper_name, CAST(sum(days) // count(days) AS INTEGER) AS avg_days_to_ship,
       count(*) AS orders_shipped
FROM v GROUP BY 1, 2
"""


def late_shipment_rate(headers: DataFrame, shippers: DataFrame) -> DataFrame:
    """Per carrier: valid shipments, those sent after the required date, and the percentage."""
    return valid_shipments(headers, shippers).groupBy("shipper_name").agg(
        F.count(F.lit(1)).alias("orders_shipped"),
        F.count_if(F.col("shipped_date") > F.col("required_date")).alias("orders_late"),
    ).withColumn("late_pct", F.lit(100.0) * F.col("orders_late") / F.col("orders_shipped"))


LATE_SHIPMENT_RATE_SQL = VALID_SHIPMENTS + """
SELECT shipper_name, count(*) AS orders_shipped,
       count(*) FILTER (WHERE shipped_date > required_date) AS orders_late,
       100.0 * count(*) FILTER (WHERE shipped_date > required_date) / count(*) AS late_pct
FROM v GROUP BY 1
"""


def shipping_lead_times(headers: DataFrame, shippers: DataFrame, by: str = "shipper_name") -> DataFrame:
    """Exact fractional mean shipping days per carrier (or per ``ship_country``)."""
    return valid_shipments(headers, shippers).groupBy(by).agg(
        F.count(F.lit(1)).alias("orders_shipped"),
        F.avg("days").cast("double").alias("avg_days_to_ship"),
    )


SHIPPING_LEAD_TIMES_SQL = VALID_SHIPMENTS + """
SELECT shipper_name, count(*) AS orders_shipped, avg(days) AS avg_days_to_ship FROM v GROUP BY 1
"""

SHIPPING_LEAD_TIMES_BY_COUNTRY_SQL = VALID_SHIPMENTS + """
SELECT ship_country, count(*) AS orders_shipped, avg(days) AS avg_days_to_ship FROM v GROUP BY 1
"""


def shipper_lead_time_percentiles(headers: DataFrame, shippers: DataFrame) -> DataFrame:
    """Exact interpolated median and 90th percentile of shipping days per carrier.

    Spark's exact ``percentile`` keeps a value-to-count map per group; shipping
    days are whole numbers over a bounded range, so the map stays small and
    merges map-side however many shipments there are.
    """
    return valid_shipments(headers, shippers).groupBy("shipper_name").agg(
        F.count(F.lit(1)).alias("orders_shipped"),
        F.percentile(F.col("days"), F.array(F.lit(0.5), F.lit(0.9))).alias("_p"),
    ).select(
        "shipper_name",
        "orders_shipped",
        F.col("_p")[0].cast("double").alias("median_days"),
        F.col("_p")[1].cast("double").alias("p90_days"),
    )


SHIPPER_LEAD_TIME_PERCENTILES_SQL = VALID_SHIPMENTS + """
SELECT shipper_name, count(*) AS orders_shipped,
       quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days
FROM v GROUP BY 1
"""


def shipper_lead_time_percentiles_approx(headers: DataFrame, shippers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of shipping days per carrier (sketch-based)."""
    return valid_shipments(headers, shippers).groupBy("shipper_name").agg(
        F.count(F.lit(1)).alias("orders_shipped"),
        F.percentile_approx("days", [0.5, 0.9], accuracy).alias("_p"),
    ).select(
        "shipper_name",
        "orders_shipped",
        F.col("_p")[0].cast("double").alias("median_days"),
        F.col("_p")[1].cast("double").alias("p90_days"),
    )


def open_backlog_by_shipper(headers: DataFrame) -> DataFrame:
    """Unshipped current orders per assigned carrier id (NULL and unknown ids kept)."""
    return (
        current_headers(headers)
        .where(F.col("shipped_date").isNull())
        .groupBy("ship_via")
        .agg(
            F.count(F.lit(1)).alias("open_orders"),
            F.sum("freight").cast("decimal(38,4)").alias("total_freight"),
            F.min("order_date").alias("oldest_order_date"),
        )
    )


OPEN_BACKLOG_BY_SHIPPER_SQL = WITH_CURRENT + """
SELECT ship_via, count(*) AS open_orders, CAST(sum(freight) AS DECIMAL(38,4)) AS total_freight,
       min(order_date) AS oldest_order_date
FROM current_headers WHERE shipped_date IS NULL GROUP BY 1
"""


def carrier_cost_per_day(headers: DataFrame, shippers: DataFrame) -> DataFrame:
    """Freight per shipping day for each carrier and destination country.

    Over valid shipments with a recorded freight: shipments, total freight,
    total shipping days, freight per day (total freight / total days; NULL when
    every shipment left on its order date) and mean days, so carriers can be
    compared on cost and speed per route. One partially aggregated grouping.
    """
    costed = valid_shipments(headers, shippers).where(F.col("freight").isNotNull())
    return costed.groupBy("shipper_name", "ship_country").agg(
        F.count(F.lit(1)).alias("orders_shipped"),
        F.sum("freight").cast("decimal(38,4)").alias("total_freight"),
        F.sum("days").cast("bigint").alias("total_days"),
        F.try_divide(F.sum("freight").cast("double"), F.sum("days").cast("double")).alias(
            "freight_per_day"
        ),
        F.avg("days").cast("double").alias("avg_days"),
    )


CARRIER_COST_PER_DAY_SQL = VALID_SHIPMENTS + """
SELECT shipper_name, ship_country, count(*) AS orders_shipped,
       CAST(sum(freight) AS DECIMAL(38,4)) AS total_freight,
       CAST(sum(days) AS BIGINT) AS total_days,
       CASE WHEN sum(days) = 0 THEN NULL
            ELSE CAST(sum(freight) AS DOUBLE) / CAST(sum(days) AS DOUBLE) END AS freight_per_day,
       CAST(avg(days) AS DOUBLE) AS avg_days
FROM v WHERE freight IS NOT NULL GROUP BY 1, 2
"""


def freight_estimate_revisions(headers: DataFrame, shippers: DataFrame) -> DataFrame:
    """How much freight moves between an order's first and current extracted version.

    Over orders extracted in at least two distinct versions whose first and
    current freight are both recorded: per carrier of the current version
    (NULL name for an unknown or missing carrier), the orders compared, those
    whose freight changed, their share, and the mean and mean absolute change
    (current minus first). One aggregate per order (partial, so repeated
    deliveries of a version combine map-side), then one per carrier.
    """
    per_order = headers.groupBy("order_id").agg(
        F.count_distinct("row_version").alias("_versions"),
        F.min_by("freight", "row_version").alias("_first"),
        F.max_by("freight", "row_version").alias("_current"),
        F.max_by("ship_via", "row_version").alias("_via"),
    ).where((F.col("_versions") >= 2) & F.col("_first").isNotNull() & F.col("_current").isNotNull())
    carriers = shippers.select(F.col("shipper_id").alias("_via"), F.col("company_name").alias("shipper_name"))
    change = (F.col("_current") - F.col("_first")).cast("double")
    return (
        per_order.join(carriers, "_via", "left")
        .groupBy("shipper_name")
        .agg(
            F.count(F.lit(1)).alias("orders_compared"),
            F.count_if(F.col("_current") != F.col("_first")).alias("orders_revised"),
            (F.count_if(F.col("_current") != F.col("_first")) / F.count(F.lit(1))).cast("double").alias(
                "revised_share"
            ),
            F.avg(change).alias("avg_revision"),
            F.avg(F.abs(change)).alias("avg_abs_revision"),
        )
    )


FREIGHT_ESTIMATE_REVISIONS_SQL = """
WITH o AS (
    SELECT order_id, count(DISTINCT row_version) AS versions,
           arg_min_null(freight, row_version) AS first_freight,
           arg_max_null(freight, row_version) AS current_freight,
           arg_max_null(ship_via, row_version) AS via
    FROM order_headers GROUP BY order_id),
k AS (SELECT o.*, s.company_name AS shipper_name FROM o LEFT JOIN shippers s ON o.via = s.shipper_id
      WHERE versions >= 2 AND first_freight IS NOT NULL AND current_freight IS NOT NULL)
SELECT shipper_name, count(*) AS orders_compared,
       count(*) FILTER (WHERE current_freight <> first_freight) AS orders_revised,
       CAST(count(*) FILTER (WHERE current_freight <> first_freight) AS DOUBLE) / count(*) AS revised_share,
       avg(CAST(current_freight - first_freight AS DOUBLE)) AS avg_revision,
       avg(abs(CAST(current_freight - first_freight AS DOUBLE))) AS avg_abs_revision
FROM k GROUP BY 1
"""
