"""Filling the backlog from stock, and what delivery costs per order line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import month_index
from orderlens.plans.sql_blocks import CURRENT_HEADERS, LINES
from orderlens.sources import current_headers, distinct_lines


def backlog_fill_plan(headers: DataFrame, details: DataFrame, products: DataFrame) -> DataFrame:
    """What today's stock can give to every line of an unshipped order.

    A product's stock goes to its open lines in the order of ``required_date``,
    ``order_id`` and ``line_no``. The lines of one product are served month by
    month of the required date: totals per month tell what earlier months leave, so
    a product in a tenth of all lines is not the work of one task.
    """
    waiting = current_headers(headers).where(F.col("shipped_date").isNull()).select("order_id", "required_date")
    lines = (
        distinct_lines(details).where(F.col("quantity") > 0).join(waiting, "order_id")
        .select("order_id", "line_no", "product_id", "required_date", "quantity", month_index("required_date").alias("_month"))
    )
    stock = products.select("product_id", F.greatest(F.coalesce("units_in_stock", F.lit(0)), F.lit(0)).alias("_stock"))
    earlier_months = Window.partitionBy("product_id").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    months = (
        lines.groupBy("product_id", "_month").agg(F.sum("quantity").alias("_asked"))
        .withColumn("_before", F.coalesce(F.sum("_asked").over(earlier_months), F.lit(0)))
        .join(stock, "product_id", "left")
        .select("product_id", "_month", (F.coalesce("_stock", F.lit(0)) - F.col("_before")).alias("_left"))
    )
    in_turn = Window.partitionBy("product_id", "_month").orderBy("required_date", "order_id", "line_no")
    upto = F.sum("quantity").over(in_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    left = F.col("_left") - upto + F.col("quantity")
    allocated = F.greatest(F.lit(0), F.least(F.col("quantity"), left)).cast("int")
    return lines.join(months, ["product_id", "_month"]).withColumn("units_allocated", allocated).select(
        "order_id", "line_no", "product_id", "required_date", "quantity", "units_allocated",
        (F.col("quantity") - F.col("units_allocated")).alias("units_short"),
    )


BACKLOG_FILL_PLAN_SQL = f"""
WITH {CURRENT_HEADERS},
{LINES},
o AS (SELECT l.order_id, l.line_no, l.product_id, h.required_date, l.quantity
      FROM lines l JOIN current_headers h ON h.order_id = l.order_id
      WHERE h.shipped_date IS NULL AND l.quantity > 0),
s AS (SELECT o.*, greatest(coalesce(p.units_in_stock, 0), 0) AS stock,
             coalesce(sum(quantity) OVER (PARTITION BY o.product_id ORDER BY required_date, order_id, line_no
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS taken
      FROM o LEFT JOIN products p ON p.product_id = o.product_id)
SELECT order_id, line_no, product_id, required_date, quantity,
       CAST(greatest(0, least(quantity, stock - taken)) AS INTEGER) AS units_allocated,
       CAST(quantity - greatest(0, least(quantity, stock - taken)) AS INTEGER) AS units_short
FROM s
"""


def order_line_freight(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Every order's freight, spread over its lines in proportion to their net revenue.

    All is counted in whole numbers, so the parts add up exactly: each part is
    rounded down to 0.0001, and the lines that lost most by it share what is missing,
    one unit each, the lower ``line_no`` first. Lines without a positive net get
    nothing, unless the order has no other lines; then all share equally. Freight
    that is NULL stays NULL.
    """
    units = lambda name, digits: (F.col(name) * 10_000).cast(f"decimal({digits},0)")
    net = F.col("quantity").cast("decimal(10,0)") * units("unit_price", 19) * (F.lit(10_000) - units("discount", 5))
    order = Window.partitionBy("order_id")
    lines = distinct_lines(details).select(
        "order_id", "line_no", "product_id", F.greatest(F.coalesce(net, F.lit(0)), F.lit(0)).cast("decimal(38,0)").alias("_net")
    )
    freights = current_headers(headers).select("order_id", units("freight", 19).alias("_freight"))
    weight = F.when(F.max("_net").over(order) > 0, F.col("_net")).otherwise(F.lit(1)).cast("decimal(38,0)")
    shared = (
        lines.join(freights, "order_id").withColumn("_weight", weight)
        .withColumn("_all", F.sum("_weight").over(order).cast("decimal(38,0)"))
        .withColumn("_exact", (F.col("_freight") * F.col("_weight")).cast("decimal(38,0)"))
        .withColumn("_lost", F.pmod("_exact", "_all"))
        .withColumn("_part", F.expr("(_exact - _lost) div _all"))
    )
    missing = F.col("_freight") - F.sum("_part").over(order)
    most_lost = order.orderBy(F.col("_lost").desc(), "line_no")
    part = F.col("_part") + (F.row_number().over(most_lost) <= missing).cast("int")
    return shared.select(
        "order_id", "line_no", "product_id",
        (part.cast("decimal(19,0)") * F.lit("0.0001").cast("decimal(4,4)")).cast("decimal(19,4)").alias("freight_amount"),
    )


ORDER_LINE_FREIGHT_SQL = f"""
WITH {CURRENT_HEADERS},
{LINES},
w AS (SELECT l.order_id, l.line_no, l.product_id, CAST(h.freight * 10000 AS HUGEINT) AS freight,
             greatest(coalesce(CAST(l.quantity AS HUGEINT) * CAST(l.unit_price * 10000 AS HUGEINT)
                               * (10000 - CAST(l.discount * 10000 AS HUGEINT)), 0), 0) AS net
      FROM lines l JOIN current_headers h ON h.order_id = l.order_id),
s AS (SELECT *, CASE WHEN max(net) OVER (PARTITION BY order_id) > 0 THEN net ELSE 1 END AS weight FROM w),
t AS (SELECT *, CAST(sum(weight) OVER (PARTITION BY order_id) AS HUGEINT) AS total FROM s),
p AS (SELECT *, (freight * weight % total + total) % total AS lost FROM t),
q AS (SELECT *, (freight * weight - lost) // total AS part FROM p)
SELECT order_id, line_no, product_id,
       CAST((part + CASE WHEN row_number() OVER (PARTITION BY order_id ORDER BY lost DESC, line_no)
                              <= freight - sum(part) OVER (PARTITION BY order_id) THEN 1 ELSE 0 END)
            AS DECIMAL(19,0)) * 0.0001 AS freight_amount
FROM q
"""
