"""What discounts do to the quantities that customers order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import month_index, ratio
from orderlens.plans.sql_blocks import WITH_JOINED
from orderlens.sources import current_headers, distinct_lines


def matched_discount_effect(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Per discount: the quantity of its lines beside that of like lines without one.

    A discounted line is compared with the undiscounted lines of its product that
    are nearest in time; if several are equally near, with their mean. So products
    that sell in large numbers anyway, and seasons, do not pass for an effect.

    Lines are added up by product, time and discount, and each product's months are
    searched apart. A month gets the last undiscounted sale before it and the first
    one after it from a table with a row a month, so no pair of lines is formed and a
    product in a tenth of all lines is spread over many tasks.
    """
    discount = F.col("discount")
    sales = (
        distinct_lines(details).where((F.col("quantity") > 0) & (discount >= 0) & (discount < 1))
        .join(current_headers(headers).select("order_id", "order_date"), "order_id")
        .groupBy("product_id", "order_date", "discount")
        .agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("lines"))
        .withColumn("_month", month_index("order_date"))
        .withColumn("_plain", F.when(discount == 0, F.struct("order_date", "units", "lines")))
    )
    months = sales.groupBy("product_id", "_month").agg(F.min("_plain").alias("_first"), F.max("_plain").alias("_last"))
    by_month, back = (Window.partitionBy("product_id").orderBy(F.col("_month").asc()),
                      Window.partitionBy("product_id").orderBy(F.col("_month").desc()))
    others = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    months = months.select(
        "product_id", "_month", F.last("_last", ignorenulls=True).over(others(by_month)).alias("_before"),
        F.last("_first", ignorenulls=True).over(others(back)).alias("_after"),
    )
    month = Window.partitionBy("product_id", "_month")
    compared = (
        sales.join(months, ["product_id", "_month"])
        .withColumns({
            "_before": F.coalesce(F.last("_plain", ignorenulls=True).over(month.orderBy("order_date")), "_before"),
            "_after": F.coalesce(F.last("_plain", ignorenulls=True).over(month.orderBy(F.col("order_date").desc())), "_after"),
        })
        .where(discount > 0)
        .withColumn("_expected", _nearest_mean(F.col("_before"), F.col("_after")))
    )
    matched = lambda value: F.sum(F.when(F.col("_expected").isNotNull(), value))
    totals = compared.groupBy("discount").agg(
        F.sum("lines").alias("discounted_lines"), F.coalesce(matched(F.col("lines")), F.lit(0)).alias("matched_lines"),
        matched(F.col("units")).alias("_units"), matched(F.col("lines") * F.col("_expected")).alias("_expected"),
    )
    return totals.select(
        "discount", "discounted_lines", "matched_lines",
        ratio(F.col("_units"), F.col("matched_lines")).alias("avg_quantity"),
        ratio(F.col("_expected"), F.col("matched_lines")).alias("expected_quantity"),
        ratio(F.col("_units"), F.col("_expected")).alias("quantity_ratio"),
    )


def _nearest_mean(before: Column, after: Column) -> Column:
    """Mean quantity of the nearer of two sales, or of both if they are equally near."""
    away = lambda sale: F.abs(F.timestamp_diff("MICROSECOND", sale["order_date"], F.col("order_date")))
    mean = lambda *sales: sum(s["units"] for s in sales) / sum(s["lines"] for s in sales)
    return (
        F.when(after.isNull() | (away(before) < away(after)) | (before["order_date"] == after["order_date"]), mean(before))
        .when(before.isNull() | (away(after) < away(before)), mean(after))
        .otherwise(mean(before, after))
    )


MATCHED_DISCOUNT_EFFECT_SQL = WITH_JOINED + """,
u AS (SELECT product_id, order_date, discount, quantity FROM joined WHERE quantity > 0 AND discount >= 0 AND discount < 1),
b AS (SELECT product_id, order_date, sum(quantity) AS units, count(*) AS lines FROM u WHERE discount = 0 GROUP BY 1, 2),
d AS (SELECT *, row_number() OVER () AS id FROM u WHERE discount > 0),
n AS (SELECT d.id, b.units, b.lines FROM d JOIN b ON b.product_id = d.product_id
      QUALIFY rank() OVER (PARTITION BY d.id ORDER BY abs(epoch_us(b.order_date) - epoch_us(d.order_date))) = 1),
e AS (SELECT id, sum(units) / sum(lines) AS expected FROM n GROUP BY id)
SELECT discount, count(*) AS discounted_lines, count(expected) AS matched_lines,
       avg(quantity) FILTER (WHERE expected IS NOT NULL) AS avg_quantity, avg(expected) AS expected_quantity,
       avg(quantity) FILTER (WHERE expected IS NOT NULL) / avg(expected) AS quantity_ratio
FROM d LEFT JOIN e ON e.id = d.id GROUP BY discount
"""
