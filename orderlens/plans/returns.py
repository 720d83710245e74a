"""Returned goods and their credit notes, beside the sales they belong to.

A return belongs to the order line that it names. Returns are delivered more
than once now and then and count once per ``return_id``; those that name no
line are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import ratio
from orderlens.plans.conformance import spelling_forms
from orderlens.plans.sql_blocks import CURRENT_HEADERS, JOINED, LINES
from orderlens.sources import distinct_lines, orders_with_lines

MONEY_SUM = "decimal(38,8)"
#: Money of this type can be subtracted without losing decimals.
MONEY_TERM = "decimal(37,8)"
LINE = ["order_id", "line_no"]

RETURNS = "returns AS (SELECT DISTINCT * FROM order_returns)"


def product_return_rates(details: DataFrame, returns: DataFrame) -> DataFrame:
    """Units sold and returned, return rate and main reason of every product on a line.

    Reasons are compared by normal form, computed once per distinct spelling;
    NULL and blank ones don't count, and ties go to the smallest. Returns are
    summed per product and spelling before anything else, so a product with
    very many returns stays spread over the tasks.
    """
    lines = distinct_lines(details).select(*LINE, "product_id", "quantity")
    sold = lines.groupBy("product_id").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units_sold"))
    per_spelling = (
        returns.dropDuplicates(["return_id"]).join(lines.drop("quantity"), LINE)
        .groupBy("product_id", "reason")
        .agg(F.sum("quantity_returned").alias("_units"), F.count(F.lit(1)).alias("_returns"))
    )
    forms = spelling_forms(returns, "reason").withColumnRenamed("spelling", "reason")
    per_reason = per_spelling.join(forms, "reason", "left").groupBy("product_id", "form").agg(
        F.sum("_units").alias("_units"), F.sum("_returns").alias("_returns")
    )
    commonest_first = F.when(F.col("form") != "", F.struct(-F.col("_returns"), F.col("form").alias("form")))
    returned = per_reason.groupBy(F.col("product_id").alias("_product")).agg(
        F.sum("_units").alias("_units"), F.min(commonest_first)["form"].alias("main_reason")
    )
    units = F.coalesce("_units", F.lit(0))
    return sold.join(returned, F.col("product_id").eqNullSafe(F.col("_product")), "left").select(
        "product_id",
        F.col("units_sold").cast("bigint").alias("units_sold"),
        units.cast("bigint").alias("units_returned"),
        F.when(F.col("units_sold") > 0, ratio(units, F.col("units_sold"))).alias("return_rate"),
        "main_reason",
    )


PRODUCT_RETURN_RATES_SQL = f"""
WITH {LINES}, {RETURNS},
j AS (SELECT l.product_id, r.quantity_returned,
             lower(trim(regexp_replace(nfc_normalize(r.reason), '\\s+', ' ', 'g'))) AS form
      FROM returns r JOIN lines l USING (order_id, line_no)),
n AS (SELECT product_id, form, count(*) AS n FROM j WHERE form <> '' GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, form) = 1),
u AS (SELECT product_id, sum(quantity_returned) AS units FROM j GROUP BY 1),
s AS (SELECT product_id, coalesce(sum(quantity), 0) AS units FROM lines GROUP BY 1)
SELECT s.product_id, CAST(s.units AS BIGINT) AS units_sold, CAST(coalesce(u.units, 0) AS BIGINT) AS units_returned,
       CASE WHEN s.units > 0 THEN CAST(coalesce(u.units, 0) AS DOUBLE) / CAST(s.units AS DOUBLE) END AS return_rate,
       n.form AS main_reason
FROM s LEFT JOIN u ON u.product_id IS NOT DISTINCT FROM s.product_id
       LEFT JOIN n ON n.product_id IS NOT DISTINCT FROM s.product_id
"""


def revenue_after_returns(headers: DataFrame, details: DataFrame, returns: DataFrame) -> DataFrame:
    """Monthly net revenue less the credit for goods returned from that month's orders.

    Credits count in the month of the order, whenever the goods came back. They
    are summed per order before the join, so no revenue is repeated.
    """
    credits = (
        returns.dropDuplicates(["return_id"]).join(details.select(*LINE), LINE, "left_semi")
        .groupBy("order_id").agg(F.sum("credit_amount").alias("_credit"))
    )
    months = (
        orders_with_lines(headers, details).join(credits, "order_id", "left")
        .groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"))
        .agg(
            F.sum("order_amount").cast(MONEY_SUM).alias("net_revenue"),
            F.coalesce(F.sum("_credit"), F.lit(0)).cast("decimal(38,4)").alias("credited_amount"),
        )
    )
    left = F.col("net_revenue").cast(MONEY_TERM) - F.col("credited_amount").cast(MONEY_TERM)
    return months.withColumn("revenue_after_returns", left.cast(MONEY_SUM)).orderBy("order_year", "order_month")


REVENUE_AFTER_RETURNS_SQL = f"""
WITH {CURRENT_HEADERS}, {LINES}, {JOINED}, {RETURNS},
c AS (SELECT order_id, line_no, sum(credit_amount) AS credit FROM returns GROUP BY 1, 2),
m AS (SELECT year(order_date) AS order_year, month(order_date) AS order_month, sum(net) AS net, coalesce(sum(credit), 0) AS credit
      FROM joined LEFT JOIN c USING (order_id, line_no) GROUP BY 1, 2)
SELECT order_year, order_month, CAST(net AS DECIMAL(38,8)) AS net_revenue,
       CAST(credit AS DECIMAL(38,4)) AS credited_amount, CAST(net - credit AS DECIMAL(38,8)) AS revenue_after_returns
FROM m
"""
