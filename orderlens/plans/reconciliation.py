"""Checking the published revenue reports against the total of all order lines."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.plans.conformance import CUSTOMER_COUNTRY_REVENUE_SQL, customer_country_revenue
from orderlens.plans.employees import EMPLOYEE_REVENUE_SQL, employee_revenue
from orderlens.plans.products import (
    CATEGORY_SHARE_SQL,
    PRODUCT_RANKING_SQL,
    category_share,
    known_product_revenue,
)
from orderlens.plans.quality import TOTAL_NET_REVENUE_SQL, total_net_revenue
from orderlens.plans.sales import MONTHLY_REVENUE_SQL, REGIONAL_TURNOVER_SQL, monthly_revenue, regional_turnover
from orderlens.plans.sql_blocks import CURRENT_HEADERS, LINES
from orderlens.session import durable
from orderlens.sources import Tables, current_headers, distinct_lines, order_totals

MONEY_SUM = "decimal(38,8)"
#: Money of this type can be subtracted without losing decimals.
MONEY_TERM = "decimal(37,8)"


def _keys(table: DataFrame, key: str, flag: str) -> DataFrame:
    return table.select(key).distinct().withColumn(flag, F.lit(True))


def _lines_without(*flags: str) -> Column:
    known = reduce(lambda a, b: a & b, [F.col(flag).isNotNull() for flag in flags])
    return F.coalesce(F.sum(F.when(~known, F.col("line_count"))), F.lit(0)).cast("bigint")


def lines_left_out(tables: Tables) -> DataFrame:
    """Lines that each report drops for want of a header, customer, employee, product or category.

    Lines are counted per order and per product before they meet other tables.
    """
    headers = current_headers(tables.order_headers).select("order_id", "customer_id", "employee_id", F.lit(True).alias("_order"))
    by_order = (
        order_totals(tables.order_details).select("order_id", "line_count").join(headers, "order_id", "left")
        .join(_keys(tables.customer_accounts, "customer_id", "_customer"), "customer_id", "left")
        .join(_keys(tables.employees, "employee_id", "_employee"), "employee_id", "left")
        .agg(
            _lines_without("_order").alias("monthly_revenue"),
            _lines_without("_order").alias("regional_turnover"),
            _lines_without("_order", "_customer").alias("customer_country_revenue"),
            _lines_without("_order", "_employee").alias("employee_revenue"),
        )
    )
    products = tables.products.select("product_id", "category_id", F.lit(True).alias("_product"))
    by_product = (
        distinct_lines(tables.order_details).groupBy("product_id").agg(F.count(F.lit(1)).alias("line_count"))
        .join(products, "product_id", "left")
        .join(_keys(tables.categories, "category_id", "_category"), "category_id", "left")
        .agg(
            _lines_without("_product").alias("product_ranking"),
            _lines_without("_product", "_category").alias("category_share"),
        )
    )
    return reduce(DataFrame.unionByName, [
        counts.unpivot([], counts.columns, "report_name", "lines_left_out") for counts in (by_order, by_product)
    ])


def revenue_variance_report(tables: Tables) -> DataFrame:
    """Revenue of every published report against the total over all lines.

    The reports themselves are run and summed; the lines that they leave out
    are counted apart, so the two explain each other. They all start from current
    headers and distinct lines that are found once.
    """
    needed = ["order_id", "order_date", "customer_id", "employee_id", "ship_country", "row_version"]
    headers = durable(current_headers(tables.order_headers).select(needed))
    details = durable(distinct_lines(tables.order_details))
    tables = replace(tables, order_headers=headers, order_details=details)
    reports = {
        "monthly_revenue": monthly_revenue(headers, details),
        "regional_turnover": regional_turnover(headers, details),
        "customer_country_revenue": customer_country_revenue(headers, details, tables.customer_accounts),
        "employee_revenue": employee_revenue(tables.employees, headers, details),
        # the rows of the ranking; their ranks don't matter here
        "product_ranking": known_product_revenue(details, tables.products),
        "category_share": category_share(details, tables.products, tables.categories),
    }
    sums = reduce(DataFrame.unionByName, [
        report.agg(F.lit(name).alias("report_name"), F.sum("net_revenue").alias("_sum")) for name, report in reports.items()
    ])
    reported = F.coalesce("_sum", F.lit(0)).cast(MONEY_TERM)
    baseline = F.coalesce(total_net_revenue(details).scalar(), F.lit(0)).cast(MONEY_TERM)
    return sums.join(lines_left_out(tables), "report_name").select(
        "report_name",
        reported.cast(MONEY_SUM).alias("reported_revenue"),
        baseline.cast(MONEY_SUM).alias("baseline_revenue"),
        (reported - baseline).cast(MONEY_SUM).alias("variance"),
        "lines_left_out",
    )


def _report_sql(name: str, sql: str, kept: str) -> str:
    return f"""
SELECT '{name}' AS report_name, (SELECT coalesce(sum(net_revenue), 0) FROM ({sql})) AS reported,
       (SELECT coalesce(sum(net_revenue), 0) FROM ({TOTAL_NET_REVENUE_SQL})) AS baseline,
       (SELECT count(*) FROM lines WHERE NOT coalesce({kept}, false)) AS lines_left_out"""


_ORDERS_OF = "order_id IN (SELECT order_id FROM current_headers WHERE {})"

REVENUE_VARIANCE_REPORT_SQL = f"WITH {CURRENT_HEADERS}, {LINES}, r AS (" + "\nUNION ALL\n".join([
    _report_sql("monthly_revenue", MONTHLY_REVENUE_SQL, _ORDERS_OF.format("true")),
    _report_sql("regional_turnover", REGIONAL_TURNOVER_SQL, _ORDERS_OF.format("true")),
    _report_sql("customer_country_revenue", CUSTOMER_COUNTRY_REVENUE_SQL,
                _ORDERS_OF.format("customer_id IN (SELECT customer_id FROM customer_accounts)")),
    _report_sql("employee_revenue", EMPLOYEE_REVENUE_SQL,
                _ORDERS_OF.format("employee_id IN (SELECT employee_id FROM employees)")),
    _report_sql("product_ranking", PRODUCT_RANKING_SQL, "product_id IN (SELECT product_id FROM products)"),
    _report_sql("category_share", CATEGORY_SHARE_SQL,
                "product_id IN (SELECT product_id FROM products JOIN categories USING (category_id))"),
]) + """)
SELECT report_name, CAST(reported AS DECIMAL(38,8)) AS reported_revenue, CAST(baseline AS DECIMAL(38,8)) AS baseline_revenue,
       CAST(reported - baseline AS DECIMAL(38,8)) AS variance, lines_left_out
FROM r
"""
