"""Revenue trends and order-level sales KPIs.

All revenue is net line revenue (quantity x unit price x (1 - discount)),
summed exactly in decimal, over distinct lines joined to the current header of
their order. Lines are first summed per order, so every join with headers is at
order grain.
"""

from __future__ import annotations

from decimal import ROUND_CEILING, ROUND_FLOOR, Decimal, localcontext

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import ratio
from orderlens.operators import interpolated_quantiles
from orderlens.plans.sql_blocks import WITH_CURRENT, WITH_JOINED, WITH_LINES
from orderlens.session import durable
from orderlens.sources import (
    current_headers,
    order_totals,
    orders_with_lines,
    priced_lines,
)

MONEY_SUM = "decimal(38,8)"


def _year_month(col: str = "order_date"):
    return [
        F.year(col).cast("int").alias("order_year"),
        F.month(col).cast("int").alias("order_month"),
    ]


def monthly_revenue(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Net revenue per calendar month of the order date, in time order.

    Months without lines have no row.
    """
    return (
        orders_with_lines(headers, details)
        .groupBy(*_year_month())
        .agg(F.sum("order_amount").cast(MONEY_SUM).alias("net_revenue"))
        .orderBy("order_year", "order_month")
    )


MONTHLY_REVENUE_SQL = WITH_JOINED + """
SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(sum(net) AS DECIMAL(38,8)) AS net_revenue
FROM joined GROUP BY 1, 2 ORDER BY 1, 2
"""


def monthly_revenue_restatement(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Each month's revenue as known when the month closed, beside today's figure.

    An order is late if none of its versions was extracted before the end of
    its order month. Both parts use today's values of orders and lines.
    """
    known_since = headers.groupBy("order_id").agg(F.min("extracted_at").alias("_known_since"))
    close = F.add_months(F.trunc("order_date", "month"), 1).cast("timestamp_ntz")
    late = F.coalesce(F.col("_known_since") >= close, F.lit(False))
    return (
        orders_with_lines(headers, details).join(known_since, "order_id", "left")
        .groupBy(*_year_month())
        .agg(
            F.sum(F.when(~late, F.col("order_amount"))).cast(MONEY_SUM).alias("closing_revenue"),
            F.sum("order_amount").cast(MONEY_SUM).alias("current_revenue"),
            F.sum(F.when(late, F.col("order_amount"))).cast(MONEY_SUM).alias("late_revenue"),
            F.count_if(late).alias("late_orders"),
        )
        .orderBy("order_year", "order_month")
    )


MONTHLY_REVENUE_RESTATEMENT_SQL = WITH_JOINED + """,
k AS (SELECT order_id, min(extracted_at) AS known_since FROM order_headers GROUP BY 1),
l AS (SELECT joined.*, coalesce(known_since >= date_trunc('month', order_date)::TIMESTAMP + INTERVAL 1 MONTH, false) AS late
      FROM joined JOIN k USING (order_id))
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(sum(net) FILTER (WHERE NOT late) AS DECIMAL(38,8)) AS closing_revenue,
       CAST(sum(net) AS DECIMAL(38,8)) AS current_revenue,
       CAST(sum(net) FILTER (WHERE late) AS DECIMAL(38,8)) AS late_revenue,
       count(DISTINCT order_id) FILTER (WHERE late) AS late_orders
FROM l GROUP BY 1, 2
"""


def cumulative_revenue(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Monthly revenue with a running total that never resets at year end.

    The running window is over months, a few hundred rows even for decades of
    data, so one ordered partition is bounded.
    """
    months = monthly_revenue(headers, details)
    upto = Window.orderBy("order_year", "order_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return months.withColumn(
        "cumulative_revenue", F.sum("net_revenue").over(upto).cast(MONEY_SUM)
    ).orderBy("order_year", "order_month")


CUMULATIVE_REVENUE_SQL = WITH_JOINED + """,
months AS (
    SELECT CAST(year(order_date) AS INTEGER) AS order_year,
           CAST(month(order_date) AS INTEGER) AS order_month,
           sum(net) AS net_revenue
    FROM joined GROUP BY 1, 2
)
SELECT order_year, order_month, CAST(net_revenue AS DECIMAL(38,8)) AS net_revenue,
       CAST(sum(net_revenue) OVER (ORDER BY order_year, order_month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,8))
           AS cumulative_revenue
FROM months ORDER BY 1, 2
"""


def monthly_growth(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Month-over-month growth against the immediately preceding calendar month.

    previous_revenue is NULL when that month has no row (December precedes
    January); growth_rate = net / previous - 1, NULL when either is NULL or the
    previous month is 0.
    """
    months = monthly_revenue(headers, details).withColumn(
        "_month_index", F.col("order_year") * 12 + F.col("order_month") - 1
    )
    previous = months.select(
        (F.col("_month_index") + 1).alias("_month_index"),
        F.col("net_revenue").alias("previous_revenue"),
    )
    return (
        months.join(previous, "_month_index", "left")
        .select(
            "order_year",
            "order_month",
            "net_revenue",
            F.col("previous_revenue").cast(MONEY_SUM),
            (ratio(F.col("net_revenue"), F.col("previous_revenue")) - 1).alias("growth_rate"),
        )
        .orderBy("order_year", "order_month")
    )


MONTHLY_GROWTH_SQL = WITH_JOINED + """,
months AS (
    SELECT CAST(year(order_date) AS INTEGER) AS order_year,
           CAST(month(order_date) AS INTEGER) AS order_month,
           sum(net) AS net_revenue
    FROM joined GROUP BY 1, 2
)
SELECT m.order_year, m.order_month, CAST(m.net_revenue AS DECIMAL(38,8)) AS net_revenue,
       CAST(p.net_revenue AS DECIMAL(38,8)) AS previous_revenue,
       CASE WHEN p.net_revenue IS NULL OR p.net_revenue = 0 OR m.net_revenue IS NULL THEN NULL
            ELSE CAST(m.net_revenue AS DOUBLE) / CAST(p.net_revenue AS DOUBLE) - 1 END
           AS growth_rate
FROM months m LEFT JOIN months p
  ON p.order_year * 12 + p.order_month = m.order_year * 12 + m.order_month - 1
ORDER BY 1, 2
"""


def new_customers_by_year(headers: DataFrame) -> DataFrame:
    """Customers counted in the year of their first order (NULL is one customer).

    Orders without lines count.
    """
    firsts = current_headers(headers).groupBy("customer_id").agg(
        F.min("order_date").alias("first_order")
    )
    return (
        firsts.groupBy(F.year("first_order").cast("int").alias("acquisition_year"))
        .agg(F.count(F.lit(1)).alias("new_customers"))
        .orderBy("acquisition_year")
    )


NEW_CUSTOMERS_BY_YEAR_SQL = WITH_CURRENT + """,
firsts AS (SELECT customer_id, min(order_date) AS first_order
           FROM current_headers GROUP BY customer_id)
SELECT CAST(year(first_order) AS INTEGER) AS acquisition_year,
       count(*) AS new_customers
FROM firsts GROUP BY 1 ORDER BY 1
"""


def sales_summary(details: DataFrame) -> DataFrame:
    """Global net revenue, number of orders on lines and true average order value."""
    return order_totals(details).agg(
        F.sum("order_amount").cast(MONEY_SUM).alias("net_revenue"),
        F.count(F.lit(1)).alias("order_count"),
        ratio(F.sum("order_amount"), F.count(F.lit(1))).alias("avg_order_value"),
    )


SALES_SUMMARY_SQL = WITH_LINES + """
SELECT CAST(sum(net) AS DECIMAL(38,8)) AS net_revenue,
       count(DISTINCT order_id) AS order_count,
       CAST(sum(net) AS DOUBLE) / NULLIF(count(DISTINCT order_id), 0) AS avg_order_value
FROM lines
"""


def regional_turnover(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Per ship country as stored (NULL one group): orders, mean line value, revenue.

    avg_line_value is a mean over lines with a net value, not over orders; see
    :func:`regional_order_value` for the per-order figure.
    """
    return orders_with_lines(headers, details).groupBy("ship_country").agg(
        F.count(F.lit(1)).alias("order_count"),
        ratio(F.sum("order_amount"), F.sum("net_lines")).alias("avg_line_value"),
        F.sum("order_amount").cast(MONEY_SUM).alias("net_revenue"),
    )


REGIONAL_TURNOVER_SQL = WITH_JOINED + """
SELECT ship_country, count(DISTINCT order_id) AS order_count,
       CAST(avg(net) AS DOUBLE) AS avg_line_value,
       CAST(sum(net) AS DECIMAL(38,8)) AS net_revenue
FROM joined GROUP BY ship_country
"""


def regional_order_value(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Per ship country: true average order value and a revenue rank (gaps after ties).

    Countries are a small vocabulary, so ranking them in one ordered window is
    bounded.
    """
    by_country = regional_turnover(headers, details)
    order = Window.orderBy(F.col("net_revenue").desc_nulls_last())
    return by_country.select(
        "ship_country",
        "order_count",
        "net_revenue",
        ratio(F.col("net_revenue"), F.col("order_count")).alias("avg_order_value"),
        F.rank().over(order).cast("int").alias("revenue_rank"),
    ).orderBy("revenue_rank", "ship_country")


REGIONAL_ORDER_VALUE_SQL = WITH_JOINED + """,
c AS (SELECT ship_country, count(DISTINCT order_id) AS order_count, sum(net) AS net_revenue
      FROM joined GROUP BY ship_country)
SELECT ship_country, order_count, CAST(net_revenue AS DECIMAL(38,8)) AS net_revenue,
       CAST(net_revenue AS DOUBLE) / order_count AS avg_order_value,
       CAST(rank() OVER (ORDER BY net_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM c
"""


def _outlier_fences(q1, q3, k: Decimal):
    """Exact IQR fences, rounded outward-safe to the 8-place scale of order amounts.

    An amount with 8 decimal places is strictly below L exactly when it is below
    L rounded up to 8 places, and strictly above U exactly when above U rounded
    down, so the literal fences compare exactly.
    """
    if q1 is None or q3 is None:
        return None, None
    with localcontext() as ctx:
        ctx.prec = 90
        q1, q3 = Decimal(q1), Decimal(q3)
        iqr = q3 - q1
        lower = (q1 - k * iqr).quantize(Decimal("1e-8"), rounding=ROUND_CEILING)
        upper = (q3 + k * iqr).quantize(Decimal("1e-8"), rounding=ROUND_FLOOR)
    return lower, upper


def classify_order_sizes(amounts: DataFrame, lower, upper) -> DataFrame:
    """Label order amounts against the given fences; a NULL amount is medium."""
    amount = F.col("order_amount")
    if lower is None:
        label = F.lit("Medium Order")
    else:
        label = (
            F.when(amount < F.lit(lower).cast(MONEY_SUM), "Small Order")
            .when(amount > F.lit(upper).cast(MONEY_SUM), "Large Order")
            .otherwise("Medium Order")
        )
    return amounts.select("order_id", amount.cast(MONEY_SUM).alias("order_amount"), label.alias("size_class"))


def order_size_classes(details: DataFrame, k: float = 1.5) -> DataFrame:
    """Classify every order on lines as small, medium or large by IQR fences.

    Quartiles are exact and interpolated (position 1 + (n - 1) f over non-null
    amounts), found by sorting only the ranges that hold those positions rather
    than gathering all amounts in one buffer. Amounts are summed once, for the
    quartiles and the result.
    """
    amounts = durable(order_totals(details).select("order_id", "order_amount"))
    q = interpolated_quantiles(amounts, "order_amount", [0.25, 0.75])
    lower, upper = _outlier_fences(q[0.25], q[0.75], Decimal(str(k)))
    return classify_order_sizes(amounts, lower, upper)


ORDER_SIZE_CLASSES_SQL = WITH_LINES + """,
amounts AS (SELECT order_id, sum(net) AS order_amount FROM lines GROUP BY order_id),
q AS (SELECT quantile_cont(CAST(order_amount AS DOUBLE), 0.25) AS q1,
             quantile_cont(CAST(order_amount AS DOUBLE), 0.75) AS q3 FROM amounts)
SELECT order_id, CAST(order_amount AS DECIMAL(38,8)) AS order_amount,
       CASE WHEN order_amount < q1 - 1.5 * (q3 - q1) THEN 'Small Order'
            WHEN order_amount > q3 + 1.5 * (q3 - q1) THEN 'Large Order'
            ELSE 'Medium Order' END AS size_class
FROM amounts, q
"""


def order_size_classes_approx(details: DataFrame, k: float = 1.5, accuracy: int = 10_000) -> DataFrame:
    """Order size classes with approximate quartiles for very large order volumes.

    ``percentile_approx`` keeps a mergeable sketch per partition, so the quartiles
    cost one pass with no sort; with ``accuracy`` 10,000 each quartile is an
    actual amount whose rank is within 0.0001 n of the exact position. Amounts are
    summed once, for the quartiles and the result.
    """
    amounts = durable(order_totals(details).select("order_id", "order_amount"))
    row = amounts.agg(
        F.percentile_approx("order_amount", [0.25, 0.75], accuracy).alias("q")
    ).first()
    quartiles = row["q"] if row and row["q"] else [None, None]
    lower, upper = _outlier_fences(quartiles[0], quartiles[1], Decimal(str(k)))
    return classify_order_sizes(amounts, lower, upper)


def order_amount_deciles(details: DataFrame) -> DataFrame:
    """Exact deciles (linear interpolation) of order amounts over orders with lines."""
    amounts = order_totals(details).select("order_id", "order_amount")
    fractions = [round(i / 10, 1) for i in range(1, 10)]
    q = interpolated_quantiles(amounts, "order_amount", fractions)
    rows = [(i, None if q[f] is None else float(q[f])) for i, f in enumerate(fractions, start=1)]
    return amounts.sparkSession.createDataFrame(rows, "decile int, amount double")


ORDER_AMOUNT_DECILES_SQL = WITH_LINES + """,
amounts AS (SELECT order_id, sum(net) AS order_amount FROM lines GROUP BY order_id
            HAVING sum(net) IS NOT NULL),
q AS (SELECT quantile_cont(CAST(order_amount AS DOUBLE),
             [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS qs FROM amounts)
SELECT CAST(i AS INTEGER) AS decile, qs[i] AS amount FROM q, range(1, 10) t(i) ORDER BY 1
"""


def freight_by_country(headers: DataFrame) -> DataFrame:
    """Freight per ship country (NULL one group) over all current orders."""
    return current_headers(headers).groupBy("ship_country").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("freight").cast("decimal(38,4)").alias("total_freight"),
        F.avg("freight").cast("double").alias("avg_freight"),
    )


FREIGHT_BY_COUNTRY_SQL = WITH_CURRENT + """
SELECT ship_country, count(*) AS order_count,
       CAST(sum(freight) AS DECIMAL(38,4)) AS total_freight,
       CAST(avg(freight) AS DOUBLE) AS avg_freight
FROM current_headers GROUP BY ship_country
"""


def daily_revenue_moving_average(headers: DataFrame, details: DataFrame, days: int = 28) -> DataFrame:
    """Daily net revenue with a trailing moving average, every calendar day included.

    The calendar spans the first to the last order date with lines; days with no
    revenue hold 0. The calendar is one row per day, so its ordered window is
    bounded by the time span, not by the data volume.
    """
    daily = (
        orders_with_lines(headers, details)
        .groupBy(F.to_date("order_date").alias("order_day"))
        .agg(F.sum("order_amount").alias("_revenue"))
    )
    calendar = daily.agg(
        F.explode(F.sequence(F.min("order_day"), F.max("order_day"))).alias("order_day")
    )
    trailing = Window.orderBy("order_day").rowsBetween(-(days - 1), Window.currentRow)
    return (
        calendar.join(daily, "order_day", "left")
        .select(
            "order_day",
            F.coalesce(F.col("_revenue"), F.lit(0)).cast(MONEY_SUM).alias("net_revenue"),
        )
        .withColumn("moving_avg_28", F.avg("net_revenue").over(trailing).cast("double"))
        .orderBy("order_day")
    )


DAILY_REVENUE_MOVING_AVERAGE_SQL = WITH_JOINED + """,
daily AS (SELECT CAST(order_date AS DATE) AS order_day, sum(net) AS revenue
          FROM joined GROUP BY 1),
calendar AS (SELECT CAST(unnest(generate_series(min(order_day), max(order_day),
                    INTERVAL 1 DAY)) AS DATE) AS order_day FROM daily),
filled AS (SELECT c.order_day, CAST(coalesce(d.revenue, 0) AS DECIMAL(38,8)) AS net_revenue
           FROM calendar c LEFT JOIN daily d USING (order_day))
SELECT order_day, net_revenue,
       CAST(avg(net_revenue) OVER (ORDER BY order_day ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)
            AS DOUBLE) AS moving_avg_28
FROM filled ORDER BY 1
"""


def order_weekday_hour_profile(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Orders and revenue by weekday (1 = Monday .. 7 = Sunday) and hour of order time.

    Every current header counts as an order, lines or not.
    """
    orders = current_headers(headers).join(order_totals(details), "order_id", "left")
    return orders.groupBy(
        (F.weekday("order_date") + 1).cast("int").alias("weekday"),
        F.hour("order_date").cast("int").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("order_amount").cast(MONEY_SUM).alias("net_revenue"),
    )


ORDER_WEEKDAY_HOUR_PROFILE_SQL = WITH_CURRENT + """,
""" + WITH_LINES[len("WITH "):] + """,
totals AS (SELECT order_id, sum(net) AS amount FROM lines GROUP BY order_id)
SELECT CAST(isodow(h.order_date) AS INTEGER) AS weekday,
       CAST(hour(h.order_date) AS INTEGER) AS hour,
       count(*) AS order_count, CAST(sum(t.amount) AS DECIMAL(38,8)) AS net_revenue
FROM current_headers h LEFT JOIN totals t ON h.order_id = t.order_id
GROUP BY 1, 2
"""


def distinct_customers_by_month_approx(headers: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct ordering customers per calendar month.

    HyperLogLog++ sketches merge map-side, so each month costs a fixed-size
    sketch instead of a shuffle of every customer id.
    """
    return current_headers(headers).groupBy(*_year_month()).agg(
        F.approx_count_distinct("customer_id", relative_error).alias("approx_customers")
    ).orderBy("order_year", "order_month")


def revenue_rollup_country_category_year(
    headers: DataFrame, details: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Net revenue rolled up by year, ship country and category, with subtotals.

    Levels: year_country_category, year_country, year and total. Distinct orders
    are counted without a distinct aggregate: lines are first summed per
    (order, category), and an order has exactly one year and one country, so the
    upper levels count order rows.
    """
    orders = current_headers(headers).select(
        "order_id", F.year("order_date").cast("int").alias("order_year"), "ship_country"
    )
    named = products.select("product_id", "category_id").join(
        categories.select("category_id", "category_name"), "category_id", "left"
    )
    order_category = (
        priced_lines(details)
        .join(named, "product_id", "left")
        .groupBy("order_id", "category_name")
        .agg(F.sum("net").alias("net"))
        .join(orders, "order_id")
    )
    finest = order_category.groupBy("order_year", "ship_country", "category_name").agg(
        F.sum("net").cast(MONEY_SUM).alias("net_revenue"),
        F.count(F.lit(1)).alias("order_count"),
    ).select(
        F.lit("year_country_category").alias("level"),
        "order_year", "ship_country", "category_name", "net_revenue", "order_count",
    )
    per_order = order_category.groupBy("order_id", "order_year", "ship_country").agg(
        F.sum("net").alias("net")
    )
    upper = (
        per_order.rollup("order_year", "ship_country")
        .agg(
            F.sum("net").cast(MONEY_SUM).alias("net_revenue"),
            F.count(F.lit(1)).alias("order_count"),
            F.grouping_id().alias("_gid"),
        )
        .select(
            F.when(F.col("_gid") == 0, "year_country")
            .when(F.col("_gid") == 1, "year")
            .otherwise("total")
            .alias("level"),
            "order_year",
            "ship_country",
            F.lit(None).cast("string").alias("category_name"),
            "net_revenue",
            "order_count",
        )
    )
    return finest.unionByName(upper)


REVENUE_ROLLUP_COUNTRY_CATEGORY_YEAR_SQL = WITH_JOINED + """,
named AS (SELECT p.product_id, c.category_name FROM products p
          LEFT JOIN categories c ON p.category_id = c.category_id),
j AS (SELECT CAST(year(order_date) AS INTEGER) AS order_year, ship_country,
             n.category_name, joined.order_id, net
      FROM joined LEFT JOIN named n ON joined.product_id = n.product_id)
SELECT CASE grouping(order_year, ship_country, category_name)
            WHEN 0 THEN 'year_country_category' WHEN 1 THEN 'year_country'
            WHEN 3 THEN 'year' ELSE 'total' END AS level,
       order_year, ship_country, category_name,
       CAST(sum(net) AS DECIMAL(38,8)) AS net_revenue, count(DISTINCT order_id) AS order_count
FROM j GROUP BY ROLLUP (order_year, ship_country, category_name)
"""
