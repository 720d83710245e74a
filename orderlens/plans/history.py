"""What a report would have said at the start of every past month.

Each order or customer counts over a span of months: an order is open from its
extraction until a newer version ships it, a customer is idle from 90 days
after an order until the next one. A span adds one where it begins and takes
one away where it ends, and running sums over the months give the counts. So
no row is repeated for every month that it spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import month_index, month_start
from orderlens.plans.sql_blocks import WITH_CURRENT
from orderlens.sources import current_headers


def _months(first: Column, last: Column) -> Column:
    """An array of the months that start after the time ``first`` and not after ``last``."""
    start, end = month_index(first) + 1, month_index(last)
    return F.when(start <= end, F.sequence(start, end))


def _spans_by_month(rows: DataFrame, months: DataFrame, spans: dict[str, tuple[Column, Column]]) -> DataFrame:
    """How many spans of each name cover each of ``months`` (column ``month``).

    A span is its first and last month; it is empty if the last comes first or
    either is NULL. The months are few, so one window over them is bounded.
    """
    steps = []
    for name, (first, last) in spans.items():
        filled = first <= last
        steps.append(F.struct(F.lit(name).alias("name"), F.when(filled, first).alias("month"), F.lit(1).alias("step")))
        steps.append(F.struct(F.lit(name).alias("name"), F.when(filled, last + 1).alias("month"), F.lit(-1).alias("step")))
    changes = (
        rows.select(F.explode(F.array(*steps)).alias("s")).select("s.*").where(F.col("month").isNotNull())
        .groupBy("month").agg(*[F.sum(F.when(F.col("name") == name, F.col("step"))).alias(name) for name in spans])
    )
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.join(changes, "month", "left").select(
        "month", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("bigint").alias(name) for name in spans]
    )


def order_backlog_history(headers: DataFrame) -> DataFrame:
    """Unshipped and overdue orders at the start of every month, as known then.

    The version known at a time is the highest among those extracted before.
    Rows extracted later never change an earlier month.
    """
    higher = Window.partitionBy("order_id").orderBy(F.col("row_version").desc()).rowsBetween(Window.unboundedPreceding, -1)
    versions = headers.select("order_id", "row_version", "extracted_at", "shipped_date", "required_date").dropDuplicates(
        ["order_id", "row_version"]
    ).withColumn("_replaced", F.min("extracted_at").over(higher))
    bounds = headers.agg(F.min("extracted_at").alias("first"), F.max("extracted_at").alias("last"))
    months = bounds.select(F.explode(_months(F.col("first"), F.col("last"))).alias("month"))
    end = month_index(F.coalesce(F.col("_replaced"), bounds.select("last").scalar()))
    known = month_index("extracted_at") + 1
    due = F.when(F.col("required_date").isNotNull(), F.greatest(known, month_index("required_date") + 1))
    counts = _spans_by_month(
        versions.where(F.col("shipped_date").isNull()), months, {"open_orders": (known, end), "overdue_orders": (due, end)}
    )
    return counts.select(month_start("month").alias("as_of"), "open_orders", "overdue_orders").orderBy("as_of")


ORDER_BACKLOG_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT order_id, row_version, extracted_at, shipped_date, required_date FROM order_headers),
b AS (SELECT min(extracted_at) AS lo, max(extracted_at) AS hi FROM order_headers),
m AS (SELECT unnest(generate_series(date_trunc('month', lo)::TIMESTAMP + INTERVAL 1 MONTH, hi, INTERVAL 1 MONTH)) AS as_of FROM b),
k AS (SELECT m.as_of, v.* FROM m JOIN v ON v.extracted_at < m.as_of
      QUALIFY row_number() OVER (PARTITION BY m.as_of, v.order_id ORDER BY v.row_version DESC) = 1)
SELECT m.as_of, count(*) FILTER (WHERE k.as_of IS NOT NULL AND shipped_date IS NULL) AS open_orders,
       count(*) FILTER (WHERE shipped_date IS NULL AND required_date < m.as_of) AS overdue_orders
FROM m LEFT JOIN k ON k.as_of = m.as_of GROUP BY 1
"""


def churn_alert_history(headers: DataFrame, days: int = 90) -> DataFrame:
    """The churn alert at the start of every month: customers idle for over ``days`` days.

    ``returned_customers`` are those of them who ordered again within ``days``
    days; it is NULL while those days are not over. A NULL customer_id is one
    customer. Only a customer's first and last order of a month matter, so even
    the busiest customer has one row a month.
    """
    orders = current_headers(headers).where(F.col("order_date").isNotNull())
    by_month = orders.groupBy("customer_id", month_index("order_date").alias("_month")).agg(
        F.min("order_date").alias("_first"), F.max("order_date").alias("_last")
    )
    in_turn = Window.partitionBy("customer_id").orderBy("_month")
    by_month = by_month.withColumns({
        "_next": F.lead("_first").over(in_turn), "_new": F.lag("_month").over(in_turn).isNull(),
    })
    bounds = orders.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    months = bounds.select(F.explode(_months(F.col("first"), F.col("last"))).alias("month"))
    latest = bounds.select("last").scalar()
    end = month_index(F.coalesce("_next", latest))
    flagged = month_index(F.date_add(F.to_date("_last"), days)) + 1
    soon = month_index(F.col("_next") - F.expr(f"INTERVAL {days} DAYS")) + 1
    counts = _spans_by_month(by_month, months, {
        "customers": (F.when(F.col("_new"), F.col("_month") + 1), month_index(latest)),
        "flagged_customers": (flagged, end),
        "returned_customers": (F.when(soon.isNotNull(), F.greatest(flagged, soon)), end),
    })
    as_of = month_start("month")
    known = as_of + F.expr(f"INTERVAL {days} DAYS") <= latest
    return counts.select(
        as_of.alias("as_of"), "customers", "flagged_customers",
        F.when(known, F.col("returned_customers")).alias("returned_customers"),
    ).orderBy("as_of")


CHURN_ALERT_HISTORY_SQL = WITH_CURRENT + """,
o AS (SELECT coalesce(customer_id, '') AS customer, order_date FROM current_headers),
b AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM o),
m AS (SELECT hi, unnest(generate_series(date_trunc('month', lo)::TIMESTAMP + INTERVAL 1 MONTH, hi, INTERVAL 1 MONTH)) AS as_of FROM b),
c AS (SELECT m.as_of, m.hi, customer, max(order_date) FILTER (WHERE order_date < m.as_of) AS last_order,
             bool_or(order_date >= m.as_of AND order_date < m.as_of + INTERVAL 90 DAY) AS back
      FROM m, o GROUP BY 1, 2, 3)
SELECT as_of, count(last_order) AS customers,
       count(*) FILTER (WHERE date_diff('day', last_order::DATE, as_of::DATE) > 90) AS flagged_customers,
       CASE WHEN as_of + INTERVAL 90 DAY <= any_value(hi)
            THEN count(*) FILTER (WHERE back AND date_diff('day', last_order::DATE, as_of::DATE) > 90) END AS returned_customers
FROM c GROUP BY as_of
"""
