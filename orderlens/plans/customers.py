"""Customer value, segmentation, churn and behaviour.

A customer is the ``customer_id`` on an order; a NULL customer_id is one
customer wherever an analysis says so. Revenue is summed per order first and
then per customer, so the customer shuffle carries one row per order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import day_gap, days_between, ratio
from orderlens.operators import global_positions, with_tiles
from orderlens.plans.sql_blocks import LINES, WITH_CURRENT, WITH_JOINED
from orderlens.session import durable
from orderlens.sources import current_headers, latest_order_date, order_totals, orders_with_lines

MONEY_SUM = "decimal(38,8)"


def customer_revenue(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Net revenue per customer (NULL one customer) over orders with lines."""
    return orders_with_lines(headers, details).groupBy("customer_id").agg(
        F.sum("order_amount").cast(MONEY_SUM).alias("net_revenue")
    )


def _by_revenue():
    return [F.col("net_revenue").desc_nulls_last(), F.col("customer_id").asc_nulls_first()]


def top_customers(headers: DataFrame, details: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the most revenue; ties broken by customer id.

    ``orderBy().limit()`` plans as a distributed top-k: each task keeps its best
    ``n`` rows, so no full sort happens.
    """
    return customer_revenue(headers, details).orderBy(*_by_revenue()).limit(n)


TOP_CUSTOMERS_SQL = WITH_JOINED + """
SELECT customer_id, CAST(sum(net) AS DECIMAL(38,8)) AS net_revenue
FROM joined GROUP BY customer_id
ORDER BY net_revenue DESC NULLS LAST, customer_id ASC NULLS FIRST LIMIT 10
"""

def _day_of_report(headers: DataFrame, as_of: datetime | Column | None) -> Column:
    """``as_of``, or the latest order date of all current headers."""
    if as_of is None:
        return latest_order_date(headers).select("as_of").scalar()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")


def rfm_segments(
    headers: DataFrame, details: DataFrame, recent_is_best: bool = False, as_of: datetime | Column | None = None
) -> DataFrame:
    """RFM quartile scores and a marketing segment per customer with joined lines.

    recency_days counts calendar days from the customer's latest order with
    lines to the latest order date over all current headers. Each score is
    ``ntile(4)`` over all customers sorted ascending with customer id breaking
    ties; by default recency is sorted ascending too, so the most recent buyers
    score 1. ``recent_is_best`` sorts recency descending so they score 4.
    Tiles are computed with distributed positions, not a single-partition window.
    With ``as_of``, the report is that of an earlier day: later orders are ignored.
    """
    as_of = _day_of_report(headers, as_of)
    metrics = orders_with_lines(headers, details).where(F.col("order_date") <= as_of).groupBy("customer_id").agg(
        F.max("order_date").alias("_last_order"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("order_amount").cast(MONEY_SUM).alias("monetary_value"),
    )
    metrics = metrics.select(
        "customer_id",
        day_gap(as_of, F.col("_last_order")).cast("int").alias("recency_days"),
        "frequency",
        "monetary_value",
    )
    cid = F.col("customer_id").asc_nulls_first()
    recency = F.col("recency_days").desc() if recent_is_best else F.col("recency_days").asc()
    scored = with_tiles(metrics, [recency, cid], "r_score")
    # the later passes start from rows read back from the first one's checkpoint
    scored = with_tiles(scored, [F.col("frequency").asc(), cid], "f_score", materialise=False)
    scored = with_tiles(
        scored, [F.col("monetary_value").asc_nulls_first(), cid], "m_score", materialise=False
    )
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = (
        F.when((r >= 3) & (f >= 3) & (m >= 3), "Champions / VIP")
        .when((r <= 2) & (f >= 3) & (m >= 3), "At Risk / Can't Lose Them")
        .when((r >= 3) & (f <= 2) & (m <= 2), "New / Occasional Customers")
        .when((r == 1) & (f == 1) & (m == 1), "Lost / Low Value")
        .otherwise("Regular Customers")
    )
    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary_value",
        "r_score",
        "f_score",
        "m_score",
        (r + f + m).cast("int").alias("rfm_score"),
        segment.alias("segment"),
    ).orderBy(F.col("monetary_value").desc_nulls_last(), cid)


def _rfm_sql(recency_order: str, days_ago: int = 0) -> str:
    return WITH_JOINED + """,
a AS (SELECT max(order_date) - INTERVAL """ + str(days_ago) + """ DAY AS as_of FROM current_headers),
m AS (SELECT customer_id, max(order_date) AS last_order, count(DISTINCT order_id) AS frequency,
             sum(net) AS monetary_value FROM joined, a WHERE order_date <= as_of GROUP BY customer_id),
r AS (SELECT customer_id,
             CAST(CAST(as_of AS DATE) - CAST(last_order AS DATE) AS INTEGER) AS recency_days,
             frequency, CAST(monetary_value AS DECIMAL(38,8)) AS monetary_value FROM m, a),
s AS (SELECT *,
        CAST(ntile(4) OVER (ORDER BY recency_days """ + recency_order + """, customer_id ASC NULLS FIRST) AS INTEGER) AS r_score,
        CAST(ntile(4) OVER (ORDER BY frequency ASC, customer_id ASC NULLS FIRST) AS INTEGER) AS f_score,
        CAST(ntile(4) OVER (ORDER BY monetary_value ASC NULLS FIRST, customer_id ASC NULLS FIRST) AS INTEGER) AS m_score
      FROM r)
SELECT customer_id, recency_days, frequency, monetary_value, r_score, f_score, m_score,
       CAST(r_score + f_score + m_score AS INTEGER) AS rfm_score,
       CASE WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'Champions / VIP'
            WHEN r_score <= 2 AND f_score >= 3 AND m_score >= 3 THEN 'At Risk / Can''t Lose Them'
            WHEN r_score >= 3 AND f_score <= 2 AND m_score <= 2 THEN 'New / Occasional Customers'
            WHEN r_score = 1 AND f_score = 1 AND m_score = 1 THEN 'Lost / Low Value'
            ELSE 'Regular Customers' END AS segment
FROM s
"""


RFM_SEGMENTS_SQL = _rfm_sql("ASC")
RFM_SEGMENTS_RECENT_FIRST_SQL = _rfm_sql("DESC")


def customer_segment_migration(headers: DataFrame, details: DataFrame, days: int = 365) -> DataFrame:
    """How many customers went from one segment to another within the last ``days`` days.

    Both segments follow :func:`rfm_segments`; the earlier one ignores orders
    placed since. Customers who had no orders with lines then have a NULL
    ``segment_before``.
    """
    earlier = latest_order_date(headers).select(F.col("as_of") - F.expr(f"INTERVAL {days} DAYS")).scalar()
    now = rfm_segments(headers, details).select("customer_id", F.col("segment").alias("segment_now"))
    before = rfm_segments(headers, details, as_of=earlier).select(
        F.col("customer_id").alias("_customer"), F.col("segment").alias("segment_before")
    )
    return (
        now.join(before, F.col("customer_id").eqNullSafe(F.col("_customer")), "left")
        .groupBy("segment_before", "segment_now")
        .agg(F.count(F.lit(1)).alias("customer_count"))
    )


CUSTOMER_SEGMENT_MIGRATION_SQL = f"""
SELECT b.segment AS segment_before, n.segment AS segment_now, count(*) AS customer_count
FROM ({RFM_SEGMENTS_SQL}) n
LEFT JOIN ({_rfm_sql("ASC", 365)}) b ON n.customer_id IS NOT DISTINCT FROM b.customer_id
GROUP BY 1, 2
"""


def inactive_customers(headers: DataFrame, days: int = 90, as_of: datetime | None = None) -> DataFrame:
    """Churn alert: customers whose last order is more than ``days`` calendar days
    before the latest order date, or before ``as_of``, with later orders ignored;
    longest idle first. Orders without lines count.
    """
    as_of = _day_of_report(headers, as_of)
    last = current_headers(headers).where(F.col("order_date") <= as_of).groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date")
    )
    return (
        last.withColumn("days_inactive", day_gap(as_of, F.col("last_order_date")).cast("int"))
        .where(F.col("days_inactive") > days)
        .orderBy(F.col("days_inactive").desc(), F.col("customer_id").asc_nulls_first())
    )


INACTIVE_CUSTOMERS_SQL = WITH_CURRENT + """,
a AS (SELECT max(order_date) AS as_of FROM current_headers),
l AS (SELECT customer_id, max(order_date) AS last_order_date FROM current_headers GROUP BY 1)
SELECT customer_id, last_order_date,
       CAST(CAST(as_of AS DATE) - CAST(last_order_date AS DATE) AS INTEGER) AS days_inactive
FROM l, a WHERE CAST(as_of AS DATE) - CAST(last_order_date AS DATE) > 90
ORDER BY days_inactive DESC
"""


def basket_vs_country(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Each customer's average basket in a ship country against the country's.

    Baskets are revenue per distinct order. The country figure is rolled up from
    the (customer, country) sums rather than re-joined from lines, and includes
    the customer's own orders. Rows with a NULL ship country are dropped.
    """
    per_pair = (
        orders_with_lines(headers, details)
        .where(F.col("ship_country").isNotNull())
        .groupBy("customer_id", "ship_country")
        .agg(F.sum("order_amount").alias("_rev"), F.count(F.lit(1)).alias("_orders"))
    )
    per_country = per_pair.groupBy("ship_country").agg(
        ratio(F.sum("_rev"), F.sum("_orders")).alias("country_avg_basket")
    )
    return (
        per_pair.join(per_country, "ship_country")
        .select(
            "customer_id",
            "ship_country",
            ratio(F.col("_rev"), F.col("_orders")).alias("customer_avg_basket"),
            "country_avg_basket",
        )
        .withColumn("basket_difference", F.col("customer_avg_basket") - F.col("country_avg_basket"))
        .orderBy("ship_country", F.col("customer_avg_basket").desc_nulls_last())
    )


BASKET_VS_COUNTRY_SQL = WITH_JOINED + """,
p AS (SELECT customer_id, ship_country, sum(net) AS rev, count(DISTINCT order_id) AS orders
      FROM joined WHERE ship_country IS NOT NULL GROUP BY 1, 2),
c AS (SELECT ship_country, CAST(sum(net) AS DOUBLE) / count(DISTINCT order_id) AS country_avg_basket
      FROM joined WHERE ship_country IS NOT NULL GROUP BY 1)
SELECT p.customer_id, p.ship_country, CAST(p.rev AS DOUBLE) / p.orders AS customer_avg_basket,
       c.country_avg_basket,
       CAST(p.rev AS DOUBLE) / p.orders - c.country_avg_basket AS basket_difference
FROM p JOIN c USING (ship_country)
"""


def customer_lifetime_revenue(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Lifetime revenue of every customer and its Pareto concentration.

    cumulative_share is the running share in revenue order (highest first,
    customer id breaking ties). The running sum is exact decimal over
    distributed positions and divided by the total once, so the last row is 1.
    """
    revenue = customer_revenue(headers, details)
    placed = global_positions(
        revenue, _by_revenue(), position="_pos", running_sums={"_running": "net_revenue"}
    )
    total = placed.sum_totals["_running"]
    total_lit = F.lit(total).cast(MONEY_SUM) if total is not None else F.lit(None).cast(MONEY_SUM)
    return placed.frame.select(
        "customer_id",
        "net_revenue",
        ratio(F.col("net_revenue"), total_lit).alias("revenue_share"),
        ratio(F.col("_running"), total_lit).alias("cumulative_share"),
    ).orderBy(*_by_revenue())


CUSTOMER_LIFETIME_REVENUE_SQL = WITH_JOINED + """,
c AS (SELECT customer_id, sum(net) AS net_revenue FROM joined GROUP BY 1),
t AS (SELECT sum(net_revenue) AS total FROM c)
SELECT customer_id, CAST(net_revenue AS DECIMAL(38,8)) AS net_revenue,
       CAST(net_revenue AS DOUBLE) / CAST(total AS DOUBLE) AS revenue_share,
       CAST(sum(net_revenue) OVER (ORDER BY net_revenue DESC NULLS LAST, customer_id ASC NULLS FIRST
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / CAST(total AS DOUBLE)
           AS cumulative_share
FROM c, t
"""


def customer_cohort_retention(headers: DataFrame) -> DataFrame:
    """Monthly retention of customers grouped by the month of their first order.

    Activity is reduced to distinct (customer, month) pairs before the cohort
    join, so a customer with hundreds of orders contributes one row per month.
    """
    orders = current_headers(headers).where(F.col("customer_id").isNotNull())
    active = orders.select(
        "customer_id", F.trunc("order_date", "month").alias("active_month")
    ).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("active_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_since = (
        (F.year("active_month") - F.year("cohort_month")) * 12
        + F.month("active_month")
        - F.month("cohort_month")
    ).cast("int")
    retained = (
        active.join(cohorts, "customer_id")
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return retained.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        ratio(F.col("active_customers"), F.col("cohort_size")).alias("retention"),
    )


CUSTOMER_COHORT_RETENTION_SQL = WITH_CURRENT + """,
act AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m
        FROM current_headers WHERE customer_id IS NOT NULL),
coh AS (SELECT customer_id, min(m) AS cohort_month FROM act GROUP BY 1),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY 1)
SELECT coh.cohort_month,
       CAST((year(act.m) - year(coh.cohort_month)) * 12 + month(act.m) - month(coh.cohort_month)
            AS INTEGER) AS months_since,
       any_value(sz.cohort_size) AS cohort_size, count(*) AS active_customers,
       count(*) / any_value(sz.cohort_size) AS retention
FROM act JOIN coh USING (customer_id) JOIN sz USING (cohort_month)
GROUP BY 1, 2
"""


def customer_order_intervals(headers: DataFrame) -> DataFrame:
    """Average days (with fractions) between consecutive orders of repeat customers."""
    per_customer = (
        current_headers(headers)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
        .where(F.col("order_count") >= 2)
    )
    return per_customer.withColumn(
        "avg_days_between",
        days_between("last_order", "first_order") / (F.col("order_count") - 1),
    )


CUSTOMER_ORDER_INTERVALS_SQL = WITH_CURRENT + """
SELECT customer_id, count(*) AS order_count, min(order_date) AS first_order,
       max(order_date) AS last_order,
       date_diff('microsecond', min(order_date), max(order_date)) / 86400000000.0
           / (count(*) - 1) AS avg_days_between
FROM current_headers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""


def top_customers_by_country(headers: DataFrame, details: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest-revenue customers per ship country (both non-null).

    ``row_number() <= n`` per country plans with a partial group limit before
    the shuffle, so a country with a huge customer base sends only ``n`` rows
    per task.
    """
    per_pair = (
        orders_with_lines(headers, details)
        .where(F.col("ship_country").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("ship_country", "customer_id")
        .agg(F.sum("order_amount").cast(MONEY_SUM).alias("net_revenue"))
    )
    order = Window.partitionBy("ship_country").orderBy(
        F.col("net_revenue").desc_nulls_last(), F.col("customer_id").asc()
    )
    return (
        per_pair.withColumn("position", F.row_number().over(order).cast("int"))
        .where(F.col("position") <= n)
        .select("ship_country", "position", "customer_id", "net_revenue")
    )


TOP_CUSTOMERS_BY_COUNTRY_SQL = WITH_JOINED + """,
p AS (SELECT ship_country, customer_id, CAST(sum(net) AS DECIMAL(38,8)) AS net_revenue
      FROM joined WHERE ship_country IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY ship_country
             ORDER BY net_revenue DESC NULLS LAST, customer_id) AS INTEGER) AS position FROM p)
SELECT ship_country, position, customer_id, net_revenue FROM r WHERE position <= 3
"""


def order_episodes(headers: DataFrame, gap_days: int) -> DataFrame:
    """Number each customer's current orders by buying episode (1, 2, ...).

    A new episode starts at a customer's first order and at every order placed
    more than ``gap_days`` (exact duration) after the previous one; orders at
    equal timestamps share an episode. Returns customer_id, order_id,
    order_date and episode for non-null customers.

    To keep a customer with a very large history from landing in one task, the
    gap test runs per (customer, calendar day): within a day orders are never
    more than a day apart, and the previous order before a day is taken from a
    small per-(customer, day) summary whose window has at most one row per day
    of history. Episode numbers are likewise per-day counts plus a prefix over
    days.
    """
    gap = F.lit(gap_days * 86_400_000_000)
    # four branches below read these rows: materialise them once rather than
    # re-running the newest-version shuffle over every header version each time
    orders = durable(
        current_headers(headers)
        .where(F.col("customer_id").isNotNull())
        .select("customer_id", "order_id", "order_date", F.to_date("order_date").alias("_day"))
    )
    days = orders.groupBy("customer_id", "_day").agg(
        F.min("order_date").alias("_first"), F.max("order_date").alias("_last")
    )
    by_day = Window.partitionBy("customer_id").orderBy("_day")
    days = days.withColumn("_prev_day_last", F.lag("_last").over(by_day))
    within_day = Window.partitionBy("customer_id", "_day").orderBy("order_date")
    flagged = orders.join(days.select("customer_id", "_day", "_prev_day_last"), ["customer_id", "_day"])
    previous = F.coalesce(F.lag("order_date").over(within_day), F.col("_prev_day_last"))
    flagged = flagged.withColumn(
        "_starts",
        (
            previous.isNull()
            | (F.timestamp_diff("MICROSECOND", previous, F.col("order_date")) > gap)
        ).cast("int"),
    )
    # episode number = starts on earlier days + starts so far on this day; the
    # range frame takes in every order at the same timestamp, so tied orders
    # get one number whichever of them carries the start
    day_starts = flagged.groupBy("customer_id", "_day").agg(F.sum("_starts").alias("_day_starts"))
    day_starts = day_starts.withColumn(
        "_starts_before",
        F.coalesce(
            F.sum("_day_starts").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    )
    upto = within_day.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        flagged.join(day_starts.select("customer_id", "_day", "_starts_before"), ["customer_id", "_day"])
        .withColumn("episode", (F.col("_starts_before") + F.sum("_starts").over(upto)).cast("int"))
        .select("customer_id", "order_id", "order_date", "episode")
    )


def customer_buying_sessions(headers: DataFrame, gap_days: int = 30) -> DataFrame:
    """Split each customer's orders into episodes separated by more than ``gap_days``.

    One row per episode with its first and last order date and order count;
    the per-episode grouping is partially aggregated.
    """
    return order_episodes(headers, gap_days).groupBy("customer_id", "episode").agg(
        F.min("order_date").alias("session_start"),
        F.max("order_date").alias("session_end"),
        F.count(F.lit(1)).alias("order_count"),
    ).drop("episode")


CUSTOMER_BUYING_SESSIONS_SQL = WITH_CURRENT + """,
o AS (SELECT customer_id, order_date,
             lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS prev
      FROM current_headers WHERE customer_id IS NOT NULL),
f AS (SELECT *, CASE WHEN prev IS NULL
                       OR date_diff('microsecond', prev, order_date) > 30 * 86400000000
                     THEN 1 ELSE 0 END AS starts FROM o),
e AS (SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY order_date
                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode FROM f)
SELECT customer_id, min(order_date) AS session_start, max(order_date) AS session_end,
       count(*) AS order_count
FROM e GROUP BY customer_id, episode
"""


def customer_reactivation(headers: DataFrame, details: DataFrame, gap_days: int = 90) -> DataFrame:
    """Customers won back after a lapse, by month of their return.

    A return is a buying episode other than a customer's first, episodes being
    separated by more than ``gap_days`` without an order (exact duration).
    Per calendar month of the returning episode's first order: customers who
    returned, orders in their returning episodes, and the net revenue of
    those orders (orders without lines add no revenue).
    """
    episodes = order_episodes(headers, gap_days).where(F.col("episode") > 1)
    with_revenue = episodes.join(order_totals(details).select("order_id", "order_amount"), "order_id", "left")
    returns = with_revenue.groupBy("customer_id", "episode").agg(
        F.min("order_date").alias("_start"),
        F.count(F.lit(1)).alias("_orders"),
        F.sum("order_amount").alias("_revenue"),
    )
    return returns.groupBy(F.trunc("_start", "month").alias("return_month")).agg(
        F.count(F.lit(1)).alias("reactivated_customers"),
        F.sum("_orders").cast("bigint").alias("returning_orders"),
        F.sum("_revenue").cast(MONEY_SUM).alias("returned_revenue"),
    )


CUSTOMER_REACTIVATION_SQL = WITH_CURRENT + """,
""" + LINES + """,
o AS (SELECT customer_id, order_id, order_date,
             lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS prev
      FROM current_headers WHERE customer_id IS NOT NULL),
f AS (SELECT *, CASE WHEN prev IS NULL
                       OR date_diff('microsecond', prev, order_date) > 90 * 86400000000
                     THEN 1 ELSE 0 END AS starts FROM o),
e AS (SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY order_date
                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode FROM f),
t AS (SELECT order_id, sum(net) AS amount FROM lines GROUP BY 1),
r AS (SELECT e.customer_id, e.episode, min(e.order_date) AS start, count(*) AS orders,
             sum(t.amount) AS revenue
      FROM e LEFT JOIN t USING (order_id) WHERE e.episode > 1 GROUP BY 1, 2)
SELECT CAST(date_trunc('month', start) AS DATE) AS return_month,
       count(*) AS reactivated_customers, CAST(sum(orders) AS BIGINT) AS returning_orders,
       CAST(sum(revenue) AS DECIMAL(38,8)) AS returned_revenue
FROM r GROUP BY 1
"""


def time_to_next_order(headers: DataFrame) -> DataFrame:
    """How long customers take to order again, those still waiting included.

    One row for each number of days after which someone ordered again:
    ``open_waits`` lasted at least so long, ``reorders`` ended then, and
    ``still_waiting`` is the Kaplan-Meier estimate of the share that lasts longer.
    Each order starts a wait; a customer's last one goes on to the latest order
    date. Orders of one day are counted together, so a busy customer has one row a
    day, and the lengths are days within the data's time span.
    """
    orders = current_headers(headers)
    by_day = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", F.to_date("order_date").alias("_day")).agg(F.count(F.lit(1)).alias("_orders"))
    )
    following = F.lead("_day").over(Window.partitionBy("customer_id").orderBy("_day"))
    latest = F.to_date(orders.agg(F.max("order_date")).scalar())
    wait = lambda days, ended, waits: F.struct(days.cast("int").alias("days"), ended.alias("ended"), waits.alias("waits"))
    waits = by_day.withColumn("_next", following).select(F.explode(F.array(
        wait(F.lit(0), F.lit(True), F.col("_orders") - 1),
        wait(F.datediff(F.coalesce("_next", latest), "_day"), F.col("_next").isNotNull(), F.lit(1).cast("long")),
    )).alias("w")).select("w.*")
    lengths = waits.groupBy("days").agg(
        F.sum("waits").alias("_waits"), F.coalesce(F.sum(F.when(F.col("ended"), F.col("waits"))), F.lit(0)).alias("reorders")
    )
    longest_first, shortest_first = Window.orderBy(F.col("days").desc()), Window.orderBy("days")
    return (
        lengths.withColumn("open_waits", F.sum("_waits").over(longest_first))
        .where(F.col("reorders") > 0)
        .withColumn("still_waiting", F.product(1 - F.col("reorders") / F.col("open_waits")).over(shortest_first))
        .select("days", "open_waits", "reorders", "still_waiting").orderBy("days")
    )


TIME_TO_NEXT_ORDER_SQL = WITH_CURRENT + """,
a AS (SELECT CAST(max(order_date) AS DATE) AS as_of FROM current_headers),
n AS (SELECT CAST(order_date AS DATE) AS day,
             lead(CAST(order_date AS DATE)) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS next_day
      FROM current_headers WHERE customer_id IS NOT NULL),
w AS (SELECT CAST(coalesce(next_day, as_of) - day AS INTEGER) AS days, next_day IS NOT NULL AS ended FROM n, a),
c AS (SELECT days, count(*) AS waits, count(*) FILTER (WHERE ended) AS reorders FROM w GROUP BY days),
o AS (SELECT days, CAST(sum(waits) OVER (ORDER BY days DESC) AS BIGINT) AS open_waits, reorders FROM c),
r AS (SELECT * FROM o WHERE reorders > 0)
SELECT days, open_waits, reorders,
       (SELECT product(1 - b.reorders / b.open_waits) FROM r b WHERE b.days <= r.days) AS still_waiting
FROM r ORDER BY days
"""
