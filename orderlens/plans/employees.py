"""Sales-force performance: revenue, territories, profiles and reporting chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import ratio
from orderlens.plans.sql_blocks import (
    CURRENT_HEADERS,
    JOINED,
    LINES,
    WITH_CURRENT,
    WITH_JOINED,
    WITH_LINES,
)
from orderlens.session import durable
from orderlens.sources import current_headers, order_totals, orders_with_lines

MONEY_SUM = "decimal(38,8)"


def _rep_orders(headers: DataFrame, details: DataFrame) -> DataFrame:
    return orders_with_lines(headers, details).where(F.col("employee_id").isNotNull())


def employee_net_revenue(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Net revenue per non-null employee id over orders with lines."""
    return _rep_orders(headers, details).groupBy("employee_id").agg(
        F.sum("order_amount").cast(MONEY_SUM).alias("net_revenue")
    )


def employee_revenue(employees: DataFrame, headers: DataFrame, details: DataFrame) -> DataFrame:
    """Revenue of the orders each known employee handled, highest first."""
    return (
        employee_net_revenue(headers, details)
        .join(employees.select("employee_id", "first_name", "last_name", "title"), "employee_id")
        .select("employee_id", "first_name", "last_name", "title", "net_revenue")
        .orderBy(F.col("net_revenue").desc_nulls_last(), "employee_id")
    )


EMPLOYEE_REVENUE_SQL = WITH_JOINED + """
SELECT e.employee_id, e.first_name, e.last_name, e.title,
       CAST(sum(j.net) AS DECIMAL(38,8)) AS net_revenue
FROM joined j JOIN employees e ON j.employee_id = e.employee_id
GROUP BY 1, 2, 3, 4 ORDER BY net_revenue DESC NULLS LAST
"""


def employee_territories(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Orders and revenue per (rep, ship country as stored); unknown reps included."""
    return _rep_orders(headers, details).groupBy("employee_id", "ship_country").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("order_amount").cast(MONEY_SUM).alias("net_revenue"),
    )


EMPLOYEE_TERRITORIES_SQL = WITH_JOINED + """
SELECT employee_id, ship_country, count(DISTINCT order_id) AS order_count,
       CAST(sum(net) AS DECIMAL(38,8)) AS net_revenue
FROM joined WHERE employee_id IS NOT NULL GROUP BY 1, 2
"""


def employee_monthly_leaderboard(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Reps ranked by revenue within each calendar month (ties share, NULL last).

    The ranking window is partitioned by month, so each partition holds at most
    one row per rep.
    """
    monthly = _rep_orders(headers, details).groupBy(
        F.year("order_date").cast("int").alias("order_year"),
        F.month("order_date").cast("int").alias("order_month"),
        "employee_id",
    ).agg(F.sum("order_amount").cast(MONEY_SUM).alias("net_revenue"))
    order = Window.partitionBy("order_year", "order_month").orderBy(
        F.col("net_revenue").desc_nulls_last()
    )
    return monthly.withColumn("month_rank", F.rank().over(order).cast("int"))


EMPLOYEE_MONTHLY_LEADERBOARD_SQL = WITH_JOINED + """,
m AS (SELECT CAST(year(order_date) AS INTEGER) AS order_year,
             CAST(month(order_date) AS INTEGER) AS order_month, employee_id,
             CAST(sum(net) AS DECIMAL(38,8)) AS net_revenue
      FROM joined WHERE employee_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, CAST(rank() OVER (PARTITION BY order_year, order_month
               ORDER BY net_revenue DESC NULLS LAST) AS INTEGER) AS month_rank
FROM m
"""


def employee_order_profile(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Rep average order value and a Hunter/Farmer profile.

    A customer's first order is its current header with the smallest
    (order_date, order_id), lines or not. A rep is a Hunter when the share of
    its counted orders (with lines and a rep) that are first orders exceeds the
    pooled share over all reps.
    """
    current = current_headers(headers)
    firsts = (
        current.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(F.struct("order_date", "order_id")).alias("_first"))
        .select(F.col("_first.order_id").alias("order_id"), F.lit(1).alias("_is_first"))
    )
    counted = (
        current.where(F.col("employee_id").isNotNull())
        .select("order_id", "employee_id")
        .join(order_totals(details).select("order_id", "order_amount"), "order_id")
        .join(firsts, "order_id", "left")
    )
    per_rep = counted.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("order_amount").alias("_revenue"),
        F.count("_is_first").alias("_firsts"),
    )
    per_rep = durable(per_rep)
    # the pooled share is one scalar over all reps, computed once from the per-rep rows
    totals = per_rep.agg(F.sum("_firsts").alias("f"), F.sum("order_count").alias("n")).first()
    pooled = F.lit(totals["f"] / totals["n"] if totals["n"] else None).cast("double")
    share = ratio(F.col("_firsts"), F.col("order_count"))
    return per_rep.select(
        "employee_id",
        "order_count",
        ratio(F.col("_revenue"), F.col("order_count")).alias("avg_order_value"),
        share.alias("first_order_share"),
        F.when(share > pooled, "Hunter").otherwise("Farmer").alias("profile"),
    )


EMPLOYEE_ORDER_PROFILE_SQL = WITH_CURRENT + """,
""" + WITH_LINES[len("WITH "):] + """,
t AS (SELECT order_id, sum(net) AS amount FROM lines GROUP BY 1),
f AS (SELECT customer_id, arg_min(order_id, (order_date, order_id)) AS order_id
      FROM current_headers WHERE customer_id IS NOT NULL GROUP BY 1),
c AS (SELECT h.order_id, h.employee_id, t.amount,
             CASE WHEN h.order_id IN (SELECT order_id FROM f) THEN 1 ELSE 0 END AS is_first
      FROM current_headers h JOIN t USING (order_id) WHERE h.employee_id IS NOT NULL),
r AS (SELECT employee_id, count(*) AS order_count, sum(amount) AS revenue,
             sum(is_first) AS firsts FROM c GROUP BY 1),
p AS (SELECT sum(firsts) / sum(order_count) AS pooled FROM r)
SELECT employee_id, order_count, CAST(revenue AS DOUBLE) / order_count AS avg_order_value,
       firsts / order_count AS first_order_share,
       CASE WHEN firsts / order_count > pooled THEN 'Hunter' ELSE 'Farmer' END AS profile
FROM r, p
"""


def management_chain_revenue(
    employees: DataFrame, headers: DataFrame, details: DataFrame, max_levels: int | None = None
) -> DataFrame:
    """Roll each employee's own revenue up the reporting hierarchy.

    team = the employee plus everyone below it (following reports_to one or more
    times); depth = links from the employee to one whose manager is NULL or
    unknown, NULL inside a cycle. The hierarchy is closed by repeated joins, one
    per level, each checkpointed so lineage stays short; a fixpoint (no new
    links) or ``max_levels`` (default: the number of employees) ends it.
    """
    staff = employees.select("employee_id", "reports_to")
    known = staff.select(F.col("employee_id").alias("_mgr"))
    edges = staff.join(known, staff["reports_to"] == known["_mgr"]).select(
        F.col("employee_id").alias("_child"), F.col("_mgr").alias("_parent")
    )
    own = (
        employees.select("employee_id")
        .join(employee_net_revenue(headers, details), "employee_id", "left")
        .select("employee_id", F.coalesce(F.col("net_revenue"), F.lit(0)).cast(MONEY_SUM).alias("own_revenue"))
    )
    limit = max_levels if max_levels is not None else staff.count()
    # (member, ancestor, links) pairs; start with each employee as its own ancestor
    closure = durable(staff.select(
        F.col("employee_id").alias("member"), F.col("employee_id").alias("ancestor"), F.lit(0).alias("links")
    ))
    frontier = closure
    for _ in range(limit):
        step = frontier.join(edges, frontier["ancestor"] == edges["_child"]).select(
            "member", F.col("_parent").alias("ancestor"), (F.col("links") + 1).alias("links")
        )
        new = durable(step.join(closure, ["member", "ancestor"], "left_anti"))
        if new.isEmpty():
            break
        closure = durable(closure.unionByName(new))
        frontier = new
    # depth: the longest chain ends at a root; members of a cycle never reach one
    roots = staff.join(known, staff["reports_to"] == known["_mgr"], "left_anti").select(
        F.col("employee_id").alias("ancestor")
    )
    depth = closure.join(roots, "ancestor").groupBy("member").agg(
        F.max("links").cast("int").alias("depth")
    )
    teams = (
        closure.join(own.withColumnRenamed("employee_id", "member"), "member")
        .groupBy("ancestor")
        .agg(
            F.count(F.lit(1)).alias("team_size"),
            F.sum("own_revenue").cast(MONEY_SUM).alias("team_revenue"),
        )
        .withColumnRenamed("ancestor", "employee_id")
    )
    return (
        own.join(teams, "employee_id")
        .join(depth.withColumnRenamed("member", "employee_id"), "employee_id", "left")
        .select("employee_id", "depth", "team_size", "own_revenue", "team_revenue")
    )


MANAGEMENT_CHAIN_REVENUE_SQL = """
WITH RECURSIVE walk(member, ancestor, links) AS (
    SELECT employee_id, employee_id, 0 FROM employees
    UNION
    SELECT w.member, e.reports_to, w.links + 1
    FROM walk w JOIN employees e ON e.employee_id = w.ancestor
    WHERE e.reports_to IN (SELECT employee_id FROM employees)
      AND w.links < (SELECT count(*) FROM employees)
),
""" + CURRENT_HEADERS + ",\n" + LINES + ",\n" + JOINED + """,
own AS (
    SELECT e.employee_id,
           CAST(coalesce((SELECT sum(j.net) FROM joined j WHERE j.employee_id = e.employee_id), 0)
                AS DECIMAL(38,8)) AS own_revenue
    FROM employees e
),
pairs AS (SELECT DISTINCT member, ancestor FROM walk),
roots AS (SELECT employee_id FROM employees
          WHERE reports_to IS NULL OR reports_to NOT IN (SELECT employee_id FROM employees)),
depths AS (SELECT w.member, CAST(min(w.links) AS INTEGER) AS depth
           FROM walk w JOIN roots r ON w.ancestor = r.employee_id GROUP BY w.member),
teams AS (SELECT p.ancestor AS employee_id, count(*) AS team_size,
                 CAST(sum(o.own_revenue) AS DECIMAL(38,8)) AS team_revenue
          FROM pairs p JOIN own o ON o.employee_id = p.member GROUP BY p.ancestor)
SELECT o.employee_id, d.depth, t.team_size, o.own_revenue, t.team_revenue
FROM own o JOIN teams t USING (employee_id) LEFT JOIN depths d ON d.member = o.employee_id
"""


def rep_tenure_performance(employees: DataFrame, headers: DataFrame, details: DataFrame) -> DataFrame:
    """Orders, revenue and average order value per sales rep and tenure year.

    tenure_year = whole years from the rep's hire date to the order date (0 in
    the first year). Counts current orders with lines and a known rep placed on
    or after the hire date, so ramp-up can be compared across reps.
    """
    hired = employees.select("employee_id", "hire_date")
    o, h = F.col("order_date"), F.col("hire_date")
    before_anniversary = (F.month(o) < F.month(h)) | (
        (F.month(o) == F.month(h)) & (F.dayofmonth(o) < F.dayofmonth(h))
    )
    tenure = (F.year(o) - F.year(h) - F.when(before_anniversary, 1).otherwise(0)).cast("int")
    return (
        _rep_orders(headers, details)
        .join(hired, "employee_id")
        .where(o >= h)
        .groupBy("employee_id", tenure.alias("tenure_year"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("order_amount").cast(MONEY_SUM).alias("net_revenue"),
            ratio(F.sum("order_amount"), F.count(F.lit(1))).alias("avg_order_value"),
        )
    )


REP_TENURE_PERFORMANCE_SQL = WITH_JOINED + """,
o AS (SELECT j.order_id, j.employee_id, j.order_date, e.hire_date, sum(j.net) AS amount
      FROM joined j JOIN employees e ON j.employee_id = e.employee_id
      WHERE j.order_date >= e.hire_date
      GROUP BY 1, 2, 3, 4)
SELECT employee_id,
       CAST(year(order_date) - year(hire_date)
            - CASE WHEN month(order_date) < month(hire_date)
                     OR (month(order_date) = month(hire_date) AND day(order_date) < day(hire_date))
                   THEN 1 ELSE 0 END AS INTEGER) AS tenure_year,
       count(*) AS order_count, CAST(sum(amount) AS DECIMAL(38,8)) AS net_revenue,
       CAST(sum(amount) AS DOUBLE) / count(*) AS avg_order_value
FROM o GROUP BY 1, 2
"""
