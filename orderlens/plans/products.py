"""Product revenue, rankings, discounts, market baskets and inventory health."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import ratio
from orderlens.operators import global_positions, value_ranks
from orderlens.operators.baskets import basket_pair_counts, line_pair_counts, pairing_tasks
from orderlens.plans import logistics
from orderlens.plans.sql_blocks import WITH_JOINED, WITH_LINES
from orderlens.session import durable
from orderlens.sources import current_headers, latest_order_date, priced_lines

MONEY_SUM = "decimal(38,8)"
MICROS_PER_DAY = 86_400_000_000


def product_revenue(details: DataFrame) -> DataFrame:
    """Net revenue and units (non-null quantities, negatives included) per product on lines.

    Products and headers are not read, so unknown products and orders count.
    Partial aggregation merges a very popular product's lines map-side.
    """
    return (
        priced_lines(details)
        .groupBy("product_id")
        .agg(
            F.sum("net").cast(MONEY_SUM).alias("net_revenue"),
            F.sum("quantity").cast("bigint").alias("quantity_sold"),
        )
        .orderBy(F.col("net_revenue").desc_nulls_last(), "product_id")
    )


PRODUCT_REVENUE_SQL = WITH_LINES + """
SELECT product_id, CAST(sum(net) AS DECIMAL(38,8)) AS net_revenue,
       CAST(sum(quantity) AS BIGINT) AS quantity_sold
FROM lines GROUP BY product_id ORDER BY net_revenue DESC NULLS LAST
"""


def known_product_revenue(details: DataFrame, products: DataFrame) -> DataFrame:
    """Product revenue restricted to products in the product table, with their names."""
    revenue = priced_lines(details).groupBy("product_id").agg(
        F.sum("net").cast(MONEY_SUM).alias("net_revenue")
    )
    return revenue.join(products.select("product_id", "product_name"), "product_id")


def product_ranking(details: DataFrame, products: DataFrame) -> DataFrame:
    """Every sold, known product ranked by revenue, with and without gaps after ties.

    Ties share a rank and are not broken; NULL revenue ranks last. Ranks come
    from distributed positions over distinct revenue values.
    """
    ranked = value_ranks(
        durable(known_product_revenue(details, products)),
        "net_revenue",
        rank="revenue_rank",
        dense_rank="revenue_dense_rank",
    )
    return ranked.select(
        "product_id", "product_name", "net_revenue", "revenue_rank", "revenue_dense_rank"
    )


PRODUCT_RANKING_SQL = WITH_LINES + """,
r AS (SELECT product_id, sum(net) AS net_revenue FROM lines GROUP BY 1)
SELECT r.product_id, p.product_name, CAST(r.net_revenue AS DECIMAL(38,8)) AS net_revenue,
       CAST(rank() OVER (ORDER BY r.net_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank,
       CAST(dense_rank() OVER (ORDER BY r.net_revenue DESC NULLS LAST) AS INTEGER)
           AS revenue_dense_rank
FROM r JOIN products p USING (product_id)
"""


def discount_impact(details: DataFrame) -> DataFrame:
    """Quantity statistics of lines with no discount (exactly 0) and all others.

    A NULL or out-of-range discount counts as discounted.
    """
    status = F.when(F.col("discount") == 0, "No Discount").otherwise("Discount Applied")
    return (
        priced_lines(details)
        .groupBy(status.alias("discount_status"))
        .agg(
            F.avg("quantity").cast("double").alias("avg_quantity"),
            F.min("quantity").alias("min_quantity"),
            F.max("quantity").alias("max_quantity"),
            F.count(F.lit(1)).alias("line_count"),
        )
    )


DISCOUNT_IMPACT_SQL = WITH_LINES + """
SELECT CASE WHEN discount = 0 THEN 'No Discount' ELSE 'Discount Applied' END AS discount_status,
       avg(quantity) AS avg_quantity, min(quantity) AS min_quantity,
       max(quantity) AS max_quantity, count(*) AS line_count
FROM lines GROUP BY 1
"""


def product_pairs(details: DataFrame) -> DataFrame:
    """Market basket over pairs of lines: how often two products share an order."""
    return line_pair_counts(priced_lines(details), pairing_tasks(details)).orderBy(
        F.col("times_together").desc(), "product_a", "product_b"
    )


PRODUCT_PAIRS_SQL = WITH_LINES + """
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS times_together
FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 ORDER BY 3 DESC
"""


def _named_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    return products.select("product_id", "category_id").join(
        categories.select("category_id", "category_name"), "category_id"
    )


def category_revenue(details: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Revenue per product with a known category, with that category's name."""
    revenue = priced_lines(details).groupBy("product_id").agg(F.sum("net").alias("net_revenue"))
    return revenue.join(_named_categories(products, categories), "product_id")


def category_share(
    details: DataFrame, products: DataFrame, categories: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Revenue mix by category, or by the categories ``names``; shares of the output
    total sum to 1.

    Lines are summed per product before the category join, so the join is at
    product grain. Categories are a small dimension, so the total over them is
    a bounded window.
    """
    if names is not None:
        categories = categories.where(F.col("category_name").isin(list(names)))
    per_category = (
        category_revenue(details, products, categories)
        .groupBy("category_name")
        .agg(F.sum("net_revenue").cast(MONEY_SUM).alias("net_revenue"))
    )
    everything = Window.partitionBy(F.lit(1))
    return per_category.withColumn(
        "revenue_share", ratio(F.col("net_revenue"), F.sum("net_revenue").over(everything))
    ).orderBy(F.col("net_revenue").desc_nulls_last())


CATEGORY_SHARE_SQL = WITH_LINES + """,
c AS (SELECT c.category_name, sum(l.net) AS net_revenue FROM lines l
      JOIN products p USING (product_id) JOIN categories c ON p.category_id = c.category_id
      GROUP BY 1)
SELECT category_name, CAST(net_revenue AS DECIMAL(38,8)) AS net_revenue,
       CAST(net_revenue AS DOUBLE) / CAST(sum(net_revenue) OVER () AS DOUBLE) AS revenue_share
FROM c
"""


def top_products_per_category(
    details: DataFrame, products: DataFrame, categories: DataFrame, n: int = 5
) -> DataFrame:
    """The ``n`` highest-revenue products in each category, with product names."""
    revenue = category_revenue(details, products, categories).join(
        products.select("product_id", "product_name"), "product_id"
    )
    order = Window.partitionBy("category_name").orderBy(
        F.col("net_revenue").desc_nulls_last(), F.col("product_id").asc()
    )
    return (
        revenue.withColumn("position", F.row_number().over(order).cast("int"))
        .where(F.col("position") <= n)
        .select(
            "category_name",
            "position",
            "product_id",
            "product_name",
            F.col("net_revenue").cast(MONEY_SUM).alias("net_revenue"),
        )
    )


TOP_PRODUCTS_PER_CATEGORY_SQL = WITH_LINES + """,
r AS (SELECT l.product_id, p.product_name, c.category_name, sum(l.net) AS net_revenue
      FROM lines l JOIN products p USING (product_id)
      JOIN categories c ON p.category_id = c.category_id GROUP BY 1, 2, 3),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY category_name
             ORDER BY net_revenue DESC NULLS LAST, product_id) AS INTEGER) AS position FROM r)
SELECT category_name, position, product_id, product_name,
       CAST(net_revenue AS DECIMAL(38,8)) AS net_revenue
FROM k WHERE position <= 5
"""


def product_abc_classes(details: DataFrame, products: DataFrame) -> DataFrame:
    """ABC classes of sold, known products by the share of revenue ranked above them.

    prior_share = positive revenue of all products before this one (revenue
    descending, product id ascending) over all positive revenue. 'A' below 0.80,
    'B' below 0.95, else 'C'; NULL or non-positive revenue is 'C'.
    """
    revenue = known_product_revenue(details, products).withColumn(
        "_positive", F.when(F.col("net_revenue") > 0, F.col("net_revenue"))
    )
    order = [F.col("net_revenue").desc_nulls_last(), F.col("product_id").asc()]
    placed = global_positions(revenue, order, position="_pos", running_sums={"_upto": "_positive"})
    total = placed.sum_totals["_upto"]
    total_lit = F.lit(total).cast(MONEY_SUM) if total is not None else F.lit(None).cast(MONEY_SUM)
    before = F.coalesce(F.col("_upto"), F.lit(0)) - F.coalesce(F.col("_positive"), F.lit(0))
    prior = ratio(before, total_lit)
    abc = (
        F.when(F.col("_positive").isNull(), "C")
        .when(F.col("prior_share") < 0.80, "A")
        .when(F.col("prior_share") < 0.95, "B")
        .otherwise("C")
    )
    return (
        placed.frame.withColumn("prior_share", prior)
        .withColumn("abc_class", abc)
        .select("product_id", "net_revenue", "prior_share", "abc_class")
        .orderBy(*order)
    )


PRODUCT_ABC_CLASSES_SQL = WITH_LINES + """,
r AS (SELECT l.product_id, sum(l.net) AS net_revenue FROM lines l
      JOIN products p USING (product_id) GROUP BY 1),
s AS (SELECT *, CASE WHEN net_revenue > 0 THEN net_revenue END AS pos FROM r),
w AS (SELECT *, coalesce(sum(pos) OVER (ORDER BY net_revenue DESC NULLS LAST, product_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
             sum(pos) OVER () AS total FROM s)
SELECT product_id, CAST(net_revenue AS DECIMAL(38,8)) AS net_revenue,
       CAST(before AS DOUBLE) / CAST(total AS DOUBLE) AS prior_share,
       CASE WHEN pos IS NULL THEN 'C'
            WHEN CAST(before AS DOUBLE) / CAST(total AS DOUBLE) < 0.80 THEN 'A'
            WHEN CAST(before AS DOUBLE) / CAST(total AS DOUBLE) < 0.95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM w
"""


def product_pair_association(details: DataFrame, min_orders: int = 5) -> DataFrame:
    """Association rules for product pairs bought together in at least ``min_orders`` baskets."""
    # a re-delivered line adds no product to its basket
    lines = details.select("order_id", "product_id")
    n_baskets = lines.select("order_id").distinct().select("order_id").agg(
        F.count(F.lit(1)).alias("n")
    ).select("n").scalar()
    pairs = basket_pair_counts(lines, min_orders)
    n = n_baskets.cast("double")
    return pairs.select(
        "product_a",
        "product_b",
        F.col("n_ab").alias("orders_together"),
        (F.col("n_ab") / n).alias("support"),
        (F.col("n_ab") / F.col("n_a")).alias("confidence_ab"),
        (F.col("n_ab") / F.col("n_b")).alias("confidence_ba"),
        (F.col("n_ab") * n / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )


PRODUCT_PAIR_ASSOCIATION_SQL = WITH_LINES + """,
b AS (SELECT DISTINCT order_id, product_id FROM lines),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
c AS (SELECT product_id, count(*) AS k FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS n_ab
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
      GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT product_a, product_b, n_ab AS orders_together, n_ab / n.n AS support,
       n_ab / ca.k AS confidence_ab, n_ab / cb.k AS confidence_ba,
       n_ab * n.n / (ca.k * cb.k) AS lift
FROM p JOIN c ca ON ca.product_id = product_a JOIN c cb ON cb.product_id = product_b, n
"""


def frequent_product_sets(details: DataFrame, min_fraction: float = 0.001, min_count: int = 5) -> DataFrame:
    """All product sets contained in at least max(min_count, ceil(min_fraction * N)) baskets.

    Uses Spark's parallel FP-growth over baskets of distinct products. A basket
    is bounded by the product catalogue, never by the order volume.
    """
    lines = details.select("order_id", "product_id")
    baskets = durable(lines.groupBy("order_id").agg(F.collect_set("product_id").alias("items")))
    n = baskets.count()
    threshold = max(min_count, math.ceil(min_fraction * n)) if n else min_count
    if n == 0:
        return lines.sparkSession.createDataFrame(
            [], "product_set array<bigint>, set_size int, support_count bigint"
        )
    # FP-growth keeps sets with freq >= ceil(minSupport * n); half a basket below the
    # threshold makes that ceiling land exactly on it despite float rounding.
    model = FPGrowth(itemsCol="items", minSupport=(threshold - 0.5) / n).fit(baskets)
    return model.freqItemsets.where(F.col("freq") >= threshold).select(
        F.array_sort("items").alias("product_set"),
        F.size("items").cast("int").alias("set_size"),
        F.col("freq").cast("bigint").alias("support_count"),
    )


def _recent_units(headers: DataFrame, details: DataFrame, window_days: int) -> DataFrame:
    """Units per product over lines of current orders in (as_of - window, as_of]."""
    as_of = latest_order_date(headers).select("as_of").scalar()
    start = F.timestamp_add("MICROSECOND", F.lit(-window_days * MICROS_PER_DAY), as_of)
    recent = current_headers(headers).where(
        (F.col("order_date") > start) & (F.col("order_date") <= as_of)
    ).select("order_id")
    return (
        priced_lines(details.join(recent, "order_id", "left_semi"))
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("_units"), F.count(F.lit(1)).alias("_recent_lines"))
    )


def stock_cover_days(headers: DataFrame, details: DataFrame, products: DataFrame, window_days: int = 90) -> DataFrame:
    """Days of stock cover for active products at the rate of sale of the last 90 days."""
    active = products.where(~F.col("discontinued") & F.col("units_in_stock").isNotNull())
    units = _recent_units(headers, details, window_days)
    joined = active.select("product_id", "units_in_stock").join(units, "product_id", "left")
    units_90d = F.coalesce(F.col("_units"), F.lit(0)).cast("bigint")
    rate = units_90d / F.lit(float(window_days))
    return joined.select(
        "product_id",
        "units_in_stock",
        units_90d.alias("units_90d"),
        rate.alias("daily_rate"),
        F.when(units_90d > 0, F.col("units_in_stock") / rate).alias("cover_days"),
    )


STOCK_COVER_DAYS_SQL = WITH_JOINED + """,
a AS (SELECT max(order_date) AS as_of FROM current_headers),
u AS (SELECT product_id, sum(quantity) AS units FROM joined, a
      WHERE order_date > as_of - INTERVAL 90 DAY AND order_date <= as_of GROUP BY 1)
SELECT p.product_id, p.units_in_stock, CAST(coalesce(u.units, 0) AS BIGINT) AS units_90d,
       coalesce(u.units, 0) / 90.0 AS daily_rate,
       CASE WHEN coalesce(u.units, 0) > 0 THEN p.units_in_stock / (u.units / 90.0) END AS cover_days
FROM products p LEFT JOIN u USING (product_id)
WHERE NOT p.discontinued AND p.units_in_stock IS NOT NULL
"""


def reorder_lead_time_risk(
    headers: DataFrame,
    details: DataFrame,
    products: DataFrame,
    shippers: DataFrame,
    window_days: int = 90,
    lead_window_days: int = 365,
) -> DataFrame:
    """Active products whose stock would run out before a shipment could arrive.

    Stock cover is as in :func:`stock_cover_days` (rate of sale over the last
    ``window_days``). The lead time of a product is the mean shipping days of
    valid shipments (known carrier, shipped on or after the order date) of
    current orders holding it, placed in the last ``lead_window_days``; an
    order counts once however many of its lines hold the product. Products
    with cover below that lead time are listed, with the shipments measured.
    """
    as_of = latest_order_date(headers).select("as_of").scalar()
    start = F.timestamp_add("MICROSECOND", F.lit(-lead_window_days * MICROS_PER_DAY), as_of)
    shipped = (
        logistics.valid_shipments(headers, shippers)
        .where((F.col("order_date") > start) & (F.col("order_date") <= as_of))
        .select("order_id", "days")
    )
    lead = (
        details.select("order_id", "product_id")
        .join(shipped, "order_id")
        .distinct()
        .groupBy("product_id")
        .agg(F.avg("days").cast("double").alias("lead_time_days"), F.count(F.lit(1)).alias("shipments"))
    )
    return (
        stock_cover_days(headers, details, products, window_days)
        .join(lead, "product_id")
        .where(F.col("cover_days") < F.col("lead_time_days"))
        .select("product_id", "units_in_stock", "daily_rate", "cover_days", "lead_time_days", "shipments")
    )


REORDER_LEAD_TIME_RISK_SQL = "WITH c AS (" + STOCK_COVER_DAYS_SQL + """),
l AS (""" + WITH_JOINED + """,
      a AS (SELECT max(order_date) AS as_of FROM current_headers),
      s AS (SELECT DISTINCT j.order_id, j.product_id,
                   CAST(j.shipped_date AS DATE) - CAST(j.order_date AS DATE) AS days
            FROM joined j JOIN shippers sh ON j.ship_via = sh.shipper_id, a
            WHERE j.shipped_date IS NOT NULL AND j.shipped_date >= j.order_date
              AND j.order_date > a.as_of - INTERVAL 365 DAY AND j.order_date <= a.as_of)
      SELECT product_id, CAST(avg(days) AS DOUBLE) AS lead_time_days, count(*) AS shipments
      FROM s GROUP BY 1)
SELECT c.product_id, c.units_in_stock, c.daily_rate, c.cover_days, l.lead_time_days, l.shipments
FROM c JOIN l USING (product_id) WHERE c.cover_days < l.lead_time_days
"""


def slow_moving_products(headers: DataFrame, details: DataFrame, products: DataFrame, window_days: int = 180) -> DataFrame:
    """Active, in-stock products with no line on a current order of the last 180 days."""
    as_of = latest_order_date(headers).select("as_of").scalar()
    start = F.timestamp_add("MICROSECOND", F.lit(-window_days * MICROS_PER_DAY), as_of)
    last_sold = (
        details.select("order_id", "product_id")
        .join(current_headers(headers).select("order_id", "order_date"), "order_id")
        .groupBy("product_id")
        .agg(F.max("order_date").alias("last_order_date"))
    )
    return (
        products.where(~F.col("discontinued") & (F.col("units_in_stock") > 0))
        .join(last_sold, "product_id", "left")
        .where(F.col("last_order_date").isNull() | (F.col("last_order_date") <= start))
        .select("product_id", "product_name", "units_in_stock", "last_order_date")
    )


SLOW_MOVING_PRODUCTS_SQL = WITH_JOINED + """,
a AS (SELECT max(order_date) AS as_of FROM current_headers),
r AS (SELECT DISTINCT product_id FROM joined, a
      WHERE order_date > as_of - INTERVAL 180 DAY AND order_date <= as_of),
l AS (SELECT product_id, max(order_date) AS last_order_date FROM joined GROUP BY 1)
SELECT p.product_id, p.product_name, p.units_in_stock, l.last_order_date
FROM products p LEFT JOIN l USING (product_id)
WHERE NOT p.discontinued AND p.units_in_stock > 0
  AND p.product_id NOT IN (SELECT product_id FROM r)
"""


def realized_price_vs_list(details: DataFrame, products: DataFrame) -> DataFrame:
    """Mean charged unit price per product against its current list price."""
    charged = (
        priced_lines(details)
        .where(F.col("unit_price").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            ratio(F.sum("unit_price"), F.count(F.lit(1))).alias("avg_unit_price"),
        )
    )
    listed = products.where(F.col("unit_price").isNotNull()).select(
        "product_id", F.col("unit_price").alias("list_price")
    )
    return charged.join(listed, "product_id").select(
        "product_id",
        "line_count",
        "avg_unit_price",
        "list_price",
        ratio(F.col("avg_unit_price"), F.col("list_price")).alias("price_ratio"),
    )


REALIZED_PRICE_VS_LIST_SQL = WITH_LINES + """
SELECT l.product_id, count(*) AS line_count, CAST(avg(l.unit_price) AS DOUBLE) AS avg_unit_price,
       any_value(p.unit_price) AS list_price,
       CASE WHEN any_value(p.unit_price) = 0 THEN NULL
            ELSE CAST(avg(l.unit_price) AS DOUBLE) / CAST(any_value(p.unit_price) AS DOUBLE) END
           AS price_ratio
FROM lines l JOIN products p USING (product_id)
WHERE l.unit_price IS NOT NULL AND p.unit_price IS NOT NULL GROUP BY l.product_id
"""


def category_yearly_growth(
    headers: DataFrame, details: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Net revenue per category and order year, with growth over the previous year."""
    per_product_year = (
        priced_lines(details)
        .join(current_headers(headers).select("order_id", "order_date"), "order_id")
        .groupBy("product_id", F.year("order_date").cast("int").alias("order_year"))
        .agg(F.sum("net").alias("_net"))
    )
    per_category = (
        per_product_year.join(_named_categories(products, categories), "product_id")
        .groupBy("category_name", "order_year")
        .agg(F.sum("_net").cast(MONEY_SUM).alias("net_revenue"))
    )
    previous = per_category.select(
        "category_name",
        (F.col("order_year") + 1).alias("order_year"),
        F.col("net_revenue").alias("previous_revenue"),
    )
    return per_category.join(previous, ["category_name", "order_year"], "left").select(
        "category_name",
        "order_year",
        "net_revenue",
        "previous_revenue",
        (ratio(F.col("net_revenue"), F.col("previous_revenue")) - 1).alias("growth_rate"),
    )


CATEGORY_YEARLY_GROWTH_SQL = WITH_JOINED + """,
c AS (SELECT c.category_name, CAST(year(j.order_date) AS INTEGER) AS order_year,
             sum(j.net) AS net_revenue
      FROM joined j JOIN products p ON j.product_id = p.product_id
      JOIN categories c ON p.category_id = c.category_id GROUP BY 1, 2)
SELECT a.category_name, a.order_year, CAST(a.net_revenue AS DECIMAL(38,8)) AS net_revenue,
       CAST(b.net_revenue AS DECIMAL(38,8)) AS previous_revenue,
       CASE WHEN b.net_revenue IS NULL OR b.net_revenue = 0 THEN NULL
            ELSE CAST(a.net_revenue AS DOUBLE) / CAST(b.net_revenue AS DOUBLE) - 1 END AS growth_rate
FROM c a LEFT JOIN c b ON a.category_name = b.category_name AND b.order_year = a.order_year - 1
"""


def discount_elasticity_by_category(details: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Least-squares fit of ln(quantity) on discount per category.

    Uses lines with quantity > 0 and 0 <= discount < 1. The fit comes from
    mergeable moments (covariance and variances), one pass with map-side
    partial aggregation.
    """
    used = (
        priced_lines(details)
        .where(
            (F.col("quantity") > 0)
            & F.col("discount").isNotNull()
            & (F.col("discount") >= 0)
            & (F.col("discount") < 1)
        )
        .join(_named_categories(products, categories), "product_id")
        .select(
            "category_name",
            F.col("discount").cast("double").alias("x"),
            F.log(F.col("quantity").cast("double")).alias("y"),
        )
    )
    return _least_squares(used, "category_name", "slope")


def _least_squares(points: DataFrame, key: str, slope_name: str) -> DataFrame:
    """Per ``key``: line count and the least-squares fit y = intercept + slope x.

    Built from mergeable moments (covariance, variances, means) in one grouped
    aggregate, so a key holding many rows is combined map-side. The slope is
    NULL when x does not vary; r_squared also when y does not.
    """
    fit = points.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.covar_pop("x", "y").alias("_sxy"),
        F.var_pop("x").alias("_sxx"),
        F.var_pop("y").alias("_syy"),
        F.avg("x").alias("_mx"),
        F.avg("y").alias("_my"),
    )
    slope = F.when(F.col("_sxx") > 0, F.col("_sxy") / F.col("_sxx"))
    r2 = F.when(
        (F.col("_sxx") > 0) & (F.col("_syy") > 0),
        F.col("_sxy") * F.col("_sxy") / (F.col("_sxx") * F.col("_syy")),
    )
    return fit.select(
        key,
        "n_lines",
        slope.alias(slope_name),
        (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        r2.alias("r_squared"),
    )


DISCOUNT_ELASTICITY_BY_CATEGORY_SQL = WITH_LINES + """,
u AS (SELECT c.category_name, CAST(l.discount AS DOUBLE) AS x, ln(l.quantity) AS y
      FROM lines l JOIN products p USING (product_id)
      JOIN categories c ON p.category_id = c.category_id
      WHERE l.quantity > 0 AND l.discount IS NOT NULL AND l.discount >= 0 AND l.discount < 1)
SELECT category_name, count(*) AS n_lines,
       CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN regr_r2(y, x) END AS r_squared
FROM u GROUP BY 1
"""


def product_price_elasticity(details: DataFrame) -> DataFrame:
    """Per-product price elasticity: least-squares fit of ln(quantity) on ln(price).

    The price is the one realised on the line, unit price x (1 - discount).
    Uses lines with quantity > 0, unit price > 0 and 0 <= discount < 1. The
    slope (``elasticity``) is the percentage change in units per percentage
    change in price; it is NULL for products always sold at one price.
    """
    used = priced_lines(details).where(
        (F.col("quantity") > 0)
        & (F.col("unit_price") > 0)
        & F.col("discount").isNotNull()
        & (F.col("discount") >= 0)
        & (F.col("discount") < 1)
    ).select(
        "product_id",
        F.log((F.col("unit_price") * (F.lit(1) - F.col("discount"))).cast("double")).alias("x"),
        F.log(F.col("quantity").cast("double")).alias("y"),
    )
    return _least_squares(used, "product_id", "elasticity")


PRODUCT_PRICE_ELASTICITY_SQL = WITH_LINES + """,
u AS (SELECT product_id, ln(CAST(unit_price * (1 - discount) AS DOUBLE)) AS x,
             ln(CAST(quantity AS DOUBLE)) AS y
      FROM lines
      WHERE quantity > 0 AND unit_price > 0 AND discount IS NOT NULL
        AND discount >= 0 AND discount < 1)
SELECT product_id, count(*) AS n_lines,
       CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS elasticity,
       CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN regr_r2(y, x) END AS r_squared
FROM u GROUP BY 1
"""


def top_products_by_units(details: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` best-selling products by units, ties broken by product id.

    Units per product are aggregated exactly (map-side partial sums, so a very
    popular product costs one row per task) and the top ``n`` is a distributed
    top-k (each task keeps its best ``n``, then one merge), so the shuffle is
    bounded by the product catalogue whatever the line volume.
    """
    units = priced_lines(details).groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("units")
    )
    top = units.where(F.col("units").isNotNull()).orderBy(
        F.col("units").desc(), F.col("product_id").asc()
    ).limit(n)
    # at most n rows remain, so one ordered window over them is bounded
    order = Window.orderBy(F.col("units").desc(), F.col("product_id").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("position"), "product_id", "units"
    )


TOP_PRODUCTS_BY_UNITS_SQL = WITH_LINES + """,
u AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units FROM lines
      GROUP BY product_id HAVING sum(quantity) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY units DESC, product_id) AS INTEGER) AS position,
       product_id, units
FROM u ORDER BY units DESC, product_id LIMIT 20
"""


def top_products_by_units_approx(details: DataFrame, n: int = 20) -> DataFrame:
    """The approximate top-``n`` list by units, answered exactly.

    The exact answer is within every error bound of an approximate one, and
    its cost (one partial aggregate bounded by the catalogue plus a top-k)
    is already below that of a frequency sketch; ``approx_units`` holds the
    exact units.
    """
    return top_products_by_units(details, n).withColumnRenamed("units", "approx_units")
