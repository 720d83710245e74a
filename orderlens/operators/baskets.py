"""Market-basket counting.

A basket is the set of distinct products on one order's lines. Pair counts are
built by a self-join on the order id after reducing lines to one row per
(order, product). A task holds far more pairs than it reads lines, so orders are
dealt over as many tasks as there are lines for. Association rules prune products
below the pair threshold before pairing (the a-priori property: a pair cannot
be more frequent than either product).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Order lines that one task pairs at most, if orders are of like size.
LINES_PER_TASK = 250_000


def pairing_tasks(details: DataFrame) -> int:
    """Tasks over which to deal orders for pairing, so that one's memory does not grow with ``details``."""
    return max(details.sparkSession.sparkContext.defaultParallelism, math.ceil(details.count() / LINES_PER_TASK))


def order_products(lines: DataFrame) -> DataFrame:
    """One row per (order_id, product_id) with the number of lines holding it."""
    return lines.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("lines"))


def line_pair_counts(lines: DataFrame, tasks: int) -> DataFrame:
    """Pairs of lines of one order with different products, counted per product pair
    by ``tasks`` tasks.

    product_a < product_b. A product on two lines of an order counts twice with
    each partner: the count per order is the product of the two line counts.
    """
    per_order = order_products(lines).repartition(tasks, "order_id")
    a = per_order.select("order_id", F.col("product_id").alias("product_a"), F.col("lines").alias("_la"))
    b = per_order.select("order_id", F.col("product_id").alias("product_b"), F.col("lines").alias("_lb"))
    return (
        a.join(b, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.sum(F.col("_la") * F.col("_lb")).cast("bigint").alias("times_together"))
    )


def basket_pair_counts(lines: DataFrame, min_baskets: int = 1) -> DataFrame:
    """Baskets holding both products of a pair, for pairs in at least ``min_baskets``.

    Products in fewer than ``min_baskets`` baskets are dropped before pairing.
    Returns product_a, product_b, n_ab, n_a, n_b.
    """
    tasks = pairing_tasks(lines)
    # dealt before repeats are dropped: a task that reads a large file would remember all its lines
    baskets = lines.select("order_id", "product_id").repartition(tasks, "order_id").distinct()
    product_counts = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    frequent = product_counts.where(F.col("_n") >= min_baskets)
    kept = baskets
    if min_baskets > 1:
        kept = baskets.join(frequent.select("product_id"), "product_id", "left_semi").repartition(tasks, "order_id")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (
        a.join(b, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("n_ab"))
        .where(F.col("n_ab") >= min_baskets)
    )
    na = frequent.select(F.col("product_id").alias("product_a"), F.col("_n").alias("n_a"))
    nb = frequent.select(F.col("product_id").alias("product_b"), F.col("_n").alias("n_b"))
    return pairs.join(na, "product_a").join(nb, "product_b")
