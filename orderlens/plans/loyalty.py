"""Which customers come back, and what they buy in turn."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import month_index, month_start, ratio
from orderlens.session import durable
from orderlens.sources import current_headers

#: Base-2 logarithm of the entries in a sketch. A month with fewer customers is exact;
#: beyond, counts of shared customers are off by about 1.6 % of the two months' total.
SKETCH_BITS = 12


def monthly_customer_sketches(headers: DataFrame) -> DataFrame:
    """(month, customers): a sketch of the customers who ordered in each month.

    A sketch has a bounded size, and sketches can be merged and intersected later
    without the orders they were made from.
    """
    orders = current_headers(headers).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    return orders.groupBy(month_index("order_date").alias("month")).agg(
        F.theta_sketch_agg("customer_id", SKETCH_BITS).alias("customers")
    )


def customers_shared_between_months(sketches: DataFrame, months_apart: tuple[int, ...] = (1, 3, 6, 12)) -> DataFrame:
    """How many customers of every month had also ordered some months earlier.

    Works on :func:`monthly_customer_sketches` alone. A month is compared with those
    that lie ``months_apart`` before it, as far as they have orders.
    """
    earlier = sketches.select(F.col("month").alias("before"), F.col("customers").alias("earlier"))
    pairs = sketches.withColumn("apart", F.explode(F.array(*map(F.lit, months_apart)))).withColumn(
        "before", F.col("month") - F.col("apart")
    )
    count = lambda sketch: F.theta_sketch_estimate(sketch).cast("bigint")
    return pairs.join(earlier, "before").select(
        F.to_date(month_start("month")).alias("month"), F.to_date(month_start("before")).alias("earlier_month"),
        count("customers").alias("customers"), count("earlier").alias("earlier_customers"),
        count(F.theta_intersection("customers", "earlier")).alias("shared_customers"),
    ).withColumn("shared_share", ratio(F.col("shared_customers"), F.col("earlier_customers")))


def purchase_sequences(
    headers: DataFrame, details: DataFrame, least_share: float = 0.05, orders: int = 2
) -> DataFrame:
    """Products that customers buy in turn: sequences of up to ``orders`` purchases in
    different orders, one after the other, that at least ``least_share`` of all
    customers have.

    Each row has the ``products`` in their order, the ``customers`` with that
    sequence, and their share. Found by prefix-projected pattern mining, which
    extends only sequences that are frequent already.
    """
    placed = current_headers(headers).where(F.col("customer_id").isNotNull()).select("order_id", "customer_id", "order_date")
    baskets = details.join(placed, "order_id").groupBy("customer_id", "order_date", "order_id").agg(
        F.sort_array(F.collect_set("product_id")).alias("basket")
    )
    in_turn = F.array_sort(F.collect_list(F.struct("order_date", "order_id", "basket")))
    histories = durable(baskets.groupBy("customer_id").agg(in_turn.alias("orders")).select(F.col("orders.basket").alias("sequence")))
    found = PrefixSpan(minSupport=least_share, maxPatternLength=orders).findFrequentSequentialPatterns(histories)
    single = F.forall("sequence", lambda basket: F.size(basket) == 1)
    return found.where(single & (F.size("sequence") > 1)).select(
        F.flatten("sequence").alias("products"), F.col("freq").alias("customers"),
        (F.col("freq") / F.lit(max(1, histories.count()))).alias("customer_share"),
    )
