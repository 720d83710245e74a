"""The clean-ups every analysis applies to the raw extracts.

The header extract holds one row per extracted version of an order, sometimes
delivered twice; the line extract holds re-delivered copies of some lines. Every
analysis therefore starts from the current header of each order (its highest
``row_version``) and from distinct lines (one per ``order_id``, ``line_no``).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import net_amount


def current_headers(headers: DataFrame) -> DataFrame:
    """One row per ``order_id``: its highest ``row_version``.

    Expressed as ``row_number() = 1`` per order, which Spark plans with a partial
    per-partition group limit before the shuffle on ``order_id``, so old versions
    are mostly dropped map-side. Rows equal in (order_id, row_version) are
    identical, so the choice among them does not matter.
    """
    newest_first = Window.partitionBy("order_id").orderBy(F.col("row_version").desc())
    return (
        headers.withColumn("_version_rank", F.row_number().over(newest_first))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def distinct_lines(details: DataFrame) -> DataFrame:
    """One row per (``order_id``, ``line_no``); re-delivered copies collapse.

    Separate lines holding the same product stay separate. The de-duplication
    is an aggregate on both keys, so copies are collapsed within each task
    before the shuffle: even a line delivered a huge number of times, or one
    very large order, is spread over the (order_id, line_no) hash rather than
    sent whole to one task. Per-order totals then shuffle only the narrow
    (order_id, net) rows, again partially aggregated.
    """
    return details.dropDuplicates(["order_id", "line_no"])


def priced_lines(details: DataFrame) -> DataFrame:
    """Distinct lines with their net revenue in ``net``."""
    return distinct_lines(details).withColumn("net", net_amount())


def order_totals(details: DataFrame) -> DataFrame:
    """Per order id found on lines: revenue and line statistics.

    Columns: order_id, order_amount (sum of net, NULL if no line has one),
    net_lines (lines with a net), line_count, units (sum of non-null quantity).
    Aggregating lines to order grain before any join with headers keeps joins at
    order grain, roughly a line-count factor smaller than the line table.
    """
    return priced_lines(details).groupBy("order_id").agg(
        F.sum("net").alias("order_amount"),
        F.count("net").alias("net_lines"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("units"),
    )


def orders_with_lines(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Current headers that have lines, each with its order totals.

    Lines without a header and headers without lines drop out (inner join).
    """
    return current_headers(headers).join(order_totals(details), "order_id")


def latest_order_date(headers: DataFrame) -> DataFrame:
    """One-row frame ``as_of``: the latest order_date over all current headers."""
    return current_headers(headers).agg(F.max("order_date").alias("as_of"))
