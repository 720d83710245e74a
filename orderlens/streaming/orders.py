"""Streaming jobs over the order header extract.

The header extract is read as a stream of change rows. Every micro-batch is
added to a table that keeps the highest row_version per order, so restarts,
replays and late rows all converge on the same table: the merge does not depend
on arrival order, and the stream's checkpoint records which files were consumed.
Nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.plans.ingest import merge_header_batch
from orderlens.plans.sql_blocks import WITH_CURRENT
from orderlens.sources.batch_table import BatchTable

FIRST_ORDER_SCHEMA = "customer_id string, first_order_id bigint, first_order_date timestamp_ntz"


def keep_current_orders(headers_stream: DataFrame, orders: BatchTable, checkpoint: str) -> StreamingQuery:
    """Start a query merging each batch of header rows into ``orders``."""

    def merge(batch: DataFrame, _batch_id: int) -> None:
        merge_header_batch(orders, batch)

    return (
        headers_stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def hourly_order_counts(current_orders: DataFrame) -> DataFrame:
    """Distinct orders per calendar hour of order_date, from the current orders table."""
    return (
        current_orders.groupBy(F.window("order_date", "1 hour").alias("w"))
        .agg(F.count_distinct("order_id").alias("order_count"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "order_count",
        )
    )


HOURLY_ORDER_COUNTS_SQL = WITH_CURRENT + """
SELECT date_trunc('hour', order_date) AS window_start,
       date_trunc('hour', order_date) + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT order_id) AS order_count
FROM current_headers GROUP BY 1, 2
"""


def first_orders(current_orders: DataFrame) -> DataFrame:
    """Per non-null customer: the current order with the smallest (order_date, order_id)."""
    return (
        current_orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(F.struct("order_date", "order_id")).alias("_first"))
        .select(
            "customer_id",
            F.col("_first.order_id").alias("first_order_id"),
            F.col("_first.order_date").alias("first_order_date"),
        )
    )


FIRST_ORDERS_SQL = WITH_CURRENT + """
SELECT customer_id, order_id AS first_order_id, order_date AS first_order_date
FROM current_headers WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) = 1
"""


def alert_new_customers(
    headers_stream: DataFrame, orders: BatchTable, alerts: BatchTable, checkpoint: str
) -> StreamingQuery:
    """Start a query keeping one first-order alert per customer, corrected when needed.

    Each batch first updates the current orders, then recomputes the first
    order of only the customers it touched: those who hold one of its orders or
    ever held one. A late row revealing an earlier order replaces a customer's
    alert, and an order moved to another customer takes its alert along. A batch
    that is run again after a failure finds the same customers.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        merge_header_batch(orders, batch)
        versions = orders.history().join(batch.select("order_id").distinct(), "order_id", "left_semi")
        touched = versions.select("customer_id").dropna().distinct()
        current = orders.read().join(touched, "customer_id", "left_semi")
        alerts.append(first_orders(current), batch_id, removed=touched)

    return (
        headers_stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


OVERDUE_SCHEMA = "order_id bigint, customer_id string, required_date timestamp_ntz, shipped_date timestamp_ntz"
WATCHED_SCHEMA = OVERDUE_SCHEMA + ", extracted_at timestamp_ntz"
CLOCK_SCHEMA = "name string, read_to timestamp_ntz"


def alert_overdue_orders(
    headers_stream: DataFrame, orders: BatchTable, alerts: BatchTable, clock: BatchTable, checkpoint: str
) -> StreamingQuery:
    """Start a query keeping one alert for every order not shipped by its required date.

    The latest extraction time read so far tells the stream's time. Each batch moves
    it on, and looks at two kinds of orders only: those in the batch, whose alert
    may have to go, and those whose required date has passed meanwhile, with or
    without a row of their own. ``clock`` keeps the time up to which alerts are
    raised and moves last, so a batch that is run again after a failure misses none.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        orders.append(batch, F.col("row_version"))
        before = clock.read().agg(F.max("read_to")).first()[0]
        newest = batch.agg(F.max("extracted_at")).first()[0]
        if newest is None:
            return
        now = newest if before is None else max(before, newest)
        passed = F.col("required_date") < F.lit(now)
        if before is not None:
            passed &= F.col("required_date") >= F.lit(before)
        touched = batch.select("order_id").unionByName(orders.history().where(passed).select("order_id")).distinct()
        late = F.col("shipped_date").isNull() | (F.col("shipped_date") > F.col("required_date"))
        overdue = orders.read(of=touched).where((F.col("required_date") < F.lit(now)) & late)
        alerts.append(overdue, batch_id, removed=touched)
        clock.append(batch.sparkSession.createDataFrame([("orders", now)], CLOCK_SCHEMA), batch_id)

    return (
        headers_stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


OVERDUE_ORDERS_SQL = WITH_CURRENT + """,
t AS (SELECT max(extracted_at) AS now FROM order_headers)
SELECT order_id, customer_id, required_date, shipped_date
FROM current_headers, t WHERE required_date < now AND (shipped_date IS NULL OR shipped_date > required_date)
"""
