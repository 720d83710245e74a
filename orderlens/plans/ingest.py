"""Turning the raw extracts into clean tables.

``current_orders`` keeps the newest version of every order; ``clean_lines``
collapses re-delivered lines and flags invalid ones (never dropping them);
``version_history`` gives each header version its validity interval. The
batch merge keeps a current-orders table up to date from successive change
batches, committing each atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.plans.quality import LINE_COLUMNS, checked_lines
from orderlens.plans.sql_blocks import WITH_CURRENT, WITH_LINES
from orderlens.sources import current_headers
from orderlens.sources.batch_table import BatchTable
from orderlens.sources.schemas import ORDER_HEADERS

HEADER_COLUMNS = [f.name for f in ORDER_HEADERS.fields]


def current_orders(headers: DataFrame) -> DataFrame:
    """One row per order: its highest-version header with every column as stored."""
    return current_headers(headers).select(*HEADER_COLUMNS)


CURRENT_ORDERS_SQL = WITH_CURRENT + "SELECT " + ", ".join(HEADER_COLUMNS) + " FROM current_headers\n"


def clean_lines(details: DataFrame, headers: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct lines with ``net_amount`` and ``is_valid``; invalid lines are kept."""
    return checked_lines(details, headers, products).select(
        *LINE_COLUMNS,
        F.col("net").cast("decimal(38,8)").alias("net_amount"),
        F.col("reason").isNull().alias("is_valid"),
    )


CLEAN_LINES_SQL = WITH_LINES + """
SELECT order_id, line_no, product_id, unit_price, quantity, discount,
       CAST(net AS DECIMAL(38,8)) AS net_amount,
       coalesce(quantity > 0 AND unit_price IS NOT NULL AND unit_price >= 0
                AND discount IS NOT NULL AND discount >= 0 AND discount < 1
                AND order_id IN (SELECT order_id FROM order_headers)
                AND product_id IN (SELECT product_id FROM products), false) AS is_valid
FROM lines
"""


def version_history(headers: DataFrame) -> DataFrame:
    """Validity interval of every (order_id, row_version), ordered by row_version.

    valid_to is the next higher version's extraction time, NULL for the newest,
    which alone is current. Each order's versions form one small window
    partition.
    """
    versions = headers.dropDuplicates(["order_id", "row_version"]).select(
        "order_id", "row_version", F.col("extracted_at").alias("valid_from"), "shipped_date", "freight"
    )
    by_version = Window.partitionBy("order_id").orderBy("row_version")
    nxt = F.lead("valid_from").over(by_version)
    newest = F.lead("row_version").over(by_version).isNull()
    return versions.select(
        "order_id",
        "row_version",
        "valid_from",
        nxt.alias("valid_to"),
        newest.alias("is_current"),
        "shipped_date",
        "freight",
    )


VERSION_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT order_id, row_version, extracted_at AS valid_from, shipped_date, freight
           FROM order_headers)
SELECT order_id, row_version, valid_from,
       lead(valid_from) OVER (PARTITION BY order_id ORDER BY row_version) AS valid_to,
       lead(row_version) OVER (PARTITION BY order_id ORDER BY row_version) IS NULL AS is_current,
       shipped_date, freight
FROM v
"""


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh ``path`` and return the table read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def current_orders_table(spark: SparkSession, root: str) -> BatchTable:
    """The table of current orders kept under ``root``."""
    return BatchTable(spark, root, ORDER_HEADERS, ["order_id"])


def merge_header_batch(table: BatchTable, batch: DataFrame) -> None:
    """Merge one batch of header rows into the table of current orders.

    A row replaces its order's row when its row_version is higher, is inserted
    when the order is absent, and changes nothing otherwise, so repeated rows,
    a re-run batch and another order of batches leave the result unchanged.
    """
    table.append(batch, F.col("row_version"))
