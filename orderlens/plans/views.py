"""Publishing KPI results as named outputs for dashboard readers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.logistics import SHIPPING_PERFORMANCE_SQL
from orderlens.plans.sales import ORDER_SIZE_CLASSES_SQL, REGIONAL_TURNOVER_SQL


def publish_view(spark: SparkSession, name: str, result: DataFrame, root: str) -> DataFrame:
    """Write ``result`` to a new folder, switch the view ``name`` to it and return the view."""
    path = f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex}"
    result.write.mode("errorifexists").parquet(path)
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{path}`")
    return spark.table(name)


def publish_views(spark: SparkSession, results: dict[str, DataFrame], root: str) -> DataFrame:
    """Create or replace one named view per result, each backed by a fresh snapshot.

    Every result is first written whole to its own new folder under ``root``;
    only then is the view name switched to it, so a reader sees the previous
    output or the new one, never a half-written one, and a re-run replaces
    rather than appends. The views stand in the catalog, where every session
    finds them. Returns one row per view with its row count.
    """
    counts = []
    for name, df in results.items():
        view = publish_view(spark, name, df, root)
        counts.append(view.agg(F.lit(name).alias("view_name"), F.count(F.lit(1)).alias("row_count")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _counted(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS view_name, count(*) AS row_count FROM ({sql.strip()})"


PUBLISH_KPI_VIEWS_SQL = "\nUNION ALL\n".join([
    _counted("shipping_performance", SHIPPING_PERFORMANCE_SQL),
    _counted("regional_turnover", REGIONAL_TURNOVER_SQL),
    _counted("order_size_classes", ORDER_SIZE_CLASSES_SQL),
]) + "\n"
