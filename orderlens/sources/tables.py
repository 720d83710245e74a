"""Loading the extracts with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.schemas import SCHEMAS


class SchemaMismatchError(ValueError):
    """Raised when a stored table does not carry its declared columns and types."""


def table_path(base_dir: str, name: str) -> str:
    """Location of one table under a folder holding one Parquet file per table."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def check_schema(stored, name: str) -> None:
    """Compare a stored schema with the declared one, ignoring nullability."""
    declared = SCHEMAS[name]
    want = [(f.name, f.dataType) for f in declared.fields]
    have = [(f.name, f.dataType) for f in stored.fields]
    if want != have:
        raise SchemaMismatchError(
            f"{name}: declared {declared.simpleString()}, stored "
            f"{stored.simpleString()}"
        )


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema, rejecting a mismatching file.

    The check reads only the Parquet footers; the scan itself keeps column
    pruning and filter push-down because the declared schema is passed as is.
    """
    path = table_path(base_dir, name)
    check_schema(spark.read.parquet(path).schema, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


@dataclass(frozen=True)
class Tables:
    """The order-management tables without returns, lazily read."""

    categories: DataFrame
    shippers: DataFrame
    employees: DataFrame
    products: DataFrame
    customer_accounts: DataFrame
    order_headers: DataFrame
    order_details: DataFrame


def load_tables(spark: SparkSession, base_dir: str) -> Tables:
    """Read the seven tables of :class:`Tables` under ``base_dir``."""
    return Tables(**{field.name: read_table(spark, base_dir, field.name) for field in fields(Tables)})
