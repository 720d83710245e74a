"""Table loading and the shared extract clean-ups."""

from orderlens.sources.extracts import (
    current_headers,
    distinct_lines,
    latest_order_date,
    order_totals,
    orders_with_lines,
    priced_lines,
)
from orderlens.sources.schemas import SCHEMAS
from orderlens.sources.tables import (
    SchemaMismatchError,
    Tables,
    load_tables,
    read_table,
    table_path,
)

__all__ = [
    "SCHEMAS",
    "SchemaMismatchError",
    "Tables",
    "current_headers",
    "distinct_lines",
    "latest_order_date",
    "load_tables",
    "order_totals",
    "orders_with_lines",
    "priced_lines",
    "read_table",
    "table_path",
]
