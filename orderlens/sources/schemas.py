"""Declared schemas of the order-management extracts.

Tables are read with these schemas instead of inferring them, and a file whose
columns or types differ is rejected before any job runs on it.
"""

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(19, 4)
FRACTION = DecimalType(5, 4)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CATEGORIES = _struct(
    ("category_id", LongType()),
    ("category_name", StringType()),
    ("description", StringType()),
)

SHIPPERS = _struct(
    ("shipper_id", LongType()),
    ("company_name", StringType()),
    ("phone", StringType()),
)

EMPLOYEES = _struct(
    ("employee_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("title", StringType()),
    ("reports_to", LongType()),
    ("hire_date", TimestampNTZType()),
    ("country", StringType()),
)

PRODUCTS = _struct(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category_id", LongType()),
    ("quantity_per_unit", StringType()),
    ("unit_price", MONEY),
    ("units_in_stock", IntegerType()),
    ("units_on_order", IntegerType()),
    ("reorder_level", IntegerType()),
    ("discontinued", BooleanType()),
)

CUSTOMER_ACCOUNTS = _struct(
    ("customer_id", StringType()),
    ("company_name", StringType()),
    ("contact_name", StringType()),
    ("contact_title", StringType()),
    ("address", StringType()),
    ("city", StringType()),
    ("region", StringType()),
    ("postal_code", StringType()),
    ("country", StringType()),
    ("phone", StringType()),
)

ORDER_HEADERS = _struct(
    ("order_id", LongType()),
    ("row_version", LongType()),
    ("customer_id", StringType()),
    ("employee_id", LongType()),
    ("order_date", TimestampNTZType()),
    ("required_date", TimestampNTZType()),
    ("shipped_date", TimestampNTZType()),
    ("ship_via", LongType()),
    ("freight", MONEY),
    ("ship_name", StringType()),
    ("ship_address", StringType()),
    ("ship_city", StringType()),
    ("ship_region", StringType()),
    ("ship_postal_code", StringType()),
    ("ship_country", StringType()),
    ("extracted_at", TimestampNTZType()),
)

ORDER_DETAILS = _struct(
    ("order_id", LongType()),
    ("line_no", IntegerType()),
    ("product_id", LongType()),
    ("unit_price", MONEY),
    ("quantity", IntegerType()),
    ("discount", FRACTION),
)

ORDER_RETURNS = _struct(
    ("return_id", LongType()),
    ("order_id", LongType()),
    ("line_no", IntegerType()),
    ("returned_at", TimestampNTZType()),
    ("quantity_returned", IntegerType()),
    ("credit_amount", MONEY),
    ("reason", StringType()),
)

SCHEMAS: dict[str, StructType] = {
    "categories": CATEGORIES,
    "shippers": SHIPPERS,
    "employees": EMPLOYEES,
    "products": PRODUCTS,
    "customer_accounts": CUSTOMER_ACCOUNTS,
    "order_headers": ORDER_HEADERS,
    "order_details": ORDER_DETAILS,
    "order_returns": ORDER_RETURNS,
}
