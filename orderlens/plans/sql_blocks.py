"""Shared SQL building blocks for the DuckDB statements beside each analysis.

Each analysis module keeps, beside its Spark code, a plain SQL statement of
what the analysis returns, written for DuckDB over tables registered under
their own names. The tests run both and compare. These prefixes state the two
extract clean-ups and the revenue measure once.
"""

CURRENT_HEADERS = """current_headers AS (
    SELECT * FROM order_headers
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_version DESC) = 1
)"""

LINES = """lines AS (
    SELECT DISTINCT order_id, line_no, product_id, unit_price, quantity, discount,
           CAST(quantity AS DECIMAL(10,0)) * unit_price * (1 - discount) AS net
    FROM order_details
)"""

JOINED = """joined AS (
    SELECT h.*, l.line_no, l.product_id, l.unit_price AS line_unit_price,
           l.quantity, l.discount, l.net
    FROM current_headers h JOIN lines l ON h.order_id = l.order_id
)"""

WITH_CURRENT = "WITH " + CURRENT_HEADERS + "\n"
WITH_LINES = "WITH " + LINES + "\n"
WITH_JOINED = "WITH " + CURRENT_HEADERS + ",\n" + LINES + ",\n" + JOINED + "\n"
