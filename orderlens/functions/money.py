"""The revenue measure and money helpers.

Revenue is exact decimal arithmetic end to end: a line's net revenue is
quantity x unit price x (1 - discount), freight excluded. With the declared
types this is decimal(37,8) per line and decimal(38,8) when summed, so totals
do not depend on how rows are partitioned or in which order they are added.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def net_amount(
    quantity: Column | str = "quantity",
    unit_price: Column | str = "unit_price",
    discount: Column | str = "discount",
) -> Column:
    """Line net revenue; NULL when any factor is NULL."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    d = F.col(discount) if isinstance(discount, str) else discount
    return q.cast("decimal(10,0)") * p * (F.lit(1) - d)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
