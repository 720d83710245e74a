"""Analyses that promise an order return their rows in it.

Row-set comparisons ignore order, so each ordered result is checked here on
the sf0.01 and ``odd`` tables: the collected rows must already be sorted by
the documented keys (NULLs where the analysis puts them).
"""

from __future__ import annotations

import pytest

from orderlens import jobs


def _key(value, descending=False, nulls_last=False):
    """A sort key for one value; None sorts first unless ``nulls_last``."""
    missing = value is None
    rank = (1 if missing else 0) if nulls_last else (0 if missing else 1)
    if missing:
        return (rank, 0)
    return (rank, -value if descending else value)


def _text(value):
    return (value is not None, value or "")


ORDERS = {
    "monthly_revenue": lambda r: (r["order_year"], r["order_month"]),
    "cumulative_revenue": lambda r: (r["order_year"], r["order_month"]),
    "monthly_growth": lambda r: (r["order_year"], r["order_month"]),
    "new_customers_by_year": lambda r: _key(r["acquisition_year"]),
    "daily_revenue_moving_average": lambda r: r["order_day"],
    "distinct_customers_by_month_approx": lambda r: (r["order_year"], r["order_month"]),
    "reorder_alerts": lambda r: (_key(r["units_in_stock"]), r["product_id"]),
    "top_customers": lambda r: (_key(r["net_revenue"], True, True), _text(r["customer_id"])),
    "customer_lifetime_revenue": lambda r: (_key(r["net_revenue"], True, True), _text(r["customer_id"])),
    "rfm_segments": lambda r: (_key(r["monetary_value"], True, True), _text(r["customer_id"])),
    "inactive_customers": lambda r: (-r["days_inactive"], _text(r["customer_id"])),
    "basket_vs_country": lambda r: (_text(r["ship_country"]), _key(r["customer_avg_basket"], True, True)),
    "product_revenue": lambda r: (_key(r["net_revenue"], True, True), r["product_id"]),
    "employee_revenue": lambda r: (_key(r["net_revenue"], True, True), r["employee_id"]),
    "regional_order_value": lambda r: (r["revenue_rank"], _text(r["ship_country"])),
    "product_pairs": lambda r: -r["times_together"],
    "category_share": lambda r: _key(r["net_revenue"], True, True),
    "top_products_by_units": lambda r: r["position"],
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORDERS))
def test_rows_come_sorted(spark, data_root, folder, name):
    if not (data_root / folder).exists():
        pytest.skip(f"{folder} tables not present")
    rows = getattr(jobs, name)(spark, str(data_root / folder)).collect()
    keys = [ORDERS[name](r) for r in rows]
    assert rows, f"{name} returned no rows"
    assert keys == sorted(keys)
