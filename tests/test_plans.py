"""Physical plans keep the work distributed and JVM-side.

No analysis over customers, products or orders sends all rows to one
partition: a window or sort without partition keys shows up as a
single-partition exchange under it. (A global aggregate's final step also
reads a single-partition exchange, but of one partial row per task.) Only the
text normal forms use Python. Analyses whose single-partition step is bounded by time or by a small
vocabulary (months, days, countries, the top-n rows) are listed apart.
"""

from __future__ import annotations

import contextlib
import io

import pytest

from orderlens import jobs

# windows over months, days, countries, categories or at most n rows
BOUNDED_SINGLE_PARTITION = {
    "cumulative_revenue", "daily_revenue_moving_average", "regional_order_value",
    "category_share", "top_products_by_units", "top_products_by_units_approx",
}

# the Unicode normal form of country and company names is a pandas UDF
USES_PYTHON = {
    "conform_countries", "customer_country_revenue", "foreign_ship_orders",
    "duplicate_customer_accounts", "customer_ship_country_mismatch_rate",
}

CHECKED = [
    "active_customer_count", "total_net_revenue", "monthly_revenue", "cumulative_revenue",
    "sales_summary", "regional_turnover", "regional_order_value", "order_size_classes",
    "freight_by_country", "daily_revenue_moving_average", "revenue_rollup_country_category_year",
    "top_customers", "rfm_segments", "inactive_customers", "basket_vs_country",
    "customer_lifetime_revenue", "customer_cohort_retention", "customer_order_intervals",
    "top_customers_by_country", "customer_buying_sessions", "customer_reactivation",
    "customer_country_revenue", "foreign_ship_orders", "duplicate_customer_accounts",
    "customer_ship_country_mismatch_rate", "product_revenue", "product_ranking",
    "discount_impact", "product_pairs", "category_share", "top_products_per_category",
    "product_abc_classes", "stock_cover_days", "reorder_lead_time_risk",
    "product_price_elasticity", "top_products_by_units", "employee_revenue",
    "employee_order_profile", "employee_monthly_leaderboard", "rep_tenure_performance",
    "shipping_performance", "late_shipment_rate", "shipper_lead_time_percentiles",
    "carrier_cost_per_day", "freight_estimate_revisions",
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _operator(line: str) -> tuple[int, str]:
    """Indentation and text of one line of the plan tree."""
    start = next((i for i, c in enumerate(line) if c.isalpha()), len(line))
    return start, line[start:]


def _unbounded_single_partition(plan: str) -> list[str]:
    """Operators fed by a single-partition exchange, other than aggregates."""
    tree = plan.split("== Physical Plan ==")[1].strip().splitlines()
    found = []
    for i, line in enumerate(tree):
        depth, text = _operator(line)
        if not text.startswith("Exchange SinglePartition"):
            continue
        parent = next(
            (_operator(tree[j])[1] for j in range(i - 1, -1, -1) if _operator(tree[j])[0] < depth), ""
        )
        if not parent.startswith(("HashAggregate", "ObjectHashAggregate", "SortAggregate")):
            found.append(parent)
    return found


@pytest.mark.parametrize("name", CHECKED)
def test_plan_is_distributed_and_jvm_side(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, str(data_root / "sf0.001")))
    if name not in BOUNDED_SINGLE_PARTITION:
        assert _unbounded_single_partition(plan) == []
    if name not in USES_PYTHON:
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_line_scans_read_only_the_needed_columns(spark, data_root):
    plan = _plan(jobs.product_revenue(spark, str(data_root / "sf0.001")))
    assert "ReadSchema: struct<order_id:bigint,line_no:int,product_id:bigint," in plan
    plan = _plan(jobs.freight_by_country(spark, str(data_root / "sf0.001")))
    assert "ship_name" not in plan.split("ReadSchema:")[1].split("\n")[0]
