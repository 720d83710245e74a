"""Reconciliation invariants between analyses, and independence from partitioning.

With intact order references (lines restricted to orders that have a header),
every revenue breakdown adds up to the reconciliation total, the running total
ends at it, acquisition counts add up to the customer count, quartile tiles
differ in size by at most one, and results do not change when the input is
cut into a different number of partitions.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlens.plans import customers, ingest, logistics, products, quality, sales
from orderlens.sources import read_table
from tests.support import differences


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    folder = data_root / request.param
    if not folder.exists():
        pytest.skip(f"{request.param} tables not present")
    headers = read_table(spark, str(folder), "order_headers")
    details = read_table(spark, str(folder), "order_details")
    intact = details.join(headers.select("order_id").distinct(), "order_id", "left_semi")
    return headers, details, intact, str(folder)


def _total(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_revenue_breakdowns_add_up_to_the_total(tables):
    headers, _, intact, _ = tables
    total = quality.total_net_revenue(intact).first()["net_revenue"]
    assert _total(sales.monthly_revenue(headers, intact), "net_revenue") == total
    assert _total(sales.regional_turnover(headers, intact), "net_revenue") == total
    assert _total(products.product_revenue(intact), "net_revenue") == total
    assert _total(sales.order_size_classes(intact), "order_amount") == total
    assert sales.sales_summary(intact).first()["net_revenue"] == total
    last = sales.cumulative_revenue(headers, intact).orderBy(
        F.col("order_year").desc(), F.col("order_month").desc()
    ).first()
    assert last["cumulative_revenue"] == total


def test_acquisition_counts_add_up_to_customers(tables):
    headers, _, _, _ = tables
    customers_with_orders = quality.active_customer_count(headers).first()["customer_count"]
    null_customer = headers.where(F.col("customer_id").isNull()).limit(1).count()
    acquired = _total(sales.new_customers_by_year(headers), "new_customers")
    assert acquired == customers_with_orders + null_customer


def test_backlog_anomalies_and_shipments_split_the_current_orders(tables, spark):
    headers, _, _, folder = tables
    current = ingest.current_orders(headers)
    backlog = quality.unshipped_orders(headers).count()
    early = quality.ship_date_anomalies(headers).count()
    on_or_after = current.where(F.col("shipped_date") >= F.col("order_date")).count()
    assert backlog + early + on_or_after == current.count()
    shippers = read_table(spark, folder, "shippers")
    known_carrier = current.join(shippers, current["ship_via"] == shippers["shipper_id"], "left_semi")
    assert logistics.valid_shipments(headers, shippers).count() == known_carrier.where(
        F.col("shipped_date") >= F.col("order_date")
    ).count()


def test_quartile_tiles_differ_in_size_by_at_most_one(tables):
    headers, _, intact, _ = tables
    scored = customers.rfm_segments(headers, intact).collect()
    for column in ("r_score", "f_score", "m_score"):
        sizes = Counter(r[column] for r in scored)
        assert set(sizes) <= {1, 2, 3, 4}
        assert max(sizes.values()) - min(sizes.values()) <= 1


@pytest.mark.parametrize("parts", [1, 7])
def test_results_do_not_depend_on_partitioning(tables, spark, parts):
    headers, details, _, folder = tables
    catalogue = read_table(spark, folder, "products")
    cut_h, cut_d = headers.repartition(parts), details.repartition(parts)
    for analysis in (
        lambda h, d: sales.monthly_revenue(h, d),
        lambda h, d: customers.rfm_segments(h, d),
        lambda h, d: products.product_ranking(d, catalogue),
        lambda h, d: sales.order_size_classes(d),
    ):
        assert differences(analysis(cut_h, cut_d).collect(), analysis(headers, details).collect()) is None
