"""Analyses on the hand-built order book give the answers worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from orderlens.plans import customers, employees, logistics, products, quality, sales
from tests.fixture import build, order_details_rows, order_headers_rows
from tests.support import differences


@pytest.fixture(scope="module")
def t(spark):
    return build(spark)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def same(got, expected, rel=1e-3):
    assert differences(got, expected, rel=rel) is None


def test_customer_count_and_total(t):
    assert rows(quality.active_customer_count(t["order_headers"]), "customer_count") == [(6,)]
    assert rows(quality.total_net_revenue(t["order_details"]), "net_revenue") == [(Decimal("1701"),)]


def test_backlog_and_anomalies(t):
    assert rows(quality.unshipped_orders(t["order_headers"]), "order_id") == [(3,)]
    same(rows(quality.ship_date_anomalies(t["order_headers"]), "order_id", "days_to_ship"), [(5, -2), (6, 0)])


def test_reorder_alerts_sorted(t):
    assert rows(quality.reorder_alerts(t["products"]), "product_id") == [(5,), (1,), (2,)]


def test_monthly_and_cumulative_revenue(t):
    h, d = t["order_headers"], t["order_details"]
    expected = [(2023, 11, 100), (2023, 12, 105), (2024, 1, 1090), (2024, 3, 1), (2024, 4, 95),
                (2024, 5, 100), (2024, 6, 210)]
    assert rows(sales.monthly_revenue(h, d), "order_year", "order_month", "net_revenue") == [
        (y, m, Decimal(v)) for y, m, v in expected
    ]
    running = [r[0] for r in rows(sales.cumulative_revenue(h, d), "cumulative_revenue")]
    assert running == [Decimal(v) for v in [100, 205, 1295, 1296, 1391, 1491, 1701]]


def test_monthly_growth(t):
    got = [r[0] for r in rows(sales.monthly_growth(t["order_headers"], t["order_details"]), "growth_rate")]
    expected = [None, 0.05, 9.381, None, 94, 0.0526, 1.1]
    assert [None if g is None else round(g, 4) for g in got] == [None if e is None else round(e, 4) for e in expected]


def test_new_customers_by_year(t):
    same(rows(sales.new_customers_by_year(t["order_headers"]), "acquisition_year", "new_customers"),
         [(2023, 1), (2024, 6)])


def test_top_customers_and_tie_break(t):
    h, d = t["order_headers"], t["order_details"]
    got = rows(customers.top_customers(h, d), "customer_id", "net_revenue")
    assert got == [("D", 1090), ("A", 315), (None, 100), ("E", 100), ("B", 95), ("C", 1)]
    assert [r[0] for r in rows(customers.top_customers(h, d, n=3), "customer_id")] == ["D", "A", None]


def test_rfm_scores_most_recent_buyers_lowest(t):
    got = rows(customers.rfm_segments(t["order_headers"], t["order_details"]),
               "customer_id", "recency_days", "frequency", "r_score", "f_score", "m_score", "segment")
    assert [(c, r, f, rs, fs, ms, s.split()[0]) for c, r, f, rs, fs, ms, s in got] == [
        ("D", 162, 2, 4, 3, 4, "Champions"),
        ("A", 0, 3, 1, 4, 3, "At"),
        (None, 41, 1, 2, 1, 2, "Regular"),
        ("E", 29, 1, 1, 2, 2, "Regular"),
        ("B", 90, 1, 2, 1, 1, "Regular"),
        ("C", 91, 1, 3, 2, 1, "New"),
    ]


def test_rfm_recent_first_swaps_segments(t):
    base = dict(rows(customers.rfm_segments(t["order_headers"], t["order_details"]), "customer_id", "segment"))
    flipped = dict(rows(customers.rfm_segments(t["order_headers"], t["order_details"], recent_is_best=True),
                        "customer_id", "segment"))
    assert flipped["A"] == base["D"] and flipped["D"] == base["A"]
    assert flipped["C"] == base["E"] and flipped["E"] == base["C"]


def test_rfm_single_customer_is_lost(spark):
    only_c = [r for r in order_headers_rows() if r[2] == "C"]
    t = build(spark, orders=only_c)
    got = rows(customers.rfm_segments(t["order_headers"], t["order_details"]), "r_score", "f_score", "m_score", "segment")
    assert got == [(1, 1, 1, "Lost / Low Value")]


def test_inactive_customers(t):
    assert rows(customers.inactive_customers(t["order_headers"]), "customer_id", "days_inactive") == [
        ("D", 162), ("C", 91)
    ]


def test_basket_vs_country(t):
    same(rows(customers.basket_vs_country(t["order_headers"], t["order_details"]),
              "customer_id", "ship_country", "customer_avg_basket", "country_avg_basket", "basket_difference"),
         [("D", "DE", 545, 300.25, 244.75), ("A", "DE", 110, 300.25, -190.25), ("C", "DE", 1, 300.25, -299.25),
          ("A", "FR", 102.5, 100, 2.5), ("B", "FR", 95, 100, -5), ("E", "US", 100, 100, 0)])


def test_customer_lifetime_shares(t):
    got = rows(customers.customer_lifetime_revenue(t["order_headers"], t["order_details"]),
               "customer_id", "cumulative_share")
    assert [c for c, _ in got] == ["D", "A", None, "E", "B", "C"]
    same(got, [("D", 0.6408), ("A", 0.826), (None, 0.8848), ("E", 0.9436), ("B", 0.9994), ("C", 1.0)])
    assert got[-1][1] == 1.0


def test_product_revenue_ranking_and_discounts(t):
    d, p = t["order_details"], t["products"]
    same(rows(products.product_revenue(d), "product_id", "net_revenue", "quantity_sold"),
         [(5, 1100, 11), (2, 145, 6), (3, 135, 7), (6, 135, 3), (1, 130, 13), (4, 56, 56)])
    same(rows(products.product_ranking(d, p), "product_id", "revenue_rank", "revenue_dense_rank"),
         [(5, 1, 1), (2, 2, 2), (3, 3, 3), (6, 3, 3), (1, 5, 4), (4, 6, 5)])
    same(rows(products.discount_impact(d), "discount_status", "avg_quantity", "min_quantity", "max_quantity", "line_count"),
         [("No Discount", 7.8, 1, 55, 10), ("Discount Applied", 4.5, 1, 10, 4)])


def test_product_pairs_count_pairs_of_lines(spark, t):
    same(rows(products.product_pairs(t["order_details"]), "product_a", "product_b", "times_together"),
         [(1, 2, 3), (1, 3, 1), (2, 3, 1), (4, 6, 1)])
    # a second line of product 1 in order 1 (a real line, not a re-delivery)
    extra = order_details_rows() + [(1, 3, 1, Decimal("10"), 5, Decimal("0"))]
    more = build(spark, lines=extra)
    got = dict(((a, b), n) for a, b, n in rows(products.product_pairs(more["order_details"]),
                                               "product_a", "product_b", "times_together"))
    assert got[(1, 2)] == 4


def test_employee_revenue_and_profile(t):
    h, d = t["order_headers"], t["order_details"]
    same(rows(employees.employee_revenue(t["employees"], h, d), "employee_id", "net_revenue"), [(2, 1211), (1, 390)])
    same(rows(employees.employee_order_profile(h, d), "employee_id", "avg_order_value", "first_order_share", "profile"),
         [(1, 97.5, 0.5, "Farmer"), (2, 302.75, 0.75, "Hunter")])
    same(rows(employees.employee_territories(h, d), "employee_id", "ship_country", "order_count", "net_revenue"),
         [(1, "FR", 3, 300), (1, "DE", 1, 90), (2, "DE", 3, 1111), (2, "US", 1, 100)])


def test_management_chain(t):
    got = rows(employees.management_chain_revenue(t["employees"], t["order_headers"], t["order_details"]),
               "employee_id", "depth", "team_size", "own_revenue", "team_revenue")
    same(got, [(1, 1, 1, 390, 390), (2, 0, 3, 1211, 1601), (3, 1, 1, 0, 0)])


def test_shipping_views(t):
    h, s = t["order_headers"], t["shippers"]
    same(rows(logistics.shipping_performance(h, s), "ship_country", "shipper_name", "avg_days_to_ship", "orders_shipped"),
         [("FR", "Swift", 1, 2), ("FR", "Steady", 30, 1), ("DE", "Steady", 28, 1), ("US", "Swift", 0, 1),
          (None, "Swift", 5, 1)])
    same(rows(logistics.late_shipment_rate(h, s), "shipper_name", "orders_shipped", "orders_late", "late_pct"),
         [("Swift", 4, 0, 0), ("Steady", 2, 1, 50)])
    same(rows(logistics.shipping_lead_times(h, s), "shipper_name", "avg_days_to_ship"), [("Swift", 2), ("Steady", 29)])


def test_regional_views_and_sizes(t):
    h, d = t["order_headers"], t["order_details"]
    same(rows(sales.regional_turnover(h, d), "ship_country", "order_count", "avg_line_value", "net_revenue"),
         [("DE", 4, 200.1667, 1201), ("FR", 3, 60, 300), ("US", 1, 50, 100), (None, 1, 100, 100)])
    same(rows(sales.regional_order_value(h, d), "ship_country", "avg_order_value", "revenue_rank"),
         [("DE", 300.25, 1), ("FR", 100, 2), ("US", 100, 3), (None, 100, 3)])
    classes = dict(rows(sales.order_size_classes(d), "order_id", "size_class"))
    assert classes == {1: "Medium Order", 2: "Medium Order", 3: "Medium Order", 4: "Medium Order",
                       5: "Small Order", 6: "Large Order", 7: "Medium Order", 8: "Medium Order",
                       10: "Medium Order"}
    same(rows(sales.sales_summary(d), "net_revenue", "order_count", "avg_order_value"), [(1701, 9, 189)])
    same(rows(sales.freight_by_country(h), "ship_country", "avg_freight"),
         [("FR", 25), ("DE", 52.5), ("US", 85), (None, 0)])


def test_fence_boundaries_are_exact(spark):
    # order 5 priced at 80 sits exactly on the lower fence (80): medium, not small
    lines = [r if r[0] != 5 else (5, 1, 4, Decimal("80"), 1, Decimal("0")) for r in order_details_rows()]
    t = build(spark, lines=lines)
    classes = dict(rows(sales.order_size_classes(t["order_details"]), "order_id", "size_class"))
    assert classes[5] == "Medium Order"


def test_null_discount_counts_as_discounted(spark):
    lines = [r if r[0] != 5 else (5, 1, 4, Decimal("1"), 1, None) for r in order_details_rows()]
    t = build(spark, lines=lines)
    assert rows(quality.total_net_revenue(t["order_details"]), "net_revenue") == [(Decimal("1700"),)]
    got = dict(rows(products.discount_impact(t["order_details"]), "discount_status", "line_count"))
    assert got["Discount Applied"] == 5
    classes = dict(rows(sales.order_size_classes(t["order_details"]), "order_id", "size_class"))
    assert classes[5] == "Medium Order"


def test_category_share(t):
    same(rows(products.category_share(t["order_details"], t["products"], t["categories"]),
              "category_name", "net_revenue", "revenue_share"),
         [("Sweets", 1156, 0.6796), ("Drinks", 275, 0.1617), ("Dairy", 270, 0.1587)])
    same(rows(products.category_share(t["order_details"], t["products"], t["categories"], ["Drinks", "Dairy"]),
              "category_name", "net_revenue", "revenue_share"), [("Drinks", 275, 0.5046), ("Dairy", 270, 0.4954)])


def test_empty_tables(spark):
    t = build(spark, orders=[], lines=[], products=[])
    h, d = t["order_headers"], t["order_details"]
    assert rows(quality.active_customer_count(h), "customer_count") == [(0,)]
    assert rows(quality.total_net_revenue(d), "net_revenue") == [(None,)]
    assert sales.monthly_revenue(h, d).count() == 0
    assert customers.rfm_segments(h, d).count() == 0
    assert sales.order_size_classes(d).count() == 0
    assert products.product_ranking(d, t["products"]).count() == 0
