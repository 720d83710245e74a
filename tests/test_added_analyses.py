"""Hand-built rows with known answers for price elasticity, carrier cost per day,
the ship-country mismatch rate, buying episodes and reactivation. All rows are
made up for the tests and include odd ones: copies, NULLs, zero quantities,
out-of-range discounts, spelling variants of one country, an unknown carrier
and orders at one timestamp."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest

from orderlens.plans import conformance, customers, logistics, products
from orderlens.sources.schemas import SCHEMAS


def _lines(spark, rows):
    return spark.createDataFrame(
        [(o, n, p, None if u is None else Decimal(u), q, None if d is None else Decimal(d))
         for o, n, p, u, q, d in rows],
        SCHEMAS["order_details"],
    )


def _header(order_id, customer, placed, shipped, via, freight, country, version=1):
    day = dt.datetime.fromisoformat
    return (
        order_id, version, customer, 1, day(placed), day(placed) + dt.timedelta(days=28),
        None if shipped is None else day(shipped), via,
        None if freight is None else Decimal(freight),
        "name", "address", "city", None, None, country, day(placed),
    )


def test_price_elasticity_of_a_constant_elasticity_product(spark):
    lines = _lines(spark, [
        # product 1: units = 10,000 / price^2 at realised prices 10 and 20, so elasticity -2
        (1, 1, 1, "10", 100, "0"),
        (1, 1, 1, "10", 100, "0"),            # a re-delivered copy counts once
        (2, 1, 1, "25", 25, "0.2"),            # realised price 25 x 0.8 = 20
        (3, 1, 1, "10", 0, "0"),               # zero quantity: no logarithm, left out
        (3, 2, 1, "10", 7, None),              # unknown discount: left out
        (3, 3, 1, "10", 7, "1.0000"),          # discount of 100% or more: left out
        # product 2: always one price, so no slope
        (4, 1, 2, "5", 3, "0"),
        (5, 1, 2, "5", 9, "0"),
    ])
    got = {r["product_id"]: r for r in products.product_price_elasticity(lines).collect()}
    assert got[1]["n_lines"] == 2
    assert math.isclose(got[1]["elasticity"], -2.0, rel_tol=1e-12)
    assert math.isclose(got[1]["intercept"], math.log(10_000), rel_tol=1e-12)
    assert math.isclose(got[1]["r_squared"], 1.0, rel_tol=1e-12)
    assert got[2]["n_lines"] == 2 and got[2]["elasticity"] is None and got[2]["r_squared"] is None


@pytest.fixture
def shippers(spark):
    return spark.createDataFrame([(1, "Fast", None), (2, "Slow", "555")], SCHEMAS["shippers"])


def test_carrier_cost_per_day(spark, shippers):
    headers = spark.createDataFrame([
        _header(1, "A", "2024-01-01T10:00:00", "2024-01-03T09:00:00", 1, "10", "DE"),   # 2 days
        _header(2, "A", "2024-01-05T23:00:00", "2024-01-08T01:00:00", 1, "20", "DE"),   # 3 days
        _header(3, "B", "2024-02-01T08:00:00", "2024-02-01T18:00:00", 2, "7", "FR"),    # same day
        _header(4, "B", "2024-02-02T08:00:00", "2024-02-04T08:00:00", 2, None, "FR"),   # no freight
        _header(5, "B", "2024-02-03T08:00:00", "2024-02-01T08:00:00", 2, "9", "FR"),    # before placed
        _header(6, "B", "2024-02-03T08:00:00", "2024-02-05T08:00:00", 7, "9", "FR"),    # unknown carrier
        _header(7, "C", "2024-03-01T08:00:00", None, 1, "5", "DE"),                     # not shipped
        _header(1, "A", "2024-01-01T10:00:00", None, 1, "8", "DE", version=0),          # older version
    ], SCHEMAS["order_headers"])
    got = {(r["shipper_name"], r["ship_country"]): r for r in
           logistics.carrier_cost_per_day(headers, shippers).collect()}
    assert set(got) == {("Fast", "DE"), ("Slow", "FR")}
    fast = got[("Fast", "DE")]
    assert (fast["orders_shipped"], fast["total_freight"], fast["total_days"]) == (2, Decimal("30"), 5)
    assert fast["freight_per_day"] == 6.0 and fast["avg_days"] == 2.5
    slow = got[("Slow", "FR")]
    assert (slow["orders_shipped"], slow["total_days"], slow["freight_per_day"]) == (1, 0, None)


def test_ship_country_mismatch_rate_compares_normal_forms(spark):
    accounts = spark.createDataFrame([
        ("A", "Co", "Ann", None, "1 Road", "Berlin", None, None, "Germany", "1"),
        ("B", "Co", "Bob", None, "2 Road", "Paris", None, None, None, "2"),
        ("C", "Co", "Cy", None, "3 Road", "Wien", None, None, "Österreich", "3"),
    ], SCHEMAS["customer_accounts"])
    headers = spark.createDataFrame([
        _header(1, "A", "2024-01-01T10:00:00", None, 1, "1", " germany "),   # same country
        _header(2, "A", "2024-01-02T10:00:00", None, 1, "1", "France"),      # abroad
        _header(3, "A", "2024-01-03T10:00:00", None, 1, "1", None),          # no ship country
        _header(4, "B", "2024-01-04T10:00:00", None, 1, "1", "France"),      # no home country
        # the same name with the umlaut as a separate combining mark
        _header(5, "C", "2024-01-05T10:00:00", None, 1, "1", "O\u0308sterreich"),
        _header(6, "Z", "2024-01-06T10:00:00", None, 1, "1", "France"),      # no account
    ], SCHEMAS["order_headers"])
    got = {r["customer_id"]: r for r in
           conformance.customer_ship_country_mismatch_rate(headers, accounts).collect()}
    assert set(got) == {"A", "C"}
    assert (got["A"]["compared_orders"], got["A"]["foreign_orders"], got["A"]["foreign_share"]) == (2, 1, 0.5)
    assert (got["C"]["compared_orders"], got["C"]["foreign_orders"], got["C"]["foreign_share"]) == (1, 0, 0.0)


def test_orders_at_one_timestamp_share_an_episode(spark):
    headers = spark.createDataFrame([
        _header(1, "A", "2024-01-01T10:00:00", None, 1, "1", "DE"),
        # two orders at the same instant after a long gap: both open the second episode
        _header(2, "A", "2024-03-01T09:00:00", None, 1, "1", "DE"),
        _header(3, "A", "2024-03-01T09:00:00", None, 1, "1", "DE"),
        _header(4, "A", "2024-03-01T09:00:00", None, 1, "1", "DE"),
        _header(5, "A", "2024-03-20T09:00:00", None, 1, "1", "DE"),
    ], SCHEMAS["order_headers"])
    got = sorted((r["session_start"].isoformat(), r["order_count"])
                 for r in customers.customer_buying_sessions(headers).collect())
    assert got == [("2024-01-01T10:00:00", 1), ("2024-03-01T09:00:00", 4)]


def test_reactivation_counts_returning_episodes(spark):
    headers = spark.createDataFrame([
        _header(1, "A", "2024-01-01T10:00:00", None, 1, "1", "DE"),
        _header(2, "A", "2024-06-01T10:00:00", None, 1, "1", "DE"),   # back after 152 days
        _header(3, "A", "2024-06-15T10:00:00", None, 1, "1", "DE"),   # same returning episode
        _header(4, "A", "2024-06-20T10:00:00", None, 1, "1", "DE"),   # no lines: no revenue
        _header(5, "B", "2024-01-01T10:00:00", None, 1, "1", "DE"),   # one order only
        _header(6, "C", "2024-01-01T10:00:00", None, 1, "1", "DE"),
        _header(7, "C", "2024-03-31T09:59:59", None, 1, "1", "DE"),   # just under 90 days
        _header(8, None, "2024-01-01T10:00:00", None, 1, "1", "DE"),  # no customer
    ], SCHEMAS["order_headers"])
    lines = _lines(spark, [
        (1, 1, 1, "1", 1, "0"),
        (2, 1, 1, "10", 1, "0"),
        (2, 1, 1, "10", 1, "0"),  # a re-delivered copy
        (3, 1, 1, "5", 1, "0"),
        (7, 1, 1, "3", 1, "0"),
    ])
    got = [tuple(r) for r in customers.customer_reactivation(headers, lines).collect()]
    assert got == [(dt.date(2024, 6, 1), 1, 3, Decimal("15"))]
