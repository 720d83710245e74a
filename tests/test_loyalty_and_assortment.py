"""Customers shared between months, purchase sequences and product groups.

The orders are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlens.plans import assortment, loyalty

HEADERS = "order_id long, row_version long, customer_id string, order_date timestamp_ntz"


def test_shared_customers_are_exact_for_few_and_near_for_many(spark):
    rng = random.Random(1)
    rows = [(i, 1, rng.choice(["A", "B", "C", "D", None]), dt.datetime(2023 + i % 2, 1 + i % 5, 3)) for i in range(60)]
    sketches = loyalty.monthly_customer_sketches(spark.createDataFrame(rows, HEADERS))
    months = {}
    for _, _, customer, date in rows:
        if customer:
            months.setdefault(date.year * 12 + date.month - 1, set()).add(customer)
    found = {
        (r["month"].year * 12 + r["month"].month - 1, r["earlier_month"].year * 12 + r["earlier_month"].month - 1):
        (r["customers"], r["earlier_customers"], r["shared_customers"])
        for r in loyalty.customers_shared_between_months(sketches, (1, 12)).collect()
    }
    assert found == {
        (m, m - back): (len(months[m]), len(months[m - back]), len(months[m] & months[m - back]))
        for m in months for back in (1, 12) if m - back in months
    }
    many = spark.range(60_000).selectExpr("id order_id", "1L row_version", "cast(id % 40000 as string) customer_id",
                                          "timestamp_ntz'2024-01-05' + make_interval(0, cast(id div 40000 as int)) order_date")
    many = many.withColumn("order_date", F.expr("CASE WHEN order_id < 40000 THEN timestamp_ntz'2024-01-05' ELSE timestamp_ntz'2024-02-05' END"))
    row = loyalty.customers_shared_between_months(loyalty.monthly_customer_sketches(many), (1,)).first()
    assert row["shared_customers"] == pytest.approx(20_000, abs=5 * 0.016 * 40_000)


def test_purchase_sequences_match_a_plain_count(spark):
    rng, lines, headers, histories = random.Random(2), [], [], {}
    for i in range(150):
        customer, basket = f"C{rng.randrange(20)}", {rng.randrange(6) for _ in range(rng.randrange(1, 4))}
        headers.append((i, 1, customer, dt.datetime(2024, 1, 1) + dt.timedelta(hours=i // 3)))
        lines += [(i, n, product) for n, product in enumerate(sorted(basket))]
        histories.setdefault(customer, []).append(basket)
    counts = Counter()
    for baskets in histories.values():
        counts.update({(a, b) for first, second in itertools.combinations(baskets, 2) for a in first for b in second})
    found = loyalty.purchase_sequences(
        spark.createDataFrame(headers, HEADERS), spark.createDataFrame(lines, "order_id long, line_no int, product_id long"), 0.6
    ).collect()
    assert {tuple(r["products"]): r["customers"] for r in found} == {p: n for p, n in counts.items() if n >= 0.6 * len(histories)}


def test_planted_product_groups_are_found(spark):
    rng, lines = random.Random(3), []
    groups = [range(0, 3), range(10, 15), range(20, 22)]
    for order in range(3000):
        basket = set(rng.sample(range(30, 60), 2))
        if rng.random() < 0.5:
            basket |= set(rng.sample(rng.choice(groups), 2))
        lines += [(order, n, product) for n, product in enumerate(basket)]
    details = spark.createDataFrame(lines, "order_id long, line_no int, product_id long")
    found = [{(r["product_id"], r["group_id"], r["group_size"]) for r in assortment.product_groups(d).collect()}
             for d in (details.repartition(2), details.repartition(7, "product_id"))]
    together = {}
    for product, group, size in found[0]:
        together.setdefault((group, size), set()).add(product)
    assert found[0] == found[1] and all(len(products) == size for (_, size), products in together.items())
    assert {p for p, _, _ in found[0]} == {p for g in groups for p in g}
    assert all(any(products <= set(g) for g in groups) for products in together.values())
