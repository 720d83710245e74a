"""Tasks get more numerous with the rows, not larger."""

from __future__ import annotations

import re
from dataclasses import fields

from orderlens.operators import baskets
from orderlens.plans import assortment, mart, products
from orderlens.sources import Tables
from orderlens.sources.schemas import SCHEMAS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _lines(spark):
    return spark.range(400).selectExpr(
        "id div 4 AS order_id", "CAST(id % 4 AS int) AS line_no", "id % 4 AS product_id", "1 AS quantity",
        "CAST(1 AS decimal(19,4)) AS unit_price", "CAST(0 AS decimal(5,4)) AS discount",
    )


def test_orders_are_paired_by_as_many_tasks_as_there_are_lines_for(spark, monkeypatch):
    monkeypatch.setattr(baskets, "LINES_PER_TASK", 10)
    for pairs, count in ((products.product_pairs, "times_together"), (products.product_pair_association, "orders_together")):
        found = pairs(_lines(spark))
        assert re.search(r"hashpartitioning\(order_id#\d+L?, 40\)", _plan(found))
        assert sorted((r["product_a"], r["product_b"], r[count]) for r in found.collect()) == [
            (a, b, 100) for a in range(4) for b in range(a + 1, 4)
        ]


def test_partners_are_found_by_as_many_tasks_as_there_are_lines_for(spark, monkeypatch):
    monkeypatch.setattr(baskets, "LINES_PER_TASK", 10)
    partners = assortment.strongest_partners(_lines(spark))
    assert re.search(r"hashpartitioning\(order_id#\d+L?, 40\)", _plan(partners))


def test_every_step_towards_the_partners_follows_the_lines(spark, monkeypatch):
    plans, durable = [], assortment.durable
    monkeypatch.setattr(baskets, "LINES_PER_TASK", 10)
    monkeypatch.setattr(assortment, "durable", lambda df: (plans.append(_plan(df)), durable(df))[1])
    tasks = spark.conf.get("spark.sql.shuffle.partitions")
    assortment.product_groups(_lines(spark))
    assert set(re.findall(r"hashpartitioning\([^)]*, (\d+)\)", plans[0])) == {"40"}
    # lines are dealt before any of them are remembered
    assert not re.search(r"HashAggregate.*\n(.*(Project|Filter).*\n)*.*Range", plans[0])
    assert spark.conf.get("spark.sql.shuffle.partitions") == tasks


def test_lines_of_the_mart_go_to_their_order_once(spark):
    empty = {f.name: spark.createDataFrame([], SCHEMAS[f.name]) for f in fields(Tables)}
    assert not re.search(r"hashpartitioning\(order_id#\d+L?, line_no", _plan(mart.sales_mart(Tables(**empty))))
