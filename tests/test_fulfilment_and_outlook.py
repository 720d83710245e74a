"""Backlog, freight, waits, level shifts and forecasts on planted and cut-back orders."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal
from fractions import Fraction
from math import log

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.plans import customers, effects, fulfilment, outlook
from orderlens.plans.turning_points import country_months, level_periods
from orderlens.sources import current_headers, read_table
from orderlens.sources.schemas import SCHEMAS
from tests.support import differences

DAY = dt.timedelta(days=1)
START = dt.datetime(2024, 1, 1)


def _headers(spark, rows):
    """Headers with the given values; the rest is made up or null."""
    names = [f.name for f in SCHEMAS["order_headers"].fields]
    filled = {"row_version": 1, "ship_name": "a", "ship_address": "a", "ship_city": "a", "extracted_at": START}
    return spark.createDataFrame([tuple((filled | row).get(n) for n in names) for row in rows], SCHEMAS["order_headers"])


def _lines(spark, rows):
    """(order_id, line_no, product_id, unit_price, quantity, discount)."""
    money = lambda v: None if v is None else Decimal(v)
    return spark.createDataFrame([(o, n, p, money(u), q, money(d)) for o, n, p, u, q, d in rows], SCHEMAS["order_details"])


def test_stock_goes_to_the_earliest_required_lines(spark):
    due = {1: 40, 2: 10, 3: 10, 4: 90}
    headers = _headers(spark, [{"order_id": o, "order_date": START, "required_date": START + d * DAY} for o, d in due.items()])
    lines = _lines(spark, [(o, 1, 7, "1", 4, "0") for o in due] + [(4, 2, 8, "1", 3, "0"), (4, 3, 7, "1", -5, "0")])
    products = spark.createDataFrame([(7, 10), (9, 5)], "product_id long, units_in_stock int")
    plan = {(r["order_id"], r["line_no"]): (r["units_allocated"], r["units_short"])
            for r in fulfilment.backlog_fill_plan(headers, lines, products).collect()}
    assert plan == {(2, 1): (4, 0), (3, 1): (4, 0), (1, 1): (2, 2), (4, 1): (0, 4), (4, 2): (0, 3)}


def test_freight_parts_add_up(spark):
    orders = {1: "10", 2: "0.0002", 3: None, 4: "-1", 5: "7"}
    headers = _headers(spark, [
        {"order_id": o, "order_date": START, "required_date": START, "freight": None if f is None else Decimal(f)} for o, f in orders.items()
    ])
    lines = _lines(spark, [(o, n, 1, "1", 1, "0") for o in (1, 2, 3, 4) for n in (1, 2, 3)] + [(5, 1, 1, "2", None, "0"), (5, 2, 1, "2", 1, "5")])
    parts = {}
    for row in fulfilment.order_line_freight(headers, lines).collect():
        parts.setdefault(row["order_id"], {})[row["line_no"]] = row["freight_amount"]
    of = lambda o: [None if parts[o][n] is None else str(parts[o][n]) for n in sorted(parts[o])]
    assert of(1) == ["3.3334", "3.3333", "3.3333"] and of(2) == ["0.0001", "0.0001", "0.0000"] and of(3) == [None] * 3
    assert of(4) == ["-0.3333", "-0.3333", "-0.3334"] and of(5) == ["3.5000", "3.5000"]


def test_waits_match_a_table_worked_by_hand(spark):
    placed = {"A": [0, 10, 40], "B": [5, 15], "C": [20, 20], "D": [38]}
    rows = [{"customer_id": c, "order_date": START + d * DAY} for c, days in placed.items() for d in days]
    headers = _headers(spark, [{"order_id": i, "required_date": START} | row for i, row in enumerate(rows)])
    # ended: 10, 30 (A), 10 (B), 0 (C); unfinished at day 40: 0 (A), 25 (B), 20 (C), 2 (D)
    found = [tuple(r) for r in customers.time_to_next_order(headers).collect()]
    assert [r[:3] for r in found] == [(0, 8, 1), (10, 5, 2), (30, 1, 1)]
    assert [r[3] for r in found] == pytest.approx([7 / 8, 7 / 8 * 3 / 5, 0])


def test_a_discount_effect_is_seen_where_the_plain_mean_is_misled(spark):
    rng, headers, lines = random.Random(2), [], []
    for i in range(3000):
        product = rng.choice([1, 1, 2])  # product 1 sells in small numbers and is nearly always discounted
        discounted = rng.random() < (0.9 if product == 1 else 0.1)
        quantity = (10 if product == 1 else 100) * (12 if discounted else 10) // 10
        headers.append({"order_id": i, "order_date": START + rng.random() * 700 * DAY, "required_date": START})
        lines.append((i, 1, product, "1", quantity, "0.1" if discounted else "0"))
    lines.append((0, 2, 3, "1", 5, "0.2"))  # a product never sold without a discount
    found = {str(r["discount"]): r for r in effects.matched_discount_effect(_headers(spark, headers), _lines(spark, lines)).collect()}
    assert found["0.1000"]["quantity_ratio"] == pytest.approx(1.2)
    assert (found["0.2000"]["discounted_lines"], found["0.2000"]["matched_lines"], found["0.2000"]["quantity_ratio"]) == (1, 0, None)


def _best_split(values, least, penalty):
    n, best = len(values), None
    each = Fraction(sum((b - a) ** 2 for a, b in zip(values, values[1:])), 2 * (n - 1)) * Fraction(penalty * log(n))
    for count in range(n // least):
        for cuts in itertools.combinations(range(least, n), count):
            edges = [0, *cuts, n]
            parts = [values[a:b] for a, b in zip(edges, edges[1:])]
            if min(map(len, parts)) >= least:
                cost = sum(sum((v - Fraction(sum(p), len(p))) ** 2 for v in p) for p in parts) + each * len(parts)
                best = min(best or (cost, len(parts), edges), (cost, len(parts), edges))
    return list(zip(best[2], [b - a for a, b in zip(best[2], best[2][1:])]))


def test_level_periods_match_trying_all_cuts():
    rng = random.Random(4)
    for _ in range(60):
        level, values = 0, []
        for _ in range(rng.randrange(6, 15)):
            level += rng.choice([0, 0, 0, 40])
            values.append(level + rng.randrange(rng.choice([1, 9])))
        found = level_periods(values, least=3, penalty=1)
        assert found == _best_split(values, 3, 1)
        assert level_periods([v * Decimal("0.37") for v in values], least=3, penalty=1) == found
    assert level_periods([5] * 11) == [(0, 11)] and level_periods([5] * 30) == [(0, 30)]


@pytest.mark.parametrize("parts, shuffled", [(1, False), (4, False), (4, True)])
def test_overdue_alerts_do_not_depend_on_batches_and_restarts(spark, data_root, scratch_dir, parts, shuffled):
    headers = read_table(spark, str(data_root / "sf0.001"), "order_headers")
    folder, state = (str(scratch_dir / f"{name}_{parts}_{shuffled}") for name in ("overdue_in", "overdue_state"))
    part = F.col("order_id") % parts if shuffled else F.ntile(parts).over(Window.orderBy("extracted_at"))
    cut = headers.withColumn("part", part)
    for i in range(parts + 1):
        read = cut.where(F.col("part") == i).drop("part")
        read.write.mode("append").parquet(f"{folder}/order_headers.parquet")
        if i:
            found = jobs.stream_overdue_order_alerts(spark, folder, state).collect()
            known = spark.read.schema(headers.schema).parquet(f"{folder}/order_headers.parquet")
            now = known.agg(F.max("extracted_at")).scalar()
            late = F.col("shipped_date").isNull() | (F.col("shipped_date") > F.col("required_date"))
            expected = current_headers(known).where((F.col("required_date") < now) & late)
            assert found and differences(found, expected.select(*found[0].asDict()).collect()) is None


def test_late_risk_beats_the_overall_share(spark, data_root):
    headers = current_headers(read_table(spark, str(data_root / "sf0.1"), "order_headers")).cache()
    as_of = headers.agg(F.max("order_date")).first()[0]
    then = as_of - 60 * DAY
    known = headers.where(F.col("order_date") <= then).withColumn("shipped_date", F.when(F.col("shipped_date") <= then, F.col("shipped_date")))
    late = (F.col("shipped_date").isNull() | (F.col("shipped_date") > F.col("required_date"))).cast("double")
    share = headers.where(F.col("required_date") < then).agg(F.avg(late)).first()[0]
    scored = outlook.open_order_late_risk(known).where(F.col("required_date") <= as_of).join(headers.select("order_id", late.alias("late")), "order_id")
    orders, own, plain = scored.agg(
        F.count("*"), F.avg((F.col("late") - F.col("late_probability")) ** 2), F.avg((F.col("late") - share) ** 2)
    ).first()
    assert orders > 200 and own < 0.8 * plain


def test_country_forecast_beats_last_year(spark, data_root):
    headers, lines, accounts = (read_table(spark, str(data_root / "sf0.1"), t) for t in ("order_headers", "order_details", "customer_accounts"))
    end = current_headers(headers).agg(F.max("order_date")).first()[0].replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    cut = headers.where(F.col("order_date") < end.replace(year=end.year - 1))
    months = {(r["country"], r["month"]): float(r["net"]) for r in country_months(headers, lines, accounts).collect()}
    first = (end.year - 1) * 12 + end.month - 1
    own = plain = 0.0
    for row in outlook.country_revenue_forecast(cut, lines, accounts).collect():
        month = row["month"].year * 12 + row["month"].month - 1
        assert first <= month < first + 12
        actual = months.get((row["country"], month), 0.0)
        own += abs(row["expected_revenue"] - actual)
        plain += abs(months.get((row["country"], month - 12), 0.0) - actual)
    assert 0 < own < 0.9 * plain


def test_empty_tables_give_empty_results(spark, scratch_dir):
    folder = str(scratch_dir / "no_rows")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    for job in (
        jobs.backlog_fill_plan, jobs.order_line_freight, jobs.time_to_next_order, jobs.matched_discount_effect,
        jobs.revenue_level_shifts, jobs.open_order_late_risk, jobs.country_revenue_forecast, jobs.stream_overdue_order_alerts,
        jobs.publish_customer_mart, jobs.customers_shared_between_months, jobs.purchase_sequences, jobs.product_groups,
        jobs.product_recommendations, jobs.stream_daily_revenue_watermarked, jobs.stream_monthly_revenue, jobs.revenue_variance_report,
    ):
        rows = job(spark, folder).collect()
        assert rows == [] or job is jobs.revenue_variance_report, job.__name__
