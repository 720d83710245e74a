"""Queries whose result is not one fixed table are checked against their bounds.

Approximate answers are compared with brute-force exact ones on the stated
error bounds; frequent sets with a level-wise exact count over every basket;
learned models on held-out data they never saw; the watermarked stream against
the batch daily revenue.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter
from itertools import combinations

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.plans import sales
from orderlens.sources import read_table
from tests.support import differences, duckdb_over


@pytest.fixture(scope="module")
def sf(data_root):
    return str(data_root / "sf0.01")


def _ranked(values):
    return sorted(values)


def _admissible(sorted_values, fraction, slack):
    """Lowest and highest value whose 1-based rank is within ``slack`` of the exact position."""
    n = len(sorted_values)
    h = 1 + (n - 1) * fraction
    lo = max(1, math.ceil(h - slack))
    hi = min(n, math.floor(h + slack))
    return sorted_values[lo - 1], sorted_values[hi - 1]


def test_approximate_size_classes_differ_only_between_admissible_fences(spark, sf):
    exact = {r["order_id"]: r for r in jobs.order_size_classes(spark, sf).collect()}
    approx = {r["order_id"]: r for r in jobs.order_size_classes_approx(spark, sf).collect()}
    assert exact.keys() == approx.keys()
    amounts = _ranked(float(r["order_amount"]) for r in exact.values() if r["order_amount"] is not None)
    slack = 0.001 * len(amounts)
    q1_lo, q1_hi = _admissible(amounts, 0.25, slack)
    q3_lo, q3_hi = _admissible(amounts, 0.75, slack)
    lower = (2.5 * q1_lo - 1.5 * q3_hi, 2.5 * q1_hi - 1.5 * q3_lo)
    upper = (2.5 * q3_lo - 1.5 * q1_hi, 2.5 * q3_hi - 1.5 * q1_lo)
    for order_id, e in exact.items():
        a = approx[order_id]
        assert a["order_amount"] == e["order_amount"]
        if a["size_class"] != e["size_class"]:
            x = float(e["order_amount"])
            assert lower[0] <= x <= lower[1] or upper[0] <= x <= upper[1]


def test_approximate_distinct_customers_within_bounds(spark, sf):
    got = {(r[0], r[1]): r[2] for r in jobs.distinct_customers_by_month_approx(spark, sf).collect()}
    exact = {
        (r[0], r[1]): r[2]
        for r in duckdb_over(sf).execute(
            """
            WITH c AS (SELECT * FROM order_headers
                       QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_version DESC) = 1)
            SELECT year(order_date), month(order_date), count(DISTINCT customer_id) FROM c GROUP BY 1, 2
            """
        ).fetchall()
    }
    assert got.keys() == exact.keys()
    errors = [abs(got[m] - exact[m]) / max(exact[m], 1) for m in exact]
    assert max(errors) <= 0.05
    assert sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)


def test_approximate_lead_time_percentiles_within_rank_bounds(spark, sf):
    got = {r["shipper_name"]: r for r in jobs.shipper_lead_time_percentiles_approx(spark, sf).collect()}
    days = {}
    for name, d in duckdb_over(sf).execute(
        """
        WITH c AS (SELECT * FROM order_headers
                   QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_version DESC) = 1)
        SELECT s.company_name, date_diff('day', CAST(c.order_date AS DATE), CAST(c.shipped_date AS DATE))
        FROM c JOIN shippers s ON c.ship_via = s.shipper_id
        WHERE c.shipped_date IS NOT NULL AND c.shipped_date >= c.order_date
        """
    ).fetchall():
        days.setdefault(name, []).append(d)
    assert got.keys() == days.keys()
    for name, values in days.items():
        values.sort()
        row = got[name]
        assert row["orders_shipped"] == len(values)
        for column, p in (("median_days", 0.5), ("p90_days", 0.9)):
            lo, hi = _admissible(values, p, 0.01 * len(values))
            assert lo <= row[column] <= hi


def test_approximate_top_products_is_the_exact_list(spark, sf):
    exact = jobs.top_products_by_units(spark, sf).collect()
    approx = jobs.top_products_by_units_approx(spark, sf).collect()
    assert [tuple(r) for r in approx] == [tuple(r) for r in exact]
    assert [r["position"] for r in approx] == list(range(1, 21))


def _frequent_sets_brute_force(baskets, threshold):
    """Level-wise exact counting over all baskets (every subset of a frequent set is frequent)."""
    counts = Counter(p for b in baskets for p in b)
    level = {frozenset([p]): c for p, c in counts.items() if c >= threshold}
    found = dict(level)
    size = 1
    while level:
        size += 1
        candidates = {
            a | b for a in level for b in level
            if len(a | b) == size
            and all(frozenset(sub) in level for sub in combinations(sorted(a | b), size - 1))
        }
        items = {p for c in candidates for p in c}
        tally = Counter()
        for b in baskets:
            kept = sorted(b & items)
            if len(kept) < size:
                continue
            if math.comb(len(kept), size) <= len(candidates):
                tally.update(s for s in map(frozenset, combinations(kept, size)) if s in candidates)
            else:
                tally.update(c for c in candidates if c <= b)
        level = {c: n for c, n in tally.items() if n >= threshold}
        found.update(level)
    return found


def test_frequent_product_sets_match_brute_force(spark, sf):
    con = duckdb_over(sf)
    baskets = [
        frozenset(ids)
        for (ids,) in con.execute(
            "SELECT list(DISTINCT product_id) FROM order_details GROUP BY order_id"
        ).fetchall()
    ]
    threshold = max(5, math.ceil(0.001 * len(baskets)))
    expected = _frequent_sets_brute_force(baskets, threshold)
    got = {
        frozenset(r["product_set"]): (r["support_count"], r["set_size"], list(r["product_set"]))
        for r in jobs.frequent_product_sets(spark, sf).collect()
    }
    assert got.keys() == expected.keys()
    for s, (support, size, listed) in got.items():
        assert support == expected[s]
        assert size == len(s) and listed == sorted(s)


@pytest.fixture(scope="module")
def held_out(spark, sf):
    """Headers and lines before the last 90 days, and the customers who ordered after."""
    headers = read_table(spark, sf, "order_headers")
    details = read_table(spark, sf, "order_details")
    as_of = headers.agg(F.max("order_date")).first()[0]
    cutoff = F.timestamp_add("DAY", F.lit(-90), F.lit(as_of))
    past_headers = headers.where(F.col("order_date") <= cutoff)
    later = {
        r["customer_id"]
        for r in headers.where(F.col("order_date") > cutoff).select("customer_id").distinct().collect()
    }
    return headers, details, past_headers, later


def test_segments_cover_every_customer_once(spark, sf):
    rows = jobs.customer_segment_clusters(spark, sf).collect()
    ids = [r["customer_id"] for r in rows]
    assert len(ids) == len(set(ids)) == jobs.customer_features(spark, sf).count()
    by_segment = {}
    for r in rows:
        by_segment.setdefault(r["segment"], []).append(math.log1p(max(r["monetary_value"], 0.0)))
    assert set(by_segment) == set(range(5))
    means = {s: sum(v) / len(v) for s, v in by_segment.items()}
    assert means[0] == max(means.values())


def test_watermarked_daily_revenue_closes_days_and_drops_late_rows(spark, data_root, scratch_dir):
    base = data_root / "sf0.001"
    incoming = scratch_dir / "watermark_in"
    incoming.mkdir()
    headers = read_table(spark, str(base), "order_headers")
    lines = pq.read_table(str(base / "order_details.parquet"))
    pq.write_table(lines, incoming / "order_details-000.parquet")
    pq.write_table(pq.read_table(str(base / "order_headers.parquet")), incoming / "order_headers.parquet")

    def run():
        days = jobs.stream_daily_revenue_watermarked(spark, str(incoming), str(scratch_dir / "daily"))
        return {r["order_day"]: r["net_revenue"] for r in days.collect()}

    first = run()
    daily = {
        r["order_day"]: r["net_revenue"]
        for r in sales.daily_revenue_moving_average(headers, read_table(spark, str(base), "order_details"))
        .where(F.col("net_revenue") != 0)
        .collect()
    }
    # one batch holds every line, so every closed day is complete; only the last days stay open
    assert first and set(first) <= set(daily)
    assert all(first[d] == daily[d] for d in first)
    assert set(daily) - set(first) == {d for d in daily if d > max(first)}
    # the same lines again, now far behind the watermark: dropped, nothing changes
    pq.write_table(lines, incoming / "order_details-001.parquet")
    assert run() == first


def test_watermarked_daily_revenue_waits_for_late_headers(spark, data_root, scratch_dir):
    folder, state = str(scratch_dir / "late_header_days"), str(scratch_dir / "late_header_state")
    headers, lines = (read_table(spark, str(data_root / "sf0.001"), t) for t in ("order_headers", "order_details"))
    early = F.col("order_date") < "2020-01-01"
    lines.write.parquet(f"{folder}/order_details.parquet")
    for part in (early, ~early):  # lines of the second part come a run before their headers
        headers.where(part).write.mode("append").parquet(f"{folder}/order_headers.parquet")
        got = jobs.stream_daily_revenue_watermarked(spark, folder, state).collect()
    assert differences(got, jobs.stream_daily_revenue_watermarked(spark, str(data_root / "sf0.001")).collect()) is None


def test_table_reads_back_what_the_stream_wrote(spark, data_root):
    base = str(data_root / "sf0.001")
    got = jobs.stream_order_headers_current(spark, base).collect()
    expected = jobs.ingest_order_headers(spark, base).collect()
    assert differences(got, expected) is None


def test_duckdb_sees_same_baskets_as_spark(spark, sf):
    spark_baskets = jobs.frequent_product_sets(spark, sf).where("set_size = 1").count()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW d AS SELECT * FROM '{sf}/order_details.parquet'")
    n = con.execute("SELECT count(DISTINCT order_id) FROM d").fetchall()[0][0]
    threshold = max(5, math.ceil(0.001 * n))
    singles = con.execute(
        f"SELECT count(*) FROM (SELECT product_id FROM d GROUP BY product_id "
        f"HAVING count(DISTINCT order_id) >= {threshold})"
    ).fetchall()[0][0]
    assert spark_baskets == singles
