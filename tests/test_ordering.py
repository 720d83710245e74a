"""Distributed positions, ranks, tiles and quantiles equal their brute-force versions."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.operators import (
    global_positions,
    interpolated_quantiles,
    value_ranks,
    with_tiles,
)


def _rows(seed: int, n: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        value = None if rnd.random() < 0.1 else Decimal(rnd.choice([5, 7, 7, 7, 10, 12, 40]) * rnd.choice([1, 1, 3]))
        key = None if i == 0 else f"k{rnd.randrange(10**6):06d}-{i}"
        rows.append((key, value))
    return rows


@pytest.fixture(scope="module", params=[(1, 0), (2, 1), (3, 7), (4, 240)])
def sample(request, spark):
    seed, n = request.param
    rows = _rows(seed, n)
    return rows, spark.createDataFrame(rows, "key string, value decimal(20,2)")


def _sort_key(row):
    key, value = row
    return (value is None, -(value or 0), key is not None, key or "")


def test_positions_and_running_sums(sample):
    rows, df = sample
    order = [F.col("value").desc_nulls_last(), F.col("key").asc_nulls_first()]
    placed = global_positions(df, order, buckets=3, running_sums={"running": "value"})
    got = {r["key"]: (r["position"], r["running"]) for r in placed.frame.collect()}
    expected, acc = {}, None
    for pos, (key, value) in enumerate(sorted(rows, key=_sort_key), start=1):
        if value is not None:
            acc = value if acc is None else acc + value
        expected[key] = (pos, acc)
    assert got == expected
    assert placed.total == len(rows)


def test_ranks_keep_ties_together(sample):
    rows, df = sample
    got = {r["key"]: (r["rank"], r["dense_rank"]) for r in value_ranks(df, "value", buckets=3).collect()}
    values = [v for _, v in rows]
    distinct = sorted({v for v in values if v is not None}, reverse=True) + ([None] if None in values else [])
    for key, value in rows:
        higher = sum(1 for v in values if v is not None and (value is None or v > value))
        dense = distinct.index(value) + 1
        assert got[key] == (higher + 1, dense)


def test_tiles_match_ntile(sample, spark):
    rows, df = sample
    order = [F.col("value").asc_nulls_first(), F.col("key").asc_nulls_first()]
    got = {r["key"]: r["tile"] for r in with_tiles(df, order, "tile", buckets=3).collect()}
    from pyspark.sql import Window

    builtin = df.withColumn("tile", F.ntile(4).over(Window.orderBy(*order)))
    assert got == {r["key"]: r["tile"] for r in builtin.collect()}


def test_quantiles_interpolate_exactly(sample):
    rows, df = sample
    values = sorted(v for _, v in rows if v is not None)
    got = interpolated_quantiles(df, "value", [0.1, 0.25, 0.5, 0.75, 0.9], buckets=3)
    for f, q in got.items():
        if not values:
            assert q is None
            continue
        h = Decimal(1) + Decimal(len(values) - 1) * Decimal(str(f))
        lo, hi = int(h), min(int(h) + (h != int(h)), len(values))
        expected = values[lo - 1] + (h - lo) * (values[hi - 1] - values[lo - 1])
        assert q == expected


def test_one_hot_value_spreads_over_ranges(spark):
    # a third of the rows share one value: the tie still splits across ranges
    rows = [(f"k{i:05d}", Decimal(1) if i % 3 == 0 else Decimal(i)) for i in range(600)]
    df = spark.createDataFrame(rows, "key string, value decimal(20,2)")
    placed = global_positions(df, [F.col("value").asc(), F.col("key").asc()], buckets=6)
    positions = sorted(r["position"] for r in placed.frame.collect())
    assert positions == list(range(1, 601))
