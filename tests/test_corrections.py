"""Streams over part files, corrected alerts, time zones, past reports and shared views."""

from __future__ import annotations

import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.plans import customers, products
from orderlens.sources import read_table
from orderlens.sources.schemas import ORDER_HEADERS


@pytest.fixture(scope="module")
def in_parts(spark, data_root, scratch_dir):
    """The smallest tables, each stored as a folder of part files."""
    folder = f"{scratch_dir}/parts"
    for name in ("order_headers", "order_details"):
        read_table(spark, f"{data_root}/sf0.001", name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", ["stream_order_headers_current", "stream_hourly_order_counts", "stream_monthly_revenue"])
def test_streams_read_folders_of_part_files(spark, data_root, in_parts, job):
    whole = getattr(jobs, job)(spark, f"{data_root}/sf0.001").collect()
    assert whole and sorted(getattr(jobs, job)(spark, in_parts).collect()) == sorted(whole)


def _header(spark, order_id, version, customer):
    row = {f.name: None for f in ORDER_HEADERS.fields} | {
        "order_id": order_id, "row_version": version, "customer_id": customer, "order_date": datetime(2024, 1, order_id),
    }
    return spark.createDataFrame([tuple(row.values())], ORDER_HEADERS)


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin", "America/New_York"])
def test_watermarked_days_do_not_depend_on_the_time_zone(spark, data_root, zone):
    folder = f"{data_root}/sf0.001"
    before = spark.conf.get("spark.sql.session.timeZone")
    headers = jobs.daily_revenue_moving_average(spark, folder)
    days = {r[0]: r[1] for r in headers.select(headers.columns[0], headers.columns[1]).collect()}
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = jobs.stream_daily_revenue_watermarked(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got and all(days[r["order_day"]] == r["net_revenue"] for r in got if r["net_revenue"] is not None)


def test_past_reports_ignore_later_orders(spark, data_root):
    headers = read_table(spark, f"{data_root}/sf0.001", "order_headers")
    details = read_table(spark, f"{data_root}/sf0.001", "order_details")
    day = datetime(2022, 6, 30)
    known = headers.where(F.col("order_date") <= F.lit("2022-06-30").cast("timestamp_ntz"))
    idle = customers.inactive_customers(headers, as_of=day)
    assert idle.count() and idle.where(F.col("last_order_date") > F.lit("2022-06-30").cast("timestamp_ntz")).count() == 0
    counted = customers.rfm_segments(headers, details, as_of=day).agg(F.sum("frequency")).first()[0]
    assert counted == known.select("order_id").distinct().join(details, "order_id", "left_semi").count()


def test_every_session_finds_the_published_views(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for _ in range(2):
        jobs.publish_kpi_views(spark, folder)
    other = spark.newSession()
    wanted = jobs.regional_turnover(spark, folder).collect()
    assert sorted(other.table("regional_turnover").collect(), key=repr) == sorted(wanted, key=repr)


def test_lift_holds_for_counts_in_the_billions(spark, monkeypatch):
    counts = spark.createDataFrame([(1, 2, 4 * 10**9, 4 * 10**9, 4 * 10**9)], "product_a long, product_b long, n_ab long, n_a long, n_b long")
    monkeypatch.setattr(products, "basket_pair_counts", lambda lines, least: counts)
    details = spark.createDataFrame([(1, 1)], "order_id long, product_id long")
    assert products.product_pair_association(details).first()["lift"] == pytest.approx(1 / (4 * 10**9))
