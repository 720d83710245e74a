"""Schema checks, extract clean-ups and text normal forms."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens.functions import normal_form, normal_form_text
from orderlens.sources import (
    SchemaMismatchError,
    current_headers,
    distinct_lines,
    read_table,
)
from tests.fixture import build


def test_declared_schema_is_enforced(spark, scratch_dir):
    bad = scratch_dir / "bad"
    spark.createDataFrame([(1, "x")], "order_id string, line_no string").write.parquet(
        str(bad / "order_details.parquet")
    )
    with pytest.raises(SchemaMismatchError):
        read_table(spark, str(bad), "order_details")


def test_real_tables_match_declared_schemas(spark, data_root):
    for name in ["order_headers", "order_details", "products", "customer_accounts",
                 "employees", "shippers", "categories"]:
        assert read_table(spark, str(data_root / "sf0.001"), name).count() > 0


def test_current_headers_keep_highest_version(spark):
    t = build(spark)
    current = current_headers(t["order_headers"])
    assert current.count() == 10
    assert current.where(F.col("order_id") == 3).first()["customer_id"] == "A"


def test_redelivered_lines_collapse(spark):
    t = build(spark)
    assert t["order_details"].count() == 15
    assert distinct_lines(t["order_details"]).count() == 14


@pytest.mark.parametrize(
    "raw, form",
    [
        ("  Deutschland ", "deutschland"),
        ("ÖSTERREICH", "österreich"),
        ("Österreich", "österreich"),  # decomposed umlaut
        ("New \t  Zealand", "new zealand"),
        ("STRASSE", "strasse"),
        (None, None),
    ],
)
def test_normal_form(spark, raw, form):
    assert normal_form_text(raw) == form
    got = spark.createDataFrame([(raw,)], "t string").select(normal_form("t").alias("f")).first()["f"]
    assert got == form
