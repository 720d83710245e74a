"""Shared fixtures: one local Spark session and the test-table folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1 (and, when
present, ``odd``: a small copy with nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))

TABLES = [
    "categories", "shippers", "employees", "products",
    "customer_accounts", "order_headers", "order_details",
]


@pytest.fixture(scope="session")
def spark():
    from orderlens.session import build_session

    scratch = tempfile.mkdtemp(prefix="orderlens-tests-")
    session = build_session(
        "orderlens-tests",
        master="local[4]",
        **{
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def scratch_dir() -> Path:
    return Path(tempfile.mkdtemp(prefix="orderlens-scratch-"))
