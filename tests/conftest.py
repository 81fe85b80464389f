"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tillroll.session import local_session

PROJECT_TABLES = ["products", "carts", "users", "api_payloads", "product_dim", "product_dim_history", "user_dim",
                  "order_fact"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_folder(scale: str = "sf0.001") -> str:
    return os.path.join(data_dir(), scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tillroll-test-")
    session = local_session("tillroll-tests", cores=4, shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": os.path.join(scratch, "ckpt"),
                                   "spark.tillroll.lake.dir": os.path.join(scratch, "lake")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return table_folder("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_dir(), "odd")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
