"""Fixtures for the shared local SparkSession and the sample datasets."""

from __future__ import annotations

import os

import pytest

from roadmart.plans.warehouse import Warehouse
from roadmart.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.sql.ui.retainedExecutions": "10",
    }
    # Allow one retry per task, since tasks can also be retried on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Datasets with the size and data quality issues of a small road network."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Small edge-case datasets, skewed so that one station has a third of the rows."""
    return made_up.write_datasets(
        tmp_path_factory.mktemp("odd"), **made_up.make_edge_case_datasets()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Datasets without any rows."""
    return made_up.write_datasets(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
