"""Shared SparkSession and dataset fixtures."""

import os

import pytest

from tests.markets import write_edge_case_market
from tests.rows import write_tables
from tickloom.session import (
    MAX_BROADCAST_BYTES,
    MAX_GROUP_ROWS,
    build_session,
    using_settings,
)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the time zone, so test in one with daylight saving time.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tickloom tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def small_tasks(spark):
    """Lower the size thresholds so that small tables exercise the large-table code paths."""
    with using_settings(spark, {MAX_GROUP_ROWS: "100", MAX_BROADCAST_BYTES: "0"}):
        yield


@pytest.fixture(scope="session")
def sample_market() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_market(tmp_path_factory) -> str:
    return write_edge_case_market(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_market(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_market", "awkward_market"])
def market(request) -> str:
    """Parametrize a test over the directories of the non-empty datasets."""
    return request.getfixturevalue(request.param)
