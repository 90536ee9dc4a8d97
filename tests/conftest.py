"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests import made_up
from tillwatch.session import build_session


def pytest_addoption(parser):
    parser.addoption(
        "--models-on",
        metavar="DATA_DIR",
        help="run the brute-force model checks on this data folder",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": 8,
        "spark.ui.showConsoleProgress": False,
        "spark.checkpoint.dir": tmp_path_factory.mktemp("shared"),
        "spark.sql.warehouse.dir": tmp_path_factory.mktemp("warehouse"),
    }
    session = build_session("tillwatch tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shop_dir() -> str:
    """Return the directory of the shop tables at the smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory of small edge-case tables, skewed so that one record makes up a third of the rows."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.edge_case_tables()
    )


@pytest.fixture(scope="session", params=["shop_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
