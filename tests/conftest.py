"""Shared fixtures. TEST_DATA_DIR contains the sample warehouses, and TEST_SCALE selects one."""

import os

import pytest
from linkmill.session import build_session
from tests.odd_rows import write_edge_case_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # A half-hour UTC offset exposes logic that depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = build_session("linkmill-tests", "local[4]", spark_conf)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def data_dir(spark, tmp_path_factory) -> str:
    """Return the path to a copy of the selected sample warehouse with edge-case rows added."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    sample_dir = os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SCALE", "sf0.01")
    )
    return write_edge_case_warehouse(sample_dir, tmp_path_factory.mktemp("warehouse"))
