"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from cardtrail import get_spark
from cardtrail.skew.census import MIN_HOT_KEY_ROWS_SETTING
from tests.awkward import write_edge_case_tables
from tests.awkward_files import write_edge_case_files
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark():
    # Use a zone with daylight saving time to expose results that depend on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_spark("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_files(output_dir)
    return write_edge_case_tables(output_dir)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def sliced(spark):
    """Force hot-key splitting and salting on small tables, and disable automatic broadcast joins."""
    settings = {
        MIN_HOT_KEY_ROWS_SETTING: "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(params=["whole", "sliced"])
def either_way(request):
    if request.param == "sliced":
        request.getfixturevalue("sliced")
