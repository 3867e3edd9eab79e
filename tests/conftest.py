import os
from pathlib import Path

import pytest

from riskloom.operators.joins import HOT_KEY_ROWS_SETTING
from riskloom.session import build_session, session_settings
from riskloom.sources.outputs import OutputFolder
from tests import made_up
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), files=3, **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def bare_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("bare"), **made_up.make_degenerate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    tables = {name: [] for name in made_up.make_degenerate_tables()}
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture
def out(spark, tmp_path):
    return OutputFolder(spark, tmp_path / "out")


@pytest.fixture
def as_if_large(spark):
    """Force large-table code paths on small inputs, in a time zone with daylight saving time."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "America/New_York",
        HOT_KEY_ROWS_SETTING: "20",
    }
    with session_settings(spark, settings):
        yield
