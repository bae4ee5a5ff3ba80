import os
from pathlib import Path

import pytest

from chartwatch.queries.inputs import load_current_model
from chartwatch.session import build_session
from tests import made_up
from tests.scene import StreamHarness


@pytest.fixture(scope="session")
def spark():
    """A Spark session with task retries and a non-UTC time zone, which must not affect results."""
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*, 2]", config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_tables():
    return made_up.make_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(odd_tables, tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("odd"), odd_tables, n_files=3)


@pytest.fixture(scope="session")
def empty_dir(odd_tables, tmp_path_factory):
    """A data directory in which every table except ``saved_models`` is empty."""
    tables = {
        name: rows if name == "saved_models" else []
        for name, rows in odd_tables.items()
    }
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="session")
def model(spark, odd_dir):
    return load_current_model(spark, odd_dir)


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def scene(spark, model, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", "2")
    return StreamHarness(spark, model, tmp_path)
