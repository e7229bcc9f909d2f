"""Shared fixtures for Spark sessions and input data."""

import os
from pathlib import Path

import pytest

from clickloom.operators.lookups import BROADCAST_VALUES_SETTING
from clickloom.operators.slices import SLICE_ROWS_SETTING
from clickloom.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped(spark):
    """Return a session whose low thresholds force group slicing and salted joins on tiny tables.

    It also uses a non-UTC time zone, which must not affect results either.
    """
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "5")
    session.conf.set(BROADCAST_VALUES_SETTING, "0")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    return session


@pytest.fixture(params=["spark", "cramped"])
def any_session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir(odd_dir):
    """Return the path of the smallest dataset in TEST_DATA_DIR, or of synthetic data if unset."""
    data_dir = os.environ.get("TEST_DATA_DIR")
    return str(Path(data_dir) / "sf0.001") if data_dir else odd_dir


@pytest.fixture(scope="session")
def odd_tables():
    return made_up.make_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(odd_tables, tmp_path_factory):
    return made_up.write_tables(odd_tables, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(odd_tables, tmp_path_factory):
    tables = {name: table.head(0) for name, table in odd_tables.items()}
    return made_up.write_tables(tables, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def learnable_tables():
    return made_up.make_learnable_tables()


@pytest.fixture(scope="session")
def learnable_dir(learnable_tables, tmp_path_factory):
    return made_up.write_tables(learnable_tables, tmp_path_factory.mktemp("learnable"))
