"""Shared fixtures for the Spark session and input tables.

A test that takes ``data_dir`` runs on the generated edge-case ("awkward") tables, and on a folder
under ``TEST_DATA_DIR``. ``--tables`` selects other folders, for example ``--tables sf0.1``.
"""

import os
from contextlib import chdir, contextmanager
from pathlib import Path

import pytest

from tallymill.operators.joins import TASK_ROWS_CONF
from tallymill.session import build_session
from tests import awkward


def pytest_addoption(parser):
    parser.addoption(
        "--tables", help="comma-separated folders under TEST_DATA_DIR, or 'awkward'"
    )


def pytest_configure(config):
    config.addinivalue_line(
        "markers",
        "tables(*names, needs): the folders that a slow test uses by default, and a table that it"
        " needs and only the sample folders have",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        option = metafunc.config.getoption("--tables", None)
        marker = metafunc.definition.get_closest_marker("tables")
        names = (
            option.split(",")
            if option
            else marker.args if marker else ("awkward", "sf0.01")
        )
        metafunc.parametrize("data_dir", names, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    # Start in a temp directory so that Python workers cannot import the package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    awkward.write_all(folder)
    return str(folder)


@pytest.fixture
def data_dir(request):
    if request.param == "awkward":
        marker = request.node.get_closest_marker("tables")
        if marker and "needs" in marker.kwargs:
            pytest.skip(f"the awkward tables have no {marker.kwargs['needs']}")
        return request.getfixturevalue("awkward_dir")
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


@contextmanager
def settings(spark, values):
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


@pytest.fixture
def tiny_tasks(spark):
    """Treat groups with over 60 rows as skewed, so they are split into many blocks."""
    with settings(
        spark,
        {
            TASK_ROWS_CONF: "60",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield
