from __future__ import annotations

import os
from contextlib import chdir
from pathlib import Path

import pytest

from tasteloom.session import build_session
from tasteloom.sources.store import Folder
from tests import tables

SESSION_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    # The tests run many tiny jobs, which finish before the optimizing JIT compiler would pay off.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Start in a temp directory so that, as on a cluster, Python workers cannot import the package from the cwd.
    with chdir(tmp_path_factory.mktemp("session")):
        session = build_session("local[4]", SESSION_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Return a directory with a small version of every input table, filled with edge-case rows."""
    return tables.write_tables(
        tmp_path_factory.mktemp("odd"), **tables.edge_case_tables()
    )


@pytest.fixture
def output(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "output"))
