from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pricelake.session import build_session

    scratch = tempfile.mkdtemp(prefix="pricelake-tests-")
    s = build_session(app="pricelake-tests", master="local[4]", shuffle_partitions=4,
                      **{"spark.checkpoint.dir": scratch + "/checkpoints"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture()
def scratch(spark) -> str:
    """A fresh folder for one test's tables and checkpoints."""
    from pricelake.session import run_dir

    return run_dir(spark, "test")
