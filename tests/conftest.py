import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(__file__)))


@pytest.fixture(scope="session")
def spark():
    from marketlens.session import build_session

    scratch = tempfile.mkdtemp(prefix="marketlens-tests-")
    session = build_session(
        "local[8]", "marketlens-tests",
        {"spark.sql.shuffle.partitions": "8",
         "spark.checkpoint.dir": scratch,
         "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    from support import data_dir

    return data_dir("0.01")


@pytest.fixture(scope="session")
def con(sf_dir):
    from support import duck

    return duck(sf_dir)
