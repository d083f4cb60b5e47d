import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from crashflow.session import build_session
    scratch = tempfile.mkdtemp(prefix="crashflow-tests-")
    session = build_session("local[4]", 8, "crashflow-tests", {"spark.checkpoint.dir": scratch})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-")
