import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from reelmeta.session import local_session
    s = local_session(cores=4, partitions=8, app="reelmeta-tests")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables(data_dir):
    """The smallest table folder and the one with nulls and repeated keys."""
    return {"small": os.path.join(data_dir, "sf0.001"), "odd": os.path.join(data_dir, "odd")}
