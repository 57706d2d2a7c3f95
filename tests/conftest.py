import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from filmlake.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session("filmlake-tests", cores="*", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    return s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
