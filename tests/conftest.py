import os

import pytest

from sheetfold.session import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session("local[8]", shuffle_partitions=8, app="sheetfold-tests")


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")
