import os

import pytest

from tracktally.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session("tracktally-tests", cores=4, partitions=4)


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")
