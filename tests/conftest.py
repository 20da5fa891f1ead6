import os

import pytest

from agebook.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(8, app="agebook-tests")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
