import os

import pytest

from payrisk.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, shuffle_partitions=8, app="payrisk-tests")
    yield s


@pytest.fixture(scope="session")
def tables_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path
