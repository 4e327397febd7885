import os
from pathlib import Path

import pytest

from rivulet.session import local_session


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=4, shuffle_partitions=8, app="rivulet-tests")


@pytest.fixture(scope="session")
def small():
    """The smallest generated scale."""
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def medium():
    """The middle generated scale."""
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd():
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    path = data_root() / "odd"
    if not path.exists():
        pytest.skip("no odd-rows copy of the tables")
    return str(path)
