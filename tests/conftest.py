import pytest

from footfall.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=8)
