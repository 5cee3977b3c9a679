import pytest

from hammerprice.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores="*", shuffle_partitions=8, app="hammerprice-tests")
    yield s
    s.stop()
