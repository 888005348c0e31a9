import os
import tempfile

import pytest

from quire.session import local_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    root = tempfile.mkdtemp(prefix="quire-tests-")
    s = local_session(app_name="quire-tests", cores="*", shuffle_partitions=8, checkpoint_dir=root)
    yield s
    s.stop()
