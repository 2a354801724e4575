import os
import tempfile

import pytest

from shelfcast.session import build_session


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="shelfcast-test-")
    session = build_session("local[4]", "shelfcast-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": checkpoints,
                                   "spark.driver.memory": "4g"})
    yield session
    session.stop()
