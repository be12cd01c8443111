import os
import tempfile

import pytest


@pytest.fixture(scope="session")
def spark():
    from canlens.session import build_session

    session = build_session("local[*]", app="canlens-tests", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="canlens-test-ckpt-"))
    session.conf.set("canlens.output.dir", tempfile.mkdtemp(prefix="canlens-test-out-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
