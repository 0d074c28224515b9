import os
import tempfile

import pytest

from adtally.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="adtally-tests", **{"spark.sql.shuffle.partitions": "8"})
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="adtally-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny(data_dir):
    return os.path.join(data_dir, "sf0.001")
