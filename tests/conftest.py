import os
import tempfile

import pytest

from circadia.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8, app="circadia-tests")
    # Tests run on one machine without a cluster-provided checkpoint folder;
    # only then do they name one of their own.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="circadia-ckpt-"))
    yield session


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="circadia-out-")
