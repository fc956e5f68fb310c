import os
import tempfile

import pytest

from dimtrail.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session(master="local[4]", shuffle_partitions=4, app_name="dimtrail-tests")
    s.sparkContext.setLogLevel("ERROR")
    if not (s.sparkContext.getCheckpointDir() or s.conf.get("spark.checkpoint.dir", None)):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture
def work_dir(spark):
    """A fresh folder below the session's checkpoint folder."""
    from dimtrail.session import shared_work_dir
    base = shared_work_dir(spark)
    base = base[len("file:"):] if base.startswith("file:") else base
    return tempfile.mkdtemp(prefix="case-", dir=base)
