import os
import tempfile

import pytest

from vigil.session import build_session


@pytest.fixture(scope="session")
def spark():
    os.environ.setdefault("TZ", "UTC")
    s = build_session("vigil-tests", master="local[4]",
                      extra_conf={"spark.sql.shuffle.partitions": "8",
                                  "spark.default.parallelism": "4"})
    if not s.sparkContext.getCheckpointDir() and not s.sparkContext.getConf().get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vigil-test-ckpt-"))
    s.sparkContext.setLogLevel("OFF")
    yield s


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.01")
