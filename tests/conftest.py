import os
import sys
import tempfile
import time

import pytest

os.environ.setdefault("TZ", "UTC")
time.tzset()
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from voltgrid.session import build_session

    scratch = tempfile.mkdtemp(prefix="voltgrid-test-")
    session = build_session("voltgrid-tests", master="local[4]", shuffle_partitions=4,
                            conf={"spark.checkpoint.dir": os.path.join(scratch, "ckpt"),
                                  "spark.voltgrid.outputDir": os.path.join(scratch, "out")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir):
    return os.path.join(data_dir, "sf0.01")
