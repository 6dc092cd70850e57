import os
import tempfile

import pytest

from podium.session import build_session


def pytest_configure(config):
    config.addinivalue_line("markers", "slow: runs a streaming query or a whole chain")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="podium-tests-")
    session = build_session(
        "podium-tests",
        master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8"},
        checkpoint_dir=f"{scratch}/checkpoints",
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_dir):
    return f"{data_dir}/sf0.01"
