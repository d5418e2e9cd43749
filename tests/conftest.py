import os

import pytest

from strata.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]
SMALL = os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        app_name="strata-tests",
        master="local[8]",
        conf={"spark.sql.shuffle.partitions": "8"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return SMALL
