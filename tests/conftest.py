import tempfile

import pytest

from shopfloor.plans.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(app_name="shopfloor-tests", master="local[4]", shuffle_partitions=8)
    sc = session.sparkContext
    sc.setLogLevel("ERROR")
    if not sc.getCheckpointDir() and not sc.getConf().get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopfloor-test-checkpoint-"))
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="shopfloor-test-")
