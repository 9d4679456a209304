import os
import tempfile

import pytest

from patientlens.session import build_session



def data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    conf["spark.patientlens.maskingSecret"] = "made up for the tests"
    conf["spark.sql.warehouse.dir"] = os.path.join(scratch, "warehouse")
    session = build_session("local[*]", "patientlens-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
