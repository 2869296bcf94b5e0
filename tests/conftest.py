import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tests.helpers import duck


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="gwasframe-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = (SparkSession.builder.master("local[8]")
               .appName("gwasframe-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "8g")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def con(sf_dir):
    return duck(sf_dir)


@pytest.fixture()
def out_dir(scratch):
    return tempfile.mkdtemp(prefix="out-", dir=scratch)


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def any_dir(request, data_root) -> str:
    """Each folder the brute-force checks run on: a regular one and the odd one."""
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="session")
def any_con(any_dir):
    return duck(any_dir)
