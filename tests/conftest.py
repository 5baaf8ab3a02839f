import os

import pytest

from gaugemill.session import build_session
from tests.building import FakeShardedStream


def pytest_addoption(parser):
    parser.addoption(
        "--data-folder", default="sf0.01", help="the data folder that plans run on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session in a time zone with a half-hour offset and DST, to expose UTC assumptions."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
        # Tests are short and small, so favour fast JIT compilation and fewer checkpoint files.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("gaugemill-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory of the sf0.001, sf0.01 and sf0.1 datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root, pytestconfig):
    return os.path.join(data_root, pytestconfig.getoption("data_folder"))


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


@pytest.fixture
def feed(spark, folder):
    return FakeShardedStream(spark, folder)
