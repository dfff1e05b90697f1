import os

import pytest
from pyspark.sql import SparkSession

# The folder holding the sf0.001, sf0.01, sf0.1 and odd table sets.
DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = (
        SparkSession.builder.master("local[8]")
        .appName("quorum-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small():
    return tables("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return tables("odd")


@pytest.fixture(scope="session")
def medium():
    return tables("sf0.01")
