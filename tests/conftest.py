import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from courselake.session import RECOMMENDED_CONF


def data_root(scale: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="courselake-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("courselake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.courselake.lake.dir", os.path.join(scratch, "lake"))
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()
