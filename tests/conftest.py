import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="marketlake-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("marketlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    """Each table set the rule-based tests run on: a regular scale and a small
    copy with nulls, repeated rows and repeated keys."""
    return f"{data_dir}/{request.param}"
