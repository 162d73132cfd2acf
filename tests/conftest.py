import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tidemark.session import RECOMMENDED_CONF


@pytest.fixture(scope="session")
def spark():
    b = SparkSession.builder.master("local[8]").appName("tidemark-tests").config(
        "spark.sql.shuffle.partitions", "8")
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    s = b.getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        s.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tidemark-tests-"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def workdir(spark):
    from tidemark.session import new_run_dir
    return new_run_dir(spark, "test")
