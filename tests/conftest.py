import os
from pathlib import Path

import pytest

from martwright.session import HOT_KEY_ROWS, configure, start_session
from martwright.sources.warehouse import Warehouse
from tests.support import create_small_data_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # The optimising JIT compiler is not worth its overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        # Checksum files would double the number of tiny files that the tests write.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.log.level": "ERROR",
    }
    return start_session("martwright-tests", settings)


@pytest.fixture(scope="session")
def skewed_spark(spark):
    """A session with a low hot-key threshold, so that small tests exercise the skew-handling code paths."""
    session = configure(spark.newSession())
    session.conf.set(HOT_KEY_ROWS, "8")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.files.minPartitionNum", "2")
    session.conf.set("spark.sql.codegen.wholeStage", "false")
    session.conf.set("spark.sql.codegen.factoryMode", "NO_CODEGEN")
    return session


@pytest.fixture(scope="session")
def tiny_spark(spark):
    return create_small_data_session(spark)


@pytest.fixture(scope="session")
def ranged_spark(spark):
    """A small-data session with ten ids per range, so that a few rows exercise the code paths for large tables."""
    return create_small_data_session(spark, ids_per_range=10)


@pytest.fixture(scope="session", params=["spark", "skewed_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
