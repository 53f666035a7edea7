import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from hostlake.session import configure_session
from tests.awkward_fleet import write_edge_case_fleet
from tests.rows import write_tables


def sample_tables_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables {scale_factor}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Reduce the overhead that dominates small jobs: planning, compilation and zeroing memory pages.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.buffer.pageSize": "2m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield configure_session(session)
    session.stop()


@pytest.fixture(scope="session")
def small_fleet() -> str:
    return sample_tables_dir("sf0.01")


@pytest.fixture(scope="session")
def large_fleet() -> str:
    return sample_tables_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_fleet(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_fleet(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_fleet(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
