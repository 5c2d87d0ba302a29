import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from lodgelens.session import build_session
from tests.awkward import write_edge_case_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("lodgelens-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_at_scale(spark: SparkSession) -> SparkSession:
    """Return a session with automatic broadcast joins disabled, to mimic large-table plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def spark_in_slices(spark: SparkSession) -> SparkSession:
    """Like ``spark_at_scale``, with AQE coalescing off so small inputs keep all shuffle partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def either_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
