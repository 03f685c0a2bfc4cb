import os
import time
from pathlib import Path
from uuid import uuid4

import pytest

from sprintlake.session import build_session
from tests.awkward import EdgeCaseTracker
from tests.support import taking_the_large_paths, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a shared local SparkSession. It uses a non-UTC time zone because results must not depend on it."""
    # Python converts timestamps using the process time zone, so set it to UTC for the naive datetimes in tests.
    os.environ["TZ"] = "UTC"
    time.tzset()
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("sprintlake-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path_factory.mktemp("derby") / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def database(spark) -> str:
    """Return the JDBC URL of an empty in-memory Derby database embedded in the Spark JVM (no port is opened)."""
    return f"jdbc:derby:memory:{uuid4().hex};create=true"


@pytest.fixture
def as_if_large(spark):
    with taking_the_large_paths(spark):
        yield


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[dict]]:
    """Return the rows of the edge-case dataset, keyed by table name."""
    return EdgeCaseTracker(seed=7).tables()


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward)
